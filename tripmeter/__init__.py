"""tripmeter: monthly taxi-trip cash totals and benchmark run-log analysis on Spark.

The library is a set of DataFrame -> DataFrame and Column -> Column functions:

* ``tripmeter.sources``   read trip CSV files, the raw CSV feed, pointer files and run logs;
* ``tripmeter.functions`` column expressions that read dirty text as numbers, dates and settings;
* ``tripmeter.operators`` filters, monthly aggregations, data-quality checks and run statistics;
* ``tripmeter.plans``     whole jobs over a folder of tables (one function per report);
* ``tripmeter.streaming`` the same jobs kept current as files arrive.

Everything is expressed with Spark's built-in expressions so that Catalyst can prune, push down
and partially aggregate; nothing is collected to the driver.
"""

__all__ = ["schema"]
