"""Whole jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir, **parameters)``, reads the tables it needs from
``tables_dir`` (``taxi_trips``, ``trip_csv_lines``, ``run_logs``, ``path_pointers``) and returns a
lazy DataFrame; nothing runs until the caller asks for the result.
"""
