"""File-name globs (``*``, ``?``, ``[..]``, ``{a,b}``) as Java regular expressions.

Spark's file readers expand globs by themselves; these helpers are for matching a glob that is
*data* (for example the first line of a pointer file) against file names held in a table.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def glob_regex_column(glob) -> Column:
    """Translate a glob column into an anchored regular expression column.

    Regex metacharacters are escaped first; then ``*`` and ``?`` stay within one path segment,
    ``[!..]`` becomes a negated class, and ``{a,b}`` becomes an alternation.
    """
    g = F.col(glob) if isinstance(glob, str) else glob
    g = F.regexp_replace(g, r"([.+()^$|\\])", r"\\$1")
    g = F.regexp_replace(g, r"\*", "[^/]*")
    g = F.regexp_replace(g, r"\?", "[^/]")
    g = F.regexp_replace(g, r"\[!", "[^")
    # Commas are alternation separators only inside braces.
    g = F.regexp_replace(g, r",(?=[^{}]*\})", "|")
    g = F.regexp_replace(g, r"\{", "(?:")
    g = F.regexp_replace(g, r"\}", ")")
    return F.concat(F.lit("^"), g, F.lit("$"))
