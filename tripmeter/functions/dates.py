"""Reading dates and months from trip timestamp text.

Trip timestamps are local times without a zone, usually written ``2016-3-7 08:15:00`` (month and
day unpadded), sometimes padded, sometimes junk. All parsing goes through a pattern check and a
``try_cast``, so an invalid calendar date gives null instead of an error, and no session time zone ever
shifts a value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# One white-space character followed by a two-digit clock time.
CLOCK_TIME = r"\s\d{2}:\d{2}:\d{2}"
# A hyphen, any digits, one white-space character and a two-digit clock time: cuts '2016-3-7 08:15:00'
# down to '2016-3'.
DAY_AND_CLOCK_TIME = r"-\d*\s\d{2}:\d{2}:\d{2}"

_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
_TYPED_TIMESTAMP = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})\z"
_LOOSE_TIMESTAMP = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})\z"

# Upper-case English month names, January to December.
MONTH_NAMES = [
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_time(c) -> Column:
    """Remove every ' hh:mm:ss' part: '2016-1-5 08:00:00' becomes '2016-1-5'."""
    return F.regexp_replace(_col(c), CLOCK_TIME, "")


def date_of_text(c) -> Column:
    """A 'year-M-d' text (four-digit year, one- or two-digit month and day) as a valid date, else null."""
    t = _col(c)
    return F.when(t.rlike(_DATE), t.try_cast("date"))


def month_of_text(c) -> Column:
    """Month 1-12 of the date left after ``strip_time`` and trimming, or null."""
    return F.month(date_of_text(F.trim(strip_time(c))))


def year_of_text(c) -> Column:
    """Year of the date left after ``strip_time`` and trimming, or null."""
    return F.year(date_of_text(F.trim(strip_time(c))))


def _timestamp(t: Column, pattern: str) -> Column:
    return F.when(t.rlike(pattern), t.try_cast("timestamp_ntz"))


def typed_timestamp(c) -> Column:
    """'year-M-d hh:mm:ss' as a local timestamp (no zone), else null: the published typed rule."""
    return _timestamp(_col(c), _TYPED_TIMESTAMP)


def loose_timestamp(c) -> Column:
    """'year-M-d H:M:S' with one- or two-digit parts as a local timestamp, else null."""
    return _timestamp(_col(c), _LOOSE_TIMESTAMP)


def require_timestamp(c) -> Column:
    """``loose_timestamp``, but a missing or unreadable value fails the job with an error."""
    t = _col(c)
    message = F.concat(
        F.lit("unreadable trip start time: "), F.coalesce(F.concat(F.lit("'"), t, F.lit("'")), F.lit("null"))
    )
    return F.coalesce(loose_timestamp(t), F.raise_error(message).cast("timestamp_ntz"))


def local_seconds(ts) -> Column:
    """Seconds since 1970 on the local clock of a timestamp without zone."""
    since = _col(ts) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return since.cast("interval second").cast("long")


def from_local_seconds(seconds) -> Column:
    """The timestamp without zone that ``local_seconds`` turns into ``seconds``."""
    s = _col(seconds)
    clock = F.pmod(s, F.lit(86_400)).cast("int")
    day = F.date_from_unix_date(F.floor(s / 86_400).cast("int"))
    return day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), clock.cast("decimal(18,6)"))


def month_or_default(ts, default: int = 1) -> Column:
    """Month of a typed timestamp, or ``default`` when it is null."""
    return F.coalesce(F.month(_col(ts)), F.lit(default))


def year_month_key(c) -> Column:
    """Cut the day and time off: '2016-1-5 08:00:00' becomes '2016-1'."""
    return F.regexp_replace(_col(c), DAY_AND_CLOCK_TIME, "")


def month_label(c, year: int = 2016) -> Column:
    """Replace 'Y-m' by the month's English name, for m = 12 down to 1, as a chain of replacements.

    Because 12, 11 and 10 are replaced first, '2016-10' becomes 'OCTOBER' and not 'JANUARY0'; an
    out-of-range '2016-13' still becomes 'JANUARY3', and padded '2016-03' is left alone.
    """
    out = _col(c)
    for m in range(12, 0, -1):
        out = F.replace(out, F.lit(f"{year}-{m}"), F.lit(MONTH_NAMES[m - 1]))
    return out
