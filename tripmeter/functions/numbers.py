"""Reading numbers from raw trip text.

Three rules exist side by side, because the trip job has been written three ways:

* *lenient* (the raw-text job): spaces trimmed, plain or exponent decimals, ``NaN`` and
  ``Infinity``; anything else is null.
* *typed* (the published typed layout): integers must be an optional sign and digits; floats a
  plain or exponent decimal or ``NaN``; no trimming.
* *zero-filled*: the typed rule, with 0 in place of null.

Each rule first checks the text against a pattern and only then casts, so that Spark's cast
(which also accepts forms like ``1.5d``) never decides what counts as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain or exponent decimal, with optional sign.
_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
DECIMAL_OR_SPECIAL = rf"^({_DECIMAL}|[+-]?NaN|[+-]?Infinity)\z"
DECIMAL_OR_NAN = rf"^({_DECIMAL}|[+-]?NaN)\z"
INTEGER = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c) -> Column:
    """Text trimmed of spaces, read as a decimal (NaN and Infinity allowed), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_OR_SPECIAL), t.try_cast("double"))


def truncated_int(c) -> Column:
    """``lenient_double`` truncated toward zero to a 32-bit integer; null when out of range."""
    return lenient_double(c).try_cast("int")


def typed_int(c) -> Column:
    """Exactly an optional sign and digits within 32-bit range, else null."""
    t = _col(c)
    return F.when(t.rlike(INTEGER), t.try_cast("int"))


def typed_float(c) -> Column:
    """A plain or exponent decimal, or NaN, as a 32-bit float, else null."""
    t = _col(c)
    return F.when(t.rlike(DECIMAL_OR_NAN), t.try_cast("float"))


def decimal_double(c) -> Column:
    """A plain or exponent decimal, or NaN, as a double, else null (no trimming)."""
    t = _col(c)
    return F.when(t.rlike(DECIMAL_OR_NAN), t.try_cast("double"))


def int_or_zero(c) -> Column:
    """``typed_int`` with 0 in place of null."""
    return F.coalesce(typed_int(c), F.lit(0))


def double_or_zero(c) -> Column:
    """``decimal_double`` with 0.0 in place of null; NaN stays NaN."""
    return F.coalesce(decimal_double(c), F.lit(0.0))


def above(value: Column, bound) -> Column:
    """``value > bound`` where NaN is never above anything (Spark orders NaN above all numbers)."""
    return (~F.isnan(value)) & (value > F.lit(bound))
