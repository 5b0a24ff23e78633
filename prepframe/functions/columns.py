"""Null, finiteness and lenient-parsing expressions.

Statistics in this library run over *finite* values: NaN and infinities are
treated like missing cells, because Spark orders NaN above every number and
would otherwise pull it into quantiles and maxima.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trimming: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Spark's try_cast also accepts
# suffixes such as '1d' and words such as 'Infinity'; those are not numbers here.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: str | Column) -> Column:
    """True when the value is present, not NaN and not infinite."""
    x = _col(c).cast("double")
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def finite_double(c: str | Column) -> Column:
    """The value as a double when finite, else null."""
    return F.when(finite(c), _col(c).cast("double"))


def trim_ws(c: str | Column) -> Column:
    """Trim spaces, tabs and line breaks from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: str | Column, trim: bool = True) -> Column:
    """Empty text (after trimming, by default) becomes null."""
    x = trim_ws(c) if trim else _col(c)
    return F.when(x != F.lit(""), x)


def parse_number(c: str | Column, dtype: str = "double") -> Column:
    """Trimmed text read as a decimal number; anything else becomes null."""
    x = trim_ws(c)
    return F.when(x.rlike(NUMBER_PATTERN), x.try_cast(dtype))


def parse_decimal_comma(c: str | Column) -> Column:
    """Trim, turn every comma into a point, then read as a number."""
    return parse_number(F.translate(trim_ws(c), ",", "."))
