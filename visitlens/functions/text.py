"""Token cleaning for raw delimited records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a token: space, tab, line feed, carriage return,
# vertical tab and form feed.  Spark's plain trim() removes spaces only.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_token(c: str | Column) -> Column:
    """Remove surrounding white space, keep case; an empty result becomes NULL."""
    return F.nullif(F.btrim(_col(c), F.lit(WHITESPACE)), F.lit(""))


def remove_periods(c: str | Column) -> Column:
    """Remove every '.' from the text."""
    return F.replace(_col(c), F.lit("."), F.lit(""))


def has_line_break(c: str | Column) -> Column:
    return _col(c).rlike("[\\n\\r]")
