"""Parsing of numbers and labels delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction (or a fraction alone),
# and an optional exponent.  Checked before casting, because Spark's cast also accepts
# forms such as '1d', 'NaN' or 'Infinity' that must read as missing here.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Leading or trailing white space, Unicode-aware so no-break spaces are trimmed too.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space (including no-break spaces)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def parse_decimal(c: Column) -> Column:
    """Text -> double: trimmed decimal text is its number, anything else (or NULL) is NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.cast("double"))


def parse_integer(c: Column) -> Column:
    """Text -> int: trimmed integer text that fits an int is its number, anything else NULL."""
    t = strip_spaces(c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def nan_to_null(c: Column) -> Column:
    """Floating NaN -> NULL, so NaN never wins a comparison or feeds an average."""
    return F.when(~F.isnan(c), c)


def churn_label(c: Column) -> Column:
    """Churn text -> 1 for exactly 'Yes', 0 for exactly 'No', otherwise NULL."""
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0))
