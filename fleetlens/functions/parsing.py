"""Text-to-number parsing shared by ingest, streams and scoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number between blanks, optional sign and exponent; no comma decimals, no NaN or Infinity.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_blanks(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def parse_decimal(col: Column) -> Column:
    """Measure text -> double: ASCII blanks around it don't count (nor to the cast); empty, unparsable or NaN text gives NULL."""
    return F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))


def half_up(col: Column, places: int) -> Column:
    """Round half away from zero: the one rounding rule used for every reported figure."""
    return F.round(col, places)
