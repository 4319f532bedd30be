"""Ratios and their display form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holds_ratio(holds: Column, copies: Column) -> Column:
    """Holds per copy as a double; NULL when there are no copies."""
    return F.try_divide(holds.cast("double"), F.nullif(copies, F.lit(0)).cast("double"))


def display_ratio(ratio: Column) -> Column:
    """Round to two decimals by the exact binary value of the double.

    ``format_number`` formats the exact value, so 125/40 (3.12499...) shows
    3.12 where ``round`` would give 3.13.
    """
    return F.regexp_replace(F.format_number(ratio, 2), ",", "").cast("double")
