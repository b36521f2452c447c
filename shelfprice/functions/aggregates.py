"""Aggregate expressions whose result does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfprice.functions.text import col_of

# Prices carry at most two decimals; summing them as decimals keeps sums and
# means exact, so a mean is the same however the rows are split into tasks.
SUM_TYPE = "decimal(24,6)"


def exact_sum(c: str | Column) -> Column:
    """Sum of a price column computed exactly, returned as double (null when no values)."""
    return F.sum(col_of(c).cast(SUM_TYPE)).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values of a price column, from an exact sum; null when none."""
    return F.try_divide(exact_sum(c), F.count(col_of(c)).cast("double"))
