"""Aggregate helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_double(col: Column) -> Column:
    """Mean as a double computed from the exact sum, so decimal inputs are not
    rounded to the decimal average's scale first."""
    return F.sum(col).cast("double") / F.count(col).cast("double")
