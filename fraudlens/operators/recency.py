"""Newest-N lookups per group, the way time-descending indexes serve them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int,
          salt: Column | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """The first ``n`` rows of each ``by`` group under ``order``, numbered ``rank``.

    Two phases keep a dominant group (a whole risk level, rail or busy user)
    from landing in one task: first the top ``n`` within (group, salt bucket),
    which leaves at most ``n * buckets`` candidates per group, then the top
    ``n`` of those. Without ``by`` the planner's distributed top-k is used.
    """
    by = list(by)
    if not by:
        head = df.orderBy(*order).limit(n)
        return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    salt = salt if salt is not None else F.xxhash64(*df.columns)
    salted = df.withColumn("_salt", F.pmod(salt, F.lit(buckets)))
    first = (salted
             .withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order)))
             .where(F.col("_r") <= n).drop("_r", "_salt"))
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
            .where(F.col("rank") <= n))
