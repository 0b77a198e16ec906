"""As-of join: attach to each row the latest matching row strictly before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def latest_before(left: DataFrame, right: DataFrame, by: str, left_time_us: Column, right_time_us: Column,
                  value: Column, out: str = "_asof", slice_us: int = DAY_US,
                  carry: Sequence[str] = ()) -> DataFrame:
    """For each ``left`` row, the greatest ``value`` (a struct ordered by its
    fields, time first) among ``right`` rows of the same ``by`` key with a time
    strictly before the left row's; null when there is none.

    Both sides are unioned into one stream partitioned by (key, time slice),
    so a busy key is split by slice and no pairs are formed. The best value
    of earlier slices comes from a per-(key, slice) maximum and a running
    maximum over those summaries, joined back on (key, slice).
    """
    carry = list(carry)
    vtype = right.select(value.alias("_v")).schema["_v"].dataType
    lt = left.select(F.col(by).alias("_k"), left_time_us.cast("long").alias("_t"), F.lit(True).alias("_is_left"),
                     *carry, F.lit(None).cast(vtype).alias("_v"))
    rt = right.select(F.col(by).alias("_k"), right_time_us.cast("long").alias("_t"), F.lit(False).alias("_is_left"),
                      *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in carry], value.alias("_v"))
    s = lt.unionByName(rt).withColumn("_s", F.floor(F.col("_t") / F.lit(slice_us)).cast("long"))
    earlier = Window.partitionBy("_k", "_s").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    in_slice = s.withColumn("_best_in", F.max("_v").over(earlier)).where(F.col("_is_left"))
    slices = s.groupBy("_k", "_s").agg(F.max("_v").alias("_m"))
    before = slices.select("_k", "_s", F.max("_m").over(
        Window.partitionBy("_k").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)).alias("_best_before"))
    j = in_slice.join(before, ["_k", "_s"], "left")
    return j.select(F.col("_k").alias(by), *carry, F.greatest("_best_in", "_best_before").alias(out))
