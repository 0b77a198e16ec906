"""Scoring latency over any period, from hourly summaries that can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.session import floor_ms, utc_day

#: Sketches of this size misplace a latency by less than 0.3% of all rows.
SKETCH_SIZE = 2000
PERIODS = ("day", "week", "month")


def hourly_latency(audit: DataFrame, target_ms: int = 200) -> DataFrame:
    """Per UTC hour and rail: rows with a latency, those below the target, and a sketch of all latencies."""
    hour = F.timestamp_millis(floor_ms(F.unix_millis("transaction_time"), C.HOUR_MS))
    latency = F.col("processing_latency_ms").cast("long")
    return (audit.where(latency.isNotNull()).groupBy(hour.alias("hour"), "payment_rail")
            .agg(F.count(F.lit(1)).alias("events"), F.count_if(latency < target_ms).alias("within_target"),
                 F.kll_sketch_agg_bigint(latency, SKETCH_SIZE).alias("latencies")))


def latency_by_period(summaries: DataFrame) -> DataFrame:
    """Merge hourly summaries, several of one hour included, into days, weeks from Monday and months."""
    day = utc_day(F.unix_millis("hour"))
    starts = [F.struct(F.lit(p).alias("period"), (day if p == "day" else F.trunc(day, p)).alias("period_start")) for p in PERIODS]
    merged = (summaries.withColumn("_p", F.explode(F.array(*starts))).groupBy("_p.period", "_p.period_start", "payment_rail")
              .agg(F.sum("events").alias("events"), F.sum("within_target").alias("within_target"), F.kll_merge_agg_bigint("latencies").alias("_all")))
    return merged.select("period", "period_start", "payment_rail", "events", "within_target",
                         (100 * F.col("within_target") >= 99 * F.col("events")).alias("meets_target"),
                         F.kll_sketch_get_quantile_bigint("_all", F.lit(0.99)).alias("p99_latency_ms"))
