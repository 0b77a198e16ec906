"""Per-user counts in epoch-aligned clock hours (the batch velocity rule)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.session import floor_ms


def hourly_counts(tx: DataFrame) -> DataFrame:
    """One row per (user_id, window_start) with txn_count and distinct_devices.

    A plain aggregation: partial counts are combined before the shuffle, so a
    busy user costs one row per active hour after the map side.
    """
    return (tx.withColumn("_h", floor_ms(F.col("event_time"), C.HOUR_MS))
            .groupBy("user_id", "_h")
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.count_distinct("device_id").alias("distinct_devices"))
            .select("user_id", F.timestamp_millis("_h").alias("window_start"), "txn_count",
                    "distinct_devices"))


def velocity_alerts(tx: DataFrame, limit: int = C.VELOCITY_LIMIT) -> DataFrame:
    """Users with more than ``limit`` transactions in one clock hour."""
    counts = (tx.withColumn("_h", floor_ms(F.col("event_time"), C.HOUR_MS))
              .groupBy("user_id", "_h").agg(F.count(F.lit(1)).alias("txn_count")))
    return (counts.where(F.col("txn_count") > F.lit(limit))
            .select("user_id",
                    F.timestamp_millis("_h").alias("window_start"),
                    F.timestamp_millis(F.col("_h") + F.lit(C.HOUR_MS)).alias("window_end"),
                    "txn_count"))


def alerts_as_scores(alerts: DataFrame, *more: Column) -> DataFrame:
    """Velocity alerts in the shape of score rows (id ``velocity:<user>:<start ms>``), with ``more`` columns."""
    return alerts.select(
        F.concat(F.lit("velocity:"), F.col("user_id"), F.lit(":"),
                 F.unix_millis("window_start").cast("string")).alias("transaction_id"),
        "user_id",
        F.lit(C.HISTORY_RULE_WEIGHTS[C.RULE_VELOCITY]).cast("decimal(5,4)").alias("fraud_score"),
        F.lit("MEDIUM").alias("risk_level"),
        F.lit("CHALLENGE").alias("decision"),
        F.array(F.lit(C.RULE_VELOCITY)).alias("rules_triggered"), *more)
