"""Point-in-time per-user feature snapshots and the feature history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import cross_border
from fraudlens.schemas import SNAPSHOT_FEATURE_COLUMNS
from fraudlens.session import stage_table

#: Transactions of a series that one task works on; a very busy user's stay together.
TASK_ROWS = 100_000


def copies_in_window(events: DataFrame, after_ms: int, until_ms: int) -> DataFrame:
    """All copies of the transactions that have a copy in (after, until].

    The copy kept by deduplication is one of them, so a snapshot of the window
    needs no other rows: the ids come from a scan with the time filter pushed
    down, and only their copies are shuffled to be deduplicated.
    """
    t = F.col("event_time")
    ids = events.where((t > F.lit(after_ms)) & (t <= F.lit(until_ms))).select("transaction_id").distinct()
    return events.join(ids, "transaction_id", "left_semi")


def snapshot_features(tx_usd: DataFrame, snapshot_ms: int) -> DataFrame:
    """Each active user's eight features at ``snapshot_ms``, over (S - W, S].

    One filtered aggregation over deduplicated transactions: counts and sums are
    combined map-side, and the distinct counts are planned as a two-level
    aggregation on (user, value).
    """
    t = F.col("event_time")
    s = F.lit(snapshot_ms)

    def within(w: int) -> Column:
        return t > s - F.lit(w)

    usd = F.col("amount_usd")
    rows = tx_usd.where((t > s - F.lit(C.WINDOW_30D_MS)) & (t <= s))
    agg = rows.groupBy("user_id").agg(
        F.count_if(within(C.WINDOW_1H_MS)).cast("int").alias("txn_count_1h"),
        F.count_if(within(C.WINDOW_24H_MS)).cast("int").alias("txn_count_24h"),
        F.count_if(within(C.WINDOW_7D_MS)).cast("int").alias("txn_count_7d"),
        F.sum(F.when(within(C.WINDOW_7D_MS), usd)).alias("_sum7"),
        F.max(usd).alias("txn_amount_max_30d"),
        F.count_distinct(F.when(within(C.WINDOW_24H_MS), F.col("merchant_id"))).cast("int")
        .alias("unique_merchants_24h"),
        F.count_distinct(F.col("device_id")).cast("int").alias("unique_devices_30d"),
        F.count_if(cross_border(F.col("country_code"), F.col("recipient_country"))).alias("_cb"),
        F.count(F.lit(1)).alias("_n"))
    return _rounded(agg, F.timestamp_millis(s))


def _rounded(agg: DataFrame, snapshot_time: Column) -> DataFrame:
    # The stored columns of a snapshot from its counts and sums.
    return agg.select(
        "user_id", snapshot_time.alias("snapshot_time"),
        "txn_count_1h", "txn_count_24h", "txn_count_7d",
        F.when(F.col("txn_count_7d") > 0, F.round(F.col("_sum7") / F.col("txn_count_7d"), 2))
        .cast("decimal(18,2)").alias("txn_amount_avg_7d"),
        F.col("txn_amount_max_30d").cast("decimal(18,2)").alias("txn_amount_max_30d"),
        "unique_merchants_24h", "unique_devices_30d",
        F.round(F.col("_cb").cast("decimal(20,0)") / F.col("_n"), 4).cast("decimal(5,4)")
        .alias("cross_border_ratio_30d"))


def snapshot_series(tx_usd: DataFrame, first_ms: int, last_ms: int, every_ms: int) -> DataFrame:
    """``snapshot_features`` at ``first_ms`` and every ``every_ms`` after it, up to ``last_ms``.

    A transaction counts from the first snapshot at or after it to the last one less
    than a window later. What a user's transactions between two snapshots add is
    summed first, and only these sums are spread over the snapshots. A merchant or
    device counts until its window ends or the user meets it again, so each snapshot
    counts it once.

    Tasks hold the snapshots of their users, many times what they read. So users are
    dealt to tasks by the number of transactions, not by the bytes that are shuffled.
    """
    last = (last_ms - first_ms) // every_ms

    def number(ms: Column) -> Column:
        """The last snapshot at or before a time."""
        return F.floor((ms - F.lit(first_ms)) / F.lit(every_ms)).cast("int")

    def until(window_ms: int) -> Column:
        return F.least(number(F.col("event_time") + F.lit(window_ms - 1)), F.lit(last))

    start = F.greatest(number(F.col("event_time") + F.lit(every_ms - 1)), F.lit(0))
    rows = tx_usd.select(
        "user_id", "merchant_id", "device_id", "amount_usd", start.alias("start"), until(C.WINDOW_1H_MS).alias("end_1h"),
        until(C.WINDOW_24H_MS).alias("end_24h"), until(C.WINDOW_7D_MS).alias("end_7d"), until(C.WINDOW_30D_MS).alias("end"),
        cross_border(F.col("country_code"), F.col("recipient_country")).alias("abroad")).where("start <= end")
    rows = stage_table(rows, "series-rows")
    rows = rows.repartition(math.ceil(max(rows.count(), 1) / TASK_ROWS), "user_id")

    def met(value: str, end: str, count: str) -> DataFrame:
        """How many merchants or devices count from one snapshot to another."""
        last_met = rows.where(F.col(value).isNotNull() & (F.col("start") <= F.col(end))).groupBy("user_id", value, "start").agg(F.max(end).alias("end"))
        again = F.lead("start").over(Window.partitionBy("user_id", value).orderBy("start"))
        return last_met.withColumn("end", F.least("end", again - 1)).groupBy("user_id", "start", "end").agg(F.count(F.lit(1)).alias(count))

    sums = rows.groupBy("user_id", "start", "end_1h", "end_24h", "end_7d", "end").agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount_usd").alias("usd"), F.max("amount_usd").alias("most"), F.count_if("abroad").alias("abroad"))
    parts = sums.unionByName(met("merchant_id", "end_24h", "merchants"), allowMissingColumns=True).unionByName(
        met("device_id", "end", "devices"), allowMissingColumns=True)
    spread = parts.withColumn("snapshot", F.explode(F.sequence("start", "end")))

    def total(column: str, end: str = "end") -> Column:
        return F.coalesce(F.sum(F.when(F.col("snapshot") <= F.col(end), F.col(column))), F.lit(0))

    agg = spread.groupBy("user_id", "snapshot").agg(
        total("n", "end_1h").cast("int").alias("txn_count_1h"), total("n", "end_24h").cast("int").alias("txn_count_24h"),
        total("n", "end_7d").cast("int").alias("txn_count_7d"), total("usd", "end_7d").cast("decimal(28,2)").alias("_sum7"),
        F.max("most").alias("txn_amount_max_30d"), total("merchants").cast("int").alias("unique_merchants_24h"),
        total("devices").cast("int").alias("unique_devices_30d"), total("abroad").alias("_cb"), total("n").alias("_n"))
    return _rounded(agg, F.timestamp_millis(F.lit(first_ms) + F.col("snapshot").cast("long") * F.lit(every_ms)))


def merge_history(history: DataFrame, new_rows: DataFrame) -> DataFrame:
    """History rows whose (user, snapshot time) is not in the new batch, plus
    the new batch. Rows without a snapshot time never match and are kept."""
    cols = ["user_id", "snapshot_time", *SNAPSHOT_FEATURE_COLUMNS]
    keys = new_rows.select("user_id", "snapshot_time").distinct()
    kept = history.select(*cols).join(keys, ["user_id", "snapshot_time"], "left_anti")
    return kept.unionByName(new_rows.select(*cols))
