"""Collapsing repeated deliveries of the transaction archive.

The archive repeats rows in two ways: consumer replays copy a row exactly
(same source partition and offset) and producer retries resend a transaction
with a new offset and a later arrival time. The kept copy of a transaction is
its earliest arrival, then lowest partition, then lowest offset.

Both steps are aggregations with a map-side partial stage, so a transaction
with a huge number of copies is combined before the shuffle instead of
landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.schemas import TRANSACTION_COLUMNS

ARRIVAL_ORDER = ("received_at", "source_partition", "source_offset")


def keep_first(df: DataFrame, key: Sequence[str], order: Sequence[str],
               columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the row least in ``order`` (nulls in order sort last)."""
    key = list(key)
    columns = [c for c in (columns or df.columns) if c not in key]
    order_struct = F.struct(*[F.col(c) for c in order])
    packed = (df.groupBy(*key)
              .agg(F.min_by(F.struct(*[F.col(c) for c in columns]), order_struct).alias("_row")))
    return packed.select(*key, *[F.col("_row")[c].alias(c) for c in columns])


def transactions(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """TX: one row per transaction_id with ``columns`` (default: the 20
    transaction fields) taken from its earliest-arriving copy.

    Naming only the needed columns keeps the scan and the shuffle narrow:
    the kept copy is packed into the aggregation buffer, so every column
    listed here is read and shuffled.
    """
    cols = list(TRANSACTION_COLUMNS) if columns is None else \
        ["transaction_id"] + [c for c in dict.fromkeys(["user_id", "event_time", *columns]) if c != "transaction_id"]
    return keep_first(events, ["transaction_id"], ARRIVAL_ORDER,
                      cols + [c for c in ARRIVAL_ORDER if c not in cols])


DEDUPE_LEAD_COLUMNS = ["transaction_id", "user_id", "event_time", "source_partition", "source_offset",
                       "received_at", "copies", "records"]


def dedupe_report(events: DataFrame) -> DataFrame:
    """The kept copy of every transaction, all its columns, with ``copies``
    (all rows) and ``records`` (distinct partition/offset pairs).

    Rows sharing a partition and offset are exact copies, so the first step
    folds them into one record with its multiplicity; the second step picks
    the earliest record per transaction. Both are aggregations with a partial
    stage, so a transaction with very many copies is folded map-side.
    """
    key = ["transaction_id", "source_partition", "source_offset"]
    cols = [c for c in events.columns if c not in key]
    records = (events.groupBy(*key)
               .agg(F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in cols]))
    order_struct = F.struct(*[F.col(c) for c in ARRIVAL_ORDER])
    kept = records.groupBy("transaction_id").agg(
        F.min_by(F.struct(*[F.col(c) for c in cols + ["source_partition", "source_offset"]]),
                 order_struct).alias("_row"),
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("records"))
    rest = [c for c in events.columns if c not in DEDUPE_LEAD_COLUMNS]
    return kept.select(
        "transaction_id", "_row.user_id", "_row.event_time", "_row.source_partition", "_row.source_offset",
        "_row.received_at", "copies", "records", *[F.col(f"_row.{c}").alias(c) for c in rest])
