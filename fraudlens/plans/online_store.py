"""The online feature store, kept current by writing only the entries that changed.

The store is a table of changes, one batch for each sync, beside a merged table
that takes them up from time to time. A lookup takes a user's newest entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.operators.scoring import usd_transactions
from fraudlens.plans.features import ONLINE_FEATURE_PUBLISH_SQL, latest_features
from fraudlens.plans.scoring import ENRICH_INPUTS
from fraudlens.session import epoch_ms, stage_table
from fraudlens.sources import tables
from fraudlens.streaming import batches

SYNC_SINCE = "2026-05-30 00:00:00"


def changed_entries(events: DataFrame, rates: DataFrame, since_us: int | None, until_us: int | None = None) -> DataFrame:
    """Entries that the rows received after ``since_us`` and up to ``until_us`` made new or different.

    Only users with such a row are looked at. The copy of a transaction that counts is
    its first to arrive, so what the store knew before is the part of today's
    transactions that had arrived by then. Rows without an arrival time are ignored.
    """
    arrival = F.unix_micros("received_at")
    known = events.where(F.col("received_at").isNotNull() if until_us is None else arrival <= F.lit(until_us))
    if since_us is None:
        return latest_features(usd_transactions(known, rates, ENRICH_INPUTS))
    users = known.where(arrival > F.lit(since_us)).select(F.col("user_id").alias("active")).distinct()
    tx = usd_transactions(known, rates, [*ENRICH_INPUTS, "received_at"])
    tx = stage_table(tx.join(users, F.col("user_id").eqNullSafe(F.col("active")), "left_semi"), "active-users")
    now, before = latest_features(tx), latest_features(tx.where(arrival <= F.lit(since_us)))
    return now.exceptAll(before)


def online_store_sync(spark: SparkSession, tables_dir: str, since=SYNC_SINCE, until=None) -> DataFrame:
    """The users whose online features changed between two times of arrival, with their entry at the later one."""
    return changed_entries(tables.payment_events(spark, tables_dir), tables.fx_rates(spark, tables_dir), epoch_ms(since) * 1000,
                           None if until is None else epoch_ms(until) * 1000)


def run_online_store_sync(spark: SparkSession, tables_dir: str, store_root: str, until=None) -> int:
    """Write the entries that changed since the last sync to the store; returns their number.

    Each batch is tagged with the time up to which it knows arrivals, and the next one
    starts there. The first writes every user; one without new arrivals writes nothing."""
    events = tables.payment_events(spark, tables_dir)
    until_us = events.agg(F.max(F.unix_micros("received_at"))).first()[0] if until is None else epoch_ms(until) * 1000
    done = batches.commits(spark, f"{store_root}/changes")
    since_us = int(done[max(done)].tag) if done else None
    if until_us is None or (since_us is not None and until_us <= since_us):
        return 0
    batch = max(done, default=-1) + 1
    batches.write_batch(changed_entries(events, tables.fx_rates(spark, tables_dir), since_us, until_us), f"{store_root}/changes", batch, tag=str(until_us))
    return batches.read_committed(spark, f"{store_root}/changes", only=batch).count()


def read_online_store(spark: SparkSession, store_root: str) -> DataFrame:
    """Every user's newest entry: the merged table and the changes since."""
    merged = max(batches.commits(spark, f"{store_root}/merged"), default=-1)
    later = [path for batch, path in batches.committed_paths(spark, f"{store_root}/changes").items() if batch > merged and path]
    parts = [batches.read_paths(spark, f"{store_root}/changes", later)] if later else []
    if merged >= 0:
        parts.append(batches.read_committed(spark, f"{store_root}/merged", only=merged))
    if not parts:
        raise FileNotFoundError(store_root)
    return batches.latest_per_key(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), ["user_id"])


def merge_online_store(spark: SparkSession, store_root: str) -> None:
    """Merge the changes so far into one table, so that lookups read fewer files. No entry changes."""
    newest = max(batches.commits(spark, f"{store_root}/changes"), default=None)
    if newest is not None:
        batches.write_batch(read_online_store(spark, store_root), f"{store_root}/merged", newest)


# The entries at two times stated as plain SQL, for checking the job above.
def _entries_sql(condition):
    return ONLINE_FEATURE_PUBLISH_SQL.replace(
        "WITH ", f"WITH payment_events AS (SELECT * FROM main.payment_events WHERE {condition}), ", 1)


ONLINE_STORE_SYNC_SQL = f"""
SELECT * FROM ({_entries_sql("received_at IS NOT NULL")})
EXCEPT ALL SELECT * FROM ({_entries_sql("epoch_us(received_at) <= 1780099200000000")})"""
