"""Jobs that maintain the audit tables and the feature history.

Each job has a read-only form returning the rows it would write, and a
``run_*`` form that writes them idempotently to the given table paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators.scoring import score_core, usd_transactions
from fraudlens.operators.snapshots import copies_in_window, merge_history, snapshot_features, snapshot_series
from fraudlens.plans.sql_statements import CORE_CTE, TX_USD_CTE, with_ctes
from fraudlens.plans.scoring import CORE_INPUTS, extended_scored, load_usd
from fraudlens.schemas import SNAPSHOT_FEATURE_COLUMNS
from fraudlens.session import epoch_ms, ts_lit
from fraudlens.sources import sinks, tables
from fraudlens.streaming import batches

HISTORY_START = "2026-05-02 00:00:00"
SNAPSHOT_INPUTS = ["amount", "currency", "country_code", "recipient_country", "merchant_id", "device_id"]
AUDIT_COLUMNS = ["transaction_id", "user_id", "amount", "currency", "payment_rail", "country_code",
                 "transaction_time", "fraud_score", "risk_level", "decision", "rules_triggered"]


def backfill_rows(spark: SparkSession, tables_dir: str, audit: DataFrame | None = None) -> DataFrame:
    audit = tables.scored_transactions(spark, tables_dir) if audit is None else audit
    tx = load_usd(spark, tables_dir, CORE_INPUTS + ["payment_rail"]).where(
        F.col("currency").isNotNull() & F.col("country_code").isNotNull())
    missing = tx.join(audit.select("transaction_id"), "transaction_id", "left_anti")
    return (score_core(missing)
            .withColumn("transaction_time", F.timestamp_millis("event_time"))
            .select(*AUDIT_COLUMNS))


def audit_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived transactions missing from the audit table, scored with the core rules."""
    return backfill_rows(spark, tables_dir)


def trigger_rows(scored: DataFrame, rule_version: str = C.DEFAULT_RULE_VERSION,
                 triggered_at=C.DEFAULT_AS_OF) -> DataFrame:
    """One rule trigger row per fired rule of each scored transaction."""
    details = F.to_json(F.struct(F.col("amount_usd").cast("string").alias("amount_usd"),
                                 F.col("fraud_score").cast("string").alias("fraud_score")))
    return scored.select(
        "transaction_id", F.explode("rules_triggered").alias("rule_name"),
        F.lit(rule_version).alias("rule_version"), details.alias("trigger_details"),
        ts_lit(triggered_at).alias("triggered_at"))


def run_audit_backfill(spark: SparkSession, tables_dir: str, audit_path: str, triggers_path: str) -> DataFrame:
    """Append missing transactions to the audit table at ``audit_path`` (partitioned
    by transaction date) and their fired rules to ``triggers_path``. A rerun
    appends nothing. Returns the appended audit rows."""
    audit = tables.scored_transactions(spark, tables_dir).select("transaction_id")
    if sinks._exists(spark, audit_path):
        audit = audit.unionByName(spark.read.parquet(audit_path).select("transaction_id"))
    tx = load_usd(spark, tables_dir, CORE_INPUTS + ["payment_rail"]).where(
        F.col("currency").isNotNull() & F.col("country_code").isNotNull())
    scored = score_core(tx.join(audit, "transaction_id", "left_anti")) \
        .withColumn("transaction_time", F.timestamp_millis("event_time"))
    from fraudlens.session import stage_table
    scored = stage_table(scored.select(*AUDIT_COLUMNS, "amount_usd"), "audit-backfill")
    # a rerun skips transactions that have an audit row, so their triggers must be there before it
    sinks.write_rule_triggers(spark, trigger_rows(scored), triggers_path)
    return sinks.write_audit_rows(spark, scored.select(*AUDIT_COLUMNS), audit_path)


def rule_trigger_rows(spark: SparkSession, tables_dir: str, rule_version: str = C.DEFAULT_RULE_VERSION,
                      triggered_at=C.DEFAULT_AS_OF) -> DataFrame:
    """One audit log row per rule fired under the extended rules."""
    return trigger_rows(extended_scored(spark, tables_dir), rule_version, triggered_at)


def run_rule_triggers(spark: SparkSession, tables_dir: str, audit_path: str, triggers_path: str) -> DataFrame:
    """Append trigger rows for transactions present in the audit table only."""
    rows = rule_trigger_rows(spark, tables_dir)
    present = spark.read.parquet(audit_path).select("transaction_id").distinct()
    return sinks.write_rule_triggers(spark, rows.join(present, "transaction_id", "left_semi"), triggers_path)


def feature_snapshot_job(spark: SparkSession, tables_dir: str, snapshot_time=C.DEFAULT_AS_OF) -> DataFrame:
    """Each active user's eight snapshot features at ``snapshot_time``."""
    at = epoch_ms(snapshot_time)
    events = copies_in_window(tables.payment_events(spark, tables_dir), at - C.WINDOW_30D_MS, at)
    return snapshot_features(usd_transactions(events, tables.fx_rates(spark, tables_dir), SNAPSHOT_INPUTS), at)


def run_feature_snapshot_job(spark: SparkSession, tables_dir: str, history_root: str,
                             snapshot_time=C.DEFAULT_AS_OF) -> str:
    """Upsert the snapshot batch into the versioned feature history at ``history_root``."""
    rows = feature_snapshot_job(spark, tables_dir, snapshot_time)
    return sinks.upsert_table(spark, rows, history_root, ["user_id", "snapshot_time"])


def feature_history_merge(spark: SparkSession, tables_dir: str, snapshot_time=C.DEFAULT_AS_OF) -> DataFrame:
    """The feature history with a new snapshot batch merged in (newest values win)."""
    new_rows = feature_snapshot_job(spark, tables_dir, snapshot_time)
    return merge_history(tables.feature_snapshots(spark, tables_dir), new_rows)


def run_feature_history_merge(spark: SparkSession, tables_dir: str, history_root: str,
                              snapshot_time=C.DEFAULT_AS_OF) -> str:
    """Write the merged history as a new version of the table at ``history_root``."""
    return sinks.replace_table(spark, feature_history_merge(spark, tables_dir, snapshot_time), history_root)


def feature_history_rebuild(spark: SparkSession, tables_dir: str, first=HISTORY_START, last=C.DEFAULT_AS_OF,
                            every_ms: int = C.DAY_MS) -> DataFrame:
    """The snapshots of all active users for each day from ``first`` to ``last``,
    from one pass over the archive's rows since 30 days before ``first``."""
    start, end = epoch_ms(first), epoch_ms(last)
    events = copies_in_window(tables.payment_events(spark, tables_dir), start - C.WINDOW_30D_MS, end)
    return snapshot_series(usd_transactions(events, tables.fx_rates(spark, tables_dir), SNAPSHOT_INPUTS), start, end, every_ms)


def run_feature_history_rebuild(spark: SparkSession, tables_dir: str, history_root: str, first=HISTORY_START,
                                last=C.DEFAULT_AS_OF, every_ms: int = C.DAY_MS) -> DataFrame:
    """Write these snapshots to the daily history at ``history_root`` and return the whole history.

    Later days are added by a run that starts at the first missing one. A day that
    is built again, say for records that came late, replaces the stored one."""
    run = max(batches.commits(spark, history_root), default=-1) + 1
    batches.write_batch(feature_history_rebuild(spark, tables_dir, first, last, every_ms), history_root, run)
    return read_feature_history(spark, history_root)


def read_feature_history(spark: SparkSession, history_root: str) -> DataFrame:
    """The daily history, each snapshot time as its newest run left it."""
    stored = batches.read_batches(spark, history_root)
    newest = stored.groupBy("snapshot_time").agg(F.max("batch_id").alias("batch_id"))
    return stored.join(newest, ["snapshot_time", "batch_id"]).select("user_id", "snapshot_time", *SNAPSHOT_FEATURE_COLUMNS)


# --------------------------------------------------------------------------
# The same results stated as plain SQL, for checking the jobs above.
# --------------------------------------------------------------------------
AUDIT_BACKFILL_SQL = with_ctes(CORE_CTE, """
SELECT transaction_id, user_id, amount, currency, payment_rail, country_code, make_timestamp(event_time * 1000)
       AS transaction_time, fraud_score, risk_level, decision, rules_triggered
FROM core WHERE currency IS NOT NULL AND country_code IS NOT NULL
  AND transaction_id NOT IN (SELECT transaction_id FROM scored_transactions)""")


def _snapshots_sql(at, source="txu", key="user_id"):
    return with_ctes(TX_USD_CTE, f"""
SELECT user_id, make_timestamp({at} * 1000) AS snapshot_time,
  CAST(count(*) FILTER (WHERE event_time > {at} - 3600000) AS INTEGER) AS txn_count_1h,
  CAST(count(*) FILTER (WHERE event_time > {at} - 86400000) AS INTEGER) AS txn_count_24h,
  CAST(count(*) FILTER (WHERE event_time > {at} - 604800000) AS INTEGER) AS txn_count_7d,
  CAST(CAST(sign(sum(amount_usd * 100) FILTER (WHERE event_time > {at} - 604800000))
    * ((2 * abs(CAST(sum(amount_usd * 100) FILTER (WHERE event_time > {at} - 604800000) AS HUGEINT))
        + count(*) FILTER (WHERE event_time > {at} - 604800000))
       // (2 * count(*) FILTER (WHERE event_time > {at} - 604800000))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
    AS txn_amount_avg_7d,
  max(amount_usd) AS txn_amount_max_30d,
  CAST(count(DISTINCT merchant_id) FILTER (WHERE event_time > {at} - 86400000) AS INTEGER) AS unique_merchants_24h,
  CAST(count(DISTINCT device_id) AS INTEGER) AS unique_devices_30d,
  CAST(round(CAST(count(*) FILTER (WHERE recipient_country IS NOT NULL AND (country_code IS NULL
        OR recipient_country <> country_code)) AS DECIMAL(20,0)) / count(*), 4) AS DECIMAL(5,4)) AS cross_border_ratio_30d
FROM {source} WHERE event_time > {at} - 2592000000 AND event_time <= {at} GROUP BY {key}""")


FEATURE_SNAPSHOT_JOB_SQL = _snapshots_sql(1780272000000)
FEATURE_HISTORY_REBUILD_SQL = _snapshots_sql(
    "day", "txu, range(1777680000000, 1780272000001, 86400000) AS days(day)", "user_id, day")
FEATURE_HISTORY_MERGE_SQL = "WITH n AS (" + FEATURE_SNAPSHOT_JOB_SQL.replace("WITH ", "WITH ", 1) + """)
SELECT user_id, snapshot_time, txn_count_1h, txn_count_24h, txn_count_7d, txn_amount_avg_7d, txn_amount_max_30d,
       unique_merchants_24h, unique_devices_30d, cross_border_ratio_30d
FROM feature_snapshots f
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.user_id = f.user_id AND n.snapshot_time = f.snapshot_time)
UNION ALL SELECT * FROM n"""
