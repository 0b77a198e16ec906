"""Writers for batch jobs whose result goes to a table, a topic or a store.

Each ``run_*`` function computes its job's DataFrame and writes it with one of
the idempotent sinks in ``sources.sinks``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators import ingest, velocity
from fraudlens.plans import features, investigation, scoring
from fraudlens.session import stage_table
from fraudlens.sources import sinks, tables
from fraudlens.streaming.jobs import score_record_values


def run_encode_score_json(spark: SparkSession, tables_dir: str, topic: dict | None = None,
                          folder: str | None = None) -> int:
    """Publish every score record as JSON (no record key) to a Kafka topic or
    a folder; returns the number of records."""
    values = features.encode_score_json(spark, tables_dir).select(
        F.lit(None).cast("string").alias("key"), "value")
    sinks.publish_values(values, topic, folder)
    return spark.read.parquet(folder).count() if folder and not topic else values.count()


def run_high_risk_log(spark: SparkSession, tables_dir: str, path: str):
    """Append the HIGH and CRITICAL core scores to the high-risk log, once per transaction."""
    return sinks.append_new(spark, scoring.high_risk_scores(spark, tables_dir), path, ["transaction_id"])


def run_validate_transactions(spark: SparkSession, tables_dir: str, rejects_path: str):
    """Write transactions with violations to the rejects table (once per transaction)."""
    v = features.validate_transactions(spark, tables_dir)
    return sinks.write_rejects(spark, v.where(~F.col("is_valid")), rejects_path, ["transaction_id"])


def run_message_ingest(spark: SparkSession, tables_dir: str, valid_path: str, quarantine_path: str) -> dict:
    """Split topic records into typed transactions and the quarantine, append
    each once per (src_partition, src_offset), and count both."""
    parsed = ingest.parse_records(tables.payment_messages(spark, tables_dir))
    key = ["src_partition", "src_offset"]
    valid = sinks.append_new(spark, ingest.valid_transactions(parsed), valid_path, key)
    bad = sinks.append_new(spark, ingest.quarantine(parsed), quarantine_path, key)
    counts = parsed.agg(F.count_if("is_valid").alias("valid"), F.count_if(~F.col("is_valid")).alias("invalid")) \
        .collect()[0]
    return {"valid": counts["valid"], "invalid": counts["invalid"], "valid_appended": valid.count(),
            "invalid_appended": bad.count()}


def run_velocity_alert_corrections(spark: SparkSession, tables_dir: str, sent_path: str, topic: dict | None = None) -> int:
    """Send the velocity alerts that the live job missed, as the score records it
    would have sent, to a Kafka topic when given; returns their number.

    The records are kept at ``sent_path``, and an alert found there is not sent
    again. They are added last, so a run that fails in between sends them again
    rather than losing them.
    """
    missed = investigation.velocity_alert_corrections(spark, tables_dir).where("kind = 'MISSED'")
    hour_end = (F.unix_millis("window_start") + F.lit(C.HOUR_MS)).alias("event_time")
    values = score_record_values(velocity.alerts_as_scores(missed, hour_end)).withColumn(
        "transaction_id", F.get_json_object("value", "$.transaction_id"))
    if sinks._exists(spark, sent_path):
        values = values.join(spark.read.parquet(sent_path).select("transaction_id"), "transaction_id", "left_anti")
    # written once, so that what is sent and what is kept are the same records
    fresh = stage_table(values, "velocity-corrections")
    if topic:
        sinks.publish_values(fresh, topic)
    sinks.publish_values(fresh, None, sent_path)
    return fresh.count()


def run_online_feature_publish(spark: SparkSession, tables_dir: str, store_root: str) -> str:
    """Replace each user's entry in the versioned online feature store."""
    return sinks.upsert_table(spark, features.online_feature_publish(spark, tables_dir), store_root, ["user_id"])


def run_audit_compaction(spark: SparkSession, tables_dir: str, audit_root: str) -> str:
    """Rewrite the audit table, one row per transaction (its latest scoring),
    as a new version partitioned by transaction date."""
    from fraudlens.operators.audit import latest_per_transaction
    compacted = sinks.with_transaction_date(latest_per_transaction(tables.scored_transactions(spark, tables_dir)))
    return sinks.replace_table(spark, compacted, audit_root, ["transaction_date"])

