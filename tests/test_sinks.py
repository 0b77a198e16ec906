"""Writers are idempotent: reruns add nothing and upserts replace."""

from pyspark.sql import functions as F

from fraudlens.plans import maintenance
from fraudlens.sources import sinks


def test_audit_backfill_rerun_adds_nothing(spark, small, tmp_path):
    audit, trig = str(tmp_path / "audit"), str(tmp_path / "triggers")
    first = maintenance.run_audit_backfill(spark, small, audit, trig).count()
    assert first > 0
    assert spark.read.parquet(audit).count() == first
    n_trig = spark.read.parquet(trig).count()
    assert maintenance.run_audit_backfill(spark, small, audit, trig).count() == 0
    assert spark.read.parquet(audit).count() == first
    assert spark.read.parquet(trig).count() == n_trig
    assert "transaction_date" in spark.read.parquet(audit).columns
    expected = maintenance.audit_backfill(spark, small).count()
    assert expected == first


def test_snapshot_upsert_replaces(spark, small, tmp_path):
    root = str(tmp_path / "history")
    maintenance.run_feature_snapshot_job(spark, small, root)
    once = sinks.read_current(spark, root)
    maintenance.run_feature_snapshot_job(spark, small, root)
    twice = sinks.read_current(spark, root)
    assert once.count() == twice.count() > 0
    assert twice.groupBy("user_id", "snapshot_time").count().where(F.col("count") > 1).count() == 0


def test_history_merge_is_repeatable(spark, small, tmp_path):
    a = maintenance.feature_history_merge(spark, small)
    assert sorted(map(tuple, a.collect()), key=str) == sorted(
        map(tuple, maintenance.feature_history_merge(spark, small).collect()), key=str)
    root = str(tmp_path / "merged")
    maintenance.run_feature_history_merge(spark, small, root)
    assert sinks.read_current(spark, root).count() == a.count()


def test_publish_writers_are_idempotent(spark, small, tmp_path):
    from fraudlens.plans import publish

    n = publish.run_encode_score_json(spark, small, folder=str(tmp_path / "topic"))
    assert n == spark.read.parquet(f"{small}/payment_events.parquet").select("transaction_id").distinct().count()
    first = publish.run_high_risk_log(spark, small, str(tmp_path / "high")).count()
    assert publish.run_high_risk_log(spark, small, str(tmp_path / "high")).count() == 0
    assert spark.read.parquet(str(tmp_path / "high")).count() == first
    rej = publish.run_validate_transactions(spark, small, str(tmp_path / "rejects")).count()
    assert rej > 0 and publish.run_validate_transactions(spark, small, str(tmp_path / "rejects")).count() == 0
    c1 = publish.run_message_ingest(spark, small, str(tmp_path / "valid"), str(tmp_path / "quarantine"))
    c2 = publish.run_message_ingest(spark, small, str(tmp_path / "valid"), str(tmp_path / "quarantine"))
    assert c1["valid_appended"] == c1["valid"] and c2["valid_appended"] == 0 and c2["invalid_appended"] == 0
    root = str(tmp_path / "store")
    publish.run_online_feature_publish(spark, small, root)
    publish.run_online_feature_publish(spark, small, root)
    store = sinks.read_current(spark, root)
    assert store.count() == store.select("user_id").distinct().count()
    croot = str(tmp_path / "audit")
    publish.run_audit_compaction(spark, small, croot)
    compacted = sinks.read_current(spark, croot)
    assert compacted.count() == compacted.select("transaction_id").distinct().count()
    assert "transaction_date" in compacted.columns
