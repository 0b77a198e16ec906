"""Streaming jobs equal their batch counterparts, survive restarts and
replayed batches."""

import json
import os

from pyspark.sql import functions as F

from fraudlens.functions.money import with_usd
from fraudlens.operators import features as feat
from fraudlens.operators import ingest
from fraudlens.operators.scoring import score_extended
from fraudlens.plans.scoring import ENRICH_INPUTS, RULE_INPUTS, load_usd
from fraudlens.sources import tables
from fraudlens.sources.messages import MessageSource
from fraudlens.streaming import enrichment


def _batch_enriched(spark, d):
    raw = tables.payment_messages(spark, d)
    valid = ingest.first_record_per_transaction(ingest.valid_transactions(ingest.parse_records(raw)))
    rows = with_usd(valid, tables.fx_rates(spark, d)).select(*enrichment.ROW_COLUMNS)
    flags = feat.enrich(rows, need=set(feat.SIX_FEATURES) | set(feat.HISTORY_FLAGS), keep=RULE_INPUTS)
    return score_extended(flags)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_stream_enrichment_equals_batch(spark, medium):
    cols = ["transaction_id", *feat.SIX_FEATURES, *feat.HISTORY_FLAGS]
    stream = enrichment.stream_enrich(spark, medium)
    batch = _batch_enriched(spark, medium)
    assert _rows(stream, cols) == _rows(batch, cols)
    store = enrichment.stream_online_features(spark, medium)
    assert store.count() == batch.select("user_id").distinct().count()


T0 = 1_780_000_200_000 // 3_600_000 * 3_600_000


class Topic:
    """Made-up payment records, written to a folder one delivery at a time."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.sent = spark, str(folder), 0
        self.source = MessageSource(format="parquet", path=f"{folder}/*", options={"maxFilesPerTrigger": "1"})
        self.rates = spark.createDataFrame([("USD", 1)], "currency string, units int").select(
            "currency", F.col("units").cast("decimal(18,4)").alias("units_per_usd"))
        self.audit = spark.createDataFrame([], "transaction_id string")

    def send(self, *records):
        """Each record is (transaction id, user, minute of its event[, minute of its arrival])."""
        rows = []
        for tx, user, minute, *arrival in records:
            at = T0 + int((arrival or [minute])[0] * 60_000)
            value = {"transaction_id": tx, "user_id": user, "amount": 5, "currency": "USD",
                     "event_time": T0 + int(minute * 60_000)}
            rows.append((0, self.sent, at, user, json.dumps(value)))
            self.sent += 1
        df = self.spark.createDataFrame(rows, "p int, o long, at long, k string, v string")
        df.coalesce(1).select(F.col("p").alias("src_partition"), F.col("o").alias("src_offset"),
                              F.timestamp_millis("at").alias("broker_time"), F.col("k").alias("msg_key"),
                              F.col("v").alias("msg_value")).write.parquet(f"{self.folder}/{self.sent:06d}")


def test_outbound_feed_counts_archive_and_topic_together(spark, medium):
    feed = enrichment.stream_outbound_feed(spark, medium)
    got = feed.where("features IS NOT NULL").select("transaction_id", "features.*")
    topic = with_usd(ingest.first_record_per_transaction(ingest.valid_transactions(ingest.parse_records(
        tables.payment_messages(spark, medium)))), tables.fx_rates(spark, medium)).select(*enrichment.ROW_COLUMNS)
    archive = load_usd(spark, medium, [*ENRICH_INPUTS, "payment_rail"]).select(*enrichment.ROW_COLUMNS)
    everything = archive.join(topic, "transaction_id", "left_anti").unionByName(topic)
    want = feat.enrich(everything, need=feat.SIX_FEATURES).join(topic, "transaction_id", "left_semi").withColumn(
        "time_since_last_txn_sec", F.coalesce("time_since_last_txn_sec", F.lit(-1)))
    cols = ["transaction_id", *feat.SIX_FEATURES]
    assert _rows(got, cols) == _rows(want, cols)
    assert feed.count() == feed.select("transaction_id").distinct().count()


def test_late_rows_are_counted_per_operator(spark, tmp_path):
    topic = Topic(spark, tmp_path / "topic")
    day = 24 * 60
    topic.send(("a", "u", 1), ("b", "u", day), ("c", "u", 2 * day), ("d", "u", 3 * day), ("late", "u", 2, 4 * day),
               ("e", "u", 4 * day))
    flat = str(tmp_path / "tables")
    spark.read.parquet(f"{topic.folder}/*").write.parquet(f"{flat}/payment_messages.parquet")
    topic.rates.write.parquet(f"{flat}/fx_rates.parquet")
    counts = enrichment.stream_late_rows(spark, flat)
    assert counts.columns == ["query", "batch_id", "operator", "rows_dropped"]
    total = {(r["query"], r["operator"]): r["n"] for r in counts.groupBy("query", "operator").agg(
        F.sum("rows_dropped").alias("n")).collect()}
    assert total[("velocity_alerts", "dedupe")] == 1
    assert total[("hourly_summary", "dedupe")] == 1


def test_long_files_are_parsed_by_all_tasks(spark):
    # made-up records in one partition; every tenth is cut off
    value = F.format_string('{"transaction_id": "t%s", "user_id": "u", "amount": 5, "event_time": 1780272000000', "id")
    raw = spark.range(0, 200, 1, 1).select(
        (F.col("id") % 3).cast("int").alias("src_partition"), F.col("id").alias("src_offset"),
        F.when(F.col("id") % 10 == 0, value).otherwise(F.concat(value, F.lit("}"))).alias("msg_value"))
    parsed = ingest.parse_records(enrichment.shared_out(raw)).where("is_valid").select("transaction_id")
    after, before = parsed._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")
    assert "from_json" in after and "from_json" not in before
    assert {r[0] for r in parsed.collect()} == {f"t{i}" for i in range(200) if i % 10}
