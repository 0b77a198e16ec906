"""The enriched live job: rolling features and history rules on the stream.

Spark keeps each user's past as keyed state (see ``user_state``). A record waits
there until the watermark closes its five-minute slice, gets its features and flags
in event-time order, and is then scored. A trigger reads the state of the groups that
its users belong to. Records that come later than that are scored on arrival, so none
is lost.

The slices follow the event time or, for records stamped after their arrival,
the arrival time. A wrong clock can then not close the slices of other records.

Each trigger's rows are written once, committed by batch id (see ``batches``), and
all other outputs are made from what was written, so a replayed batch repeats nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens import config as C
from fraudlens.functions.money import with_usd
from fraudlens.functions.scoring import Rule, core_rules, history_rules
from fraudlens.operators import features as feat
from fraudlens.operators import ingest
from fraudlens.operators.scoring import rule_limits, with_scores
from fraudlens.plans.scoring import ENRICH_INPUTS, RULE_INPUTS, load_usd
from fraudlens.schemas import FEATURES_STRUCT, SCORE_RECORD_SCHEMA
from fraudlens.session import broadcast_if_small, stage_table
from fraudlens.sources import tables
from fraudlens.sources.messages import MessageSource, read_stream
from fraudlens.streaming import batches
from fraudlens.streaming.jobs import (LIVE_TRIGGER, REPLAY_TRIGGER, Outputs, _replay, _start, emit_scores,
                                      hourly_summary_stream, start_velocity_alerts, velocity_stream)
from fraudlens.streaming.metrics import TriggerLog, read_triggers
from fraudlens.streaming.user_state import OUTPUT, RECORD, GroupFeatures, packed, past_columns, pasts_by_group, with_group

ROW_COLUMNS = ["transaction_id", "user_id", "event_time", "amount_usd", "payment_rail",
               *[c for c in ENRICH_INPUTS if c not in ("amount", "currency")]]
# What a record carries through the state store; "amount_usd" goes as text, which keeps its type.
RECORD_TYPE = ("transaction_id string, user_id string, event_time long, amount_usd string, payment_rail string, country_code string, "
               "recipient_country string, is_first_device_txn boolean, account_age_days int")
ENRICHED_COLUMNS = ["transaction_id", "user_id", "event_time", "amount_usd", *feat.SIX_FEATURES,
                    *feat.HISTORY_FLAGS, "fraud_score", "risk_level", "decision", "rules_triggered"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
KEYED_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shared_out(raw: DataFrame) -> DataFrame:
    """Topic records dealt evenly to all tasks, before they are parsed.

    A source may consist of few long files or partitions, and a task reads one of them.
    Spark would move the parsing back before the exchange, with the filter on valid
    records, but moves nothing past an explode.
    """
    return raw.repartition("src_partition", "src_offset").withColumn("msg_value", F.explode(F.array("msg_value")))


def enriched_stream(raw: DataFrame, rates: DataFrame, rules: Sequence[Rule], archive: DataFrame | None = None,
                    delay: str = C.WATERMARK_DELAY, at_once: bool = False) -> DataFrame:
    """Valid topic records, each transaction once, with features and history flags.

    ``archive`` holds earlier transactions (``ROW_COLUMNS``) from which the users'
    state starts. With ``at_once``, records are released in the trigger that reads
    them, in the order of their events.
    """
    due = F.col("event_time") if at_once else F.least(F.col("event_time"), F.unix_millis("broker_time"))
    valid = with_usd(ingest.parse_records(shared_out(raw)).where("is_valid"), rates)
    timed = valid.withColumn("due", due).withColumn("clock", F.timestamp_millis("due")).withWatermark("clock", delay)
    carried = F.struct(*[F.col(c).cast("string").alias(c) if c == "amount_usd" else F.col(c)
                         for c in (f.split()[0] for f in RECORD_TYPE.split(", "))])
    records = past_columns(timed, archived=False, more=[
        F.coalesce("is_first_device_txn", F.lit(False)).alias("first_device"), F.col("src_partition").cast("long").alias("src_partition"),
        F.col("src_offset").cast("long").alias("src_offset"), "due", "clock", F.to_json(carried).alias("record")])
    records = with_group(packed(records, [c for c in RECORD.names if c != "record"], ["clock", "record"]))
    known = None if archive is None else pasts_by_group(past_columns(archive, archived=True)).groupBy("group")
    released = records.groupBy("group").transformWithState(
        GroupFeatures(rule_limits(rules), at_once), OUTPUT, "Append", "EventTime", known)
    return (released.withColumn("record", F.from_json("record", RECORD_TYPE)).select("record.*", *feat.SIX_FEATURES, *feat.HISTORY_FLAGS)
            .withColumn("amount_usd", F.col("amount_usd").cast("decimal(18,2)")))


def _write_outputs(scored: DataFrame, out: Outputs, batch_id: int, audit_ids: DataFrame, rules: Sequence[Rule],
                   model_version: str, score_topic: dict | None) -> None:
    features = F.struct(*[(F.coalesce(F.col(c), F.lit(-1)) if c == "time_since_last_txn_sec" else F.col(c))
                          .cast(FEATURES_STRUCT[c].dataType).alias(c) for c in feat.SIX_FEATURES])
    emit_scores(scored.withColumn("features", features), out, batch_id, score_topic, model_version)
    fresh = scored.join(audit_ids, "transaction_id", "left_anti")
    versions = F.create_map(*[F.lit(v) for r in rules for v in (r.name, r.version)])
    # Triggers before audit rows: an audit row says that its triggers are complete.
    batches.write_batch(fresh.select("transaction_id", "amount_usd", F.explode("rules_triggered").alias("rule_name"))
                        .select("transaction_id", "rule_name", versions[F.col("rule_name")].alias("rule_version"),
                                F.to_json(F.struct(F.col("amount_usd").cast("string").alias("amount_usd")))
                                .alias("trigger_details"), F.current_timestamp().alias("triggered_at")),
                        out.rule_triggers, batch_id)
    batches.write_batch(fresh.select(*ENRICHED_COLUMNS, F.timestamp_millis("event_time").alias("transaction_time")),
                        out.audit, batch_id)
    latest = (scored.groupBy("user_id")
              .agg(F.max_by(F.struct("transaction_id", "event_time", *feat.SIX_FEATURES),
                            F.struct("event_time", "transaction_id")).alias("_l"))
              .select("user_id", "_l.*"))
    batches.write_batch(latest, out.online_features, batch_id)


def start_keyed(stream: DataFrame, process, checkpoint: str, trigger: dict, name: str) -> StreamingQuery:
    """Start a query with keyed state, which needs a state store of its own kind."""
    conf = stream.sparkSession.conf
    before = conf.get(STATE_STORE)
    conf.set(STATE_STORE, KEYED_STATE_STORE)  # a query keeps the settings that it starts with
    try:
        return _start(stream, process, checkpoint, trigger, name)
    finally:
        conf.set(STATE_STORE, before)


def start_enriched_scoring(spark: SparkSession, source: MessageSource, rates: DataFrame, audit: DataFrame,
                           out: Outputs, trigger: dict = LIVE_TRIGGER, score_topic: dict | None = None,
                           rules: Sequence[Rule] | None = None, model_version: str = "rules-extended-v1",
                           archive: DataFrame | None = None, at_once: bool = False) -> StreamingQuery:
    """Start the enriched live job (see the module docstring).

    ``archive`` (``ROW_COLUMNS``) gives users their history when the job starts for
    the first time. ``at_once`` scores records in the trigger that reads them, which
    suits a topic read in one trigger.
    """
    rules = list(rules or core_rules() + history_rules())
    audit_ids = audit.select("transaction_id")

    def process(batch: DataFrame, batch_id: int) -> None:
        # the only reading of ``batch``: it runs the stateful operator
        batches.write_batch(with_scores(batch, rules).select(*ENRICHED_COLUMNS), out.enriched, batch_id)
        if batch_id not in batches.commits(spark, out.online_features):
            _write_outputs(batches.read_committed(spark, out.enriched, only=batch_id), out, batch_id, audit_ids, rules,
                           model_version, score_topic)

    stream = enriched_stream(read_stream(spark, source), broadcast_if_small(rates), rules, archive, at_once=at_once)
    return start_keyed(stream, process, out.checkpoint, trigger, "enriched_scoring")


def _replay_enriched(spark: SparkSession, tables_dir: str) -> Outputs:
    out, source = _replay(spark, tables_dir, "enriched")
    start_enriched_scoring(spark, source, tables.fx_rates(spark, tables_dir), tables.scored_transactions(spark, tables_dir),
                           out, REPLAY_TRIGGER, at_once=True).awaitTermination()
    return out


def stream_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay: every valid topic transaction with its six features and history-rule
    flags, computed on the stream."""
    out = _replay_enriched(spark, tables_dir)
    return batches.read_batches(spark, out.enriched).select(
        "transaction_id", "user_id", "event_time", "amount_usd", *feat.SIX_FEATURES, *feat.HISTORY_FLAGS)


def stream_enriched_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay: the enriched live job's scored rows (extended score and features)."""
    out = _replay_enriched(spark, tables_dir)
    return batches.read_batches(spark, out.enriched).select(
        "transaction_id", "user_id", "fraud_score", "risk_level", "decision", "rules_triggered",
        *feat.SIX_FEATURES)


def stream_online_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay: the online feature store kept by the enriched job, one entry per
    user, the features of the user's newest released transaction."""
    out = _replay_enriched(spark, tables_dir)
    store = batches.read_batches(spark, out.online_features)
    return (store.groupBy("user_id")
            .agg(F.max_by(F.struct("transaction_id", "event_time", *feat.SIX_FEATURES),
                          F.struct("event_time", "transaction_id")).alias("_l"))
            .select("user_id", "_l.*"))


def archived_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive as the users' history to start from."""
    return stage_table(load_usd(spark, tables_dir, [*ENRICH_INPUTS, "payment_rail"]).select(*ROW_COLUMNS), "archive-history")


def stream_outbound_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay: everything the live jobs send to the outbound topic. Each topic
    transaction has its core score and its features over the archive and the
    topic together; velocity alerts have null features."""
    out, source = _replay(spark, tables_dir, "outbound")
    velocity = Outputs(f"{out.root}/velocity")
    start_enriched_scoring(spark, source, tables.fx_rates(spark, tables_dir), tables.scored_transactions(spark, tables_dir),
                           out, REPLAY_TRIGGER, rules=core_rules(), model_version=C.DEFAULT_MODEL_VERSION,
                           archive=archived_rows(spark, tables_dir), at_once=True).awaitTermination()
    start_velocity_alerts(spark, source, velocity, REPLAY_TRIGGER, output_mode="update").awaitTermination()
    sent = batches.read_batches(spark, out.score_topic).unionByName(batches.read_batches(spark, velocity.score_topic))
    return sent.select(F.from_json("value", SCORE_RECORD_SCHEMA).alias("r")).select("r.*")


# --------------------------------------------------------------------------
# Rows dropped by the watermark
# --------------------------------------------------------------------------

def arrival_ordered_source(spark: SparkSession, tables_dir: str, folder: str, bucket_ms: int = 24 * C.HOUR_MS
                           ) -> MessageSource:
    """Write the archived topic records as one file set per arrival bucket, in
    arrival order, and return a source that reads one bucket per trigger."""
    msgs = tables.payment_messages(spark, tables_dir).withColumn(
        "_bucket", F.floor(F.unix_millis("broker_time") / F.lit(bucket_ms)).cast("long"))
    buckets = [r[0] for r in msgs.select("_bucket").distinct().orderBy("_bucket").collect()]
    for i, b in enumerate(buckets):
        msgs.where(F.col("_bucket") == F.lit(b)).drop("_bucket").coalesce(1).write.parquet(f"{folder}/chunk={i:06d}")
    return MessageSource(format="parquet", path=f"{folder}/*", options={"maxFilesPerTrigger": "1"})


def stream_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the topic in arrival order, one day per trigger, through the live
    jobs that count by hour, and report the rows each operator dropped as late in
    every trigger. The enriched job scores late records too. The counts come from the trigger log that the live jobs keep too."""
    out, _ = _replay(spark, tables_dir, "late-rows")
    raw = read_stream(spark, arrival_ordered_source(spark, tables_dir, f"{out.root}/topic"))
    rates = broadcast_if_small(tables.fx_rates(spark, tables_dir))
    log = TriggerLog(spark, out.metrics)
    spark.streams.addListener(log)
    try:
        for name, stream in {"velocity_alerts": velocity_stream(raw), "hourly_summary": hourly_summary_stream(raw, rates)}.items():
            query = (stream.writeStream.queryName(name).format("noop").outputMode("append")
                     .option("checkpointLocation", f"{out.checkpoint}/{name}").trigger(**REPLAY_TRIGGER).start())
            query.awaitTermination()
            log.wait_for(query)
    finally:
        spark.streams.removeListener(log)
    return (read_triggers(spark, out.metrics).select("query", "batch_id", F.inline("late"))
            .groupBy("query", "batch_id", "operator").agg(F.sum("rows_dropped").alias("rows_dropped")))
