"""How often each rule fires and is followed by a decline, kept current from two streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fraudlens import config as C
from fraudlens.session import truncate_ts
from fraudlens.sources import tables
from fraudlens.sources.messages import file_source
from fraudlens.streaming import batches
from fraudlens.streaming.jobs import LIVE_TRIGGER, REPLAY_TRIGGER, Outputs, _replay, _start

SCORE_LIMIT = "10 minutes"


def triggers_with_scores_stream(triggers: DataFrame, scores: DataFrame, limit: str = SCORE_LIMIT, delay: str = SCORE_LIMIT) -> DataFrame:
    """Each trigger with every score of its transaction at most ``limit`` before or after it.

    Pairs come at once. A trigger without a score comes with a null ``scored_at``, as
    soon as none can follow. Rows up to ``delay`` late are still paired; after that and
    the limit, Spark drops them from its state. A trigger without a time or an id pairs
    with nothing and never waits.
    """
    pairable = F.col("triggered_at").isNotNull() & F.col("transaction_id").isNotNull()
    timed = triggers.where(pairable).withWatermark("triggered_at", delay)
    scored = scores.where(F.col("scored_at").isNotNull() & F.col("transaction_id").isNotNull()).select(
        F.col("transaction_id").alias("scored_id"), "scored_at", "decision", "fraud_score").withWatermark("scored_at", delay)
    near = F.expr(f"transaction_id = scored_id AND scored_at >= triggered_at - INTERVAL {limit} AND scored_at <= triggered_at + INTERVAL {limit}")
    found = timed.join(scored, near, "left_outer").drop("scored_id")
    return found.unionByName(triggers.where(~pairable), allowMissingColumns=True)


def start_rule_effectiveness(triggers: DataFrame, scores: DataFrame, out: Outputs, trigger: dict = LIVE_TRIGGER,
                             limit: str = SCORE_LIMIT, delay: str = SCORE_LIMIT) -> StreamingQuery:
    """Keep the counts per hour and rule in ``out.hours`` (see ``read_effectiveness``) and
    the triggers that found no score in ``out.without_score``."""
    spark = triggers.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        # the only reading of ``batch``: it runs the join and its state
        batches.write_batch(batch, out.joined, batch_id)
        joined = batches.read_committed(spark, out.joined, only=batch_id).drop("batch_id")
        pairs = joined.where(F.col("scored_at").isNotNull())
        counts = pairs.groupBy(truncate_ts(F.col("triggered_at"), C.HOUR_MS).alias("hour"), "rule_name").agg(
            F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("decision") == "DECLINE").alias("declines"),
            F.sum("fraud_score").alias("score_sum"), F.count("fraud_score").alias("scores"))
        batches.write_batch(counts, out.hours, batch_id)
        batches.write_batch(joined.where(F.col("scored_at").isNull()).select(*triggers.columns), out.without_score, batch_id)

    return _start(triggers_with_scores_stream(triggers, scores, limit, delay), process, out.checkpoint, trigger, "rule_effectiveness")


def read_effectiveness(spark: SparkSession, out: Outputs) -> DataFrame:
    """The dashboard table: every trigger's part of an hour's counts, added up."""
    return batches.read_batches(spark, out.hours).groupBy("hour", "rule_name").agg(
        F.sum("pairs").alias("trigger_count"), F.sum("declines").alias("decline_after_trigger"),
        (F.sum("score_sum").cast("double") / F.sum("scores").cast("double")).alias("avg_score_when_triggered"))


def read_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table's files as a stream."""
    schema = tables.read_table(spark, tables_dir, name).schema
    return spark.readStream.schema(schema).parquet(file_source(tables_dir, name).path)


def stream_rule_effectiveness(spark: SparkSession, tables_dir: str, limit: str = SCORE_LIMIT) -> DataFrame:
    """Replay of both audit tables: per hour and rule, how often it fired near a score
    and how often the decision was to decline."""
    out, _ = _replay(spark, tables_dir, "rule-effectiveness")
    start_rule_effectiveness(read_table_stream(spark, tables_dir, tables.RULE_TRIGGERS), read_table_stream(spark, tables_dir, tables.SCORED_TRANSACTIONS),
                             out, REPLAY_TRIGGER, limit).awaitTermination()
    return read_effectiveness(spark, out)


# The final table stated as plain SQL, for checking the replay.
STREAM_RULE_EFFECTIVENESS_SQL = """
SELECT make_timestamp(epoch_us(triggered_at) // 3600000000 * 3600000000) AS hour, rule_name, count(*) AS trigger_count,
       count(*) FILTER (WHERE decision = 'DECLINE') AS decline_after_trigger,
       CAST(sum(fraud_score) AS DOUBLE) / count(fraud_score) AS avg_score_when_triggered
FROM rule_triggers JOIN scored_transactions USING (transaction_id)
WHERE abs(epoch_us(scored_at) - epoch_us(triggered_at)) <= 600000000
GROUP BY 1, 2"""
