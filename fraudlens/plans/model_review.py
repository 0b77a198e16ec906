"""Whether the fraud model should replace the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.operators import features as feat
from fraudlens.operators import model
from fraudlens.operators.labels import latest_labels
from fraudlens.plans.scoring import extended_scored
from fraudlens.plans.training import MODEL_FEATURES, load_or_fit_model, model_features
from fraudlens.session import stage_table, work_dir
from fraudlens.sources import tables


def cutoff_for_alarms(scored: DataFrame, alarms: int) -> float | None:
    """The least ``probability`` of a row at which at most ``alarms`` rows that are no fraud lie at or above it.

    None if there is no such row. Rows are counted by thousandths first, and only the
    thousandth in which the alarms run out is put in order.
    """
    part = F.floor(F.col("probability") * 1000)
    parts = scored.groupBy(part.alias("part")).agg(F.count_if(~F.col("is_fraud")).alias("n"), F.min("probability").alias("least"))
    counted = sorted(parts.collect(), reverse=True)  # at most 1,001 rows
    above, cutoff = 0, None
    for row in counted:
        if above + row["n"] > alarms:
            values = scored.where(part == row["part"]).groupBy("probability").agg(F.count_if(~F.col("is_fraud")).alias("n"))
            upto = F.sum("n").over(Window.orderBy(F.desc("probability")))
            least = values.withColumn("upto", upto).where(F.col("upto") + above <= alarms).agg(F.min("probability")).first()[0]
            return cutoff if least is None else least
        above, cutoff = above + row["n"], row["least"]
    return cutoff


def model_versus_rules(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Per fraud scenario, the held-out transactions that the rules and the model flag,
    with the model's cutoff set so that it raises no more false alarms than the rules."""
    fitted = load_or_fit_model(spark, tables_dir, model_path or work_dir(spark, "model", model.MODEL_VERSION))
    labels = latest_labels(tables.fraud_labels(spark, tables_dir)).select("transaction_id", "is_fraud", "fraud_scenario")
    rules = extended_scored(spark, tables_dir, extra_need=feat.SIX_FEATURES, labelled=True)
    held_out = rules.where(F.col("event_time") >= F.lit(C.DEFAULT_SPLIT_MS)).join(labels, "transaction_id")
    inputs = held_out.select("is_fraud", "fraud_scenario", (F.col("decision") != "APPROVE").alias("by_rules"),
                             *[column.alias(c) for c, column in model_features(held_out).items()])
    scored = stage_table(model.predict(fitted, inputs, MODEL_FEATURES).select("is_fraud", "fraud_scenario", "by_rules", "probability"), "held-out-scores")
    alarms = scored.where(~F.col("is_fraud") & F.col("by_rules")).count()
    cutoff = F.lit(cutoff_for_alarms(scored, alarms)).cast("double")
    segments = F.when(F.col("is_fraud"), F.array(F.coalesce("fraud_scenario", F.lit("UNSPECIFIED")), F.lit("ALL_FRAUD"))).otherwise(F.array(F.lit("LEGITIMATE")))
    counts = scored.select(F.explode(segments).alias("segment"), "by_rules", (F.col("probability") >= cutoff).alias("by_model")).groupBy("segment").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if("by_rules").alias("rules_flagged"), F.count_if("by_model").alias("model_flagged"))
    return counts.select("*", (F.col("rules_flagged") / F.col("labelled")).alias("rules_rate"), (F.col("model_flagged") / F.col("labelled")).alias("model_rate"),
                         cutoff.alias("cutoff"), F.lit(model.MODEL_VERSION).alias("model_version"))
