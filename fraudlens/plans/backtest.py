"""Trying out candidate rules on archived transactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import Rule, core_rules, decision, history_rules, score_columns
from fraudlens.operators import features as feat
from fraudlens.operators.labels import latest_labels
from fraudlens.operators.scoring import rule_limits
from fraudlens.plans.reports import LABELS_CTE
from fraudlens.plans.scoring import ENRICH_INPUTS, RULE_INPUTS, labelled_users, load_usd
from fraudlens.plans.sql_statements import FEATURES_CTE, with_ctes
from fraudlens.session import stage_table
from fraudlens.sources import tables


def default_candidate() -> list[Rule]:
    """The current rules with new accounts weighing 0.3 and amounts unusual only above 5 times the mean."""
    changes = {C.RULE_NEW_ACCOUNT_HIGH_VALUE: {"weight": "0.3"}, C.RULE_AMOUNT_ANOMALY: {"factor": 5}}
    return [r.changed(version="candidate", **changes.get(r.name, {})) for r in core_rules() + history_rules()]


def _flagged(tx: DataFrame, rules: Sequence[Rule], name: str) -> DataFrame:
    # transaction_id, event_time and whether the rules keep the transaction from being approved
    flags = feat.enrich(tx, need={r.flag for r in rules if r.flag}, keep=RULE_INPUTS, limits=rule_limits(rules))
    return flags.select("transaction_id", "event_time",
                        (decision(score_columns(rules)["fraud_score"]) != "APPROVE").alias(name))


def rule_backtest(spark: SparkSession, tables_dir: str, candidate: Sequence[Rule] | None = None,
                  from_ms: int | None = None, until_ms: int | None = None) -> DataFrame:
    """Per fraud scenario, all fraud and legitimate labels: labelled transactions
    that the current and the ``candidate`` rules flag, to judge a rule change
    before it goes live.

    ``from_ms`` (inclusive) and ``until_ms`` (exclusive) bound the event time of
    the compared transactions; earlier history still counts for their rules.
    Rules look at one user's history only, so users without a label are left out.
    """
    labels = latest_labels(tables.fraud_labels(spark, tables_dir)).select("transaction_id", "is_fraud", "fraud_scenario")
    tx = stage_table(labelled_users(spark, tables_dir, load_usd(spark, tables_dir, ENRICH_INPUTS)), "backtest-history")
    both = _flagged(tx, core_rules() + history_rules(), "_now").join(
        _flagged(tx, candidate or default_candidate(), "_new").drop("event_time"), "transaction_id")
    if from_ms is not None:
        both = both.where(F.col("event_time") >= F.lit(from_ms))
    if until_ms is not None:
        both = both.where(F.col("event_time") < F.lit(until_ms))
    segments = F.when(F.col("is_fraud"), F.array(F.coalesce("fraud_scenario", F.lit("UNSPECIFIED")), F.lit("ALL_FRAUD"))) \
        .otherwise(F.array(F.lit("LEGITIMATE")))
    counts = (both.join(labels, "transaction_id").select(F.explode(segments).alias("segment"), "_now", "_new")
              .groupBy("segment").agg(F.count(F.lit(1)).alias("labelled"), F.count_if("_now").alias("current_flagged"),
                                      F.count_if("_new").alias("candidate_flagged")))
    return counts.select("*", (F.col("current_flagged") / F.col("labelled")).alias("current_rate"),
                         (F.col("candidate_flagged") / F.col("labelled")).alias("candidate_rate"))


RULE_BACKTEST_SQL = with_ctes(FEATURES_CTE + "," + LABELS_CTE + """,
rescored AS (
  SELECT e.decision <> 'APPROVE' AS now,
         0.3 * r_dev::INT + 0.3 * r_acct::INT + 0.1 * r_cb::INT + 0.4 * velocity::INT + 0.3 * coalesce(prior_n > 0 AND amount_usd * prior_n > 5 * prior_sum, false)::INT
         + 0.4 * geo_impossible::INT + 0.5 * small_then_large::INT + 0.5 * account_takeover::INT >= 0.25 AS new,
         l.is_fraud, l.fraud_scenario
  FROM extended e JOIN lab l USING (transaction_id)),
seg AS (SELECT coalesce(fraud_scenario, 'UNSPECIFIED') AS segment, now, new FROM rescored WHERE is_fraud
        UNION ALL SELECT 'ALL_FRAUD', now, new FROM rescored WHERE is_fraud
        UNION ALL SELECT 'LEGITIMATE', now, new FROM rescored WHERE NOT is_fraud)""", """
SELECT segment, count(*) AS labelled, count(*) FILTER (WHERE now) AS current_flagged,
       count(*) FILTER (WHERE new) AS candidate_flagged, (count(*) FILTER (WHERE now)) / count(*) AS current_rate,
       (count(*) FILTER (WHERE new)) / count(*) AS candidate_rate
FROM seg GROUP BY segment""")
