"""Scoring transactions: rule flags to score, risk level, decision and rule list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.money import with_usd
from fraudlens.functions.scoring import core_rules, decision, history_rules, risk_level, score_columns
from fraudlens.operators.dedupe import transactions


def usd_transactions(events: DataFrame, rates: DataFrame, columns=None) -> DataFrame:
    """TX with ``amount_usd``: the archive deduplicated, then converted to dollars."""
    if columns is not None:
        columns = list(dict.fromkeys([*columns, "amount", "currency"]))
    return with_usd(transactions(events, columns), rates)


def with_scores(df: DataFrame, rules) -> DataFrame:
    """Add fraud_score, risk_level, decision and rules_triggered from ``rules``."""
    sc = score_columns(rules)
    return (df.withColumn("fraud_score", sc["fraud_score"])
              .withColumn("rules_triggered", sc["rules_triggered"])
              .withColumn("risk_level", risk_level(F.col("fraud_score")))
              .withColumn("decision", decision(F.col("fraud_score"))))


def score_core(tx_usd: DataFrame) -> DataFrame:
    """Score with the three core rules (new device, new account, cross border)."""
    return with_scores(tx_usd, core_rules())


def score_extended(tx_usd_flags: DataFrame) -> DataFrame:
    """Score with the core rules followed by the five history rules; the input
    carries the history flags produced by ``features.enrich``."""
    return with_scores(tx_usd_flags, core_rules() + history_rules())


def rule_limits(rules) -> dict:
    """The thresholds of the history flags that ``rules`` read, for ``features.enrich``."""
    return {**C.HISTORY_THRESHOLDS, **{r.flag: r.thresholds for r in rules if r.flag}}


SCORE_COLUMNS = ["transaction_id", "user_id", "fraud_score", "risk_level", "decision", "rules_triggered"]
