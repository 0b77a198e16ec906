"""Operations on the audit tables: scored transactions, rule triggers and
feature snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.functions.scoring import decision, risk_level


def latest_scoring_key(with_latency: bool = True) -> Column:
    """Sort key (ascending = preferred) for picking one audit row per
    transaction: newest scored_at (nulls oldest), then highest score, then
    decision and model version ascending, then lowest latency."""
    parts = [
        F.col("scored_at").isNull().alias("k0"),
        (-F.unix_micros("scored_at")).alias("k1"),
        (-F.col("fraud_score")).alias("k2"),
        F.col("decision").isNull().alias("k3"), F.col("decision").alias("k4"),
        F.col("model_version").isNull().alias("k5"), F.col("model_version").alias("k6"),
    ]
    if with_latency:
        parts += [F.col("processing_latency_ms").isNull().alias("k7"),
                  F.col("processing_latency_ms").alias("k8")]
    return F.struct(*parts)


def latest_per_transaction(audit: DataFrame, with_latency: bool = True) -> DataFrame:
    """One audit row per transaction_id: the latest scoring.

    An aggregation (partial per map task), so a transaction scored very many
    times is folded before the shuffle.
    """
    cols = [c for c in audit.columns if c != "transaction_id"]
    picked = (audit.groupBy("transaction_id")
              .agg(F.min_by(F.struct(*cols), latest_scoring_key(with_latency)).alias("_r")))
    return picked.select("transaction_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def check_audit(audit: DataFrame) -> DataFrame:
    """Transactions whose audit rows break a constraint, with the sorted codes.

    Each code is one boolean maximum per transaction, so the aggregation
    buffer stays a few flags however many copies a transaction has.
    """
    too_long = F.lit(False)
    for col, limit in C.AUDIT_LENGTH_LIMITS:
        too_long = too_long | F.coalesce(F.length(col) > F.lit(limit), F.lit(False))
    checks = {
        "score_range": (F.col("fraud_score") < 0) | (F.col("fraud_score") > 1),
        "risk_level_enum": ~F.coalesce(F.col("risk_level").isin(*C.RISK_LEVELS), F.lit(False)),
        "decision_enum": ~F.coalesce(F.col("decision").isin(*C.DECISIONS), F.lit(False)),
        "length": too_long,
    }
    per_txn = audit.groupBy("transaction_id").agg(
        *[F.max(F.coalesce(cond, F.lit(False))).alias(f"_{code}") for code, cond in checks.items()],
        F.count(F.lit(1)).alias("copies"))
    codes = sorted([*checks, "duplicate_id"])
    flags = {code: F.col(f"_{code}") for code in checks}
    flags["duplicate_id"] = F.col("copies") > 1
    violations = F.array_compact(F.array(*[F.when(flags[c], F.lit(c)) for c in codes])).cast("array<string>")
    return (per_txn.select("transaction_id", violations.alias("violations"), "copies")
            .where(F.size("violations") > 0))


def band_mismatch(audit: DataFrame) -> DataFrame:
    """Audit rows whose level or decision disagrees with the banding of their score."""
    exp_level = risk_level(F.col("fraud_score"))
    exp_decision = decision(F.col("fraud_score"))
    return (audit.select("transaction_id", "fraud_score", "risk_level", "decision",
                         exp_level.alias("expected_level"), exp_decision.alias("expected_decision"))
            .where(~F.col("risk_level").eqNullSafe(F.col("expected_level"))
                   | ~F.col("decision").eqNullSafe(F.col("expected_decision"))))


def check_snapshots(snaps: DataFrame, feature_cols) -> DataFrame:
    """(user, snapshot time) pairs with more than one row, and users with rows
    lacking a snapshot time; rows and distinct feature combinations."""
    return (snaps.groupBy("user_id", "snapshot_time")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*feature_cols)).alias("distinct_values"))
            .where((F.col("rows") > 1) | F.col("snapshot_time").isNull()))


def rule_effectiveness(triggers: DataFrame, audit: DataFrame, since: Column) -> DataFrame:
    """Per rule: trigger/audit pairs, declines among them and mean score.

    Both sides are aggregated to one row per transaction before the join, and
    the pair counts are products of the two multiplicities, so a transaction
    scored or triggered many times never expands into its pairs.
    """
    t = (triggers.where(F.col("triggered_at") > since)
         .groupBy("transaction_id", "rule_name").agg(F.count(F.lit(1)).alias("_nt")))
    a = (audit.groupBy("transaction_id")
         .agg(F.count(F.lit(1)).alias("_na"),
              F.count_if(F.col("decision") == F.lit("DECLINE")).alias("_nd"),
              F.sum("fraud_score").alias("_ss")))
    j = t.join(a, "transaction_id")
    return (j.groupBy("rule_name")
            .agg(F.sum(F.col("_nt") * F.col("_na")).alias("trigger_count"),
                 F.sum(F.col("_nt") * F.col("_nd")).alias("decline_after_trigger"),
                 F.sum(F.col("_nt") * F.col("_ss")).alias("_score_sum"))
            .select("rule_name", "trigger_count", "decline_after_trigger",
                    (F.col("_score_sum").cast("double") / F.col("trigger_count").cast("double"))
                    .alias("avg_score_when_triggered")))
