"""Invariants of the scores over whole tables."""

from pyspark.sql import functions as F

from fraudlens import config as C
from fraudlens.plans import scoring


def test_scores_bounded_banded_and_ordered(spark, odd):
    s = scoring.extended_scores(spark, odd)
    assert s.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    order = list(C.CORE_RULE_WEIGHTS) + list(C.HISTORY_RULE_WEIGHTS)
    for r in s.select("fraud_score", "risk_level", "decision", "rules_triggered").distinct().collect():
        names = r["rules_triggered"]
        assert names == sorted(names, key=order.index)
        total = sum(float(C.CORE_RULE_WEIGHTS.get(n) or C.HISTORY_RULE_WEIGHTS[n]) for n in names)
        assert abs(float(r["fraud_score"]) - min(1.0, total)) < 1e-9
        bands = [(float(b), lvl, dec) for b, lvl, dec in C.SCORE_BANDS]
        level, decision = next(((lvl, dec) for b, lvl, dec in bands if float(r["fraud_score"]) < b), C.TOP_BAND)
        assert (r["risk_level"], r["decision"]) == (level, decision)


def test_one_row_per_transaction(spark, odd):
    s = scoring.extended_scores(spark, odd)
    n_tx = spark.read.parquet(f"{odd}/payment_events.parquet").select("transaction_id").distinct().count()
    assert s.count() == n_tx == s.select("transaction_id").distinct().count()
