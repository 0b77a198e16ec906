"""Rules defined by a caller, and what they change in the scores."""

import pytest
from pyspark.sql import functions as F

from fraudlens.functions.scoring import Rule, core_rules, history_rules
from fraudlens.operators.scoring import with_scores
from fraudlens.plans import backtest, reports


def test_a_rule_of_ones_own_scores_with_its_weight(spark):
    night = Rule("NIGHT", "0.15", lambda t: F.col("hour") < F.lit(t["until"]), {"until": 5}, version="v2")
    rows = spark.createDataFrame([("a", 3), ("b", 5), ("c", None)], "id string, hour int")
    got = {r["id"]: (float(r["fraud_score"]), r["rules_triggered"]) for r in with_scores(rows, [night]).collect()}
    assert got == {"a": (0.15, ["NIGHT"]), "b": (0.0, []), "c": (0.0, [])}
    later = night.changed(until=6, weight="0.5")
    assert {r["id"]: float(r["fraud_score"]) for r in with_scores(rows, [later]).collect()} == {"a": 0.5, "b": 0.5, "c": 0}
    with pytest.raises(ValueError):
        night.changed(unknown=1)


def test_backtest_of_the_current_rules_changes_nothing(spark, small):
    rows = backtest.rule_backtest(spark, small, candidate=core_rules() + history_rules()).collect()
    flagged = {r["segment"]: r["flagged"] for r in reports.detection_report(spark, small).collect()}
    assert rows and {r["segment"]: r["current_flagged"] for r in rows} == flagged
    assert all(r["current_flagged"] == r["candidate_flagged"] for r in rows)
