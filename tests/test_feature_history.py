"""Snapshots at many times from one pass equal the snapshot of each time."""

import random

import pytest
from pyspark.sql import functions as F

from fraudlens.operators.snapshots import snapshot_features, snapshot_series
from fraudlens.plans.maintenance import run_feature_history_rebuild

START, HOUR, DAY = 1_780_272_000_000, 3_600_000, 86_400_000


@pytest.mark.parametrize("every", [DAY, 7 * HOUR + 1])
def test_each_snapshot_equals_its_own_job(spark, every):
    dice = random.Random(5)
    times = [START + dice.choice([0, 1, -1]) + dice.randrange(-32 * 24, 5 * 24) * HOUR for _ in range(400)]
    rows = [(str(i), dice.choice(["u", "u", "w", None]), t, dice.randrange(-500, 90000), dice.choice(["m", "n", "o", None]), dice.choice(["d", "e", None]),
             "TH", dice.choice(["TH", "SG", None])) for i, t in enumerate(times)]
    tx = spark.createDataFrame(rows, "transaction_id string, user_id string, event_time long, cents long, merchant_id string, device_id string, "
                               "country_code string, recipient_country string").withColumn("amount_usd", (F.col("cents") / 100).cast("decimal(18,2)"))
    tx = tx.persist()
    last = START + 3 * DAY
    found = snapshot_series(tx, START, last, every).collect()
    wanted = [r for at in range(START, last + 1, every) for r in snapshot_features(tx, at).collect()]
    assert sorted(map(str, found)) == sorted(map(str, wanted))


def test_later_days_are_added_and_rebuilt_ones_replaced(spark, small, tmp_path):
    root = str(tmp_path / "history")
    run_feature_history_rebuild(spark, small, root, "2026-05-10", "2026-05-12")
    longer = run_feature_history_rebuild(spark, small, root, "2026-05-12", "2026-05-14")
    whole = run_feature_history_rebuild(spark, small, str(tmp_path / "whole"), "2026-05-10", "2026-05-14")
    assert sorted(map(str, longer.collect())) == sorted(map(str, whole.collect()))


def test_tasks_are_as_many_as_the_transactions_need(spark, monkeypatch):
    monkeypatch.setattr("fraudlens.operators.snapshots.TASK_ROWS", 50)
    tx = spark.range(400).select(
        F.concat(F.lit("u"), F.col("id") % 100).alias("user_id"), (START - F.col("id") * HOUR).alias("event_time"), F.lit("m").alias("merchant_id"),
        F.lit("d").alias("device_id"), F.lit("TH").alias("country_code"), F.lit("SG").alias("recipient_country"), F.lit(1).cast("decimal(18,2)").alias("amount_usd"))
    series = snapshot_series(tx, START - 10 * DAY, START, DAY)
    assert series.select(F.spark_partition_id()).distinct().count() == 8
