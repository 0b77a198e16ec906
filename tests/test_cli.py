"""The command-line runner lists and runs jobs."""

import contextlib
import io

from fraudlens.__main__ import main


def test_runs_a_job(spark, small, tmp_path):
    out = str(tmp_path / "scores")
    assert main(["core_scores", small, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(
        f"{small}/payment_events.parquet").select("transaction_id").distinct().count()
