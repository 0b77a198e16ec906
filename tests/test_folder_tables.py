"""Streams read a table alike whether it is one file or a folder of part files."""

import shutil
from pathlib import Path

import pytest

from fraudlens.plans import ingest, maintenance
from fraudlens.sources import sinks


@pytest.fixture
def folder(spark, small, tmp_path):
    # copies of the files alone: the folder they come from can be read-only
    (tmp_path / "tables").mkdir()
    for table in Path(small).glob("*.parquet"):
        if table.stem != "payment_messages":
            shutil.copyfile(table, tmp_path / "tables" / table.name)
    spark.read.parquet(f"{small}/payment_messages.parquet").repartition(3).write.parquet(str(tmp_path / "tables/payment_messages.parquet"))
    return str(tmp_path / "tables")


@pytest.mark.parametrize("job", [ingest.read_message_stream])
def test_same_rows_from_a_folder(spark, small, folder, job):
    one, several = (sorted(map(str, job(spark, d).drop("scored_at", "processing_latency_ms").collect())) for d in (small, folder))
    assert one and one == several


def test_backfill_interrupted_between_its_writes(spark, small, tmp_path, monkeypatch):
    audit, triggers = str(tmp_path / "audit"), str(tmp_path / "triggers")

    def fail(*_):
        raise OSError("interrupted for the test")

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "write_audit_rows", fail)
        with pytest.raises(OSError):
            maintenance.run_audit_backfill(spark, small, audit, triggers)
    maintenance.run_audit_backfill(spark, small, audit, triggers)
    fired = spark.read.parquet(audit).selectExpr("transaction_id", "explode(rules_triggered) rule_name")
    logged = spark.read.parquet(triggers).select("transaction_id", "rule_name")
    assert fired.count() == logged.count() > 0 and fired.exceptAll(logged).isEmpty()
