"""Corrections of velocity alerts, from a few made-up records with known arrival times."""

import datetime as dt
import json

from fraudlens.plans import investigation, publish
from fraudlens.schemas import SCORE_RECORD_SCHEMA

HOUR = 3_600_000
T0 = 1_780_000_000_000 // HOUR * HOUR


def _write(spark, like, folder, records):
    """``records``: (transaction id, user, event ms after T0, arrival ms after T0)."""
    schema = spark.read.parquet(f"{like}/payment_events.parquet").schema
    rows = []
    for offset, (tx, user, event, arrival) in enumerate(records):
        known = {"transaction_id": tx, "user_id": user, "event_time": T0 + event, "source_partition": 0,
                 "source_offset": offset, "received_at": dt.datetime.fromtimestamp((T0 + arrival) / 1000, dt.timezone.utc)}
        rows.append(tuple(known.get(name) for name in schema.fieldNames()))
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/payment_events.parquet")
    return str(folder)


def test_lost_records_miss_or_undercount_alerts(spark, small, tmp_path):
    late = 3 * HOUR
    records = [(f"a{i}", "missed", i, i) for i in range(10)] + [("a10", "missed", 10, late)]
    records += [(f"b{i}", "under", i, i) for i in range(12)] + [("b12", "under", 12, late)]
    # "c10" comes late too, but a first delivery of it was in time
    records += [(f"c{i}", "fine", i, i) for i in range(11)] + [("c10", "fine", 10, late)]
    records += [("clock", "other", 2 * HOUR, 2 * HOUR)]
    got = investigation.velocity_alert_corrections(spark, _write(spark, small, tmp_path, records)).collect()
    assert sorted((r["user_id"], r["txn_count"], r["live_count"], r["kind"]) for r in got) == [
        ("missed", 11, 10, "MISSED"), ("under", 13, 12, "UNDERCOUNTED")]


def test_missed_alerts_are_sent_once(spark, small, tmp_path):
    late = 3 * HOUR
    records = [(f"{u}{i}", u, i, i) for u in ("missed", "under") for i in range(10)]
    records += [("m10", "missed", 10, late), ("u10", "under", 10, 10), ("u11", "under", 11, late), ("clock", "other", 2 * HOUR, 2 * HOUR)]
    folder, sent = _write(spark, small, tmp_path / "tables", records), str(tmp_path / "sent")
    assert [publish.run_velocity_alert_corrections(spark, folder, sent) for _ in range(2)] == [1, 0]
    [record] = [json.loads(r["value"]) for r in spark.read.parquet(sent).collect()]
    assert set(record) == set(SCORE_RECORD_SCHEMA.fieldNames())
    assert record["transaction_id"] == f"velocity:missed:{T0}" and record["fraud_score"] == 0.4
    assert record["decision"] == "CHALLENGE" and record["rules_triggered"] == ["VELOCITY"]
