"""Outbound score records: JSON round trip with explicit nulls."""

import json

from fraudlens.plans import features


def test_json_round_trip(spark, small):
    recs = {r["transaction_id"]: r.asDict(recursive=True) for r in features.score_records(spark, small).collect()}
    values = features.encode_score_json(spark, small).collect()
    assert len(values) == len(recs)
    for row in values:
        obj = json.loads(row["value"])
        rec = recs[row["transaction_id"]]
        assert set(obj) == set(rec)
        assert obj["rules_triggered"] == rec["rules_triggered"]
        assert obj["features"] == rec["features"]
        assert abs(obj["fraud_score"] - rec["fraud_score"]) < 1e-12
        assert obj["processing_latency_ms"] == rec["processing_latency_ms"]
    assert any(json.loads(r["value"])["features"]["device_age_days"] is None
               for r in values) or all(rec["features"]["device_age_days"] is not None for rec in recs.values())
