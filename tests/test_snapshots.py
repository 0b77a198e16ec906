"""Snapshot features at a point in time: window edges and rounding."""

import decimal

from fraudlens.operators.snapshots import snapshot_features

S = 1_780_272_000_000
HOUR = 3_600_000
DAY = 86_400_000


def test_snapshot_window_edges(spark):
    rows = [  # (id, user, event_time, usd, merchant, device, country, recipient)
        ("a", "u", S, "10.00", "m1", "d1", "TH", None),
        ("b", "u", S - HOUR, "20.00", "m1", "d2", "TH", "SG"),
        ("c", "u", S - HOUR + 1, "0.01", "m2", None, None, "TH"),
        ("d", "u", S - 30 * DAY, "99.00", "m3", "d3", "TH", None),
        ("e", "u", S + 1, "50.00", "m4", "d4", "TH", None),
        ("f", "w", S - 8 * DAY, "5.00", None, "x", "TH", None),
    ]
    df = spark.createDataFrame(
        [(i, u, t, decimal.Decimal(a), m, d, c, r) for i, u, t, a, m, d, c, r in rows],
        "transaction_id string, user_id string, event_time long, amount_usd decimal(18,2), merchant_id string, "
        "device_id string, country_code string, recipient_country string")
    out = {r["user_id"]: r for r in snapshot_features(df, S).collect()}
    u = out["u"]
    assert u["txn_count_1h"] == 2                 # a and c; b is exactly one hour earlier
    assert u["txn_count_24h"] == 3 and u["txn_count_7d"] == 3
    assert str(u["txn_amount_avg_7d"]) == "10.00"  # (10 + 20 + 0.01) / 3 = 10.003...
    assert str(u["txn_amount_max_30d"]) == "20.00"  # d is exactly 30 days earlier, e is after S
    assert u["unique_merchants_24h"] == 2 and u["unique_devices_30d"] == 2
    assert str(u["cross_border_ratio_30d"]) == "0.6667"  # b and c (null sender differs) of 3
    w = out["w"]
    assert w["txn_count_7d"] == 0 and w["txn_amount_avg_7d"] is None
