"""Rolling features and history rules on generated rows: frame edges,
same-millisecond peers, null keys, repeated deliveries and one dominant
user spread over many hour slices, checked against whole-user SQL windows."""

import decimal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fraudlens.operators import features as feat
from fraudlens.plans import features as fplans
from fraudlens.plans import scoring
from tests.compare import compare

BASE = 1_779_000_000_000
HOUR = 3_600_000

FX = pa.table({"currency": ["THB", "USD", "IDR"],
               "units_per_usd": pa.array([decimal.Decimal("36.4000"), decimal.Decimal("1.0000"),
                                          decimal.Decimal("16320.0000")], pa.decimal128(12, 4))})


def _events(seed: int, n: int) -> pd.DataFrame:
    """Transactions made up for the test, with dirty values and repeated deliveries."""
    rng = np.random.default_rng(seed)
    users = np.where(rng.random(n) < 0.4, "hot", rng.choice(["u1", "u2", "u3", "u4"], n))
    # Offsets land on frame edges on purpose: exact hour, 30 minutes, 5 minutes, 24 hours, 7 days.
    edges = np.array([0, 1, HOUR - 1, HOUR, HOUR + 1, 1_800_000, 300_000, 299_999, 86_400_000, 604_800_000])
    t = BASE + rng.integers(0, 40 * 86_400_000, n)
    jump = rng.random(n) < 0.5
    t[jump] = BASE + rng.integers(0, 40, jump.sum()) * 86_400_000 + rng.choice(edges, jump.sum())
    t[rng.random(n) < 0.05] = BASE + 5 * HOUR  # same-millisecond peers
    amount = np.round(rng.choice([5.0, 9.99, 10.0, 150.0, 500.0, 2000.0, -3.0, 0.0], n)
                      * rng.choice([1, 36.4, 1], n), 2)
    df = pd.DataFrame({
        "transaction_id": [f"t{seed}_{i:05d}" for i in range(n)],
        "user_id": users,
        "amount": [decimal.Decimal(str(a)) for a in amount],
        "currency": rng.choice(["THB", "USD", "thb", None], n),
        "payment_rail": rng.choice(["PROMPTPAY", "CARD"], n),
        "transaction_type": "PAYMENT",
        "merchant_id": rng.choice(["m1", "m2", "m3", "m1 ", None], n),
        "merchant_category_code": None,
        "device_id": rng.choice(["d1", "d2", "d3", None], n),
        "device_type": "WEB",
        "ip_address": None, "latitude": None, "longitude": None,
        "country_code": rng.choice(["TH", "SG", " th", None], n),
        "recipient_id": None,
        "recipient_country": rng.choice(["TH", "MY", None], n),
        "is_first_device_txn": rng.choice([True, False, None], n),
        "account_age_days": rng.integers(0, 20, n).astype("int32"),
        "timestamp": t, "event_time": t,
        "source_partition": rng.integers(0, 4, n).astype("int32"),
        "source_offset": np.arange(n, dtype="int64"),
        "received_at": pd.to_datetime(t, unit="ms", utc=True),
    })
    # Producer retries: the same transaction again, arriving later with a new offset.
    retries = df.sample(frac=0.05, random_state=seed).copy()
    retries["source_offset"] = retries["source_offset"] + 1_000_000
    retries["received_at"] = retries["received_at"] + pd.Timedelta(seconds=5)
    return pd.concat([df, retries, df.head(3)], ignore_index=True)


def _write(tmp_path, seed, n):
    folder = tmp_path / f"gen{seed}"
    folder.mkdir()
    ev = _events(seed, n)
    schema = pa.schema([
        ("transaction_id", pa.string()), ("user_id", pa.string()), ("amount", pa.decimal128(18, 2)),
        ("currency", pa.string()), ("payment_rail", pa.string()), ("transaction_type", pa.string()),
        ("merchant_id", pa.string()), ("merchant_category_code", pa.string()), ("device_id", pa.string()),
        ("device_type", pa.string()), ("ip_address", pa.string()), ("latitude", pa.float64()),
        ("longitude", pa.float64()), ("country_code", pa.string()), ("recipient_id", pa.string()),
        ("recipient_country", pa.string()), ("is_first_device_txn", pa.bool_()), ("account_age_days", pa.int32()),
        ("timestamp", pa.int64()), ("event_time", pa.int64()), ("source_partition", pa.int32()),
        ("source_offset", pa.int64()), ("received_at", pa.timestamp("us", tz="UTC"))])
    pq.write_table(pa.Table.from_pandas(ev, schema=schema, preserve_index=False), folder / "payment_events.parquet")
    pq.write_table(FX, folder / "fx_rates.parquet")
    return str(folder)


@pytest.mark.parametrize("seed", [1, 2])
def test_enrichment_matches_whole_user_windows(spark, tmp_path, seed):
    d = _write(tmp_path, seed, 700)
    assert compare(fplans.enrich_transactions(spark, d), d, fplans.ENRICH_TRANSACTIONS_SQL) == []
    assert compare(scoring.extended_scores(spark, d), d, scoring.EXTENDED_SCORES_SQL) == []
    assert compare(fplans.first_device_use(spark, d), d, fplans.FIRST_DEVICE_USE_SQL) == []


def _rows(spark, rows):
    cols = ["transaction_id", "user_id", "event_time", "amount_usd", "merchant_id", "country_code",
            "recipient_country", "device_id", "is_first_device_txn", "account_age_days"]
    data = [dict(zip(cols, r)) for r in rows]
    schema = ("transaction_id string, user_id string, event_time long, amount_usd decimal(18,2), "
              "merchant_id string, country_code string, recipient_country string, device_id string, "
              "is_first_device_txn boolean, account_age_days int")
    return spark.createDataFrame([tuple(d[c] for c in cols) for d in data], schema)


def _run(spark, rows, need):
    out = feat.enrich(_rows(spark, rows), need=need).collect()
    return {r["transaction_id"]: r for r in out}


D = decimal.Decimal


def test_trailing_hour_edges(spark):
    t0 = BASE
    rows = [("a", "u", t0, D("1"), None, "TH", None, "d", False, 30),
            ("b", "u", t0 + HOUR - 1, D("1"), None, "TH", None, "d", False, 30),
            ("c", "u", t0 + HOUR, D("1"), None, "TH", None, "d", False, 30),
            ("d", "u", t0 + HOUR, D("1"), None, "TH", None, "d", False, 30)]
    r = _run(spark, rows, {"txn_count_1h", "time_since_last_txn_sec"})
    assert r["b"]["txn_count_1h"] == 2          # 3,599,999 ms earlier is inside
    assert r["c"]["txn_count_1h"] == 3          # exactly one hour earlier is outside; peer counts
    assert r["d"]["txn_count_1h"] == 3
    assert r["a"]["time_since_last_txn_sec"] is None
    assert r["d"]["time_since_last_txn_sec"] == 0


def test_history_rules_edges(spark):
    t0 = BASE
    rows = [("h1", "u", t0, D("10.00"), "A", "TH", None, "d1", True, 30),
            ("h2", "u", t0 + 1000, D("10.00"), "A", "TH", None, "d1", False, 30),
            ("big", "u", t0 + 2000, D("30.01"), "B", "TH", None, "d1", False, 30),
            ("same", "u", t0 + 2000, D("30.00"), "B", "TH", None, "d1", False, 30),
            ("abroad", "u", t0 + 2000 + 1_800_000, D("600"), None, "SG", None, "d2", True, 30),
            ("small", "v", t0, D("9.99"), None, "TH", None, "x", False, 30),
            ("large", "v", t0 + 299_999, D("500.01"), None, "TH", None, "x", False, 30),
            ("late_large", "v", t0 + 300_000, D("900"), None, "TH", None, "x", False, 30)]
    r = _run(spark, rows, {"amount_anomaly", "geo_impossible", "small_then_large", "account_takeover",
                           "unique_merchants_24h"})
    assert r["big"]["amount_anomaly"] is True       # 30.01 > 3 x mean(10, 10)
    assert r["same"]["amount_anomaly"] is False     # same-millisecond rows are not history
    assert r["h1"]["amount_anomaly"] is False       # no history
    assert r["abroad"]["geo_impossible"] is False   # the last TH rows are exactly 30:00 earlier, outside
    assert r["abroad"]["account_takeover"] is True  # first use of d2, 600 USD, away from TH
    assert r["h1"]["account_takeover"] is False     # the user's first row never fires
    assert r["large"]["small_then_large"] is True
    assert r["late_large"]["small_then_large"] is False  # 5 minutes exactly is outside
    assert r["same"]["unique_merchants_24h"] == 2


def test_two_countries_inside_window(spark):
    t0 = BASE
    rows = [("x1", "u", t0, D("1"), None, "TH", None, "d", False, 30),
            ("x2", "u", t0 + 1_799_999, D("1"), None, None, None, "d", False, 30),
            ("x3", "u", t0 + 1_799_999, D("1"), None, "SG", None, "d", False, 30)]
    r = _run(spark, rows, {"geo_impossible"})
    assert r["x1"]["geo_impossible"] is False
    assert r["x2"]["geo_impossible"] is True   # TH 29:59.999 earlier and an SG peer
    assert r["x3"]["geo_impossible"] is True


@pytest.mark.parametrize("slice_ms", [600_000, 86_400_000 * 3])
def test_slice_length_does_not_change_results(spark, tmp_path, slice_ms):
    from fraudlens.plans.scoring import ENRICH_INPUTS, load_usd
    d = _write(tmp_path, 11, 500)
    tx = load_usd(spark, d, ENRICH_INPUTS)
    cols = ["transaction_id", *sorted(feat.ALL_FEATURES)]
    hourly = feat.enrich(tx, keep=["device_id", "is_first_device_txn"]).select(*cols)
    other = feat.enrich(tx, keep=["device_id", "is_first_device_txn"], slice_ms=slice_ms,
                        busy_rows=0).select(*cols)
    assert sorted(map(tuple, hourly.collect())) == sorted(map(tuple, other.collect()))


def test_only_busy_users_are_sliced(spark, tmp_path):
    from fraudlens.plans.scoring import ENRICH_INPUTS, load_usd
    tx = load_usd(spark, _write(tmp_path, 12, 500), ENRICH_INPUTS)
    cols = ["transaction_id", *sorted(feat.ALL_FEATURES)]
    results = [sorted(map(tuple, feat.enrich(tx, busy_rows=n).select(*cols).collect())) for n in (0, 100, 10_000)]
    assert results[0] == results[1] == results[2]


def test_ordinary_histories_are_shuffled_once(spark, tmp_path):
    from fraudlens.plans.scoring import ENRICH_INPUTS, load_usd
    out = feat.enrich(load_usd(spark, _write(tmp_path, 13, 100), ENRICH_INPUTS))
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
