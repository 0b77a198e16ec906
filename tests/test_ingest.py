"""Decoding topic values: every record is either a typed row or quarantined."""

from pyspark.sql import functions as F

from fraudlens.operators import ingest

# Made-up topic values for the test, including deliberately broken ones.
GOOD = ('{"transaction_id": "t1", "user_id": "u1", "amount": 1.005, "currency": "THB", "event_time": 5, '
        '"timestamp": 5, "merchant_id": "M\\u00e9rchant ", "extra": [1, 2]}')
CASES = [
    (GOOD, None),
    ('{bad', "unparseable"),
    ('', "unparseable"),
    ('null', "unparseable"),
    ('[1]', "unparseable"),
    ('{"transaction_id": "t1", "user_id": "u1", "amount": 1.0, "event_time": 5', "unparseable"),
    ('{}', "missing_required"),
    ('{"transaction_id": "t2", "user_id": "u1", "amount": "12.50", "event_time": 5}', "unparseable"),
    ('{"transaction_id": 7, "user_id": "u1", "amount": 12.5, "event_time": 5}', "unparseable"),
    ('{"transaction_id": "t3", "user_id": "u1", "amount": 12.5, "event_time": 5.5}', "unparseable"),
    ('{"transaction_id": "t4", "user_id": "u1", "amount": 12.5, "event_time": 5, "is_first_device_txn": "yes"}',
     "unparseable"),
    ('{"transaction_id": "t5", "user_id": null, "amount": 12.5, "event_time": 5}', "missing_required"),
    ('{"transaction_id": "t6", "user_id": "u1", "amount": 12.5, "event_time": 5, "merchant_id": "a\\"amount\\": \\"x"}',
     None),
    ("{'transaction_id': 't7', 'user_id': 'u1', 'amount': 12.5, 'event_time': 5}", "unparseable"),
    ('{"transaction_id": "t8", "user_id": "u1", "amount": 12.5, "event_time": 5} xyz', "unparseable"),
    ('{"transaction_id": "t9", "user_id": "u1", "amount": 12.5, "event_time": 5}{}', "unparseable"),
    ('{"transaction_id": "t9", "user_id": "u1", "amount": 12.5, "event_time": 5}, {}', "unparseable"),
    ('{"transaction_id": "t10", "user_id": "u1", "amount": NaN, "event_time": 5}', "unparseable"),
    ('{"transaction\\u005fid": 7, "user_id": "u1", "amount": 12.5, "event_time": 5}', "unparseable"),
    ('{"transaction_id": "t11", "user_id": "u1", "amount": 12.5, "event_time": 5, '
     '"extra": {"currency": 7, "amount": "x"}}', None),
    (' {"transaction_id": "t12", "user_id": "u1", "amount": 12, "event_time": 5} ', None),
]


def test_parse_and_quarantine_partition_the_input(spark):
    raw = spark.createDataFrame([(0, i, None, "k", v) for i, (v, _) in enumerate(CASES)],
                                "src_partition int, src_offset long, broker_time timestamp, msg_key string, "
                                "msg_value string")
    parsed = ingest.parse_records(raw)
    got = {r["src_offset"]: r["reason"] for r in parsed.select("src_offset", "reason").collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(CASES)}
    valid = ingest.valid_transactions(parsed)
    bad = ingest.quarantine(parsed)
    assert valid.count() + bad.count() == len(CASES)
    first = valid.where(F.col("src_offset") == 0).collect()[0]
    assert str(first["amount"]) == "1.01"               # half-up to cents
    assert first["merchant_id"] == "Mérchant "     # case, space and Unicode kept
    assert bad.where(F.col("src_offset") == 2).collect()[0]["raw_value"] == ""
