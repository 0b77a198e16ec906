"""Approximate aggregates against brute-force exact values."""

from collections import defaultdict

from fraudlens.plans import reports, scoring


def _share_at_or_below(values, v):
    return sum(1 for x in values if x <= v) / len(values)


def test_usd_quantiles_rank_error(spark, medium):
    usd = defaultdict(list)
    for r in scoring.usd_amounts(spark, medium).join(
            spark.read.parquet(f"{medium}/payment_events.parquet").select("transaction_id", "payment_rail")
            .dropDuplicates(["transaction_id"]), "transaction_id").collect():
        usd[r["payment_rail"]].append(float(r["amount_usd"]))
    for r in reports.approx_usd_amount_quantiles(spark, medium).collect():
        vals = usd[r["payment_rail"]]
        assert r["transactions"] == len(vals)
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            assert abs(_share_at_or_below(vals, r[col]) - q) <= 0.01 + 1.0 / len(vals)


def test_distinct_users_within_five_percent(spark, medium):
    from pyspark.sql import functions as F
    exact = {(r["day"], r["payment_rail"]): r["users"] for r in
             scoring.load_usd(spark, medium, ["payment_rail"])
             .withColumn("day", F.date_from_unix_date(F.floor(F.col("event_time") / 86_400_000).cast("int")))
             .groupBy("day", "payment_rail").agg(F.count_distinct("user_id").alias("users")).collect()}
    approx = reports.approx_distinct_users_per_rail_day(spark, medium).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r["day"], r["payment_rail"])]
        assert abs(r["users_approx"] - e) <= 0.05 * e
