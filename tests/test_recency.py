"""Salted two-phase top-N equals a plain per-group ranking."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators.recency import top_n


def test_two_phase_top_n_matches_plain_ranking(spark):
    # Made-up rows: one group holds most of them; times repeat to create ties.
    df = spark.range(5000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 7).cast("string")))
        .alias("grp"),
        (F.col("id") % 97).alias("t"), F.col("id").cast("string").alias("tid"))
    order = [F.col("t").desc(), F.col("tid").asc()]
    got = top_n(df, ["grp"], order, 25, buckets=8).select("grp", "tid", "rank")
    want = (df.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)))
            .where(F.col("rank") <= 25).select("grp", "tid", "rank"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    overall = top_n(df, [], order, 10).select("tid", "rank").collect()
    assert [r["rank"] for r in overall] == list(range(1, 11))
