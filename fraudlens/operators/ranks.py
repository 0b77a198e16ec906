"""Exact percentiles of large groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_ranks(rows: DataFrame, by: Sequence[str], value: str, percents: Mapping[str, int], width: int) -> DataFrame:
    """Per group, the nearest-rank percentiles of a whole-number column, under the names in ``percents``.

    Rows are first counted by value, and values by ranges of ``width``. The sums of the
    ranges tell in which one a rank lies, and only that range is put in order. ``by``
    and ``value`` are not null.
    """
    counts = rows.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    ranges = counts.groupBy(*by, "_range").agg(F.sum("_n").alias("_size"))
    total = F.sum("_size").over(Window.partitionBy(*by))
    before = F.sum("_size").over(Window.partitionBy(*by).orderBy("_range")) - F.col("_size")
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.expr(f"({percent} * _total + 99) div 100 - _before").alias("rank")) for name, percent in percents.items()])
    held = (ranges.withColumns({"_total": total, "_before": before}).select(*by, "_range", "_size", F.explode(ranks).alias("_r"))
            .where("_r.rank between 1 and _size").select(*by, "_range", "_r.*"))
    upto = F.sum("_n").over(Window.partitionBy(*by, "_range", "name").orderBy(value))
    found = counts.join(held, [*by, "_range"]).withColumn("_upto", upto).where("_upto >= rank and _upto - _n < rank")
    return found.groupBy(*by).agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in percents])
