"""Mixing sources to target weights by systematic sampling, in DataFrame operations.

Every source gets a target in words. Within a source each document is expected
``target / size`` times. Those expected copies are summed along the source from
a random offset, and a document is taken once for each whole number that the sum
crosses at it. So counts differ from the expected by less than one, over the
whole source and over any stretch of it. Documents stand in order of length,
which keeps the words taken near the target as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.session import broadcast_if_small, stage_table

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words to take from each source, from its ``source`` and ``source_size``.

    Sources in order of code points, null last, have the ``weights``, repeated as
    needed, and share ``total`` times all words. No target exceeds ``most`` times
    its source; the excess goes to the others by weight until all fit. So the
    targets are the weights times one common level, cut at each source's limit.
    """
    if not 0 <= total <= most:
        raise ValueError("total must lie between 0 and most")
    # one row for each source: these windows are as small as the list of sources
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))) - 1
    listed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(most))
    tightest_first = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(float(total)) - F.coalesce(F.sum(limit).over(tightest_first), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(tightest_first), F.lit(0.0))
    level = F.max("level").over(everything)
    return (listed.withColumn("level", left / weight_left)
            .select("source", "source_size", F.least(limit, F.col("weight") * level).alias("target")))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), total: float = 1.5, most: float = 2.0, *,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17,
                slices: int = 32) -> DataFrame:
    """How often the mix takes each document.

    Returns a row for each row: doc_id, source, size (its words), source_size and
    target (those of its source), copies, and taken (copies times size). Null and
    blank texts have size 0; they are counted like others but add no words, and a
    source without words gives no copies. Null sources form one source. Equal
    inputs give equal results. A null id stands before others; rows that share an
    id are documents of their own. Other columns are ignored.

    A source is never ordered as a whole: lengths are banded (a fifth apart at
    most), bands are dealt into ``slices`` by id, and only the counts of these
    parts are summed across the source.
    """
    sized = stage_table(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col).cast("string")).alias("size"))
        .withColumn("band", F.floor(F.log2(F.col("size") + 1) * 4).cast("int"))
        .withColumn("slice", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(slices)).cast("int")), "document-sizes")
    key = ["source", "band", "slice"]
    parts = stage_table(sized.groupBy(*key).agg(F.count("*").alias("docs"), F.sum("size").alias("words")), "source-parts")
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most)
    before = F.sum("docs").over(Window.partitionBy("source").orderBy("band", "slice")) - F.col("docs")
    # offsets with few digits keep sums exact where every document is taken equally often
    offset = F.pmod(F.xxhash64("p.source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    plan = parts.withColumn("before", before).alias("p").join(
        targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        *[F.col(f"p.{k}").alias(f"part_{k}") for k in key], "before", "source_size", "target", offset.alias("offset"))
    plan = broadcast_if_small(stage_table(plan, "source-plan"))
    joined = sized.join(plan, [sized[k].eqNullSafe(plan[f"part_{k}"]) for k in key])
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("size", "doc_id")) + F.col("before")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    crossed = F.floor(F.col("offset") + rank * expected) - F.floor(F.col("offset") + (rank - 1) * expected)
    return (joined.withColumn("copies", F.least(crossed, F.ceil(expected)).cast("long"))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))

