"""From raw documents to token ids, in stages that each read what the last one kept.

Documents without a language go, then exact copies, then all but one of each
group of near copies. What is left is mixed to the target weights of its sources
and encoded.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import bpe, exact_dedup, language_id, minhash, mixing
from fraudlens.llm.queries import tokenizer_file
from fraudlens.session import stage_table
from fraudlens.sources.tables import read_table


def keyed(docs: DataFrame, name: str) -> tuple[DataFrame, str]:
    """The documents with a key for each row, and the key's name.

    Ids can be missing or shared. The name is one that no column of ``docs`` has.
    Rows of Parquet files are known by their places there. Others, and rows that were
    repeated since they were read, are written first, so that each keeps its key.
    """
    key = "row_key"
    while key in docs.columns:
        key += "_"
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias(f"{key}_file"), F.col("_metadata.row_index").alias(f"{key}_place"))
        places = placed.groupBy(f"{key}_file", f"{key}_place").count().groupBy(f"{key}_file").agg(F.max("count")).collect()
    except AnalysisException:
        places = []
    if places and all(most == 1 for _, most in places):
        numbers = docs.sparkSession.createDataFrame([(f, n << 40) for n, (f, _) in enumerate(sorted(places))], f"{key}_file string, {key}_start long")
        rows = placed.join(F.broadcast(numbers), f"{key}_file")
        return rows.select(*[F.col(f"`{c}`") for c in docs.columns], (F.col(f"{key}_start") + F.col(f"{key}_place")).alias(key)), key
    return stage_table(docs.withColumn(key, F.monotonically_increasing_id()), name), key


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; null texts and those without a letter go.

    A missing ``lang`` is filled with the predicted one."""
    model = language_id.learn_languages(docs)
    if not model.languages:
        return language_id.with_language(docs, model)
    rows, key = keyed(docs, "documents-by-language")
    told = language_id.predict_languages(rows, model, id_col=key).where(F.col("lang_pred") != language_id.UNDETERMINED).toDF("told_key", "told_lang", "told_score")
    found = rows.alias("d").join(told.alias("t"), F.col(f"d.{key}") == F.col("t.told_key"))
    return found.select(*[F.coalesce("d.lang", "t.told_lang").alias("lang") if c == "lang" else F.col(f"d.`{c}`") for c in docs.columns])


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    digest = lambda text: F.sha2(F.translate(F.coalesce(text, F.lit("")), exact_dedup.WHITE_SPACE.decode(), ""), 256)
    kept = exact_dedup.find_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_text")).alias("k")
    stay = docs.alias("d").join(kept, F.col("d.doc_id").eqNullSafe(F.col("k.kept_id")) & (digest(F.col("d.text")) == F.col("k.kept_text")), "left_semi")
    # repeated rows share id and text, and are one document
    names = {f"c{i}": c for i, c in enumerate(docs.columns)}
    rows = stay.select("doc_id", digest(F.col("text")).alias("digest"), F.struct(*[F.col(c).alias(n) for n, c in names.items()]).alias("row"))
    return rows.dropDuplicates(["doc_id", "digest"]).select(*[F.col(f"row.{n}").alias(c) for n, c in names.items()])


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    rows, key = keyed(docs, "documents-to-compare")
    kept = minhash.near_duplicates(rows, id_col=key).where("kept").select(F.col("doc_id").alias(key))
    return rows.join(kept, key, "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; those it passes over go."""
    rows, key = keyed(docs, "documents-to-mix")
    taken = mixing.mix_sources(rows, id_col=key).where("copies > 0").select(
        F.col("doc_id").alias(key), F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias(f"{key}_copy"))
    return rows.join(taken, key).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, with digests of them and of what they decode to."""
    return bpe.encode_documents(docs, tokenizer_file(), with_ids=True)


STAGES = [
    ("language", with_language),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mixing", mixed_sources),
    ("encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
