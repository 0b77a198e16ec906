"""The training-data operators applied to whole tables.

Each function takes a session and the folder that holds the Parquet tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import (bpe, exact_dedup, hard_negatives, language_id, lexical_search, line_dedup, minhash, mixing, nearest, recurrent_lm,
                           secret_scan, warc, wavelet)
from fraudlens.session import work_dir
from fraudlens.sources.tables import read_table


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written for all of them."""
    files = wavelet.write_token_shards(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return wavelet.read_token_shards(files)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    return exact_dedup.find_copies(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix of the sources in proportion 3, 1, 2 takes from each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of what they decode to."""
    return bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the web archives written for all pages."""
    folder = work_dir(spark, "web-archive")
    warc.archive_pages(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_pages(spark, folder)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets in every document."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"))


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    fold = language_id.fold(F.col("doc_id"), 5)
    model = language_id.learn_languages(docs.where(fold != 0))
    return language_id.predict_languages(docs, model).select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near duplicates, and which of each group stays."""
    return minhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-likelihood under a model learned from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return recurrent_lm.score_documents(docs, language_id.fold(F.col("doc_id"), 10) == 0)


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after every seventh label was moved on by one."""
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(rows.withColumn("label", label), F.col("vec_id") % 100 == 0)


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of every document an earlier one has too, and a digest of what stays."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"), "most_documents")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return lexical_search.ranked_search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
