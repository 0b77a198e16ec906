import pytest
from pyspark.sql import functions as F

import corpus_pipeline

ROWS = [
    (1, "the first document has a few words", "en", "a"), (2, "the first  document has a few words ", "en", "a"),
    (3, None, "en", "a"), (4, "123 456", "en", "b"), (5, "", None, None), (6, "das ist ein ganz anderer Text", "de", "b"),
    (6, "das ist ein ganz anderer Text", "de", "b"), (None, "a document without any id is kept", None, None),
    (7, " ".join(f"w{i}" for i in range(200)), "en", "a"), (8, " ".join(f"w{i}" for i in range(199)), "en", "b"),
]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*r, len(r[1] or "")) for r in ROWS], "doc_id long, text string, lang string, source string, n_chars long")


def test_each_stage(spark, docs):
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "")
        assert result.columns == docs.columns
        kept.append(ids(result))
        docs = spark.createDataFrame(result.collect(), docs.schema)
    assert kept[0] == [1, 2, 6, 6, 7, 8, None]
    assert kept[1] == [2, 6, 7, 8, None]
    assert kept[2] == [2, 6, 7, None]
    assert set(kept[3]) <= {2, 6, 7, None} and all(kept[3].count(i) <= 2 for i in kept[3])
    assert ids(corpus_pipeline.STAGES[-1][1](spark, docs, "")) == kept[3]


def test_rows_without_letters_go_whatever_their_id(spark):
    rows = [(None, "a text with letters", "en"), (None, "12 34", "en"), (1, "another text", "en"), (1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.text for r in corpus_pipeline.with_language(spark, docs, "").collect()) == ["a text with letters", "another text"]


def test_documents_stay_when_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "a text", None), (2, "ein Text", None), (3, "12", None), (4, None, None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.with_language(spark, docs, "").collect()) == [1, 2]


@pytest.mark.parametrize("doc_id", [None, 7])
def test_sources_keep_their_targets_when_ids_are_missing_or_shared(spark, doc_id):
    rows = [(doc_id, f"text {i} of ten words in all that differ somehow", s) for s in "abc" for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.source: r["count"] for r in corpus_pipeline.mixed_sources(spark, docs, "").groupBy("source").count().collect()}
    # 1.5 times all words by weights 3, 1 and 2, and no source more than twice
    assert got["a"] == 200 and abs(got["b"] - 250 / 3) < 1 and abs(got["c"] - 500 / 3) < 1


def test_whole_run(spark, small):
    got = corpus_pipeline.run(spark, small)
    assert got.count() > 100 and got.where("size(ids) <> n_tokens").isEmpty()


def test_columns_with_any_name_come_through(spark):
    names = ["row_key", "row_key_", "kept_text", "kept_id", "mix_row", "mix_copies", "row", "digest", "told_lang"]
    rows = [(i, f"{t} with ten words that nobody else has written {i}", "en", "a", *(f"{n} {i}" for n in names)) for i, t in enumerate(["one text", "another text", "a third"])]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns and {tuple(r) for r in got.collect()} <= set(rows)


def test_different_texts_with_one_id_are_compared_by_themselves(spark):
    text = lambda a, n: " ".join(f"{a}{i}" for i in range(n))
    docs = spark.createDataFrame([(1, text("x", 100)), (1, text("y", 100)), (2, text("y", 101)), (2, text("z", 9))], "doc_id long, text string")
    got = [r.text[:1] for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(got) == ["x", "y", "z"]


def test_missing_languages_are_predicted(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(5)] + [(9, "der Hund und die Katze", "de"), (10, "the dog", None), (11, "die Katze", None)]
    got = corpus_pipeline.with_language(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), "")
    assert {r.doc_id: r.lang for r in got.where("doc_id > 5").collect()} == {9: "de", 10: "en", 11: "de"}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").collect() == []


def test_rows_of_files_get_their_keys_without_a_copy(spark, tmp_path, monkeypatch):
    spark.range(90).selectExpr("id % 7 as doc_id", "'a' as text").repartition(3).write.parquet(str(tmp_path / "docs"))
    docs, written = spark.read.parquet(str(tmp_path / "docs")), []
    monkeypatch.setattr(corpus_pipeline, "stage_table", lambda df, name: written.append(name) or df)
    rows, key = corpus_pipeline.keyed(docs, "keyed")
    assert rows.select(key).distinct().count() == rows.count() == 90 and not written
    corpus_pipeline.keyed(docs.withColumn("copy", F.explode(F.array(F.lit(1), F.lit(2)))), "keyed")
    assert written == ["keyed"]
