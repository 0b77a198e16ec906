from pyspark.sql import functions as F

from fraudlens.llm.language_id import fold, learn_languages, predict_languages
from fraudlens.sources.tables import read_table


def test_held_out_accuracy(spark, medium):
    docs = read_table(spark, medium, "documents")
    test = fold(F.col("doc_id"), 5) == 0
    model = learn_languages(docs.where(~test))
    found = predict_languages(docs.where(test), model).join(docs.select("doc_id", "lang"), "doc_id")
    right, n = found.agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert n > 150 and right / n > 0.95


def test_odd_rows(spark):
    learned = [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "fr"), ("x", None)]
    model = learn_languages(spark.createDataFrame(learned, "text string, lang string"))
    assert model.languages == ["de", "en"]
    rows = [(1, None), (2, ""), (3, "12 + 34 !"), (4, "the dog"), (5, "und die"), (None, "The Cat" * 300_000), (4, "the dog")]
    got = predict_languages(spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("x")), model).collect()
    assert [(r.doc_id, r.lang_pred) for r in got] == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (None, "en"), (4, "en")]
    assert all(0 <= r.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    got = predict_languages(spark.createDataFrame([(1, "text")], "doc_id long, text string"), model).first()
    assert (got.lang_pred, got.score) == ("und", 0.0)
