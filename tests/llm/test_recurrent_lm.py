import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fraudlens.llm import recurrent_lm
from fraudlens.llm.language_id import fold
from fraudlens.llm.recurrent_lm import HEAD, UNITS, RecurrentModel, score_documents
from fraudlens.sources.tables import read_table


def small_model(seed=1):
    model = RecurrentModel(1 / np.arange(1.0, HEAD + 2), seed)
    rng = np.random.default_rng(seed)
    for name, values in model.weights.items():
        values += rng.normal(0, 0.3, values.shape).astype(np.float32)
    return model


def test_probabilities_sum_to_one():
    model = small_model()
    state = np.random.default_rng(2).standard_normal((1, UNITS)).astype(np.float32)
    logs = model.log_shares(np.repeat(state, HEAD + 1, axis=0), np.arange(HEAD + 1))
    assert np.exp(logs.astype(np.float64)).sum() == pytest.approx(1, abs=1e-4)


def test_scores_do_not_depend_on_company():
    model, rng = small_model(), np.random.default_rng(3)
    texts = [np.append(rng.integers(0, HEAD + 1, n), 7).astype(np.uint16) for n in (0, 1, 5, 31, 32, 33, 500, 3, 90)]
    alone = [model.score([t])[0] for t in texts]
    assert model.score(texts) == pytest.approx(alone, rel=1e-4)
    assert model.score(texts, lanes=2, window=5) == pytest.approx(alone, rel=1e-4)


def test_fitting_learns_a_pattern():
    stream = np.tile(np.array([1, 2, 3, 200, 4, 0], np.uint16), 80_000)
    model = RecurrentModel(np.bincount(stream, minlength=HEAD + 1) + 0.1)
    before = model.score([stream[:6]])[0]
    model.fit(stream)
    assert model.score([stream[:6]])[0] > before / 50


def test_every_text_is_learned_from(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "TASK_TOKENS", 1000)
    seen = spark.sparkContext.accumulator(0)

    class Counted(RecurrentModel):
        def fit(self, stream, lanes=128):
            if lanes > 1:
                seen.add(len(stream))
            super().fit(stream, lanes)

    monkeypatch.setattr(recurrent_lm, "RecurrentModel", Counted)
    texts = [np.tile(np.array([i % 5 + 1, 200, 0], np.uint16), 50 if i else 3000) for i in range(100)]
    tokens, counts = sum(map(len, texts)), np.bincount(np.concatenate(texts), minlength=HEAD + 1) + 0.1
    rows = spark.createDataFrame([(i, t.tobytes()) for i, t in enumerate(texts)], "row long, places binary")
    model = recurrent_lm.fit_model(rows, counts, tokens)
    assert seen.value == tokens
    assert (model.score(texts[:5]) > RecurrentModel(counts).score(texts[:5])).all()


def test_a_short_text_is_fitted_whole():
    model = RecurrentModel(np.ones(HEAD + 1))
    before = model.values()
    model.fit(np.array([5, 6, 0], np.uint16))
    assert (model.values() != before).any()


def brute_base(rows, held_out):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t in rows}
    counts = Counter(w for i, t in tokens.items() if not held_out(i) for w in t)
    total, scale = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    return {i: (held_out(i), len(t), sum(w in counts for w in t), total, sum(math.log10((counts[w] + 0.1) / scale) for w in t)) for i, t in tokens.items()}


def test_counts_and_held_out_likelihood(spark, medium):
    docs = read_table(spark, medium, "documents")
    got = score_documents(docs, fold(F.col("doc_id"), 10) == 0).collect()
    want = brute_base([(r.doc_id, r.text) for r in docs.collect()], lambda i: zlib.crc32(str(i).encode()) % 10 == 0)
    assert len(got) == len(want)
    for r in got:
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:4]
        assert r.base_score == pytest.approx(want[r.doc_id][4], rel=1e-9)
    tested = [r for r in got if r.held_out]
    assert sum(r.score for r in tested) > 0.97 * sum(r.base_score for r in tested)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "One two ONE"), (None, "one new"), (3, "One two ONE"), (5, "w " * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    got = score_documents(docs, F.col("doc_id") == 5).collect()
    assert sorted((r.n_tokens, r.n_known) for r in got) == [(1, 1), (1, 1), (3, 3), (4, 4), (4, 4), (100_001, 1)]
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)
    assert all(r.base_score == 0 for r in score_documents(docs, F.lit(True)).collect())
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), F.lit(False)).collect() == []
