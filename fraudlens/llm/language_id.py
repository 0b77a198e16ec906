"""Language of whole texts by naive Bayes over hashed character n-grams.

Each place of a lower-cased text gives the pair and the triple of letters that
begin there; both are hashed into one table of buckets. Learning sums the
buckets of each language over all labelled texts. The logarithms of their shares
form a small matrix, which every task receives, and a text's score for a
language is the sum over its n-grams.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Prediction for texts without letters.
UNDETERMINED = "und"

HASH_BITS = 16
_FACTORS = np.array([2_654_435_761, 2_246_822_519, 3_266_489_917], np.uint32)
#: Letters handled at once; bounds the arrays of a very long text.
_SPAN = 1 << 20

_has_letter = regex.compile(r"\p{L}").search


def buckets(text: str) -> Iterator[np.ndarray]:
    """The buckets of a text's letter pairs and triples, span by span."""
    for start in range(0, len(text), _SPAN):
        part = text[start:start + _SPAN + 2].lower()
        if start + _SPAN + 2 > len(text):
            part += "\n\n"
        letters = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        pair = letters[:-2] * _FACTORS[0] + letters[1:-1] * _FACTORS[1]
        triple = pair + letters[2:] * _FACTORS[2]
        for mixed in (pair, triple):
            yield (mixed ^ mixed >> np.uint32(15)) * _FACTORS[0] >> np.uint32(32 - HASH_BITS)


@dataclass
class LanguageModel:
    """Learned languages in order of name, and the logarithm of each bucket's share of them."""

    languages: list[str]
    prior: np.ndarray
    log_shares: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability."""
        if not text or not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0
        score = self.prior.copy()
        for found in buckets(text):
            score += [row[found].sum(dtype=np.float64) for row in self.log_shares]
        best = int(score.argmax())
        return self.languages[best], float(1 / np.exp(score - score[best]).sum())


def learn_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang", smoothing: float = 0.5) -> LanguageModel:
    """Count the n-grams of every labelled text.

    Rows without a label or text are left out. Each task adds up its own counts
    first; what reaches the driver is one number for each language and bucket.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 + (1 << HASH_BITS), np.int64))
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                found[lang][-1] += 1
                for part in buckets(text):
                    found[lang][:-1] += np.bincount(part, minlength=1 << HASH_BITS)
        for lang, numbers in found.items():
            used = np.flatnonzero(numbers)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used), pa.string()), "bucket": used, "n": numbers[used]})

    labelled = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text")).dropna()
    rows = (labelled.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), 1 + (1 << HASH_BITS)))
    counts[[place[x] for x in rows["lang"].to_pylist()], rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    texts, counts = counts[:, -1], counts[:, :-1] + smoothing
    return LanguageModel(names, np.log(texts / max(texts.sum(), 1)),
                         np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict every whole text's language from the text alone.

    Returns a row for each row: doc_id, lang_pred (``und`` for a text that is null
    or has no letter) and score, the language's probability (0 for ``und``). Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column(0), "lang_pred": pa.array([x[0] for x in found], pa.string()),
                "score": pa.array([x[1] for x in found], pa.float64())})

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(predict, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """The rows whose text has a language, with all their columns.

    Null texts and those without a letter have none. A model that has learned no
    language cannot tell them apart, so letters alone decide then.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def told(text: str | None) -> bool:
        if not shared.value.languages:
            return bool(text and _has_letter(text))
        return shared.value.predict(text)[0] != UNDETERMINED

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([told(t) for t in batch.column(text_col).to_pylist()], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def fold(key: Column, folds: int) -> Column:
    """A row's fold by the CRC-32 of its key as text; null counts as empty."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds
