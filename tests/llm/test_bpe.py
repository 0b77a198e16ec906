import hashlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fraudlens.llm.bpe import PairEncoder, encode_documents
from tests.llm.test_token_shards import BYTE_FILE, ODD_TEXTS, WORD_FILE, random_texts

TEXTS = [*ODD_TEXTS, *random_texts(2000, seed=8), "aaaa aaaaaaa aaaaaaaaaaa zzzzzzzz " + "ab" * 500, "word " * 20_000]


def test_agrees_with_the_library(spark):
    library = Tokenizer.from_file(WORD_FILE)
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, None)], "doc_id long, text string").selectExpr("*", "1 ids", "2 n_tokens")
    got = {r.doc_id: r for r in encode_documents(docs, WORD_FILE, with_ids=True).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (None, "")]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].ids == ids and got[i].n_tokens == len(ids), repr(text)
        assert got[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_small_cache_gives_the_same_ids():
    small, large = PairEncoder(WORD_FILE, cache_words=3), PairEncoder(WORD_FILE)
    assert [*small.encode(TEXTS[:8]), *small.encode(TEXTS[8:300])] == [*large.encode(TEXTS[:300])]


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        PairEncoder(BYTE_FILE)


def test_empty_table(spark):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), WORD_FILE).collect() == []
