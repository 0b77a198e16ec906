import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fraudlens.llm.tokenizing import TextEncoder
from fraudlens.llm.wavelet import DOCUMENTS, Shard, read_token_shards, write_shard, write_token_shards

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    "", " ", "\n\t", "The cat's hat, don't!! 123 4.5", "ΣΑΣ ΟΔΟΣ. Σ", "İstanbul İ", "é ́x å", "ẞß ŉ ǅ",
    "a\x1cb\x1dc", "x y z​w　q", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>", "日本語 中文。 🙂👍🏽",
    "word. word, wOrD; x.y ... .a", "KK ÅÅ", "\x85next\x00null", "'S 'll 'LL we'Re", "½ Ⅷ ² 1٠", "ﬁne ǆ Ǆ",
]


def random_texts(n, seed=5):
    rng = random.Random(seed)
    letters = "aAbBéÉİıΣςσ'.,;:!?-_<|>0129 \n\t \x1f́̈ßẞ日🙂‍K"
    return ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


@pytest.mark.parametrize("file", [WORD_FILE, BYTE_FILE])
def test_encoder_agrees_with_the_library(file):
    library, encoder = Tokenizer.from_file(file), TextEncoder(file, cache_words=50)
    for text in ODD_TEXTS + random_texts(1500):
        ids = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert ids == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("n,high", [(1, 5), (7, 3), (5000, 49408), (600_000, 40)])
def test_shard_answers_like_the_plain_sequence(n, high):
    tokens = np.random.default_rng(n).integers(0, high, n).astype(np.uint16)
    out = io.BytesIO()
    write_shard(out, tokens, 16, pa.table([[None], [n]], schema=DOCUMENTS))
    shard = Shard(out)
    assert (shard.tokens() == tokens).all()
    rng = random.Random(1)
    for _ in range(30):
        i, token = rng.randrange(n), int(tokens[rng.randrange(n)])
        places = np.flatnonzero(tokens == token)
        k = rng.randrange(len(places))
        assert shard.access(i) == tokens[i]
        assert shard.count(token) == len(places)
        assert shard.count(token, i) == (tokens[:i] == token).sum()
        assert shard.find(token, k) == places[k]
    assert shard.count(high) == 0 and shard.count(1 << 20) == 0
    with pytest.raises(IndexError):
        shard.find(high, 0)


def test_documents_follow_each_other_in_order(spark):
    rows = [(i * 7 % 101, t, "clash") for i, t in enumerate(ODD_TEXTS + ["word " * 30_000])] + [(None, None, None), (3, "again", "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)
    files = write_token_shards(docs, WORD_FILE, shard_tokens=200)
    got = read_token_shards(files).orderBy("start").collect()
    library, start = Tokenizer.from_file(WORD_FILE), 0
    expected = []
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in got] == expected


def test_empty_table(spark):
    files = write_token_shards(spark.createDataFrame([], "doc_id long, text string"), WORD_FILE)
    assert read_token_shards(files).collect() == []
