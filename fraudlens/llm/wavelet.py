"""Token ids stored as wavelet matrices, one compressed file for each shard.

A wavelet matrix keeps one bit-plane for each bit of an id, highest first. After
each plane the sequence is dealt again, zeros before ones, so that counting ones
(rank) and finding the k-th one (select) follow a token through all planes. A
shard file answers, without decoding the rest: which token stands at a position,
how often a token occurs before it, and where its k-th occurrence is.

File: magic, then blocks of each plane compressed on their own, then a directory
(sizes, the ones before each block, the documents), then its length and magic.
"""

from __future__ import annotations

import io
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.llm.storage import new_file, open_file
from fraudlens.llm.tokenizing import shared_encoder
from fraudlens.session import stage_table, work_dir

MAGIC = b"WAVEMTX1"
BLOCK_BITS = 1 << 18
DOCUMENTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())])


def write_shard(out, tokens: np.ndarray, bits: int, documents: pa.Table) -> None:
    """Write ``tokens`` (unsigned, below ``2 ** bits``) and the documents they form."""
    pack = zstandard.ZstdCompressor(level=1).compress
    n, at = len(tokens), len(MAGIC)
    out.write(MAGIC)
    offsets, ones, zeros = [at], [], []
    for bit in reversed(range(bits)):
        plane = (tokens & tokens.dtype.type(1 << bit)) != 0
        packed = np.packbits(plane, bitorder="little")
        before = 0
        for start in range(0, n, BLOCK_BITS):
            block = packed[start // 8:(start + BLOCK_BITS) // 8]
            ones.append(before)
            before += int(np.bitwise_count(block).sum())
            at += out.write(pack(block.tobytes()))
            offsets.append(at)
        zeros.append(n - before)
        tokens = np.concatenate([np.compress(~plane, tokens), np.compress(plane, tokens)])
    directory = io.BytesIO()
    np.savez(directory, size=np.array([n, bits, BLOCK_BITS]), zeros=np.array(zeros, np.int64),
             offsets=np.array(offsets, np.int64), ones=np.array(ones, np.int64))
    table = io.BytesIO()
    with pa.ipc.new_stream(table, DOCUMENTS) as writer:
        writer.write_table(documents)
    parts = [pack(directory.getvalue()), pack(table.getvalue())]
    for part in parts:
        out.write(part)
    out.write(struct.pack("<QQ", *map(len, parts)) + MAGIC)


class Shard:
    """A shard file; reads and unpacks only the blocks that a question needs."""

    def __init__(self, file):
        self._file, self._cache = file, {}
        file.seek(0, 2)
        end = file.tell() - 16 - len(MAGIC)
        file.seek(end)
        tail = file.read()
        if tail[16:] != MAGIC:
            raise ValueError("not a whole wavelet matrix file")
        first, second = struct.unpack("<QQ", tail[:16])
        file.seek(end - first - second)
        self._unpack = zstandard.ZstdDecompressor().decompress
        with np.load(io.BytesIO(self._unpack(file.read(first)))) as directory:
            self.n, self.bits, self._block = map(int, directory["size"])
            self._zeros, self._offsets, self._ones = (directory[k] for k in ("zeros", "offsets", "ones"))
        self.documents = pa.ipc.open_stream(self._unpack(file.read(second))).read_all()
        self._blocks = -(-self.n // self._block)

    def _bits(self, level: int, block: int) -> np.ndarray:
        """A block of a plane, packed; the last few stay in memory."""
        k = level * self._blocks + block
        if k not in self._cache:
            if len(self._cache) >= 64:
                self._cache.clear()
            self._file.seek(int(self._offsets[k]))
            data = self._file.read(int(self._offsets[k + 1] - self._offsets[k]))
            self._cache[k] = np.frombuffer(self._unpack(data), np.uint8)
        return self._cache[k]

    def _rank(self, level: int, i: int) -> int:
        """Ones of a plane before position ``i``."""
        if i >= self.n:
            return self.n - int(self._zeros[level])
        block, inside = divmod(i, self._block)
        data = self._bits(level, block)
        whole = int(np.bitwise_count(data[:inside // 8]).sum())
        rest = int(data[inside // 8]) & ((1 << inside % 8) - 1)
        return int(self._ones[level * self._blocks + block]) + whole + rest.bit_count()

    def _select(self, level: int, bit: int, k: int) -> int:
        """Position of the ``k``-th one or zero of a plane, from 0."""
        first = level * self._blocks
        before = self._ones[first:first + self._blocks]
        if not bit:
            before = np.arange(self._blocks) * self._block - before
        block = int(np.searchsorted(before, k, side="right")) - 1
        count = min(self._block, self.n - block * self._block)
        plane = np.unpackbits(self._bits(level, block), count=count, bitorder="little")
        return block * self._block + int(np.flatnonzero(plane == bit)[k - int(before[block])])

    def access(self, i: int) -> int:
        """The token at position ``i``."""
        if not 0 <= i < self.n:
            raise IndexError(i)
        token = 0
        for level in range(self.bits):
            block, inside = divmod(i, self._block)
            bit = int(self._bits(level, block)[inside // 8]) >> inside % 8 & 1
            ones = self._rank(level, i)
            i = int(self._zeros[level]) + ones if bit else i - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where a token's occurrences before ``end`` stand after the last plane."""
        low, high = 0, end
        for level in range(self.bits):
            a, b = self._rank(level, low), self._rank(level, high)
            if token >> (self.bits - 1 - level) & 1:
                low, high = int(self._zeros[level]) + a, int(self._zeros[level]) + b
            else:
                low, high = low - a, high - b
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs, or occurs before position ``end``."""
        if not 0 <= token < 1 << self.bits:
            return 0
        low, high = self._range(token, self.n if end is None else min(max(end, 0), self.n))
        return high - low

    def find(self, token: int, k: int) -> int:
        """Position of a token's ``k``-th occurrence, from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(k)
        i = self._range(token, self.n)[0] + k
        for level in reversed(range(self.bits)):
            bit = token >> (self.bits - 1 - level) & 1
            i = self._select(level, bit, i - int(self._zeros[level]) if bit else i)
        return i

    def tokens(self) -> np.ndarray:
        """The whole sequence, undealt plane by plane from the last."""
        dtype = np.uint16 if self.bits <= 16 else np.uint32
        out = np.zeros(self.n, dtype)
        for level in reversed(range(self.bits)):
            packed = np.concatenate([self._bits(level, b) for b in range(self._blocks)] or [np.empty(0, np.uint8)])
            plane = np.unpackbits(packed, count=self.n, bitorder="little").view(bool)
            zeros, dealt = int(self._zeros[level]), out
            dealt[zeros:] |= dtype(1 << (self.bits - 1 - level))
            out = np.empty_like(dealt)
            out[np.flatnonzero(~plane)] = dealt[:zeros]
            out[np.flatnonzero(plane)] = dealt[zeros:]
        return out


def write_token_shards(docs: DataFrame, tokenizer_file: str, end_id: int = 1, *, id_col: str = "doc_id",
                       text_col: str = "text", folder: str | None = None, shard_tokens: int = 4_000_000) -> DataFrame:
    """Encode every text and write the ids, in ascending order of ids, as shard files.

    Returns a row for each file: path, its partition and number there, n_tokens,
    and start, the ids of all files before it. Null texts count as empty, and each
    document ends with ``end_id``. Null ids come first; rows that share an id
    follow each other by text. A file takes whole documents until it holds
    ``shard_tokens`` ids, so its size is bounded but for longer documents. Other
    columns are ignored. An empty table gives no files.
    """
    spark = docs.sparkSession
    folder = folder or work_dir(spark, "token-shards")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(tokenizer_file), TaskContext.get().partitionId()
        end = np.array([end_id], encoder.dtype).tobytes()
        ids, kept, held, number = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            path = f"{folder}/shard-{part:06d}-{number:05d}.wave"
            lengths = [len(x) // encoder.dtype.itemsize for x in kept]
            with new_file(path) as out:
                write_shard(out, np.frombuffer(b"".join(kept), encoder.dtype), encoder.bits,
                            pa.table([ids, lengths], schema=DOCUMENTS))
            return pa.RecordBatch.from_pydict({"path": [path], "part": [part], "number": [number], "n_tokens": [sum(lengths)]})

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids.append(doc_id.as_py())
                kept.append(encoder.encode(text.as_py()) + end)
                held += len(kept[-1]) // encoder.dtype.itemsize
                if held >= shard_tokens:
                    yield flush()
                    ids, kept, held, number = [], [], 0, number + 1
        if ids:
            yield flush()

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = stage_table(ordered.mapInArrow(write, "path string, part long, number long, n_tokens long"), "token-shard-list")
    # one row for each partition meets in the first window, the files of one partition in the second
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part")).select(
        "part", (F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")).alias("before"))
    within = Window.partitionBy("part").orderBy("number")
    return files.join(parts, "part").select(
        "path", "part", "number", "n_tokens",
        (F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"))


def read_token_shards(files: DataFrame) -> DataFrame:
    """Decode shard files to a row for each document.

    Columns: doc_id, start (ids of all documents before it), n_tokens and
    ids_crc32 over its ids as little-endian unsigned 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_file(row["path"]) as file:
                    shard = Shard(file)
                    tokens = shard.tokens()
                lengths = shard.documents["n_tokens"].to_numpy()
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(tokens[e - n:e].astype("<u4")) for n, e in zip(lengths, ends)]
                yield pa.RecordBatch.from_arrays(
                    [shard.documents["doc_id"].combine_chunks(), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(crcs, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (files.select("path", "start").repartition(max(1, files.count()))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
