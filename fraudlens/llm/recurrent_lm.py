"""Log-likelihood of whole documents under a gated recurrent language model.

Words are counted over all training texts. The most frequent words are dealt into
classes of equal size; all others form one more class. A gated recurrent unit
reads a text word by word. From its state it predicts the next word's class, and
then the word among its class. Within the class of rare words, shares follow the
counts, so every word, an unseen one included, has a probability, and these sum
to one.

The recurrent weights are fitted by truncated backpropagation on all training
texts, in a few rounds. In each round every task goes on from the shared weights
with texts of its own, and the mean of what the tasks learned is shared next. A
text is scored in windows, and the state is carried from each to the next.
"""

from __future__ import annotations

import heapq
import io
import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.llm.words import word_hashes
from fraudlens.session import stage_table

#: Stands for the end of a text among the word hashes.
END = -1
#: Frequent words with a place in the model, by class and place in the class.
CLASSES, CLASS_WORDS = 64, 64
HEAD = CLASSES * CLASS_WORDS
#: Words whose counts every task receives (16 bytes each); other counts are joined.
KNOWN_WORDS = 1 << 18
UNITS = 32
WINDOW = 16
#: Rounds of fitting at most, and tokens that a task learns from in each.
ROUNDS, TASK_TOKENS = 4, 2_000_000
#: Parts of the weights that are averaged apart from each other.
PARTS = 16


def _softmax(x: np.ndarray) -> np.ndarray:
    """Each row's shares, written over ``x``."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


class RecurrentModel:
    """A gated recurrent unit with a class-factored softmax over word places.

    Places run from 0 to ``HEAD`` - 1 by frequency; ``HEAD`` stands for all other
    words. Without training, predictions equal the shares in ``counts``.
    """

    def __init__(self, counts: np.ndarray, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        shares = np.log(counts / counts.sum()).astype(np.float32)
        words = shares[:HEAD].reshape(CLASSES, CLASS_WORDS)
        self.weights = {
            "input": draw(HEAD + 1, 3 * UNITS), "state": draw(UNITS, 3 * UNITS),
            "classes": np.zeros((UNITS, CLASSES + 1), np.float32),
            "class_bias": np.append(np.log(np.exp(words).sum(axis=1)), shares[HEAD]).astype(np.float32),
            "words": np.zeros((CLASSES, UNITS, CLASS_WORDS), np.float32), "word_bias": words.copy(),
        }
        self._squares = {k: np.full_like(v, 1e-8) for k, v in self.weights.items()}

    def steps(self, places: np.ndarray, fresh: np.ndarray, state: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each column of ``places``; ``fresh`` marks where a text begins."""
        u = self.weights["state"]
        x = self.weights["input"][places]
        states = np.empty((places.shape[1], len(places), UNITS), np.float32)
        for t in range(places.shape[1]):
            state = state * ~fresh[:, t, None]
            inner = state @ u
            gates = 1 / (1 + np.exp(-(x[:, t, :2 * UNITS] + inner[:, :2 * UNITS])))
            reset, update = gates[:, :UNITS], gates[:, UNITS:]
            new = np.tanh(x[:, t, 2 * UNITS:] + reset * inner[:, 2 * UNITS:])
            if keep is not None:
                keep.append((state, inner[:, 2 * UNITS:], reset, update, new))
            state = states[t] = new + update * (state - new)
        return states

    def log_shares(self, states: np.ndarray, targets: np.ndarray, slopes: bool = False):
        """Natural logarithm of each target's probability, and the slopes by state and weights if asked for."""
        w = self.weights
        group = targets // CLASS_WORDS
        shares = _softmax(states @ w["classes"] + w["class_bias"])
        rows = np.arange(len(targets))
        logs = np.log(shares[rows, group])
        found = {}
        if slopes:
            shares[rows, group] -= 1
            found = {"classes": states.T @ shares, "class_bias": shares.sum(axis=0), "back": shares @ w["classes"].T}
        # a product for each class; all else is done for all classes at once
        order = np.argsort(group.astype(np.uint8), kind="stable")
        ends = np.searchsorted(group[order], np.arange(CLASSES + 1))
        order = order[:ends[-1]]
        classes = [(k, slice(ends[k], ends[k + 1])) for k in np.flatnonzero(np.diff(ends))]
        part, place, rows = states[order], targets[order] % CLASS_WORDS, np.arange(len(order))
        shares = np.empty((len(order), CLASS_WORDS), np.float32)
        for k, at in classes:
            np.matmul(part[at], w["words"][k], out=shares[at])
        shares += w["word_bias"][group[order]]
        _softmax(shares)
        logs[order] += np.log(shares[rows, place])
        if slopes:
            shares[rows, place] -= 1
            found |= {name: np.zeros_like(w[name]) for name in ("words", "word_bias")}
            back = np.empty_like(part)
            for k, at in classes:
                np.matmul(part[at].T, shares[at], out=found["words"][k])
                np.add.reduce(shares[at], axis=0, out=found["word_bias"][k])
                np.matmul(shares[at], w["words"][k].T, out=back[at])
            found["back"][order] += back
        return (logs, found) if slopes else logs

    def _move(self, name: str, slope: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
        squares = self._squares[name]
        squares[at] += slope * slope
        self.weights[name][at] -= rate * slope / np.sqrt(squares[at])

    def fit(self, stream: np.ndarray, lanes: int = 128) -> None:
        """Learn from texts joined into one sequence, each with its end: once through, window by window.

        The few tokens that are left when the sequence is dealt into lanes follow in one lane.
        """
        length = len(stream) // lanes
        if length * lanes < len(stream):
            self.fit(stream[length * lanes:], lanes=1)
        if not length:
            return
        end = np.int64(stream[-1])
        targets = stream[:length * lanes].reshape(lanes, length).astype(np.int64)
        places = np.concatenate([np.full((lanes, 1), end), targets[:, :-1]], axis=1)
        fresh = places == end
        state, u = np.zeros((lanes, UNITS), np.float32), self.weights["state"]
        for start in range(0, length, WINDOW):
            now = slice(start, start + WINDOW)
            kept: list = []
            states = self.steps(places[:, now], fresh[:, now], state, kept)
            width = len(states)
            _, found = self.log_shares(states.reshape(-1, UNITS), targets[:, now].T.ravel(), slopes=True)
            back = found["back"].reshape(width, lanes, UNITS)
            into = np.empty((width, lanes, 3 * UNITS), np.float32)
            state_slope, carried = np.zeros_like(u), np.zeros((lanes, UNITS), np.float32)
            for t in reversed(range(width)):
                old, inner, reset, update, new = kept[t]
                slope = back[t] + carried
                by_new = slope * (1 - update) * (1 - new * new)
                by_reset = by_new * inner * reset * (1 - reset)
                by_update = slope * (old - new) * update * (1 - update)
                into[t] = np.concatenate([by_reset, by_update, by_new], axis=1)
                by_inner = np.concatenate([by_reset, by_update, by_new * reset], axis=1)
                state_slope += old.T @ by_inner
                carried = (slope * update + by_inner @ u.T) * ~fresh[:, start + t, None]
            state = states[-1]
            self._move("state", np.clip(state_slope, -50, 50))
            for name in ("classes", "class_bias", "words", "word_bias"):
                self._move(name, found[name])
            read = places[:, now].T.ravel()
            order = np.argsort(read, kind="stable")
            used, first = np.unique(read[order], return_index=True)
            self._move("input", np.add.reduceat(into.reshape(-1, 3 * UNITS)[order], first), used)

    def score(self, texts: list[np.ndarray], lanes: int = 1024, window: int = 32) -> np.ndarray:
        """Natural log-likelihood of each text's places, which end with the end's place.

        Texts share lanes, longest first, so that many are read at once; each text
        starts from an empty state and keeps it to its end.
        """
        total = np.zeros(len(texts))
        if not texts:
            return total
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        heap = [(0, k) for k in range(min(lanes, len(texts)))]
        held: list[list[int]] = [[] for _ in heap]
        for i in order:
            length, k = heapq.heappop(heap)
            held[k].append(i)
            heapq.heappush(heap, (length + len(texts[i]), k))
        held = [held[k] for _, k in sorted(heap, reverse=True)]
        targets = np.concatenate([texts[i] for lane in held for i in lane]).astype(np.int64)
        owner = np.repeat([i for lane in held for i in lane], [len(texts[i]) for lane in held for i in lane])
        lengths = np.array([sum(len(texts[i]) for i in lane) for lane in held])
        starts = np.cumsum(lengths) - lengths
        fresh = np.append(True, owner[1:] != owner[:-1])
        fresh[starts] = True
        places = np.append(texts[0][-1], targets[:-1]).astype(np.int64)
        places[fresh] = texts[0][-1]
        state = np.zeros((len(held), UNITS), np.float32)
        for begin in range(0, int(lengths[0]), window):
            active = int(np.searchsorted(-lengths, -begin, side="left"))
            column = begin + np.arange(min(window, int(lengths[0]) - begin))
            at = np.minimum(starts[:active, None] + column, len(targets) - 1)
            inside = column < lengths[:active, None]
            states = self.steps(places[at], fresh[at], state[:active])
            state = states[-1]
            used = at.T[inside.T]
            total += np.bincount(owner[used], self.log_shares(states[inside.T], targets[used]), len(texts))
        return total

    def values(self) -> np.ndarray:
        """All that fitting changes, in one row of numbers."""
        return np.concatenate([v.ravel() for held in (self.weights, self._squares) for v in held.values()])

    def set_values(self, values: np.ndarray) -> None:
        """Go on from what ``values`` gave."""
        start = 0
        for held in (self.weights, self._squares):
            for old in held.values():
                old[...] = values[start:start + old.size].reshape(old.shape)
                start += old.size

    def dump(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.weights)
        return out.getvalue()

    @classmethod
    def load(cls, data: bytes) -> RecurrentModel:
        model = cls.__new__(cls)
        with np.load(io.BytesIO(data)) as weights:
            model.weights = dict(weights)
        return model


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, n = np.unique(word_hashes(batch.column(0))[0].view(np.int64), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": np.append(words, END), "n": np.append(n, len(batch))})


def fit_model(texts: DataFrame, shares: np.ndarray, tokens: int) -> RecurrentModel:
    """Fit the recurrent weights on every text of ``texts`` (row, places), which have ``tokens`` places in all.

    Each text is read in one of the rounds. The number of tasks grows with the
    texts, so a task's work does not; means are weighted by the tokens read.
    """
    model = RecurrentModel(shares)
    rounds = max(1, min(ROUNDS, math.ceil(tokens / TASK_TOKENS)))
    for k in range(rounds):
        shared = texts.sparkSession.sparkContext.broadcast(model.values())

        def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, held, size, read = RecurrentModel(shares), [], 0, 0
            model.set_values(shared.value)
            for batch in batches:
                for value in batch.column("places"):
                    held.append(np.frombuffer(value.as_py(), np.uint16))
                    size += len(held[-1])
                    if size >= TASK_TOKENS:
                        model.fit(np.concatenate(held))
                        held, size, read = [], 0, read + size
            if held:
                model.fit(np.concatenate(held))
            if read + size:
                for part, values in enumerate(np.array_split(model.values(), PARTS)):
                    yield pa.RecordBatch.from_pydict({"part": [part], "task": [TaskContext.get().partitionId()],
                                                      "tokens": [read + size], "numbers": [values.tobytes()]})

        def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            sizes: dict[int, int] = defaultdict(int)
            for batch in batches:
                for part, n, numbers in zip(*(batch.column(c) for c in ("part", "tokens", "numbers"))):
                    part, n = part.as_py(), n.as_py()
                    sums[part] = sums.get(part, 0) + n * np.frombuffer(numbers.as_py(), np.float32).astype(np.float64)
                    sizes[part] += n
            for part, total in sums.items():
                yield pa.RecordBatch.from_pydict({"part": [part], "numbers": [(total / sizes[part]).astype(np.float32).tobytes()]})

        dealt = texts.where(F.pmod(F.xxhash64("row"), F.lit(rounds)) == k).repartition(math.ceil(max(tokens, 1) / rounds / TASK_TOKENS))
        learned = dealt.sortWithinPartitions("row").mapInArrow(fit, "part long, task long, tokens long, numbers binary")
        # in order of tasks, so that equal inputs give equal sums
        means = learned.repartition("part").sortWithinPartitions("part", "task").mapInArrow(mean, "part long, numbers binary").collect()
        if means:
            model.set_values(np.concatenate([np.frombuffer(m["numbers"], np.float32) for m in sorted(means, key=lambda m: m["part"])]))
    return model


def score_documents(docs: DataFrame, held_out: Column, *, id_col: str = "doc_id", text_col: str = "text",
                    smoothing: float = 0.1) -> DataFrame:
    """Score every whole text by a model learned from those that ``held_out`` does not select.

    Tokens are the words of a text, with A-Z in lower case, and one end. Returns a
    row for each row: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens (all of them), base_score and score. Both scores are
    log10 probabilities: the first from smoothed counts alone, the second from the
    recurrent model. Null texts count as empty and consist of their end. A null
    ``held_out`` counts as false. Other columns are ignored.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text_col).cast("string").alias("text"))
    counts = stage_table(texts.where("not held_out").select("text").mapInArrow(_count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    all_tokens, all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words, numbers = top["word"].to_numpy(), top["n"].to_numpy().astype(np.float64)
    # the end always has a place in the model, the last if it is rare
    end = int(np.flatnonzero(words[:HEAD - 1] == END)[0]) if END in words[:HEAD - 1] else HEAD - 1
    places = np.full(len(words), HEAD)
    if end == HEAD - 1:
        places[:HEAD - 1] = np.arange(min(HEAD - 1, len(words)))
        places[words == END] = end
    else:
        places[:HEAD] = np.arange(min(HEAD, len(words)))
    shares = np.full(HEAD + 1, 1e-3)
    inside = places < HEAD
    shares[places[inside]] = numbers[inside] + smoothing
    rare = max(all_tokens - numbers[inside].sum(), 0) + smoothing * max(all_words + 1 - inside.sum(), 1)
    shares[HEAD] = rare
    order = np.argsort(words)
    table = context.broadcast((words[order], numbers[order], places[order].astype(np.uint16)))
    scale = math.log10(all_tokens + smoothing * (all_words + 1))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as places in the model, with what is known of its words' counts."""
        known, n, at_place = table.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
                hashes, bounds = word_hashes(part.column("text"))
                hashes = np.insert(hashes.view(np.int64), bounds[1:], END)
                bounds = bounds + np.arange(len(bounds))
                at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
                hit = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                where = np.where(hit, at_place[at], HEAD).astype(np.uint16) if len(known) else np.full(len(hashes), HEAD, np.uint16)
                where[bounds[1:] - 1] = end
                logs = np.where(hit, np.log10(n[at] + smoothing), 0.0) if len(known) else np.zeros(len(hashes))
                ended = bounds[1:] - 1
                unseen_end = ~hit[ended]
                logs[ended[unseen_end]] = math.log10(smoothing)
                lost = ~hit
                lost[ended] = False
                sums = lambda x: np.add.reduceat(x, bounds[:-1])
                yield pa.RecordBatch.from_pydict({
                    "row": row + np.arange(len(part)), "doc_id": part.column("doc_id"), "held_out": part.column("held_out"),
                    "n_tokens": np.diff(bounds), "known": sums(hit.astype(np.int64)), "base": sums(logs),
                    "rare": sums(np.where(where == HEAD, logs, 0.0)), "n_rare": sums((where == HEAD).astype(np.int64)),
                    "places": pa.array([where[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary()),
                    "lost": pa.array([hashes[a:b][lost[a:b]] for a, b in zip(bounds[:-1], bounds[1:])], pa.list_(pa.int64()))})
                row += len(part)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    placed = stage_table(texts.mapInArrow(place, f"row long, doc_id {id_type}, held_out boolean, n_tokens long, known long, base double, "
                                                 "rare double, n_rare long, places binary, lost array<long>"), "placed-texts")

    model = fit_model(placed.where(~F.col("held_out")).select("row", "places"), shares, all_tokens)
    weights = context.broadcast(model.dump())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = RecurrentModel.load(weights.value)
        for batch in batches:
            found = model.score([np.frombuffer(v, np.uint16) for v in batch.column("places").to_pylist()])
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in batch.schema.names if c != "places"), pa.array(found / math.log(10))],
                                             names=[*(c for c in batch.schema.names if c != "places"), "head"])

    columns = "row long, doc_id {}, held_out boolean, n_tokens long, known long, base double, rare double, n_rare long, head double".format(id_type)
    scored = placed.drop("lost").select("row", "doc_id", "held_out", "n_tokens", "known", "base", "rare", "n_rare", "places").mapInArrow(score, columns)
    joined = placed.select("row", F.explode("lost").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(smoothing))).alias("lost_base"), F.count("n").alias("lost_known"))
    extra = F.coalesce("lost_base", F.lit(0.0))
    return scored.join(joined, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("lost_known", F.lit(0))).alias("n_known"), F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + extra - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        (F.col("head") + F.col("rare") + extra - F.col("n_rare") * F.lit(math.log10(rare))).alias("score"))
