"""Language-model scores of whole texts, beside a word-count baseline.

A small causal self-attention model reads SentencePiece ids of the lower-cased words.  It predicts the class of the
next id: frequent ids are classes of their own, others share one.  It starts from how often each class follows the
last id in all learned texts, and attention corrects that by what stands before.  The correction is made once for a
span of ids, from the classes in each earlier span, so reading costs little more than looking the ids up; only the last
id is new at every place.  Within a class, ids are as likely
as their counts after ids like the last one say.  These counts are tables of a fixed size that every pair of
neighbouring ids enters, so none is left out however large the corpus is.  Attention starts from a sample of texts;
then every task goes on with all of its own texts, and the mean of what they learn is the model.
Long texts are read in overlapping windows; each id is scored once, after at least ``WINDOW - STRIDE`` earlier ids
or all there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from memberflow.llm.texts import Words, slices
from memberflow.session import kept

SPAN = 16  # neighbouring ids that share what attention makes of the text before them
WINDOW, STRIDE = 10 * SPAN, 9 * SPAN
PART = 128  # spans at a time, few enough to stay in the processor's cache
WIDTH, INNER = 48, 96
CLASSES, OWN = 128, 96  # classes in all, and ids that have one of their own
GROUPS = 512  # kinds of last ids that the likelihoods within a class tell apart
BLEND = 4.0  # weight, in occurrences, of what is expected without the last id
FREQUENT = 200_000  # at most as many words are sent to every task; rarer ones are joined
BEGIN, END = 1, 2  # ids of the model file that stand before and after a text


def by_frequency(counts: np.ndarray, groups: int, own: int) -> np.ndarray:
    """A group for every id: the ``own`` most frequent have one each, the rest share the others about equally."""
    order = np.argsort(-counts, kind="stable")
    out = np.zeros(len(counts), np.int32)
    out[order] = np.minimum(np.arange(len(order)), own)
    mass = np.cumsum(counts[order[own:]])
    out[order[own:]] = own + np.minimum((mass / mass[-1] * (groups - own)).astype(int), groups - own - 1)
    return out


def tally(span: np.ndarray, kinds: np.ndarray, spans: int, counted: np.ndarray | None = None) -> np.ndarray:
    """How often each class stands in each span."""
    at = (span * CLASSES + kinds).ravel()
    return np.bincount(at if counted is None else at[counted.ravel()], minlength=spans * CLASSES).astype(np.float32).reshape(spans, CLASSES)


class CausalModel:
    def __init__(self, counts: np.ndarray, seed: int = 3) -> None:
        """``counts``: how often each id occurs; every id counts once more, so none is impossible."""
        self.counts = counts + 1.0
        self.kind = by_frequency(self.counts, CLASSES, OWN)
        self.group = by_frequency(self.counts, GROUPS, GROUPS * 3 // 4)
        draw = np.random.default_rng(seed)
        new = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        self.weights = {"embed": new(CLASSES, WIDTH) * 8, "place": new(WINDOW // SPAN, WIDTH) * 0.5, "q": new(WIDTH, WIDTH), "k": new(WIDTH, WIDTH),
                        "v": new(WIDTH, WIDTH), "up": new(WIDTH, INNER), "down": new(INNER, WIDTH) * 0.5, "out": new(WIDTH, CLASSES) * 0.1}

    def cells(self, last: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a pair of ids counts in the two tables of :meth:`start_from`, the second standing behind the first."""
        return last * CLASSES + self.kind[following], len(self.kind) * CLASSES + self.group[last] * len(self.kind) + following

    def start_from(self, cells: np.ndarray, times: np.ndarray) -> None:
        """Sets the likelihoods that attention starts from: of a class after an id, and of an id within its class."""
        self.filled, self.times = cells.astype(np.int32), times.astype(np.float32)
        ids = len(self.kind)
        table = np.zeros(ids * (CLASSES + GROUPS), np.float32)
        table[cells] = times
        after, inside = table[:ids * CLASSES].reshape(ids, CLASSES), table[ids * CLASSES:].reshape(GROUPS, ids)
        of_kind = np.bincount(self.kind, self.counts, CLASSES)
        by_kind = np.tile(BLEND * of_kind / of_kind.sum(), (CLASSES, 1))
        np.add.at(by_kind, self.kind, after)
        by_kind /= by_kind.sum(1, keepdims=True)
        self.start = ((after + BLEND * by_kind[self.kind]) / (after.sum(1, keepdims=True) + BLEND)).astype(np.float32)
        within = (BLEND * self.counts / of_kind[self.kind]).astype(np.float32)
        for row in inside:
            of_class = np.bincount(self.kind, row, CLASSES) + BLEND
            row[:] = np.log((row + within) / of_class[self.kind])
        self.inside = inside

    def __getstate__(self) -> dict:
        """Only the filled cells are sent to tasks; every Python process sets up its tables from them once."""
        return {name: value for name, value in vars(self).items() if name not in ("start", "inside")}

    def __setstate__(self, state: dict) -> None:
        vars(self).update(state)
        if "filled" in state:
            self.start_from(self.filled, self.times)

    def read(self, ids: np.ndarray) -> tuple:
        """What the model makes of the text before every span of windows of ids, with what the gradients need."""
        w, (rows, length) = self.weights, ids.shape
        spans = -(-length // SPAN)
        # A span is told of all ids up to its own first, which is known before any that it has to predict.
        told = np.arange(rows)[:, None] * (spans + 1) + (np.arange(length) + SPAN - 1) // SPAN
        seen = tally(told, self.kind[ids], rows * (spans + 1)).reshape(rows, spans + 1, CLASSES)[:, :spans] * np.float32(SPAN ** -0.5)
        x = seen @ w["embed"] + w["place"][:spans]
        q, k, v = x @ (w["q"] * np.float32(WIDTH ** -0.5)), x @ w["k"], x @ w["v"]
        a = q @ k.transpose(0, 2, 1)
        a += np.triu(np.full((spans, spans), -1e9, np.float32), 1)
        a -= a.max()
        np.exp(a, out=a)
        a /= a @ np.ones((spans, 1), np.float32) + np.float32(1e-30)
        h = x + a @ v
        u = h @ w["up"]
        np.maximum(u, 0, out=u)
        return seen, x, q, k, v, a, h, u, h + u @ w["down"]

    def sums(self, f: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Weights of the classes in every span and after every id, and the sums of their products; ``f`` is made by :meth:`read`."""
        y = f.reshape(-1, WIDTH) @ self.weights["out"]
        np.clip(y, -40, 40, out=y)  # so that no weight is zero or infinite
        np.exp(y, out=y)
        after = self.start.take(ids.reshape(len(y), -1), 0)
        return y, after, (after @ y[..., None])[..., 0]

    def next_kinds(self, f: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weights of every class to follow each of ``ids``, and their sums; ``f`` is what :meth:`read` made of their spans."""
        y, after, total = self.sums(f, ids)
        return (after * y[:, None]).reshape(*ids.shape, CLASSES), total.reshape(ids.shape)

    def likelihood(self, f: np.ndarray, ids: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Log-likelihood of each following id."""
        y, _, total = self.sums(f, ids)
        kinds = self.kind[following]
        wanted = self.start[ids, kinds] * y[np.arange(len(y))[:, None], kinds.reshape(len(y), -1)].reshape(ids.shape)
        return np.log(wanted / total.reshape(ids.shape)) + self.inside[self.group[ids], following]

    def gradients(self, ids: np.ndarray, following: np.ndarray, valid: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean loss over the valid places; ``following`` holds classes."""
        w = self.weights
        seen, x, q, k, v, a, h, u, f = self.read(ids)
        dy = np.empty((f.shape[0] * f.shape[1], CLASSES), f.dtype)
        valid, following = valid.reshape(len(dy), -1), following.reshape(len(dy), -1)
        for at in range(0, len(dy), PART):
            part = slice(at, at + PART)
            y, after, total = self.sums(f.reshape(-1, WIDTH)[part], ids.reshape(len(dy), -1)[part])
            dy[part] = ((valid[part] / total).astype(f.dtype)[:, None] @ after)[:, 0] * y
        dy -= tally(np.arange(len(dy))[:, None], following, len(dy), valid)
        dy = dy.reshape(*f.shape[:2], CLASSES) / f.dtype.type(valid.sum())
        flat = lambda m: m.reshape(-1, m.shape[-1])
        df = dy @ w["out"].T
        du = (df @ w["down"].T) * (u > 0)
        dh = df + du @ w["up"].T
        da = dh @ v.transpose(0, 2, 1)
        dv = a.transpose(0, 2, 1) @ dh
        ds = a * (da - (da * a).sum(-1, keepdims=True))
        dq, dk = ds @ k * np.float32(WIDTH ** -0.5), ds.transpose(0, 2, 1) @ q
        dx = dh + dq @ w["q"].T + dk @ w["k"].T + dv @ w["v"].T
        place = np.zeros_like(w["place"])
        place[:dx.shape[1]] = dx.sum(0)
        return {"embed": flat(seen).T @ flat(dx), "place": place, "q": flat(x).T @ flat(dq), "k": flat(x).T @ flat(dk), "v": flat(x).T @ flat(dv),
                "up": flat(h).T @ flat(du), "down": flat(u).T @ flat(df), "out": flat(f).T @ flat(dy)}

    def fit(self, texts: list[np.ndarray], steps: int, batch: int = 64, rate: float = 0.004, seed: int = 8) -> None:
        """Adam over windows drawn from all of the texts."""
        ids, following, valid = windows(texts)[:3]
        draw = np.random.default_rng(seed)
        self.learn(((ids[r], following[r], valid[r]) for r in (draw.integers(0, len(ids), batch) for _ in range(steps))), steps, rate)

    def learn(self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], steps: int | None, rate: float) -> None:
        """One step of Adam per batch of windows; the pace falls over ``steps``, if given."""
        first, second = ({n: np.zeros_like(w) for n, w in self.weights.items()} for _ in range(2))
        for step, (ids, following, valid) in enumerate(batches, 1):
            slopes = self.gradients(ids, self.kind[following], valid)
            pace = rate * min(1, step / 50) * (1 - 0.95 * step / steps if steps else 1)
            for name, slope in slopes.items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope ** 2 - second[name])
                self.weights[name] -= (pace * (first[name] / (1 - 0.9 ** step)) / (np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 of each text's probability, its end included."""
        ids, following, valid, owner, fresh = windows(texts)
        out = np.zeros(len(texts))
        new = valid & fresh
        for at in range(0, len(ids), 64):
            rows = slice(at, at + 64)
            f, whose = self.read(ids[rows])[-1].reshape(-1, WIDTH), np.repeat(owner[rows], WINDOW // SPAN)
            last, after, wanted = (part[rows].reshape(-1, SPAN) for part in (ids, following, new))
            some = np.flatnonzero(wanted[:, 0])  # spans with anything to score
            for part in (some[i:i + PART] for i in range(0, len(some), PART)):
                out += np.bincount(whose[part], (self.likelihood(f[part], last[part], after[part]) * wanted[part]).sum(1), len(texts))
        return out / np.log(10)


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Ids, following ids, which places are filled, whose window it is, and which places no earlier one scored."""
    sizes = np.array([len(t) + 1 for t in texts])
    line = np.concatenate([np.concatenate([[BEGIN], t, [END]]) for t in texts]).astype(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    number = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(texts)), number)
    turn = np.arange(len(owner)) - np.repeat(np.cumsum(number) - number, number)
    place = turn[:, None] * STRIDE + np.arange(WINDOW)
    valid = place < sizes[owner][:, None]
    at = begins[owner][:, None] + np.minimum(place, sizes[owner][:, None] - 1)
    fresh = (turn[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE)
    return line[at], line[at + 1], valid, owner, fresh


def all_windows(texts: Iterable[list[np.ndarray]], size: int = 64) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, following ids and filled places of every window of every text, ``size`` windows at a time."""
    rest = None
    for some in texts:
        parts = windows(some)[:3]
        if rest:
            parts = [np.concatenate(pair) for pair in zip(rest, parts)]
        full = len(parts[0]) // size * size
        for at in range(0, full, size):
            yield tuple(part[at:at + size] for part in parts)
        rest = [part[full:] for part in parts]
    if rest and len(rest[0]):
        yield tuple(rest)


class WordIds:
    """SentencePiece ids of words, kept for about ``most`` distinct words."""

    def __init__(self, model: bytes, most: int = 400_000) -> None:
        self.pieces, self.most = SentencePieceProcessor(model_proto=model), most
        self.forget()

    def forget(self) -> None:
        # Word hashes in order, where the ids of each word begin, how many they are, and all ids.
        self.known, self.begins, self.sizes, self.ids = (np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint16))

    def add(self, hashes: np.ndarray, found: list[list[int]]) -> None:
        at, sizes = np.searchsorted(self.known, hashes), np.fromiter(map(len, found), np.int64, len(found))
        self.begins = np.insert(self.begins, at, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes, self.known = np.insert(self.sizes, at, sizes), np.insert(self.known, at, hashes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.uint16, sizes.sum()))

    def encode(self, words: Words, distinct: np.ndarray, first: np.ndarray, inverse: np.ndarray) -> list[bytes]:
        """16-bit ids of every text; the distinct hashes of its words, as :func:`numpy.unique` returns them, are given."""
        if len(self.known) > self.most:
            self.forget()
        new = np.flatnonzero(np.searchsorted(self.known, distinct) == np.searchsorted(self.known, distinct, "right"))
        if len(new):
            data, starts, ends = words.data.tobytes(), words.starts[first[new]].tolist(), words.ends[first[new]].tolist()
            self.add(distinct[new], self.pieces.encode([data[a:b].decode() for a, b in zip(starts, ends)], num_threads=1))
        at = np.searchsorted(self.known, distinct)
        begins, size = self.begins[at][inverse], self.sizes[at][inverse]
        ends = np.append(0, np.cumsum(size))
        line = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends[:-1], size)]
        bounds = ends[words.first].tolist()
        return [line[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def _texts(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(ids.as_buffer(), np.uint16) for ids in column]


def count_pairs(encoded: DataFrame) -> DataFrame:
    """run, ``id * 65536 + next id``, and n for all neighbouring ids of the texts in ``ids``, begins and ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                line = np.concatenate([part for t in _texts(batch.column(0).slice(at, 2000)) for part in ([BEGIN], t, [END])]).astype(np.int64)
                runs, n = np.unique((line[:-1] << 16 | line[1:])[line[:-1] != END], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(runs), pa.array(n)], ["run", "n"])

    return encoded.select("ids").mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))


def learn_model(encoded: DataFrame, ids: int, sample: float, steps: int) -> CausalModel:
    """The model of all texts in ``encoded`` (row, ids): a vocabulary of ``ids`` ids and a first ``sample`` of the texts.

    The driver receives that sample, table cells (at most ``ids * (CLASSES + GROUPS)``) and one mean per weight.
    """
    spark = encoded.sparkSession
    pairs = kept(count_pairs(encoded), "pairs")
    counts = np.zeros(ids)
    for row in pairs.groupBy((F.col("run") % (1 << 16)).alias("id")).agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n  # one row per id of the vocabulary
    model = CausalModel(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = np.asarray(batch.column(0))
            for cells in model.cells(runs >> 16, runs & 0xFFFF):
                yield pa.RecordBatch.from_arrays([pa.array(cells), batch.column(1)], ["cell", "n"])

    cells = pairs.mapInArrow(place, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    model.start_from(cells["cell"].to_numpy(), cells["n"].to_numpy())
    first = encoded.where(F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < int(sample * (1 << 20))).select("row", "ids").toArrow().sort_by("row")
    if not len(first):
        return model
    model.fit(_texts(first["ids"]), steps)
    shared = spark.sparkContext.broadcast(model)

    def go_on(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The weights after the windows of this task's texts, each times the number of windows."""
        own, seen = CausalModel.__new__(CausalModel), 0
        vars(own).update(vars(shared.value), weights={name: w.copy() for name, w in shared.value.weights.items()})

        def counted() -> Iterator[tuple[np.ndarray, ...]]:
            nonlocal seen
            for some in all_windows(_texts(batch.column(0).slice(at, 64)) for batch in batches for at in range(0, len(batch), 64)):
                seen += len(some[0])
                yield some

        own.learn(counted(), None, 0.0005)
        if seen:
            flat = np.concatenate([w.ravel() for w in own.weights.values()]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat * seen), pa.array(np.full(len(flat), seen))], ["place", "total", "n"])

    means = (encoded.select("ids").mapInArrow(go_on, "place bigint, total double, n bigint").groupBy("place")
             .agg((F.sum("total") / F.sum("n")).alias("mean")).toArrow().sort_by("place"))
    shared.destroy()
    if len(means):
        flat, at = means["mean"].to_numpy().astype(np.float32), 0
        for name, w in model.weights.items():
            model.weights[name], at = flat[at:at + w.size].reshape(w.shape), at + w.size
    return model


def _per_slice(words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, word hash and count of every distinct word of every text."""
    owner, hashes = np.repeat(np.arange(len(words.first) - 1), words.counts()), words.hashes().view(np.int64)
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    heads = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1]))) if len(owner) else np.zeros(0, int)
    return owner[heads], hashes[heads], np.diff(np.append(heads, len(owner)))


def score_texts(docs: DataFrame, model: bytes, held_out: Column, key: str = "doc_id", text: str = "text",
                learn_texts: int = 3000, steps: int = 1600) -> DataFrame:
    """Per row: the key, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Words are counted in all rows that are not held out, and so are pairs of SentencePiece ids.  Attention starts
    from about ``learn_texts`` of these texts and goes on with all of them.  Both scores are of the lower-cased
    words and the end.  Null and blank texts have one token, the end.
    Repeated rows are all counted and scored alike.  With nothing to learn from, base_score is 0.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("doc"), F.coalesce(held_out, F.lit(False)).alias("held"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("row", F.xxhash64("doc", "text"))

    def count_words(batches):
        for batch in batches:
            for _, _, words in slices(batch.column(0)):
                found, counts = np.unique(words.hashes().view(np.int64), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts)], ["word", "n"])

    learned = rows.where(~F.col("held"))
    counts = kept(learned.select("text").mapInArrow(count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("c")), "words")
    ends = learned.count()
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    total, distinct = total + ends, distinct + (ends > 0)
    often = F.col("c") * FREQUENT >= total  # true for FREQUENT words at most
    top = counts.where(often).toArrow().sort_by("word")
    frequent = spark.sparkContext.broadcast((top["word"].to_numpy(), top["c"].to_numpy()))

    def look_up(hashes: np.ndarray) -> np.ndarray:
        """Counts of frequent words, 0 for others."""
        known, c = frequent.value
        if not len(known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        return np.where(known[at] == hashes, c[at], 0)

    def rare_words(batches):
        for batch in batches:
            for start, end, words in slices(batch.column(1)):
                owner, hashes, n = _per_slice(words)
                rare = look_up(hashes) == 0
                names = np.asarray(batch.column(0).slice(start, end - start))
                yield pa.RecordBatch.from_arrays([pa.array(names[owner[rare]]), pa.array(hashes[rare]), pa.array(n[rare].astype(np.int32))], ["row", "word", "n"])

    def encode(batches):
        table = WordIds(model)
        for batch in batches:
            for start, end, words in slices(batch.column(3)):
                distinct, first, inverse = np.unique(words.hashes().view(np.int64), return_index=True, return_inverse=True)
                c, owner = look_up(distinct), np.repeat(np.arange(end - start), words.counts())
                sums = lambda values: pa.array(np.bincount(owner, values[inverse], end - start).astype(float))
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns[:3], pa.array(words.counts() + 1, pa.int64()), sums(c > 0),
                                                  sums(np.where(c > 0, np.log10(c + 1), 0)), pa.array(table.encode(words, distinct, first, inverse), pa.binary())],
                                                 ["doc", "held", "row", "n_tokens", "known", "logs", "ids"])

    kind = docs.schema[key].dataType.simpleString()
    facts = f"doc {kind}, held boolean, row bigint, n_tokens bigint, known double, logs double"
    encoded = kept(rows.select("doc", "held", "row", "text").mapInArrow(encode, facts + ", ids binary"), "encoded")
    # Words that are in no learned text add nothing, so an inner join is enough.
    rare = (rows.select("row", "text").mapInArrow(rare_words, "row bigint, word bigint, n int").join(counts.where(~often), "word")
            .groupBy("row").agg(F.sum("n").alias("more_known"), F.sum(F.col("n") * F.log10(F.col("c") + 1)).alias("more_logs")))

    attention = learn_model(encoded.where(~F.col("held")).select("row", "ids"), SentencePieceProcessor(model_proto=model).get_piece_size(),
                            min(1.0, learn_texts / max(1, ends)), steps)
    shared = spark.sparkContext.broadcast(attention)

    def score(batches):
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                values = shared.value.score(_texts(part.column(6)))
                yield pa.RecordBatch.from_arrays([*part.columns[:6], pa.array(values)], [*part.schema.names[:6], "score"])

    scored = kept(encoded.mapInArrow(score, facts + ", score double"), "scores")
    # Repeated rows share their name, so their sums hold every copy once.
    copies = scored.groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    rare = rare.join(copies, "row")
    floor = float(np.log10(total + distinct + 1))
    end = float(np.log10(ends + 1))
    share_of = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(key), F.col("held").alias("held_out"), "n_tokens",
        F.round(F.col("known") + share_of("more_known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + share_of("more_logs") + end - F.col("n_tokens") * floor).alias("base_score"), "score")
