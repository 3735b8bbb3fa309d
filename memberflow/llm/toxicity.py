"""Toxicity of passages by a classifier chain of linear models on word beginnings.

A text is read in overlapping passages of bounded length, so one insult deep inside a long text counts as much as
in a short one, and much harmless text never adds up to an insult.  The text is as toxic as its worst passage.
The other categories describe a text as a whole and are averaged over its passages.

The categories have an order.  Each model sees which telling word beginnings a passage has, and how likely the
earlier categories are.  While learning, those likelihoods come from models that did not see the text, so
later models learn how far to trust them.  Beginnings catch inflected and compound words in any language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.llm.common import add_columns, parts
from memberflow.llm.labelled import fit_logistic, sigmoid
from memberflow.llm.texts import Words, slices
from memberflow.session import kept

STEP = 200  # words from one passage to the next; each has twice as many, and shorter texts are one passage
TURNS = 2  # how often the last category is learned, each time from better chosen passages
WIDTHS = (4, 5, 6, 7, 8, 10)
SLOTS = 1 << 22
FOLDS = 5


def _beginnings(words: Words) -> np.ndarray:
    """One row per width: the slot of every word's beginning.  Shorter words count under their own length."""
    return np.stack([(words.hashes(w) >> np.uint64(42)).astype(np.int32) for w in WIDTHS])


@dataclass
class Link:
    """One category: the slots it looks at and their weights, then those of earlier categories and the constant."""

    slots: np.ndarray
    weights: np.ndarray


@dataclass
class Passages:
    """Slots of all passages in a row, the passage that each stands in, and the text of each passage."""

    slots: np.ndarray
    inside: np.ndarray
    owner: np.ndarray

    def take(self, chosen: np.ndarray) -> Passages:
        """The passages for which ``chosen`` is true."""
        here = chosen[self.inside]
        return Passages(self.slots[here], (np.cumsum(chosen, dtype=np.int32) - 1)[self.inside[here]], self.owner[chosen])

    def design(self, slots: np.ndarray) -> np.ndarray:
        """Which of ``slots`` each passage has, as 0 or 1."""
        place = np.full(SLOTS, -1, np.int16)
        place[slots] = np.arange(len(slots))
        column = place[self.slots]
        out = np.zeros((len(self.owner), len(slots)), np.float32)
        out[self.inside[column >= 0], column[column >= 0]] = 1
        return out


def _select(passages: Passages, y: np.ndarray, most: int, least_gain: float) -> np.ndarray:
    """Slots that occur in passages of the category more often than chance explains, by likelihood ratio.

    Most passages that have such a slot belong to the category: weaker signs would add up over the passages of a long text.
    """
    inside = np.bincount(passages.slots[y[passages.inside] > 0], minlength=SLOTS)
    everywhere = np.bincount(passages.slots, minlength=SLOTS)
    used = np.flatnonzero(inside > 1)
    a, n = inside[used], everywhere[used]
    base = max(y.mean(), 1e-9)
    rate = a / n
    least = max(base, 0.5)
    gain = 2 * (a * np.log(rate / base) + (n - a) * np.log(np.maximum(1 - rate, 1e-9) / max(1 - base, 1e-9)))
    order = np.argsort(-np.where(rate > least, gain, 0), kind="stable")[:most]
    return np.sort(used[order[(gain[order] > least_gain) & (rate[order] > least)]])


def _passages(words: Words) -> np.ndarray:
    """How many passages each text has: all words are in one, and all but those at the ends in two."""
    return np.maximum(1, -(-words.counts() // STEP) - 1)


def _fit(passages: Passages, earlier: np.ndarray, y: np.ndarray, most: int, least_gain: float, turns: int = 1) -> Link:
    """Learns a category from the texts' labels ``y``.

    No passage of a text outside the category belongs to it.  Of a text inside, all do in the first turn; in later
    ones the passage that the model finds likeliest does, and the others are left out.
    """
    used = np.ones(len(passages.owner), bool)
    for turn in range(turns):
        if turn:
            order = np.lexsort((-_likelihood(link, passages, earlier), passages.owner))
            used = y[passages.owner] == 0
            used[order[np.flatnonzero(np.diff(passages.owner[order], prepend=-1))]] = True
        chosen = passages.take(used)
        label = y[chosen.owner]
        slots = _select(chosen, label, most, least_gain)
        link = Link(slots, fit_logistic(np.hstack([chosen.design(slots), earlier[used]]), label, penalty=0.2))
    return link


def _likelihood(link: Link, passages: Passages, earlier: np.ndarray) -> np.ndarray:
    return sigmoid(np.hstack([passages.design(link.slots), earlier, np.ones((len(earlier), 1))]) @ link.weights)


def fit_chain(sample: DataFrame, categories: list[str], most: int = 400, least_gain: float = 14.0) -> list[Link]:
    """Learns the categories, 0/1 columns of ``sample``, in the given order.

    ``sample`` has a ``text`` column and a bounded number of rows.  Of their slots only those that a model could choose
    are read to the driver.  Without rows every score is a half.
    """
    def run(batches):
        for batch in batches:
            for start, end, words in slices(batch.column(0)):
                found = _beginnings(words)
                sets = [np.concatenate([np.append(np.unique(found[:, at:min(at + 2 * STEP, b)]), np.int32(-1)) for at in range(a, a + n * STEP, STEP)])
                        for a, b, n in zip(words.first[:-1], words.first[1:], _passages(words))]
                fold = [int(s.sum() + len(s)) % FOLDS for s in sets]  # copies of a text share a fold
                yield pa.RecordBatch.from_arrays([pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(fold, pa.int32()), *[
                    batch.column(1 + i).slice(start, end - start).cast(pa.int32()) for i in range(len(categories))]], ["slots", "fold", *categories])

    schema = "slots binary, fold int, " + ", ".join(f"`{c}` int" for c in categories)
    passages = kept(sample.select("text", *categories).mapInArrow(run, schema), "passages")
    shared = sample.sparkSession.sparkContext.broadcast(_telling(passages, len(categories)))

    def choose(batches):
        telling = np.zeros(SLOTS + 1, bool)
        telling[shared.value] = telling[-1] = True  # passages keep the -1 at their end
        for batch in batches:
            for part in parts(batch, "slots"):
                sets = [s[telling[s]].tobytes() for s in _sets(part)]
                yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), *part.columns[1:]], part.schema.names)

    rows = passages.mapInArrow(choose, schema).toArrow()
    shared.destroy()
    rows = rows.sort_by([(c, "ascending") for c in rows.column_names])
    return _learn([np.frombuffer(s.as_buffer(), np.int32) for s in rows["slots"]], rows["fold"].to_numpy(), [rows[c].to_numpy() for c in categories], most, least_gain)


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The slots of each text's passages, every passage followed by -1."""
    return [np.frombuffer(s.as_buffer(), np.int32) for s in batch.column(0)]


def _telling(passages: DataFrame, categories: int) -> np.ndarray:
    """The slots that :func:`_select` could choose for a category, from all texts or from those outside one fold.

    They occur in more than one passage of the category and in fewer passages outside it.
    """
    names = ["slot", "fold", "n", *[f"inside{i}" for i in range(categories)]]

    def count(batches):
        for batch in batches:
            for part in parts(batch, "slots"):
                sets = _sets(part)
                text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
                line = np.concatenate(sets).astype(np.int64)
                text, line = text[line >= 0], line[line >= 0]
                found, place = np.unique(line * FOLDS + np.asarray(part.column(1))[text], return_inverse=True)
                inside = [np.bincount(place, np.asarray(part.column(2 + i))[text] > 0, len(found)).astype(np.int64) for i in range(categories)]
                columns = [found // FOLDS, found % FOLDS, np.bincount(place, minlength=len(found)), *inside]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    sums, wanted = [], F.lit(False)
    for left_out in (-1, *range(FOLDS)):
        for name in names[2:]:
            sums.append(F.sum(F.when(F.col("fold") != left_out, F.col(name)).otherwise(0)).alias(f"{name}_{left_out}"))
        for name in names[3:]:
            inside = F.col(f"{name}_{left_out}")
            wanted |= (inside > 1) & (2 * inside > F.col(f"n_{left_out}"))
    counts = passages.mapInArrow(count, ", ".join(f"{name} bigint" for name in names)).groupBy("slot").agg(*sums)
    return counts.where(wanted).select("slot").toArrow()["slot"].to_numpy()


def _learn(texts: list[np.ndarray], fold: np.ndarray, labels: list[np.ndarray], most: int, least_gain: float) -> list[Link]:
    """``texts``: the slots of each passage, every passage followed by -1."""
    line = np.concatenate([np.zeros(0, np.int32), *texts])
    ends = line < 0
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [int((t < 0).sum()) for t in texts])
    passages = Passages(line[~ends], np.cumsum(ends, dtype=np.int32)[~ends], owner)
    fold = fold[passages.owner]
    earlier, links = np.zeros((len(fold), 0), np.float32), []
    for y in labels:
        y = y.astype(float)
        if not len(y):
            links.append(Link(np.zeros(0, int), np.zeros(len(links) + 1)))
            continue
        if len(links) == len(labels) - 1:
            links.append(_fit(passages, earlier, y, most, least_gain, TURNS))
            break
        links.append(_fit(passages, earlier, y, most, least_gain))
        unseen = np.full(len(fold), y.mean())
        for k in range(FOLDS):
            held = fold == k
            if held.any() and not held.all():
                part = _fit(passages.take(~held), earlier[~held], y, most, least_gain)
                unseen[held] = _likelihood(part, passages.take(held), earlier[held])
        earlier = np.hstack([earlier, unseen[:, None].astype(np.float32)])
    return links


def add_toxicity(docs: DataFrame, links: list[Link], columns: list[str], text: str = "text") -> DataFrame:
    """``docs`` with the likelihood of every category, 0 to 1, in ``columns``; existing ones are replaced.

    All passages of a text are read; the likeliest counts for the last category, their mean for the others.  Null and blank texts get what the models say of a
    passage without words.
    """
    return add_columns(docs, text, [T.StructField(c, T.DoubleType()) for c in columns], lambda: _scorer(links))


def _scorer(links: list[Link]):
    places = []
    for link in links:
        place = np.full(SLOTS, -1, np.int16)
        place[link.slots] = np.arange(len(link.slots))
        places.append(place)

    def compute(texts: pa.Array) -> list:
        out = np.zeros((len(links), len(texts)))
        for start, end, words in slices(texts):
            found, number = _beginnings(words), _passages(words)
            first = np.cumsum(number) - number
            owner = np.repeat(np.arange(end - start), words.counts())
            step = (np.arange(len(owner)) - words.first[owner]) // STEP
            # Every word is in the passage that begins with its step and in the one before, where they exist.
            inside = first[owner] + np.stack([np.maximum(step - 1, 0), np.minimum(step, number[owner] - 1)])
            likely = np.zeros((len(links), number.sum()))
            for i, (link, place) in enumerate(zip(links, places)):
                n = len(link.slots)
                hits = place[found]
                width, word = np.nonzero(hits >= 0)
                seen = np.unique(inside[:, word] * (n + 1) + hits[width, word])
                total = np.bincount(seen // (n + 1), link.weights[seen % (n + 1)], likely.shape[1]) + link.weights[-1]
                likely[i] = sigmoid(total + link.weights[n:-1] @ likely[:i])
            out[:, start:end] = np.add.reduceat(likely, first, axis=1) / number
            out[-1, start:end] = np.maximum.reduceat(likely[-1], first)
        return list(out)

    return compute
