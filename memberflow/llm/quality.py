"""Text quality by attention over passages (multiple-instance learning).

A document is a bag of passages and only the bag has a label.  Every passage is encoded from its characters
and words; gated attention learns which passages decide, and their weighted mean is scored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from memberflow.llm.common import add_columns
from memberflow.llm.labelled import sigmoid
from memberflow.llm.texts import Words, slices

PASSAGE = 48
HIDDEN = 16
#: Kinds of bytes whose shares describe a passage; the rest are control characters.
KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"-()?", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~",
         bytes(range(128, 256))]
FACTS = len(KINDS) + 6
_KIND = np.full(256, len(KINDS), np.uint8)
for _i, _members in enumerate(KINDS):
    _KIND[list(_members)] = _i


def passages(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Facts of every passage and the row of ``words`` it belongs to.  Texts without words have one, all zero."""
    counts = words.counts()
    empty = np.flatnonzero(counts == 0)
    if not len(words.starts):
        return np.zeros((len(counts), FACTS)), np.arange(len(counts))
    owner = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(owner)) - words.first[owner]
    heads = np.flatnonzero(place % PASSAGE == 0)
    number = np.cumsum(place % PASSAGE == 0) - 1
    size = np.diff(np.append(heads, len(owner))).astype(float)
    length = (words.ends - words.starts).astype(float)
    kinds = _KIND[words.data]
    marks = np.zeros(len(words.data) + 1, np.int32)
    shares = []
    total = np.add.reduceat(length, heads)
    for k in range(len(KINDS)):
        np.cumsum(kinds == k, out=marks[1:])
        shares.append(np.add.reduceat((marks[words.ends] - marks[words.starts]).astype(float), heads) / total)
    hashes = words.hashes()
    again = np.zeros(len(hashes))
    again[1:] = (hashes[1:] == hashes[:-1]) & (place[1:] > 0)
    distinct = np.bincount(_distinct(number, hashes).astype(np.int64), minlength=len(heads)) / size
    facts = np.stack([*shares, total / size / 8, np.sqrt(np.add.reduceat(length ** 2, heads) / size) / 8,
                      np.add.reduceat(again, heads) / size, distinct, np.log1p(size) / 4, np.ones(len(heads))], axis=1)
    order = np.argsort(np.concatenate([owner[heads], empty]), kind="stable")
    return np.vstack([facts, np.zeros((len(empty), FACTS))])[order], np.concatenate([owner[heads], empty])[order]


def _distinct(number: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The passage number of every distinct (passage, word); 40 bits of the hash tell a passage's words apart."""
    return np.unique((number.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)


class Attention:
    """Encoder, gated attention and scorer; ``bags`` names each passage's document and must be ascending."""

    def __init__(self, seed: int = 5) -> None:
        draw = np.random.default_rng(seed)
        self.mean, self.scale = np.zeros(FACTS), np.ones(FACTS)
        self.weights = [draw.normal(0, 0.3, s) for s in ((FACTS, HIDDEN), (HIDDEN, 8), (HIDDEN, 8), (8,), (HIDDEN + 1,))]

    def forward(self, facts: np.ndarray, heads: np.ndarray, bags: np.ndarray) -> tuple:
        encode, tanh_gate, sigm_gate, attend, score = self.weights
        x = np.clip((facts - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ encode)
        t, g = np.tanh(h @ tanh_gate), sigmoid(h @ sigm_gate)
        e = np.exp(np.clip((t * g) @ attend, -20, 20))
        a = e / np.add.reduceat(e, heads)[bags]
        z = np.add.reduceat(h * a[:, None], heads)
        return x, h, t, g, a, z, sigmoid(z @ score[:-1] + score[-1])

    def gradients(self, facts: np.ndarray, heads: np.ndarray, bags: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        encode, tanh_gate, sigm_gate, attend, score = self.weights
        x, h, t, g, a, z, p = self.forward(facts, heads, bags)
        off = (p - y) / len(y)
        dz = (off[:, None] * score[:-1])[bags]
        da = (dz * h).sum(1)
        de = a * (da - np.add.reduceat(a * da, heads)[bags])
        dt, dg = de[:, None] * attend * g * (1 - t ** 2), de[:, None] * attend * t * g * (1 - g)
        dh = (dz * a[:, None] + dt @ tanh_gate.T + dg @ sigm_gate.T) * (1 - h ** 2)
        return [x.T @ dh, h.T @ dt, h.T @ dg, (t * g).T @ de, np.append(z.T @ off, off.sum())]

    def fit(self, facts: np.ndarray, bags: np.ndarray, y: np.ndarray, steps: int, rate: float = 0.02, decay: float = 1e-4) -> None:
        """Adam over all bags at once."""
        heads = np.flatnonzero(np.diff(bags, prepend=-1))
        self.mean, self.scale = facts.mean(0), facts.std(0) + 1e-2
        first, second = [[np.zeros_like(w) for w in self.weights] for _ in range(2)]
        for step in range(1, steps + 1):
            for i, slope in enumerate(self.gradients(facts, heads, bags, y)):
                slope = slope + decay * self.weights[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.99 * second[i] + 0.01 * slope ** 2
                self.weights[i] = self.weights[i] - rate * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.99 ** step)) + 1e-8)


def fit_quality(sample: DataFrame, label: str = "quality", steps: int = 400) -> Attention:
    """Learns from the ``text`` and 0/1 ``label`` of a bounded sample; without rows every score is near a half."""
    def run(batches):
        for batch in batches:
            for start, _, words in slices(batch.column(0), lower=False):
                facts, bags = passages(words)
                cuts = np.searchsorted(bags, np.arange(len(words.first)))
                packed = [facts[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary()), batch.column(1).slice(start, len(packed)).cast(pa.int32())], ["facts", "label"])

    rows = sample.select("text", label).mapInArrow(run, "facts binary, label int").toArrow().sort_by([("facts", "ascending"), ("label", "ascending")])
    model = Attention()
    if len(rows):
        facts = [np.frombuffer(f.as_buffer()).reshape(-1, FACTS) for f in rows["facts"]]
        model.fit(np.vstack(facts), np.repeat(np.arange(len(facts)), [len(f) for f in facts]), rows["label"].to_numpy().astype(float), steps)
    return model


def add_quality(docs: DataFrame, model: Attention, column: str = "score", text: str = "text") -> DataFrame:
    """``docs`` with the likelihood of label 1, from whole texts; null and blank texts count as one empty passage."""
    def prepare():
        def compute(texts: pa.Array) -> list:
            out = np.zeros(len(texts))
            for start, end, words in slices(texts, lower=False):
                facts, bags = passages(words)
                out[start:end] = model.forward(facts, np.flatnonzero(np.diff(bags, prepend=-1)), bags)[-1]
            return [out]

        return compute

    return add_columns(docs, text, [T.StructField(column, T.DoubleType())], prepare)
