"""Groups of documents whose SimHash fingerprints differ in few bits, found with BK-trees.

Fingerprints are cut into pieces, one more than may differ and one more again, so two near ones agree in at
least two pieces.  Every pair of pieces gives a key; near fingerprints share a key.  Fingerprints are laid out
by key and cut into shards of bounded size, and each shard grows one BK-tree per key: a child stands under
its distance to the parent, and a search follows only the edges within the radius.  Where a key runs over
several shards, their trees are sent to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.llm.texts import Words, slices
from memberflow.operators.groups import connected
from memberflow.session import kept

SEED = 42
RADIUS = 2
SHARD_ROWS = 1 << 13
SLICE_BYTES, RUN = 1 << 19, 1 << 16  # text and shingles that a task works on at a time
_ASKED = 1 << 9  # fingerprints that go down a tree together


def simhashes(words: Words, size: int) -> np.ndarray:
    """Per text, the bits that more than half of its ``size``-word shingles have in their XXH64 hash.

    Repeated shingles count as often as they occur.  A text with fewer words gives one shingle, the whole
    sequence; a text without words has no bits.
    """
    lengths = words.ends - words.starts
    ends = np.cumsum(lengths + 1)  # the words with one space after each
    joined = np.full(int(ends[-1]) if len(ends) else 0, 32, np.uint8)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[within + np.repeat(ends - lengths - 1, lengths)] = words.data[within + np.repeat(words.starts, lengths)]
    text, starts, ends = joined.tobytes(), ends - lengths - 1, ends - 1

    counts = words.counts()
    shingles = np.where(counts > size, counts - size + 1, np.minimum(counts, 1))
    owners = np.repeat(np.arange(len(counts)), shingles)
    first = np.arange(len(owners)) - np.repeat(np.cumsum(shingles) - shingles, shingles) + words.first[owners]
    last = np.minimum(first + size, words.first[owners + 1]) - 1
    ones = np.zeros((len(counts), 64), np.int64)
    for at in range(0, len(owners), RUN):
        part = slice(at, at + RUN)
        hashes = [xxhash.xxh64_intdigest(text[a:b], SEED) for a, b in zip(starts[first[part]].tolist(), ends[last[part]].tolist())]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        heads = np.flatnonzero(np.diff(owners[part], prepend=-1))
        ones[owners[part][heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<i8").ravel()


@dataclass
class BkTrees:
    """One tree per key.  Node i has the fingerprint ``prints[i]`` and hangs under ``parents[i]``, ``edges[i]`` bits away."""

    keys: np.ndarray  # ascending
    prints: np.ndarray  # unsigned
    parents: np.ndarray  # -1 for roots
    edges: np.ndarray

    @classmethod
    def grow(cls, keys: np.ndarray, prints: np.ndarray) -> BkTrees:
        parents, edges = np.full(len(keys), -1, np.int32), np.zeros(len(keys), np.uint8)
        roots = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        above = np.repeat(roots, np.diff(roots, append=len(keys)))
        waiting = np.setdiff1d(np.arange(len(keys)), roots, assume_unique=True)
        while len(waiting):  # all trees grow by one level at a time
            far = np.bitwise_count(prints[waiting] ^ prints[above[waiting]]).astype(np.int64)
            _, new, child = np.unique(above[waiting] * 65 + far, return_index=True, return_inverse=True)
            parents[waiting[new]], edges[waiting[new]] = above[waiting[new]], far[new]
            above[waiting] = waiting[new][child]
            waiting = np.delete(waiting, new)
        return cls(keys, prints, parents, edges)

    def near(self, keys: np.ndarray, prints: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions of asked fingerprints and of the nodes under the same key within ``radius`` bits."""
        below = np.full((len(self.keys), 65 + 2 * radius), -1, np.int32)
        hung = np.flatnonzero(self.parents >= 0)
        below[self.parents[hung], self.edges[hung].astype(np.int64) + radius] = hung
        roots = np.flatnonzero(self.parents < 0)
        at = np.minimum(np.searchsorted(self.keys[roots], keys), len(roots) - 1)
        known = np.flatnonzero(self.keys[roots[at]] == keys)
        for start in range(0, len(known), _ASKED):
            asked = known[start:start + _ASKED]
            nodes = roots[at[asked]]
            while len(asked):
                far = np.bitwise_count(prints[asked] ^ self.prints[nodes]).astype(np.int64)
                yield asked[far <= radius], nodes[far <= radius]
                children = below[nodes[:, None], far[:, None] + np.arange(2 * radius + 1)]
                row, column = np.nonzero(children >= 0)
                asked, nodes = asked[row], children[row, column]


def _roots(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each of ``size`` positions is connected to."""
    root = np.arange(size)
    for a, b in pairs:
        while True:
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            if (low == high).all():
                break
            np.minimum.at(root, high, low)
            while (root[root] != root).any():
                root = root[root]
    return root


def _links(prints: np.ndarray, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One link per fingerprint that is connected to an earlier one, however many pairs there are."""
    root = _roots(len(prints), pairs)
    tied = np.flatnonzero(root != np.arange(len(root)))
    return pa.RecordBatch.from_arrays([pa.array(prints[tied].view(np.int64)), pa.array(prints[root[tied]].view(np.int64))], ["a", "b"])


def near_prints(prints: DataFrame, column: str = "print", radius: int = RADIUS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links (a, b) that connect exactly those distinct 64-bit ``prints`` that chains of near ones connect."""
    pieces = radius + 2
    ends = [64 * i // pieces for i in range(pieces + 1)]
    piece = lambda i: F.shiftrightunsigned(column, ends[i]).bitwiseAND((1 << (ends[i + 1] - ends[i])) - 1)
    keys = [F.lit(n << 48).bitwiseOR(F.shiftleft(piece(i), 24)).bitwiseOR(piece(j)) for n, (i, j) in enumerate(combinations(range(pieces), 2))]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, number, waiting = TaskContext.get().partitionId() << 32, 0, np.zeros((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting = np.hstack([waiting, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]])
            while waiting.shape[1] >= shard_rows or (batch is None and waiting.shape[1]):
                part, waiting = waiting[:, :shard_rows], waiting[:, shard_rows:]
                tree = BkTrees.grow(part[0].copy(), part[1].copy().view(np.uint64))
                data = [[x.tobytes()] for x in (tree.keys, tree.prints, tree.parents, tree.edges)]
                yield pa.RecordBatch.from_arrays([pa.array([first + number]), pa.array(part[0, :1]), pa.array(part[0, -1:]), *map(pa.array, data)],
                                                 ["shard", "low", "high", "keys", "prints", "parents", "edges"])
                number += 1

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree in _trees(batch, 0):
                yield _links(tree.prints, tree.near(tree.keys, tree.prints, radius))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tree, other in zip(_trees(batch, 0), _trees(batch, 4)):
                both = np.concatenate([tree.prints, other.prints])
                yield _links(both, ((a + len(tree.prints), b) for a, b in tree.near(other.keys, other.prints, radius)))

    laid = prints.select(F.explode(F.array(*keys)).alias("key"), F.col(column).alias("print"))
    shards = kept(laid.repartitionByRange("key", "print").sortWithinPartitions("key", "print").mapInArrow(
        grow, "shard bigint, low bigint, high bigint, keys binary, prints binary, parents binary, edges binary"), "trees")
    parts = ["keys", "prints", "parents", "edges"]
    borders = shards.select("shard", F.explode(F.array_distinct(F.array("low", "high"))).alias("key"))
    meet = (borders.join(borders.select(F.col("shard").alias("other"), "key"), "key").where("shard < other").select("shard", "other").distinct())
    met = (meet.join(shards.select("shard", *parts), "shard")
           .join(shards.select(F.col("shard").alias("other"), *[F.col(p).alias(f"other_{p}") for p in parts]), "other")
           .select(*parts, *[f"other_{p}" for p in parts]))
    return shards.select(*parts).mapInArrow(own, "a bigint, b bigint").unionByName(met.mapInArrow(across, "a bigint, b bigint"))


def _trees(batch: pa.RecordBatch, column: int) -> Iterator[BkTrees]:
    kinds = (np.int64, np.uint64, np.int32, np.uint8)
    for row in range(len(batch)):
        yield BkTrees(*[np.frombuffer(batch.column(column + i)[row].as_buffer(), kind) for i, kind in enumerate(kinds)])


def near_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 3, radius: int = RADIUS) -> DataFrame:
    """Per row of ``docs``: the key, ``fingerprint`` in 16 hexadecimal digits and ``component_id``.

    A-Z count as a-z.  Fingerprints within ``radius`` bits link their documents; component_id is the smallest key
    that links reach.  Null and blank texts have the fingerprint zero, which links like any other.  Repeated rows
    stay and share a group.  A null key is never the smallest unless its group has no other.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, words in slices(batch.column(1), limit=SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, end - start), pa.array(simhashes(words, size))], ["doc", "print"])

    kind = docs.schema[key].dataType.simpleString()
    rows = kept(docs.select(F.col(key).alias("doc"), text).mapInArrow(run, f"doc {kind}, print bigint"), "simhashes")
    nodes = kept(rows.groupBy("print").agg(F.min("doc").alias("doc")), "prints")
    groups = nodes.join(connected(near_prints(nodes, radius=radius)), F.col("print") == F.col("node"), "left")
    groups = groups.select("print", "doc", F.coalesce("root", "print").alias("root"))
    names = groups.groupBy("root").agg(F.min("doc").alias("component_id"))
    names = kept(groups.join(names, "root").select("print", "component_id"), "groups")
    return rows.join(names, "print").select(
        F.col("doc").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
