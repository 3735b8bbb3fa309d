"""Ranked lexical search turned round: documents are streamed through an index of the search items.

The items' terms make a small inverted index, which every task gets.  A task looks up the terms of its
documents there, adds up the scores of the items that hold them, and keeps a heap of the best documents per
item.  Only these heaps are shuffled and merged.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from memberflow.llm.texts import Words, slices

INDEX_BYTES = 1 << 23  # item texts that one index holds
CELLS = 1 << 22  # scores and index entries that a task adds up at a time
DOCUMENTS, TERMS = -1, -2  # keys of the two totals among the terms' counts

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


@dataclass
class ItemIndex:
    """Term t is in the items ``items[first[t]:first[t + 1]]``, which are positions in ``ids``."""

    ids: pa.Array
    terms: np.ndarray  # sorted hashes
    first: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> ItemIndex:
        """Rows (id, text); the terms of all texts with the same id count as one item's."""
        keys = rows["id"].combine_chunks().dictionary_encode("encode")
        places, found = keys.indices.to_numpy(), []
        for start, end, words in slices(rows["text"].combine_chunks(), breaks=_BREAKS):
            found.append(np.stack([words.hashes(), np.repeat(places[start:end], words.counts()).astype(np.uint64)], 1))
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.uint64), *found]), axis=0)
        terms, first = np.unique(pairs[:, 0], return_index=True)
        return cls(keys.dictionary, terms, np.append(first, len(pairs)), pairs[:, 1].astype(np.int64))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Document, term and count of every indexed term in every document, by document."""
        hashes, size = words.hashes(), len(self.terms)
        docs = np.repeat(np.arange(len(words.first) - 1), words.counts())
        places = np.searchsorted(self.terms, hashes)
        known = np.append(self.terms, np.uint64(0))[places] == hashes
        known &= places < size
        keys, counts = np.unique(docs[known] * size + places[known], return_counts=True)
        return keys // max(size, 1), keys % max(size, 1), counts


def _counts(texts: DataFrame, index: ItemIndex) -> dict[int, int]:
    """In how many documents each indexed term is, and how many documents and terms there are."""
    sent = texts.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents, terms = np.zeros(len(sent.value.terms), np.int64), 0, 0
        for batch in batches:
            for _, _, words in slices(batch.column(0), breaks=_BREAKS):
                counts += np.bincount(sent.value.occurrences(words)[1], minlength=len(counts))
                documents += int((words.counts() > 0).sum())
                terms += len(words.starts)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([DOCUMENTS, TERMS, *held.tolist()], pa.int64()),
                                          pa.array([documents, terms, *counts[held].tolist()], pa.int64())], ["term", "n"])

    totals = texts.select("text").mapInArrow(run, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    return {DOCUMENTS: 0, TERMS: 0} | dict(totals.collect())  # one row per indexed term at most


def _best(texts: DataFrame, index: ItemIndex, k: int, item_type: T.DataType) -> DataFrame:
    """The k best documents per item and task: item_id, doc_id, score."""
    counts = _counts(texts, index)
    documents, terms = counts[DOCUMENTS], max(1, counts[TERMS])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(index.terms))], np.int64)
    sent = texts.sparkSession.sparkContext.broadcast((index, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights = sent.value
        heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        floors = np.ones(len(heaps), np.int64)  # a score below it cannot get into the item's heap
        for batch in batches:
            for start, end, words in slices(batch.column(1), breaks=_BREAKS):
                ids = batch.column(0).slice(start, end - start).to_numpy()
                for rows, scores in _scores(words, index, weights, documents, terms):
                    if scores.shape[1] > k:
                        bars = np.maximum(floors, np.partition(scores, -k, axis=1)[:, -k])
                    else:
                        bars = floors
                    for item, row in zip(*np.nonzero(scores >= bars[:, None])):
                        heap, found = heaps[item], (int(scores[item, row]), -int(ids[rows[row]]))
                        if len(heap) < k:
                            heapq.heappush(heap, found)
                        elif found > heap[0]:
                            heapq.heapreplace(heap, found)
                        if len(heap) == k:
                            floors[item] = heap[0][0]
        found = [(item, -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        items, docs, scores = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([index.ids.take(pa.array(items, pa.int64())), pa.array(docs, pa.int64()), pa.array(scores, pa.int64())],
                                         ["item_id", "doc_id", "score"])

    return texts.mapInArrow(run, T.StructType([T.StructField("item_id", item_type)]).add("doc_id", T.LongType()).add("score", T.LongType()))


def _scores(words: Words, index: ItemIndex, weights: np.ndarray, documents: int, terms: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of documents, each with the matrix of their scores, items by documents."""
    docs, places, counts = index.occurrences(words)
    length = 10 + 90 * words.counts() * documents // terms
    parts = weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * length[docs]))
    holders = (index.first[1:] - index.first[:-1])[places]
    work = np.cumsum(np.bincount(docs, holders, len(length)).astype(np.int64) + len(index.ids))
    row = 0
    while row < len(length):
        to = max(row + 1, int(np.searchsorted(work, (work[row - 1] if row else 0) + CELLS, "right")))
        at = slice(*np.searchsorted(docs, [row, to]))
        many = holders[at]
        entries = np.arange(many.sum()) + np.repeat(index.first[places[at]] - np.cumsum(many) + many, many)
        scores = np.zeros((len(index.ids), to - row), np.int64)
        np.add.at(scores, (index.items[entries], np.repeat(docs[at] - row, many)), np.repeat(parts[at], many))
        yield np.arange(row, to), scores
        row = to


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text", index_bytes: int = INDEX_BYTES) -> DataFrame:
    """The k documents with the highest scores per item: item_id, rank (from 1), doc_id, score.

    A-Z count as a-z.  Rare terms weigh more; repeats of a term, and terms in long documents, count less.  Only
    scores above 0 are ranked, ties go to the smaller key.  Null texts have no terms.  Documents without a key
    take no part; repeated rows are documents of their own.  Items whose texts exceed ``index_bytes`` together
    are searched in several passes over the documents.
    """
    items = items.select(F.col(item_key).alias("id"), F.coalesce(item_text, F.lit("")).alias("text"))
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text").cast("bigint") + 8)).first()[0] or 0
    passes = max(1, -(-size // index_bytes))
    kind, found = items.schema["id"].dataType, None
    for turn in range(passes):
        rows = items.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow()  # about index_bytes
        rows = rows.set_column(0, "id", rows["id"].cast(to_arrow_type(kind)))
        best = _best(texts, ItemIndex.of(rows), k, kind)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
