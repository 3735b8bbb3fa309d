"""Ranked search against scores worked out document by document."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from memberflow.llm import ranked_search
from memberflow.llm.texts import slices
from tests.llm.conftest import invented

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def expected(texts: list[tuple], items: dict, k: int) -> list[tuple]:
    counts = [(key, Counter(terms(text))) for key, text in texts]
    documents, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    out = []
    for item, wanted in items.items():
        scored = []
        for key, found in counts:
            length, score = 10 + 90 * sum(found.values()) * documents // max(total, 1), 0
            for term in set(terms(wanted)) & set(found):
                df = sum(term in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                score += weight * (10**9 * found[term] // (1000 * found[term] + 8 * length))
            if score > 0:
                scored.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:k], 1)]
    return out


def test_ranks_equal_those_of_all_scores(spark, odd_docs):
    items = {1: "stone RIVER light7", 2: "Größe señal9 no.3", 3: "nowhere", 4: None, 5: "", 6: invented(5, 40), 7: "é\x00one"}
    table = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    want = expected([(r.doc_id, r.text) for r in odd_docs.collect()], items, 4)
    for size in (ranked_search.INDEX_BYTES, 100):  # one index, and several passes
        got = ranked_search.rank_documents(odd_docs.repartition(3), table, 4, index_bytes=size)
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_scores_do_not_depend_on_the_run_of_documents(monkeypatch):
    index = ranked_search.ItemIndex.of(pa.table({"id": [1, 1, None], "text": ["stone1 and2 the3", "the3 cold4", "cold4 "]}))
    assert index.ids.to_pylist() == [1, None] and len(index.terms) == 4
    texts = pa.array([invented(i, 20 * i) for i in range(12)])
    (_, _, words), = slices(texts, breaks=ranked_search._BREAKS)
    scores = lambda: np.hstack([s for _, s in ranked_search._scores(words, index, np.arange(4) + 5, 12, 1320)])
    whole = scores()
    monkeypatch.setattr(ranked_search, "CELLS", 5)
    assert whole.any() and (scores() == whole).all()


def test_ties_repeated_rows_and_empty_tables(spark, no_docs):
    rows = [(9, "a b"), (3, "a b"), (3, "a b"), (None, "a b"), (4, "c d"), (5, "c e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "A")], "item_id bigint, text string")
    got = [(r.rank, r.doc_id) for r in ranked_search.rank_documents(docs, items).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 3), (3, 9)]
    assert ranked_search.rank_documents(no_docs, items).count() == 0
    assert ranked_search.rank_documents(docs, items.limit(0)).count() == 0
