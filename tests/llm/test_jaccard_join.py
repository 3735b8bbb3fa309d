"""Groups of similar texts against a comparison of all pairs."""

import re

import numpy as np

from memberflow.llm import jaccard_join
from tests.llm.conftest import invented


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def expected(texts: dict) -> dict:
    sets = {k: shingles(t) for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def test_groups_equal_those_of_all_pairs(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    base = invented(77, 120).split()
    for i in range(60):  # a chain of edits: neighbours are similar, its ends are not
        base[i * 2] = f"edit{i}"
        texts[1000 + i] = " ".join(base)
    for i in range(30):  # pairs at and just below the threshold: 7 + n of 7 + 2n shingles shared
        texts[2000 + i] = f"{invented(500 + i // 2, 25)} {'x' if i % 2 else 'y'} " + " ".join(["end"] * (i // 2))
    df = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id bigint, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(df).collect()}
    assert got == expected(texts)
    assert jaccard_join.similar_groups(no_docs).count() == 0


def test_repeated_rows_and_null_keys_keep_their_rows(spark):
    df = spark.createDataFrame([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (None, "alone"), (9, None)], "doc_id bigint, text string")
    rows = sorted((tuple(r) for r in jaccard_join.similar_groups(df).collect()), key=str)
    assert rows == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, None), (9, 0, 9)], key=str)


def test_blocks_of_a_tile_find_every_pair(spark):
    draw = np.random.default_rng(4)
    base = draw.integers(0, 1 << 63, 5000).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[:n], draw.integers(0, 1 << 63, int(n * draw.random() * 0.4)).astype(np.uint64)]))
            for n in [*draw.integers(40, 90, 40), *draw.integers(4000, 5000, 6)]]
    rows = [(tile, len(sets), node, len(s), node // 2, jaccard_join.signature(s, 2, jaccard_join.BRIEF_BITS)) for tile in (1, 2) for node, s in enumerate(sets)]
    df = spark.createDataFrame(rows, "shingle bigint, tile bigint, node bigint, n int, root bigint, brief binary")
    wanted = {(a, b) for a in range(len(sets)) for b in range(a + 1, len(sets)) if a // 2 != b // 2
              and 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    for block in (1, 7, 512):
        found = [tuple(r) for r in jaccard_join.pairs_in_tiles(df, 75, block).collect()]
        assert wanted and wanted <= set(found) and len(found) == 2 * len(set(found))
        assert len(set(found)) < len(sets) * (len(sets) - 1) / 2 - len(sets) // 2
        first = {tuple(r) for r in jaccard_join.pairs_in_tiles(df, 75, block, best=True).collect()}
        assert first <= set(found) and {x for pair in first for x in pair} == {x for pair in found for x in pair}


def test_packed_sets_are_small_and_complete():
    draw = np.random.default_rng(5)
    for n in (1, 2, 500, 4000):
        members = np.unique(np.append(draw.integers(0, 1 << 64, n - 1, np.uint64), np.uint64((1 << 64) - 1)))
        data = jaccard_join.packed(members)
        assert np.array_equal(jaccard_join.unpacked(data, len(members)), members)
        assert len(data) <= 7.125 * len(members) + 33
