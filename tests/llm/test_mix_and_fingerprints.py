"""Target weights of a mix, and MinHash fingerprints against exact similarities."""

import hashlib
import re

from pyspark.sql import functions as F

from memberflow.llm import fingerprints, source_mix
from tests.llm.conftest import invented


def targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    """Shares the words out again and again until no target is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = total - sum(most * sizes[s] for s in full)
        level = left / max(1, sum(weight[s] for s in rest))
        over = {s for s in rest if weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in order}
        full |= over


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    many = spark.createDataFrame([(i, invented(i, 1 + i * 37 % 300), f"s{i % 7 if i % 3 else 0}") for i in range(900)],
                                 "doc_id bigint, text string, source string")
    for docs in (many, odd_docs):
        rows = source_mix.taken_words(*source_mix.mix_sources(docs, block_words=64)).collect()
        texts = {r.doc_id: r for r in docs.collect()}
        sizes, taken = {}, {}
        for r in rows:
            assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc].text or "")) and r.taken <= 2 * r.size
            sizes[r.source] = sizes.get(r.source, 0) + r.size
            taken[r.source] = taken.get(r.source, 0) + r.taken
        want = targets(sizes)
        assert len(rows) == len(texts) and all(r.source_size == sizes[r.source] for r in rows)
        assert all(abs(r.target - want[r.source]) < 1e-6 * (1 + want[r.source]) for r in rows)
        assert all(abs(taken[s] - want[s]) <= 64 for s in want), (taken, want)
    copies = source_mix.mixed_documents(odd_docs)
    assert copies.columns == odd_docs.columns and copies.count() > 0
    assert source_mix.mixed_documents(no_docs).count() == 0
    assert source_mix.taken_words(*source_mix.mix_sources(no_docs)).count() == 0


def test_repeated_rows_are_taken_as_rows_of_their_own(spark):
    rows = [(i, invented(i, 40 + i % 50), f"s{i % 2}") for i in range(200)]
    docs = spark.createDataFrame(rows + rows + [rows[0]] * 5, "doc_id bigint, text string, source string")
    taken = source_mix.taken_words(*source_mix.mix_sources(docs)).collect()
    assert len(taken) == 405 and all(r.taken <= 2 * r.size for r in taken)
    for source in ("s0", "s1"):
        mine = [r for r in taken if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1


def test_sources_smaller_than_a_block_reach_their_targets(spark):
    sizes = [60_000, *[20 + i % 90 for i in range(120)]]
    docs = spark.createDataFrame([(i, invented(i, n), f"s{i:03}") for i, n in enumerate(sizes)], "doc_id bigint, text string, source string")
    measured, schedule = source_mix.mix_sources(docs)
    rows = source_mix.taken_words(measured, schedule).collect()
    assert len(rows) == len(sizes) and all(r.taken == int(r.target) for r in rows)
    blocks = schedule.groupBy("slot").agg(F.sum("words").alias("words"), F.countDistinct("doc").alias("docs")).collect()
    assert all(r.words <= 256 and r.docs == 1 for r in blocks)
    assert {r.doc_id for r in source_mix.mixed_documents(docs).collect()} >= set(range(1, len(sizes)))


def shingles(text: str) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def test_fingerprints_estimate_the_similarity_of_edited_texts(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(odd_docs).collect()}
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    order, errors = sorted(texts), []
    assert rows.keys() == texts.keys()
    for here, after in zip(order, order[1:] + order[:1]):
        text, quarter = texts[here], len(texts[here]) // 4
        edited = text[:len(text) - quarter] + texts[after][:quarter]
        row = rows[here]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        if len(text.split()) > 20:
            one, other = shingles(text), shingles(edited)
            errors.append(row.near_edited - len(one & other) / len(one | other))
            assert abs(errors[-1]) < 0.2
        assert (row.fingerprint == rows[after].fingerprint) == (row.near_next == 1.0)
    assert abs(sum(errors) / len(errors)) < 0.04
    assert rows[order[6]].fingerprint == rows[order[7]].fingerprint == rows[order[8]].fingerprint
    assert fingerprints.edited_fingerprints(no_docs).count() == 0
