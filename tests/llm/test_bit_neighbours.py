"""SimHash groups against a comparison of all pairs."""

import random
import re

import numpy as np
import xxhash

from memberflow.llm import bit_neighbours
from tests.llm.conftest import invented


def print_of(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest(prints: dict[int, int], radius: int = 2) -> dict[int, int]:
    """The smallest key that each key reaches by near fingerprints."""
    group = {k: k for k in prints}
    for a in prints:
        for b in prints:
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_groups_equal_those_of_all_pairs(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    base = invented(77, 400).split()
    for i in range(60):  # small edits move few bits
        base[i * 6] = f"edit{i}"
        texts[1000 + i] = " ".join(base)
    df = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id bigint, text string, fingerprint string")
    prints = {k: print_of(t) for k, t in texts.items()}
    group = smallest(prints)
    assert len(set(group.values())) < len(set(prints.values()))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in bit_neighbours.near_groups(df).collect()}
    assert got == {k: (f"{prints[k]:016x}", group[k]) for k in texts}
    assert bit_neighbours.near_groups(no_docs).count() == 0


def test_every_near_pair_is_linked_across_shards(spark):
    draw, prints = random.Random(3), set()
    for _ in range(40):  # clusters of fingerprints that share many keys, in shards of five rows
        value = draw.getrandbits(64)
        for _ in range(12):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64) | (draw.random() < .3) << draw.randrange(64)
            prints.add(value)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    df = spark.createDataFrame([(p,) for p in signed], "print bigint")
    found = bit_neighbours.connected(bit_neighbours.near_prints(df, shard_rows=5)).collect()
    reached = {r.node: r.root for r in found}
    want = smallest({p: p % (1 << 64) for p in signed})
    assert {p: reached.get(p, p) for p in signed} == want


def test_a_tree_finds_what_comparing_all_finds():
    draw = np.random.default_rng(5)
    prints = np.unique(draw.integers(0, 1 << 14, 3000).astype(np.uint64) << np.uint64(50))
    keys = np.sort(draw.integers(0, 4, len(prints)))
    tree = bit_neighbours.BkTrees.grow(keys, prints)
    found = {(int(a), int(b)) for some in tree.near(keys, prints, 2) for a, b in zip(*some)}
    near = (np.bitwise_count(prints[:, None] ^ prints) <= 2) & (keys[:, None] == keys)
    assert found == {(int(a), int(b)) for a, b in zip(*np.nonzero(near))}


def test_null_keys_and_repeated_rows_stay(spark):
    df = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, None), (7, " ")], "doc_id bigint, text string")
    rows = sorted(((r.doc_id, r.component_id) for r in bit_neighbours.near_groups(df).collect()), key=str)
    assert rows == sorted([(None, 4), (4, 4), (4, 4), (9, 7), (7, 7)], key=str)
