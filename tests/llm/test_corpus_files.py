"""Shuffling into shards, WARC archives, SentencePiece tables, vector search."""

import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from memberflow.llm import external_shuffle, kd_search, sentencepiece_table, warc

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_chunk_table_gives_the_librarys_ids(odd_docs, no_docs):
    with open(MODEL, "rb") as file:
        model = file.read()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = sentencepiece_table.encode_decode(odd_docs, model, table_rows=50).collect()
    assert len(rows) == odd_docs.count()
    for row in rows:
        ids = library.encode(row.text or "")
        assert list(row.token_ids) == ids and row.decoded == library.decode(ids) if ids else row.decoded == ""
    assert sentencepiece_table.encode_decode(no_docs, model).count() == 0


def test_shards_hold_every_row_once_in_a_repeatable_random_order(odd_docs, no_docs):
    doubled = odd_docs.unionByName(odd_docs.limit(5))
    runs = [sorted((r.shard, r.slot, r.doc_id, r.text or "") for r in
                   external_shuffle.shuffle_to_shards(doubled.repartition(n), 4, bucket_bytes=20_000).collect()) for n in (1, 3)]
    assert runs[0] == runs[1]
    assert sorted(r[2] for r in runs[0]) == sorted(r.doc_id for r in doubled.collect())
    counts = [[r[1] for r in runs[0] if r[0] == s] for s in range(4)]
    assert all(c == list(range(len(c))) for c in counts) and max(map(len, counts)) - min(map(len, counts)) <= 1
    assert [r[2] for r in runs[0]] != sorted(r[2] for r in runs[0])
    assert external_shuffle.shuffle_to_shards(no_docs).count() == 0


def test_captures_survive_the_archive(spark, tmp_path):
    tricky = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = [(5, "http://a/x y", "same"), (3, None, "same"), (9, "http://b", "same"), (4, "u", None), (6, "u", ""),
             (7, "v\r\nX: 1", tricky), (8, "w", "é" * 70_000), (9, "http://b", "same")]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    warc.write_captures(df, str(tmp_path / "all"))
    rows = warc.read_captures(spark, str(tmp_path / "all")).collect()
    assert len(rows) == 7 and all(r.request and r.metadata for r in rows)
    found = {r.metadata.page_id: r for r in rows}
    first = {"same": 3, "": 4}
    for page, _, html in pages:
        payload, row = (html or "").encode(), found[page]
        assert (row.response.bytes, row.response.digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        original = first.get(html or "", page)
        assert (row.response.kind, row.metadata.refers_to) == (("response", None) if original == page else ("revisit", original))
        assert row.response.payload == (payload if original == page else None)
    warc.write_captures(df.limit(0), str(tmp_path / "none"))
    assert warc.read_captures(spark, str(tmp_path / "none")).count() == 0


def test_captures_are_shuffled_in_little_space(spark, tmp_path):
    # Made-up payloads of random digits: deflating takes half of their size off, what Spark does by itself takes nothing.
    draw = random.Random(2)
    pages = [(i, "u", f"{draw.getrandbits(80_000):020000x}") for i in range(100)]
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f: f.stat().st_size for folder in folders for f in Path(folder).rglob("shuffle_*.data")}
    before = shuffled()
    warc.write_captures(spark.createDataFrame(pages, "page_id bigint, url string, html string"), str(tmp_path / "all"))
    rows = warc.read_captures(spark, str(tmp_path / "all")).collect()
    assert {r.metadata.page_id: r.response.payload.decode() for r in rows} == {page: html for page, _, html in pages}
    written = sum(size for f, size in shuffled().items() if f not in before)
    assert 1_000_000 < written < 3_000_000, written


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(4)
    vectors = [[float(x) for x in np.float32(v)] for v in draw.normal(0, 0.2, (600, 12))]
    rows = list(enumerate(vectors)) + [(600 + i, vectors[i % 3]) for i in range(40)]  # many equal scores
    rows += [(700, None), (701, [None] * 12), (710, [float("nan")] * 12), (720, [float("inf")] + [0.0] * 11), (730, []), (740, [1.0, 2.0]), (None, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    got = {}
    for r in kd_search.top_k(df, F.col("vec_id") % 10 == 0, shard_rows=90, query_rows=20, leaf_rows=8).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    whole = {i: np.floor(np.float32(v).astype(float) * 256).astype(int) for i, v in rows[:640]}
    want = {}
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert {q: sorted(v) for q, v in got.items()} == want
    assert kd_search.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
