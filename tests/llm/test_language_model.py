"""Word-count scores against plain counting; model gradients, windows and held-out likelihood."""

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from memberflow.llm import language_model as lm


def small_model():
    model = lm.CausalModel(np.arange(1000.0)[::-1])
    pairs = [(1, 5, 3), (5, 6, 2), (5, 900, 1)]
    cells = [(cell, n) for last, following, n in pairs for cell in model.cells(np.int64(last), np.int64(following))]
    model.start_from(*(np.array(column) for column in zip(*cells)))
    return model


def test_gradients_and_windows():
    model = small_model()
    model.weights = {n: w.astype(float) for n, w in model.weights.items()}
    draw = np.random.default_rng(1)
    texts = [draw.integers(3, 1000, n) for n in (0, 1, 31, 32, 33, 200)]
    ids, following, valid, owner, fresh = lm.windows(texts)
    for i, text in enumerate(texts):
        assert following[owner == i][(valid & fresh)[owner == i]].tolist() == [*text, lm.END]
    after = model.kind[following]

    def loss():
        weights, total = model.next_kinds(model.read(ids)[-1], ids)
        return -(np.log(np.take_along_axis(weights, after[..., None], 2)[..., 0] / total) * valid).sum() / valid.sum()

    slopes = model.gradients(ids, after, valid)
    for name, w in model.weights.items():
        at = np.unravel_index(np.argmax(np.abs(slopes[name])), w.shape)
        was = w[at]
        w[at] = was + 1e-4
        high = loss()
        w[at] = was - 1e-4
        assert abs((high - loss()) / 2e-4 - slopes[name][at]) < 1e-4 + 0.01 * abs(slopes[name][at]), name
        w[at] = was


def test_attention_is_read_once_a_span():
    model = small_model()
    ids = np.random.default_rng(2).integers(3, 90, (1, lm.WINDOW))
    read = model.read(ids)[-1]
    assert read.shape == (1, lm.WINDOW // lm.SPAN, lm.WIDTH)
    for at in (0, 1, lm.SPAN, lm.SPAN + 1, lm.WINDOW - 1):
        other = ids.copy()
        other[0, at] = 900
        same = np.isclose(model.read(other)[-1], read, atol=1e-5).all(2)[0]
        knows = -(-at // lm.SPAN)  # the first span that begins at this id or behind it
        assert same[:knows].all() and not same[knows:knows + 1].any()


def test_scores_are_sums_over_whole_texts():
    model = small_model()
    draw = np.random.default_rng(4)
    texts = [draw.integers(3, 1000, n) for n in (0, 1, lm.SPAN, lm.WINDOW - 1, lm.WINDOW, 1000)]
    ids, following, valid, owner, fresh = lm.windows(texts)
    weights, total = model.next_kinds(model.read(ids)[-1], ids)
    found = np.log10(np.take_along_axis(weights, model.kind[following][..., None], 2)[..., 0] / total)
    found += model.inside[model.group[ids], following] / np.log(10)
    plain = [found[owner == i][(valid & fresh)[owner == i]].sum() for i in range(len(texts))]
    assert np.allclose(model.score(texts), plain, rtol=1e-4)


def test_every_window_is_learned_from():
    texts = [np.full(n, 3 + i) for i, n in enumerate((0, 1, 47, 48, 500, 3, 9000))]
    found = list(lm.all_windows([texts[:3], texts[3:]]))
    assert {len(ids) for ids, _, _ in found[:-1]} == {64}
    for got, all_of_them in zip(zip(*found), lm.windows(texts)):
        assert np.array_equal(np.concatenate(got), all_of_them)


def test_likelihoods_add_up_to_one():
    model = small_model()
    for last in (1, 5, 7):
        ids = np.full(1000, last)
        assert abs(np.exp(model.likelihood(model.read(ids[:, None])[-1][:, 0], ids, np.arange(1000))).sum() - 1) < 1e-4


def test_words_keep_their_order():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        table = lm.WordIds(file.read(), most=2)
    texts = ["The cat saw the\tother cat", None, " ", "\u200b x", "caf\u00e9 " * 3]
    for _ in range(2):
        (_, _, words), = lm.slices(pa.array(texts))
        found = table.encode(words, *np.unique(words.hashes().view(np.int64), return_index=True, return_inverse=True))
        plain = [[i for word in (t or "").lower().split() for i in table.pieces.encode(word)] for t in texts]
        assert [np.frombuffer(ids, np.uint16).tolist() for ids in found] == plain


def test_scores(odd_docs, no_docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = odd_docs.unionByName(odd_docs.where("doc_id in (42, 70)"))
    rows = lm.score_texts(docs, model, F.col("doc_id") % 3 == 2, steps=150).collect()
    tokens = {r.doc_id: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), r.text or "")), None] for r in docs.collect()}
    counts = Counter(w for r in docs.collect() if r.doc_id % 3 != 2 for w in tokens[r.doc_id])
    total = sum(counts.values())
    assert len(rows) == docs.count()
    for r in rows:
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(r.base_score - base) < 1e-6 * (1 - base) and r.score < 0
    assert lm.score_texts(no_docs, model, F.lit(False)).count() == 0
