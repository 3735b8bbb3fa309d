"""Toxicity and quality on made-up texts that the models have not seen, and the corpus pipeline on odd rows."""

import random

import numpy as np

import corpus_pipeline
from memberflow.llm import quality, toxicity
from memberflow.session import kept
from tests.llm.conftest import invented


def made_up(count: int) -> list[tuple]:
    """Invented texts: every fourth holds a mild insult, every fifth is shouted filler."""
    draw, rows = random.Random(3), []
    for i in range(count):
        words = invented(i + 900, draw.randrange(20, 200)).split()
        if i % 4 == 0:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), draw.choice(["nitwits", "Nitwit!", "dunderhead"]))
        text = " ".join(w.upper() + "!!" for w in words) if i % 5 == 0 else " ".join(words)
        rows.append((i, text, "en", f"s{i % 3}", len(text), int(i % 5 != 0), int(i % 4 == 0)))
    return rows


SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, quality int, toxic int"


def test_classifiers_recognise_unseen_texts(spark, odd_docs, no_docs):
    rows = spark.createDataFrame(made_up(600), SCHEMA)
    seen, unseen = rows.where("doc_id < 400"), rows.where("doc_id >= 400")
    links = toxicity.fit_chain(seen.selectExpr("text", "1 - quality AS junk", "toxic"), ["junk", "toxic"])
    scored = toxicity.add_toxicity(unseen, links, ["junk", "likely"]).collect()
    assert sum((r.likely >= 0.5) == bool(r.toxic) for r in scored) >= 0.97 * len(scored)
    model = quality.fit_quality(seen)
    scored = quality.add_quality(unseen, model).collect()
    assert sum((r.score >= 0.7) == bool(r.quality) for r in scored) >= 0.97 * len(scored)
    for docs in (odd_docs, no_docs):
        assert all(0 <= r.score <= 1 for r in quality.add_quality(docs, model).collect())
        assert toxicity.add_toxicity(docs, links, ["a", "b"]).where("b between 0 and 1").count() == docs.count()
    nothing = toxicity.fit_chain(seen.limit(0).selectExpr("text", "toxic"), ["toxic"])
    assert {r.t for r in toxicity.add_toxicity(odd_docs, nothing, ["t"]).collect()} == {0.5}


def test_long_texts_are_as_toxic_as_their_worst_passage(spark):
    # Made-up texts: toxic ones hold four slight insults, and every tenth clean one holds one of them.
    slight = [a + b + "zzle" for a in "bcdfghjk" for b in "aeiou"]
    draw, rows = random.Random(5), []
    for i in range(600):
        words = [*invented(i, 100).split(), *draw.sample(slight, 4 if i % 4 == 0 else int(i % 10 == 1))]
        rows.append((" ".join(draw.sample(words, len(words))), int(i % 4 == 0)))
    links = toxicity.fit_chain(spark.createDataFrame(rows, "text string, toxic int"), ["toxic"])
    clean = [text for text, toxic in rows if not toxic]
    deep = [*clean[:200], " ".join(slight[:6]), *clean[200:]]
    docs = spark.createDataFrame([(1, " ".join(clean)), (2, " ".join(deep))], "doc_id int, text string")
    likely = {r.doc_id: r.t for r in toxicity.add_toxicity(docs, links, ["t"]).collect()}
    assert likely[1] < 0.3 <= likely[2], likely


def test_only_telling_word_beginnings_are_gathered(spark, monkeypatch):
    sample = spark.createDataFrame(made_up(300), SCHEMA).selectExpr("text", "1 - quality AS junk", "toxic")
    gathered, learn = [], toxicity._learn

    def counted(texts, *rest):
        gathered.append(sum(len(t[t >= 0]) for t in texts))
        return learn(texts, *rest)

    monkeypatch.setattr(toxicity, "_learn", counted)
    links = toxicity.fit_chain(sample, ["junk", "toxic"])
    monkeypatch.setattr(toxicity, "_telling", lambda *_: np.arange(toxicity.SLOTS))
    for link, whole in zip(links, toxicity.fit_chain(sample, ["junk", "toxic"]), strict=True):
        assert len(link.slots) and np.array_equal(link.slots, whole.slots) and np.allclose(link.weights, whole.weights)
    assert gathered[0] < 0.5 * gathered[1], gathered


def test_pipeline_keeps_columns_and_clean_documents(spark, odd_docs, no_docs, tmp_path):
    rows = spark.createDataFrame(made_up(400), SCHEMA)
    folder = str(tmp_path)
    rows.select("doc_id", "quality", "toxic").write.parquet(f"{folder}/labels.parquet")
    docs = rows.drop("quality", "toxic")
    docs.unionByName(docs.where("doc_id = 7").selectExpr("9000 AS doc_id", "text", "lang", "source", "n_chars")).write.parquet(f"{folder}/documents.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = kept(stage(spark, docs, folder), name)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    good = {r[0] for r in made_up(400) if r[5] and not r[6]}
    left = {r.doc_id for r in docs.collect()}
    assert len(left & good) >= 0.97 * len(good) and len(left - good) <= 0.03 * len(good) and 9000 not in left
    assert corpus_pipeline.run(spark, folder).columns == ["doc_id", "source", "token_ids"]
    for odd in (odd_docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:4]:
            assert stage(spark, odd, folder).columns == odd.columns
            stage(spark, odd, folder).collect()
