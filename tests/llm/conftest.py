"""Small made-up tables with odd rows for the text operators."""

import random
import re

import pytest
from pyspark.sql import types as T

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = ["stone", "River", "light", "Größe", "and", "the", "of", "moves", "señal", "été", "cold", "train", "▁x", "no.", "7"]


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank, long and repeated texts, and columns whose names operators use."""
    long, same = invented(1, 30_000), invented(2, 60)
    texts = [None, "", " ", "\t\n", "one", "two words", same, same, re.sub("[a-z]+", lambda m: m.group().upper(), same), long, "a  b   c ", "é\x00 ▁　 \U0001F600 end\r\n"]
    texts += [invented(i, 5 + 13 * i) for i in range(3, 40)]
    rows = [(i * 7, t, None if i % 5 else "en", None if i % 4 == 1 else f"s{i % 3}", None, 1.5, "x", 9) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS + ", score double, token_ids string, shard int")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], T.StructType.fromDDL(DOCS))
