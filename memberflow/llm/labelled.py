"""Labelled rows to learn from, and the linear model that classifiers share."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


BLOCK = 2048


def labelled_texts(docs: DataFrame, labels: DataFrame, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """text and the label columns of about ``most`` labelled documents, or of all if there are fewer.

    Keys are chosen by their hash, so reruns agree.  Rows with a null key or label are left out; of repeated
    keys one label row counts.
    """
    names = [c for c in labels.columns if c != key]
    labels = labels.dropna().groupBy(key).agg(*[F.max(c).alias(c) for c in names])
    share = int(min(1.0, most / max(1, labels.count())) * (1 << 20))
    chosen = labels.where(F.pmod(F.xxhash64(key), F.lit(1 << 20)) < share)
    # At most about ``most`` short rows are sent to every task.
    return docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", *names)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a regularised logistic regression by Newton's method; the last one is the constant.

    Rows of ``x`` may be of any number type; they are widened ``BLOCK`` at a time.
    """
    ridge = np.full(x.shape[1] + 1, penalty)
    ridge[-1] = 1e-3
    w = np.zeros(len(ridge))
    for _ in range(steps):
        slope, bend = ridge * w, np.diag(ridge)
        for at in range(0, len(x), BLOCK):
            rows = np.hstack([x[at:at + BLOCK], np.ones((len(x[at:at + BLOCK]), 1))])
            p = sigmoid(rows @ w)
            slope += rows.T @ (p - y[at:at + BLOCK])
            bend += (rows * (p * (1 - p) + 1e-6)[:, None]).T @ rows
        w -= np.linalg.solve(bend, slope)
    return w
