"""Turns raw documents into a training corpus: filtered, without near copies, mixed by source and tokenised.

``STAGES`` names the steps in order.  Each takes (spark, docs, tables_dir) and all documents that the step
before it kept; ``run`` applies them to the ``documents`` table and writes every result before going on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm import jaccard_join, queries, sentencepiece_table, source_mix
from memberflow.llm.common import table
from memberflow.session import kept


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity likelihood is below the limit.  Null and blank texts count as not toxic."""
    scored = queries.with_toxicity(docs, table(spark, tables_dir, "labels"), docs, ["_junk", "_toxic"])
    return scored.where(F.col("_toxic") < queries.TOXIC).select(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score reaches the limit, blank texts included if the model likes them."""
    scored = queries.with_quality(docs, table(spark, tables_dir, "labels"), docs, "_quality")
    return scored.where(F.col("_quality") >= queries.GOOD).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every group of similar texts.

    Texts without words are similar to nothing and stay.  A row that repeats a kept doc_id and text goes;
    rows without doc_id stay where no group member has one.
    """
    groups = jaccard_join.similar_groups(docs)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first")).distinct()
    rows = docs.join(first, docs["doc_id"].eqNullSafe(first["_first"]), "left_semi")
    return rows.withColumn("_text", F.xxhash64("text")).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, at most twice."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """doc_id, source and the SentencePiece ids of every whole text; null texts have none."""
    return sentencepiece_table.encode_decode(docs, queries.model_bytes(spark)).select("doc_id", "source", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finished corpus of the ``documents`` table."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = kept(stage(spark, docs, tables_dir), name)
    return docs
