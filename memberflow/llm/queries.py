"""The text operators over whole tables, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.llm import (bit_neighbours, external_shuffle, fingerprints, jaccard_join, kd_search, language_model, quality, ranked_search,
                            sentencepiece_table, source_mix, toxicity, warc, whitening)
from memberflow.llm.common import table
from memberflow.llm.labelled import labelled_texts
from memberflow.session import work_dir


TOXIC = 0.3  # from this likelihood on a document is rejected
GOOD = 0.7  # below this score a document is rejected
LABELLED = 6000  # documents that a classifier learns from


def model_bytes(spark: SparkSession, folder: str | None = None) -> bytes:
    """The SentencePiece model, read where the job starts and sent along, so executors need no copy."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as model:
        return model.read()


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    measured, schedule = source_mix.mix_sources(table(spark, tables_dir, "documents"))
    return source_mix.taken_words(measured, schedule).select(
        F.col("doc").alias("doc_id"), "size", "source_size", "target", "taken", "source")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of similar texts that every document belongs to."""
    return jaccard_join.similar_groups(table(spark, tables_dir, "documents"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and its edited text, with their likeness."""
    return fingerprints.edited_fingerprints(table(spark, tables_dir, "documents").select("doc_id", "text"))


def with_toxicity(docs: DataFrame, labels: DataFrame, texts: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with the likelihoods of junk and of toxicity, learned in this order from the labelled ``texts``."""
    marks = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    links = toxicity.fit_chain(labelled_texts(texts, marks, LABELLED), ["junk", "toxic"])
    return toxicity.add_toxicity(docs, links, columns)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score and whether it is rejected for it."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_toxicity(docs, table(spark, tables_dir, "labels"), docs, ["junk", "score"]).select(
        "doc_id", "junk", "score", (F.col("score") >= TOXIC).alias("toxic"))


def held_out(folds: int) -> Column:
    """Rows that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 2, F.lit(False))


def with_quality(docs: DataFrame, labels: DataFrame, texts: DataFrame, column: str = "score") -> DataFrame:
    """``docs`` with a quality score in ``column``, learned from the labelled ``texts`` that are not held out."""
    known = labels.where(~held_out(4)).select("doc_id", "quality")
    return quality.add_quality(docs, quality.fit_quality(labelled_texts(texts, known, LABELLED)), column)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_quality(docs, table(spark, tables_dir, "labels"), docs).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by word counts and by the attention model."""
    return language_model.score_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), model_bytes(spark), held_out(7))


def web_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and assembled from them again."""
    path = f"{work_dir(spark, 'archives')}/warc"
    warc.write_captures(table(spark, tables_dir, "pages"), path)
    return warc.read_captures(spark, path).select(
        "metadata.page_id", F.col("response.bytes").alias("payload_bytes"), F.col("response.digest").alias("payload_digest"),
        F.col("response.kind").alias("record_type"), "metadata.refers_to")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of their decoding."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentencepiece_table.encode_decode(docs, model_bytes(spark)).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector among all others."""
    return kd_search.top_k(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document after a two-pass shuffle."""
    text = F.coalesce("text", F.lit(""))
    return external_shuffle.shuffle_to_shards(table(spark, tables_dir, "documents")).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector along the eight strongest components of all.  A deviation beyond 64 bits is null."""
    found = whitening.whiten(table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def near_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near ones it belongs to."""
    return bit_neighbours.near_groups(table(spark, tables_dir, "documents"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
