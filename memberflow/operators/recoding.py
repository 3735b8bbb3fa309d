"""Replaces free text by codes from a code list, which grows by the texts it lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.text import digits_or_null
from memberflow.operators.ids import max_id, number_in_order
from memberflow.session import kept
from memberflow.sources.tables import Tables


def text_key(c: Column) -> Column:
    """A text without surrounding spaces and in lower case; null if nothing is left."""
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def source_codes(t: Tables, group: int = config.GROUP_CONTACT_SOURCE) -> DataFrame:
    """source_key, source_code and ``fresh`` for every contact source and listed one.

    Listed sources keep their code, of several entries that with the lowest id.  The others take the codes after the
    highest one, in the order of their keys.
    """
    entries = t.option_value.filter(F.col("option_group_id") == group).select(
        "id", text_key(F.col("label")).alias("source_key"), digits_or_null(F.col("value")).alias("code")).filter("code IS NOT NULL")
    known = entries.filter("source_key IS NOT NULL").groupBy("source_key").agg(F.min_by("code", "id").alias("source_code"))
    keys = t.contact.select(text_key(F.col("source")).alias("source_key")).filter("source_key IS NOT NULL").distinct()
    new = number_in_order(keys.join(known, "source_key", "left_anti"), "source_key")
    top = max_id(entries, "code")
    return known.withColumn("fresh", F.lit(False)).unionByName(
        new.select("source_key", (F.col("seq") + top).alias("source_code"), F.lit(True).alias("fresh")))


def recode_sources(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Every contact with the key and code of its source, and the code-list entries that this needs."""
    codes = kept(source_codes(t), "source-codes")
    rows = t.contact.select(F.col("id").alias("contact_id"), text_key(F.col("source")).alias("source_key"))
    new = number_in_order(codes.filter("fresh"), "source_key")
    entries = new.select(
        (F.col("seq") + max_id(t.option_value)).alias("id"), F.lit(config.GROUP_CONTACT_SOURCE).cast("int").alias("option_group_id"),
        F.col("source_key").alias("label"), F.col("source_code").cast("string").alias("value"), F.col("source_key").alias("name"),
        F.lit(0).cast("int").alias("weight"), F.lit(True).alias("is_active"))
    return rows.join(codes.drop("fresh"), "source_key", "left").select("contact_id", "source_key", "source_code"), entries
