"""Document fingerprints by one-permutation MinHash.

Every shingle is hashed once.  The hash's low bits name its bin, and each bin keeps its smallest hash.  An
empty bin borrows from a filled one that it picks by a hash of both, so equal sets borrow alike and similar
sets mostly do.  Of each bin the low 8 bits are kept; two random bins agree in them once in 256 cases, which
``likeness`` corrects for.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow.session import kept

SPACES = r"[\x20\x09-\x0D]+"
BINS, BITS = 128, 8


def fingerprint(text: Column, shingle: int = 5) -> Column:
    """A fingerprint of the text's runs of ``shingle`` words, as binary with one byte per bin.

    A-Z count as a-z.  A text of fewer words gives one run; texts without words, and null, share the
    fingerprint of the empty text.  The text is read as a whole.
    """
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.transform(F.filter(F.split(lower, SPACES), lambda w: w != ""), lambda w: F.xxhash64(w))
    return _pack(_let(words, lambda w: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))),
        lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]))))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row."""
    return F.transform(F.array(value), use)[0]


def _pack(hashes: Column) -> Column:
    """Bins first, so that sorting puts each bin's smallest hash in front of its others."""
    bin_of = lambda h: F.shiftrightunsigned(h, 57)
    ordered = F.sort_array(hashes)
    filled = _let(ordered, lambda s: F.filter(s, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(s, i - 1)))))

    def dense(found: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(found, bin_of), found)
        borrowed = lambda b: F.array_min(F.transform(found, lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("draw"), h.alias("h"))))["h"]
        return _let(by_bin, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.coalesce(
            F.try_element_at(m, b.cast("long")), borrowed(b))))

    low = lambda h: F.lpad(F.hex(h.bitwiseAND(255)), 2, "0")
    return F.unhex(F.array_join(F.transform(_let(filled, dense), low), ""))


def likeness(one: Column, other: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the shingle sets behind two fingerprints."""
    pairs = F.sequence(F.lit(1), F.lit(BINS))
    same = F.size(F.filter(pairs, lambda i: F.substring(one, i, F.lit(1)) == F.substring(other, i, F.lit(1))))
    chance = 2.0 ** -BITS
    return F.when(one == other, 1.0).otherwise(F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance)))


def next_keys(docs: DataFrame, key: str, partitions: int | None = None) -> DataFrame:
    """Each distinct key with the next larger one, ``next``; the last one's next is the first.

    Keys are dealt by range, ordered within a range, and one row per range links the ranges.
    """
    ids = docs.select(F.col(key).alias("id")).distinct()
    dealt = kept((ids.repartitionByRange(partitions, "id") if partitions else ids.repartitionByRange("id"))
                 .withColumn("range", F.spark_partition_id()), "ranges")
    heads = dealt.groupBy("range").agg(F.min("id").alias("head"))
    ring = Window.orderBy("range")
    heads = heads.select("range", F.coalesce(F.lead("head").over(ring), F.min("head").over(Window.partitionBy())).alias("after"))
    following = F.lead("id").over(Window.partitionBy("range").orderBy("id"))
    return dealt.withColumn("following", following).join(heads, "range").select("id", F.coalesce("following", "after").alias("next"))


def edited_fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of its edited text, whose last quarter is the next document's beginning.

    Returns the key, n_chars, edited_sha256, both fingerprints in hexadecimal digits, ``near_edited`` and
    ``near_next``.  The next document has the next larger key.  Null texts are empty.  Rows without a key
    count as the smallest key; rows of one key have the same next, and its smallest beginning is used.
    """
    # A missing key is below all others.  Both joins of the texts read the same columns, so they share one shuffle.
    least = F.lit(Decimal(-(1 << 63) - 1)).cast("decimal(20,0)")
    rows = docs.select(F.coalesce(F.col(key).cast("decimal(20,0)"), least).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    quarter = lambda n: F.floor(n / 4).cast("int")
    lengths = rows.groupBy("id").agg(F.max(F.length("text")).alias("n"))
    links = kept(next_keys(rows, "id").join(lengths, "id"), "links")
    heads = (rows.join(links.select(F.col("next").alias("id"), F.col("id").alias("to"), quarter(F.col("n")).alias("most")), "id")
             .select(F.col("to").alias("id"), F.substring("text", F.lit(1), F.col("most")).alias("head")))
    pairs = rows.join(heads.groupBy("id").agg(F.min("head").alias("head")), "id", "left")
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter(n)), F.substring("head", F.lit(1), quarter(n)))
    prints = kept(pairs.select("id", n.cast("long").alias("n_chars"), F.col("text"), edited.alias("edited")).select(
        "id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("other")), "fingerprints")
    following = prints.groupBy("id").agg(F.min("own").alias("next_own")).join(
        links.select(F.col("next").alias("id"), F.col("id").alias("to")), "id").select(F.col("to").alias("id"), "next_own")
    return prints.join(following, "id", "left").select(
        F.when(F.col("id") > least, F.col("id")).cast(docs.schema[key].dataType).alias(key), "n_chars", "edited_sha256",
        F.lower(F.hex("own")).alias("fingerprint"), F.lower(F.hex("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"))
