"""Stable, gap-free numbering of new rows without a single-partition window.

Rows are spread over hash buckets of their key; each bucket numbers its own rows in key order and a
tiny per-bucket count table supplies the offsets.  The same input set always gets the same numbers,
so a retried or rerun job allocates the same ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow.session import kept


def number_rows(df: DataFrame, keys: list[str], out: str = "seq", buckets: int = 64) -> DataFrame:
    """Add ``out`` = 1..n, a deterministic numbering of the rows of ``df`` ordered within buckets.

    ``keys`` must identify a row; the numbering depends only on the set of key values.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets))
    with_bucket = df.withColumn("_bucket", bucket)
    within = Window.partitionBy("_bucket").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    ranked = with_bucket.withColumn("_rn", F.row_number().over(within))
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # At most ``buckets`` rows: a running sum over them is trivially small.
    offsets = counts.select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_off"))
    return ranked.join(F.broadcast(offsets), "_bucket").withColumn(
        out, (F.col("_off") + F.col("_rn")).cast("bigint")).drop("_bucket", "_rn", "_off")


def number_in_order(df: DataFrame, key: str, out: str = "seq") -> DataFrame:
    """Add ``out`` = 1..n in ascending order of the distinct values of ``key``.

    Rows are dealt into ranges of the key and numbered within each; one row per range says where it starts.
    """
    dealt = kept(df.repartitionByRange(key).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = dealt.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_range", (F.sum("_n").over(Window.orderBy("_range")) - F.col("_n")).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(key))
    return dealt.withColumn("_place", within).join(F.broadcast(starts), "_range").withColumn(
        out, (F.col("_start") + F.col("_place")).cast("bigint")).select(*df.columns, out)


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest value of an id column (0 for an empty table); a single aggregated value."""
    return int(df.agg(F.max(col)).first()[0] or 0)
