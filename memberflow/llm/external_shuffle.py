"""Two-pass external shuffle of a table into shards of equal row counts.

The first pass scatters rows uniformly into buckets that fit in a task's memory, by a seeded hash.  The
second shuffles every bucket by Fisher-Yates and writes it.  Bucket after bucket, the rows form one
uniformly random order, which is cut into ``shards`` ranges whose lengths differ by one row at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.session import work_dir


def shuffle_to_shards(docs: DataFrame, shards: int = 8, seed: int = 17, bucket_bytes: int = 8 << 20,
                      key: str = "doc_id", text: str = "text") -> DataFrame:
    """Writes every row once, below one folder per shard, and returns the written rows.

    Adds ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 within the shard); columns of those
    names are replaced.  Rows are in slot order in every file.  The order depends on the rows and the seed
    only, so a lost task or a second run gives the same one.  Null keys and texts are values like others;
    exactly repeated rows are all kept.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.drop("shard", "slot")
    bytes_of = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    total, count = rows.agg(F.coalesce(F.sum(bytes_of), F.lit(0)), F.count(F.lit(1))).first()
    buckets = max(1, math.ceil(total / bucket_bytes))
    mark = F.xxhash64(F.lit(seed), F.col(key), F.crc32(F.coalesce(text, F.lit(""))))
    scattered = rows.withColumn("_mark", mark).withColumn("_bucket", F.pmod("_mark", F.lit(buckets)))
    # One row per bucket: the place in the whole order where the bucket begins.
    begins = (scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("_bucket", (F.sum("_n").over(Window.orderBy("_bucket")) - F.col("_n")).alias("_begin")))
    schema = T.StructType([*rows.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    names = rows.columns

    def fisher_yates(bucket: pa.Table) -> pa.Table:
        bucket = bucket.take(pc.sort_indices(bucket, [("_mark", "ascending")]))
        draw = np.random.default_rng([seed, bucket["_bucket"][0].as_py()])
        place = bucket["_begin"][0].as_py() + np.arange(len(bucket))
        shard = place * shards // count
        slot = place + (-shard * count // shards)  # the shard begins at ceil(shard * count / shards)
        return bucket.take(draw.permutation(len(bucket))).select(names).append_column(
            "shard", pa.array(shard.astype(np.int32))).append_column("slot", pa.array(slot))

    path = f"{work_dir(spark, 'shards')}/rows"
    (scattered.join(begins, "_bucket").groupBy("_bucket").applyInArrow(fisher_yates, schema)
     .sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path))
    return spark.read.schema(schema).parquet(path).select(*schema.names)
