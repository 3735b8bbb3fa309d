"""Payment feeds read as append-only streams.

Both jobs read the payment files with their declared schema, keep one row per payment id in
streaming state, and write through the file sink, whose commit log plus the query checkpoint make
a restart after a stop write no row twice.  There is no watermark: late rows are kept like any other,
so the state holds every id seen (the RocksDB state store keeps that off the JVM heap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from memberflow import config, schemas
from memberflow.session import work_dir

LANDED_COLUMNS = ["id", "contact_id", "contribution_type_id", "contribution_status_id", "total_amount",
                  "receive_date", "thankyou_date", "source", "region", "chapter"]
PENDING_COLUMNS = ["contribution_id", "contact_id", "contribution_type_id", "total_amount", "receive_date"]


def payment_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The payment files at ``source`` (a folder, a glob or one file) as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.CONTRIBUTION)
    if source.endswith(".parquet") and not any(ch in source for ch in "*?["):
        # The file source lists folders or globs; a one-character class makes a glob matching this file only.
        source = f"{source[:-1]}[{source[-1]}]"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _use_rocksdb_state(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBacked" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_pending_thanks(spark: SparkSession, source: str, sink: str, checkpoint: str,
                         files_per_batch: int | None = None) -> StreamingQuery:
    """Continuously maintained queue of completed, not yet thanked payments, one row per id."""
    _use_rocksdb_state(spark)
    rows = payment_stream(spark, source, files_per_batch).filter(
        (F.col("contribution_status_id") == config.COMPLETED) & F.col("thankyou_date").isNull())
    out = rows.dropDuplicates(["id"]).select(F.col("id").alias("contribution_id"), *PENDING_COLUMNS[1:])
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def start_ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
                 files_per_batch: int | None = None) -> StreamingQuery:
    """Land the payment feed into a clean table with one row per payment id."""
    _use_rocksdb_state(spark)
    out = payment_stream(spark, source, files_per_batch).dropDuplicates(["id"])
    return (out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def run_to_end(query: StreamingQuery) -> None:
    """Block until an available-now query has processed everything present when it started."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _run(spark: SparkSession, tables_dir: str, start, name: str) -> DataFrame:
    base = work_dir(spark, name)
    sink, checkpoint = f"{base}/table", f"{base}/checkpoint"
    run_to_end(start(spark, f"{tables_dir.rstrip('/')}/contribution.parquet", sink, checkpoint))
    return spark.read.parquet(sink)


def pending_thanks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the pending-thanks stream over the payment table to the end and return its result table."""
    return _run(spark, tables_dir, start_pending_thanks, "pending-thanks")


def contribution_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the payment landing stream over the payment table to the end; all columns land, the main ones are returned."""
    return _run(spark, tables_dir, start_ingest, "payment-ingest").select(*LANDED_COLUMNS)
