"""Mailing jobs that produce files: the postal renewal list and its CSV files, the mail-house feeds,
table snapshots and the payment streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import config
from memberflow.operators import chapters as ch
from memberflow.operators import fulfilment as fu
from memberflow.operators import mailings as ml
from memberflow.operators import renewals as rn
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables
from memberflow.streaming import payments

AS_OF = config.DEFAULT_CLOCK.as_of
RUN_TS = config.DEFAULT_CLOCK.run_ts
RUN_ID = "r20130401"
MAILING_COLUMNS = ["membership_id", "contact_id", "first_name", "last_name", "organization_name", "street_address",
                   "supplemental_address_1", "city", "state_province", "postal_code", "postal_code_suffix",
                   "end_date", "membership_type_id"]


def postal_renewal_list(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """US postal renewal list for all six segments (stops when the chapter directory is broken)."""
    t = Tables(spark, tables_dir)
    ch.require_valid_directory(t)
    return ml.postal_renewal_list(t, as_of)


def renewal_selection(t: Tables, as_of: dt.date) -> DataFrame:
    """Postal renewal rows with names and the lowest-id qualifying US address."""
    seg = rn.postal_renewal_segments(t, as_of)
    names = t.contact.select(F.col("id").alias("contact_id"), "first_name", "last_name", "organization_name")
    return seg.join(names, "contact_id", "left").join(rn.us_street_address(t), "contact_id")


def renewal_mailing_files(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    """Write one quoted CSV per postal segment, read it back and compare with what was written."""
    t = Tables(spark, tables_dir)
    # The selection is written to the files and then compared with them, so it is derived once.
    checkpoint_root(spark)
    rows = renewal_selection(t, as_of).checkpoint()
    windows = rn.postal_windows(as_of)
    titles = spark.createDataFrame(
        [(s, f"Membership renewals, segment {s}: end dates {lo} to {hi - dt.timedelta(days=1)}") for s, lo, hi in windows],
        "segment string, title string")
    path = out_dir or f"{work_dir(spark, 'renewal-mailing')}/files"
    files.write_mailing_csv(rows, path, MAILING_COLUMNS, ["end_date", "contact_id", "membership_id"], titles)
    back = files.read_mailing_csv(spark, path, MAILING_COLUMNS)
    written = rows.select("segment", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in MAILING_COLUMNS])
    read = back.select("segment", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in MAILING_COLUMNS])
    w_counts = written.groupBy("segment").agg(F.count(F.lit(1)).alias("rows_written"))
    r_counts = read.groupBy("segment").agg(F.count(F.lit(1)).alias("rows_read_back"))
    diff = written.exceptAll(read).unionByName(read.exceptAll(written)).groupBy("segment").agg(
        F.count(F.lit(1)).alias("_diff"))
    segs = titles.select("segment")
    return (segs.join(w_counts, "segment", "left").join(r_counts, "segment", "left").join(diff, "segment", "left")
            .select("segment", F.coalesce("rows_written", F.lit(0)).cast("bigint").alias("rows_written"),
                    F.coalesce("rows_read_back", F.lit(0)).cast("bigint").alias("rows_read_back"),
                    F.col("_diff").isNull().alias("identical")))


def contribution_snapshot(spark: SparkSession, tables_dir: str, run_id: str = RUN_ID,
                          out_dir: str | None = None) -> DataFrame:
    """Full compressed copy of the contribution table under the run id, verified by reading it back."""
    t = Tables(spark, tables_dir)
    base = out_dir or work_dir(spark, "snapshots")
    written, read_back = files.snapshot(t.contribution, f"{base}/{run_id}/contribution")
    return spark.createDataFrame([("contribution", written, read_back)],
                                 "table_name string, rows_written bigint, rows_read_back bigint")


def _send_feed(t: Tables, feed: DataFrame, name: str, run_ts: dt.datetime, base: str) -> DataFrame:
    """Write a mail-house feed as one quoted CSV per ``feed`` value and commit its payments as thanked."""
    rows = feed.checkpoint()
    columns = [c for c in rows.columns if c != "feed"]
    titles = rows.select("feed").distinct().withColumn(
        "title", F.concat(F.lit(f"{name}, "), "feed", F.lit(f", {run_ts:%m/%d/%Y}")))
    files.write_mailing_csv(rows, f"{base}/feeds/run={t.changes.run}", columns, ["contribution_id", "product_name"], titles, part="feed")
    t.changes.commit(rows={"contribution": fu.stamped_payments(t, rows, run_ts)})
    return rows


def vendor_feed_columns(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TS, today: dt.date = AS_OF,
                        out_dir: str | None = None) -> DataFrame:
    """Both mail-house files: every gift of the donations and dues that the mail house thanks.

    Below ``out_dir`` the run writes one CSV per feed and commits the thank-you stamp of exactly these payments,
    so the next run with the same ``out_dir`` finds none of them again.
    """
    base = out_dir or work_dir(spark, "vendor-feeds")
    t = Tables(spark, tables_dir, Changes(spark, f"{base}/changes"))
    return _send_feed(t, ml.vendor_feed(t, "donation", today).unionByName(ml.vendor_feed(t, "dues", today)), "Mail-house feed", run_ts, base)


def donation_vendor_feed(spark: SparkSession, tables_dir: str, today: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                         out_dir: str | None = None) -> DataFrame:
    """Mail-house file of small annual gifts awaiting thanks, written and stamped below ``out_dir``."""
    base = out_dir or work_dir(spark, "donation-feed")
    t = Tables(spark, tables_dir, Changes(spark, f"{base}/changes"))
    feed = ml.donation_vendor_feed(t, today, run_ts).withColumn("feed", F.lit("donation"))
    return _send_feed(t, feed, "Mail-house feed", run_ts, base).drop("feed")


def membership_vendor_feed(spark: SparkSession, tables_dir: str, today: dt.date = AS_OF, run_ts: dt.datetime = RUN_TS,
                           out_dir: str | None = None) -> DataFrame:
    """Mail-house file of US dues awaiting a welcome pack, written and stamped below ``out_dir``."""
    base = out_dir or work_dir(spark, "dues-feed")
    t = Tables(spark, tables_dir, Changes(spark, f"{base}/changes"))
    feed = ml.membership_vendor_feed(t, today, run_ts).withColumn("feed", F.lit("dues"))
    return _send_feed(t, feed, "Mail-house feed", run_ts, base).drop("feed")


def pending_thanks_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending-thanks queue maintained by a stream over the payment table."""
    return payments.pending_thanks_stream(spark, tables_dir)


def contribution_ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment feed landed by a stream into one row per payment id."""
    return payments.contribution_ingest_stream(spark, tables_dir)
