"""Fulfilment jobs: thank-you and welcome queues, print batches, stamps and payment reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import midnight, shift_overflow
from memberflow.operators import fulfilment as fu
from memberflow.operators import memberships as ms
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables, distinct_payments

AS_OF = config.DEFAULT_CLOCK.as_of
RUN_TS = config.DEFAULT_CLOCK.run_ts


def inhouse_donation_queue(spark: SparkSession, tables_dir: str, segments=("a", "c")) -> DataFrame:
    """Donations awaiting an in-house thank-you, for each campaign segment."""
    t = Tables(spark, tables_dir)
    out = None
    for seg in segments:
        q = fu.inhouse_donation_queue(t, seg)
        out = q if out is None else out.unionByName(q)
    return out


def vendor_donation_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small annual gifts awaiting thanks from the outside mail house."""
    return fu.vendor_donation_queue(Tables(spark, tables_dir))


def inhouse_dues_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dues awaiting an in-house welcome letter."""
    return fu.inhouse_dues_queue(Tables(spark, tables_dir))


def patrol_dues_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patrol dues awaiting a welcome letter."""
    return fu.patrol_dues_queue(Tables(spark, tables_dir))


def vendor_dues_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """US dues fulfilled by the mail house."""
    return fu.vendor_dues_queue(Tables(spark, tables_dir))


def fulfilment_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Letter body per fulfilment title."""
    return fu.fulfilment_templates(Tables(spark, tables_dir))


def thankyou_letter_contents(spark: SparkSession, tables_dir: str, segments=("a", "c"), today: dt.date = AS_OF) -> DataFrame:
    """Everything a donation thank-you letter prints besides its body, for every queued donation."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    queue = inhouse_donation_queue(spark, tables_dir, segments).checkpoint()
    return fu.donation_contents(t, queue, today).select(
        "segment", "contribution_id", "contact_id", "address_block", "greeting_name", "contact_person", "email", "fund",
        "total_amount", "paid_on", "gift_name", "product_option", "sku")


def _print_and_stamp(t: Tables, letters: DataFrame, run_ts: dt.datetime, base: str) -> None:
    """Write the letters as print files in seq order, then commit exactly these payments as thanked.

    Only the batch's payments are written, so a print run costs the size of its batch rather than a rewrite of
    the whole contribution table.  A run that stops before the commit leaves all payments unthanked.
    """
    files.write_letters(letters, f"{base}/letters/run={t.changes.run}")
    t.changes.commit(rows={"contribution": fu.stamped_payments(t, letters, run_ts)})


def donation_thankyou_letters(spark: SparkSession, tables_dir: str, segments=("a", "c"),
                              run_ts: dt.datetime = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Print batches of up to 300 thank-you letters per donation segment.

    Below ``out_dir`` the run writes one print file per segment in seq order and commits these payments with
    their thank-you stamp.  The next run with the same ``out_dir``, for letters or a mail-house feed, leaves out
    all that earlier runs thanked.
    """
    base = out_dir or work_dir(spark, "thankyou-letters")
    t = Tables(spark, tables_dir, Changes(spark, f"{base}/changes"))
    out = None
    for seg in segments:
        q = fu.donation_letters(t, seg, run_ts.date())
        out = q if out is None else out.unionByName(q)
    out = out.checkpoint()
    _print_and_stamp(t, out, run_ts, base)
    return out


def thankyou_stamp(spark: SparkSession, tables_dir: str, segment: str = "a", run_ts: dt.datetime = RUN_TS,
                   out_dir: str | None = None) -> DataFrame:
    """Next thank-you dates of every payment after stamping one donation print batch.

    The stamped contribution table is written as a new version below ``out_dir`` (the input is never
    overwritten) and the result is read back from it.
    """
    t = Tables(spark, tables_dir)
    batch = fu.donation_letters(t, segment).select("contribution_id")
    path = f"{out_dir or work_dir(spark, 'thankyou-stamp')}/contribution"
    files.write_table_version(fu.mark_thanked(distinct_payments(t.contribution), batch, run_ts), path)
    return spark.read.parquet(path).select("id", "thankyou_date")


def membership_welcome_letters(spark: SparkSession, tables_dir: str, segments=("i", "p"),
                               run_ts: dt.datetime = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Up to 200 welcome letters per dues segment, chosen by membership type and payment region.

    Below ``out_dir`` the run writes the letters with member cards as print files and commits the
    payments that got a letter with their thank-you stamp, as donation letters do.
    """
    base = out_dir or work_dir(spark, "welcome-letters")
    t = Tables(spark, tables_dir, Changes(spark, f"{base}/changes"))
    out = None
    for seg in segments:
        q = fu.membership_letters(t, seg, run_ts.date())
        out = q if out is None else out.unionByName(q)
    out = out.checkpoint()
    _print_and_stamp(t, out.filter(F.col("html").isNotNull()), run_ts, base)
    return out


def membership_for_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership name and end date each bridged payment paid for."""
    return ms.membership_for_payment(Tables(spark, tables_dir))


def contribution_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments with type labels, gifts and revenue share."""
    return fu.contribution_detail(Tables(spark, tables_dir))


def short_type_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short and vendor labels of every contribution type."""
    return fu.short_type_labels(Tables(spark, tables_dir))


def payment_region_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised region for each region spelling on payments."""
    return fu.payment_region_normalization(Tables(spark, tables_dir))


def gift_stock_report(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                      out_dir: str | None = None) -> DataFrame:
    """Gifts owed and sent for payments received in the month before ``as_of``.

    The report (one row per gift, option and fulfilled flag) is also written as a delimited file
    with a header row below ``out_dir``.
    """
    report = fu.gift_stock_report(Tables(spark, tables_dir), midnight(shift_overflow(as_of, -1)))
    files.write_report(report, f"{out_dir or work_dir(spark, 'gift-stock')}/report")
    return report


def amount_level_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wrapped multi-value amount levels decoded and re-encoded."""
    return fu.amount_level_lists(Tables(spark, tables_dir))


def mark_thanked(contribution: DataFrame, batch: DataFrame, run_ts: dt.datetime = RUN_TS) -> DataFrame:
    """Next version of a contribution table after stamping a batch of contribution ids."""
    return fu.mark_thanked(contribution, batch.select(F.col("contribution_id")), run_ts)
