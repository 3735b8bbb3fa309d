"""Revenue jobs: payments to reassign to a chapter, the split, ledger corrections and region backfill.

Jobs that credit chapters first check the chapter directory and stop when it has violations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators import chapters as ch
from memberflow.operators import donors
from memberflow.operators import revenue as rv
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.tables import Tables, distinct_payments

CHAPTER_ID = 203
RUN_DATE = dt.date(2013, 4, 1)


def reassignable_contributions(spark: SparkSession, tables_dir: str, chapter_id: int = CHAPTER_ID,
                               out_dir: str | None = None) -> DataFrame:
    """Individual dues with a placeholder chapter whose payer belongs to the chapter.

    The selection, with each payment's current chapter, is written as a tab-separated audit extract
    below ``out_dir`` so it can be checked before any ledger entry is booked.
    """
    t = Tables(spark, tables_dir)
    ch.require_valid_directory(t)
    label, _ = ch.lookup_chapter(t, chapter_id)
    checkpoint_root(spark)
    rows = rv.reassignable(t, label).checkpoint()
    files.write_audit_extract(rows, f"{out_dir or work_dir(spark, 'reassignable')}/audit")
    return rows


def revenue_split(spark: SparkSession, tables_dir: str, chapter_id: int = CHAPTER_ID) -> DataFrame:
    """Count, total and 60/40 shares of the revenue about to be reassigned."""
    t = Tables(spark, tables_dir)
    ch.require_valid_directory(t)
    label, _ = ch.lookup_chapter(t, chapter_id)
    return rv.revenue_split(rv.reassignable(t, label))


def reassign_chapter_revenue(spark: SparkSession, tables_dir: str, chapter_id: int = CHAPTER_ID,
                             run_date: dt.date = RUN_DATE, out_dir: str | None = None) -> DataFrame:
    """Reversal and rebooking ledger rows moving reassignable payments to the chapter.

    Below ``out_dir`` the run first snapshots the contribution table, then appends the new rows to the
    ledger additions (original rows are never updated) and records a run summary with the number of
    payments moved and their total.
    """
    t = Tables(spark, tables_dir)
    ch.require_valid_directory(t)
    label, region = ch.lookup_chapter(t, chapter_id)
    base = out_dir or work_dir(spark, "reassign-revenue")
    entries = rv.reassign_entries(t, rv.reassignable(t, label), label, region, run_date).checkpoint()
    files.snapshot(t.contribution, f"{base}/before/contribution")
    files.append_rows(entries, f"{base}/contribution_additions")
    rebooked = entries.filter(F.col("leg") == "rebook")
    files.append_run_summary(rebooked.agg(
        F.lit(run_date).alias("run_date"), F.lit(label).alias("chapter"),
        F.count(F.lit(1)).cast("bigint").alias("payments"), F.sum("total_amount").alias("total")), f"{base}/runs")
    return entries


def backfill_contribution_regions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Regions to fill on individual dues with a placeholder chapter, from the payer's postal code.

    Below ``out_dir`` the run writes the unassigned-revenue report before the change, the new
    contribution version, and the same report computed on that new version.
    """
    t = Tables(spark, tables_dir)
    ch.require_valid_directory(t)
    base = out_dir or work_dir(spark, "region-backfill")
    changes = rv.region_backfill(t).checkpoint()
    files.write_report(rv.unassigned_revenue(t), f"{base}/report_before")
    files.write_table_version(rv.apply_region_backfill(distinct_payments(t.contribution), changes),
                              f"{base}/contribution")
    after = t.with_table("contribution", spark.read.parquet(f"{base}/contribution"))
    files.write_report(rv.unassigned_revenue(after), f"{base}/report_after")
    return changes


def unassigned_revenue_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed individual dues lacking a region, per matching postal region."""
    return rv.unassigned_revenue(Tables(spark, tables_dir))


def chapter_revenue_statement(spark: SparkSession, tables_dir: str, start: dt.date = dt.date(2011, 4, 1),
                              end: dt.date = dt.date(2013, 4, 1)) -> DataFrame:
    """Quarterly dues, shares and running balance of every revenue-sharing chapter."""
    return rv.chapter_statement(Tables(spark, tables_dir), start, end)


def donor_retention_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, retained, returning and lapsed donors of every year, and what they gave."""
    return donors.donor_retention(Tables(spark, tables_dir))
