"""Revenue sharing: which payments can be credited to a chapter, the split, the correcting ledger
entries, and regions filled in from postal codes.

The ledger is append-only: a reassignment adds a reversal and a rebooking per payment and never
updates the original row.  Reversal rows carry their origin in ``source`` (``Refunded: <id>`` /
``Reassigned: <id>``), which is what makes a rerun add nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import midnight, wall_clock
from memberflow.operators.chapters import chapter_directory, chapter_members, region_by_postal_prefix
from memberflow.operators.contacts import primary_address
from memberflow.operators.ids import max_id
from memberflow.sources.tables import Tables, distinct_payments

LEDGER_PREFIX = r"^(Refunded|Reassigned): "
PLACEHOLDER_CHAPTERS = (config.AT_LARGE, config.UNASSIGNED)
MISSING_REGIONS = ("", "None")


def ledger_origin(source: Column) -> Column:
    """Id of the payment a correcting row was booked against, NULL for ordinary payments."""
    digits = F.regexp_extract(source, LEDGER_PREFIX + r"([0-9]+)", 2)
    return F.when(digits != "", digits.try_cast("bigint"))


def reassignable(t: Tables, label: str, since: dt.date = config.REASSIGN_FLOOR) -> DataFrame:
    """Completed individual dues with a placeholder (or no) chapter whose payer belongs to ``label``.

    Correcting rows and payments already reversed are excluded, so a rerun finds nothing new.
    """
    c = t.contribution
    rows = c.filter((F.col("contribution_type_id") == config.INDIVIDUAL_DUES_TYPE)
                    & (F.col("contribution_status_id") == config.COMPLETED)
                    & F.col("total_amount").isNotNull() & (F.col("total_amount") != 0)
                    & F.col("contribution_page_id").isNull()
                    & (F.col("receive_date") >= wall_clock(midnight(since)))
                    & (F.col("chapter").isNull() | F.col("chapter").isin(*PLACEHOLDER_CHAPTERS))
                    & ~F.coalesce(F.col("source").rlike(LEDGER_PREFIX), F.lit(False)))
    booked = c.select(ledger_origin(F.col("source")).alias("id")).filter(F.col("id").isNotNull()).distinct()
    members = chapter_members(t, label).select("contact_id")
    rows = distinct_payments(rows).join(booked, "id", "left_anti").join(members, "contact_id", "left_semi")
    return rows.select(F.col("id").alias("contribution_id"), "contact_id", "total_amount", "receive_date",
                       "region", "chapter")


def revenue_split(rows: DataFrame) -> DataFrame:
    """Count, total and the exact national and chapter shares of the given payments."""
    total = F.sum("total_amount").cast("decimal(30,2)")
    return rows.agg(F.count(F.lit(1)).alias("payments"), total.alias("total")).select(
        "payments", "total",
        (F.col("total") * F.lit(config.NATIONAL_SHARE).cast("decimal(1,1)")).cast("decimal(32,3)").alias("national_share"),
        (F.col("total") * F.lit(config.CHAPTER_SHARE).cast("decimal(1,1)")).cast("decimal(32,3)").alias("chapter_share"))


def reassign_entries(t: Tables, rows: DataFrame, label: str, region: str, run_date: dt.date) -> DataFrame:
    """Two ledger rows per payment: a reversal on the old share and a rebooking on the chapter.

    New ids are derived from the original id above the ledger's current top id, so they are unique,
    higher than every existing id, and identical when the same run is retried.
    """
    top = max_id(t.contribution)
    orig = distinct_payments(t.contribution).join(rows.select(F.col("contribution_id").alias("id")), "id", "left_semi")
    legs = F.array(
        F.struct(F.lit("refund").alias("leg"), F.lit(1).alias("k"), (-F.col("total_amount")).alias("amt"),
                 F.concat(F.lit("Refunded: "), F.col("id").cast("string")).alias("src"),
                 F.col("region").alias("rg"), F.col("chapter").alias("ch")),
        F.struct(F.lit("rebook").alias("leg"), F.lit(2).alias("k"), F.col("total_amount").alias("amt"),
                 F.concat(F.lit("Reassigned: "), F.col("id").cast("string")).alias("src"),
                 F.lit(region).alias("rg"), F.lit(label).alias("ch")),
    )
    out = orig.select("*", F.inline(legs))
    return out.select(
        (F.lit(top) + F.col("id") * 2 + F.col("k")).cast("bigint").alias("id"),
        F.col("id").alias("reversal_of"), "leg", "contact_id", "contribution_type_id", "contribution_status_id",
        F.col("amt").cast("decimal(20,2)").alias("total_amount"),
        wall_clock(midnight(run_date)).alias("receive_date"),
        F.col("src").alias("source"), F.lit("Cash").alias("payment_instrument"),
        F.lit(None).cast("string").alias("trxn_id"), F.lit(None).cast("string").alias("invoice_id"),
        F.col("rg").alias("region"), F.col("ch").alias("chapter"))


def append_entries(contribution: DataFrame, entries: DataFrame, run_date: dt.date, note: str) -> DataFrame:
    """Next ledger version: every original row kept, the correcting rows appended."""
    extra = entries.select(
        "id", "contact_id", "contribution_type_id", "contribution_status_id",
        F.lit(None).cast("bigint").alias("contribution_page_id"), "total_amount", "receive_date",
        F.lit(None).cast("timestamp_ntz").alias("thankyou_date"), "source",
        F.lit(None).cast("string").alias("amount_level"), "payment_instrument", "trxn_id", "invoice_id",
        F.lit(note).alias("note"), F.lit(f"reassign-{run_date.isoformat()}").alias("batch_code"), "region", "chapter")
    return contribution.unionByName(extra)


def payer_regions(t: Tables) -> DataFrame:
    """Postal region of each contact's lowest-id primary address."""
    first = primary_address(t.address).select("contact_id", "address_id")
    regions = region_by_postal_prefix(t).select("address_id", F.col("region").alias("matched_region"))
    return first.join(regions, "address_id").select("contact_id", "matched_region")


def _unassigned(t: Tables, completed_only: bool) -> DataFrame:
    c = t.contribution.filter((F.col("contribution_type_id") == config.INDIVIDUAL_DUES_TYPE)
                              & F.col("chapter").isin(*PLACEHOLDER_CHAPTERS)
                              & (F.col("region").isNull() | F.col("region").isin(*MISSING_REGIONS)))
    if completed_only:
        c = c.filter(F.col("contribution_status_id") == config.COMPLETED)
    return distinct_payments(c)


def unassigned_revenue(t: Tables) -> DataFrame:
    """Completed individual dues lacking a region, counted and summed per matching postal region."""
    rows = _unassigned(t, completed_only=True).join(payer_regions(t), "contact_id", "left")
    return rows.groupBy("matched_region", "chapter", F.col("region").alias("current_region")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").cast("decimal(30,2)").alias("total")).select(
        "matched_region", "payments", "total", "chapter", "current_region")


def region_backfill(t: Tables) -> DataFrame:
    """Individual dues (any status) with a placeholder chapter and no region, and the region to set."""
    rows = _unassigned(t, completed_only=False).join(payer_regions(t), "contact_id")
    return rows.select(F.col("id").alias("contribution_id"), F.col("region").alias("old_region"),
                       F.col("matched_region").alias("new_region"), "chapter")


def apply_region_backfill(contribution: DataFrame, changes: DataFrame) -> DataFrame:
    """Next contribution version with the backfilled regions."""
    ch = changes.select(F.col("contribution_id").alias("id"), F.col("new_region").alias("_new"), F.lit(True).alias("_hit"))
    out = contribution.join(ch, "id", "left")
    return out.select(*[F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("region")).alias("region")
                        if c == "region" else F.col(c) for c in contribution.columns])


def chapter_statement(t: Tables, start: dt.date, end: dt.date) -> DataFrame:
    """Dues credited to every directory chapter per calendar quarter from ``start`` until before ``end``.

    Every chapter has a row for every quarter.  Shares are exact; ``balance`` adds up the chapter's share.
    """
    dues = distinct_payments(t.contribution.filter(
        (F.col("contribution_type_id") == config.INDIVIDUAL_DUES_TYPE) & (F.col("contribution_status_id") == config.COMPLETED)
        & (F.col("receive_date") >= wall_clock(midnight(start))) & (F.col("receive_date") < wall_clock(midnight(end)))
        & F.col("chapter").isNotNull()))
    quarter = F.date_trunc("quarter", F.col("receive_date")).cast("date")
    sums = dues.groupBy(F.col("chapter").alias("label"), quarter.alias("quarter")).agg(
        F.count(F.lit(1)).alias("payments"), F.sum("total_amount").alias("total"))
    quarters = F.sequence(F.trunc(F.lit(start), "quarter"), F.date_sub(F.lit(end), 1), F.expr("INTERVAL 3 MONTHS"))
    grid = chapter_directory(t).select("label", F.explode(quarters).alias("quarter"))
    share = lambda part: (F.col("total") * F.lit(part).cast("decimal(1,1)")).cast("decimal(32,3)")
    rows = grid.join(sums, ["label", "quarter"], "left").select(
        "label", "quarter", F.coalesce("payments", F.lit(0)).cast("bigint").alias("payments"),
        F.coalesce("total", F.lit(0)).cast("decimal(30,2)").alias("total"))
    so_far = Window.partitionBy("label").orderBy("quarter").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumns({"national_share": share(config.NATIONAL_SHARE), "chapter_share": share(config.CHAPTER_SHARE)}).withColumn(
        "balance", F.sum("chapter_share").over(so_far).cast("decimal(32,3)"))
