"""Chapter jobs: directory and its guard, membership of chapters, territories, onboarding steps,
code lists, renames and crediting members to chapters."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import shift_clamped
from memberflow.operators import attribution as at
from memberflow.operators import chapters as ch
from memberflow.operators import onboarding as ob
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables

AS_OF = config.DEFAULT_CLOCK.as_of
CEDR = config.CEDAR_RIDERS
IROP = config.IRON_PEAK
MEMBERS_CHAPTER = "Cedar Riders (CEDR)"
RENAME_FROM = "Dune Ridge (DUNR)"
RENAME_TO = "Dune Ridge Riders (DRR)"


def chapter_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label, chapter id and upper-cased region of every revenue-sharing chapter."""
    return ch.chapter_directory(Tables(spark, tables_dir))


def chapter_directory_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory labels missing from the chapter list or lacking a region; any row stops crediting."""
    return ch.directory_violations(Tables(spark, tables_dir))


def chapter_members(spark: SparkSession, tables_dir: str, label: str = MEMBERS_CHAPTER) -> DataFrame:
    """Contacts tagged with a chapter or paying contributions credited to it."""
    return ch.chapter_members(Tables(spark, tables_dir), label)


def territory_addresses(spark: SparkSession, tables_dir: str, zips=config.SAMPLE_ZIPS) -> DataFrame:
    """Primary addresses inside a ZIP territory, compared numerically."""
    return ch.territory_addresses(Tables(spark, tables_dir), zips)


def chapter_cohort(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR) -> DataFrame:
    """Contacts of a chapter cohort by id prefix, import source or territory ZIP."""
    return ch.chapter_cohort(Tables(spark, tables_dir), spec)


def region_by_postal_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region of each primary address by postal-code prefix; the lowest region id wins."""
    return ch.region_by_postal_prefix(Tables(spark, tables_dir))


def chapter_list_distribution(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR) -> DataFrame:
    """How a chapter cohort is tagged today: contacts and a sample name per whole chapter list."""
    t = Tables(spark, tables_dir)
    return ob.chapter_list_distribution(t, ch.chapter_cohort(t, spec))


def territory_membership_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                               spec: config.ChapterSpec = dataclasses.replace(CEDR, use_prefix=False)) -> DataFrame:
    """Cohort size and active/expired individual or family memberships by status and by end date."""
    return ob.territory_membership_stats(Tables(spark, tables_dir), spec, as_of, shift_clamped(as_of, -2))


def chapter_onboarding_preview(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = IROP,
                               out_dir: str | None = None) -> DataFrame:
    """Names already in use and baseline counts before a chapter is onboarded.

    The statistics are appended to a run table below ``out_dir`` for comparison after onboarding.
    """
    checkpoint_root(spark)
    preview = ob.onboarding_preview(Tables(spark, tables_dir), spec).checkpoint()
    files.append_run_summary(preview.withColumn("chapter", F.lit(spec.label)),
                             f"{out_dir or work_dir(spark, 'onboarding-preview')}/runs")
    return preview


def duplicate_memberships(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR) -> DataFrame:
    """Imported contacts with more than one own individual or family membership."""
    return ob.duplicate_memberships(Tables(spark, tables_dir), spec)


def cancel_duplicate_memberships(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR,
                                 out_dir: str | None = None) -> DataFrame:
    """The newest duplicate membership of each imported contact, cancelled.

    Below ``out_dir`` the run snapshots the membership table, then writes the new version with the
    cancellations applied.
    """
    t = Tables(spark, tables_dir)
    base = out_dir or work_dir(spark, "cancel-duplicates")
    cancelled = ob.cancel_duplicates(t, spec).checkpoint()
    files.snapshot(t.membership, f"{base}/before/membership")
    files.write_table_version(ob.apply_cancellations(t.membership, cancelled), f"{base}/membership")
    return cancelled


def consolidate_membership_dates(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR) -> DataFrame:
    """Oldest own membership of each imported contact given the span of the group, after cancelling."""
    return ob.consolidate_dates(Tables(spark, tables_dir), spec)


def register_chapter_option(spark: SparkSession, tables_dir: str, label: str = IROP.label) -> DataFrame:
    """Next version of the chapter list with the new chapter registered and weights zeroed."""
    return ob.register_option(Tables(spark, tables_dir).option_value, label).select(
        "id", "label", "value", "weight", "is_active")


def backfill_import_source(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR) -> DataFrame:
    """Blank sources of imported contacts set to the chapter's import source."""
    return ob.backfill_source(Tables(spark, tables_dir), spec)


def tag_source_contacts(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = CEDR,
                        out_dir: str | None = None) -> DataFrame:
    """Next region and chapter list for every contact of one import source.

    Below ``out_dir`` the run snapshots the cohort's chapter fields, reports how the cohort is tagged
    before and after, and writes the new contact table version.
    """
    t = Tables(spark, tables_dir)
    base = out_dir or work_dir(spark, "tag-contacts")
    tagged = ob.tag_contacts(t, spec).checkpoint()
    cohort = tagged.select("contact_id")
    before = t.contact.join(cohort.withColumnRenamed("contact_id", "id"), "id", "left_semi")
    files.snapshot(before.select("id", "region", "chapters"), f"{base}/before/contact_chapters")
    files.write_report(ob.chapter_list_distribution(t, cohort).withColumn("chapters", F.array_join("chapters", ";")),
                       f"{base}/distribution_before")
    change = tagged.select(F.col("contact_id").alias("id"), F.col("region").alias("_r"), F.col("chapters").alias("_c"))
    new_contact = t.contact.join(change, "id", "left").select(*[
        F.when(F.col("_c").isNotNull(), F.col("_r")).otherwise(F.col("region")).alias("region") if c == "region"
        else F.coalesce(F.col("_c"), F.col("chapters")).alias("chapters") if c == "chapters" else F.col(c)
        for c in t.contact.columns])
    files.write_table_version(new_contact, f"{base}/contact")
    after = t.with_table("contact", spark.read.parquet(f"{base}/contact"))
    files.write_report(ob.chapter_list_distribution(after, cohort).withColumn("chapters", F.array_join("chapters", ";")),
                       f"{base}/distribution_after")
    return tagged


def rename_chapter_labels(spark: SparkSession, tables_dir: str, old: str = RENAME_FROM,
                          new: str = RENAME_TO) -> DataFrame:
    """Changed rows of the chapter list, contacts and payments for an exact chapter rename."""
    return ob.rename_labels(Tables(spark, tables_dir), old, new)


def chapter_list_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's chapter list as option names, unknown labels marked."""
    return ob.chapter_list_codes(Tables(spark, tables_dir))


def option_value_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Chapter labels used by contacts, mapped to existing or newly allocated option ids.

    Only the new entries are committed below ``out_dir``, and existing rows are never changed.  The next run with
    the same ``out_dir`` finds the entries and adds none.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'option-upsert')}/changes"))
    checkpoint_root(spark)
    mapping = ob.upsert_options(t.option_value, ob.chapter_labels_in_use(t.contact)).checkpoint()
    added = ob.apply_upsert(t.option_value, mapping).join(t.option_value.select("id"), "id", "left_anti")
    t.changes.commit(rows={"option_value": added})
    return mapping


def member_chapter_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region, chapter and provenance credited for each own individual or family membership."""
    return at.member_chapter_attribution(Tables(spark, tables_dir))


def patrol_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patrol group credited for each patroller or ambassador membership."""
    return at.patrol_attribution(Tables(spark, tables_dir))
