"""Duplicate-contact jobs: validate merge requests, resolve final owners and move records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow.operators import duplicates
from memberflow.operators import merge as mg
from memberflow.session import kept, work_dir
from memberflow.sinks import files
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables


def merge_pair_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each merge request with its parsed ids and status."""
    return mg.validate_pairs(Tables(spark, tables_dir))


def merge_contact_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final owner of each contact merged away by the ordered valid pairs."""
    return mg.merge_owner_map(Tables(spark, tables_dir))


def merge_duplicate_contacts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Payments moved from merged-away contacts to their final owner.

    Below ``out_dir`` the run writes the next version of every table the merge changes (payments, both
    ends of relationships, memberships and their bridge rows, e-mails, chapter fields of contacts), all
    moved by the same final-owner map, and an extract of the skipped pairs with their reasons.
    Addresses stay where they are and are not rewritten.
    """
    t = Tables(spark, tables_dir)
    base = out_dir or work_dir(spark, "merge-contacts")
    owners = mg.merge_owner_map(t).checkpoint()
    versions = mg.apply_merge(t, owners)
    for name in ("contribution", "email", "relationship", "membership", "membership_payment", "contact"):
        files.write_table_version(versions[name], f"{base}/{name}")
    files.write_audit_extract(versions["rejected_pairs"], f"{base}/skipped_pairs")
    return mg.moved_payments(t, owners)


def move_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail rows moved to their final owner."""
    t = Tables(spark, tables_dir)
    return mg.moved_emails(t, mg.merge_owner_map(t))


def merge_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How memberships of merged contacts combine per type."""
    t = Tables(spark, tables_dir)
    return mg.merged_memberships(t, mg.merge_owner_map(t))


def merge_memberships_fixed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Memberships of merged contacts combined per type, with the payments that each has afterwards.

    The next versions of the memberships and of their payment links are committed together below ``out_dir``.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'combine-memberships')}/changes"))
    plan = kept(mg.combined_memberships(t, mg.merge_owner_map(t)), "combined-memberships")
    memberships, links = mg.apply_combined(t, plan)
    links = kept(links, "links")
    t.changes.commit(versions={"membership": memberships, "membership_payment": links})
    counts = links.join(plan.select("membership_id"), "membership_id", "left_semi").distinct().groupBy("membership_id").agg(
        F.count(F.lit(1)).alias("payments"))
    return plan.join(counts, "membership_id", "left").withColumn("payments", F.coalesce("payments", F.lit(0)).cast("bigint"))


def duplicate_contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts that are probably the same person or organisation, with the merge pairs that would join them."""
    return duplicates.duplicate_groups(Tables(spark, tables_dir))
