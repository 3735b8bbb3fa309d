"""Chapters and territories: the directory, its guard, cohorts, ZIP territories and postal regions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.config import ChapterSpec
from memberflow.functions.text import blank, chapter_label, zip_number
from memberflow.sources.tables import Tables, broadcast_if_small, options


class DirectoryError(RuntimeError):
    """Raised when the chapter directory fails its checks; dependent jobs must not run."""


def chapter_directory(t: Tables) -> DataFrame:
    """Revenue-sharing chapters: display label, chapter contact id and upper-cased region.

    A chapter is a non-deleted contact with revenue sharing on and a chapter membership (type 11) in
    status 1 or 2.  One row per label; on a shared label the lowest contact id wins.
    """
    holders = t.membership.filter((F.col("membership_type_id") == config.CHAPTER) & F.col("status_id").isin(1, 2)) \
        .select(F.col("contact_id").alias("id")).distinct()
    chapters = t.contact.filter(~F.col("is_deleted") & (F.col("revenue_sharing") == F.lit(True))) \
        .join(holders, "id", "left_semi")
    labelled = chapters.select(chapter_label(F.col("organization_name"), F.col("nick_name")).alias("label"),
                               F.col("id"), F.upper(F.col("region")).alias("region"))
    return labelled.groupBy("label").agg(F.min(F.struct("id", "region")).alias("b")).select(
        "label", F.col("b.id").alias("chapter_id"), F.col("b.region").alias("region"))


def directory_violations(t: Tables, directory: DataFrame | None = None) -> DataFrame:
    """Directory labels missing from the chapter option list, else lacking a region.

    An empty directory is itself a violation.  Any row stops the jobs that credit chapters.
    """
    directory = chapter_directory(t) if directory is None else directory
    listed = options(t.option_value, config.GROUP_CHAPTER_LIST).select(F.col("label").alias("_l")).distinct()
    checked = directory.join(listed, directory.label == listed._l, "left")
    reason = F.when(F.col("_l").isNull(), F.lit("not_in_list")).when(blank(F.col("region")), F.lit("no_region"))
    found = checked.select("label", reason.alias("reason")).filter(F.col("reason").isNotNull())
    empty = directory.agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") == 0) \
        .select(F.lit(None).cast("string").alias("label"), F.lit("empty_directory").alias("reason"))
    return found.unionByName(empty)


def directory_of(t: Tables) -> DataFrame:
    """The chapter directory of a table set, written once and broadcast after a size check."""
    return t.derived("chapter_directory", lambda: chapter_directory(t))


def require_valid_directory(t: Tables, directory: DataFrame | None = None) -> None:
    """Stop when the directory has any violation (a tiny action on a tiny result)."""
    directory = directory_of(t) if directory is None else directory
    bad = directory_violations(t, directory).limit(5).collect()
    if bad:
        raise DirectoryError("chapter directory is not usable: " + "; ".join(f"{r.label}: {r.reason}" for r in bad))


def chapter_label_of(t: Tables, chapter_id: int) -> DataFrame:
    """One row with the label and upper-cased region of one chapter contact."""
    return t.contact.filter(F.col("id") == chapter_id).select(
        chapter_label(F.col("organization_name"), F.col("nick_name")).alias("label"),
        F.upper(F.col("region")).alias("region"))


def chapter_members(t: Tables, label: str) -> DataFrame:
    """Non-deleted contacts tagged with a chapter (whole list element) or paying a contribution
    credited to it (exact match)."""
    live = t.contact.filter(~F.col("is_deleted"))
    tagged = live.filter(F.array_contains(F.col("chapters"), F.lit(label))).select(
        F.col("id").alias("contact_id"), F.lit(True).alias("tagged"), F.lit(False).alias("credited"))
    payers = t.contribution.filter(F.col("chapter") == F.lit(label)).select("contact_id").distinct()
    credited = payers.join(live.select(F.col("id").alias("contact_id")), "contact_id", "left_semi").select(
        "contact_id", F.lit(False).alias("tagged"), F.lit(True).alias("credited"))
    return tagged.unionByName(credited).groupBy("contact_id").agg(
        F.max("tagged").alias("tagged"), F.max("credited").alias("credited"))


def lookup_chapter(t: Tables, chapter_id: int) -> tuple[str, str]:
    """Label and upper-cased region of one chapter contact (a single-row lookup)."""
    row = chapter_label_of(t, chapter_id).first()
    if row is None:
        raise DirectoryError(f"chapter contact {chapter_id} does not exist")
    return row["label"], row["region"]


def zip_list(t: Tables, zips) -> DataFrame:
    """The territory ZIP numbers as a small DataFrame."""
    return t.spark.createDataFrame([(z,) for z in zips], "zip string").select(
        zip_number(F.col("zip")).alias("zip_number")).filter(F.col("zip_number").isNotNull()).distinct()


def territory_addresses(t: Tables, zips=None, zip_df: DataFrame | None = None) -> DataFrame:
    """Primary addresses whose ZIP number equals one of the territory's ZIP numbers."""
    zip_df = zip_list(t, zips) if zip_df is None else zip_df
    prim = t.address.filter(F.col("is_primary")).select(
        F.col("id").alias("address_id"), "contact_id", "postal_code", zip_number(F.col("postal_code")).alias("zip_number"))
    return prim.join(F.broadcast(zip_df.select("zip_number").distinct()), "zip_number").select(
        "address_id", "contact_id", "postal_code", "zip_number")


def chapter_cohort(t: Tables, spec: ChapterSpec, zip_df: DataFrame | None = None) -> DataFrame:
    """Non-deleted contacts of a chapter cohort, with a flag for each optional test that holds.

    Tests: external id starts with ``<nick>-`` (case-sensitive); source equals the import source
    ignoring case; a primary address is inside the ZIP territory.
    """
    c = t.contact.filter(~F.col("is_deleted"))
    by_prefix = F.col("external_identifier").startswith(spec.id_prefix) if spec.use_prefix else F.lit(False)
    by_source = (F.lower(F.col("source")) == F.lit(spec.source.lower())) if spec.use_source else F.lit(False)
    if spec.use_zips:
        inside = territory_addresses(t, spec.zips, zip_df).select("contact_id").distinct() \
            .withColumn("_in", F.lit(True))
        c = c.join(inside, F.col("id") == inside.contact_id, "left")
        by_zip = F.coalesce(F.col("_in"), F.lit(False))
    else:
        by_zip = F.lit(False)
    out = c.select(F.col("id").alias("contact_id"), F.coalesce(by_prefix, F.lit(False)).alias("by_prefix"),
                   F.coalesce(by_source, F.lit(False)).alias("by_source"), by_zip.alias("by_zip"))
    return out.filter(F.col("by_prefix") | F.col("by_source") | F.col("by_zip"))


def region_prefixes(t: Tables) -> DataFrame:
    """Every trimmed, non-empty postal prefix of every region contact."""
    regions = t.contact.filter(F.col("contact_sub_type") == "Region").select(
        F.col("id").alias("region_id"), "region", F.explode(F.split(F.col("postal_prefixes"), ",")).alias("p"))
    return regions.select("region_id", "region", F.trim(F.col("p")).alias("prefix")).filter(F.col("prefix") != "")


def region_by_postal_prefix(t: Tables) -> DataFrame:
    """Region of each primary address whose trimmed postal code starts with a region's prefix.

    A prefix join would plan as a nested loop, so each code is expanded into its own leading
    substrings (one per possible prefix length) and equi-joined to the prefix list.  Overlaps resolve
    to the lowest region id.
    """
    prefixes = region_prefixes(t)
    # Region contacts are a small catalogue; their longest prefix bounds the expansion.
    most = prefixes.agg(F.max(F.length("prefix"))).first()[0] or 1
    longest = F.greatest(F.lit(1), F.length(F.col("_code")))
    prim = t.address.filter(F.col("is_primary")).select(
        F.col("id").alias("address_id"), "contact_id", "postal_code", F.trim(F.col("postal_code")).alias("_code"))
    prim = prim.filter(F.col("_code").isNotNull() & (F.col("_code") != ""))
    lengths = F.sequence(F.lit(1), F.least(longest, F.lit(most)))
    expanded = prim.select("address_id", "contact_id", "postal_code",
                           F.explode(F.transform(lengths, lambda n: F.substring(F.col("_code"), 1, n))).alias("prefix"))
    matched = expanded.join(broadcast_if_small(prefixes), "prefix")
    return matched.groupBy("address_id", "contact_id", "postal_code").agg(
        F.min(F.struct("region_id", "region")).alias("b")).select(
        "address_id", "contact_id", "postal_code", F.col("b.region_id").alias("region_id"),
        F.col("b.region").alias("region"))
