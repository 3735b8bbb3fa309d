"""Crediting members to regions and chapters.

The directory is a small dimension (one row per chapter), written once per job and broadcast after a
size check.  A contact's chapter
list is exploded, matched against the directory and folded back per contact, which keeps the work
linear in the total length of the lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.operators.chapters import directory_of
from memberflow.operators.memberships import last_payment_per_membership
from memberflow.sources.tables import Tables, broadcast_if_small


def contact_directory_matches(t: Tables, directory: DataFrame) -> DataFrame:
    """Per contact: how many distinct list elements are directory labels, and the smallest one.

    ``directory`` should already carry its broadcast decision (see :func:`with_chapter_credit`).
    """
    d = directory.select(F.col("label").alias("_el"), F.col("region").alias("_dregion"))
    elements = t.contact.select(F.col("id").alias("contact_id"),
                                F.explode(F.array_distinct(F.array_remove("chapters", ""))).alias("_el"))
    matched = elements.join(d, "_el")
    return matched.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("_matches"), F.min(F.struct("_el", "_dregion")).alias("_one"))


def _with_last_payment(t: Tables, rows: DataFrame, paid: tuple[str, str] | None) -> DataFrame:
    """``rows`` plus ``_pregion`` and ``_pchapter`` of each membership's last payment.

    ``paid`` names columns of ``rows`` that already hold them, so a caller that has joined the last
    payment once does not make the crediting steps derive it again.
    """
    if paid is not None:
        return rows.withColumns({"_pregion": F.col(paid[0]), "_pchapter": F.col(paid[1])})
    pay = last_payment_per_membership(t).select(
        F.col("membership_id").alias("_mid"), F.col("region").alias("_pregion"), F.col("chapter").alias("_pchapter"))
    return rows.join(pay, rows["membership_id"] == pay["_mid"], "left").drop("_mid")


def with_chapter_credit(t: Tables, rows: DataFrame, directory: DataFrame | None = None,
                        names: tuple[str, str, str] = ("region", "chapter", "chapter_from"),
                        paid: tuple[str, str] | None = None) -> DataFrame:
    """``rows`` (with ``membership_id`` and ``contact_id``) plus region, chapter and provenance.

    The six-step cascade: 1. the payment's chapter is a directory label; 2. the payment's region is
    the affiliate; 3. exactly one of the contact's chapters is a label; 4. the contact's region is
    the affiliate; 5. several of the contact's chapters are labels; 6. otherwise home region,
    unassigned.  The columns are added to the caller's rows, so a selection is never derived twice
    just to be joined back to itself.
    """
    directory = directory_of(t) if directory is None else broadcast_if_small(directory)
    d = directory.select(F.col("label").alias("_pchapter"), F.col("region").alias("_pdir_region"),
                         F.lit(True).alias("_pdir_matched"))
    contacts = t.contact.select(F.col("id").alias("_cid"), F.col("region").alias("_cregion"),
                                F.array_remove("chapters", "").alias("_list"))
    matches = contact_directory_matches(t, directory).withColumnRenamed("contact_id", "_mcid")
    m = _with_last_payment(t, rows, paid).join(d, "_pchapter", "left").join(contacts, rows["contact_id"] == contacts["_cid"], "left") \
        .join(matches, rows["contact_id"] == matches["_mcid"], "left")
    affiliate = F.lit(config.AFFILIATE_REGION)
    home = F.lit(config.HOME_REGION)
    n = F.coalesce(F.col("_matches"), F.lit(0))
    result = (
        F.when(F.coalesce(F.col("_pdir_matched"), F.lit(False)), F.struct(F.col("_pdir_region").alias("r"), F.col("_pchapter").alias("c"),
                                                F.lit("contribution").alias("f")))
        .when(F.upper(F.col("_pregion")) == affiliate,
              F.struct(affiliate.alias("r"), F.coalesce(F.col("_pchapter"), F.lit(config.UNASSIGNED)).alias("c"),
                       F.lit("contribution").alias("f")))
        .when(F.col("_list").isNotNull() & (n == 1),
              F.struct(F.col("_one._dregion").alias("r"), F.col("_one._el").alias("c"), F.lit("contact").alias("f")))
        .when(F.col("_list").isNotNull() & (F.upper(F.col("_cregion")) == affiliate),
              F.struct(affiliate.alias("r"),
                       F.when(F.col("_list") == F.array(F.lit(config.AT_LARGE)), F.lit(config.AT_LARGE))
                       .otherwise(F.lit(config.UNASSIGNED)).alias("c"), F.lit("contact").alias("f")))
        .when(F.col("_list").isNotNull() & (n > 1),
              F.struct(home.alias("r"), F.lit(config.MULTIPLE_CHAPTERS).alias("c"), F.lit("contact").alias("f")))
        .otherwise(F.struct(home.alias("r"), F.lit(config.UNASSIGNED).alias("c"), F.lit("none").alias("f")))
    )
    region, chapter, source = names
    return m.withColumn("_res", result).select(
        *[rows[c] for c in rows.columns], F.col("_res.r").alias(region), F.col("_res.c").alias(chapter),
        F.col("_res.f").alias(source))


def attribute_chapters(t: Tables, memberships: DataFrame, directory: DataFrame | None = None) -> DataFrame:
    """Region, chapter and provenance for each given membership (see :func:`with_chapter_credit`)."""
    return with_chapter_credit(t, memberships.select("membership_id", "contact_id"), directory)


def member_chapter_attribution(t: Tables) -> DataFrame:
    """Attribution for every own individual or family membership."""
    m = t.membership.filter(F.col("membership_type_id").isin(*config.INDIVIDUAL_OR_FAMILY)
                            & F.col("owner_membership_id").isNull()) \
        .select(F.col("id").alias("membership_id"), "contact_id")
    return attribute_chapters(t, m)


def patrol_groups(t: Tables) -> DataFrame:
    """Names of live patrol-group organisations holding a patrol-group membership."""
    holders = t.membership.filter(F.col("membership_type_id") == config.PATROL_GROUP).select(
        F.col("contact_id").alias("id")).distinct()
    return t.contact.filter(~F.col("is_deleted") & (F.col("contact_sub_type") == "Patrol Group")) \
        .join(holders, "id", "left_semi").select(F.col("organization_name").alias("_group")).distinct()


def with_patrol_credit(t: Tables, rows: DataFrame, names: tuple[str, str] = ("region", "patrol_group"),
                       paid: tuple[str, str] | None = None) -> DataFrame:
    """``rows`` (with ``membership_id``) plus the patrol group credited from its last payment."""
    groups = t.derived("patrol_groups", lambda: patrol_groups(t)).withColumn("_is_group", F.lit(True))
    m = _with_last_payment(t, rows, paid).withColumnRenamed("_pchapter", "_group").join(groups, "_group", "left")
    region, group = names
    return m.select(*[rows[c] for c in rows.columns], F.lit(config.HOME_REGION).alias(region),
                    F.when(F.col("_is_group"), F.col("_group")).otherwise(F.lit(config.NO_GROUP)).alias(group))


def patrol_attribution(t: Tables, memberships: DataFrame | None = None) -> DataFrame:
    """Patrol group credited for each patroller or ambassador membership, from its last payment."""
    if memberships is None:
        memberships = t.membership.filter(F.col("membership_type_id").isin(config.PATROLLER, config.AMBASSADOR)) \
            .select(F.col("id").alias("membership_id"), "contact_id")
    return with_patrol_credit(t, memberships.select("membership_id", "contact_id"))
