"""Membership rules: eligibility, rival suppression, envelopes, survivors, payments and drift.

Per-contact questions are answered with grouped aggregates (map-side combined) rather than
self-joins, so a contact with many memberships never produces all pairs of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from memberflow import config
from memberflow.sources.tables import Tables, options


def renewable(membership: DataFrame, types=config.POSTAL_RENEWAL_TYPES) -> DataFrame:
    """Memberships that may get a renewal notice: listed type, status not 5-7, not inherited."""
    return membership.filter(
        F.col("membership_type_id").isin(*types)
        & ~F.col("status_id").isin(*config.NO_NOTICE_STATUSES)
        & F.col("owner_membership_id").isNull()
    )


def rivals(membership: DataFrame) -> DataFrame:
    """Memberships that can supersede another: rival types with a live status, inherited and test
    rows included.  Only rows with an end date can end later than anything."""
    return membership.filter(
        F.col("membership_type_id").isin(*config.RIVAL_TYPES)
        & ~F.col("status_id").isin(*config.NO_NOTICE_STATUSES)
        & F.col("end_date").isNotNull()
    )


def latest_rival_end(membership: DataFrame) -> DataFrame:
    """Latest rival end date per contact."""
    return rivals(membership).groupBy("contact_id").agg(F.max("end_date").alias("_rival_end"))


def drop_superseded(candidates: DataFrame, membership: DataFrame) -> DataFrame:
    """Drop suppressible memberships whose contact holds a rival ending strictly later.

    A candidate is superseded exactly when the contact's latest rival end is after its own end, so a
    one-row-per-contact aggregate replaces the pairwise comparison.
    """
    latest = latest_rival_end(membership)
    joined = candidates.join(latest, "contact_id", "left")
    superseded = (F.col("membership_type_id").isin(*config.SUPPRESSIBLE_TYPES)
                  & F.col("end_date").isNotNull() & (F.col("_rival_end") > F.col("end_date")))
    return joined.filter(~F.coalesce(superseded, F.lit(False))).drop("_rival_end")


def superseded_memberships(membership: DataFrame) -> DataFrame:
    """Suppressible memberships with a later-ending rival: the lowest rival id and the latest end.

    The lowest id among rivals ending after a date is a running minimum over the contact's distinct
    rival end dates in descending order, so the window only ever holds one row per end date.
    """
    cand = membership.filter(F.col("membership_type_id").isin(*config.SUPPRESSIBLE_TYPES)
                             & F.col("end_date").isNotNull()) \
        .select(F.col("id").alias("membership_id"), "contact_id", "end_date")
    riv = rivals(membership).groupBy("contact_id", "end_date").agg(F.min("id").alias("_min_id"))
    dates = riv.unionByName(cand.select("contact_id", "end_date", F.lit(None).cast("bigint").alias("_min_id"))) \
        .groupBy("contact_id", "end_date").agg(F.min("_min_id").alias("_min_id"))
    w = Window.partitionBy("contact_id").orderBy(F.col("end_date").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    later = dates.select("contact_id", "end_date", F.min("_min_id").over(w).alias("rival_id"))
    latest = latest_rival_end(membership).withColumnRenamed("_rival_end", "rival_end_date")
    out = cand.join(later, ["contact_id", "end_date"]).filter(F.col("rival_id").isNotNull()) \
        .join(latest, "contact_id")
    return out.select("membership_id", "contact_id", "end_date", "rival_id", "rival_end_date")


def surviving_membership(membership: DataFrame) -> DataFrame:
    """Per contact and type, the latest-ending membership (NULL end dates last, ties to highest id)."""
    best = F.max(F.struct(F.col("end_date").isNotNull().alias("_has"), F.col("end_date"), F.col("id"))).alias("b")
    return membership.groupBy("contact_id", "membership_type_id").agg(best).select(
        "contact_id", "membership_type_id", F.col("b.id").alias("membership_id"), F.col("b.end_date").alias("end_date"))


def date_envelope(membership: DataFrame, keys=("contact_id", "membership_type_id")) -> DataFrame:
    """Count, earliest join and start, latest end and lowest id per group."""
    return membership.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("memberships"),
        F.min("join_date").alias("first_join"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.min("id").alias("min_id"),
    )


def inherited_drift(membership: DataFrame) -> DataFrame:
    """Inherited memberships whose end date differs from their owner's; NULL dates never report."""
    m = membership.filter(F.col("owner_membership_id").isNotNull() & F.col("end_date").isNotNull()).alias("m")
    o = membership.filter(F.col("end_date").isNotNull()).alias("o")
    out = m.join(o, F.col("m.owner_membership_id") == F.col("o.id")).filter(F.col("m.end_date") != F.col("o.end_date"))
    return out.select(
        F.col("m.id").alias("membership_id"), F.col("m.end_date").alias("end_date"),
        F.col("o.id").alias("owner_id"), F.col("o.end_date").alias("owner_end_date"),
        F.col("o.contact_id").alias("owner_contact_id"), F.col("o.source").alias("owner_source"),
    )


def repair_inherited(membership: DataFrame) -> DataFrame:
    """The repaired rows: the owner's end date copied and status set to repaired."""
    return inherited_drift(membership).select(
        "membership_id", F.col("owner_end_date").alias("end_date"),
        F.lit(config.REPAIRED_STATUS).cast("int").alias("status_id"))


def apply_inherited_repair(membership: DataFrame) -> DataFrame:
    """Next version of the membership table with drifted inherited rows repaired."""
    fix = repair_inherited(membership).select(
        F.col("membership_id").alias("id"), F.col("end_date").alias("_end"), F.col("status_id").alias("_st"))
    out = membership.join(fix, "id", "left")
    return out.select(*[
        F.coalesce(F.col("_end"), F.col("end_date")).alias("end_date") if c == "end_date"
        else F.coalesce(F.col("_st"), F.col("status_id")).alias("status_id") if c == "status_id"
        else F.col(c)
        for c in membership.columns
    ])


def last_payment_per_membership(t: Tables) -> DataFrame:
    """The highest-id contribution linked to each membership, with its amount level and share."""
    last = t.membership_payment.groupBy("membership_id").agg(F.max("contribution_id").alias("contribution_id"))
    pay = t.contribution.select(F.col("id").alias("contribution_id"), "amount_level", "region", "chapter") \
        .dropDuplicates(["contribution_id"])
    return last.join(pay, "contribution_id", "left").select(
        "membership_id", "contribution_id", "amount_level", "region", "chapter")


def latest_membership_payment(t: Tables) -> DataFrame:
    """Amount of the most recent payment per contact and membership type.

    Latest is by receive date (NULL last), then highest contribution id.  Bridge rows that reach no
    contribution give 0.00 with no id; no bridge row at all gives NULL.
    """
    m = t.membership.select(F.col("id").alias("membership_id"), "contact_id", "membership_type_id")
    pay = t.contribution.select(F.col("id").alias("contribution_id"), "receive_date", "total_amount",
                                F.lit(True).alias("_exists"))
    linked = t.membership_payment.join(pay, "contribution_id", "left")
    ranked = F.struct(F.col("receive_date").isNotNull().alias("_has"), F.col("receive_date"),
                      F.col("contribution_id"), F.col("total_amount"))
    per_membership = linked.groupBy("membership_id").agg(
        F.max(F.when(F.col("_exists"), ranked)).alias("best"), F.lit(True).alias("_bridged"))
    agg = m.join(per_membership, "membership_id", "left").groupBy("contact_id", "membership_type_id").agg(
        F.max("best").alias("best"), F.max("_bridged").alias("_bridged"))
    zero = F.lit(0).cast("decimal(20,2)")
    return agg.select(
        "contact_id", "membership_type_id",
        F.col("best.contribution_id").alias("contribution_id"),
        F.when(F.col("best").isNotNull(), F.coalesce(F.col("best.total_amount"), zero))
        .when(F.col("_bridged"), zero).cast("decimal(20,2)").alias("amount"),
    )


def membership_for_payment(t: Tables) -> DataFrame:
    """Name and end date of the membership each bridged payment paid for.

    The highest bridged membership id is kept; name and end date are filled only when that membership
    exists and belongs to the payer.
    """
    pay = t.contribution.select(F.col("id").alias("contribution_id"), F.col("contact_id").alias("_payer")) \
        .dropDuplicates(["contribution_id"])
    last = t.membership_payment.groupBy("contribution_id").agg(F.max("membership_id").alias("membership_id"))
    types = options(t.option_value, config.GROUP_MEMBERSHIP_TYPE).select(
        F.col("value").alias("_tv"), F.col("label").alias("_tl"))
    m = t.membership.select(F.col("id").alias("membership_id"), F.col("contact_id").alias("_mc"),
                            "membership_type_id", F.col("end_date").alias("_end"))
    out = pay.join(last, "contribution_id").join(m, "membership_id", "left") \
        .join(types, F.col("membership_type_id").cast("string") == F.col("_tv"), "left")
    same = F.col("_mc") == F.col("_payer")
    return out.select("contribution_id", "membership_id",
                      F.when(same, F.col("_tl")).alias("membership_name"),
                      F.when(same, F.col("_end")).alias("end_date"))
