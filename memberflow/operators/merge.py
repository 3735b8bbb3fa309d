"""Merging duplicate contacts from an ordered list of ``keep:drop`` pairs.

Pairs apply one after another: applying ``keep:drop`` hands everything currently owned by ``drop``
to ``keep``.  So a contact's records follow a chain of pairs: the first pair that drops the contact,
then the first later pair that drops that pair's keeper, and so on.  Each pair's successor is found
with a running minimum over the pairs that touch one contact, split into seq ranges so that a
contact in a large share of the pairs is spread over many tasks, and chains are resolved by pointer
jumping (each round halves every remaining chain), so the work is set-based and the number of
rounds is logarithmic in the longest chain.  No contact row is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from memberflow.functions.text import digits_or_null
from memberflow.operators.memberships import date_envelope
from memberflow.session import checkpoint_root
from memberflow.sources.tables import Tables


def validate_pairs(t: Tables) -> DataFrame:
    """Every merge request with its parsed ids and the reason it is skipped ('ok' when valid)."""
    pair = F.col("pair")
    pos = F.instr(pair, ":")
    left = F.when(pos > 0, F.trim(F.substring_index(pair, ":", 1)))
    right = F.when(pos > 0, F.trim(F.expr("substring(pair, instr(pair, ':') + 1)")))
    parsed = t.merge_request.select("seq", left.alias("_l"), right.alias("_r"))
    parsed = parsed.select("seq", "_l", "_r", digits_or_null(F.col("_l")).alias("keep_id"),
                           digits_or_null(F.col("_r")).alias("drop_id"))
    kinds = t.contact.select(F.col("id"), F.col("contact_type"))
    keep = kinds.select(F.col("id").alias("keep_id"), F.col("contact_type").alias("_kt"))
    drop = kinds.select(F.col("id").alias("drop_id"), F.col("contact_type").alias("_dt"), F.lit(True).alias("_dx"))
    keep = keep.withColumn("_kx", F.lit(True))
    out = parsed.join(keep, "keep_id", "left").join(drop, "drop_id", "left")
    digits = r"^[0-9]+$"
    malformed = F.col("_l").isNull() | ~F.col("_l").rlike(digits) | ~F.col("_r").rlike(digits)
    status = (F.when(F.coalesce(malformed, F.lit(True)), F.lit("malformed"))
              .when(F.col("keep_id") == F.col("drop_id"), F.lit("same"))
              .when(F.col("_kx").isNull() | F.col("_dx").isNull(), F.lit("missing"))
              .when(~F.col("_kt").eqNullSafe(F.col("_dt")), F.lit("type_mismatch"))
              .otherwise(F.lit("ok")))
    return out.select("seq", "keep_id", "drop_id", status.alias("status"))


def _successors(pairs: DataFrame, blocks: int = 1024) -> DataFrame:
    """For each pair, the seq of the first later pair that drops this pair's keeper.

    The answer is a running minimum over the pairs that touch the keeper, taken from the latest seq
    backwards.  One contact may take part in a large share of all pairs, so the running minimum is
    split into at most ``blocks`` seq ranges: inside a (contact, range) cell the window holds only
    that cell's rows, and the carry from later ranges is a second running minimum over one summary
    row per cell.  No task ever holds all pairs of one contact.
    """
    as_query = pairs.select(F.col("keep_id").alias("_key"), "seq", F.lit(None).cast("bigint").alias("_target"))
    as_target = pairs.select(F.col("drop_id").alias("_key"), "seq", F.col("seq").alias("_target"))
    lo, hi = pairs.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return pairs.select("seq", F.lit(None).cast("bigint").alias("_next"))
    width = max(1, -(-(hi - lo + 1) // blocks))
    rows = as_query.unionByName(as_target).withColumn(
        "_block", F.floor((F.col("seq") - F.lit(lo)) / F.lit(width)).cast("bigint"))
    inside = Window.partitionBy("_key", "_block").orderBy(F.col("seq").desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumn("_in", F.min("_target").over(inside)).filter(F.col("_target").isNull())
    cells = rows.groupBy("_key", "_block").agg(F.min("_target").alias("_cell_min"))
    across = Window.partitionBy("_key").orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = cells.select("_key", "_block", F.min("_cell_min").over(across).alias("_later"))
    return ranked.join(later, ["_key", "_block"]).select(
        "seq", F.coalesce(F.col("_in"), F.col("_later")).alias("_next"))


def merge_owner_map(t: Tables, spark: SparkSession | None = None, max_rounds: int = 64,
                    blocks: int = 1024) -> DataFrame:
    """Final owner of every contact whose records move, after all valid pairs in order."""
    spark = spark or t.spark
    checkpoint_root(spark)
    # The valid pairs feed four plans; writing them once keeps the contact lookups from re-running.
    pairs = validate_pairs(t).filter(F.col("status") == "ok").select("seq", "keep_id", "drop_id").checkpoint()
    nodes = pairs.join(_successors(pairs, blocks), "seq").select(
        "seq", F.col("_next").alias("ptr"), F.when(F.col("_next").isNull(), F.col("keep_id")).alias("final"))
    nodes = nodes.checkpoint()
    for _ in range(max_rounds):
        if nodes.filter(F.col("final").isNull()).limit(1).count() == 0:
            break
        target = nodes.select(F.col("seq").alias("ptr"), F.col("ptr").alias("_pp"), F.col("final").alias("_pf"))
        nodes = nodes.join(target, "ptr", "left").select(
            "seq",
            F.when(F.col("final").isNotNull(), F.lit(None).cast("bigint"))
            .when(F.col("_pf").isNotNull(), F.lit(None).cast("bigint")).otherwise(F.col("_pp")).alias("ptr"),
            F.coalesce(F.col("final"), F.col("_pf")).alias("final"),
        ).checkpoint()
    else:
        raise RuntimeError("merge chains did not resolve")
    first = pairs.groupBy(F.col("drop_id").alias("contact_id")).agg(F.min("seq").alias("seq"))
    out = first.join(nodes, "seq").select("contact_id", F.col("final").alias("final_contact_id"))
    return out.filter(F.col("contact_id") != F.col("final_contact_id"))


def repoint(child: DataFrame, fk: str, owners: DataFrame) -> DataFrame:
    """Child rows with ``fk`` moved to the final owner; rows of unmerged contacts unchanged."""
    m = owners.select(F.col("contact_id").alias("_from"), F.col("final_contact_id").alias("_to"))
    out = child.join(m, child[fk] == F.col("_from"), "left")
    return out.select(*[F.coalesce(F.col("_to"), F.col(c)).alias(c) if c == fk else F.col(c) for c in child.columns])


def moved_payments(t: Tables, owners: DataFrame) -> DataFrame:
    """Payments (one row per id) whose payer was merged away, with old and new payer."""
    pay = t.contribution.select("id", "contact_id").dropDuplicates(["id"])
    return pay.join(owners, "contact_id").select(
        F.col("id").alias("contribution_id"), F.col("contact_id").alias("old_contact_id"),
        F.col("final_contact_id").alias("new_contact_id"))


def moved_emails(t: Tables, owners: DataFrame) -> DataFrame:
    """E-mail rows of merged-away contacts, moved to the final owner without primary or billing flags."""
    return t.email.join(owners, "contact_id").select(
        "id", F.col("final_contact_id").alias("contact_id"), "email",
        F.lit(False).alias("is_primary"), F.lit(False).alias("is_billing"))


def merged_memberships(t: Tables, owners: DataFrame) -> DataFrame:
    """How memberships combine per final owner and type.

    A group is the memberships of one type held by a final owner and the contacts merged into it.
    A lone membership of a merged-away contact moves to the owner.  With several, the owner's
    latest-ending membership survives and takes the group's dates with its status cleared, and the
    payments of the merged-away memberships move to it.  When the owner has none of several,
    nothing moves.
    """
    m = t.membership.join(owners, "contact_id", "left").withColumn(
        "_owner", F.coalesce(F.col("final_contact_id"), F.col("contact_id")))
    involved = owners.select(F.col("final_contact_id").alias("_owner")).distinct()
    m = m.join(involved, "_owner", "left_semi")
    env = date_envelope(m, keys=("_owner", "membership_type_id"))
    own = m.filter(F.col("contact_id") == F.col("_owner"))
    survivor = own.groupBy("_owner", "membership_type_id").agg(
        F.max(F.struct(F.col("end_date").isNotNull().alias("_h"), "end_date", "id")).alias("_s")).select(
        "_owner", "membership_type_id", F.col("_s.id").alias("survivor_id"))
    g = m.join(env, ["_owner", "membership_type_id"]).join(survivor, ["_owner", "membership_type_id"], "left")
    moved_alone = (F.col("memberships") == 1) & (F.col("contact_id") != F.col("_owner"))
    action = (F.when(moved_alone, F.lit("moved"))
              .when((F.col("memberships") > 1) & (F.col("id") == F.col("survivor_id")), F.lit("survivor"))
              .when((F.col("memberships") > 1) & F.col("survivor_id").isNotNull()
                    & (F.col("contact_id") != F.col("_owner")), F.lit("payments_moved"))
              .otherwise(F.lit("unchanged")))
    return g.select(
        F.col("id").alias("membership_id"), F.col("contact_id").alias("old_contact_id"),
        F.when(moved_alone, F.col("_owner")).otherwise(F.col("contact_id")).alias("new_contact_id"),
        "membership_type_id", action.alias("action"),
        F.when(F.col("id") == F.col("survivor_id"), F.col("first_join")).alias("join_date"),
        F.when(F.col("id") == F.col("survivor_id"), F.col("first_start")).alias("start_date"),
        F.when(F.col("id") == F.col("survivor_id"), F.col("last_end")).alias("end_date"),
        F.when(action == "payments_moved", F.col("survivor_id")).alias("payments_to"),
    ).filter(F.col("action") != "unchanged")


def combined_memberships(t: Tables, owners: DataFrame) -> DataFrame:
    """Memberships of every owner and type that a merge brings together, as they are afterwards.

    The survivor is the owner's latest-ending membership or, without one, the latest-ending of all.  It moves to
    the owner and, if it is not alone, takes the group's dates and loses its status.  Memberships of merged-away
    contacts give their payments to it (``payments_to``); the owner's own keep theirs.  No membership is removed.
    """
    rows = t.membership.join(owners, "contact_id", "left").withColumn("owner", F.coalesce("final_contact_id", "contact_id"))
    own, group = F.col("contact_id") == F.col("owner"), ["owner", "membership_type_id"]
    latest = F.struct(F.col("end_date").isNotNull(), F.col("end_date"), F.col("id").alias("id"))
    groups = rows.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~own).alias("foreign"),
        F.coalesce(F.max(F.when(own, latest)), F.max(latest))["id"].alias("survivor"),
        F.min("join_date").alias("first_join"), F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"))
    rows = rows.join(groups.filter("foreign > 0"), group)
    survives = F.col("id") == F.col("survivor")
    joint = survives & (F.col("rows") > 1)
    return rows.select(
        F.col("id").alias("membership_id"), F.when(survives, F.col("owner")).otherwise(F.col("contact_id")).alias("contact_id"),
        "membership_type_id", F.when(own, F.col("id")).otherwise(F.col("survivor")).alias("payments_to"),
        *[F.when(joint, F.col(new)).otherwise(F.col(old)).alias(old)
          for old, new in (("join_date", "first_join"), ("start_date", "first_start"), ("end_date", "last_end"))],
        F.when(~joint, F.col("status_id")).alias("status_id"))


def apply_combined(t: Tables, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The next membership and membership-payment tables after :func:`combined_memberships`."""
    changed = ["contact_id", "join_date", "start_date", "end_date", "status_id"]
    new = plan.select(F.col("membership_id").alias("id"), F.lit(True).alias("_new"), *[F.col(c).alias(f"_{c}") for c in changed])
    memberships = t.membership.join(new, "id", "left").select(*[
        F.when(F.col("_new"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in changed else F.col(c) for c in t.membership.columns])
    moved = plan.filter("payments_to <> membership_id").select("membership_id", "payments_to")
    links = t.membership_payment.join(moved, "membership_id", "left").select(
        F.coalesce("payments_to", "membership_id").alias("membership_id"), "contribution_id")
    return memberships, links


def move_chapter_fields(contact: DataFrame, owners: DataFrame) -> DataFrame:
    """Next contact version: a kept contact without chapter fields takes those of a contact merged
    into it (the lowest such contact id); kept contacts that have chapter fields keep them."""
    has_fields = F.col("chapters").isNotNull() | F.col("region").isNotNull()
    donors = contact.filter(has_fields).join(owners, F.col("id") == owners.contact_id).groupBy("final_contact_id").agg(
        F.min(F.struct(F.col("id"), F.col("region"), F.col("chapters"))).alias("_d"))
    donors = donors.select(F.col("final_contact_id").alias("id"), F.col("_d.region").alias("_dr"),
                           F.col("_d.chapters").alias("_dc"))
    out = contact.join(donors, "id", "left")
    take = ~has_fields & (F.col("_dc").isNotNull() | F.col("_dr").isNotNull())
    return out.select(*[F.when(take, F.col("_dr")).otherwise(F.col("region")).alias("region") if c == "region"
                        else F.when(take, F.col("_dc")).otherwise(F.col("chapters")).alias("chapters") if c == "chapters"
                        else F.col(c) for c in contact.columns])


def apply_merge(t: Tables, owners: DataFrame | None = None) -> dict[str, DataFrame]:
    """Next versions of every table a merge touches; row counts never change and no contact is removed.

    Payments, both ends of relationships and membership owners follow the final-owner map; e-mails
    move without their primary and billing flags; addresses stay where they are; chapter fields move
    only to kept contacts without them; memberships of one type combine as :func:`merged_memberships`
    describes, and bridge rows of merged-away memberships point at the survivor.
    """
    owners = merge_owner_map(t) if owners is None else owners
    moved = owners.select(F.col("contact_id").alias("_c"), F.lit(True).alias("_moved"))
    email = t.email.join(moved, t.email.contact_id == moved._c, "left").select(
        *[F.when(F.col("_moved"), F.lit(False)).otherwise(F.col(c)).alias(c) if c in ("is_primary", "is_billing")
          else F.col(c) for c in t.email.columns])
    email = repoint(email, "contact_id", owners)
    relationship = repoint(repoint(t.relationship, "contact_id_a", owners), "contact_id_b", owners)
    plan = merged_memberships(t, owners)
    survivors = plan.filter(F.col("action") == "survivor").select(
        F.col("membership_id").alias("id"), F.col("join_date").alias("_j"), F.col("start_date").alias("_s"),
        F.col("end_date").alias("_e"), F.lit(True).alias("_surv"))
    moved_alone = plan.filter(F.col("action") == "moved").select(
        F.col("membership_id").alias("id"), F.col("new_contact_id").alias("_to"))
    envelope = {"join_date": "_j", "start_date": "_s", "end_date": "_e"}

    def merged(c: str):
        if c == "contact_id":
            return F.coalesce(F.col("_to"), F.col(c)).alias(c)
        if c in envelope:
            return F.when(F.col("_surv"), F.col(envelope[c])).otherwise(F.col(c)).alias(c)
        if c == "status_id":
            return F.when(F.col("_surv"), F.lit(None).cast("int")).otherwise(F.col(c)).alias(c)
        return F.col(c)

    membership = t.membership.join(survivors, "id", "left").join(moved_alone, "id", "left").select(
        *[merged(c) for c in t.membership.columns])
    to_survivor = plan.filter(F.col("action") == "payments_moved").select(
        F.col("membership_id").alias("_from"), F.col("payments_to").alias("_to"))
    bridge = t.membership_payment.join(to_survivor, F.col("membership_id") == F.col("_from"), "left").select(
        F.coalesce(F.col("_to"), F.col("membership_id")).alias("membership_id"), "contribution_id")
    return {
        "contribution": repoint(t.contribution, "contact_id", owners),
        "email": email,
        "relationship": relationship,
        "membership": membership,
        "membership_payment": bridge,
        "contact": move_chapter_fields(t.contact, owners),
        "address": t.address,
        "rejected_pairs": validate_pairs(t).filter(F.col("status") != "ok"),
    }
