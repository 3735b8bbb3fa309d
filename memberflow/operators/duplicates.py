"""Contacts that are probably the same person or organisation.

Every contact is tied to the lowest contact id that has the same key, not to all others, so a mailbox shared by
very many contacts costs one link each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.functions.text import zip_number
from memberflow.operators.groups import connected
from memberflow.session import kept
from memberflow.sources.tables import Tables


def match_keys(t: Tables) -> DataFrame:
    """contact_id, contact_type and every mark that a duplicate would share: an e-mail, or a name with a ZIP number."""
    plain = lambda c: F.lower(F.trim(c))
    live = t.contact.filter(~F.col("is_deleted")).select(F.col("id").alias("contact_id"), "contact_type", plain("display_name").alias("name"))
    mails = t.email.select("contact_id", plain("email").alias("mark")).filter(F.contains("mark", F.lit("@")))
    places = t.address.filter("is_primary").select("contact_id", zip_number(F.col("postal_code")).alias("zip")).filter("zip IS NOT NULL")
    named = live.filter("name <> ''").join(places, "contact_id")
    return live.join(mails, "contact_id").select("contact_id", "contact_type", "mark", F.lit(None).cast("bigint").alias("zip")).unionByName(
        named.select("contact_id", "contact_type", F.col("name").alias("mark"), "zip")).distinct()


def duplicate_groups(t: Tables) -> DataFrame:
    """contact_id, keep_id (the group's lowest), members and the merge pair, for groups of two or more."""
    keys = kept(match_keys(t), "match-keys")
    on = ["contact_type", "mark", "zip"]
    first = keys.groupBy(*on).agg(F.min("contact_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    same = [keys[c].eqNullSafe(first[c]) for c in on]
    links = keys.join(first, same).select(F.col("contact_id").alias("a"), F.col("first").alias("b")).filter("a <> b")
    groups = connected(links)
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("members"))
    rows = groups.unionByName(sizes.select(F.col("root").alias("node"), "root")).join(sizes, "root")
    return rows.select(F.col("node").alias("contact_id"), F.col("root").alias("keep_id"), "members",
                       F.when(F.col("node") != F.col("root"), F.concat_ws(":", "root", "node")).alias("pair"))
