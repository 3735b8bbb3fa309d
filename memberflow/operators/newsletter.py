"""Newsletter audiences and the postal newsletter list.

Each audience is derived from one table with a filter and a per-contact aggregate, then the four
are unioned; a contact in several audiences gets one row per audience.  Child tables are reduced to
one row per contact before joining, so memberships never multiply payments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import midnight, shift_overflow, wall_clock
from memberflow.functions.text import not_blank
from memberflow.operators.contacts import ADDRESS_FIELDS, primary_email
from memberflow.sources.tables import Tables


def never_member_donors(t: Tables, since: dt.datetime) -> DataFrame:
    """Contacts with a contribution received on or after ``since`` and no membership row at all."""
    recent = t.contribution.filter(F.col("receive_date") >= wall_clock(since))
    members = t.membership.select("contact_id").distinct()
    per = recent.groupBy("contact_id").agg(F.count_distinct("id").alias("gifts"),
                                          F.max("receive_date").alias("last_receive_date"))
    return per.join(members, "contact_id", "left_anti").select("contact_id", "gifts", "last_receive_date")


def audience_members(t: Tables, as_of: dt.date) -> DataFrame:
    """(contact_id, audience, end_date): a current, b complimentary, c recently expired, d donors who
    never joined.  ``end_date`` is the latest qualifying end date for a and c."""
    live = t.membership.filter(~F.col("status_id").isin(*config.NO_NOTICE_STATUSES) & F.col("owner_membership_id").isNull())
    a = live.filter(F.col("end_date") >= F.lit(as_of)).groupBy("contact_id").agg(F.max("end_date").alias("end_date")) \
        .withColumn("audience", F.lit("a"))
    lapsed_from = shift_overflow(as_of, -6)
    c = live.filter((F.col("end_date") >= F.lit(lapsed_from)) & (F.col("end_date") < F.lit(as_of))) \
        .groupBy("contact_id").agg(F.max("end_date").alias("end_date")).withColumn("audience", F.lit("c"))
    b = t.contact.filter(F.col("comp_end_date") >= wall_clock(midnight(as_of))).select(
        F.col("id").alias("contact_id"), F.lit(None).cast("date").alias("end_date"), F.lit("b").alias("audience"))
    d = never_member_donors(t, midnight(shift_overflow(as_of, -18))).select(
        "contact_id", F.lit(None).cast("date").alias("end_date"), F.lit("d").alias("audience"))
    return a.unionByName(b).unionByName(c).unionByName(d)


def newsletter_audiences(t: Tables, as_of: dt.date) -> DataFrame:
    return audience_members(t, as_of).select("contact_id", "audience")


def country_class(country_id) -> F.Column:
    """'u' for the US, 'i' for any other known country except Canada; NULL otherwise."""
    return F.when(country_id == config.US, F.lit("u")).when(
        country_id.isNotNull() & (country_id != config.CANADA), F.lit("i"))


def newsletter_list(t: Tables, as_of: dt.date, classes=("u", "i")) -> DataFrame:
    """One row per mailable contact, audience and country class, with address and e-mail.

    A contact with usable primary addresses in both classes is on both lists.
    """
    ok = t.contact.filter(~F.col("is_deleted") & (F.col("do_not_mail") == F.lit(False))
                          & (F.col("newsletter").isNull() | F.lower(F.col("newsletter")).isin("always", "automatic")))
    addr_rows = t.address.filter(F.col("is_primary") & not_blank(F.col("street_address"))) \
        .withColumn("country_class", country_class(F.col("country_id"))).filter(F.col("country_class").isin(*classes))
    addr = addr_rows.groupBy("contact_id", "country_class").agg(F.min(F.struct("id", *ADDRESS_FIELDS)).alias("first")).select(
        "contact_id", "country_class", F.col("first.id").alias("address_id"), *[f"first.{c}" for c in ADDRESS_FIELDS])
    people = ok.select(F.col("id").alias("contact_id"), "first_name", "last_name", "organization_name")
    mail = primary_email(t.email).select("contact_id", "email")
    out = audience_members(t, as_of).join(people, "contact_id").join(addr, "contact_id").join(mail, "contact_id", "left")
    return out.select(
        "contact_id", F.col("audience").alias("segment"), "country_class", "end_date", "address_id", "first_name",
        "last_name", "organization_name", "street_address", "supplemental_address_1", "city", "state_province",
        "postal_code", "postal_code_suffix", "country_id", "email")
