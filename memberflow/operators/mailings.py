"""Mailing lists and mail-house feeds assembled from the selection, addressee and attribution steps.

Every lookup is reduced to one row per key before it is joined (one address, one e-mail, one
latest payment per contact), so the selected rows are never multiplied by child tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import print_date, wall_clock
from memberflow.functions.regions import normalize_region
from memberflow.functions.text import blank, vendor_label
from memberflow.operators import attribution as at
from memberflow.operators import contacts as ct
from memberflow.operators import fulfilment as fu
from memberflow.operators import memberships as ms
from memberflow.operators import renewals as rn
from memberflow.session import checkpoint_root
from memberflow.sources.tables import Tables, distinct_payments, options

ADDR = ["first_name", "last_name", "organization_name", "street_address", "supplemental_address_1", "city",
        "state_province", "postal_code", "postal_code_suffix"]


def addressees(t: Tables, today: dt.date, only: DataFrame | None = None) -> DataFrame:
    """Name to print per contact: people keep their own name with their employer as organisation;
    organisations print their display name, addressed to the person chosen for them.

    ``only`` (a frame with ``contact_id``) limits the work to the contacts being mailed.
    """
    org = ct.organization_contact(t, today, only=only).select(
        F.col("organization_id").alias("contact_id"), F.col("first_name").alias("_ofn"),
        F.col("last_name").alias("_oln"), F.col("email").alias("_oemail"))
    employer = t.contact.select(F.col("id").alias("employer_id"), F.col("organization_name").alias("_employer"))
    c = ct.restrict_to(t.contact, "id", only).select(F.col("id").alias("contact_id"), "contact_type", "first_name", "last_name",
                         "display_name", "employer_id").join(employer, "employer_id", "left").join(org, "contact_id", "left")
    is_org = F.col("contact_type") == "Organization"
    return c.select(
        "contact_id",
        F.when(is_org, F.col("_ofn")).otherwise(F.col("first_name")).alias("first_name"),
        F.when(is_org, F.col("_oln")).otherwise(F.col("last_name")).alias("last_name"),
        F.when(is_org, F.col("display_name")).otherwise(F.col("_employer")).alias("organization_name"),
        F.when(is_org, F.col("_oemail")).alias("org_email"))


def postal_renewal_list(t: Tables, as_of: dt.date) -> DataFrame:
    """US postal renewal mailing list for all six segments with addressee, payment and credit.

    The selection is both the list's spine and the set of contacts the lookups are limited to, so
    it is written once and read back for both.
    """
    checkpoint_root(t.spark)
    seg = rn.postal_renewal_segments(t, as_of).checkpoint()
    addr = rn.us_street_address(t)
    who = addressees(t, as_of, seg)
    mail = ct.primary_email(t.email).select("contact_id", "email")
    labels = options(t.option_value, config.GROUP_MEMBERSHIP_TYPE).select(
        F.col("value").alias("_tv"), F.col("label").alias("membership_name"))
    level = ms.last_payment_per_membership(t).select(
        "membership_id", "amount_level", F.col("region").alias("_pay_region"), F.col("chapter").alias("_pay_chapter"))
    amount = ms.latest_membership_payment(t).select("contact_id", "membership_type_id", F.col("amount").alias("total_amount"))
    out = (seg.join(addr, "contact_id").join(who, "contact_id", "left").join(mail, "contact_id", "left")
           .join(labels, F.col("membership_type_id").cast("string") == F.col("_tv"), "left")
           .join(level, "membership_id", "left").join(amount, ["contact_id", "membership_type_id"], "left"))
    paid = ("_pay_region", "_pay_chapter")
    out = at.with_chapter_credit(t, out, names=("_cr", "_cc", "_cf"), paid=paid)
    out = at.with_patrol_credit(t, out, names=("_pr", "_pg"), paid=paid)
    t15 = F.col("membership_type_id").isin(*config.INDIVIDUAL_OR_FAMILY)
    t23 = F.col("membership_type_id").isin(config.PATROLLER, config.AMBASSADOR)
    region = F.when(t15, F.col("_cr")).when(t23, F.col("_pr")).otherwise(F.lit(config.HOME_REGION))
    chapter = F.when(t15, F.col("_cc")).when(t23, F.col("_pg")).otherwise(F.lit(config.UNASSIGNED))
    source = F.when(t15, F.col("_cf")).when(t23, F.lit("contribution")).otherwise(F.lit("none"))
    return out.select("segment", "membership_id", "amount_level", "end_date", "contact_id", *ADDR, "membership_name",
                      "total_amount", region.alias("region"), chapter.alias("chapter"), "email",
                      source.alias("chapter_from"), "address_id")


def _feed_payments(t: Tables, queue: DataFrame) -> DataFrame:
    """The queue's payments, each once; the rest of the payment table is left out before copies are removed."""
    ids = queue.select(F.col("contribution_id").alias("id"))
    return distinct_payments(t.contribution.join(ids, "id", "left_semi")).withColumnRenamed("id", "contribution_id")


def _feed_rows(t: Tables, queue: DataFrame, today: dt.date) -> DataFrame:
    """Queue rows with addressee, mailing address, country and every gift row of the payment."""
    gifts = t.contribution_product.select("contribution_id", "product_id", "product_option")
    prod = F.broadcast(t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    pay = _feed_payments(t, queue).select(
        "contribution_id", "source", F.col("region").alias("_region"), F.col("chapter").alias("_chapter"),
        F.col("receive_date").alias("_received"), "contribution_type_id")
    return (queue.join(pay, "contribution_id", "left").join(addressees(t, today, queue), "contact_id", "left")
            .join(ct.mailing_address(t, queue), "contact_id", "left").join(ct.country_labels(t), "country_id", "left")
            .join(gifts, "contribution_id", "left").join(prod, "product_id", "left"))


FEED_COLUMNS = ["contribution_id", "contact_id", "address_id", *ADDR, "country", "label", "total_amount", "source", "end_date",
                "product_name", "product_option", "receive_date", "region", "chapter"]


def vendor_feed(t: Tables, feed: str, today: dt.date) -> DataFrame:
    """One mail-house file, 'donation' or 'dues': a row per gift of every payment that the mail house thanks.

    Organisations are addressed to the person chosen for them.  Gifts that the mail house doesn't send are left
    out: no-gift rows of online donations, and in-house gifts of dues.
    """
    checkpoint_root(t.spark)
    dues = feed == "dues"
    queue = (fu.vendor_dues_queue(t) if dues else fu.vendor_donation_queue(t)).select("contribution_id", "contact_id").checkpoint()
    gifts = t.contribution_product.join(queue, "contribution_id", "left_semi").select("contribution_id", "product_id", "product_option")
    goods = F.broadcast(t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")))
    rows = _feed_payments(t, queue).join(gifts, "contribution_id", "left").join(goods, "product_id", "left")
    no_gift = F.col("product_id").isNull() | F.col("product_id").isin(*config.NO_GIFT_PRODUCTS)
    if dues:
        rows = rows.filter(F.col("product_id").isNull() | F.col("product_id").isin(*config.VENDOR_GIFT_PRODUCTS))
        bridge = t.with_table("membership_payment", t.membership_payment.join(queue, "contribution_id", "left_semi"))
        paid_for = ms.membership_for_payment(bridge).select("contribution_id", F.col("membership_name").alias("label"), "end_date")
        rows = rows.join(paid_for, "contribution_id", "left").withColumns({
            "end_date": print_date(F.col("end_date")), "source": F.lit(None).cast("string"), "region": normalize_region(F.col("region")),
            "chapter": F.when(blank(F.col("chapter")), F.lit(config.UNASSIGNED)).otherwise(F.col("chapter"))})
    else:
        labels = fu.short_type_labels(t).select(F.col("code").alias("contribution_type_id"), F.col("vendor_label").alias("label"))
        rows = rows.filter(~F.coalesce((F.col("contribution_page_id") > 0) & no_gift, F.lit(False))) \
            .join(F.broadcast(labels), "contribution_type_id", "left").withColumn("end_date", F.lit(None).cast("string"))
    person = ct.organization_contact(t, today, only=queue).select(
        F.col("organization_id").alias("contact_id"), F.col("first_name").alias("_fn"), F.col("last_name").alias("_ln"))
    names = ct.restrict_to(t.contact, "id", queue).select(
        F.col("id").alias("contact_id"), "contact_type", "first_name", "last_name", "organization_name").join(person, "contact_id", "left")
    is_org = F.col("contact_type") == "Organization"
    names = names.withColumns({"first_name": F.when(is_org, F.col("_fn")).otherwise(F.col("first_name")),
                               "last_name": F.when(is_org, F.col("_ln")).otherwise(F.col("last_name"))})
    address = ct.mailing_address(t, queue).join(ct.country_labels(t), "country_id", "left")
    return (rows.join(names.drop("contact_type", "_fn", "_ln"), "contact_id", "left").join(address, "contact_id", "left")
            .select(F.lit(feed).alias("feed"), *FEED_COLUMNS))


def stamp_fed_payments(t: Tables, feed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Next contribution version after a mail-house run: every fed payment is stamped as thanked.

    The same stamp as a printed letter batch: payments already stamped keep their date, so a rerun of
    the same feed changes nothing.
    """
    return fu.mark_thanked(distinct_payments(t.contribution), feed.select("contribution_id"), run_ts)


def _stamped(rows: DataFrame, run_ts: dt.datetime | None) -> DataFrame:
    """Feed rows with the thank-you stamp the run sets on each payment (the queue holds unthanked ones)."""
    if run_ts is None:
        return rows
    return rows.withColumn("thankyou_date", wall_clock(run_ts))


def donation_vendor_feed(t: Tables, today: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """Mail-house file of small annual gifts; region and chapter are passed through as stored.

    With ``run_ts`` each row also carries the thank-you stamp that :func:`stamp_fed_payments` sets.
    """
    checkpoint_root(t.spark)
    q = fu.vendor_donation_queue(t).select("contribution_id", "contact_id", "total_amount").checkpoint()
    rows = _feed_rows(t, q, today).join(
        fu.type_labels(t), F.col("contribution_type_id").cast("string") == F.col("_type_code"), "left")
    return _stamped(rows.select(
        *ADDR, "country", vendor_label(F.col("type_label")).alias("contribution_type"), "total_amount",
        "source", "product_name", "product_option", F.col("_received").alias("receive_date"),
        F.col("_region").alias("region"), F.col("_chapter").alias("chapter"), "contact_id",
        "address_id", "contribution_id"), run_ts)


def membership_vendor_feed(t: Tables, today: dt.date, run_ts: dt.datetime | None = None) -> DataFrame:
    """Mail-house file of US dues with membership name and end date, normalised region and chapter.

    With ``run_ts`` each row also carries the thank-you stamp that :func:`stamp_fed_payments` sets.
    """
    checkpoint_root(t.spark)
    q = fu.vendor_dues_queue(t).select("contribution_id", "contact_id", "total_amount").checkpoint()
    mfp = ms.membership_for_payment(t).select("contribution_id", "membership_name", "end_date")
    rows = _feed_rows(t, q, today).join(mfp, "contribution_id", "left")
    chapter = F.when(blank(F.col("_chapter")), F.lit(config.UNASSIGNED)).otherwise(F.col("_chapter"))
    return _stamped(rows.select(
        *ADDR, "country", "membership_name", "total_amount", print_date(F.col("end_date")).alias("end_date"),
        "product_name", "product_option", F.col("_received").alias("receive_date"),
        normalize_region(F.col("_region")).alias("region"), chapter.alias("chapter"), "contact_id",
        "address_id", "contribution_id"), run_ts)
