"""Fulfilment: which completed payments still need a thank-you, through which channel, with which
letter, and the stamp that keeps the next run from picking them up again.

Queues are filters over the payment table plus semi-joins to per-contact address facts, so each
payment row is read once and never multiplied by its contact's addresses.  Print batches are
top-k selections (``orderBy().limit()``), which Spark runs as a distributed top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import midnight, print_date, wall_clock
from memberflow.functions.regions import normalize_region
from memberflow.functions.text import (address_block, decode_list, encode_list, escape_html, nonblank_or_null, short_type_label,
                                       vendor_label)
from memberflow.operators.contacts import country_labels, mailing_address, organization_contact, primary_email, restrict_to
from memberflow.session import checkpoint_root
from memberflow.sources.tables import Tables, distinct_payments, options

DONATION_BATCH = 300
DUES_BATCH = 200


def pending_thanks(contribution: DataFrame) -> DataFrame:
    """Completed payments with no thank-you date."""
    return contribution.filter((F.col("contribution_status_id") == config.COMPLETED) & F.col("thankyou_date").isNull())


def lowest_gift(t: Tables) -> DataFrame:
    """Lowest non-NULL product id among each payment's gift rows (NULL when it has none)."""
    return t.contribution_product.groupBy("contribution_id").agg(F.min("product_id").alias("_gift"))


def donation_gift(raw: Column) -> Column:
    """Donation gift: no gift, 0 and the online no-gift product all read as 0."""
    return F.when(raw.isNull() | raw.isin(*config.NO_GIFT_PRODUCTS), F.lit(0)).otherwise(raw).cast("bigint")


def address_facts(t: Tables) -> DataFrame:
    """Per contact: any address, any primary, a primary with a known non-Canadian country, a primary
    outside the US and Canada, and a primary in the US."""
    a = t.address
    known = a.is_primary & a.country_id.isNotNull() & (a.country_id != config.CANADA)
    return a.groupBy("contact_id").agg(
        F.lit(True).alias("has_any"),
        F.max(a.is_primary).alias("has_primary"),
        F.max(known).alias("has_known"),
        F.max(known & (a.country_id != config.US)).alias("has_foreign"),
        F.max(a.is_primary & (a.country_id == config.US)).alias("has_us"),
    )


def _queue_base(t: Tables, where: Column) -> DataFrame:
    pay = distinct_payments(pending_thanks(t.contribution).filter(where))
    return pay.join(lowest_gift(t), pay.id == F.col("contribution_id"), "left").drop("contribution_id") \
        .join(address_facts(t), "contact_id", "left")


def inhouse_donation_queue(t: Tables, segment: str, since: dt.date = config.DONATION_FLOOR) -> DataFrame:
    """Donations of one campaign segment awaiting an in-house thank-you letter."""
    types = config.DONATION_SEGMENTS[segment]
    q = _queue_base(t, (F.col("total_amount") > 0) & (F.col("receive_date") >= wall_clock(midnight(since)))
                    & F.col("contribution_type_id").isin(*types))
    q = q.filter(F.coalesce(F.col("has_known"), F.lit(False))).withColumn("gift", donation_gift(F.col("_gift")))
    if segment == "a":
        online_no_gift = (F.col("total_amount") < config.MAJOR_GIFT) & (F.col("contribution_page_id") > 0) \
            & (F.col("gift") == 0)
        q = q.filter(~F.coalesce(online_no_gift, F.lit(False)))
    return q.select(F.lit(segment).alias("segment"), F.col("id").alias("contribution_id"), "contact_id",
                    "contribution_type_id", "total_amount", "receive_date", "gift")


def vendor_donation_queue(t: Tables, since: dt.date = config.DONATION_FLOOR) -> DataFrame:
    """Small annual-campaign gifts that go to the outside mail house."""
    q = _queue_base(t, (F.col("contribution_type_id") == config.ANNUAL_CAMPAIGN_TYPE)
                    & F.col("total_amount").between(0, config.MAJOR_GIFT)
                    & (F.col("receive_date") >= wall_clock(midnight(since))))
    q = q.filter(F.coalesce(F.col("has_known"), F.lit(False))).withColumn("gift", donation_gift(F.col("_gift")))
    q = q.filter(~F.coalesce((F.col("contribution_page_id") > 0) & (F.col("gift") == 0), F.lit(False)))
    return q.select(F.col("id").alias("contribution_id"), "contact_id", "total_amount", "receive_date", "gift")


def inhouse_dues_queue(t: Tables) -> DataFrame:
    """Dues awaiting an in-house welcome letter: non-vendor gifts, corporate dues, members abroad."""
    q = _queue_base(t, (F.col("total_amount") >= 0) & F.col("contribution_type_id").isin(*config.INHOUSE_DUES_TYPES))
    gift_inhouse = F.col("_gift").isNotNull() & ~F.col("_gift").isin(*config.VENDOR_GIFT_PRODUCTS)
    keep = F.coalesce(F.col("has_known"), F.lit(False)) & (
        gift_inhouse | (F.col("contribution_type_id") == config.CORPORATE_DUES_TYPE)
        | F.coalesce(F.col("has_foreign"), F.lit(False)))
    return q.filter(keep).select(F.col("id").alias("contribution_id"), "contact_id", "contribution_type_id",
                                 "total_amount", "receive_date", F.col("_gift").alias("gift"))


def patrol_dues_queue(t: Tables) -> DataFrame:
    """Patrol dues awaiting a welcome letter, any country, even without an address."""
    q = _queue_base(t, (F.col("total_amount") >= 0) & (F.col("contribution_type_id") == config.PATROL_DUES_TYPE))
    q = q.filter(F.col("has_any").isNull() | F.col("has_primary"))
    return q.select(F.col("id").alias("contribution_id"), "contact_id", "total_amount", "receive_date",
                    F.coalesce(F.col("has_primary"), F.lit(False)).alias("has_address"))


def vendor_dues_queue(t: Tables) -> DataFrame:
    """US dues with no gift or a gift the mail house fulfils."""
    q = _queue_base(t, (F.col("total_amount") >= 0) & F.col("contribution_type_id").isin(*config.VENDOR_DUES_TYPES))
    q = q.filter(F.coalesce(F.col("has_us"), F.lit(False))
                 & (F.col("_gift").isNull() | F.col("_gift").isin(*config.VENDOR_GIFT_PRODUCTS)))
    return q.select(F.col("id").alias("contribution_id"), "contact_id", "contribution_type_id", "total_amount",
                    F.col("_gift").alias("gift"))


def fulfilment_templates(t: Tables) -> DataFrame:
    """One body per fulfilment title; the highest id wins on a repeated title."""
    rows = t.msg_template.filter(F.col("msg_title").startswith(config.FULFILMENT_PREFIX))
    return rows.groupBy("msg_title").agg(F.max(F.struct("id", "msg_html")).alias("b")).select(
        "msg_title", F.col("b.id").alias("template_id"), F.col("b.msg_html").alias("msg_html"))


def type_labels(t: Tables) -> DataFrame:
    return options(t.option_value, config.GROUP_CONTRIBUTION_TYPE).select(
        F.col("value").alias("_type_code"), F.col("label").alias("type_label"))


def donation_title(short: Column, amount: Column) -> Column:
    """Letter title by short type label and amount."""
    return (F.when(short.isin("Corporate Sponsorship", "California"), F.lit("Fulfillment: Corporate"))
            .when(short == "Public Lands Initiative", F.lit("Fulfillment: Public Lands"))
            .when(amount >= config.MAJOR_GIFT, F.lit("Fulfillment: Major Donor"))
            .otherwise(F.lit("Fulfillment: Standard Donation")))


def membership_title(type_id: Column, region: Column) -> Column:
    """Welcome letter title by membership type and the payment's normalised region."""
    indiv = type_id.isin(*config.INDIVIDUAL_OR_FAMILY)
    return (F.when(indiv & (region == config.AFFILIATE_REGION), F.lit("Fulfillment: Affiliate Individual"))
            .when(indiv, F.lit("Fulfillment: Individual Membership"))
            .when(type_id.isin(2, 3, 9), F.lit("Fulfillment: Patroller"))
            .when(type_id == 8, F.lit("Fulfillment: Corporate Membership"))
            .when(type_id.isin(4, 7, 10), F.lit("Fulfillment: Club Membership")))


def letter_recipients(t: Tables, only: DataFrame, today: dt.date) -> DataFrame:
    """Whom and where to write to, for the ``contact_id`` values of ``only``.

    Organisations are greeted by the person chosen for them, and people by their own first name.  The address is
    the contact's own or, without a street, the one borrowed from an employee.
    """
    org = organization_contact(t, today, only=only).select(
        F.col("organization_id").alias("contact_id"), F.col("first_name").alias("_fn"), F.col("last_name").alias("_ln"),
        F.col("email").alias("_person_email"))
    mail = primary_email(restrict_to(t.email, "contact_id", only)).select("contact_id", "email")
    people = restrict_to(t.contact, "id", only).select(F.col("id").alias("contact_id"), "display_name", "first_name", "contact_type")
    rows = (people.join(mailing_address(t, only), "contact_id", "left").join(country_labels(t), "country_id", "left")
            .join(org, "contact_id", "left").join(mail, "contact_id", "left"))
    is_org = F.col("contact_type") == "Organization"
    named = F.col("_fn").isNotNull() | F.col("_ln").isNotNull()
    return rows.select(
        "contact_id", "display_name",
        address_block(F.col("display_name"), F.col("street_address"), F.col("supplemental_address_1"), F.col("city"),
                      F.col("state_province"), F.col("postal_code"), F.col("postal_code_suffix"), F.col("country")).alias("address_block"),
        F.when(is_org, F.col("_fn")).otherwise(F.col("first_name")).alias("greeting_name"),
        F.when(is_org & named, F.concat_ws(" ", "_fn", "_ln")).alias("contact_person"),
        F.coalesce(nonblank_or_null(F.col("_person_email")), F.col("email")).alias("email"))


def gift_details(t: Tables, payments: DataFrame) -> DataFrame:
    """``payments`` (contribution_id, gift) with the gift's name, SKU and, from the payment's own row, its option."""
    ids = payments.select("contribution_id")
    chosen = t.contribution_product.join(ids, "contribution_id", "left_semi").groupBy(
        "contribution_id", F.col("product_id").alias("gift")).agg(F.min("product_option").alias("product_option"))
    goods = F.broadcast(t.product.select(F.col("id").alias("gift"), F.col("name").alias("gift_name"), "sku"))
    given = F.col("gift") != 0
    return payments.join(chosen, ["contribution_id", "gift"], "left").join(goods, "gift", "left").select(
        *payments.columns, *[F.when(given, F.col(c)).alias(c) for c in ("gift_name", "product_option", "sku")])


def donation_contents(t: Tables, queue: DataFrame, today: dt.date) -> DataFrame:
    """What a thank-you letter prints besides its body, for every payment of an in-house donation queue."""
    labels = short_type_labels(t).select(F.col("code").alias("contribution_type_id"), F.col("short_label").alias("fund"))
    return (gift_details(t, queue).join(F.broadcast(labels), "contribution_type_id", "left")
            .join(letter_recipients(t, queue, today), "contact_id", "left")
            .withColumn("paid_on", print_date(F.col("receive_date"))))


def render_letter(body: Column, notes: list[Column]) -> Column:
    """Mail merge of one letter: address, contact person, the ``notes`` that are not null, and the body with its greeting."""
    line = lambda kind, text: F.concat(F.lit(f'<p class="{kind}">'), text, F.lit("</p>"))
    address = F.replace(escape_html(F.coalesce("address_block", F.lit(""))), F.lit("\n"), F.lit("<br/>"))
    person = F.concat(F.lit("Attention: "), F.col("contact_person"))
    greeting = F.coalesce("greeting_name", "display_name", F.lit(config.DEFAULT_GREETING))
    return F.concat_ws("", F.lit('<div class="letter">'), line("address", address), line("person", escape_html(person)),
                       *[line("receipt", escape_html(note)) for note in notes],
                       F.replace(body, F.lit("{greeting}"), escape_html(greeting)), F.lit("</div>"))


def gift_note() -> Column:
    """The line that names the gift and its option; null without a gift."""
    option = F.concat(F.lit(" ("), nonblank_or_null(F.trim("product_option")), F.lit(")"))
    return F.concat(F.lit("Gift: "), F.col("gift_name"), F.coalesce(option, F.lit("")))


def _numbered(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order``, numbered 1.. (a distributed top-k, then a window over <= n rows).

    The batch is written once to the shared checkpoint folder: its lookups and the stamp that marks
    it all read the same rows without selecting them again.
    """
    checkpoint_root(df.sparkSession)
    top = df.orderBy(*order).limit(n)
    return top.withColumn("seq", F.row_number().over(Window.orderBy(*order)).cast("int")).checkpoint()


def donation_letters(t: Tables, segment: str, today: dt.date = config.DEFAULT_CLOCK.as_of) -> DataFrame:
    """Print batch of up to 300 thank-you letters for one donation segment, in print order."""
    q = inhouse_donation_queue(t, segment).join(
        type_labels(t), F.col("contribution_type_id").cast("string") == F.col("_type_code"), "left")
    q = q.withColumn("template_title", donation_title(short_type_label(F.col("type_label")), F.col("total_amount")))
    tpl = F.broadcast(fulfilment_templates(t).withColumnRenamed("msg_title", "template_title"))
    q = q.join(tpl, "template_title")
    batch = _numbered(q, [F.col("gift").asc(), F.col("total_amount").asc(), F.col("contribution_id").asc()],
                      DONATION_BATCH)
    receipt = F.concat(F.lit("Received "), F.col("paid_on"), F.lit(": $"), F.col("total_amount").cast("string"),
                       F.coalesce(F.concat(F.lit(", "), F.col("fund")), F.lit("")))
    return donation_contents(t, batch, today).select(
        "segment", "seq", "contribution_id", "contact_id", "template_id", "template_title",
        render_letter(F.col("msg_html"), [receipt, gift_note()]).alias("html"))


def membership_letters(t: Tables, segment: str, today: dt.date = config.DEFAULT_CLOCK.as_of) -> DataFrame:
    """Up to 200 oldest pending dues per segment ('i' in-house, 'p' patrol) with their welcome letter."""
    q = inhouse_dues_queue(t) if segment == "i" else patrol_dues_queue(t)
    q = _numbered(q.select("contribution_id", "contact_id", "receive_date", "total_amount"),
                  [F.col("receive_date").asc(), F.col("contribution_id").asc()], DUES_BATCH)
    # Lookups are limited to the batch (at most a few hundred payments) before they aggregate.
    ids = q.select("contribution_id")
    bridge = t.membership_payment.join(ids, "contribution_id", "left_semi") \
        .groupBy("contribution_id").agg(F.max("membership_id").alias("_mid"))
    m = t.membership.select(F.col("id").alias("_mid"), F.col("contact_id").alias("_mcontact"), "membership_type_id",
                            "end_date").join(bridge.select("_mid"), "_mid", "left_semi")
    payments = t.contribution.select("id", "region").join(ids.withColumnRenamed("contribution_id", "id"), "id", "left_semi")
    regions = distinct_payments(payments).select(
        F.col("id").alias("contribution_id"), normalize_region(F.col("region")).alias("region"))
    out = q.join(bridge, "contribution_id", "left").join(m, "_mid", "left").join(regions, "contribution_id", "left")
    same = F.col("_mcontact") == F.col("contact_id")
    out = out.withColumn("membership_id", F.when(same, F.col("_mid"))) \
        .withColumn("template_title", F.when(same, membership_title(F.col("membership_type_id"), F.col("region"))))
    tpl = F.broadcast(fulfilment_templates(t).withColumnRenamed("msg_title", "template_title"))
    gifts = t.contribution_product.join(ids, "contribution_id", "left_semi").groupBy("contribution_id").agg(F.min("product_id").alias("gift"))
    out = out.join(tpl, "template_title", "left").join(letter_recipients(t, q, today), "contact_id", "left") \
        .join(gift_details(t, gifts), "contribution_id", "left")
    card = F.concat(F.lit("Member card: valid through "), F.coalesce(F.date_format("end_date", "MM/dd/yyyy"), F.lit("")))
    html = F.when(F.col("template_id").isNotNull(), render_letter(F.col("msg_html"), [card, gift_note()]))
    return out.select(F.lit(segment).alias("segment"), "seq", "contribution_id", "contact_id", "membership_id",
                      "region", "template_id", html.alias("html"))


def mark_thanked(contribution: DataFrame, batch_ids: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Next contribution version: the batch stamped with the run time, existing stamps never changed."""
    hit = batch_ids.select(F.col("contribution_id").alias("id")).distinct().withColumn("_hit", F.lit(True))
    out = contribution.join(hit, "id", "left")
    stamp = F.coalesce(F.col("thankyou_date"), F.when(F.col("_hit"), wall_clock(run_ts)))
    return out.select(*[stamp.alias(c) if c == "thankyou_date" else F.col(c) for c in contribution.columns])


def stamped_payments(t: Tables, batch: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """One changed row per payment of a batch (``contribution_id``): stamped now, earlier stamps kept."""
    ids = batch.select(F.col("contribution_id").alias("id")).distinct()
    return mark_thanked(distinct_payments(t.contribution.join(ids, "id", "left_semi")), batch, run_ts)


def contribution_detail(t: Tables) -> DataFrame:
    """Each payment with its type labels, each gift row with product name and SKU, and its share."""
    pay = distinct_payments(t.contribution.select("id", "contact_id", "contribution_type_id", "total_amount",
                                                  "region", "chapter"))
    cp = t.contribution_product.select(F.col("contribution_id").alias("id"), "product_id", "product_option")
    prod = F.broadcast(t.product.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"), "sku"))
    out = pay.join(cp, "id", "left").join(prod, "product_id", "left") \
        .join(type_labels(t), F.col("contribution_type_id").cast("string") == F.col("_type_code"), "left")
    return out.select(F.col("id").alias("contribution_id"), "contact_id", "type_label",
                      short_type_label(F.col("type_label")).alias("short_label"), "total_amount", "product_id",
                      "product_name", "product_option", "sku", "region", "chapter")


def short_type_labels(t: Tables) -> DataFrame:
    """Short and vendor labels of every contribution type."""
    return t.option_value.filter(F.col("option_group_id") == config.GROUP_CONTRIBUTION_TYPE).select(
        F.col("value").try_cast("int").alias("code"), "label", short_type_label(F.col("label")).alias("short_label"),
        vendor_label(F.col("label")).alias("vendor_label"))


def payment_region_normalization(t: Tables) -> DataFrame:
    """Normalised label of every region spelling found on payments, with the payments carrying it."""
    return t.contribution.groupBy("region").agg(F.count_distinct("id").alias("payments")).select(
        "region", normalize_region(F.col("region")).alias("normalized"), "payments")


def gift_stock_report(t: Tables, since: dt.datetime) -> DataFrame:
    """Gifts owed and sent for payments received after ``since``, per name, SKU, option and state."""
    recent = t.contribution.filter(F.col("receive_date") > wall_clock(since)).select(
        F.col("id").alias("contribution_id"))
    cp = t.contribution_product.join(recent, "contribution_id", "left_semi")
    prod = F.broadcast(t.product.filter(F.col("name").isNotNull() & ~F.col("name").startswith("No Gift"))
                       .select(F.col("id").alias("product_id"), "name", "sku"))
    rows = cp.join(prod, "product_id")
    return rows.groupBy(
        "name", F.coalesce(F.col("sku"), F.lit("")).alias("sku"),
        F.coalesce(F.col("product_option"), F.lit("")).alias("product_option"),
        F.when(F.col("fulfilled_date").isNotNull(), F.lit("Yes")).otherwise(F.lit("No")).alias("fulfilled"),
    ).agg(F.count(F.lit(1)).alias("quantity")).select("quantity", "name", "sku", "product_option", "fulfilled")


def amount_level_lists(t: Tables) -> DataFrame:
    """Each distinct wrapped amount level decoded to its list and encoded back."""
    grouped = t.contribution.filter(F.col("amount_level").isNotNull()).groupBy("amount_level").agg(
        F.count_distinct("id").alias("payments"))
    levels = decode_list(F.col("amount_level"))
    return grouped.select("amount_level", levels.alias("levels"), encode_list(levels).alias("encoded"), "payments")
