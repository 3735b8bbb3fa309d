"""Contact-level lookups: primary address and e-mail, profiles, mailability and addressees.

Every "first" or "last" child row is chosen with a grouped ``min``/``max`` over a struct that leads
with the ordering key.  That is a partial (map-side) aggregate, so a contact with very many child rows
is reduced before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.text import address_block, blank, not_blank
from memberflow.sources.tables import Tables, options

ADDRESS_FIELDS = ("street_address", "supplemental_address_1", "city", "state_province", "postal_code",
                  "postal_code_suffix", "country_id")


def first_row_per(df: DataFrame, key: str, order: str, fields: list[str], prefix: str = "") -> DataFrame:
    """One row per ``key``: the fields of the row with the lowest ``order`` value."""
    best = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in fields])).alias("_b")
    out = df.groupBy(key).agg(best)
    return out.select(key, *[F.col(f"_b.{c}").alias(prefix + c) for c in fields])


def primary_address(address: DataFrame, where=None) -> DataFrame:
    """Lowest-id primary address per contact (optionally among rows meeting ``where``)."""
    rows = address.filter(F.col("is_primary"))
    if where is not None:
        rows = rows.filter(where)
    return first_row_per(rows, "contact_id", "id", ["id", *ADDRESS_FIELDS]).withColumnRenamed("id", "address_id")


def primary_email(email: DataFrame) -> DataFrame:
    """Lowest-id primary e-mail row per contact; ``email`` may still be NULL on that row."""
    rows = email.filter(F.col("is_primary"))
    return first_row_per(rows, "contact_id", "id", ["id", "email"]).withColumnRenamed("id", "email_id")


def contact_profile(t: Tables) -> DataFrame:
    """Each contact with its primary address, primary e-mail, employer name, region and chapters."""
    c = t.contact.alias("c")
    employer = t.contact.select(F.col("id").alias("employer_id"), F.col("organization_name").alias("employer_name"))
    addr = primary_address(t.address)
    mail = primary_email(t.email)
    out = (c.join(addr, F.col("c.id") == addr.contact_id, "left").drop(addr.contact_id)
           .join(mail, F.col("c.id") == mail.contact_id, "left").drop(mail.contact_id)
           .join(employer, "employer_id", "left"))
    return out.select(
        F.col("id").alias("contact_id"), "contact_type", "display_name", "first_name", "last_name",
        "organization_name", "address_id", "street_address", "city", "state_province", "postal_code",
        "country_id", "email", "employer_name", "region", "chapters",
    )


def mailable_contacts(t: Tables) -> DataFrame:
    """Contacts that may get postal mail, with their lowest-id primary address that has a street.

    ``do_not_mail`` must be false; NULL fails as in SQL.  There is no deceased test.
    """
    addr = primary_address(t.address, not_blank(F.col("street_address")))
    ok = t.contact.filter(~F.col("is_deleted") & (F.col("do_not_mail") == F.lit(False))).select(F.col("id").alias("contact_id"))
    return ok.join(addr, "contact_id").select("contact_id", "address_id", "country_id")


def emailable_contacts(t: Tables) -> DataFrame:
    """Contacts that may get e-mail, with the address to use or the reason they are skipped."""
    ok = t.contact.filter(~F.col("is_deleted") & ~F.col("is_deceased") & ~F.col("do_not_email"))
    mail = primary_email(t.email)
    out = ok.select(F.col("id").alias("contact_id")).join(mail, "contact_id", "left")
    return out.select(
        "contact_id", "email",
        F.when(F.col("email").isNotNull(), F.lit("sent")).otherwise(F.lit("no_email")).alias("outcome"),
    )


def restrict_to(df: DataFrame, column: str, only: DataFrame | None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of the ``contact_id`` values of ``only`` (all when None).

    Lookups made for a mailing run only the contacts being mailed; the semi join comes first so the
    lookups' own joins and aggregates never touch the rest of a large contact table.
    """
    if only is None:
        return df
    keys = only.select(F.col("contact_id").alias("_only_id")).distinct()
    return df.join(keys, df[column] == keys["_only_id"], "left_semi")


def organization_contact(t: Tables, today: dt.date, default_first_name: str = config.DEFAULT_GREETING,
                         skip_deleted: bool = True, only: DataFrame | None = None) -> DataFrame:
    """The person to address for every organisation: primary contact, else employee, else a greeting.

    Relationships count when active and open (no end date, or ending today or later).  Among primary
    contacts (type 17) the lowest person id wins and no e-mail is given; otherwise among employees
    (type 4) whose person exists and is not deleted, the lowest person id wins, with that person's
    primary e-mail.  ``only`` limits the answer to the organisations among its ``contact_id`` values.
    """
    rel = restrict_to(t.relationship, "contact_id_b", only).filter(
        F.col("is_active") & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(today)))
        & F.col("relationship_type_id").isin(config.REL_PRIMARY_CONTACT, config.REL_EMPLOYEE)
    )
    people = t.contact.select(F.col("id").alias("contact_id_a"), F.col("is_deleted").alias("_del"),
                              F.col("first_name").alias("_fn"), F.col("last_name").alias("_ln"))
    rel = rel.join(people, "contact_id_a", "left")
    is_primary_rel = F.col("relationship_type_id") == config.REL_PRIMARY_CONTACT
    person_ok = F.col("_del").isNotNull() & (~F.col("_del") if skip_deleted else F.lit(True))
    rel = rel.filter(is_primary_rel | person_ok)
    # Priority 0 for primary contacts, 1 for employees; the smallest (priority, person) wins.
    choice = rel.groupBy("contact_id_b").agg(
        F.min(F.struct(F.when(is_primary_rel, 0).otherwise(1).alias("prio"), F.col("contact_id_a").alias("pid"),
                       F.col("_fn").alias("fn"), F.col("_ln").alias("ln"))).alias("ch"))
    mail = primary_email(t.email).select(F.col("contact_id").alias("_pid"), F.col("email").alias("_pe"))
    orgs = restrict_to(t.contact, "id", only).filter(F.col("contact_type") == "Organization") \
        .select(F.col("id").alias("organization_id"))
    out = (orgs.join(choice, orgs.organization_id == choice.contact_id_b, "left")
           .join(mail, F.col("ch.pid") == mail._pid, "left"))
    via = F.when(F.col("ch.prio") == 0, F.lit("primary_contact")).when(F.col("ch.prio") == 1, F.lit("employee")) \
        .otherwise(F.lit("default"))
    return out.select(
        "organization_id",
        F.col("ch.pid").alias("person_id"),
        F.when(F.col("ch").isNull(), F.lit(default_first_name)).otherwise(F.col("ch.fn")).alias("first_name"),
        F.col("ch.ln").alias("last_name"),
        F.when(F.col("ch.prio") == 1, F.col("_pe")).alias("email"),
        via.alias("via"),
    )


def employee_address_fallback(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """For contacts with no usable street, the whole primary address of their highest-id employee
    whose primary address has a state.  ``only`` limits the answer to its ``contact_id`` values."""
    first_primary = primary_address(t.address)
    contacts = restrict_to(t.contact, "id", only).select(F.col("id").alias("contact_id"))
    own = first_primary if only is None else primary_address(restrict_to(t.address, "contact_id", only))
    needs = contacts.join(own, "contact_id", "left").filter(blank(F.col("street_address"))).select("contact_id")
    employees = t.contact.filter(F.col("employer_id").isNotNull()).select(
        F.col("id").alias("employee_id"), F.col("employer_id").alias("contact_id"))
    if only is not None:
        employees = employees.join(needs, "contact_id", "left_semi")
        donors_of = employees.select(F.col("employee_id").alias("contact_id"))
        first_primary = primary_address(restrict_to(t.address, "contact_id", donors_of))
    donor_addr = first_primary.filter(F.col("state_province").isNotNull()) \
        .withColumnRenamed("contact_id", "employee_id")
    donors = employees.join(donor_addr, "employee_id")
    best = donors.groupBy("contact_id").agg(
        F.max(F.struct("employee_id", "address_id", *ADDRESS_FIELDS)).alias("b"))
    return needs.join(best, "contact_id").select(
        "contact_id", "b.employee_id", "b.address_id", *[f"b.{c}" for c in ADDRESS_FIELDS])


def mailing_address(t: Tables, only: DataFrame | None = None) -> DataFrame:
    """Each contact's primary address, or an employee's whole address when its street is blank.

    ``only`` (a frame with ``contact_id``) limits the work to the contacts being mailed.
    """
    own = primary_address(restrict_to(t.address, "contact_id", only))
    fallback = employee_address_fallback(t, only).drop("employee_id")
    contacts = restrict_to(t.contact, "id", only).select(F.col("id").alias("contact_id"))
    joined = contacts.join(own, "contact_id", "left").join(
        fallback.select("contact_id", *[F.col(c).alias("_f_" + c) for c in fallback.columns if c != "contact_id"]),
        "contact_id", "left")
    use_fb = blank(F.col("street_address")) & F.col("_f_address_id").isNotNull()
    cols = ["address_id", *ADDRESS_FIELDS]
    return joined.select("contact_id", *[F.when(use_fb, F.col("_f_" + c)).otherwise(F.col(c)).alias(c) for c in cols])


def country_labels(t: Tables) -> DataFrame:
    """Country names by code: country_id, country."""
    return options(t.option_value, config.GROUP_COUNTRY).select(
        F.col("value").try_cast("int").alias("country_id"), F.col("label").alias("country"))


def address_blocks(t: Tables) -> DataFrame:
    """Printable address block per contact with a primary address."""
    countries = options(t.option_value, config.GROUP_COUNTRY).select(
        F.col("value").alias("_cv"), F.col("label").alias("country"))
    addr = primary_address(t.address)
    out = addr.join(t.contact.select(F.col("id").alias("contact_id"), "display_name"), "contact_id", "left") \
        .join(countries, F.col("country_id").cast("string") == F.col("_cv"), "left")
    return out.select("contact_id", "address_id", address_block(
        F.col("display_name"), F.col("street_address"), F.col("supplemental_address_1"), F.col("city"),
        F.col("state_province"), F.col("postal_code"), F.col("postal_code_suffix"), F.col("country")).alias("block"))
