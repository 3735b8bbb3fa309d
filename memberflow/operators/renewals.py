"""Renewal notices and reminder e-mails: who is due, in which expiry segment, with which template.

All segments of a job are computed in one scan with a ``when`` chain over literal date bounds, so a
full run costs one plan instead of one job per segment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import shift_clamped, shift_overflow, wall_clock
from memberflow.functions.text import not_blank
from memberflow.operators.contacts import primary_address, primary_email
from memberflow.operators.memberships import drop_superseded, renewable
from memberflow.sources.tables import Tables, options


def postal_windows(as_of: dt.date) -> list[tuple[str, dt.date, dt.date]]:
    """Half-open ``[start, end)`` end-date windows of the six postal segments (overflow months)."""
    def o(n):
        return shift_overflow(as_of, n)
    return [("a", o(1), o(2)), ("b", as_of, o(1)), ("c", o(-2), as_of), ("d", o(-6), o(-2)),
            ("s", o(-12), o(-6)), ("l", o(-18), o(-12))]


def email_windows(as_of: dt.date) -> list[tuple[str, dt.date, dt.date, tuple]]:
    """Renewal and lapsed reminder windows (clamped months) with their membership types."""
    def c(n):
        return shift_clamped(as_of, n)
    return [("r", c(-2), c(2), config.EMAIL_RENEWAL_TYPES), ("l", c(-18), c(-6), config.LAPSED_EMAIL_TYPES)]


def certification_windows(as_of: dt.date) -> list[tuple[str, dt.date, dt.date, tuple]]:
    """Certification windows; a certification that ended yesterday is in neither."""
    return [("r", as_of, shift_clamped(as_of, 2), config.CERTIFICATION_TYPES),
            ("l", shift_clamped(as_of, -2), as_of - dt.timedelta(days=1), config.CERTIFICATION_TYPES)]


def segment_of(end_date: Column, windows) -> Column:
    """The first window whose half-open range holds the date; NULL when none does."""
    out = None
    for w in windows:
        name, lo, hi = w[0], w[1], w[2]
        cond = (end_date >= F.lit(lo)) & (end_date < F.lit(hi))
        if len(w) > 3:
            cond = cond & F.col("membership_type_id").isin(*w[3])
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def renewal_ok_contacts(t: Tables, postal: bool) -> DataFrame:
    """Contacts that accept renewal notices by post (or by e-mail)."""
    c = t.contact.filter(~F.col("is_deleted") & (F.col("send_renewals").isNull() | F.col("send_renewals")))
    if postal:
        c = c.filter(F.col("do_not_mail") == F.lit(False))
    else:
        c = c.filter(~F.col("is_deceased") & ~F.col("do_not_email"))
    return c


def us_street_address(t: Tables) -> DataFrame:
    """Lowest-id primary US address with a street, per contact."""
    return primary_address(t.address, (F.col("country_id") == config.US) & not_blank(F.col("street_address")))


def postal_renewal_segments(t: Tables, as_of: dt.date) -> DataFrame:
    """Memberships due a postal renewal notice, each with its expiry segment."""
    m = renewable(t.membership, config.POSTAL_RENEWAL_TYPES).withColumn(
        "segment", segment_of(F.col("end_date"), postal_windows(as_of))).filter(F.col("segment").isNotNull())
    ok = renewal_ok_contacts(t, postal=True).select(F.col("id").alias("contact_id"))
    addressed = us_street_address(t).select("contact_id")
    m = m.join(ok, "contact_id", "left_semi").join(addressed, "contact_id", "left_semi")
    m = drop_superseded(m, t.membership)
    return m.select(F.col("id").alias("membership_id"), "contact_id", "membership_type_id", "end_date", "segment")


def email_template(segment: Column, type_id: Column, contact_region: Column) -> Column:
    """Reminder template id by segment, membership type and the contact's region."""
    affiliate = F.lower(F.trim(contact_region)) == F.lit(config.AFFILIATE_REGION.lower())
    indiv = type_id.isin(*config.INDIVIDUAL_OR_FAMILY)
    renewal = (F.when(indiv & F.coalesce(affiliate, F.lit(False)), 12).when(indiv, 9)
               .when(type_id.isin(2, 3), 27).when(type_id == 9, 30).when(type_id == 8, 32)
               .when(type_id.isin(7, 10), 11).when(type_id == 4, 10))
    return F.when(segment == "r", renewal).when(segment == "l", F.lit(14)).cast("int")


def _reminder_candidates(t: Tables, windows, postal_country_test: bool, suppress: bool) -> DataFrame:
    m = t.membership.filter(~F.col("status_id").isin(*config.NO_NOTICE_STATUSES)
                            & F.col("owner_membership_id").isNull()
                            & ~F.coalesce(F.col("is_test"), F.lit(False)))
    m = m.withColumn("segment", segment_of(F.col("end_date"), windows)).filter(F.col("segment").isNotNull())
    ok = renewal_ok_contacts(t, postal=False).select(F.col("id").alias("contact_id"), F.col("region").alias("_cregion"))
    m = m.join(ok, "contact_id")
    if postal_country_test:
        known = t.address.filter(F.col("is_primary") & F.col("country_id").isNotNull()
                                 & (F.col("country_id") != config.CANADA)).select("contact_id")
        m = m.join(known, "contact_id", "left_semi")
    if suppress:
        m = drop_superseded(m, t.membership)
    return m


def _with_email(t: Tables, m: DataFrame) -> DataFrame:
    mail = primary_email(t.email).select("contact_id", "email")
    return m.join(mail, "contact_id", "left")


def _type_labels(t: Tables) -> DataFrame:
    return options(t.option_value, config.GROUP_MEMBERSHIP_TYPE).select(
        F.col("value").alias("_tv"), F.col("label").alias("membership_type"))


def email_renewal_outbox(t: Tables, as_of: dt.date, processed_only: bool = False) -> DataFrame:
    """Renewal and lapsed reminder e-mails due on the run date, with their template ids."""
    m = _with_email(t, _reminder_candidates(t, email_windows(as_of), postal_country_test=True, suppress=True))
    if processed_only:
        return m
    return email_outbox_from(t, m)


def email_outbox_from(t: Tables, processed: DataFrame) -> DataFrame:
    """The reminders to send among processed memberships: those with an e-mail, with the template."""
    m = processed.filter(F.col("email").isNotNull()).join(
        _type_labels(t), F.col("membership_type_id").cast("string") == F.col("_tv"), "left")
    return m.select(
        F.col("id").alias("membership_id"), "contact_id", "segment", "email",
        email_template(F.col("segment"), F.col("membership_type_id"), F.col("_cregion")).alias("template_id"),
        "status_id", "membership_type_id", "membership_type", "join_date", "start_date", "end_date",
        "reminder_date", "source")


def certification_renewal_outbox(t: Tables, as_of: dt.date, processed_only: bool = False) -> DataFrame:
    """Certification renewal and lapsed reminders, in any country and without rival suppression."""
    m = _with_email(t, _reminder_candidates(t, certification_windows(as_of), postal_country_test=False,
                                            suppress=False))
    if processed_only:
        return m
    m = m.filter(F.col("email").isNotNull()).join(
        _type_labels(t), F.col("membership_type_id").cast("string") == F.col("_tv"), "left")
    return m.select(
        F.col("id").alias("membership_id"), "contact_id", "segment", "email",
        F.when(F.col("segment") == "r", 232).otherwise(233).cast("int").alias("template_id"),
        "membership_type", "end_date")


def reminder_run_counts(t: Tables, as_of: dt.date) -> DataFrame:
    """Memberships processed, skipped for want of an e-mail, and sent, per job and segment."""
    jobs = [("membership", email_renewal_outbox(t, as_of, processed_only=True)),
            ("certification", certification_renewal_outbox(t, as_of, processed_only=True))]
    return run_counts(t, jobs)


def run_counts(t: Tables, jobs: list[tuple[str, DataFrame]]) -> DataFrame:
    """Processed, no-e-mail and sent counts per (job, segment) from each job's processed rows; every
    job has a row for both segments, zero when nothing was processed."""
    counted = None
    for job, m in jobs:
        c = m.groupBy("segment").agg(F.count(F.lit(1)).alias("processed"),
                                     F.count_if(F.col("email").isNull()).alias("no_email")) \
            .withColumn("job", F.lit(job))
        counted = c if counted is None else counted.unionByName(c)
    keys = t.spark.createDataFrame([(j, s) for j, _ in jobs for s in ("r", "l")], "job string, segment string")
    out = keys.join(counted, ["job", "segment"], "left")
    processed = F.coalesce(F.col("processed"), F.lit(0)).cast("bigint")
    no_email = F.coalesce(F.col("no_email"), F.lit(0)).cast("bigint")
    return out.select("job", "segment", processed.alias("processed"), no_email.alias("no_email"),
                      (processed - no_email).alias("sent"))


def reminder_activities(outbox: DataFrame, run_ts: dt.datetime, id_base: int = 0, job_code: int = 0) -> DataFrame:
    """One completed activity per reminder in the outbox.

    Ids derive from membership, run day, job and segment: runs of different days never share one, and a
    rerun on the same day gives the same ids without any global numbering pass.
    """
    day = (run_ts.date() - dt.date(1970, 1, 1)).days  # below 2 ** 16 until the year 2149
    seg_code = F.when(F.col("segment") == "r", 0).otherwise(1)
    return outbox.select(
        (F.lit(id_base) + F.col("membership_id") * (1 << 18) + F.lit(day * 4 + job_code * 2) + seg_code).cast("bigint").alias("activity_id"),
        F.col("membership_id").alias("source_record_id"),
        F.col("contact_id").alias("source_contact_id"),
        F.concat(F.col("membership_type"), F.lit(", End Date - "), F.date_format("end_date", "yyyy-MM-dd")).alias("subject"),
        F.lit(config.REMINDER_ACTIVITY_TYPE).cast("int").alias("activity_type_id"),
        F.lit("Completed").alias("status"),
        wall_clock(run_ts).alias("activity_date_time"),
    )


def log_reminders(activity: DataFrame | None, outbox: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Next version of the activity table: existing rows plus the reminders not yet logged."""
    new = reminder_activities(outbox, run_ts)
    if activity is None:
        return new
    return activity.unionByName(new.join(activity.select("activity_id"), "activity_id", "left_anti"))
