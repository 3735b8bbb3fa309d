"""Renewal jobs over a folder of CRM tables: postal segments, reminder outboxes and their logs.

Each function takes the Spark session and the folder holding the tables, plus the run parameters,
and returns a lazy DataFrame.  Nothing is written unless a sink is called on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from memberflow import config
from memberflow.functions.dates import wall_clock
from memberflow.operators import memberships as ms
from memberflow.operators import renewals as rn
from memberflow.session import checkpoint_root, work_dir
from memberflow.sinks import files
from memberflow.sources.tables import Tables

AS_OF = config.DEFAULT_CLOCK.as_of
RUN_TS = config.DEFAULT_CLOCK.run_ts


def postal_renewal_segments(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Memberships due a postal renewal notice on ``as_of``, with their expiry segment a/b/c/d/s/l."""
    return rn.postal_renewal_segments(Tables(spark, tables_dir), as_of)


def renewable_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships eligible for any renewal notice (type listed, live status, not inherited)."""
    m = ms.renewable(Tables(spark, tables_dir).membership, config.POSTAL_RENEWAL_TYPES)
    return m.select("id", "contact_id", "membership_type_id", "status_id", "end_date")


def superseded_memberships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memberships whose notice is suppressed by a later-ending rival of the same contact."""
    return ms.superseded_memberships(Tables(spark, tables_dir).membership)


def surviving_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-ending membership per contact and type."""
    return ms.surviving_membership(Tables(spark, tables_dir).membership)


def membership_date_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and date span of each contact's memberships per type."""
    return ms.date_envelope(Tables(spark, tables_dir).membership)


def inherited_membership_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inherited memberships whose end date drifted from the owner's."""
    return ms.inherited_drift(Tables(spark, tables_dir).membership)


def repair_inherited_memberships(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Repaired values for drifted inherited memberships (owner's end date, repaired status).

    The repaired membership table is written as a new version below ``out_dir``.
    """
    membership = Tables(spark, tables_dir).membership
    files.write_table_version(ms.apply_inherited_repair(membership),
                              f"{out_dir or work_dir(spark, 'inherited-repair')}/membership")
    return ms.repair_inherited(membership)


def last_payment_per_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest-id payment of each membership with its amount level, region and chapter."""
    return ms.last_payment_per_membership(Tables(spark, tables_dir))


def latest_membership_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most recent payment amount per contact and membership type."""
    return ms.latest_membership_payment(Tables(spark, tables_dir))


def _send(spark: SparkSession, outbox: DataFrame, name: str, run_ts: dt.datetime, job_code: int,
          out_dir: str | None) -> str:
    """Append one completed activity per reminder sent, unless this day's run has logged it already; returns the run folder."""
    base = out_dir or work_dir(spark, name)
    files.append_new_rows(rn.reminder_activities(outbox, run_ts, job_code=job_code), f"{base}/activity", "activity_id")
    return base


def email_renewal_outbox(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                         run_ts: dt.datetime = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Renewal (r) and lapsed (l) reminder e-mails due on ``as_of``.

    Below ``out_dir`` the run appends one activity per reminder sent and records the processed,
    no-e-mail and sent counts of each segment.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    processed = rn.email_renewal_outbox(t, as_of, processed_only=True).checkpoint()
    outbox = rn.email_outbox_from(t, processed).checkpoint()
    base = _send(spark, outbox, "email-reminders", run_ts, 0, out_dir)
    counts = rn.run_counts(t, [("membership", processed)])
    files.append_run_summary(counts.withColumn("run_ts", wall_clock(run_ts)), f"{base}/runs")
    return outbox


def certification_renewal_outbox(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                                 run_ts: dt.datetime = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Certification renewal and lapsed reminders due on ``as_of``; one activity is appended per
    reminder sent below ``out_dir``."""
    checkpoint_root(spark)
    outbox = rn.certification_renewal_outbox(Tables(spark, tables_dir), as_of).checkpoint()
    _send(spark, outbox, "certification-reminders", run_ts, 1, out_dir)
    return outbox


def reminder_run_counts(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Processed, no-e-mail and sent counts per reminder job and segment."""
    return rn.reminder_run_counts(Tables(spark, tables_dir), as_of)


def renewal_reminder_activities(spark: SparkSession, tables_dir: str, as_of: dt.date = AS_OF,
                                run_ts: dt.datetime = RUN_TS, out_dir: str | None = None) -> DataFrame:
    """Completed activity rows for every membership reminder in the outbox, appended to the activity
    table below ``out_dir``."""
    checkpoint_root(spark)
    activities = rn.reminder_activities(rn.email_renewal_outbox(Tables(spark, tables_dir), as_of), run_ts).checkpoint()
    files.append_new_rows(activities, f"{out_dir or work_dir(spark, 'reminder-activities')}/activity", "activity_id")
    return activities
