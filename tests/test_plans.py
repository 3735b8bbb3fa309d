"""Physical plans stay distributed: no Cartesian products, nested-loop joins or Python UDFs, and a
window without partition keys only over a bounded input (a top-k batch or a per-bucket count)."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from memberflow.catalog import JOBS
from memberflow.operators import attribution, fulfilment, mailings, merge
from memberflow.sources.tables import Tables

TODAY = dt.date(2013, 3, 31)

# Jobs whose only unpartitioned window runs over at most a print batch (300 or 200 rows) or over
# the per-bucket counts of the id numbering (at most 64 rows).
BOUNDED_GLOBAL_WINDOWS = {"donation_thankyou_letters", "thankyou_stamp", "membership_welcome_letters",
                          "option_value_upsert", "import_tables"}
# Jobs that write files or run streams as part of producing their result.
ACTIVE = {"renewal_mailing_files", "contribution_snapshot", "pending_thanks_stream", "contribution_ingest_stream",
          "export_tables", "import_tables"}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(n for n in JOBS if n not in ACTIVE))
def test_plan_is_distributed(spark, name):
    df = JOBS[name](spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    plan = physical_plan(df)
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    if name not in BOUNDED_GLOBAL_WINDOWS:
        assert not re.search(r"Window \[.*\], \[\], \[", plan), "window without partition keys"


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_lookups_limited_to_mailed_contacts_match_full_lookups(spark, folder):
    import datetime as dt

    from memberflow.operators import contacts, fulfilment, mailings, renewals
    from memberflow.sources.tables import Tables

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    today = dt.date(2013, 3, 31)
    queues = [fulfilment.vendor_dues_queue(t).select("contact_id"),
              renewals.postal_renewal_segments(t, today).select("contact_id")]
    for queue in queues:
        for full, limited in [(mailings.addressees(t, today), mailings.addressees(t, today, queue)),
                              (contacts.mailing_address(t), contacts.mailing_address(t, queue))]:
            expected = full.join(queue.distinct(), "contact_id", "left_semi")
            assert limited.count() == expected.count()
            assert limited.exceptAll(expected.select(*limited.columns)).isEmpty()


def broadcast_scans(plan: str) -> list[str]:
    """The file scans below the broadcasts of a physical plan."""
    found, depth = [], None
    for line in plan.splitlines():
        at = len(line) - len(line.lstrip(" :+-*("))
        if depth is not None and at <= depth:
            depth = None
        if depth is not None and "FileScan" in line:
            found.append(line)
        if depth is None and "BroadcastExchange" in line:
            depth = at
    return found


STEPS = {
    "donation_vendor_feed": lambda t: mailings.donation_vendor_feed(t, TODAY),
    "member_chapter_attribution": attribution.member_chapter_attribution,
    "membership_vendor_feed": lambda t: mailings.membership_vendor_feed(t, TODAY),
    "merge_duplicate_contacts": lambda t: merge.apply_merge(t, owners(t))["contact"],
    "postal_renewal_list": lambda t: mailings.postal_renewal_list(t, TODAY),
    "thankyou_letter_contents": lambda t: fulfilment.donation_contents(t, fulfilment.inhouse_donation_queue(t, "a"), TODAY),
    "vendor_feed_columns": lambda t: mailings.vendor_feed(t, "dues", TODAY),
    "merge_pair_validation": merge.validate_pairs,
    "merge_contact_map": lambda t: merge.validate_pairs(t).filter("status = 'ok'"),
    "move_emails": lambda t: merge.moved_emails(t, owners(t)),
    "merge_memberships": lambda t: merge.merged_memberships(t, owners(t)),
    "merge_memberships_fixed": lambda t: merge.combined_memberships(t, owners(t)),
}


def owners(t):
    """Contacts that are merged into the one before them."""
    return t.contact.select(F.col("id").alias("contact_id"), (F.col("id") - 1).alias("final_contact_id"))


@pytest.mark.parametrize("name", STEPS)
def test_large_tables_are_not_broadcast_for_their_small_files(spark, name):
    """The limit lies between what a few columns of a table take in its file and what they take in memory."""
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "20k")
    try:
        plan = physical_plan(STEPS[name](Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))))
    finally:
        spark.conf.set(limit, before)
    catalogue = r"option_group_id#|[\[,]name#"  # code lists and products are always small
    assert not [scan for scan in broadcast_scans(plan) if not re.search(catalogue, scan)]
