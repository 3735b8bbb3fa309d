"""Sinks and streams: round trips, refusal to overwrite, and restarts without duplicates."""

import datetime as dt
import os
import tempfile
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberflow import schemas
from memberflow.functions.dates import wall_clock
from memberflow.operators import transfer as tr
from memberflow.operators.renewals import reminder_activities
from memberflow.sinks import files
from memberflow.sources.tables import Tables
from memberflow.sources.territory import read_territory
from memberflow.streaming import payments

COLS = ["membership_id", "contact_id", "first_name", "last_name", "end_date"]


def test_mailing_csv_round_trip_with_awkward_names(spark):
    # Names are made up; they carry commas, quotes, a line break and NULLs on purpose.
    rows = [("a", 1, 10, 'Ann "Trail" O\'Neil', "Smith, Jr.", dt.date(2013, 5, 2)),
            ("a", 2, 11, None, "", dt.date(2013, 5, 1)),
            ("b", 3, 12, "Line\nBreak", "Zed", dt.date(2013, 4, 1))]
    df = spark.createDataFrame(rows, "segment string, membership_id bigint, contact_id bigint, first_name string, "
                                     "last_name string, end_date date")
    titles = spark.createDataFrame([("a", "Renewals, segment a"), ("b", 'Segment "b"')], "segment string, title string")
    path = os.path.join(tempfile.mkdtemp(prefix="mailing-"), "out")
    files.write_mailing_csv(df, path, COLS, ["end_date", "contact_id"], titles)
    back = files.read_mailing_csv(spark, path, COLS)
    want = df.select("segment", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in COLS])
    got = back.select("segment", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in COLS])
    assert want.exceptAll(got).count() == 0 and got.exceptAll(want).count() == 0
    text = open(next(os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(path, "segment=a"))
                     for f in fs if f.startswith("part-"))).read().splitlines()
    assert text[0] == '"Renewals, segment a"' and text[1].startswith('"membership_id"')
    assert text[2].startswith('"2"') and text[3].startswith('"1"')
    with pytest.raises(Exception):
        files.write_mailing_csv(df, path, COLS, ["end_date"], titles)


def test_snapshot_refuses_overwrite(spark):
    df = spark.range(10)
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "copy")
    assert files.snapshot(df, path) == (10, 10)
    with pytest.raises(Exception):
        files.snapshot(df, path)


def _payment(i, status=1, thanked=None, day=1):
    return (i, 100 + i, 3, status, None, Decimal("10.00"), dt.datetime(2012, 1, day), thanked, None, None, None, None,
            None, None, None, None, None)


def test_streams_restart_without_duplicates(spark):
    src = tempfile.mkdtemp(prefix="feed-")
    base = tempfile.mkdtemp(prefix="stream-")
    batches = [[_payment(1), _payment(2), _payment(2), _payment(3, status=2)],
               [_payment(4, thanked=dt.datetime(2012, 2, 1)), _payment(1), _payment(5)],
               [_payment(6, day=3), _payment(5), _payment(7)]]
    for i, rows in enumerate(batches[:2]):
        spark.createDataFrame(rows, schemas.CONTRIBUTION).coalesce(1).write.parquet(f"{src}/b{i}")
    glob = f"{src}/*/*.parquet"
    q = payments.start_pending_thanks(spark, glob, f"{base}/pending", f"{base}/ckpt_p", files_per_batch=1)
    payments.run_to_end(q)
    q = payments.start_ingest(spark, glob, f"{base}/landed", f"{base}/ckpt_l", files_per_batch=1)
    payments.run_to_end(q)
    # A stop, new files arriving (a late row and a repeat among them), then a restart from the checkpoint.
    spark.createDataFrame(batches[2], schemas.CONTRIBUTION).coalesce(1).write.parquet(f"{src}/b2")
    payments.run_to_end(payments.start_pending_thanks(spark, glob, f"{base}/pending", f"{base}/ckpt_p", 1))
    payments.run_to_end(payments.start_ingest(spark, glob, f"{base}/landed", f"{base}/ckpt_l", 1))
    pending = sorted(r.contribution_id for r in spark.read.parquet(f"{base}/pending").collect())
    landed = sorted(r.id for r in spark.read.parquet(f"{base}/landed").collect())
    assert pending == [1, 2, 5, 6, 7]
    assert landed == [1, 2, 3, 4, 5, 6, 7]


def test_export_import_round_trip(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "options.xml")
    tr.export_options(t.option_value, path)
    doc = tr.read_export(spark, path)
    assert doc.count() == t.option_value.filter("is_active").select("option_group_id", "label").distinct().count()
    mapping = tr.import_options(t.option_value, doc)
    assert mapping.filter("inserted").count() == 0
    empty = t.option_value.filter("option_group_id <> 45")
    fresh = tr.import_options(empty, doc)
    top = empty.agg(F.max("id")).first()[0]
    new = fresh.filter("inserted")
    assert new.count() == doc.filter("option_group = 45").count()
    assert new.agg(F.min("option_id")).first()[0] == top + 1


def test_territory_layouts(spark):
    base = tempfile.mkdtemp(prefix="territory-")
    # Made-up territory files in the three layouts, with CRLF line ends.
    layouts = {"chapter": "name,acronym,zip,number\r\nRidge,RDG,02045,1\r\nRidge,RDG,02045,2\r\nRidge,RDG,80302,3\r\n",
               "map": "id,name,state,county,zip\r\n1,a,CO,013,80302\r\n2,b,CO,013, 98101\r\n",
               "map_quoted": '"id","name","state","county","zip"\r\n"1","a, b","CO","013","2139"\r\n'}
    for name, text in layouts.items():
        os.makedirs(f"{base}/{name}")
        with open(f"{base}/{name}/t.csv", "w", newline="") as fh:
            fh.write(text)
    got = {name: sorted(r.zip for r in read_territory(spark, f"{base}/{name}", name).collect()) for name in layouts}
    assert got == {"chapter": ["02045", "80302"], "map": ["80302", "98101"], "map_quoted": ["2139"]}


def test_letters_print_in_seq_order(spark):
    rows = [("a", s, f"<p>letter {s}</p>") for s in (3, 1, 2)] + [("c", 1, "<p>only</p>")]
    df = spark.createDataFrame(rows, "segment string, seq int, html string").repartition(3)
    path = os.path.join(tempfile.mkdtemp(prefix="letters-"), "batch")
    files.write_letters(df, path)
    part = next(os.path.join(dp, f) for dp, _, fs in os.walk(os.path.join(path, "segment=a")) for f in fs
                if f.startswith("part-") and os.path.getsize(os.path.join(dp, f)) > 0)
    lines = open(part).read().splitlines()
    assert lines == [f'<section class="page"><p>letter {s}</p></section>' for s in (1, 2, 3)]


def test_gift_report_and_audit_extract_files(spark):
    from memberflow.plans import fulfilment
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    report = fulfilment.gift_stock_report(spark, tables)
    base = tempfile.mkdtemp(prefix="report-")
    files.write_report(report, f"{base}/stock", sep="\t")
    back = spark.read.option("header", True).option("sep", "\t").csv(f"{base}/stock")
    assert back.columns == report.columns and back.count() == report.count()
    summary = spark.createDataFrame([("preview", 3)], "step string, value bigint")
    files.append_run_summary(summary, f"{base}/runs")
    files.append_run_summary(summary, f"{base}/runs")
    assert spark.read.parquet(f"{base}/runs").count() == 2


def test_jobs_write_what_their_runs_require(spark):
    from memberflow.plans import audiences, fulfilment, revenue

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    base = tempfile.mkdtemp(prefix="runs-")

    out = f"{base}/reassign"
    entries = revenue.reassign_chapter_revenue(spark, sf, out_dir=out)
    n = entries.count()
    assert spark.read.parquet(f"{out}/before/contribution").count() == Tables(spark, sf).contribution.count()
    assert spark.read.parquet(f"{out}/contribution_additions").count() == n
    summary = spark.read.parquet(f"{out}/runs").collect()
    assert len(summary) == 1 and summary[0].payments * 2 == n

    out = f"{base}/letters"
    letters = fulfilment.donation_thankyou_letters(spark, sf, out_dir=out)
    pages = spark.read.text(f"{out}/letters")
    assert pages.count() == letters.count()
    stamped = spark.read.parquet(f"{out}/changes/0*/contribution")
    ids = {r.contribution_id for r in letters.select("contribution_id").collect()}
    assert {r.id for r in stamped.select("id").collect()} == ids and stamped.count() == len(ids)
    assert stamped.filter(F.col("thankyou_date").isNull()).count() == 0

    out = f"{base}/stock"
    report = fulfilment.gift_stock_report(spark, sf, out_dir=out)
    back = spark.read.option("header", True).csv(f"{out}/report")
    assert back.columns == report.columns and back.count() == report.count()

    out = f"{base}/newsletter"
    rows = audiences.newsletter_mailing_list(spark, sf, out_dir=out)
    written = files.read_mailing_csv(spark, f"{out}/files", rows.columns, part="file")
    assert written.count() == rows.count()
    classes = {r.file for r in written.select("file").distinct().collect()}
    expected = {f"{r.segment}_{r.country_class}" for r in rows.select("segment", "country_class").distinct().collect()}
    assert classes == expected


def test_merge_run_writes_every_changed_table(spark):
    from memberflow.operators import merge as mg
    from memberflow.plans import dedupe

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="merge-run-")
    moved = dedupe.merge_duplicate_contacts(spark, sf, out_dir=out)
    t = Tables(spark, sf)
    for name in ("email", "relationship", "membership", "membership_payment", "contact"):
        assert spark.read.parquet(f"{out}/{name}").count() == getattr(t, name).count()
    gone = {r.contact_id for r in mg.merge_owner_map(t).collect()}
    written = spark.read.parquet(f"{out}/contribution")
    assert written.count() == t.contribution.count()
    assert written.filter(F.col("contact_id").isin(list(gone))).count() == 0 or not gone
    assert moved.count() == t.contribution.filter(F.col("contact_id").isin(list(gone))).select("id").distinct().count()
    skipped = spark.read.option("header", True).option("sep", "\t").csv(f"{out}/skipped_pairs")
    assert skipped.count() == mg.validate_pairs(t).filter(F.col("status") != "ok").count()


def test_email_reminder_run_appends_activities_and_counts(spark):
    from memberflow import config
    from memberflow.operators import renewals as rn
    from memberflow.plans import renewals

    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="reminders-")
    outbox = renewals.email_renewal_outbox(spark, sf, out_dir=out)
    activities = spark.read.parquet(f"{out}/activity")
    assert activities.count() == outbox.count()
    assert activities.select("activity_id").distinct().count() == outbox.count()
    recorded = {(r.segment, r.processed, r.no_email, r.sent) for r in spark.read.parquet(f"{out}/runs").collect()}
    expected = {(r.segment, r.processed, r.no_email, r.sent) for r in
                rn.reminder_run_counts(Tables(spark, sf), config.DEFAULT_CLOCK.as_of).filter("job = 'membership'").collect()}
    assert recorded == expected


def test_mailing_csv_sorts_numbers_as_numbers(spark):
    df = spark.createDataFrame([("a", 22913), ("a", 2605), ("a", 7)], "segment string, contact_id bigint")
    titles = spark.createDataFrame([("a", "List")], "segment string, title string")
    path = os.path.join(tempfile.mkdtemp(prefix="order-"), "out")
    files.write_mailing_csv(df, path, ["contact_id"], ["contact_id"], titles)
    assert [r.value for r in spark.read.text(path).collect()] == ['"List"', '"contact_id"', '"7"', '"2605"', '"22913"']


def test_reminder_log_over_several_runs(spark):
    outbox = spark.createDataFrame([(1, 5, "r", "Individual", dt.date(2013, 5, 1)), (2, 6, "l", "Family", dt.date(2012, 5, 1))],
                                   "membership_id bigint, contact_id bigint, segment string, membership_type string, end_date date")
    path = os.path.join(tempfile.mkdtemp(prefix="log-"), "activity")
    for day in (dt.datetime(2013, 4, 1, 9), dt.datetime(2013, 5, 1, 9), dt.datetime(2013, 5, 1, 9)):
        files.append_new_rows(reminder_activities(outbox, day), path, "activity_id")
    log = spark.read.parquet(path)
    assert (log.count(), log.select("activity_id").distinct().count()) == (4, 4)


def test_run_time_does_not_follow_the_machines_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/Denver")
    time.tzset()
    try:
        shown = spark.range(1).select(wall_clock(dt.datetime(2013, 4, 1, 9)).cast("string")).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert shown == "2013-04-01 09:00:00"
