"""Runs that share a folder continue from what earlier runs committed."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from memberflow.plans import chapters, fulfilment, mailings
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables
from tests.fixtures import write_tables

SF = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def ids(df, column="contribution_id"):
    return {r[0] for r in df.select(column).collect()}


def test_later_commits_win_and_versions_replace_rows(spark):
    root = tempfile.mkdtemp(prefix="changes-")
    tables = write_tables(spark, product=[{"id": 1, "name": "cap"}, {"id": 2, "name": "map"}])
    opened = lambda: Tables(spark, tables, Changes(spark, root))
    names = lambda t: {r.id: r.name for r in t.product.collect()}
    rename = lambda t, new: t.product.filter("id = 1").withColumn("name", F.lit(new))
    for new in ("hat", "scarf"):
        t = opened()
        t.changes.commit(rows={"product": rename(t, new)})
    assert names(opened()) == {1: "scarf", 2: "map"}
    t = opened()
    t.changes.commit(versions={"product": t.product.filter("id = 1")}, rows={"msg_template": t.msg_template})
    assert names(opened()) == {1: "scarf"}
    t = opened()
    rename(t, "lost").withColumn("_seq", F.lit(9).cast("bigint")).write.parquet(f"{root}/{t.changes.run}/product")  # stops before its commit
    assert names(opened()) == {1: "scarf"}
    assert names(Tables(spark, tables)) == {1: "cap", 2: "map"}


@pytest.mark.parametrize("job", [fulfilment.donation_thankyou_letters, fulfilment.membership_welcome_letters])
def test_second_letter_run_prints_the_next_batch(spark, job, monkeypatch):
    out = tempfile.mkdtemp(prefix="letter-runs-")
    with monkeypatch.context() as broken:
        broken.setattr(Changes, "commit", lambda *_, **__: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            job(spark, SF, out_dir=out)
    assert Changes(spark, f"{out}/changes").entries == []
    first = job(spark, SF, out_dir=out)
    second = job(spark, SF, run_ts=dt.datetime(2013, 4, 2, 9), out_dir=out)
    printed = ids(first.filter(F.col("html").isNotNull()))
    assert printed and not printed & ids(second.filter(F.col("html").isNotNull()))
    thanked = Tables(spark, SF, Changes(spark, f"{out}/changes")).contribution.filter(F.col("id").isin(list(printed)))
    assert {r.thankyou_date for r in thanked.collect()} == {dt.datetime(2013, 4, 1, 9)}


def test_feeds_and_upserts_run_once(spark):
    out = tempfile.mkdtemp(prefix="feed-runs-")
    rows = mailings.vendor_feed_columns(spark, SF, out_dir=out)
    fed = ids(rows)
    pages = spark.read.text(f"{out}/feeds")
    assert {r.feed for r in pages.select("feed").distinct().collect()} == {"donation", "dues"}
    assert pages.filter(F.col("value").startswith('"')).count() >= rows.count() + 4
    before = {r.id for r in Tables(spark, SF).contribution.filter("thankyou_date IS NULL").select("id").collect()}
    after = {r.id for r in Tables(spark, SF, Changes(spark, f"{out}/changes")).contribution.filter("thankyou_date IS NULL").select("id").collect()}
    assert before - after == fed
    for again in (mailings.vendor_feed_columns, mailings.donation_vendor_feed, mailings.membership_vendor_feed):
        assert again(spark, SF, out_dir=out).count() == 0
    first, second = (chapters.option_value_upsert(spark, SF, out_dir=out) for _ in range(2))
    assert first.filter("inserted").count() > 0 == second.filter("inserted").count()
    assert ids(first, "option_id") == ids(second, "option_id")
