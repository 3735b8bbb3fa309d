"""Hand-made edge cases for rules that the table data alone cannot pin down."""

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import shift_clamped, shift_clamped_col, shift_overflow, shift_overflow_col
from memberflow.operators import attribution as at
from memberflow.operators import chapters as ch
from memberflow.operators import fulfilment as fu
from memberflow.operators import ids
from memberflow.operators import memberships as ms
from memberflow.operators import merge as mg
from memberflow.operators import onboarding as ob
from memberflow.operators import renewals as rn
from memberflow.operators import revenue as rv
from memberflow.sources.tables import Tables
from tests.fixtures import write_tables

D = dt.date


def test_month_shifts_differ_only_at_month_end():
    assert shift_overflow(D(2000, 3, 31), 1) == D(2000, 5, 1)
    assert shift_clamped(D(2000, 3, 31), 1) == D(2000, 4, 30)
    assert shift_overflow(D(2013, 1, 31), 1) == D(2013, 3, 3)
    assert shift_clamped(D(2013, 1, 31), 1) == D(2013, 2, 28)
    assert shift_overflow(D(2013, 3, 15), -18) == shift_clamped(D(2013, 3, 15), -18) == D(2011, 9, 15)


def test_month_shift_columns_match_python(spark):
    days = [D(1999, 12, 1) + dt.timedelta(days=i) for i in range(0, 800, 3)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    for n in (-18, -6, -2, -1, 1, 2):
        rows = df.select("d", shift_overflow_col(F.col("d"), n).alias("o"), shift_clamped_col(F.col("d"), n).alias("c")).collect()
        for r in rows:
            assert r.o == shift_overflow(r.d, n) and r.c == shift_clamped(r.d, n)


def test_postal_segments_on_boundaries(spark):
    as_of = D(2000, 3, 31)
    cases = {D(2000, 5, 31): None, D(2000, 5, 30): "a", D(2000, 5, 1): "a", D(2000, 4, 30): "b",
             D(2000, 3, 31): "b", D(2000, 3, 30): "c", D(2000, 1, 30): "d", D(1999, 9, 30): "s",
             D(1999, 3, 30): "l", D(1998, 10, 1): "l", D(1998, 9, 30): None, None: None}
    df = spark.createDataFrame([(d,) for d in cases], "end_date date")
    got = {r.end_date: r.s for r in df.select("end_date", rn.segment_of(F.col("end_date"), rn.postal_windows(as_of)).alias("s")).collect()}
    assert got == cases


def test_postal_windows_tile_without_gaps():
    for as_of in (D(2013, 3, 31), D(2012, 2, 29), D(2011, 1, 31), D(2010, 7, 15)):
        w = rn.postal_windows(as_of)
        for later, earlier in zip(w, w[1:]):
            assert earlier[2] == later[1]


def test_certification_gap_day(spark):
    as_of = D(2000, 3, 31)
    df = spark.createDataFrame([(D(2000, 3, 31), 14), (D(2000, 3, 30), 14), (D(2000, 3, 29), 14)],
                               "end_date date, membership_type_id int")
    got = [r.s for r in df.orderBy(F.desc("end_date")).select(
        rn.segment_of(F.col("end_date"), rn.certification_windows(as_of)).alias("s")).collect()]
    assert got == ["r", None, "l"]


def test_rival_suppression(spark):
    m = [
        {"id": 1, "contact_id": 1, "end_date": D(2013, 4, 10)}, {"id": 2, "contact_id": 1, "end_date": D(2014, 1, 1)},
        {"id": 3, "contact_id": 2, "end_date": D(2013, 4, 10)}, {"id": 4, "contact_id": 2, "end_date": D(2013, 4, 10)},
        {"id": 5, "contact_id": 3, "end_date": D(2013, 4, 10)}, {"id": 6, "contact_id": 3, "end_date": None},
        {"id": 7, "contact_id": 4, "end_date": D(2013, 4, 10)},
        {"id": 8, "contact_id": 4, "end_date": D(2014, 1, 1), "status_id": 6},
    ]
    t = Tables(spark, write_tables(spark, membership=m))
    kept = {r.id for r in ms.drop_superseded(t.membership, t.membership).collect()}
    assert kept == {2, 3, 4, 5, 6, 7, 8}
    sup = {r.membership_id: (r.rival_id, r.rival_end_date) for r in ms.superseded_memberships(t.membership).collect()}
    assert sup == {1: (2, D(2014, 1, 1))}


def test_zip_numbers_and_prefix_regions(spark):
    addr = [{"id": 1, "contact_id": 1, "postal_code": "2134"}, {"id": 2, "contact_id": 2, "postal_code": "02134-0001"},
            {"id": 3, "contact_id": 3, "postal_code": "K1A 0B1"}, {"id": 4, "contact_id": 4, "postal_code": " 80302 "},
            {"id": 5, "contact_id": 5, "postal_code": ""}]
    regions = [{"id": 101, "contact_type": "Organization", "contact_sub_type": "Region", "region": "ROCKIES",
                "postal_prefixes": "80, ,81"},
               {"id": 102, "contact_type": "Organization", "contact_sub_type": "Region", "region": "FRONT",
                "postal_prefixes": "803"}]
    t = Tables(spark, write_tables(spark, address=addr, contact=regions))
    inside = {r.address_id for r in ch.territory_addresses(t, ["02134"]).collect()}
    assert inside == {1, 2}
    got = {r.address_id: r.region_id for r in ch.region_by_postal_prefix(t).collect()}
    assert got == {4: 101}


def _chapter(cid, name, nick, region):
    return {"id": cid, "contact_type": "Organization", "contact_sub_type": "Chapter", "organization_name": name,
            "nick_name": nick, "region": region, "revenue_sharing": True}


def test_attribution_cascade(spark):
    contacts = [_chapter(200, "Alder", "ALD", "midwest"), _chapter(201, "Birch", "", "Cascadia"),
                {"id": 1, "region": "cascadia", "chapters": ["Alder (ALD)", "Birch"]},
                {"id": 2, "region": "Midwest", "chapters": ["Alder (ALD)", "Birch"]},
                {"id": 3, "region": "cascadia", "chapters": ["At Large", ""]},
                {"id": 4, "region": None, "chapters": ["Birch", "Gone"]},
                {"id": 5, "region": None, "chapters": None}]
    members = [{"id": 900, "contact_id": 200, "membership_type_id": 11}, {"id": 901, "contact_id": 201, "membership_type_id": 11}]
    members += [{"id": 10 + i, "contact_id": i} for i in range(1, 6)]
    pays = [{"id": 70, "contact_id": 5, "region": "CASCADIA", "chapter": None}]
    bridge = [{"membership_id": 15, "contribution_id": 70}]
    t = Tables(spark, write_tables(spark, contact=contacts, membership=members, contribution=pays,
                                   membership_payment=bridge))
    got = {r.contact_id: (r.region, r.chapter, r.chapter_from) for r in at.member_chapter_attribution(t).collect()}
    assert got == {1: ("CASCADIA", "Unassigned", "contact"), 2: ("NATIONAL", "Multiple Chapters", "contact"),
                   3: ("CASCADIA", "At Large", "contact"), 4: ("CASCADIA", "Birch", "contact"),
                   5: ("CASCADIA", "Unassigned", "contribution")}


def _simulate(pairs, contacts):
    owner = {c: c for c in contacts}
    for keep, drop in pairs:
        for c, o in owner.items():
            if o == drop:
                owner[c] = keep
    return {c: o for c, o in owner.items() if o != c}


def _merge_tables(spark, pairs, n):
    contacts = [{"id": i} for i in range(1, n + 1)]
    requests = [{"seq": (i + 1) * 10, "pair": f"{k}:{d}"} for i, (k, d) in enumerate(pairs)]
    return Tables(spark, write_tables(spark, contact=contacts, merge_request=requests))


def test_merge_order_matters(spark):
    a = {r.contact_id: r.final_contact_id for r in mg.merge_owner_map(_merge_tables(spark, [(2, 3), (1, 2)], 3)).collect()}
    b = {r.contact_id: r.final_contact_id for r in mg.merge_owner_map(_merge_tables(spark, [(1, 2), (2, 3)], 3)).collect()}
    assert a == {3: 1, 2: 1}
    assert b == {2: 1, 3: 2}


def test_merge_map_equals_pair_by_pair_model(spark):
    rnd = random.Random(7)
    for _ in range(3):
        pairs = [(rnd.randint(1, 8), rnd.randint(1, 8)) for _ in range(14)]
        valid = [(k, d) for k, d in pairs if k != d]
        got = {r.contact_id: r.final_contact_id for r in mg.merge_owner_map(_merge_tables(spark, pairs, 8)).collect()}
        assert got == _simulate(valid, range(1, 9))


def test_merge_map_with_hot_keeper_split_into_blocks(spark):
    rnd = random.Random(11)
    pairs = []
    for _ in range(40):
        pairs.append((1, rnd.randint(2, 9)) if rnd.random() < 0.6 else (rnd.randint(1, 9), 1))
    valid = [(k, d) for k, d in pairs if k != d]
    expected = _simulate(valid, range(1, 10))
    for blocks in (1, 3, 7, 1024):
        t = _merge_tables(spark, pairs, 9)
        got = {r.contact_id: r.final_contact_id for r in mg.merge_owner_map(t, blocks=blocks).collect()}
        assert got == expected


def test_merge_pair_validation(spark):
    contacts = [{"id": 1}, {"id": 2}, {"id": 3, "contact_type": "Organization"}]
    reqs = [{"seq": 1, "pair": "1:1"}, {"seq": 2, "pair": "1:x"}, {"seq": 3, "pair": "1:99"}, {"seq": 4, "pair": "1:3"},
            {"seq": 5, "pair": " 1 : 2 "}, {"seq": 6, "pair": "12"}]
    t = Tables(spark, write_tables(spark, contact=contacts, merge_request=reqs))
    got = {r.seq: r.status for r in mg.validate_pairs(t).collect()}
    assert got == {1: "same", 2: "malformed", 3: "missing", 4: "type_mismatch", 5: "ok", 6: "malformed"}


def test_revenue_split_and_ledger_rerun(spark):
    contacts = [_chapter(203, "Dune Ridge", "DUNR", "midwest"), {"id": 1, "chapters": ["Dune Ridge (DUNR)"]}]
    pays = [{"id": 50, "contact_id": 1, "contribution_type_id": 28, "total_amount": Decimal("33.33"),
             "chapter": "At Large", "receive_date": dt.datetime(2012, 1, 5)}]
    t = Tables(spark, write_tables(spark, contact=contacts, contribution=pays))
    label, region = ch.lookup_chapter(t, 203)
    rows = rv.reassignable(t, label)
    split = rv.revenue_split(rows).first()
    assert (split.payments, split.national_share, split.chapter_share) == (1, Decimal("19.998"), Decimal("13.332"))
    entries = rv.reassign_entries(t, rows, label, region, D(2013, 4, 1))
    legs = {r.leg: r for r in entries.collect()}
    assert legs["refund"].total_amount + legs["rebook"].total_amount == 0
    assert min(legs["refund"].id, legs["rebook"].id) > 50 and legs["refund"].id != legs["rebook"].id
    assert legs["rebook"].chapter == "Dune Ridge (DUNR)" and legs["rebook"].region == "MIDWEST"
    ledger = rv.append_entries(t.contribution, entries, D(2013, 4, 1), "moved to chapter")
    again = t.with_table("contribution", ledger)
    assert rv.reassignable(again, label).count() == 0


def test_number_rows_is_stable_and_gap_free(spark):
    df = spark.createDataFrame([(f"k{i}",) for i in range(500)], "k string")
    a = {r.k: r.seq for r in ids.number_rows(df, ["k"]).collect()}
    b = {r.k: r.seq for r in ids.number_rows(df.repartition(7), ["k"]).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 501))


def test_upsert_twice_inserts_once(spark):
    opts = [{"id": 5, "option_group_id": 45, "label": "Alder (ALD)", "value": "Alder (ALD)", "name": "alder"}]
    contacts = [{"id": 1, "chapters": ["Alder (ALD)", " Birch ", ""]}, {"id": 2, "chapters": ["Cedar", "Birch"]}]
    t = Tables(spark, write_tables(spark, option_value=opts, contact=contacts))
    first = ob.upsert_options(t.option_value, ob.chapter_labels_in_use(t.contact))
    got = {r.label: (r.option_id, r.inserted) for r in first.collect()}
    assert got["Alder (ALD)"] == (5, False)
    assert {got["Birch"][0], got["Cedar"][0]} == {6, 7} and got["Birch"][1] and got["Cedar"][1]
    after = ob.apply_upsert(t.option_value, first)
    second = ob.upsert_options(after, ob.chapter_labels_in_use(t.contact))
    assert second.filter("inserted").count() == 0
    assert {r.label: r.option_id for r in second.collect()} == {k: v[0] for k, v in got.items()}


def test_tagging_is_idempotent(spark):
    spec = config.ChapterSpec(name="Ridge", nick="", source="Import: Ridge", region="SOUTHEAST", zips=())
    contacts = [{"id": 1, "source": "import: ridge", "chapters": None}, {"id": 2, "source": "Import: Ridge", "chapters": ["Ridge North"]},
                {"id": 3, "source": "Import: Ridge", "chapters": ["Ridge"], "region": "X"},
                {"id": 4, "source": "Import: Ridge", "chapters": ["At Large"]}]
    t = Tables(spark, write_tables(spark, contact=contacts))
    got = {r.contact_id: (r.region, list(r.chapters)) for r in ob.tag_contacts(t, spec).collect()}
    assert got == {1: ("SOUTHEAST", ["Ridge"]), 2: ("SOUTHEAST", ["Ridge North", "Ridge"]), 3: ("X", ["Ridge"]),
                   4: ("SOUTHEAST", ["Ridge"])}


@pytest.mark.parametrize("segment", ["a", "c"])
def test_donation_batch_order_and_stamp(spark, segment):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    letters = fu.donation_letters(t, segment)
    rows = letters.orderBy("seq").collect()
    assert 0 < len(rows) <= 300 and [r.seq for r in rows] == list(range(1, len(rows) + 1))
    assert all(r.template_id is not None and r.html for r in rows)
    queue = {r.contribution_id: (r.gift, r.total_amount) for r in fu.inhouse_donation_queue(t, segment).collect()}
    keys = [(queue[r.contribution_id][0], queue[r.contribution_id][1], r.contribution_id) for r in rows]
    assert keys == sorted(keys)
    stamped = fu.mark_thanked(t.contribution, letters.select("contribution_id"), config.DEFAULT_CLOCK.run_ts)
    twice = fu.mark_thanked(stamped, letters.select("contribution_id"), config.DEFAULT_CLOCK.run_ts)
    assert stamped.exceptAll(twice).count() == 0
    batch = {r.contribution_id for r in rows}
    rerun = {r.contribution_id for r in fu.inhouse_donation_queue(t.with_table("contribution", stamped), segment).collect()}
    assert not (batch & rerun)


def test_apply_merge_keeps_row_counts_and_moves_children(spark):
    contacts = [{"id": 1, "chapters": None}, {"id": 2, "chapters": ["Alder"], "region": "MIDWEST"},
                {"id": 3, "chapters": ["Birch"], "region": "X"}, {"id": 4}]
    reqs = [{"seq": 10, "pair": "2:3"}, {"seq": 20, "pair": "1:2"}, {"seq": 30, "pair": "4:4"}]
    pays = [{"id": 1, "contact_id": 3}, {"id": 2, "contact_id": 2}, {"id": 3, "contact_id": 4}]
    mails = [{"id": 1, "contact_id": 3, "email": "c@example.org"}, {"id": 2, "contact_id": 1, "email": "a@example.org"}]
    rels = [{"id": 1, "contact_id_a": 3, "contact_id_b": 2}]
    mem = [{"id": 1, "contact_id": 1, "end_date": D(2013, 1, 1), "join_date": D(2010, 1, 1)},
           {"id": 2, "contact_id": 3, "end_date": D(2014, 1, 1), "join_date": D(2009, 1, 1)},
           {"id": 3, "contact_id": 2, "membership_type_id": 5, "end_date": D(2013, 6, 1)}]
    bridge = [{"membership_id": 2, "contribution_id": 1}]
    addr = [{"id": 1, "contact_id": 3}]
    t = Tables(spark, write_tables(spark, contact=contacts, merge_request=reqs, contribution=pays, email=mails,
                                   relationship=rels, membership=mem, membership_payment=bridge, address=addr))
    out = mg.apply_merge(t)
    for name in ("contribution", "email", "relationship", "membership", "membership_payment", "contact", "address"):
        assert out[name].count() == getattr(t, name).count()
    assert {r.id: r.contact_id for r in out["contribution"].collect()} == {1: 1, 2: 1, 3: 4}
    assert {(r.contact_id, r.is_primary) for r in out["email"].collect()} == {(1, False), (1, True)}
    assert [(r.contact_id_a, r.contact_id_b) for r in out["relationship"].collect()] == [(1, 1)]
    m = {r.id: r for r in out["membership"].collect()}
    assert m[1].contact_id == 1 and m[1].status_id is None and m[1].end_date == D(2014, 1, 1)
    assert m[1].join_date == D(2009, 1, 1) and m[2].contact_id == 3 and m[3].contact_id == 1
    assert [(r.membership_id, r.contribution_id) for r in out["membership_payment"].collect()] == [(1, 1)]
    c = {r.id: r for r in out["contact"].collect()}
    assert list(c[1].chapters) == ["Alder"] and c[1].region == "MIDWEST" and list(c[3].chapters) == ["Birch"]
    assert [r.seq for r in out["rejected_pairs"].collect()] == [30]
    assert out["address"].first().contact_id == 3


@pytest.mark.parametrize("feed", ["donation", "membership"])
def test_vendor_feed_carries_and_applies_the_thankyou_stamp(spark, feed):
    from memberflow.operators import mailings as ml

    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    run_ts = config.DEFAULT_CLOCK.run_ts
    today = config.DEFAULT_CLOCK.as_of
    build = ml.donation_vendor_feed if feed == "donation" else ml.membership_vendor_feed
    queue = fu.vendor_donation_queue if feed == "donation" else fu.vendor_dues_queue
    rows = build(t, today, run_ts)
    fed = {r.contribution_id for r in rows.select("contribution_id").collect()}
    assert fed and {r.thankyou_date for r in rows.select("thankyou_date").distinct().collect()} == {run_ts}
    stamped = ml.stamp_fed_payments(t, rows, run_ts)
    before = {r.id: r.thankyou_date for r in t.contribution.select("id", "thankyou_date").distinct().collect()}
    after = {r.id: r.thankyou_date for r in stamped.select("id", "thankyou_date").collect()}
    assert after.keys() == before.keys() and stamped.count() == len(before)
    assert all(after[i] == run_ts for i in fed)
    assert all(after[i] == before[i] for i in before if i not in fed)
    assert not fed & {r.contribution_id for r in queue(t.with_table("contribution", stamped)).collect()}
    again = ml.stamp_fed_payments(t.with_table("contribution", stamped), rows, run_ts)
    assert {r.id: r.thankyou_date for r in again.select("id", "thankyou_date").collect()} == after
