"""Duplicate groups, recoding, combined memberships and renames on small made-up tables."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from memberflow.operators import transfer
from memberflow.operators.ids import number_in_order
from memberflow.plans import dedupe, maintenance
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables
from tests.fixtures import write_tables

D = dt.date


def test_duplicate_groups_follow_long_chains_and_shared_mailboxes(spark):
    people = [{"id": i, "display_name": f"Person {i}"} for i in range(1, 301)]
    chain = [{"id": 2 * i + k, "contact_id": i + k, "email": f" Link{i}@example.org"} for i in range(100, 160) for k in (0, 1)]
    shared = [{"id": 1000 + i, "contact_id": i, "email": "INFO@example.org ", "is_primary": False} for i in range(200, 300)]
    odd = [{"id": 2000, "contact_id": 1, "email": None}, {"id": 2001, "contact_id": 2, "email": "none"}, {"id": 2002, "contact_id": 3, "email": "none"}]
    people += [{"id": 400, "display_name": "ada lane "}, {"id": 401, "display_name": "Ada Lane"}, {"id": 402, "display_name": "Ada Lane", "contact_type": "Household"},
               {"id": 403, "display_name": "Ada Lane", "is_deleted": True}, {"id": 404, "display_name": " "}, {"id": 405, "display_name": " "}]
    homes = [{"id": i, "contact_id": i, "postal_code": "02134-7" if i % 2 else "2134"} for i in range(400, 406)]
    tables = write_tables(spark, contact=people, email=chain + shared + odd, address=homes)
    rows = {r.contact_id: (r.keep_id, r.members, r.pair) for r in dedupe.duplicate_contact_groups(spark, tables).collect()}
    want = {i: (100, 61, None if i == 100 else f"100:{i}") for i in range(100, 161)}
    want |= {i: (200, 100, None if i == 200 else f"200:{i}") for i in range(200, 300)}
    assert rows == want | {400: (400, 2, None), 401: (400, 2, "400:401")}


def test_numbers_follow_the_order_of_keys(spark):
    df = spark.createDataFrame([(k,) for k in ["é", "b", "a", "Z", "", "zz", "ab"] + [f"k{i:03d}" for i in range(500)]], "k string").repartition(7)
    rows = [(r.k, r.seq) for r in number_in_order(df, "k").orderBy("seq").collect()]
    assert rows == [(k, i) for i, k in enumerate(sorted(k for k, _ in rows), 1)]
    assert number_in_order(df.limit(0), "k").count() == 0


def test_recoding_twice_gives_the_same_codes(spark):
    sources = [" Web ", "web", "Fair", None, "  ", "Roster 9", "Ärzte"]
    options = [{"id": 7, "option_group_id": 105, "label": "FAIR", "value": "12", "name": "f"},
               {"id": 6, "option_group_id": 105, "label": "old", "value": "x9", "name": "o"}]
    tables = write_tables(spark, contact=[{"id": i, "source": s} for i, s in enumerate(sources)], option_value=options)
    out = tempfile.mkdtemp(prefix="recode-")
    first = {r.contact_id: (r.source_key, r.source_code) for r in maintenance.recode_contact_sources(spark, tables, out).collect()}
    assert first == {0: ("web", 14), 1: ("web", 14), 2: ("fair", 12), 3: (None, None), 4: (None, None), 5: ("roster 9", 13), 6: ("ärzte", 15)}
    listed = lambda: sorted((r.id, r.label, r.value) for r in Tables(spark, tables, Changes(spark, f"{out}/changes")).option_value.collect())
    after = listed()
    assert after == [(6, "old", "x9"), (7, "FAIR", "12"), (8, "roster 9", "13"), (9, "web", "14"), (10, "ärzte", "15")]
    again = {r.contact_id: (r.source_key, r.source_code) for r in maintenance.recode_contact_sources(spark, tables, out).collect()}
    assert again == first and listed() == after


def test_combined_memberships_and_links_are_committed_together(spark, monkeypatch):
    members = [{"id": 1, "contact_id": 1, "end_date": D(2013, 1, 1), "join_date": D(2010, 1, 1)},
               {"id": 2, "contact_id": 2, "end_date": D(2014, 1, 1), "join_date": D(2009, 1, 1)},
               {"id": 3, "contact_id": 2, "membership_type_id": 5, "end_date": D(2013, 6, 1)},
               {"id": 4, "contact_id": 9, "end_date": D(2013, 6, 1)}]
    links = [{"membership_id": m, "contribution_id": c} for m, c in ((1, 1), (2, 1), (2, 2), (2, 2), (3, 3), (4, 4))]
    tables = write_tables(spark, contact=[{"id": i} for i in (1, 2, 9)], merge_request=[{"seq": 1, "pair": "1:2"}],
                          membership=members, membership_payment=links)
    out = tempfile.mkdtemp(prefix="combine-")
    rows = {r.membership_id: (r.contact_id, r.payments_to, r.join_date, r.end_date, r.status_id, r.payments)
            for r in dedupe.merge_memberships_fixed(spark, tables, out).collect()}
    assert rows == {1: (1, 1, D(2009, 1, 1), D(2014, 1, 1), None, 2), 2: (2, 1, D(2009, 1, 1), D(2014, 1, 1), 2, 0),
                    3: (1, 3, None, D(2013, 6, 1), 2, 1)}
    log = Changes(spark, f"{out}/changes")
    t = Tables(spark, tables, log)
    assert len({e.run for e in log.entries}) == 1 and {e.table_name for e in log.entries} == {"membership", "membership_payment"}
    assert {r.id: r.contact_id for r in t.membership.collect()} == {1: 1, 2: 2, 3: 1, 4: 9}
    assert sorted(tuple(r) for r in t.membership_payment.collect()) == [(1, 1), (1, 1), (1, 2), (1, 2), (3, 3), (4, 4)]


def test_a_chapter_is_renamed_once(spark):
    nodes = [{"nid": 1, "title": "Dune Ridge (DUNR)", "teaser": "Dune Ridge (DUNR)!", "body": "xDune Ridge (DUNR)x Dune Ridge (DUNR)"},
             {"nid": 2, "teaser": "Dune Ridge (DUNR)", "body": "dune ridge (dunr)"}, {"nid": 3, "body": "Dune Ridge (DUNR)"}, {"nid": 4}]
    groups = [{"id": 1, "title": "Dune Ridge (DUNR) Leaders"}, {"id": 2, "title": "The Dune Ridge"}, {"id": 3, "title": "DUNRs"}]
    tables = write_tables(spark, node=nodes, mailing_group=groups)
    out = tempfile.mkdtemp(prefix="rename-")
    rows = {(r.table_name, r.row_id): (r.title, r.teaser, r.body) for r in maintenance.rename_chapter_texts(spark, tables, out_dir=out).collect()}
    new = "Dune Ridge Riders (DRR)"
    assert rows == {("node", 1): ("Dune Ridge (DUNR)", f"{new}!", f"x{new}x {new}"), ("node", 3): (None, None, new),
                    ("mailing_group", 1): ("DRR (DRR) Leaders", None, None), ("mailing_group", 3): ("DRRs", None, None)}
    t = Tables(spark, tables, Changes(spark, f"{out}/changes"))
    assert (t.node.count(), t.mailing_group.count()) == (4, 3)
    assert t.mailing_group.filter(F.col("title").startswith("DRR")).count() == 2
    assert maintenance.rename_chapter_texts(spark, tables, out_dir=out).count() == 0


def test_a_renamed_chapter_and_imported_options_are_there_for_the_next_run(spark):
    label, new = "Dune Ridge (DUNR)", "Dune Ridge Riders (DRR)"
    tables = write_tables(
        spark, option_value=[{"id": 1, "option_group_id": 45, "label": label, "value": label, "name": "n"}], node=[{"nid": 1, "body": label}],
        contact=[{"id": 1, "chapters": ["A", label, new]}, {"id": 2, "chapters": [label.upper()]}],
        contribution=[{"id": 1, "contact_id": 1, "chapter": label}] * 2, mailing_group=[{"id": 1, "title": "DUNR"}])
    out = tempfile.mkdtemp(prefix="rename-all-")
    renamed = lambda df: df.filter("change = 'renamed'").count()
    assert renamed(maintenance.rename_chapter(spark, tables, out_dir=out)) == 5
    t = Tables(spark, tables, Changes(spark, f"{out}/changes"))
    assert {r.id: r.chapters for r in t.contact.collect()} == {1: ["A", new], 2: [label.upper()]}
    assert [r.chapter for r in t.contribution.collect()] == [new] and [r.value for r in t.option_value.collect()] == [new]
    assert [r.body for r in t.node.collect()] == [new] and [r.title for r in t.mailing_group.collect()] == ["DRR"]
    assert renamed(maintenance.rename_chapter(spark, tables, out_dir=out)) == 0

    document = f"{out}/options.xml"
    transfer.export_options(t.option_value, document)
    inserted = [maintenance.import_tables(spark, tables, document, out_dir=f"{out}/import").filter("inserted").count() for _ in range(2)]
    assert inserted == [1, 0]


def test_contacts_with_two_address_classes_are_on_both_newsletter_lists(spark):
    from memberflow.plans import audiences

    homes = [{"id": 1, "contact_id": 1, "country_id": 1100}, {"id": 2, "contact_id": 1, "country_id": 1101}, {"id": 3, "contact_id": 1}]
    tables = write_tables(spark, contact=[{"id": 1, "comp_end_date": dt.datetime(2014, 1, 1)}], address=homes)
    rows = audiences.newsletter_mailing_list(spark, tables).collect()
    assert sorted((r.country_class, r.address_id) for r in rows) == [("i", 1), ("u", 3)]
