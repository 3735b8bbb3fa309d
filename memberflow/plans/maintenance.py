"""Chapter maintenance and data transfer jobs: full onboarding, rename impact, group sizes, and
export and import of code lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import config
from memberflow.functions.dates import shift_clamped
from memberflow.operators import audits, recoding
from memberflow.operators import onboarding as ob
from memberflow.operators import transfer as tr
from memberflow.session import kept, work_dir
from memberflow.sources.changes import Changes
from memberflow.sources.tables import Tables

AS_OF = config.DEFAULT_CLOCK.as_of


def onboard_chapter(spark: SparkSession, tables_dir: str, spec: config.ChapterSpec = config.CEDAR_RIDERS,
                    as_of: dt.date = AS_OF) -> DataFrame:
    """Every onboarding step's count, with membership statistics before and after."""
    return ob.onboarding_run(Tables(spark, tables_dir), spec, as_of, shift_clamped(as_of, -2))


def rename_chapter(spark: SparkSession, tables_dir: str, old: config.ChapterSpec = config.DUNE_RIDGE,
                   new: config.ChapterSpec = config.DUNE_RIDGE_RIDERS, out_dir: str | None = None) -> DataFrame:
    """A chapter renamed everywhere: rows that change, and rows that only mention the old name.

    Changed rows of the chapter list, contacts, payments, site content and mailing groups are committed together
    below ``out_dir``.  Content and groups are changed as :func:`rename_chapter_texts` describes.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'rename-chapter')}/changes"))
    texts = kept(ob.rename_texts(t, old, new), "renamed-texts")
    of = lambda name: texts.filter(texts["table_name"] == name)
    label = F.when(F.col("table_name") == "mailing_group", F.col("title")).otherwise(F.lit(new.label))
    impact = kept(ob.rename_impact(t, old.label, new.label).unionByName(texts.select(
        "table_name", "row_id", label.alias("chapter"), F.lit(None).cast("array<string>").alias("chapters"), F.lit("renamed").alias("change"))), "impact")
    nodes = t.node.join(of("node").select(F.col("row_id").alias("nid")), "nid", "left_semi")
    groups = t.mailing_group.join(of("mailing_group").select(F.col("row_id").alias("id")), "id", "left_semi")
    t.changes.commit(rows=ob.renamed_rows(t, old.label, new.label) | {
        "node": ob.apply_texts(nodes, "nid", of("node"), ["teaser", "body"]).select(*t.node.columns),
        "mailing_group": ob.apply_texts(groups, "id", of("mailing_group"), ["title"]).select(*t.mailing_group.columns)})
    return impact


def group_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of contacts in every mailing group."""
    return ob.group_sizes(Tables(spark, tables_dir))


def export_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export active code lists to an XML document with natural keys; returns the document's rows."""
    path = out_dir or f"{work_dir(spark, 'export')}/options.xml"
    tr.export_options(Tables(spark, tables_dir).option_value, path)
    return tr.read_export(spark, path)


def import_tables(spark: SparkSession, tables_dir: str, document: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Load an exported document into the code lists; returns the natural-key to id map.

    New entries are committed below ``out_dir``, so loading the same document again adds nothing.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'import')}/changes"))
    if document is None:
        document = f"{work_dir(spark, 'export')}/options.xml"
        tr.export_options(t.option_value, document)
    incoming = tr.read_export(spark, document)
    mapping = kept(tr.import_options(t.option_value, incoming), "imported-keys")
    t.changes.commit(rows={"option_value": tr.imported_rows(mapping, incoming)})
    return mapping


def rename_chapter_texts(spark: SparkSession, tables_dir: str, old: config.ChapterSpec = config.DUNE_RIDGE,
                         new: config.ChapterSpec = config.DUNE_RIDGE_RIDERS, out_dir: str | None = None) -> DataFrame:
    """A chapter renamed where it stands in site content and in titles of mailing groups.

    The next versions of both tables are committed below ``out_dir``; a second run finds nothing to rename.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'rename-texts')}/changes"))
    texts = kept(ob.rename_texts(t, old, new), "renamed-texts")
    of = lambda name: texts.filter(texts["table_name"] == name)
    t.changes.commit(versions={"node": ob.apply_texts(t.node, "nid", of("node"), ["teaser", "body"]),
                               "mailing_group": ob.apply_texts(t.mailing_group, "id", of("mailing_group"), ["title"])})
    return texts


def recode_contact_sources(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every contact's free-text source as a code.

    Sources that the code list lacks are added to it below ``out_dir``, so the next run gives the same codes.
    """
    t = Tables(spark, tables_dir, Changes(spark, f"{out_dir or work_dir(spark, 'recode-sources')}/changes"))
    rows, entries = recoding.recode_sources(t)
    t.changes.commit(rows={"option_value": entries})
    return rows


def orphan_reference_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every reference between the tables, the rows that point to a row that doesn't exist."""
    return audits.orphan_references(Tables(spark, tables_dir))


def ownerless_content_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site content whose author is gone."""
    return audits.ownerless_content(Tables(spark, tables_dir))
