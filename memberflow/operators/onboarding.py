"""Onboarding and maintaining chapters: counts, tagging, duplicate folding, code lists and renames.

Every change is a pure function that returns the changed rows (or the next version of a table);
callers write new versions and never update a table in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from memberflow import config
from memberflow.config import ChapterSpec
from memberflow.operators.chapters import chapter_cohort, territory_addresses
from memberflow.operators.ids import max_id, number_rows
from memberflow.session import checkpoint_root
from memberflow.sources.tables import Tables, distinct_payments, options


def is_imported(spec: ChapterSpec) -> Column:
    return F.coalesce(F.col("external_identifier").startswith(spec.id_prefix), F.lit(False))


def onboarding_preview(t: Tables, spec: ChapterSpec) -> DataFrame:
    """One row: names already in use, and baseline membership counts inside the ZIP territory."""
    label = spec.label.lower()
    in_use = t.contact.agg(
        F.count_if(is_imported(spec)).alias("nick_in_use"),
        F.count_if(F.lower(F.col("source")) == F.lit(spec.source.lower())).alias("source_in_use"))
    opts = t.option_value.filter(F.col("option_group_id") == config.GROUP_CHAPTER_LIST).agg(
        F.count_if((F.lower(F.col("label")) == label) | (F.lower(F.col("value")) == label)).alias("option_in_use"))
    cohort = territory_addresses(t, spec.zips).select("contact_id").distinct() \
        .join(t.contact.filter(~F.col("is_deleted")).select(F.col("id").alias("contact_id")), "contact_id", "left_semi")
    stats = membership_counts(t, cohort, active=F.col("status_id").isin(*config.ACTIVE_STATUSES))
    return one_row_join(one_row_join(in_use, opts), stats).select(
        "nick_in_use", "source_in_use", "option_in_use", "contacts", "active", "expired")


def membership_counts(t: Tables, cohort: DataFrame, active: Column) -> DataFrame:
    """Cohort size and counts of its individual or family membership rows that are active / expired."""
    contacts = cohort.agg(F.count(F.lit(1)).alias("contacts"))
    m = t.membership.filter(F.col("membership_type_id").isin(*config.INDIVIDUAL_OR_FAMILY)) \
        .join(cohort, "contact_id", "left_semi")
    counts = m.agg(F.count_if(active).alias("active"),
                   F.count_if(F.col("status_id") == config.EXPIRED_STATUS).alias("expired"))
    return one_row_join(contacts, counts)


def one_row_join(a: DataFrame, b: DataFrame) -> DataFrame:
    """Side by side columns of two single-row aggregates: stacked, then folded into one row."""
    cols = a.columns + [c for c in b.columns if c not in a.columns]
    return a.unionByName(b, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in cols])


def territory_membership_stats(t: Tables, spec: ChapterSpec, as_of: dt.date, active_since: dt.date,
                               cohort: DataFrame | None = None) -> DataFrame:
    """Cohort size and active/expired memberships under both definitions of active.

    Both definitions are counted in one pass over the cohort's memberships; ``cohort`` may be given
    when the caller has already derived it.
    """
    cohort = chapter_cohort(t, spec).select("contact_id") if cohort is None else cohort.select("contact_id")
    contacts = cohort.agg(F.count(F.lit(1)).alias("contacts"))
    m = t.membership.filter(F.col("membership_type_id").isin(*config.INDIVIDUAL_OR_FAMILY)) \
        .join(cohort, "contact_id", "left_semi")
    counts = m.agg(F.count_if(F.col("status_id").isin(*config.ACTIVE_STATUSES)).alias("_by_status"),
                   F.count_if(F.col("end_date") >= F.lit(active_since)).alias("_by_end"),
                   F.count_if(F.col("status_id") == config.EXPIRED_STATUS).alias("expired"))
    both = one_row_join(contacts, counts)
    rules = F.array(F.struct(F.lit("status").alias("rule"), F.col("_by_status").alias("active")),
                    F.struct(F.lit("end_date").alias("rule"), F.col("_by_end").alias("active")))
    return both.select("contacts", "expired", F.inline(rules)).select("rule", "contacts", "active", "expired")


def chapter_list_distribution(t: Tables, cohort: DataFrame) -> DataFrame:
    """Contact count and smallest sort name per whole chapter list among a cohort."""
    rows = t.contact.join(cohort.select(F.col("contact_id").alias("id")), "id", "left_semi")
    return rows.groupBy("chapters").agg(F.count(F.lit(1)).alias("contacts"), F.min("sort_name").alias("sample_name"))


def duplicate_memberships(t: Tables, spec: ChapterSpec) -> DataFrame:
    """Imported contacts with two or more own individual or family memberships, any status."""
    imported = t.contact.filter(is_imported(spec)).select(F.col("id").alias("contact_id"))
    own = t.membership.filter(F.col("owner_membership_id").isNull()
                              & F.col("membership_type_id").isin(*config.INDIVIDUAL_OR_FAMILY))
    grouped = own.join(imported, "contact_id", "left_semi").groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("memberships"), F.max("id").alias("max_id"))
    return grouped.filter(F.col("memberships") >= 2)


def cancel_duplicates(t: Tables, spec: ChapterSpec) -> DataFrame:
    """The newest duplicate of each group, cancelled and marked a cancelled duplicate."""
    dups = duplicate_memberships(t, spec).select(F.col("max_id").alias("membership_id"), "contact_id")
    return dups.select(
        "membership_id", "contact_id", F.lit(config.CANCELLED_STATUS).cast("int").alias("status_id"),
        F.lit(config.CANCELLED_DUPLICATE).cast("int").alias("membership_type_id"), F.lit(True).alias("is_override"))


def apply_cancellations(membership: DataFrame, cancelled: DataFrame) -> DataFrame:
    """Next membership version with the cancelled rows changed."""
    c = cancelled.select(F.col("membership_id").alias("id"), F.col("status_id").alias("_s"),
                         F.col("membership_type_id").alias("_t"), F.col("is_override").alias("_o"))
    out = membership.join(c, "id", "left")
    repl = {"status_id": "_s", "membership_type_id": "_t", "is_override": "_o"}
    return out.select(*[F.coalesce(F.col(repl[c]), F.col(c)).alias(c) if c in repl else F.col(c)
                        for c in membership.columns])


def consolidate_dates(t: Tables, spec: ChapterSpec, membership: DataFrame | None = None) -> DataFrame:
    """After cancelling, the oldest own membership of each imported contact takes the group's span.

    Groups are own memberships of type 1, 5 or 12 of imported contacts with at least two of them.
    """
    if membership is None:
        membership = apply_cancellations(t.membership, cancel_duplicates(t, spec))
    imported = t.contact.filter(is_imported(spec)).select(F.col("id").alias("contact_id"))
    own = membership.filter(F.col("owner_membership_id").isNull()
                            & F.col("membership_type_id").isin(1, 5, config.CANCELLED_DUPLICATE)) \
        .join(imported, "contact_id", "left_semi")
    env = own.groupBy("contact_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("id").alias("membership_id"), F.min("join_date").alias("join_date"),
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"))
    return env.filter(F.col("_n") >= 2).select(
        "membership_id", "contact_id", "join_date", "start_date", "end_date",
        F.lit(1).cast("int").alias("status_id"), F.lit(False).alias("is_override"))


def register_option(option_value: DataFrame, label: str) -> DataFrame:
    """Next version of the chapter list: the label added unless present (ignoring case), weights 0."""
    chapters = option_value.filter(F.col("option_group_id") == config.GROUP_CHAPTER_LIST)
    same = (F.col("option_group_id") == config.GROUP_CHAPTER_LIST) & (
        (F.lower("label") == label.lower()) | (F.lower("value") == label.lower()))
    top = option_value.agg(F.max("id").alias("_top"), F.count_if(same).alias("_same"))
    new = top.filter(F.col("_same") == 0).select(
        (F.coalesce(F.col("_top"), F.lit(0)) + 1).cast("bigint").alias("id"),
        F.lit(config.GROUP_CHAPTER_LIST).cast("int").alias("option_group_id"), F.lit(label).alias("label"),
        F.lit(label).alias("value"), F.lit(label).alias("name"), F.lit(0).cast("int").alias("weight"),
        F.lit(True).alias("is_active"))
    return chapters.withColumn("weight", F.lit(0).cast("int")).unionByName(new)


def backfill_source(t: Tables, spec: ChapterSpec) -> DataFrame:
    """Imported contacts with a blank (NULL or empty) source, and the source to set."""
    blank_source = F.col("source").isNull() | (F.col("source") == "")
    return t.contact.filter(is_imported(spec) & blank_source).select(
        F.col("id").alias("contact_id"), F.lit(spec.source).alias("new_source"))


PLACEHOLDER_LISTS = ([config.AT_LARGE], [config.UNASSIGNED], [""])


def tag_contacts(t: Tables, spec: ChapterSpec) -> DataFrame:
    """Next region and chapter list of every contact of one import source.

    Contacts already tagged stay as they are; a missing or placeholder-only list is replaced by the
    chapter; any other list gets the chapter appended.  The region is set whenever the list changes.
    """
    cohort = t.contact.filter(~F.col("is_deleted") & (F.lower(F.col("source")) == F.lit(spec.source.lower())))
    chap = F.lit(spec.label)
    has = F.coalesce(F.array_contains(F.col("chapters"), chap), F.lit(False))
    placeholder = F.col("chapters").isNull() | (F.size("chapters") == 0)
    for lst in PLACEHOLDER_LISTS:
        placeholder = placeholder | (F.col("chapters") == F.array(*[F.lit(x) for x in lst]))
    action = F.when(has, F.lit("unchanged")).when(placeholder, F.lit("replaced")).otherwise(F.lit("appended"))
    chapters = F.when(has, F.col("chapters")).when(placeholder, F.array(chap)) \
        .otherwise(F.concat(F.col("chapters"), F.array(chap)))
    region = F.when(has, F.col("region")).otherwise(F.lit(spec.region))
    return cohort.select(F.col("id").alias("contact_id"), region.alias("region"), chapters.alias("chapters"),
                         action.alias("action"))


def rename_labels(t: Tables, old: str, new: str) -> DataFrame:
    """Changed rows of the chapter list, contact chapter lists and payments for one exact rename."""
    opts = t.option_value.filter((F.col("option_group_id") == config.GROUP_CHAPTER_LIST) & (F.col("label") == old)) \
        .select(F.lit("option_value").alias("table_name"), F.col("id").alias("row_id"), F.lit(new).alias("chapter"),
                F.lit(None).cast("array<string>").alias("chapters"))
    renamed = F.array_distinct(F.transform("chapters", lambda x: F.when(x == old, F.lit(new)).otherwise(x)))
    contacts = t.contact.filter(F.array_contains(F.col("chapters"), F.lit(old))).select(
        F.lit("contact").alias("table_name"), F.col("id").alias("row_id"), F.lit(None).cast("string").alias("chapter"),
        renamed.alias("chapters"))
    pays = t.contribution.filter(F.col("chapter") == old).select("id").distinct().select(
        F.lit("contribution").alias("table_name"), F.col("id").alias("row_id"), F.lit(new).alias("chapter"),
        F.lit(None).cast("array<string>").alias("chapters"))
    return opts.unionByName(contacts).unionByName(pays)


def chapter_list_codes(t: Tables) -> DataFrame:
    """Each contact's chapter list translated from labels to option names, order kept."""
    names = options(t.option_value, config.GROUP_CHAPTER_LIST).groupBy("label").agg(
        F.min(F.struct("id", "name")).alias("_b")).select(F.col("label").alias("_label"), F.col("_b.name").alias("_code"))
    c = t.contact.filter(F.col("chapters").isNotNull()).select("id", "chapters")
    exploded = c.select("id", "chapters", F.posexplode_outer("chapters").alias("_pos", "_label"))
    joined = exploded.join(F.broadcast(names), "_label", "left")
    back = joined.groupBy("id").agg(
        F.first("chapters").alias("chapters"),
        F.array_sort(F.collect_list(F.when(F.col("_pos").isNotNull(), F.struct("_pos", "_code")))).alias("_pairs"))
    codes = F.transform("_pairs", lambda s: s["_code"])
    return back.select(F.col("id").alias("contact_id"), "chapters", codes.alias("codes"),
                       F.size(F.filter(codes, lambda x: x.isNull())).cast("int").alias("unknown"))


def upsert_options(option_value: DataFrame, incoming: DataFrame) -> DataFrame:
    """Key-to-id map for incoming code-list entries: existing ids kept, new keys numbered above the top.

    ``incoming`` has ``option_group_id`` and ``label``.  New ids are stable for the same input.
    """
    keys = incoming.select("option_group_id", "label").distinct()
    existing = option_value.groupBy("option_group_id", "label").agg(F.min("id").alias("_existing"))
    joined = keys.join(existing, ["option_group_id", "label"], "left")
    fresh = number_rows(joined.filter(F.col("_existing").isNull()), ["option_group_id", "label"], "_seq")
    top = max_id(option_value)
    new = fresh.select("option_group_id", "label", (F.lit(top) + F.col("_seq")).alias("option_id"),
                       F.lit(True).alias("inserted"))
    kept = joined.filter(F.col("_existing").isNotNull()).select(
        "option_group_id", "label", F.col("_existing").alias("option_id"), F.lit(False).alias("inserted"))
    return kept.unionByName(new)


def chapter_labels_in_use(contact: DataFrame) -> DataFrame:
    """Distinct trimmed, non-empty chapter labels found in contacts' lists, as chapter-list entries."""
    labels = contact.select(F.explode("chapters").alias("l")).select(F.trim("l").alias("label")) \
        .filter(F.col("label").isNotNull() & (F.col("label") != "")).distinct()
    return labels.select(F.lit(config.GROUP_CHAPTER_LIST).cast("int").alias("option_group_id"), "label")


def apply_upsert(option_value: DataFrame, mapping: DataFrame) -> DataFrame:
    """Next option table: existing rows untouched, new rows appended."""
    new = mapping.filter("inserted").select(
        F.col("option_id").alias("id"), "option_group_id", "label", F.col("label").alias("value"),
        F.col("label").alias("name"), F.lit(0).cast("int").alias("weight"), F.lit(True).alias("is_active"))
    return option_value.unionByName(new)


def tag_cohort(t: Tables, spec: ChapterSpec, cohort_ids: DataFrame) -> DataFrame:
    """Next region and chapter list of the given cohort: placeholders cleared, chapter appended."""
    c = t.contact.join(cohort_ids.select(F.col("contact_id").alias("id")), "id", "left_semi")
    chap = F.lit(spec.label)
    has = F.coalesce(F.array_contains(F.col("chapters"), chap), F.lit(False))
    cleared = F.filter(F.coalesce(F.col("chapters"), F.array().cast("array<string>")),
                       lambda x: ~x.isin(config.AT_LARGE, config.UNASSIGNED, ""))
    chapters = F.when(has, F.col("chapters")).otherwise(F.concat(cleared, F.array(chap)))
    region = F.when(has, F.col("region")).otherwise(F.lit(spec.region))
    action = F.when(has, F.lit("unchanged")).otherwise(F.lit("tagged"))
    return c.select(F.col("id").alias("contact_id"), region.alias("region"), chapters.alias("chapters"),
                    action.alias("action"))


def onboarding_run(t: Tables, spec: ChapterSpec, as_of: dt.date, active_since: dt.date) -> DataFrame:
    """Counts of every onboarding step and membership statistics before and after it.

    Steps: register the chapter option, backfill blank import sources, tag the cohort (id prefix and
    territory), cancel duplicate memberships and consolidate the remaining ones' dates.
    """
    def count(df: DataFrame, step: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).cast("bigint").alias("value")).select(F.lit(step).alias("step"), "value")

    def stats(tables: Tables, when: str) -> DataFrame:
        s = territory_membership_stats(tables, spec, as_of, active_since, cohort)
        return s.select(F.concat_ws("_", F.lit(when), F.col("rule"), F.lit("active")).alias("step"),
                        F.col("active").cast("bigint").alias("value")).unionByName(
            s.select(F.concat_ws("_", F.lit(when), F.col("rule"), F.lit("expired")).alias("step"),
                     F.col("expired").cast("bigint").alias("value")))

    # The cohort and the changed membership rows feed several counts and the statistics after the
    # change; each is written once to the shared checkpoint folder and read back from there.
    checkpoint_root(t.spark)
    added = register_option(t.option_value, spec.label).join(
        t.option_value.select("id"), "id", "left_anti")
    cohort = chapter_cohort(t, spec).select("contact_id").checkpoint()
    tagged = tag_cohort(t, spec, cohort).filter(F.col("action") == "tagged")
    cancelled = cancel_duplicates(t, spec).checkpoint()
    after_cancel = apply_cancellations(t.membership, cancelled)
    consolidated = consolidate_dates(t, spec, after_cancel).checkpoint()
    fixed = consolidated.select(F.col("membership_id").alias("id"), F.col("join_date").alias("_j"),
                                F.col("start_date").alias("_s"), F.col("end_date").alias("_e"),
                                F.col("status_id").alias("_st"), F.col("is_override").alias("_o"))
    repl = {"join_date": "_j", "start_date": "_s", "end_date": "_e", "status_id": "_st", "is_override": "_o"}
    new_membership = after_cancel.join(fixed, "id", "left").select(
        *[F.coalesce(F.col(repl[c]), F.col(c)).alias(c) if c in repl else F.col(c) for c in t.membership.columns])
    after = t.with_table("membership", new_membership)
    parts = [count(added, "options_added"), count(backfill_source(t, spec), "sources_backfilled"),
             count(cohort, "cohort_contacts"), count(tagged, "contacts_tagged"),
             count(cancelled, "memberships_cancelled"), count(consolidated, "memberships_consolidated"),
             stats(t, "before"), stats(after, "after")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def renamed_rows(t: Tables, old: str, new: str) -> dict[str, DataFrame]:
    """The changed rows of the chapter list, contacts and payments, whole, after one exact rename."""
    named = (F.col("option_group_id") == config.GROUP_CHAPTER_LIST) & (F.col("label") == old)
    swap = F.array_distinct(F.transform("chapters", lambda x: F.when(x == old, F.lit(new)).otherwise(x)))
    return {
        "option_value": t.option_value.filter(named).withColumns({"label": F.lit(new), "value": F.lit(new)}),
        "contact": t.contact.filter(F.array_contains("chapters", F.lit(old))).withColumn("chapters", swap),
        "contribution": distinct_payments(t.contribution.filter(F.col("chapter") == old)).withColumn("chapter", F.lit(new))}


def rename_impact(t: Tables, old: str, new: str) -> DataFrame:
    """Rows renamed exactly, plus rows that only mention the old label and stay as they are."""
    renamed = rename_labels(t, old, new).withColumn("change", F.lit("renamed"))
    needle = old.lower()
    opt = t.option_value.filter((F.col("option_group_id") == config.GROUP_CHAPTER_LIST) & (F.col("label") != old)
                                & F.lower(F.col("label")).contains(needle)).select(
        F.lit("option_value").alias("table_name"), F.col("id").alias("row_id"), F.col("label").alias("chapter"),
        F.lit(None).cast("array<string>").alias("chapters"))
    cont = t.contact.filter(~F.array_contains(F.col("chapters"), F.lit(old))
                            & F.exists("chapters", lambda x: F.lower(x).contains(needle))).select(
        F.lit("contact").alias("table_name"), F.col("id").alias("row_id"), F.lit(None).cast("string").alias("chapter"),
        "chapters")
    pays = t.contribution.filter((F.col("chapter") != old) & F.lower(F.col("chapter")).contains(needle)).select(
        "id", "chapter").distinct().select(F.lit("contribution").alias("table_name"), F.col("id").alias("row_id"),
                                           "chapter", F.lit(None).cast("array<string>").alias("chapters"))
    mentions = opt.unionByName(cont).unionByName(pays).withColumn("change", F.lit("mention_only"))
    return renamed.unionByName(mentions)


def group_sizes(t: Tables) -> DataFrame:
    """Number of live contacts in every mailing group; groups without any count 0.

    Repeated rows are removed by group and contact first, so counting a very large group is spread over many tasks.
    """
    live = t.contact.filter(~F.col("is_deleted")).select(F.col("id").alias("contact_id"))
    members = t.group_contact.distinct().join(live, "contact_id", "left_semi")
    sizes = members.groupBy(F.col("group_id").alias("id")).agg(F.count(F.lit(1)).alias("contacts"))
    return t.mailing_group.join(sizes, "id", "left").select(
        F.col("id").alias("group_id"), "title", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"))


def rename_texts(t: Tables, old: ChapterSpec, new: ChapterSpec) -> DataFrame:
    """Site content and mailing groups that name a chapter, with their new texts: table_name, row_id, title, teaser, body.

    Content is found by the chapter's label in its body.  Groups are found by a title that starts with the
    chapter's name or nickname; both become the new nickname there, or the new name if it has none.
    """
    label = lambda c: F.replace(c, F.lit(old.label), F.lit(new.label))
    content = t.node.filter(F.contains("body", F.lit(old.label))).select(
        F.lit("node").alias("table_name"), F.col("nid").alias("row_id"), "title",
        label(F.col("teaser")).alias("teaser"), label(F.col("body")).alias("body"))
    names = [n for n in (old.name, old.nick) if n]
    title, starts = F.col("title"), F.lit(False)
    for name in names:
        title, starts = F.replace(title, F.lit(name), F.lit(new.nick or new.name)), starts | F.startswith("title", F.lit(name))
    none = F.lit(None).cast("string")
    groups = t.mailing_group.filter(starts).select(
        F.lit("mailing_group").alias("table_name"), F.col("id").alias("row_id"), title.alias("title"), none.alias("teaser"), none.alias("body"))
    return content.unionByName(groups)


def apply_texts(table: DataFrame, key: str, texts: DataFrame, columns: list[str]) -> DataFrame:
    """The next version of a table with the ``columns`` of its renamed rows replaced."""
    new = texts.select(F.col("row_id").alias(key), F.lit(True).alias("_new"), *[F.col(c).alias(f"_{c}") for c in columns])
    return table.join(new, key, "left").select(*[
        F.when(F.col("_new"), F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in table.columns])
