"""Audits that find rows pointing nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from memberflow.sources.tables import Tables

# Referring columns by the table whose id they hold.
REFERENCES = {
    "contact": [("contact", "employer_id"), ("address", "contact_id"), ("email", "contact_id"), ("relationship", "contact_id_a"),
                ("relationship", "contact_id_b"), ("membership", "contact_id"), ("contribution", "contact_id"), ("group_contact", "contact_id")],
    "membership": [("membership", "owner_membership_id"), ("membership_payment", "membership_id")],
    "contribution": [("membership_payment", "contribution_id"), ("contribution_product", "contribution_id")],
    "product": [("contribution_product", "product_id")],
    "mailing_group": [("group_contact", "group_id")],
}


def ownerless_content(t: Tables) -> DataFrame:
    """Site content whose author is gone (author id 0)."""
    return t.node.filter(F.col("uid") == 0).select("nid", "type", "title", "created")


def orphan_references(t: Tables) -> DataFrame:
    """Per reference between tables: rows that have one, rows whose target doesn't exist, and the distinct values of these.

    Values are counted before they meet their target table, so a target that many rows share is one row there.
    """
    found = []
    for target, columns in REFERENCES.items():
        used = reduce(DataFrame.unionByName, [
            getattr(t, table).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col(column).alias("value"))
            for table, column in columns]).filter("value IS NOT NULL AND NOT (column_name = 'product_id' AND value = 0)")
        counts = used.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        ids = getattr(t, target).select(F.col("id").alias("value"), F.lit(True).alias("exists")).distinct()
        found.append(counts.join(ids, "value", "left"))
    missing = F.col("exists").isNull()
    named = t.spark.createDataFrame([c for columns in REFERENCES.values() for c in columns], "table_name string, column_name string")
    sums = reduce(DataFrame.unionByName, found).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("filled"), F.sum(F.when(missing, F.col("n"))).alias("orphans"), F.count_if(missing).alias("orphan_values"))
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return named.join(sums, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", number("filled"), number("orphans"), number("orphan_values"))
