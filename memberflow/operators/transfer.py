"""Moving code lists between databases whose ids differ.

Export replaces ids with natural keys (list and label) and leaves inactive rows out; import resolves
natural keys against the target, keeps rows that exist and numbers the new ones above the target's
highest id, so loading the same document twice inserts nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberflow.operators.onboarding import upsert_options
from memberflow.sinks.files import read_records_xml, write_records_xml

ROOT_TAG = "option_values"
ROW_TAG = "option_value"
EXPORT_SCHEMA = T.StructType([
    T.StructField("option_group", T.IntegerType()), T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("weight", T.IntegerType()),
])


def portable_options(option_value: DataFrame) -> DataFrame:
    """Active code-list rows with their own id dropped and the list kept as its natural key.

    A natural key repeated in the source is exported once, from its lowest-id row.
    """
    rows = option_value.filter(F.col("is_active")).groupBy("option_group_id", "label").agg(
        F.min(F.struct("id", "value", "name", "weight")).alias("_r"))
    return rows.select(F.col("option_group_id").alias("option_group"), "label", "_r.value", "_r.name", "_r.weight")


def export_options(option_value: DataFrame, path: str) -> None:
    write_records_xml(portable_options(option_value), path, ROOT_TAG, ROW_TAG)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    return read_records_xml(spark, path, ROW_TAG, EXPORT_SCHEMA)


def import_options(option_value: DataFrame, incoming: DataFrame) -> DataFrame:
    """Key-to-id map of an exported document loaded into ``option_value``."""
    keys = incoming.select(F.col("option_group").alias("option_group_id"), "label")
    return upsert_options(option_value, keys)


def imported_rows(mapping: DataFrame, incoming: DataFrame) -> DataFrame:
    """The code-list rows that an import adds, with the values they have in the document."""
    rows = incoming.groupBy(F.col("option_group").alias("option_group_id"), "label").agg(F.min(F.struct("value", "name", "weight")).alias("r"))
    return mapping.filter("inserted").join(rows, ["option_group_id", "label"]).select(
        F.col("option_id").alias("id"), "option_group_id", "label", "r.value", "r.name", "r.weight", F.lit(True).alias("is_active"))
