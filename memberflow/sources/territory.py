"""Chapter territory files: CSV exports that list the ZIP codes of a chapter's area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# ZIP column position and column count of each known file layout.
LAYOUTS = {
    "chapter": (3, 4),   # chapter name, acronym, ZIP, chapter number
    "map": (5, 5),       # object id, name, state code, county code, ZIP
    "map_quoted": (5, 5),
}


def read_territory(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Distinct ZIP codes of one territory file (header row, CRLF or LF line ends, optional quotes)."""
    pos, width = LAYOUTS[layout]
    schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(1, width + 1)])
    rows = spark.read.schema(schema).option("header", True).option("quote", '"').csv(path)
    zips = rows.select(F.trim(F.regexp_replace(F.col(f"c{pos}"), "\r", "")).alias("zip"))
    return zips.filter(F.col("zip").isNotNull() & (F.col("zip") != "")).distinct()
