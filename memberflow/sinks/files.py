"""Writers for the files the jobs hand to people and other systems.

Every writer takes an explicit target path and refuses to overwrite an existing one unless told to,
so a job never clobbers a path a running plan may still be reading.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def quote_field(c: Column) -> Column:
    """A CSV field with every value quoted, quotes doubled and NULL written as an empty quoted field."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(c.cast("string"), F.lit("")), F.lit('"'), F.lit('""')), F.lit('"'))


def csv_line(cols: list[str]) -> Column:
    return F.concat_ws(",", *[quote_field(F.col(c)) for c in cols])


def write_mailing_csv(df: DataFrame, path: str, cols: list[str], order: list[str], titles: DataFrame,
                      part: str = "segment") -> None:
    """One fully quoted CSV per ``part`` value: a title line, a header line, then rows in ``order``.

    ``titles`` has one row per part value with a ``title`` column.  Rows are range-free: each part is
    written by one task in sorted order, so the file reads top to bottom as printed.
    """
    header = ",".join(f'"{c}"' for c in cols)
    keys = [f"_key{i}" for i in range(len(order))]  # keep their types, so numbers sort as numbers
    body = df.select(F.col(part), F.lit(2).alias("_kind"), *[F.col(c).alias(k) for c, k in zip(order, keys)],
                     csv_line(cols).alias("value"))
    heads = titles.select(F.col(part), F.lit(1).alias("_kind"),
                          F.lit(header).alias("value"))
    tops = titles.select(F.col(part), F.lit(0).alias("_kind"),
                         quote_field(F.col("title")).alias("value"))
    lines = tops.unionByName(heads).unionByName(body, allowMissingColumns=True)
    lines = lines.repartition(F.col(part)).sortWithinPartitions(part, "_kind", *keys)
    lines.select(part, "value").write.mode("errorifexists").partitionBy(part).text(path)


def read_mailing_csv(spark: SparkSession, path: str, cols: list[str], part: str = "segment") -> DataFrame:
    """Data rows back from files written by :func:`write_mailing_csv` (title and header dropped)."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in cols] + [T.StructField(part, T.StringType())])
    raw = (spark.read.schema(schema).option("header", False).option("multiLine", True).option("quote", '"')
           .option("escape", '"').option("nullValue", "\u0000").option("emptyValue", "").csv(path))
    is_title = F.col(cols[1]).isNull()
    is_header = F.col(cols[0]) == cols[0]
    for c in cols[1:]:
        is_header = is_header & (F.col(c) == c)
    return raw.filter(~is_title & ~F.coalesce(is_header, F.lit(False)))


def snapshot(df: DataFrame, path: str, compression: str = "zstd") -> tuple[int, int]:
    """Full compressed copy of a table at a new path, then the rows read back from it.

    Writing to an existing path fails.  Returns (rows written, rows read back).
    """
    obs = Observation("snapshot")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("errorifexists").option("compression", compression).parquet(path)
    written = int(obs.get["rows"])
    read_back = df.sparkSession.read.parquet(path).count()
    if written != read_back:
        raise IOError(f"snapshot at {path} holds {read_back} rows, {written} were written")
    return written, read_back


def write_letters(df: DataFrame, path: str, batch: str = "segment") -> None:
    """Letters as one HTML print file per batch, in ``seq`` order, one page per letter."""
    page = F.concat(F.lit('<section class="page">'), F.coalesce(F.col("html"), F.lit("")), F.lit("</section>"))
    out = df.select(batch, "seq", page.alias("value")).repartition(batch).sortWithinPartitions(batch, "seq")
    out.select(batch, "value").write.mode("errorifexists").partitionBy(batch).text(path)


def write_report(df: DataFrame, path: str, sep: str = ",") -> None:
    """A delimited report with a header row, written as one file."""
    df.coalesce(1).write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)


def append_run_summary(df: DataFrame, path: str) -> None:
    """Append the statistics of one run to a run table."""
    df.write.mode("append").parquet(path)


def write_records_xml(df: DataFrame, path: str, root_tag: str, row_tag: str) -> None:
    """One XML element per row, NULL fields left out."""
    df.write.mode("errorifexists").format("xml").option("rootTag", root_tag).option("rowTag", row_tag).save(path)


def read_records_xml(spark: SparkSession, path: str, row_tag: str, schema: T.StructType) -> DataFrame:
    """Rows of one XML section with a declared schema; absent elements read as NULL."""
    return spark.read.format("xml").option("rowTag", row_tag).schema(schema).load(path)


def write_table_version(df: DataFrame, path: str) -> None:
    """A new version of a table at a new path; the input version is never overwritten."""
    df.write.mode("errorifexists").parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to an append-only table (activities, ledger additions, code-list additions)."""
    df.write.mode("append").parquet(path)


def append_new_rows(df: DataFrame, path: str, key: str) -> None:
    """Append the rows whose ``key`` the table at ``path`` lacks; a repeated run appends nothing."""
    try:
        logged = df.sparkSession.read.schema(df.schema).parquet(path).select(key)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        df = df.join(logged, key, "left_anti").select(*df.columns)
    append_rows(df, path)


def write_audit_extract(df: DataFrame, path: str) -> None:
    """A tab-separated extract with a header row, for people checking a change before it is made."""
    df.write.mode("errorifexists").option("header", True).option("sep", "\t").csv(path)
