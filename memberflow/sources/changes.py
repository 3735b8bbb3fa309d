"""What earlier job runs changed, so that the next run continues from there.

A run writes changed rows, or whole new versions of tables, to folders of its own and then one small commit
record that names them all.  Tables opened with a :class:`Changes` show committed changes only: a run that stops
before its commit has changed nothing and can be repeated.  Input tables are never written.  Runs that share
a folder follow each other; they must not overlap.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "seq bigint, run string, table_name string, whole boolean, path string"


class Changes:
    """The committed changes below one shared folder, as they stand when the run begins."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    @cached_property
    def entries(self) -> list[Row]:
        """One row per changed table and run, oldest first."""
        try:
            return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits").orderBy("seq", "table_name").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    @cached_property
    def run(self) -> str:
        """The name of this run; a repeated run gets another, so its files never meet those of a stopped one."""
        return f"{self._next:06d}-{uuid.uuid4().hex[:8]}"

    @property
    def _next(self) -> int:
        return max((e.seq for e in self.entries), default=0) + 1

    def applied(self, name: str, table: DataFrame, key: str = "id") -> DataFrame:
        """``table`` with its latest whole version and, by ``key``, the latest of every changed or added row."""
        mine = [e for e in self.entries if e.table_name == name]
        start = max((i for i, e in enumerate(mine) if e.whole), default=-1)
        if start >= 0:
            table = self.spark.read.schema(table.schema).parquet(mine[start].path)
        paths = [e.path for e in mine[start + 1:]]
        if not paths:
            return table
        rows = self.spark.read.schema(T.StructType([*table.schema, T.StructField("_seq", T.LongType())])).parquet(*paths)
        rows = rows.groupBy(key).agg(F.max_by(F.struct(*table.columns), "_seq").alias("_row")).select("_row.*")
        return table.join(rows.select(key), key, "left_anti").select(*table.columns).unionByName(rows)

    def commit(self, rows: dict[str, DataFrame] | None = None, versions: dict[str, DataFrame] | None = None) -> None:
        """Write changed rows and whole versions, then make all of them count at once."""
        written = []
        for whole, tables in ((False, rows or {}), (True, versions or {})):
            for name, df in tables.items():
                path = f"{self.root}/{self.run}/{name}"
                (df if whole else df.withColumn("_seq", F.lit(self._next).cast("bigint"))).write.parquet(path)
                written.append((self._next, self.run, name, whole, path))
        # One file, which appears when it is complete.
        self.spark.createDataFrame(written, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")
        del self.entries, self.run  # the next commit belongs to a new run
