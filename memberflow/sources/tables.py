"""Table access: one Parquet dataset per CRM table, always read with its declared schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberflow import schemas
from memberflow.session import checkpoint_root, size_tables_in_memory
from memberflow.sources.changes import Changes


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read one table of a live database in parallel ranges of a numeric key."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})


class Tables:
    """Lazily opened CRM tables below one folder, with what earlier runs committed to ``changes``.

    Each attribute is a DataFrame over the whole table.
    """

    def __init__(self, spark: SparkSession, root: str, changes: Changes | None = None):
        self.spark = spark
        self.root = root
        self.changes = changes
        size_tables_in_memory(spark)

    def _t(self, name: str) -> DataFrame:
        table = scan_table(self.spark, self.root, name)
        key = "nid" if name == "node" else "id"
        return self.changes.applied(name, table, key) if self.changes else table

    @cached_property
    def contact(self) -> DataFrame:
        return self._t("contact")

    @cached_property
    def address(self) -> DataFrame:
        return self._t("address")

    @cached_property
    def email(self) -> DataFrame:
        return self._t("email")

    @cached_property
    def relationship(self) -> DataFrame:
        return self._t("relationship")

    @cached_property
    def membership(self) -> DataFrame:
        return self._t("membership")

    @cached_property
    def contribution(self) -> DataFrame:
        return self._t("contribution")

    @cached_property
    def membership_payment(self) -> DataFrame:
        return self._t("membership_payment")

    @cached_property
    def contribution_product(self) -> DataFrame:
        return self._t("contribution_product")

    @cached_property
    def product(self) -> DataFrame:
        return self._t("product")

    @cached_property
    def option_value(self) -> DataFrame:
        return self._t("option_value")

    @cached_property
    def msg_template(self) -> DataFrame:
        return self._t("msg_template")

    @cached_property
    def merge_request(self) -> DataFrame:
        return self._t("merge_request")

    @cached_property
    def mailing_group(self) -> DataFrame:
        return self._t("mailing_group")

    @cached_property
    def group_contact(self) -> DataFrame:
        return self._t("group_contact")

    @cached_property
    def node(self) -> DataFrame:
        return self._t("node")

    def derived(self, key: str, build: Callable[[], DataFrame]) -> DataFrame:
        """A small table derived from these tables (chapter directory, patrol groups), written once.

        The first call materializes ``build()`` with :func:`small_dimension`; later calls for the
        same key reuse it, so a job's checks, size test and joins all read one small copy instead of
        re-deriving it from the large tables.
        """
        memo = self.__dict__.setdefault("_derived", {})
        if key not in memo:
            memo[key] = small_dimension(build())
        return memo[key]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with one table replaced by a new version (derived tables are rebuilt)."""
        other = Tables(self.spark, self.root, self.changes)
        other.__dict__.update({k: v for k, v in self.__dict__.items() if k not in ("spark", "root", "changes", "_derived")})
        other.__dict__[name] = df
        return other


def distinct_payments(contribution: DataFrame) -> DataFrame:
    """One row per contribution id; copies of a row are identical, so any one is kept."""
    return contribution.dropDuplicates(["id"])


def options(option_value: DataFrame, group: int) -> DataFrame:
    """Rows of one code list; code lists are small fixed catalogues."""
    return F.broadcast(option_value.filter(F.col("option_group_id") == group))


# Largest dimension (in rows) that a job broadcasts on its own initiative.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast a dimension derived from a growing table only after checking its size.

    The check counts at most ``max_rows + 1`` rows; a larger side is left to the planner, which then
    shuffles both sides (or converts at run time when adaptive execution sees it is small).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def small_dimension(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Write a derived dimension once to the shared checkpoint folder, then broadcast it if small.

    The reliable checkpoint survives the loss of executors and cuts the lineage back to the large
    tables, so the size test and every later join read the small written copy.
    """
    checkpoint_root(df.sparkSession)
    return broadcast_if_small(df.checkpoint(eager=True), max_rows)
