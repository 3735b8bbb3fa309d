"""Helpers the text operators share: reading tables, cutting batches and adding columns by array code."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

PART_BYTES = 1 << 22


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def parts(batch: pa.RecordBatch, column: str, limit: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch where ``column`` exceeds ``limit`` bytes; one longer value makes a part of its own."""
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    ends = np.frombuffer(values.buffers()[1], np.int64)[values.offset:values.offset + len(values) + 1] \
        if len(values) else np.zeros(1, np.int64)
    row = 0
    while row < len(values):
        to = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
        yield batch.slice(row, to - row)
        row = to


def add_columns(docs: DataFrame, text: str, fields: list[T.StructField],
                prepare: Callable[[], Callable[[pa.Array], list]], limit: int = PART_BYTES) -> DataFrame:
    """``docs`` with ``fields`` computed from its ``text`` column, row by row and without a shuffle.

    ``prepare`` runs once per task and returns the function from a text array to one array per field.  The
    array has up to ``limit`` bytes, or one longer text.
    A column of ``docs`` that has the name of a new field is replaced.
    """
    names = {f.name.lower() for f in fields}
    source = docs.select(*[docs[c] for c in docs.columns if c.lower() not in names or c == text])
    others = [f for f in source.schema.fields if f.name.lower() not in names]
    types = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            for part in parts(batch, text, limit):
                values = compute(part.column(part.schema.get_field_index(text)))
                arrays = [part.column(part.schema.get_field_index(f.name)) for f in others]
                arrays += [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays(arrays, [f.name for f in [*others, *fields]])

    return source.mapInArrow(run, T.StructType([*others, *fields]))
