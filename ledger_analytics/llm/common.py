"""Shared helpers: row-wise Arrow maps, written intermediate tables, text input."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledger_analytics.session import new_output_dir

# The six ASCII white-space characters that separate words.
SPACE = " \t\n\x0b\x0c\r"
SLICE_BYTES = 4 << 20


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns an operator needs, as (doc_id, text); null text is empty.

    Selecting them first keeps any further columns, whatever their names, out
    of the operator's plan and of the Parquet scan.
    """
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def row_slices(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices of at most ``most_bytes``, or of one row that is longer."""
    start, average = 0, batch.nbytes / max(1, batch.num_rows)
    while start < batch.num_rows:
        rows = max(1, int(most_bytes / max(1, average)))
        while rows > 1 and batch.slice(start, rows).nbytes > most_bytes:
            rows //= 2
        yield batch.slice(start, rows)
        start += rows


def map_rows(df: DataFrame, schema: str | StructType, make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Apply a Python function to each row through Arrow batches.

    ``make`` runs once per task and returns the function, which gets a row's
    values in column order and returns the values of ``schema``.  Only a slice of
    SLICE_BYTES, or one longer row, is held as Python values at a time.
    """
    fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def run(batches):
        function, arrow = make(), to_arrow_schema(fields)
        for batch in batches:
            for part in row_slices(batch, SLICE_BYTES):
                rows = [function(*values) for values in zip(*(c.to_pylist() for c in part.columns))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, field.type) for column, field in zip(zip(*rows), arrow)],
                    schema=arrow)

    return df.mapInArrow(run, fields)


def written(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on the jobs that made it, survives the loss of
    executors, and has a known size, by which Spark picks broadcast or shuffle
    joins.
    """
    path = new_output_dir(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(text, upper, upper.lower())
