"""Scan the ledger snapshot: users, services, customers, sales, lines, price list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.schemas import FEED_TABLES
from ledger_analytics.sources.conform import conform_schema


@dataclass(frozen=True)
class Ledger:
    """The six tables of one ledger snapshot, all lazily scanned."""

    users: DataFrame
    services: DataFrame
    customers: DataFrame
    sales: DataFrame
    items: DataFrame
    pricelist_docs: DataFrame


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


MONTH_COLUMN = "sale_month"


def read_table(spark: SparkSession, path: str, name: str,
               months: tuple[str, str] | None = None, keep_month: bool = False) -> DataFrame:
    """Read one ledger table and conform it; Catalyst prunes unused columns.

    ``months`` ('yyyy-MM', 'yyyy-MM', inclusive) prunes the ``sale_month``
    partitions of a snapshot written by this library; a table without that
    partition column is read whole and filtered by the caller.  ``keep_month``
    keeps that column where the table has it.
    """
    df = spark.read.parquet(table_path(path, name))
    has_month = MONTH_COLUMN in df.columns
    if months is not None and has_month:
        df = df.filter(F.col(MONTH_COLUMN).between(*months))
    return conform_schema(df, name, keep=(MONTH_COLUMN,) if keep_month and has_month else ())


def load_ledger(spark: SparkSession, path: str,
                months: tuple[str, str] | None = None) -> Ledger:
    """Scan the ledger tables stored as ``<path>/<table>.parquet``; ``months``
    limits sales and lines to those partitions when the snapshot has them.

    Lines of such a snapshot keep their ``sale_month``, which the next snapshot
    would otherwise have to look up in the sales again.
    """
    return Ledger(
        users=read_table(spark, path, "staff_users"),
        services=read_table(spark, path, "service_catalog"),
        customers=read_table(spark, path, "customers"),
        sales=read_table(spark, path, "sale_headers", months),
        items=read_table(spark, path, "sale_items", months, keep_month=True),
        pricelist_docs=read_table(spark, path, "pricelist_docs"),
    )


def read_feed(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a change feed with its declared schema (columns in canonical order)."""
    schema = FEED_TABLES[name]
    df = spark.read.parquet(table_path(path, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
