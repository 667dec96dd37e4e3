"""Read ledger tables from the shop's operational database over JDBC.

The read is split into ``partitions`` ranges of ``id`` so every executor pulls
its own slice in parallel; the range bounds come from one ``min``/``max``
query.  The result is conformed to the canonical schema, so a MySQL,
PostgreSQL or SQLite extract looks the same to every later job.  The JDBC
driver jar of the database must be on Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.schemas import LEDGER_TABLES
from ledger_analytics.sources.conform import conform_schema


def id_bounds(spark: SparkSession, url: str, table: str,
              properties: dict[str, str]) -> tuple[int, int]:
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) bounds",
        properties=properties).first()
    lo, hi = bounds["lo"], bounds["hi"]
    return (int(lo), int(hi)) if lo is not None else (0, 0)


def read_ledger_jdbc(spark: SparkSession, url: str, table: str, partitions: int = 8,
                     properties: dict[str, str] | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """One ledger table read in ``partitions`` parallel id ranges."""
    if table not in LEDGER_TABLES:
        raise ValueError(f"unknown ledger table {table!r}")
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    lo, hi = id_bounds(spark, url, table, props)
    df = spark.read.jdbc(url, table, column="id", lowerBound=lo, upperBound=hi + 1,
                         numPartitions=max(1, partitions), properties=props)
    return conform_schema(df, table)


def read_ledger_tables(spark: SparkSession, url: str, partitions: int = 8,
                       properties: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All six ledger tables, each read in parallel ranges of id."""
    return {name: read_ledger_jdbc(spark, url, name, partitions, properties)
            for name in LEDGER_TABLES}
