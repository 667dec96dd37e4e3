"""Write a ledger snapshot: one folder per snapshot, never the one being read.

Sales and their lines are partitioned by ``sale_month`` (the UTC month of the
sale, ``yyyy-MM``), so period reports prune whole months.  Parquet has no
multi-table commit, so every run writes a fresh folder and readers switch to
it only after all tables are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledger_analytics.operators.pricelist_edits import renest
from ledger_analytics.sources.ledger import MONTH_COLUMN, Ledger, table_path


def sale_month(ts_col: str = "created_at"):
    return F.substring(F.col(ts_col).cast("string"), 1, 7)


def write_table(df: DataFrame, path: str, name: str, partition_by: str | None = None,
                gathered: bool = False) -> str:
    """Write a new table; partitions come in few files of balanced size.

    Rows that are ``gathered`` already, so that each task has few partitions, are not
    shuffled again.
    """
    target = table_path(path, name)
    if partition_by:
        # Adaptive execution gathers a partition's rows and splits those of a large one.
        (df if gathered else df.hint("rebalance", F.col(partition_by))).write.mode("errorifexists").partitionBy(
            partition_by).parquet(target, compression="zstd")
    else:
        df.write.mode("errorifexists").parquet(target, compression="zstd")
    return target


def items_with_month(items: DataFrame, sales: DataFrame) -> DataFrame:
    """Lines tagged with their sale's month; lines of a missing sale get null.

    Lines that already have a month keep it without a look at the sales.  Others are
    shuffled once, together with the sales, into ranges of sale ids.  Sales get their ids in
    order of time, so a range has few months and can be written as it is.
    """
    if MONTH_COLUMN in items.columns:
        return items
    months = sales.filter(F.col("id").isNotNull()).select(
        F.col("id").alias("sale_id"), sale_month().alias("_month"), F.lit(False).alias("_line"))
    both = items.withColumn("_line", F.lit(True)).unionByName(months, allowMissingColumns=True)
    # A sale comes before its lines, so that these need not be held together.
    earlier = Window.partitionBy("sale_id").orderBy("_line").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.repartitionByRange("sale_id").withColumn("_months", F.collect_list("_month").over(earlier))
    return found.filter("_line").select(*items.columns, F.explode_outer("_months").alias(MONTH_COLUMN))


def write_ledger(ledger: Ledger, path: str) -> str:
    """Persist all six tables of ``ledger`` under the new folder ``path``."""
    write_table(ledger.users, path, "staff_users")
    write_table(ledger.services, path, "service_catalog")
    write_table(ledger.pricelist_docs, path, "pricelist_docs")
    write_table(ledger.customers, path, "customers")
    write_table(ledger.sales.withColumn("sale_month", sale_month()), path, "sale_headers",
                "sale_month")
    write_table(items_with_month(ledger.items, ledger.sales), path, "sale_items", "sale_month", gathered=True)
    return path


def read_back(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(path, name))


def write_pricelist(flat: DataFrame, path: str, updated_at=None) -> str:
    """Write flattened price-list rows back as the one-row ``pricelist_docs``
    table (row id 1, both sections present, entries in position order)."""
    stamp = (F.lit(updated_at) if updated_at else F.current_timestamp()).cast("timestamp_ntz")
    return write_table(renest(flat, stamp), path, "pricelist_docs")
