"""Constraint-check and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.operators import details as D
from ledger_analytics.operators import listings as L
from ledger_analytics.operators.quality import check_constraints
from ledger_analytics.plans import REPORT_YEAR
from ledger_analytics.session import new_output_dir
from ledger_analytics.sinks import exports as X
from ledger_analytics.sources.ledger import load_ledger


def check_ledger_constraints(spark: SparkSession, path: str) -> DataFrame:
    return check_constraints(load_ledger(spark, path)).orderBy(
        "table_name", "rule", "column_name", "row_key")


def export_yearly_sales_csv(spark: SparkSession, path: str, year: int = REPORT_YEAR,
                            out: str | None = None) -> DataFrame:
    """Write the year's sales list as CSV text and return (sale_id, line)."""
    listing = L.sales_ledger(load_ledger(spark, path), "year", year=year, ordered=False)
    lines = X.sales_csv_lines(listing)
    X.write_sales_csv(spark, lines, out or new_output_dir(spark, "sales-csv"))
    return (lines.orderBy(F.col("created_at").desc(), F.col("sale_id").desc())
            .select("sale_id", "line"))


def export_sale_details_json(spark: SparkSession, path: str,
                             out: str | None = None) -> DataFrame:
    """Write sale details as JSON (nulls kept) and return the files read back."""
    details = D.sale_details(load_ledger(spark, path))
    target = out or new_output_dir(spark, "sale-details-json")
    X.write_json(details, target)
    return X.read_json(spark, target, details.schema).orderBy("id")
