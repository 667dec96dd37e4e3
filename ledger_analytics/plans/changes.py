"""Jobs that merge a change feed into one ledger table and write the result.

Each job writes the merged table and a quarantine table of refused changes
into a fresh folder under the shared folder (never over its input), then
returns the merged table as read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.operators import pricelist_edits as PE
from ledger_analytics.operators import pricing as PR
from ledger_analytics.operators import staff as ST
from ledger_analytics.operators import updates as U
from ledger_analytics.session import new_output_dir
from ledger_analytics.sinks.snapshot import items_with_month, read_back, sale_month, write_table
from ledger_analytics.sources.ledger import MONTH_COLUMN, read_feed, read_table
from ledger_analytics.sources.pricelist import read_pricelist


def _write_pair(spark: SparkSession, kind: str, table: str, merged: DataFrame,
                rejects: DataFrame) -> DataFrame:
    """Write both tables; one with a ``sale_month`` is partitioned by it."""
    out = new_output_dir(spark, kind)
    write_table(rejects, out, "quarantine")
    write_table(merged, out, table, MONTH_COLUMN if MONTH_COLUMN in merged.columns else None)
    return read_back(spark, out, table).drop(MONTH_COLUMN)


def apply_payment_updates(spark: SparkSession, path: str) -> DataFrame:
    merged, rejects = U.apply_payments(read_table(spark, path, "sale_headers"),
                                       read_feed(spark, path, "payment_updates"))
    return _write_pair(spark, "payment-updates", "sale_headers",
                       merged.withColumn(MONTH_COLUMN, sale_month()), rejects)


def apply_item_description_edits(spark: SparkSession, path: str) -> DataFrame:
    sales = read_table(spark, path, "sale_headers")
    merged, rejects = U.apply_description_edits(
        read_table(spark, path, "sale_items", keep_month=True), sales, read_feed(spark, path, "item_edits"))
    return _write_pair(spark, "description-edits", "sale_items",
                       items_with_month(merged, sales), rejects)


def apply_service_changes(spark: SparkSession, path: str) -> DataFrame:
    merged, rejects = U.apply_service_changes(read_table(spark, path, "service_catalog"),
                                              read_feed(spark, path, "service_changes"))
    return _write_pair(spark, "service-changes", "service_catalog", merged, rejects)


def apply_staff_changes(spark: SparkSession, path: str) -> DataFrame:
    merged, rejects = ST.apply_staff_changes(read_table(spark, path, "staff_users"),
                                             read_feed(spark, path, "staff_changes"))
    return _write_pair(spark, "staff-changes", "staff_users", merged, rejects)


def apply_pricelist_changes(spark: SparkSession, path: str,
                            fallback_path: str | None = None) -> DataFrame:
    """The flattened price list after the editor's changes."""
    return edit_pricelist(spark, read_table(spark, path, "pricelist_docs"),
                          read_feed(spark, path, "pricelist_changes"),
                          new_output_dir(spark, "pricelist-changes"), fallback_path)


def edit_pricelist(spark: SparkSession, docs: DataFrame, changes: DataFrame, out: str,
                   fallback_path: str | None = None) -> DataFrame:
    """Apply editor changes, write the re-nested document as row 1 of a new
    ``pricelist_docs`` table in ``out``, and return the flattened result."""
    flat = PR.flatten_pricelist(read_pricelist(spark, docs, fallback_path))
    merged, rejects = PE.apply_pricelist_changes(flat, changes)
    write_table(rejects, out, "quarantine")
    write_table(merged, out, "pricelist_flat")
    merged = read_back(spark, out, "pricelist_flat")
    stamp = changes.join(rejects.select("seq"), "seq", "left_anti").agg(
        F.max("event_ts")).first()[0]
    if stamp is None:  # nothing was accepted, so the document keeps its time
        stamp = docs.agg(F.max("updated_at")).first()[0]
    stamp_col = F.lit(stamp).cast("timestamp_ntz")
    write_table(PE.renest(merged, stamp_col), out, "pricelist_docs")
    return merged
