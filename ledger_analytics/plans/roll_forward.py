"""Apply every change feed to the ledger in one run and write the next snapshot.

The feeds are applied whole, one after the other, each to what the one before it
left: staff, services, price list, orders, payments, line descriptions.  An order
may thus name a staff member or service that has just been added, and payments
and description edits reach the new sales and lines.

The snapshot folder gets the six ledger tables, ``constraint_violations``, and under
``_work`` each feed's refused changes with their reason.  All ids and times come from
the input, so a rerun gives the same snapshot.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.operators import change_log as CL
from ledger_analytics.operators import details as D
from ledger_analytics.operators import orders as O
from ledger_analytics.operators import staff as ST
from ledger_analytics.operators import updates as U
from ledger_analytics.operators.pricing import flatten_pricelist
from ledger_analytics.operators.quality import check_constraints
from ledger_analytics.plans.changes import edit_pricelist
from ledger_analytics.plans.ingest import ingest_feed, ingested_ledger
from ledger_analytics.session import new_output_dir, stored
from ledger_analytics.sinks.snapshot import read_back, write_ledger, write_table
from ledger_analytics.sources.ledger import load_ledger, read_feed, table_path
from ledger_analytics.sources.pricelist import read_pricelist


def roll_forward(spark: SparkSession, path: str, out: str) -> str:
    """Write the ledger in ``path`` after all its feeds to the new folder ``out``."""
    ledger = load_ledger(spark, path)

    def applied(feed: str, table: str, merged: DataFrame, rejects: DataFrame) -> DataFrame:
        """The changed table, written so that later feeds do not compute it again."""
        work = f"{out}/_work/{feed}"
        write_table(rejects, work, "quarantine")
        write_table(merged, work, table)
        return read_back(spark, work, table)

    ledger = replace(ledger, users=applied("staff_changes", "staff_users", *ST.apply_staff_changes(
        ledger.users, read_feed(spark, path, "staff_changes"))))
    ledger = replace(ledger, services=applied("service_changes", "service_catalog", *U.apply_service_changes(
        ledger.services, read_feed(spark, path, "service_changes"))))
    work = f"{out}/_work/pricelist_changes"
    edit_pricelist(spark, ledger.pricelist_docs, read_feed(spark, path, "pricelist_changes"), work)
    ledger = replace(ledger, pricelist_docs=read_back(spark, work, "pricelist_docs"))
    run = ingest_feed(spark, ledger, read_feed(spark, path, "order_feed"), f"{out}/_work/order_feed",
                      write_snapshot=False)
    ledger = ingested_ledger(spark, ledger, run)
    sales, refused = U.apply_payments(ledger.sales, read_feed(spark, path, "payment_updates"))
    write_table(refused, f"{out}/_work/payment_updates", "quarantine")
    items, refused = U.apply_description_edits(ledger.items, ledger.sales, read_feed(spark, path, "item_edits"))
    write_table(refused, f"{out}/_work/item_edits", "quarantine")
    write_ledger(replace(ledger, sales=sales, items=items), out)
    write_table(check_constraints(load_ledger(spark, out)), out, "constraint_violations")
    return out


def roll_forward_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Details of every sale, old and new, after all change feeds."""
    return D.sale_details(load_ledger(spark, roll_forward(spark, path, new_output_dir(spark, "ledger-snapshots"))))


def change_log(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Log in ``out`` what ``roll_forward`` from ``path`` to ``out`` added and changed,
    and by which request.

    Undoing all logged changes in the new snapshot gives the old staff, services,
    customers, sales and lines again.  The log is written table by table, as one plan
    over all of them would take much of the driver's memory.
    """
    old, new = load_ledger(spark, path), load_ledger(spark, out)

    def requests(feed: str) -> tuple[DataFrame, DataFrame]:
        return read_feed(spark, path, feed), read_back(spark, f"{out}/_work/{feed}", "quarantine")

    ingest = f"{out}/_work/order_feed/_ingest"
    orders = O.accepted(read_back(spark, ingest, "validated_requests"))
    new_sales = read_back(spark, ingest, "new_sales").select(F.col("sale_id").alias("id"), "seq")
    new_lines = read_back(spark, ingest, "new_lines").select(F.col("item_id").alias("id"), "seq")
    new_staff, staff = CL.staff_requests(old.users, *requests("staff_changes"))
    new_services, services = CL.service_requests(old.services, *requests("service_changes"))
    new_customers, customers = CL.customer_requests(old.customers, new.customers, orders)
    sales = CL.sale_requests(read_feed(spark, path, "payment_updates"))
    lines = CL.line_requests(*requests("item_edits"))
    pricelist = flatten_pricelist(read_pricelist(spark, old.pricelist_docs))
    for part in (
        CL.added_rows("staff_users", "staff_changes", new_staff),
        CL.added_rows("service_catalog", "service_changes", new_services),
        CL.added_rows("customers", "order_feed", new_customers),
        CL.added_rows("sale_headers", "order_feed", new_sales),
        CL.added_rows("sale_items", "order_feed", new_lines),
        CL.changed_values("staff_users", "staff_changes", staff, old.users, new.users),
        CL.changed_values("service_catalog", "service_changes", services, old.services, new.services),
        CL.changed_values("customers", "order_feed", customers, old.customers, new.customers),
        CL.changed_values("sale_headers", "payment_updates", sales, old.sales, new.sales),
        CL.changed_values("sale_items", "item_edits", lines, old.items, new.items),
        CL.changed_pricelist(stored(pricelist, "old-pricelist"),
                             read_back(spark, f"{out}/_work/pricelist_changes", "pricelist_flat")),
    ):
        part.write.mode("append").parquet(table_path(out, "change_log"))
    return read_back(spark, out, "change_log")


def ledger_change_log(spark: SparkSession, path: str) -> DataFrame:
    """Roll the ledger forward and keep the log of all changes with the new snapshot."""
    return change_log(spark, path, roll_forward(spark, path, new_output_dir(spark, "ledger-snapshots")))
