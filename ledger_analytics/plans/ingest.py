"""Apply the order feed to a ledger snapshot and write the next snapshot.

Stages, each written once to the shared folder and read back so later stages
do not recompute the JSON parsing and numbering:

1. validate every distinct request; refused ones go to the quarantine table;
2. upsert customers from the accepted requests;
3. number the new sales in seq order and resolve their customers;
4. number the new lines in (seq, line_no) order;
5. write customers, sales and lines (partitioned by sale month) and copies of
   the small tables as a new snapshot.

Ids depend only on the inputs, so a rerun gives the same snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.operators import orders as O
from ledger_analytics.operators.customers import customer_summary, merge_people, people
from ledger_analytics.operators.sequence import max_id
from ledger_analytics.session import new_output_dir
from ledger_analytics.sinks.snapshot import items_with_month, read_back, write_ledger, write_table
from ledger_analytics.sources.ledger import MONTH_COLUMN, Ledger, load_ledger, read_feed


@dataclass(frozen=True)
class Ingested:
    """Where one ingest run wrote its tables."""

    snapshot: str
    work: str

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return read_back(spark, self.work, name)


def validate(spark: SparkSession, ledger: Ledger, feed: DataFrame, work: str) -> DataFrame:
    validated = O.validate_orders(feed, ledger.users, ledger.services)
    write_table(validated, work, "validated_requests")
    validated = read_back(spark, work, "validated_requests")
    write_table(O.quarantined(validated), work, "order_quarantine")
    return validated


def upsert(spark: SparkSession, ledger: Ledger, validated: DataFrame, work: str) -> DataFrame:
    write_table(O.upsert_customers(ledger.customers, O.accepted(validated)), work, "customers")
    return read_back(spark, work, "customers")


def ingest_feed(spark: SparkSession, ledger: Ledger, feed: DataFrame,
                out: str | None = None, write_snapshot: bool = True) -> Ingested:
    """Apply ``feed`` to ``ledger`` and write the next snapshot under ``out``.

    With ``write_snapshot=False`` only the stage tables are written; the caller
    builds the ledger with ``ingested_ledger`` and writes it itself.
    """
    out = out or new_output_dir(spark, "ledger-snapshots")
    run = ingest_validated(spark, ledger, validate(spark, ledger, feed, f"{out}/_ingest"), out)
    if write_snapshot:
        write_ledger(ingested_ledger(spark, ledger, run), out)
    return run


def ingest_validated(spark: SparkSession, ledger: Ledger, validated: DataFrame, out: str) -> Ingested:
    """Write the customers, new sales and new lines of validated requests."""
    work = f"{out}/_ingest"
    customers = upsert(spark, ledger, validated, work)
    orders = O.accepted(validated)
    sales = O.new_sales(orders, customers, max_id(ledger.sales))
    write_table(sales, work, "new_sales")
    sales = read_back(spark, work, "new_sales")
    lines = O.new_lines(orders, sales, max_id(ledger.items))
    write_table(lines, work, "new_lines")
    return Ingested(snapshot=out, work=work)


def ingested_ledger(spark: SparkSession, ledger: Ledger, run: Ingested) -> Ledger:
    """``ledger`` with the customers, sales and lines of an ingest run.

    All lines get their sale's month; only old ones that lack it look it up.
    """
    sales = ledger.sales.unionByName(O.as_sale_headers(run.table(spark, "new_sales")))
    lines = run.table(spark, "new_lines")
    return Ledger(
        users=ledger.users, services=ledger.services, pricelist_docs=ledger.pricelist_docs,
        customers=run.table(spark, "customers"), sales=sales,
        items=items_with_month(ledger.items, sales).unionByName(O.as_sale_items(lines, MONTH_COLUMN)))


def _run(spark: SparkSession, path: str) -> Ingested:
    return ingest_feed(spark, load_ledger(spark, path), read_feed(spark, path, "order_feed"))


def ingest_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """Accepted requests of the whole feed as new sales (seq to sale id)."""
    return _run(spark, path).table(spark, "new_sales")


def ingest_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The sale lines the feed appends, one per submitted line."""
    return _run(spark, path).table(spark, "new_lines").drop(MONTH_COLUMN)


def validate_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """Refused requests with the first rule each fails, from the quarantine table."""
    ledger = load_ledger(spark, path)
    work = new_output_dir(spark, "order-validation")
    validate(spark, ledger, read_feed(spark, path, "order_feed"), work)
    return read_back(spark, work, "order_quarantine")


def upsert_customers_from_feed(spark: SparkSession, path: str) -> DataFrame:
    """The customers table after all accepted requests (written for the snapshot)."""
    ledger = load_ledger(spark, path)
    work = new_output_dir(spark, "customer-upsert")
    validated = validate(spark, ledger, read_feed(spark, path, "order_feed"), work)
    return upsert(spark, ledger, validated, work)


def merge_duplicate_customers(spark: SparkSession, path: str) -> DataFrame:
    """Every person with their totals, once customers whose phones differ only in
    spacing or punctuation are merged in the ledger after the order feed.

    The merged ledger is written as a new snapshot.
    """
    ledger = load_ledger(spark, path)
    out = new_output_dir(spark, "ledger-snapshots")
    run = ingest_feed(spark, ledger, read_feed(spark, path, "order_feed"), out, write_snapshot=False)
    ledger = ingested_ledger(spark, ledger, run)
    write_table(people(ledger.customers), run.work, "people")
    persons = read_back(spark, run.work, "people")
    write_ledger(merge_people(ledger, persons), out)
    summary = customer_summary(load_ledger(spark, out), ordered=False)
    return summary.join(persons.select("id", "merged_ids"), "id").select(
        "id", "name", "phone", "address", "created_at", "merged_ids", "total_orders", "total_spent",
        "outstanding_amount")
