"""Keep the sales ledger current from the order feed and payment updates.

Both feeds are read as file streams and unioned.  Every micro-batch validates its own
orders and numbers them where the orders before them ended, so it works through
what it brings and leaves earlier batches alone.  An order that comes late
moves the ids of all orders with a higher seq; these alone are numbered again, and
what earlier batches wrote for them is no longer read.  So work grows with how late
orders come, not with the history.

Reading the current ledger puts together what the batches have written, with names,
addresses and payment states of the highest seq.  The result never depends on how the
feeds were cut into batches, on the order in which they arrived or on rows that came
twice.  Ids of new sales are final once the feed is consumed up to their seq.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ledger_analytics.operators import orders as O
from ledger_analytics.operators import updates as U
from ledger_analytics.operators.sequence import max_id
from ledger_analytics.plans.ingest import validate
from ledger_analytics.schemas import ORDER_FEED, PAYMENT_UPDATES
from ledger_analytics.session import stored
from ledger_analytics.sinks.snapshot import items_with_month, read_back, write_table
from ledger_analytics.sources.ledger import MONTH_COLUMN, Ledger, load_ledger
from ledger_analytics.streaming import commits as C


def _changes(spark: SparkSession, orders_dir: str, orders_glob: str, payments_dir: str,
             payments_glob: str, max_files_per_trigger: int | None) -> DataFrame:
    def stream(schema, folder, glob):
        # Looking files up by themselves takes a single file, a folder and its partitions alike.
        reader = (spark.readStream.schema(schema).option("pathGlobFilter", glob)
                  .option("recursiveFileLookup", "true"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(folder)

    orders = stream(ORDER_FEED, orders_dir, orders_glob).select(
        F.lit("order").alias("kind"), "seq", "event_ts", "staff_id", "body",
        F.lit(None).cast("bigint").alias("sale_id"),
        F.lit(None).cast("string").alias("payment_status"),
        F.lit(None).cast("string").alias("payment_method"))
    payments = stream(PAYMENT_UPDATES, payments_dir, payments_glob).select(
        F.lit("payment").alias("kind"), "seq", "event_ts",
        F.lit(None).cast("bigint").alias("staff_id"), F.lit(None).cast("string").alias("body"),
        "sale_id", "payment_status", "payment_method")
    return orders.unionByName(payments)


def _parts(spark: SparkSession, base: str) -> DataFrame | None:
    """One row per batch that numbered orders: the seq from which it did and the ids in
    use before that.  A later batch may have taken over from ``until`` on."""
    parts = C.committed_rows(spark, base, "parts.parquet", keep_batch=True)
    later = Window.orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    return parts and parts.withColumn("until", F.min("from_seq").over(later))


def _numbered(spark: SparkSession, base: str, table: str) -> DataFrame | None:
    """Rows of ``table``, less those whose seq a later batch has numbered again."""
    parts = _parts(spark, base)
    return parts and (C.committed_rows(spark, base, f"{table}.parquet", keep_batch=True)
                      .join(F.broadcast(parts.select("batch_id", "until")), "batch_id")
                      .filter("until is null or seq < until").drop("until"))


def _ids_before(spark: SparkSession, base: str, ledger: Ledger, seq: int) -> dict[str, int]:
    """The last id in use before ``seq``, by the table of new rows."""
    parts = _parts(spark, base)
    part = parts and parts.filter((F.col("from_seq") <= seq) & (F.col("until").isNull() | (F.col("until") > seq))).first()
    if not part:
        return {"new_sales": max_id(ledger.sales), "new_lines": max_id(ledger.items),
                "new_customers": max_id(ledger.customers)}
    return {table: part[table] + _numbered(spark, base, table).filter(
        (F.col("batch_id") == part["batch_id"]) & (F.col("seq") < seq)).count()
        for table in ("new_sales", "new_lines", "new_customers")}


def _number_orders(spark: SparkSession, ledger: Ledger, accepted: DataFrame, base: str,
                   target: str) -> DataFrame | None:
    """Write the sales, lines and customers of ``accepted`` orders that have not come before,
    and again those of earlier orders with a higher seq than the first of them.

    Returns these sales, or None if all orders have come before.
    """
    earlier = C.committed_rows(spark, base, "validated_requests.parquet")
    fresh = accepted
    if earlier is not None:
        earlier = O.accepted(earlier)
        fresh = accepted.join(earlier.select("seq"), "seq", "left_anti")
    first = fresh.agg(F.min("seq")).first()[0]
    if first is None:
        return None
    start = _ids_before(spark, base, ledger, first)
    orders = fresh
    if earlier is not None:
        orders = stored(fresh.unionByName(earlier.filter(F.col("seq") >= first).dropDuplicates(["seq"])), "open-orders")
    write_table(O.customer_changes(orders), target, "customer_changes")
    changes = read_back(spark, target, "customer_changes")
    customers = ledger.customers.select("id", "phone")
    added = _numbered(spark, base, "new_customers")
    if added is not None:
        customers = customers.unionByName(added.filter(F.col("seq") < first).select("id", "phone"))
    customers = customers.join(changes.select("phone"), "phone", "left_semi")
    write_table(O.new_customers(customers, changes, start["new_customers"]), target, "new_customers")
    customers = customers.unionByName(read_back(spark, target, "new_customers").select("id", "phone"))
    write_table(O.new_sales(orders, customers, start["new_sales"]), target, "new_sales")
    sales = read_back(spark, target, "new_sales")
    write_table(O.new_lines(orders, sales, start["new_lines"]), target, "new_lines")
    write_table(spark.createDataFrame([{"from_seq": first, **start}],
                                      "from_seq long, new_sales long, new_lines long, new_customers long"),
                target, "parts")
    return sales


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, ledger_path: str,
                base: str) -> None:
    """Write the changes of one micro-batch, unless an earlier attempt has committed them.

    Refused orders and payment updates go to quarantine tables.  An update that
    names no sale so far is among these, but takes effect as soon as its sale exists.
    """
    if C.committed_path(spark, base, batch_id):
        return
    target = C.attempt_dir(base, batch_id)
    ledger = load_ledger(spark, ledger_path)
    orders, payments = (batch.filter(F.col("kind") == kind).select(*[f.name for f in schema.fields])
                        for kind, schema in (("order", ORDER_FEED), ("payment", PAYMENT_UPDATES)))
    new_sales = _number_orders(spark, ledger, O.accepted(validate(spark, ledger, orders, target)), base, target)
    write_table(payments, target, "payment_updates")
    payments = read_back(spark, target, "payment_updates")
    sales = ledger.sales.select("id")
    for table in (_numbered(spark, base, "new_sales"), new_sales):
        if table is not None:
            sales = sales.unionByName(table.select(F.col("sale_id").alias("id")))
    write_table(U.check_payments(sales, payments).filter("reason is not null"), target, "payment_quarantine")
    C.commit(spark, base, batch_id, target)


def run_ledger_stream(spark: SparkSession, ledger_path: str, base: str, checkpoint: str,
                      orders_dir: str, payments_dir: str, orders_glob: str = "*.parquet",
                      payments_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> None:
    """Consume both feeds from the start (or the checkpoint) and stop when
    caught up.  Changes go to ``base``; ``current_ledger`` reads them."""
    changes = _changes(spark, orders_dir, orders_glob, payments_dir, payments_glob,
                       max_files_per_trigger)
    query = (changes.writeStream
             .foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id,
                                                               ledger_path, base))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_ledger(spark: SparkSession, base: str, ledger_path: str) -> Ledger:
    """The ledger in ``ledger_path`` after all committed changes in ``base``."""
    ledger = load_ledger(spark, ledger_path)
    new_sales = _numbered(spark, base, "new_sales")
    if new_sales is not None:
        new_sales = O.as_sale_headers(new_sales)
        lines = O.as_sale_items(_numbered(spark, base, "new_lines"))
        if MONTH_COLUMN in ledger.items.columns:
            lines = items_with_month(lines, new_sales)
        customers = _numbered(spark, base, "new_customers").select(ledger.customers.columns)
        changes = C.committed_rows(spark, base, "customer_changes.parquet").groupBy("phone").agg(
            *[F.max(name).alias(name) for name in ("latest_name", "latest_address")])
        ledger = replace(ledger, sales=ledger.sales.unionByName(new_sales), items=ledger.items.unionByName(lines),
                         customers=O.update_customers(ledger.customers.unionByName(customers), changes))
    payments = C.committed_rows(spark, base, "payment_updates.parquet")
    return ledger if payments is None else replace(ledger, sales=U.pay(ledger.sales, U.latest_payments(payments)))
