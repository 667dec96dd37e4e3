"""Order feed to ledger: validate requests, upsert customers, append sales and lines.

Redelivered copies of a request (same ``seq``) count once.  The result equals
applying the accepted requests one by one in ``seq`` order: sale ids continue
the largest existing id in that order, a customer's name is the one of its
latest request and the address the latest non-empty one, and each line gets
the next line id in (seq, line_no) order.  All of it is expressed with
grouped aggregates (``max`` of a (seq, value) struct) and the bucketed
numbering of ``sequence``, so no step funnels the feed into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.operators.sequence import PLACE_BITS, max_id, next_ids, place, totals_before
from ledger_analytics.session import stored
from ledger_analytics.sinks.snapshot import sale_month
from ledger_analytics.sources.feeds import (
    EXACT, distinct_requests, line_is_complete, line_values, parse_order_feed)
from ledger_analytics.sources.ledger import MONTH_COLUMN

VALID_STATUSES = ("paid", "unpaid")


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _with_line_checks(requests: DataFrame, services: DataFrame) -> DataFrame:
    """Requests with the exact sum of their subtotals and ``bad_line``: some line
    is incomplete or names a service id not in the catalogue, or the sum is too
    large to store.

    Each request is judged by itself, with the catalogue's ids at hand, so that no
    lines are shuffled.
    """
    catalogue = services.agg(F.collect_set("id").alias("_services"))
    bad = F.exists("items", lambda x: ~line_is_complete(x) | ~F.array_contains(
        F.col("_services"), line_values(x)["service_id"]))
    # Wide enough for any line that can be stored; others make the request a bad one.
    total = F.aggregate("items", F.lit(0).cast("decimal(30,10)"), lambda acc, x: (
        acc + F.coalesce(x["subtotal"].try_cast("decimal(20,10)"), F.lit(0).cast("decimal(20,10)"))
    ).cast("decimal(30,10)"))
    checked = requests.crossJoin(F.broadcast(catalogue)).select(
        *requests.columns, bad.alias("bad_line"), total.cast(EXACT).alias("submitted_total"))
    too_large = F.col("submitted_total").try_cast("decimal(10,2)").isNull()
    return checked.withColumn("bad_line", F.coalesce("bad_line", F.lit(False)) | too_large)


def _staff_flag(requests: DataFrame, users: DataFrame) -> DataFrame:
    staff = users.select(F.col("id").alias("staff_id")).distinct().withColumn(
        "staff_known", F.lit(True))
    return requests.join(staff, "staff_id", "left").withColumn(
        "staff_known", F.coalesce(F.col("staff_known"), F.lit(False)))


def validate_orders(feed: DataFrame, users: DataFrame, services: DataFrame) -> DataFrame:
    """Every distinct request, parsed, with ``reason`` = the first rule it
    fails (null when accepted).  Only refused requests keep their ``body``."""
    requests = parse_order_feed(distinct_requests(feed))
    checked = _staff_flag(_with_line_checks(requests, services), users)
    reason = (F.when(~F.col("is_object"), "malformed")
              .when(_missing(F.col("customer_name")) | _missing(F.col("customer_phone")),
                    "missing_customer")
              .when(F.col("items").isNull() | (F.size("items") == 0), "no_items")
              .when(F.col("bad_line"), "bad_line")
              .when(F.col("has_status") & ~F.col("payment_status").isin(*VALID_STATUSES),
                    "bad_status")
              .when(~F.col("staff_known"), "unknown_staff"))
    return checked.withColumn("reason", reason).withColumn(
        "body", F.when(F.col("reason").isNotNull(), F.col("body"))).drop("bad_line", "staff_known")


def quarantined(validated: DataFrame) -> DataFrame:
    """Refused requests with their reason and body as received."""
    return validated.filter(F.col("reason").isNotNull()).select("seq", "event_ts", "staff_id", "reason", "body")


def accepted(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("reason").isNull())


def customer_changes(orders: DataFrame) -> DataFrame:
    """Per phone of the accepted ``orders``: latest name, latest non-empty address and
    first request, each with its seq.  Changes of several sets of orders can be merged
    by taking the largest, or for ``first`` the smallest, again."""
    has_address = F.col("address_is_string") & (F.col("customer_address") != "")
    return orders.groupBy(F.col("customer_phone").alias("phone")).agg(
        F.max(F.struct("seq", F.col("customer_name").alias("v"))).alias("latest_name"),
        F.max(F.when(has_address, F.struct("seq", F.col("customer_address").alias("v"))))
        .alias("latest_address"),
        F.min(F.struct("seq", "event_ts")).alias("first"))


def update_customers(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """``customers`` with the names and addresses of ``changes``."""
    return customers.join(changes, "phone", "left").select(
        "id", F.coalesce(F.col("latest_name.v"), F.col("name")).alias("name"), "phone",
        F.coalesce(F.col("latest_address.v"), F.col("address")).alias("address"),
        "created_at")


def new_customers(customers: DataFrame, changes: DataFrame, start: int) -> DataFrame:
    """A customer for each phone in ``changes`` that ``customers`` lack, with the seq of
    its first request; ids follow ``start`` in that order."""
    fresh = changes.join(customers.select("phone"), "phone", "left_anti").select(
        F.col("first.seq").alias("seq"), "phone",
        F.col("latest_name.v").alias("name"), F.col("latest_address.v").alias("address"),
        F.col("first.event_ts").alias("created_at"))
    return next_ids(fresh, "seq", start).select("seq", "id", "name", "phone", "address", "created_at")


def upsert_customers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Customers after the accepted ``orders``: exact-phone match; name from the
    latest request, address from the latest non-empty one (else kept); a new
    phone gets the next id in order of its first request and that request's time."""
    # Written, so that the orders are grouped once for both old and new customers.
    changes = stored(customer_changes(orders), "customer-changes")
    added = new_customers(customers, changes, max_id(customers)).drop("seq")
    return update_customers(customers, changes).unionByName(added)


def new_sales(orders: DataFrame, customers: DataFrame, sale_start: int) -> DataFrame:
    """One sale header per accepted request, in seq order from ``sale_start + 1``."""
    status = F.col("payment_status")
    # Written, so that the join has a plain side on either hand and Spark can split a
    # phone with very many requests.
    by_phone = stored(customers.groupBy(F.col("phone").alias("customer_phone")).agg(
        F.min("id").alias("customer_id")), "customer-phones")
    # Only seq and phone pass through the numbering and the customer lookup; the other
    # columns join the result once.
    ids = next_ids(orders.select("seq", "customer_phone"), "seq", sale_start, "sale_id").join(
        by_phone, "customer_phone", "left").select(F.col("seq").alias("_seq"), "sale_id", "customer_id")
    headers = orders.select(
        "seq", "staff_id", F.col("submitted_total").try_cast("decimal(10,2)").alias("total_amount"),
        "payment_status", F.when(status == "paid", F.col("event_ts")).alias("payment_date"),
        F.when(F.col("payment_method") != "", F.col("payment_method")).alias("payment_method"),
        F.col("event_ts").alias("created_at"),
        F.size("items").cast("int").alias("line_count"))
    return headers.join(ids, F.col("seq").eqNullSafe(F.col("_seq"))).select(
        "seq", "sale_id", "customer_id", "staff_id", "total_amount", "payment_status", "payment_date",
        "payment_method", "created_at", "line_count")


def _stored_line(x: Column) -> Column:
    """A submitted line (a struct of text fields) with the values that the ledger stores."""
    v = line_values(x)
    pieces = v["pieces_exact"].try_cast("int")
    return F.struct(
        v["service_id"].alias("service_id"), v["item_type"].alias("item_type"),
        v["quantity"].cast("decimal(10,1)").alias("quantity"),
        F.coalesce(F.when(pieces != 0, pieces), F.lit(1)).cast("int").alias("total_pieces"),
        v["unit_price"].try_cast("decimal(10,2)").alias("unit_price"),
        v["subtotal"].try_cast("decimal(10,2)").alias("subtotal"),
        F.when(v["description"] != "", v["description"]).alias("description"))


def new_lines(orders: DataFrame, sales: DataFrame, item_start: int) -> DataFrame:
    """One stored line per submitted line of an accepted request, as submitted.

    Line ids continue ``item_start`` in (seq, line_no) order.  ``sales`` are those of
    ``orders``, numbered in seq order without gaps.  ``sale_month`` is that of the sale, so
    that a snapshot need not look it up.

    The lines are shuffled once, into ranges of seq.  The places of an order and of a line in
    their range give their ids, once the first sale and the number of earlier lines are known
    for each range.  Requests come in order of time, so a range has the lines of few months.
    """
    dealt = (orders.select("seq", "event_ts", F.transform("items", _stored_line).alias("items"))
             .repartitionByRange("seq").sortWithinPartitions("seq")
             .select("seq", sale_month("event_ts").alias(MONTH_COLUMN), "items",
                     F.monotonically_increasing_id().alias("_order"))
             .select("seq", MONTH_COLUMN, "_order", F.posexplode("items").alias("_pos", "_x"))
             .select("seq", (F.col("_pos") + 1).cast("int").alias("line_no"), "_x.*", MONTH_COLUMN, "_order",
                     F.monotonically_increasing_id().alias("_line")))
    lines = stored(dealt, "order-lines")
    bucket = F.shiftright("_order", PLACE_BITS)
    ranges = lines.groupBy(bucket.alias("_range")).agg(
        F.min(F.struct("_order", "seq")).alias("_first"), F.count("*").alias("_lines"))
    firsts = sales.select(F.col("seq").alias("_seq"), "sale_id").join(
        F.broadcast(ranges), F.col("_seq").eqNullSafe(F.col("_first.seq"))).select(
        "_range", (F.col("sale_id") - place("_first._order")).alias("_sale"))
    offsets = totals_before(ranges, "_range", {"_before": "_lines"}).join(F.broadcast(firsts), "_range")
    return lines.join(F.broadcast(offsets), bucket == F.col("_range")).select(
        "seq", "line_no",
        (F.lit(item_start) + F.col("_before") + place("_line") + 1).cast("bigint").alias("item_id"),
        (F.col("_sale") + place("_order")).cast("bigint").alias("sale_id"),
        "service_id", "item_type", "quantity", "total_pieces", "unit_price", "subtotal", "description", MONTH_COLUMN)


def as_sale_headers(sales: DataFrame) -> DataFrame:
    """New sales in the canonical ``sale_headers`` layout."""
    return sales.select(F.col("sale_id").alias("id"), "customer_id", "staff_id", "total_amount",
                        "payment_status", "payment_date", "payment_method", "created_at",
                        F.col("created_at").alias("updated_at"))


def as_sale_items(lines: DataFrame, *keep: str) -> DataFrame:
    """New lines in the canonical ``sale_items`` layout, with the ``keep`` columns."""
    return lines.select(F.col("item_id").alias("id"), "sale_id", "service_id", "item_type",
                        "quantity", "total_pieces", "unit_price", "subtotal", "description", *keep)
