"""Orders that were submitted twice by mistake and would bill a customer twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.operators.orders import accepted, validate_orders
from ledger_analytics.sources.feeds import EXACT, line_values


def basket_digest(items: Column) -> Column:
    """Digest of a basket's lines: equal for the same lines in any order, with amounts compared by value."""
    def line(x):
        v = line_values(x)
        return F.struct(v["service_id"].alias("service_id"), v["item_type"].alias("item_type"),
                        v["quantity_exact"].alias("quantity"), x["unit_price"].try_cast(EXACT).alias("unit_price"),
                        v["subtotal_exact"].alias("subtotal"))

    return F.sha2(F.to_json(F.array_sort(F.transform(items, line))), 256)


def find_double_orders(feed: DataFrame, users: DataFrame, services: DataFrame, minutes: int = 10) -> DataFrame:
    """Groups of accepted requests by one staff member for one phone with equal lines, each
    at most ``minutes`` after the one before it, with the amount billed beyond the first."""
    orders = accepted(validate_orders(feed, users, services)).select(
        "seq", "event_ts", "staff_id", "customer_phone", "submitted_total", basket_digest(F.col("items")).alias("basket"))
    # Equal baskets have equal totals, and a session takes in events up to its end.
    groups = orders.groupBy("staff_id", "customer_phone", "basket",
                            F.session_window("event_ts", f"{minutes} minutes")).agg(
        F.sort_array(F.collect_list("seq")).alias("seqs"),
        F.round(F.first("submitted_total"), 2).cast("decimal(20,2)").alias("amount"))
    return groups.filter(F.size("seqs") > 1).select(
        F.col("seqs")[0].alias("first_seq"), "seqs", "staff_id", "customer_phone", "amount",
        (F.col("amount") * (F.size("seqs") - 1)).cast("decimal(20,2)").alias("overbilled"))
