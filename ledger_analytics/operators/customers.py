"""Customer reports: summary, literal search, phone lookup and order history.

Sales are reduced to one row per customer (map-side partial aggregation makes
the hotel account that owns a tenth of all sales cheap) before they meet the
customer table, so the join never fans out.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, functions as F

from ledger_analytics.operators.updates import split_by_ids
from ledger_analytics.sources.feeds import parse_order_feed
from ledger_analytics.sources.ledger import Ledger


def customer_totals(sales: DataFrame) -> DataFrame:
    """Per customer id: order count, total spent and the exact-'unpaid' amount."""
    amount = F.col("total_amount")
    return sales.groupBy(F.col("customer_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(amount), F.lit(0)).alias("total_spent"),
        F.coalesce(F.sum(F.when(F.col("payment_status") == "unpaid", amount)), F.lit(0))
        .alias("outstanding_amount"))


def customer_summary(ledger: Ledger, ordered: bool = True) -> DataFrame:
    """Every customer with totals (zeros without sales), newest customer first."""
    totals = customer_totals(ledger.sales)
    out = (ledger.customers.join(totals, "id", "left")
           .select("id", "name", "phone", "address", "created_at",
                   F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                   F.coalesce("total_spent", F.lit(0)).cast("decimal(20,2)").alias("total_spent"),
                   F.coalesce("outstanding_amount", F.lit(0)).cast("decimal(20,2)")
                   .alias("outstanding_amount")))
    return out.orderBy(F.col("created_at").desc(), F.col("id").desc()) if ordered else out


def people(customers: DataFrame) -> DataFrame:
    """One row per person: the customer row with the lowest id, and ``merged_ids``.

    Customers are one person when the same digits 0-9 remain of their phones.  A
    phone without digits matches no other.
    """
    digits = F.regexp_replace(F.coalesce("phone", F.lit("")), "[^0-9]", "")
    person = F.when(digits != "", digits).otherwise(F.concat(F.lit("#"), F.col("id").cast("string")))
    return customers.groupBy(person.alias("person")).agg(
        F.min(F.struct("id", "name", "phone", "address", "created_at")).alias("kept"),
        F.sort_array(F.collect_set("id")).alias("merged_ids")).select("kept.*", "merged_ids")


def merge_people(ledger: Ledger, persons: DataFrame) -> Ledger:
    """``ledger`` with one customer per person, to whom all the person's sales move.

    Only sales of customers with duplicates are shuffled to find the kept id.
    """
    moved = persons.where(F.size("merged_ids") > 1).select(
        F.explode("merged_ids").alias("customer_id"), F.col("id").alias("kept_id"))
    possible, others = split_by_ids(ledger.sales, moved, "customer_id")
    sales = possible.join(moved, "customer_id", "left").withColumn(
        "customer_id", F.coalesce("kept_id", "customer_id")).select(ledger.sales.columns).unionByName(others)
    return replace(ledger, customers=persons.drop("merged_ids"), sales=sales)


def search_customers(summary: DataFrame, q: str) -> DataFrame:
    """Rows whose lower-cased name contains lower-cased ``q`` or whose phone
    contains ``q``; a literal match with no trimming and no wildcards."""
    needle = F.lit(q)
    return summary.filter(F.coalesce(F.lower("name").contains(F.lower(needle)), F.lit(False))
                          | F.coalesce(F.col("phone").contains(needle), F.lit(False)))


def lookup_customers(phones: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact-text phone lookup: one row per phone with ``found`` and the
    customer's id, name and address (the lowest id if a phone repeats)."""
    by_phone = customers.groupBy("phone").agg(
        F.min(F.struct("id", "name", "address")).alias("c"))
    return (phones.join(by_phone, "phone", "left")
            .select("phone", F.col("c").isNotNull().alias("found"),
                    F.col("c.id").alias("id"), F.col("c.name").alias("name"),
                    F.col("c.address").alias("address")))


def feed_phones(feed: DataFrame) -> DataFrame:
    """Distinct phones sent as JSON strings in well-formed order requests.

    Phones are read where the feed is scanned, so only they are shuffled.
    """
    parsed = parse_order_feed(feed)
    return (parsed.filter(F.col("is_object") & F.col("phone_is_string"))
            .select(F.col("customer_phone").alias("phone")).distinct())


def lookup_feed_customers(feed: DataFrame, customers: DataFrame) -> DataFrame:
    return lookup_customers(feed_phones(feed), customers)


def _line_totals(items: DataFrame) -> DataFrame:
    return items.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("quantity_total"))


def customer_orders_flat(ledger: Ledger) -> DataFrame:
    """Order history as one row per order, for customers with very many orders."""
    customers = ledger.customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"))
    staff = ledger.users.select(F.col("id").alias("staff_id"),
                                F.col("full_name").alias("staff_name"))
    lines = _line_totals(ledger.items).withColumnRenamed("sale_id", "id")
    return (ledger.sales.join(customers, "customer_id").join(staff, "staff_id")
            .join(lines, "id", "left")
            .select("customer_id", "customer_name", F.col("id").alias("sale_id"), "created_at",
                    "total_amount", "payment_status", "staff_name",
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                    F.coalesce("quantity_total", F.lit(0)).cast("decimal(20,1)")
                    .alias("quantity_total"),
                    F.when(F.col("payment_status") == "paid", "PAID").otherwise("OWING")
                    .alias("history_label"))
            .orderBy("customer_id", F.col("created_at").desc(), F.col("sale_id").desc()))


_TOTALS = """
WITH t AS (SELECT customer_id, COUNT(*) AS n, SUM(total_amount) AS spent,
                  SUM(CASE WHEN payment_status = 'unpaid' THEN total_amount END) AS owed
           FROM sale_headers GROUP BY customer_id)
SELECT c.id, c.name, c.phone, c.address, c.created_at, COALESCE(t.n, 0) AS total_orders,
       COALESCE(t.spent, 0) AS total_spent, COALESCE(t.owed, 0) AS outstanding_amount
FROM customers c LEFT JOIN t ON t.customer_id = c.id"""

# Reference SQL (DuckDB dialect) of the registered customer queries.

CUSTOMER_SUMMARY_SQL = _TOTALS + "\nORDER BY c.created_at DESC, c.id DESC"

CUSTOMERS_MATCHING_ADE_SQL = (
    _TOTALS + "\nWHERE contains(lower(c.name), lower('Ade')) OR contains(c.phone, 'Ade')")

FEED_PHONE_LOOKUP_SQL = """
WITH p AS (
  SELECT DISTINCT json_extract_string(body, '$.customer_phone') AS phone FROM order_feed
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.customer_phone') = 'VARCHAR'),
c AS (SELECT phone, min(id) AS id FROM customers GROUP BY phone)
SELECT p.phone, c.id IS NOT NULL AS found, c.id, k.name, k.address
FROM p LEFT JOIN c ON c.phone = p.phone LEFT JOIN customers k ON k.id = c.id
"""

CUSTOMER_ORDERS_FLAT_SQL = """
SELECT s.customer_id, c.name AS customer_name, s.id AS sale_id, s.created_at, s.total_amount,
       s.payment_status, u.full_name AS staff_name,
       (SELECT COUNT(*) FROM sale_items i WHERE i.sale_id = s.id) AS line_count,
       COALESCE((SELECT SUM(quantity) FROM sale_items i WHERE i.sale_id = s.id), 0) AS quantity_total,
       CASE WHEN s.payment_status = 'paid' THEN 'PAID' ELSE 'OWING' END AS history_label
FROM sale_headers s JOIN customers c ON c.id = s.customer_id JOIN staff_users u ON u.id = s.staff_id
"""
