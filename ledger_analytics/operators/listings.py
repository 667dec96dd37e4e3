"""Sales lists: period and equality filters, name lookups, paging, top-k.

Lists join the small staff table and the large customer table with left joins
(a missing staff member or customer leaves nulls, the sale stays).  Spark
broadcasts a side only when its measured size is under the broadcast
threshold; otherwise adaptive execution splits a hot customer's partition.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.functions.periods import in_period, local_date
from ledger_analytics.session import stored
from ledger_analytics.sources.ledger import Ledger

LIST_COLUMNS = ["id", "total_amount", "created_at", "payment_status", "staff_id",
                "staff_name", "customer_name", "customer_phone"]

DEFAULT_PAGE_SIZE = 50
MAX_PAGE_SIZE = 500


def newest_first(prefix: str = "") -> list[Column]:
    return [F.col(f"{prefix}created_at").desc(), F.col(f"{prefix}id").desc()]


def sales_in_period(sales: DataFrame, period: str, as_of=None, year: int | None = None,
                    tz: str = "UTC") -> DataFrame:
    """Sales whose local creation day falls in the named period."""
    return sales.filter(in_period(F.col("created_at"), period, as_of, year, tz))


def _given(value) -> bool:
    return value is not None and value != ""


def filter_sales(sales: DataFrame, payment_status: str | None = None,
                 staff_id: int | None = None, customer_id: int | None = None) -> DataFrame:
    """Optional exact-match filters joined by AND; absent or empty adds nothing."""
    for column, value in (("payment_status", payment_status), ("staff_id", staff_id),
                          ("customer_id", customer_id)):
        if _given(value):
            sales = sales.filter(F.col(column) == F.lit(value))
    return sales


def sales_with_service(sales: DataFrame, items: DataFrame, service_id) -> DataFrame:
    """Sales with at least one line of ``service_id``, each once (a semi join)."""
    lines = items.filter(F.col("service_id") == F.lit(service_id)).select(
        F.col("sale_id").alias("id"))
    return sales.join(lines, "id", "left_semi")


def _named(sales: DataFrame, ledger: Ledger) -> DataFrame:
    staff = ledger.users.select(F.col("id").alias("staff_id"),
                                F.col("full_name").alias("staff_name"))
    customers = ledger.customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"),
                                        F.col("phone").alias("customer_phone"))
    return sales.join(staff, "staff_id", "left").join(customers, "customer_id", "left")


def sales_ledger(ledger: Ledger, period: str, as_of=None, year: int | None = None,
                 payment_status: str | None = None, staff_id=None, service_id=None,
                 customer_id=None, tz: str = "UTC", ordered: bool = True,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """The sales list of a period with staff and customer names, newest first,
    and further columns of the sales in ``extra``."""
    sales = sales_in_period(ledger.sales, period, as_of, year, tz)
    sales = filter_sales(sales, payment_status, staff_id, customer_id)
    if _given(service_id):
        sales = sales_with_service(sales, ledger.items, service_id)
    listed = _named(sales, ledger).select(*LIST_COLUMNS, *extra)
    return listed.orderBy(*newest_first()) if ordered else listed


def page_bounds(page: int | None, limit: int | None) -> tuple[int, int]:
    """Offset and size of a page: size defaults to 50 (also for 0), at most 500."""
    if limit is not None and limit < 0:
        raise ValueError("page size must not be negative")
    size = min(limit or DEFAULT_PAGE_SIZE, MAX_PAGE_SIZE)
    number = max(page or 1, 1)
    return (number - 1) * size, size


def sales_page(ledger: Ledger, year: int, page: int = 1, limit: int | None = None,
               payment_status: str | None = None, staff_id=None, service_id=None,
               tz: str = "UTC") -> DataFrame:
    """One page of a year's filtered list with each row's 1-based position.

    Counts per day (at most 366) tell which days the page touches, so any page
    numbers only the sales of these, a day in each task.  Names are looked up
    for the rows of the page alone.
    """
    offset, size = page_bounds(page, limit)
    sales = filter_sales(sales_in_period(ledger.sales, "year", year=year, tz=tz),
                         payment_status, staff_id)
    if _given(service_id):
        sales = sales_with_service(sales, ledger.items, service_id)
    sales = sales.withColumn("day", local_date(F.col("created_at"), tz))
    newer = F.coalesce(F.sum("n").over(Window.orderBy(F.col("day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    days = (sales.groupBy("day").agg(F.count(F.lit(1)).alias("n")).select("day", "n", newer.alias("newer"))
            .filter((F.col("newer") < offset + size) & (F.col("newer") + F.col("n") > offset)))
    within_day = F.row_number().over(Window.partitionBy("day").orderBy(*newest_first()))
    # Written, so that the name lookups below do not find the page again.
    rows = stored(
        sales.join(F.broadcast(days), "day")
        .withColumn("position", (F.col("newer") + within_day).cast("bigint"))
        .filter(F.col("position").between(offset + 1, offset + size)), "sales-page")
    buyers = ledger.customers.join(
        F.broadcast(rows.select(F.col("customer_id").alias("id"))), "id", "left_semi")
    return (_named(rows, replace(ledger, customers=buyers)).select("position", *LIST_COLUMNS)
            .orderBy("position"))


def sales_count(ledger: Ledger, year: int, limit: int | None = None,
                payment_status: str | None = None, staff_id=None, service_id=None,
                tz: str = "UTC") -> DataFrame:
    """Number of matching sales and the page count, at least one page."""
    _, size = page_bounds(1, limit)
    sales = filter_sales(sales_in_period(ledger.sales, "year", year=year, tz=tz),
                         payment_status, staff_id)
    if _given(service_id):
        sales = sales_with_service(sales, ledger.items, service_id)
    total = F.count(F.lit(1))
    return sales.agg(total.alias("total"),
                     F.greatest(F.lit(1), F.ceil(total / F.lit(size))).cast("bigint")
                     .alias("total_pages"))


def latest_sales(ledger: Ledger, k: int = 1) -> DataFrame:
    """The k sales with the highest ids, one row per line (null line columns
    for a sale without lines).  The top-k is a bounded per-task heap."""
    top = ledger.sales.orderBy(F.col("id").desc()).limit(k).select(
        F.col("id").alias("sale_id"), "customer_id", "staff_id", "total_amount",
        "payment_status", "created_at")
    lines = ledger.items.select(F.col("id").alias("item_id"), "sale_id", "service_id",
                                "item_type", "quantity", "subtotal")
    # Only the k sales' lines pass the first join, whose small side is bounded by k.
    lines = lines.join(F.broadcast(top.select("sale_id")), "sale_id", "left_semi")
    return (top.join(lines, "sale_id", "left")
            .select("sale_id", "customer_id", "staff_id", "total_amount", "payment_status",
                    "created_at", "item_id", "service_id", "item_type", "quantity", "subtotal")
            .orderBy(F.col("sale_id").desc(), "item_id"))


def outstanding_sales(ledger: Ledger) -> DataFrame:
    """Unpaid sales of any age with the customer's name and phone, newest first."""
    customers = ledger.customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"),
                                        F.col("phone").alias("customer_phone"))
    return (ledger.sales.filter(F.col("payment_status") == "unpaid")
            .join(customers, "customer_id")
            .select(F.col("id").alias("sale_id"), "total_amount", "created_at",
                    "customer_name", "customer_phone")
            .orderBy(F.col("created_at").desc(), F.col("sale_id").desc()))


def piece_counts(items: DataFrame) -> DataFrame:
    """Per sale: pieces, else quantity, else 1, summed over its lines."""
    pieces = F.coalesce(F.col("total_pieces"), F.col("quantity"), F.lit(1))
    return items.groupBy("sale_id").agg(F.sum(pieces).cast("decimal(21,1)").alias("item_count"))


def unpaid_sales(ledger: Ledger, q: str | None = None) -> DataFrame:
    """Unpaid sales with customer, staff and piece count, optionally searched.

    A non-blank trimmed ``q`` keeps sales whose customer name or phone matches
    ``%q%`` ignoring case, with ``%`` and ``_`` in ``q`` acting as wildcards.
    Lines are pre-aggregated per sale before the join (one row per sale).
    """
    customers = ledger.customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"),
                                        F.col("phone").alias("customer_phone"))
    staff = ledger.users.select(F.col("id").alias("staff_id"),
                                F.col("full_name").alias("staff_name"))
    sales = (ledger.sales.filter(F.col("payment_status") == "unpaid")
             .join(customers, "customer_id").join(staff, "staff_id"))
    text = (q or "").strip()
    items = ledger.items
    if text:
        pattern = f"%{text}%"
        sales = sales.filter(F.col("customer_name").ilike(pattern)
                             | F.col("customer_phone").ilike(pattern))
        # Only lines of the few matching sales reach the aggregation.  The sales are
        # written, so that they are found once for both their lines and the result.
        sales = stored(sales.select("id", "total_amount", "created_at", "customer_name",
                                    "customer_phone", "staff_name"), "matching-sales")
        items = items.join(sales.select(F.col("id").alias("sale_id")), "sale_id", "left_semi")
    counts = piece_counts(items).withColumnRenamed("sale_id", "id")
    return (sales.join(counts, "id", "left")
            .select("id", "total_amount", "created_at", "customer_name", "customer_phone",
                    "staff_name", "item_count")
            .orderBy(*newest_first()))


def staff_directory(users: DataFrame, active_only: bool = True, ids=None) -> DataFrame:
    """Staff accounts newest first; a null active flag counts as active."""
    if active_only:
        users = users.filter(~F.col("is_active").eqNullSafe(False))
    if ids is not None:
        users = users.filter(F.col("id").isin(list(ids)))
    return users.orderBy(*newest_first())


def active_services(services: DataFrame) -> DataFrame:
    """Services not deactivated (null counts as active), by name then id."""
    return (services.filter(~F.col("is_active").eqNullSafe(False))
            .orderBy(F.col("name"), F.col("id")))


_SHEADER = "id, customer_id, staff_id, total_amount, payment_status, payment_date, payment_method, created_at, updated_at"
_LIST = """s.id, s.total_amount, s.created_at, s.payment_status, s.staff_id,
       u.full_name AS staff_name, c.name AS customer_name, c.phone AS customer_phone"""
_NAMED = """FROM sale_headers s LEFT JOIN staff_users u ON u.id = s.staff_id
LEFT JOIN customers c ON c.id = s.customer_id"""

# Reference SQL (DuckDB dialect) of the registered list queries.

SALES_IN_LAST_31_DAYS_SQL = f"""
SELECT {_SHEADER} FROM sale_headers
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-02-12' AND DATE '2026-03-14'
"""

UNPAID_SALES_OF_STAFF_7_SQL = f"""
SELECT {_SHEADER} FROM sale_headers WHERE payment_status = 'unpaid' AND staff_id = 7
"""


def _list_sql(where: str) -> str:
    return f"SELECT {_LIST} {_NAMED} WHERE {where} ORDER BY s.created_at DESC, s.id DESC"


SALES_LIST_DAY_SQL = _list_sql("CAST(s.created_at AS DATE) = DATE '2026-03-14'")
SALES_LIST_LAST_7_SQL = _list_sql(
    "CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-08' AND DATE '2026-03-14'")
SALES_LIST_MONTH_SQL = _list_sql(
    "CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'")
SALES_LIST_YEAR_SQL = _list_sql("year(s.created_at) = 2025")
SALES_LIST_LAST_7_STAFF_7_SERVICE_3_SQL = _list_sql(
    "CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-08' AND DATE '2026-03-14' "
    "AND s.staff_id = 7 AND EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = s.id "
    "AND i.service_id = 3)")

SALES_OF_2025_WITH_SERVICE_3_SQL = """
SELECT id, total_amount, created_at, payment_status, staff_id, customer_id FROM sale_headers s
WHERE year(created_at) = 2025
  AND EXISTS (SELECT 1 FROM sale_items i WHERE i.sale_id = s.id AND i.service_id = 3)
"""

UNPAID_2025_PAGE_3_SQL = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY s.created_at DESC, s.id DESC) AS position, {_LIST}
  {_NAMED} WHERE year(s.created_at) = 2025 AND s.payment_status = 'unpaid')
WHERE position BETWEEN 101 AND 150 ORDER BY position
"""

UNPAID_2025_COUNT_SQL = """
SELECT COUNT(*) AS total, GREATEST(1, CAST(ceil(COUNT(*) / 50.0) AS BIGINT)) AS total_pages
FROM sale_headers WHERE year(created_at) = 2025 AND payment_status = 'unpaid'
"""

LATEST_5_SALES_SQL = """
SELECT s.id AS sale_id, s.customer_id, s.staff_id, s.total_amount, s.payment_status, s.created_at,
       i.id AS item_id, i.service_id, i.item_type, i.quantity, i.subtotal
FROM (SELECT * FROM sale_headers ORDER BY id DESC LIMIT 5) s
LEFT JOIN sale_items i ON i.sale_id = s.id
ORDER BY s.id DESC, i.id
"""

OUTSTANDING_SALES_SQL = """
SELECT s.id AS sale_id, s.total_amount, s.created_at, c.name AS customer_name, c.phone AS customer_phone
FROM sale_headers s JOIN customers c ON c.id = s.customer_id
WHERE s.payment_status = 'unpaid' ORDER BY s.created_at DESC, s.id DESC
"""

UNPAID_SALES_SEARCH_ADE_SQL = """
SELECT s.id, s.total_amount, s.created_at, c.name AS customer_name, c.phone AS customer_phone,
       u.full_name AS staff_name,
       (SELECT SUM(COALESCE(i.total_pieces, i.quantity, 1)) FROM sale_items i WHERE i.sale_id = s.id)
         AS item_count
FROM sale_headers s JOIN customers c ON c.id = s.customer_id JOIN staff_users u ON u.id = s.staff_id
WHERE s.payment_status = 'unpaid' AND (c.name ILIKE '%Ade%' OR c.phone ILIKE '%Ade%')
ORDER BY s.created_at DESC, s.id DESC
"""

ACTIVE_STAFF_DIRECTORY_SQL = """
SELECT id, username, full_name, role, address, phone, is_active, created_at, updated_at
FROM staff_users WHERE is_active IS DISTINCT FROM false ORDER BY created_at DESC, id DESC
"""

ACTIVE_SERVICES_SQL = """
SELECT id, name, description, base_price, is_active, created_at, updated_at
FROM service_catalog WHERE is_active IS DISTINCT FROM false
ORDER BY name COLLATE "binary", id
"""
