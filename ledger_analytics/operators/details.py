"""Sale details with nested lines, staff reports, receipts and list labels.

Lines are grouped per sale with ``collect_list`` of a struct whose first field
is the line id, then ``sort_array``: the list is ordered by line id without a
global sort, and every group is bounded by one sale's lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from ledger_analytics.functions.periods import in_period
from ledger_analytics.functions.text import day_and_time, naira, non_empty, slip_number
from ledger_analytics.sources.ledger import Ledger

DETAIL_LINE = T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("service_id", T.LongType()),
    T.StructField("service_name", T.StringType()), T.StructField("item_type", T.StringType()),
    T.StructField("quantity", T.DecimalType(10, 1)), T.StructField("total_pieces", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(10, 2)), T.StructField("subtotal", T.DecimalType(10, 2)),
    T.StructField("description", T.StringType())])

STAFF_LINE = T.StructType([f for f in DETAIL_LINE.fields if f.name != "service_id"])


def nested_lines(items: DataFrame, services: DataFrame, line_type: T.StructType,
                 service_join: str = "inner") -> DataFrame:
    """(sale_id, items): each sale's lines as a list ordered by line id."""
    names = services.select(F.col("id").alias("service_id"), F.col("name").alias("service_name"))
    # Lines are gathered by sale before they get the longer service names.
    lines = items.repartition("sale_id").join(names, "service_id", service_join).withColumnRenamed("id", "item_id")
    struct = F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in line_type.fields])
    return lines.groupBy("sale_id").agg(F.sort_array(F.collect_list(struct)).alias("items"))


def _with_lines(sales: DataFrame, lines: DataFrame, line_type: T.StructType) -> DataFrame:
    empty = F.array().cast(T.ArrayType(line_type))
    return (sales.join(lines.withColumnRenamed("sale_id", "id"), "id", "left")
            .withColumn("items", F.coalesce(F.col("items"), empty)))


def sale_details(ledger: Ledger, sale_ids=None) -> DataFrame:
    """Header, customer and staff contacts and lines (with service names) of
    every sale whose customer and staff member exist."""
    sales = ledger.sales
    items = ledger.items
    if sale_ids is not None:
        ids = list(sale_ids)
        sales = sales.filter(F.col("id").isin(ids))
        items = items.filter(F.col("sale_id").isin(ids))
    customers = ledger.customers.select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"),
        F.col("phone").alias("customer_phone"), F.col("address").alias("customer_address"))
    staff = ledger.users.select(
        F.col("id").alias("staff_id"), F.col("full_name").alias("staff_name"),
        F.col("address").alias("staff_address"), F.col("phone").alias("staff_phone"))
    lines = nested_lines(items, ledger.services, DETAIL_LINE)
    # The few staff members come last, so that their contacts are not shuffled with each sale.
    return _with_lines(sales.join(customers, "customer_id"), lines, DETAIL_LINE).join(staff, "staff_id").select(
        "id", "total_amount", "payment_status", "payment_date", "payment_method", "created_at",
        "customer_name", "customer_phone", "customer_address", "staff_name", "staff_address",
        "staff_phone", "items")


def staff_sales(ledger: Ledger, period: str, as_of, staff_id=None,
                tz: str = "UTC") -> DataFrame:
    """A staff member's sales of a period (all staff when ``staff_id`` is None)
    with customer details and nested lines, newest first.  Customer and
    service joins are left joins; a sale without lines has an empty list."""
    sales = ledger.sales.filter(in_period(F.col("created_at"), period, as_of, tz=tz))
    if staff_id is not None:
        sales = sales.filter(F.col("staff_id") == F.lit(staff_id))
    customers = ledger.customers.select(F.col("id").alias("customer_id"),
                                        F.col("name").alias("customer_name"),
                                        F.col("phone").alias("customer_phone"))
    chosen = sales.select(F.col("id").alias("sale_id"))
    items = ledger.items.join(chosen, "sale_id", "left_semi")
    lines = nested_lines(items, ledger.services, STAFF_LINE, "left")
    return (_with_lines(sales.join(customers, "customer_id", "left"), lines, STAFF_LINE)
            .select("id", "total_amount", "payment_status", "payment_method", "created_at",
                    "customer_name", "customer_phone", "items")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


RECEIPT_LINE = T.StructType([T.StructField("label", T.StringType()),
                             T.StructField("pieces", T.DecimalType(11, 1)),
                             T.StructField("subtotal", T.DecimalType(10, 2))])


def build_receipts(details: DataFrame, branch_address: str = "Head office",
                   branch_phone: str = "-") -> DataFrame:
    """Printable receipt fields from ``sale_details`` rows.

    The total is the sum of line subtotals (not the stored sale total); a paid
    sale's deposit is the total and its balance 0, anything else owes the total.
    The staff member's address and phone replace the branch defaults when set.
    """
    paid = F.col("payment_status").eqNullSafe("paid")
    lines = F.transform(F.col("items"), lambda x: F.struct(
        F.upper(x["item_type"]).alias("label"),
        F.coalesce(x["total_pieces"].cast("decimal(11,1)"), x["quantity"].cast("decimal(11,1)"))
        .alias("pieces"),
        x["subtotal"].alias("subtotal")))
    zero_pieces = F.lit(0).cast("decimal(21,1)")
    zero_money = F.lit(0).cast("decimal(20,2)")
    total_pieces = F.aggregate(F.col("lines"), zero_pieces,
                               lambda acc, x: (acc + F.coalesce(x["pieces"], F.lit(0)))
                               .cast("decimal(21,1)"))
    total = F.aggregate(F.col("lines"), zero_money,
                        lambda acc, x: (acc + F.coalesce(x["subtotal"], F.lit(0)))
                        .cast("decimal(20,2)"))
    method = F.upper(F.coalesce(non_empty(F.col("payment_method")), F.lit("cash")))
    return (details.withColumn("lines", lines)
            .select(
                "id",
                slip_number(F.col("id")).alias("slip_no"),
                day_and_time(F.col("created_at")).alias("order_time"),
                F.date_format(F.date_add(F.to_date("created_at"), 3), "dd/MM/yyyy")
                .alias("collection_date"),
                F.when(paid, F.concat(method, F.lit(" (PAID)"))).otherwise("PENDING")
                .alias("payment_type"),
                F.when(paid, "ACCEPTED").otherwise("PENDING").alias("receipt_status"),
                F.coalesce(non_empty(F.col("staff_address")), F.lit(branch_address))
                .alias("branch_address"),
                F.coalesce(non_empty(F.col("staff_phone")), F.lit(branch_phone))
                .alias("branch_phone"),
                F.coalesce(non_empty(F.col("customer_name")), F.lit("-")).alias("customer_name"),
                F.col("lines").cast(T.ArrayType(RECEIPT_LINE)).alias("lines"),
                total_pieces.alias("total_pieces"),
                total.alias("total"),
                zero_money.alias("discount"),
                F.when(paid, total).otherwise(zero_money).alias("deposit"),
                F.when(paid, zero_money).otherwise(total).alias("balance")))


def label_ledger(listing: DataFrame, style: str) -> DataFrame:
    """Display columns of a sales list.

    ``admin``: customer label (name, else phone, else 'Walk-in'), amount
    'NGN 1,234.5' and the status text.  ``staff``: slip number, customer label
    (name, else 'Walk-in') and status with the upper-cased method, e.g.
    'paid (POS)'.  ``history``: 'PAID' or 'OWING'.
    """
    name, phone = non_empty(F.col("customer_name")), non_empty(F.col("customer_phone"))
    if style == "admin":
        return listing.select(
            "id", F.coalesce(name, phone, F.lit("Walk-in")).alias("customer_label"),
            naira(F.col("total_amount")).alias("amount_label"),
            F.coalesce(F.col("payment_status"), F.lit("")).alias("status_label"))
    if style == "staff":
        method = non_empty(F.col("payment_method"))
        status = F.concat(F.coalesce(non_empty(F.col("payment_status")), F.lit("—")),
                          F.when(method.isNotNull(),
                                 F.concat(F.lit(" ("), F.upper(method), F.lit(")")))
                          .otherwise(F.lit("")))
        return listing.select(
            "id", slip_number(F.col("id")).alias("slip_no"),
            F.coalesce(name, F.lit("Walk-in")).alias("customer_label"),
            status.alias("status_label"))
    if style == "history":
        return listing.withColumn(
            "history_label",
            F.when(F.col("payment_status").eqNullSafe("paid"), "PAID").otherwise("OWING"))
    raise ValueError(f"unknown label style {style!r}")


_DETAIL_SQL = """
SELECT s.id, s.total_amount, s.payment_status, s.payment_date, s.payment_method, s.created_at,
       c.name AS customer_name, c.phone AS customer_phone, c.address AS customer_address,
       u.full_name AS staff_name, u.address AS staff_address, u.phone AS staff_phone,
       COALESCE((SELECT list({'item_id': i.id, 'service_id': i.service_id, 'service_name': v.name,
                              'item_type': i.item_type, 'quantity': i.quantity,
                              'total_pieces': i.total_pieces, 'unit_price': i.unit_price,
                              'subtotal': i.subtotal, 'description': i.description} ORDER BY i.id)
                 FROM sale_items i JOIN service_catalog v ON v.id = i.service_id
                 WHERE i.sale_id = s.id), []) AS items
FROM sale_headers s JOIN customers c ON c.id = s.customer_id JOIN staff_users u ON u.id = s.staff_id
"""

# Reference SQL (DuckDB dialect) of the registered detail queries.

SALE_DETAILS_SQL = _DETAIL_SQL


def _staff_sales_sql(first: str) -> str:
    return f"""
SELECT s.id, s.total_amount, s.payment_status, s.payment_method, s.created_at,
       c.name AS customer_name, c.phone AS customer_phone,
       COALESCE((SELECT list({{'item_id': i.id, 'service_name': v.name, 'item_type': i.item_type,
                              'quantity': i.quantity, 'total_pieces': i.total_pieces,
                              'unit_price': i.unit_price, 'subtotal': i.subtotal,
                              'description': i.description}} ORDER BY i.id)
                 FROM sale_items i LEFT JOIN service_catalog v ON v.id = i.service_id
                 WHERE i.sale_id = s.id), []) AS items
FROM sale_headers s LEFT JOIN customers c ON c.id = s.customer_id
WHERE s.staff_id = 7 AND CAST(s.created_at AS DATE) BETWEEN DATE '{first}' AND DATE '2026-03-14'
ORDER BY s.created_at DESC, s.id DESC
"""


STAFF_7_SALES_DAY_SQL = _staff_sales_sql("2026-03-14")
STAFF_7_SALES_LAST_7_SQL = _staff_sales_sql("2026-03-08")
STAFF_7_SALES_MONTH_SQL = _staff_sales_sql("2026-03-01")

ADMIN_LABELS_2025_SQL = """
SELECT s.id,
       COALESCE(NULLIF(c.name, ''), NULLIF(c.phone, ''), 'Walk-in') AS customer_label,
       'NGN ' || rtrim(rtrim(format('{:,.3f}', COALESCE(s.total_amount, 0)), '0'), '.') AS amount_label,
       COALESCE(s.payment_status, '') AS status_label
FROM sale_headers s LEFT JOIN customers c ON c.id = s.customer_id
WHERE year(s.created_at) = 2025
"""

STAFF_LABELS_MONTH_SQL = """
SELECT s.id, '#' || lpad(CAST(s.id AS VARCHAR), CAST(GREATEST(8, length(CAST(s.id AS VARCHAR))) AS INTEGER), '0') AS slip_no,
       COALESCE(NULLIF(c.name, ''), 'Walk-in') AS customer_label,
       COALESCE(NULLIF(s.payment_status, ''), '—')
         || CASE WHEN COALESCE(s.payment_method, '') <> '' THEN ' (' || upper(s.payment_method) || ')'
                 ELSE '' END AS status_label
FROM sale_headers s LEFT JOIN customers c ON c.id = s.customer_id
WHERE CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'
"""

RECEIPTS_SQL = f"""
WITH d AS ({_DETAIL_SQL}),
l AS (SELECT d.*, list_transform(items, lambda x: {{'label': upper(x.item_type),
                 'pieces': CAST(COALESCE(x.total_pieces, x.quantity) AS DECIMAL(11,1)),
                 'subtotal': x.subtotal}}) AS lines FROM d)
SELECT id, '#' || lpad(CAST(id AS VARCHAR), CAST(GREATEST(8, length(CAST(id AS VARCHAR))) AS INTEGER), '0') AS slip_no,
       strftime(created_at, '%d/%m/%Y %H:%M') AS order_time,
       strftime(CAST(created_at AS DATE) + 3, '%d/%m/%Y') AS collection_date,
       CASE WHEN payment_status = 'paid'
            THEN upper(COALESCE(NULLIF(payment_method, ''), 'cash')) || ' (PAID)' ELSE 'PENDING' END
         AS payment_type,
       CASE WHEN payment_status = 'paid' THEN 'ACCEPTED' ELSE 'PENDING' END AS receipt_status,
       COALESCE(NULLIF(staff_address, ''), 'Head office') AS branch_address,
       COALESCE(NULLIF(staff_phone, ''), '-') AS branch_phone,
       COALESCE(NULLIF(customer_name, ''), '-') AS customer_name,
       lines,
       COALESCE(list_sum(list_transform(lines, lambda x: x.pieces)), 0) AS total_pieces,
       COALESCE(list_sum(list_transform(lines, lambda x: x.subtotal)), 0) AS total,
       0 AS discount,
       CASE WHEN payment_status = 'paid' THEN COALESCE(list_sum(list_transform(lines, lambda x: x.subtotal)), 0)
            ELSE 0 END AS deposit,
       CASE WHEN payment_status = 'paid' THEN 0
            ELSE COALESCE(list_sum(list_transform(lines, lambda x: x.subtotal)), 0) END AS balance
FROM l
"""


PAGE_LINE = T.StructType([f for f in STAFF_LINE.fields
                          if f.name not in ("total_pieces", "description")])


def customer_orders_page(ledger: Ledger, size: int = 50) -> DataFrame:
    """Every customer's orders with nested lines, newest first, in numbered pages.

    An order's position is its rank within its day plus the customer's orders of
    later days, so an account with very many orders is numbered day by day in
    parallel.  Orders whose customer or staff member is missing take no position.
    """
    customers = ledger.customers.select(F.col("id").alias("customer_id"))
    staff = ledger.users.select(F.col("id").alias("staff_id"), F.col("full_name").alias("staff_name"))
    orders = (ledger.sales.join(customers, "customer_id", "left_semi").join(staff, "staff_id")
              .withColumn("_day", F.col("created_at").cast("date")))
    later = Window.partitionBy("customer_id").orderBy(F.col("_day").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    before = (orders.groupBy("customer_id", "_day").count()
              .select("customer_id", "_day", F.coalesce(F.sum("count").over(later), F.lit(0)).alias("_before")))
    in_day = Window.partitionBy("customer_id", "_day").orderBy(F.col("created_at").desc(), F.col("id").desc())
    numbered = orders.withColumn("_rank", F.row_number().over(in_day)).join(before, ["customer_id", "_day"])
    position = (F.col("_before") + F.col("_rank")).cast("bigint")
    return (_with_lines(numbered, nested_lines(ledger.items, ledger.services, PAGE_LINE), PAGE_LINE)
            .select("customer_id", F.ceil(position / size).cast("bigint").alias("page"),
                    position.alias("position"), F.col("id").alias("sale_id"), "staff_id", "staff_name",
                    "total_amount", "payment_status", "payment_date", "payment_method", "created_at",
                    "updated_at", "items"))


# Reference SQL (DuckDB dialect) of the customers' order pages.
CUSTOMER_ORDERS_PAGE_SQL = """
WITH o AS (
  SELECT s.*, u.full_name, ROW_NUMBER() OVER (
           PARTITION BY s.customer_id ORDER BY s.created_at DESC, s.id DESC) AS position
  FROM sale_headers s JOIN customers c ON c.id = s.customer_id JOIN staff_users u ON u.id = s.staff_id)
SELECT customer_id, (position + 49) // 50 AS page, position, id AS sale_id, staff_id, full_name AS staff_name,
       total_amount, payment_status, payment_date, payment_method, created_at, updated_at,
       COALESCE((SELECT LIST({'item_id': i.id, 'service_name': v.name, 'item_type': i.item_type,
                              'quantity': i.quantity, 'unit_price': i.unit_price, 'subtotal': i.subtotal}
                             ORDER BY i.id)
                 FROM sale_items i JOIN service_catalog v ON v.id = i.service_id WHERE i.sale_id = o.id), []) AS items
FROM o"""
