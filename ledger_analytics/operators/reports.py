"""Revenue, garment, receivables and staff reports over the sales ledger.

Every report is one scan of ``sale_headers`` (joined to ``sale_items`` where it
counts garments) filtered by literal UTC bounds, so the date predicate reaches
the Parquet reader, followed by one partial/final aggregation.  Reports that
need several periods compute conditional sums in a single pass instead of one
scan per period.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledger_analytics.functions.periods import (
    as_date, in_days, in_period, local_date, period_days, week_number)
from ledger_analytics.sources.ledger import Ledger

REVENUE = "decimal(20,2)"
ITEMS = "decimal(20,1)"

MONTH_LABELS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def _zero_sum(c: Column, dtype: str = REVENUE) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(dtype)


def _revenue_aggs() -> list[Column]:
    return [_zero_sum(F.col("total_amount")).alias("revenue"),
            F.count(F.lit(1)).alias("sales_count")]


def daily_revenue(sales: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Revenue and sale count of one day, unpaid included; always one row."""
    day = as_date(as_of)
    return (sales.filter(in_period(F.col("created_at"), "day", day, tz=tz))
            .agg(*_revenue_aggs())
            .select(F.lit(day).alias("date"), "revenue", "sales_count"))


def weekly_revenue(sales: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Revenue per day over the eight days ending at ``as_of``, newest day first."""
    return (sales.filter(in_period(F.col("created_at"), "last_8", as_of, tz=tz))
            .groupBy(local_date(F.col("created_at"), tz).alias("date"))
            .agg(*_revenue_aggs())
            .orderBy(F.col("date").desc()))


def monthly_revenue(sales: DataFrame, as_of, week_mode: str = "sunday",
                    tz: str = "UTC") -> DataFrame:
    """Month-to-date revenue grouped by week of the year (see ``week_number``)."""
    day = local_date(F.col("created_at"), tz)
    return (sales.filter(in_period(F.col("created_at"), "month", as_of, tz=tz))
            .groupBy(week_number(day, week_mode).alias("week"))
            .agg(*_revenue_aggs())
            .orderBy("week"))


def _monthly(sales: DataFrame, year: int, tz: str) -> DataFrame:
    return (sales.filter(in_period(F.col("created_at"), "year", year=year, tz=tz))
            .groupBy(F.month(local_date(F.col("created_at"), tz)).alias("month"))
            .agg(*_revenue_aggs()))


def yearly_revenue(sales: DataFrame, year: int, tz: str = "UTC") -> DataFrame:
    """Revenue per month of ``year`` plus a total row that always exists.

    The total is re-aggregated from the (at most twelve) month rows, so the
    sales are scanned and shuffled once.
    """
    months = _monthly(sales, year, tz)
    total = months.agg(_zero_sum(F.col("revenue")).alias("revenue"),
                       F.coalesce(F.sum("sales_count"), F.lit(0)).cast("bigint").alias("sales_count"))
    return (months.select(F.col("month").cast("int"), F.lit(False).alias("is_total"),
                          "revenue", "sales_count")
            .unionByName(total.select(F.lit(None).cast("int").alias("month"),
                                      F.lit(True).alias("is_total"), "revenue", "sales_count"))
            .orderBy(F.col("is_total"), F.col("month")))


def yearly_revenue_dense(spark: SparkSession, sales: DataFrame, year: int,
                         tz: str = "UTC") -> DataFrame:
    """Exactly twelve month rows labelled Jan to Dec, zero-filled."""
    calendar = spark.createDataFrame(
        [(i + 1, label) for i, label in enumerate(MONTH_LABELS)], "month int, label string")
    months = _monthly(sales, year, tz)
    return (calendar.join(months, "month", "left")
            .select("month", "label",
                    F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"),
                    F.coalesce("sales_count", F.lit(0)).cast("bigint").alias("sales_count"))
            .orderBy("month"))


def _kpi_windows(as_of) -> dict[str, tuple[dt.date, dt.date]]:
    return {name: period_days(name, as_of) for name in ("day", "last_8", "month")}


def _revenue_kpi_columns(as_of, tz: str) -> list[Column]:
    w = _kpi_windows(as_of)
    ts, amount = F.col("created_at"), F.col("total_amount")
    return [
        _zero_sum(F.when(in_days(ts, *w["day"], tz), amount)).alias("day_revenue"),
        F.count(F.when(in_days(ts, *w["day"], tz), 1)).alias("day_count"),
        _zero_sum(F.when(in_days(ts, *w["last_8"], tz), amount)).alias("week_revenue"),
        _zero_sum(F.when(in_days(ts, *w["month"], tz), amount)).alias("month_revenue"),
    ]


def _kpi_span(as_of) -> tuple[dt.date, dt.date]:
    w = _kpi_windows(as_of)
    return min(w["last_8"][0], w["month"][0]), as_date(as_of)


def revenue_kpis(sales: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """Today's revenue and count, the last eight days and the month to date."""
    first, last = _kpi_span(as_of)
    return (sales.filter(in_days(F.col("created_at"), first, last, tz))
            .agg(*_revenue_kpi_columns(as_of, tz)))


def _lines_with_sale_time(ledger: Ledger, first: dt.date, last: dt.date, tz: str) -> DataFrame:
    sales = (ledger.sales.filter(in_days(F.col("created_at"), first, last, tz))
             .select(F.col("id").alias("sale_id"), "created_at"))
    return ledger.items.join(sales, "sale_id")


def _garment_columns(as_of, tz: str) -> list[Column]:
    w = _kpi_windows(as_of)
    ts, qty = F.col("created_at"), F.col("quantity")
    return [
        _zero_sum(F.when(in_days(ts, *w["day"], tz), qty), ITEMS).alias("day_items"),
        _zero_sum(F.when(in_days(ts, *w["last_8"], tz), qty), ITEMS).alias("week_items"),
        _zero_sum(F.when(in_days(ts, *w["month"], tz), qty), ITEMS).alias("month_items"),
    ]


def garment_counts(ledger: Ledger, as_of, tz: str = "UTC") -> DataFrame:
    """Garment quantity (sum of line quantity) today, last eight days, month to date."""
    first, last = _kpi_span(as_of)
    return _lines_with_sale_time(ledger, first, last, tz).agg(*_garment_columns(as_of, tz))


def _service_lines(ledger: Ledger, as_of, tz: str) -> DataFrame:
    first, last = period_days("last_31", as_of)
    services = ledger.services.select(F.col("id").alias("service_id"),
                                      F.col("name").alias("service_name"))
    return _lines_with_sale_time(ledger, first, last, tz).join(services, "service_id")


def revenue_by_service(ledger: Ledger, as_of, tz: str = "UTC") -> DataFrame:
    """Lines and line revenue per service over the 31 days ending at ``as_of``."""
    return (_service_lines(ledger, as_of, tz)
            .groupBy("service_id", "service_name")
            .agg(F.count(F.lit(1)).alias("total_items"),
                 _zero_sum(F.col("subtotal")).alias("total_revenue"))
            .orderBy(F.col("total_revenue").desc(), F.col("service_id")))


def garments_by_service(ledger: Ledger, as_of, tz: str = "UTC") -> DataFrame:
    """Garment quantity and distinct orders per service over 31 days."""
    return (_service_lines(ledger, as_of, tz)
            .groupBy("service_id", "service_name")
            .agg(_zero_sum(F.col("quantity"), ITEMS).alias("total_items"),
                 F.count_distinct("sale_id").alias("order_count"))
            .orderBy(F.col("total_items").desc(), F.col("service_id")))


def daily_sales_summary(sales: DataFrame, as_of, tz: str = "UTC") -> DataFrame:
    """One day's count, revenue and exact-status paid and unpaid amounts."""
    status, amount = F.col("payment_status"), F.col("total_amount")
    return (sales.filter(in_period(F.col("created_at"), "day", as_of, tz=tz))
            .agg(F.count(F.lit(1)).alias("total_sales"),
                 _zero_sum(amount).alias("total_revenue"),
                 _zero_sum(F.when(status == "paid", amount)).alias("paid_amount"),
                 _zero_sum(F.when(status == "unpaid", amount)).alias("unpaid_amount")))


def _unpaid_columns() -> list[Column]:
    unpaid = F.col("payment_status") == "unpaid"
    return [F.count(F.when(unpaid, 1)).alias("unpaid_count"),
            _zero_sum(F.when(unpaid, F.col("total_amount"))).alias("unpaid_amount")]


def outstanding_summary(sales: DataFrame) -> DataFrame:
    """Count and amount of every sale whose status is exactly 'unpaid'."""
    return sales.filter(F.col("payment_status") == "unpaid").agg(*_unpaid_columns())


def staff_sales_summary(sales: DataFrame, period: str, as_of, tz: str = "UTC") -> DataFrame:
    """Per staff member: sale count, paid amount, and everything else as unpaid."""
    paid = F.col("payment_status").eqNullSafe("paid")
    amount = F.col("total_amount")
    return (sales.filter(in_period(F.col("created_at"), period, as_of, tz=tz))
            .groupBy("staff_id")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 _zero_sum(F.when(paid, amount)).alias("paid_amount"),
                 _zero_sum(F.when(~paid, amount)).alias("unpaid_amount"))
            .orderBy("staff_id"))


def admin_dashboard_kpis(ledger: Ledger, as_of, tz: str = "UTC") -> DataFrame:
    """Revenue, garment and receivable figures of one snapshot in one aggregate.

    Sales rows and line rows (lines carry their sale's time) are stacked with a
    kind tag and reduced by a single global aggregation: one scan of each table,
    no join of separate one-row results.
    """
    first, last = _kpi_span(as_of)
    sales = ledger.sales.select("created_at", "total_amount", "payment_status",
                                F.lit(None).cast("decimal(10,1)").alias("quantity"),
                                F.lit(True).alias("is_sale"))
    lines = (_lines_with_sale_time(ledger, first, last, tz)
             .select("created_at", F.lit(None).cast("decimal(10,2)").alias("total_amount"),
                     F.lit(None).cast("string").alias("payment_status"), "quantity",
                     F.lit(False).alias("is_sale")))
    facts = sales.unionByName(lines)
    is_sale = F.col("is_sale")
    w = _kpi_windows(as_of)
    ts, amount = F.col("created_at"), F.when(is_sale, F.col("total_amount"))
    unpaid = is_sale & (F.col("payment_status") == "unpaid")
    return facts.agg(
        _zero_sum(F.when(in_days(ts, *w["day"], tz), amount)).alias("day_revenue"),
        F.count(F.when(is_sale & in_days(ts, *w["day"], tz), 1)).alias("day_count"),
        _zero_sum(F.when(in_days(ts, *w["last_8"], tz), amount)).alias("week_revenue"),
        _zero_sum(F.when(in_days(ts, *w["month"], tz), amount)).alias("month_revenue"),
        *_garment_columns(as_of, tz),
        F.count(F.when(unpaid, 1)).alias("unpaid_count"),
        _zero_sum(F.when(unpaid, F.col("total_amount"))).alias("unpaid_amount"),
    )


# Reference SQL (DuckDB dialect, over views named like the stored tables) that
# states what the reports return for the report date 2026-03-14 and year 2025.

DAILY_REVENUE_SQL = """
SELECT DATE '2026-03-14' AS date, COALESCE(SUM(total_amount), 0) AS revenue,
       COUNT(*) AS sales_count
FROM sale_headers WHERE CAST(created_at AS DATE) = DATE '2026-03-14'
"""

WEEKLY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS date, SUM(total_amount) AS revenue, COUNT(*) AS sales_count
FROM sale_headers
WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-03-07' AND DATE '2026-03-14'
GROUP BY 1 ORDER BY 1 DESC
"""

_MONTH_TO_DATE = "CAST(created_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'"

MONTHLY_REVENUE_BY_SUNDAY_WEEK_SQL = f"""
SELECT CAST(strftime(created_at, '%U') AS INTEGER) AS week, SUM(total_amount) AS revenue,
       COUNT(*) AS sales_count
FROM sale_headers WHERE {_MONTH_TO_DATE} GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_BY_MONDAY_WEEK_SQL = f"""
SELECT CAST(strftime(created_at, '%W') AS INTEGER) AS week, SUM(total_amount) AS revenue,
       COUNT(*) AS sales_count
FROM sale_headers WHERE {_MONTH_TO_DATE} GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVENUE_BY_ISO_WEEK_SQL = f"""
SELECT CAST(weekofyear(created_at) AS INTEGER) AS week, SUM(total_amount) AS revenue,
       COUNT(*) AS sales_count
FROM sale_headers WHERE {_MONTH_TO_DATE} GROUP BY 1 ORDER BY 1
"""

YEARLY_REVENUE_SQL = """
WITH m AS (
  SELECT CAST(month(created_at) AS INTEGER) AS month, SUM(total_amount) AS revenue,
         COUNT(*) AS sales_count
  FROM sale_headers WHERE year(created_at) = 2025 GROUP BY 1)
SELECT month, false AS is_total, revenue, sales_count FROM m
UNION ALL
SELECT NULL, true, (SELECT COALESCE(SUM(total_amount), 0) FROM sale_headers WHERE year(created_at) = 2025),
       (SELECT COUNT(*) FROM sale_headers WHERE year(created_at) = 2025)
"""

YEARLY_REVENUE_DENSE_SQL = """
WITH cal AS (SELECT CAST(m AS INTEGER) AS month,
                    ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][m] AS label
             FROM range(1, 13) t(m))
SELECT cal.month, cal.label, COALESCE(SUM(s.total_amount), 0) AS revenue, COUNT(s.id) AS sales_count
FROM cal LEFT JOIN sale_headers s
  ON year(s.created_at) = 2025 AND month(s.created_at) = cal.month
GROUP BY 1, 2 ORDER BY 1
"""

_KPI_SUMS = """
  COALESCE(SUM(CASE WHEN CAST(created_at AS DATE) = DATE '2026-03-14' THEN total_amount END), 0) AS day_revenue,
  COUNT(CASE WHEN CAST(created_at AS DATE) = DATE '2026-03-14' THEN 1 END) AS day_count,
  COALESCE(SUM(CASE WHEN CAST(created_at AS DATE) BETWEEN DATE '2026-03-07' AND DATE '2026-03-14'
                    THEN total_amount END), 0) AS week_revenue,
  COALESCE(SUM(CASE WHEN CAST(created_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'
                    THEN total_amount END), 0) AS month_revenue"""

REVENUE_KPIS_SQL = f"SELECT {_KPI_SUMS} FROM sale_headers"

_GARMENT_SUMS = """
  COALESCE(SUM(CASE WHEN CAST(s.created_at AS DATE) = DATE '2026-03-14' THEN i.quantity END), 0) AS day_items,
  COALESCE(SUM(CASE WHEN CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-07' AND DATE '2026-03-14'
                    THEN i.quantity END), 0) AS week_items,
  COALESCE(SUM(CASE WHEN CAST(s.created_at AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'
                    THEN i.quantity END), 0) AS month_items"""

GARMENT_COUNTS_SQL = f"""
SELECT {_GARMENT_SUMS} FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id
"""

_LAST_31_LINES = """
FROM sale_items i JOIN sale_headers s ON s.id = i.sale_id
JOIN service_catalog v ON v.id = i.service_id
WHERE CAST(s.created_at AS DATE) BETWEEN DATE '2026-02-12' AND DATE '2026-03-14'
GROUP BY v.id, v.name"""

REVENUE_BY_SERVICE_SQL = f"""
SELECT v.id AS service_id, v.name AS service_name, COUNT(*) AS total_items,
       SUM(i.subtotal) AS total_revenue
{_LAST_31_LINES}
ORDER BY total_revenue DESC, service_id
"""

GARMENTS_BY_SERVICE_SQL = f"""
SELECT v.id AS service_id, v.name AS service_name, SUM(i.quantity) AS total_items,
       COUNT(DISTINCT i.sale_id) AS order_count
{_LAST_31_LINES}
ORDER BY total_items DESC, service_id
"""

DAILY_SALES_SUMMARY_SQL = """
SELECT COUNT(*) AS total_sales, COALESCE(SUM(total_amount), 0) AS total_revenue,
       COALESCE(SUM(CASE WHEN payment_status = 'paid' THEN total_amount END), 0) AS paid_amount,
       COALESCE(SUM(CASE WHEN payment_status = 'unpaid' THEN total_amount END), 0) AS unpaid_amount
FROM sale_headers WHERE CAST(created_at AS DATE) = DATE '2026-03-14'
"""

OUTSTANDING_SUMMARY_SQL = """
SELECT COUNT(*) AS unpaid_count, COALESCE(SUM(total_amount), 0) AS unpaid_amount
FROM sale_headers WHERE payment_status = 'unpaid'
"""


def _staff_summary_sql(first: str) -> str:
    return f"""
SELECT staff_id, COUNT(*) AS sales_count,
       COALESCE(SUM(CASE WHEN payment_status = 'paid' THEN total_amount END), 0) AS paid_amount,
       COALESCE(SUM(CASE WHEN payment_status IS DISTINCT FROM 'paid' THEN total_amount END), 0)
         AS unpaid_amount
FROM sale_headers
WHERE CAST(created_at AS DATE) BETWEEN DATE '{first}' AND DATE '2026-03-14'
GROUP BY staff_id ORDER BY staff_id
"""


STAFF_SALES_SUMMARY_DAY_SQL = _staff_summary_sql("2026-03-14")
STAFF_SALES_SUMMARY_LAST_7_SQL = _staff_summary_sql("2026-03-08")
STAFF_SALES_SUMMARY_MONTH_SQL = _staff_summary_sql("2026-03-01")

ADMIN_DASHBOARD_KPIS_SQL = f"""
SELECT r.*, g.*, o.* FROM ({REVENUE_KPIS_SQL}) r, ({GARMENT_COUNTS_SQL}) g, ({OUTSTANDING_SUMMARY_SQL}) o
"""
