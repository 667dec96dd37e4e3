"""Sales-list, customer, staff and sale-detail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.operators import customers as C
from ledger_analytics.operators import details as D
from ledger_analytics.operators import listings as L
from ledger_analytics.functions.periods import period_months
from ledger_analytics.plans import REPORT_DATE, REPORT_YEAR
from ledger_analytics.sources.ledger import load_ledger, read_feed, read_table


def _period_ledger(spark: SparkSession, path: str, period: str, as_of=None,
                   year: int | None = None):
    return load_ledger(spark, path, period_months(period, as_of, year))


def sales_in_period(spark: SparkSession, path: str, period: str = "last_31",
                    as_of=REPORT_DATE) -> DataFrame:
    sales = read_table(spark, path, "sale_headers", period_months(period, as_of))
    return L.sales_in_period(sales, period, as_of)


def filter_sales(spark: SparkSession, path: str, payment_status="unpaid", staff_id=7,
                 customer_id=None) -> DataFrame:
    return L.filter_sales(read_table(spark, path, "sale_headers"), payment_status, staff_id,
                          customer_id)


def sales_list_day(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return L.sales_ledger(_period_ledger(spark, path, "day", as_of), "day", as_of)


def sales_list_last_7(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return L.sales_ledger(_period_ledger(spark, path, "last_7", as_of), "last_7", as_of)


def sales_list_month(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return L.sales_ledger(_period_ledger(spark, path, "month", as_of), "month", as_of)


def sales_list_year(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return L.sales_ledger(_period_ledger(spark, path, "year", year=year), "year", year=year)


def sales_list_last_7_filtered(spark: SparkSession, path: str, as_of=REPORT_DATE,
                               staff_id=7, service_id=3) -> DataFrame:
    return L.sales_ledger(_period_ledger(spark, path, "last_7", as_of), "last_7", as_of,
                          staff_id=staff_id, service_id=service_id)


def sales_with_service(spark: SparkSession, path: str, year: int = REPORT_YEAR,
                       service_id=3) -> DataFrame:
    ledger = _period_ledger(spark, path, "year", year=year)
    sales = L.sales_in_period(ledger.sales, "year", year=year)
    return (L.sales_with_service(sales, ledger.items, service_id)
            .select("id", "total_amount", "created_at", "payment_status", "staff_id",
                    "customer_id"))


def yearly_sales_page(spark: SparkSession, path: str, year: int = REPORT_YEAR,
                      payment_status="unpaid", page: int = 3, limit: int = 50) -> DataFrame:
    return L.sales_page(_period_ledger(spark, path, "year", year=year), year, page, limit,
                        payment_status=payment_status)


def yearly_sales_count(spark: SparkSession, path: str, year: int = REPORT_YEAR,
                       payment_status="unpaid", limit: int = 50) -> DataFrame:
    return L.sales_count(_period_ledger(spark, path, "year", year=year), year, limit,
                         payment_status=payment_status)


def latest_sales(spark: SparkSession, path: str, k: int = 5) -> DataFrame:
    return L.latest_sales(load_ledger(spark, path), k)


def outstanding_sales(spark: SparkSession, path: str) -> DataFrame:
    return L.outstanding_sales(load_ledger(spark, path))


def unpaid_sales_search(spark: SparkSession, path: str, q: str = " Ade ") -> DataFrame:
    return L.unpaid_sales(load_ledger(spark, path), q)


def staff_directory(spark: SparkSession, path: str, active_only: bool = True) -> DataFrame:
    return L.staff_directory(read_table(spark, path, "staff_users"), active_only)


def active_services(spark: SparkSession, path: str) -> DataFrame:
    return L.active_services(read_table(spark, path, "service_catalog"))


def customer_summary(spark: SparkSession, path: str) -> DataFrame:
    return C.customer_summary(load_ledger(spark, path))


def search_customers(spark: SparkSession, path: str, q: str = "Ade") -> DataFrame:
    return C.search_customers(C.customer_summary(load_ledger(spark, path)), q)


def lookup_feed_customers(spark: SparkSession, path: str) -> DataFrame:
    return C.lookup_feed_customers(read_feed(spark, path, "order_feed"),
                                   read_table(spark, path, "customers"))


def customer_orders_flat(spark: SparkSession, path: str) -> DataFrame:
    return C.customer_orders_flat(load_ledger(spark, path))


def sale_details(spark: SparkSession, path: str) -> DataFrame:
    return D.sale_details(load_ledger(spark, path))


def staff_sales_day(spark: SparkSession, path: str, staff_id=7, as_of=REPORT_DATE) -> DataFrame:
    return D.staff_sales(_period_ledger(spark, path, "day", as_of), "day", as_of, staff_id)


def staff_sales_last_7(spark: SparkSession, path: str, staff_id=7,
                       as_of=REPORT_DATE) -> DataFrame:
    return D.staff_sales(_period_ledger(spark, path, "last_7", as_of), "last_7", as_of, staff_id)


def staff_sales_month(spark: SparkSession, path: str, staff_id=7,
                      as_of=REPORT_DATE) -> DataFrame:
    return D.staff_sales(_period_ledger(spark, path, "month", as_of), "month", as_of, staff_id)


def build_receipts(spark: SparkSession, path: str, branch_address: str = "Head office",
                   branch_phone: str = "-") -> DataFrame:
    return D.build_receipts(D.sale_details(load_ledger(spark, path)), branch_address,
                            branch_phone)


def label_sales_admin(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return D.label_ledger(L.sales_ledger(_period_ledger(spark, path, "year", year=year), "year",
                                         year=year), "admin")


def label_sales_staff(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    listing = L.sales_ledger(_period_ledger(spark, path, "month", as_of), "month", as_of,
                             ordered=False, extra=("payment_method",))
    return D.label_ledger(listing, "staff")


def customer_orders_page(spark: SparkSession, path: str, size: int = 50) -> DataFrame:
    """Order history of all customers in pages; filter customer_id and page to read one."""
    return D.customer_orders_page(load_ledger(spark, path), size)
