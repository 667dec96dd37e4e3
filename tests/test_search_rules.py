"""Search semantics on small made-up rows: literal customer search and the
wildcard, case-insensitive unpaid-sales search."""

import datetime as dt

from pyspark.sql import functions as F

from ledger_analytics.operators.customers import search_customers
from ledger_analytics.operators.listings import unpaid_sales
from ledger_analytics.schemas import CUSTOMERS, SALE_ITEMS, SALES, USERS
from ledger_analytics.sources.ledger import Ledger

T0 = dt.datetime(2026, 3, 1, 9, 0)


def _summary(spark, rows):
    # Made-up customer names and phones for the test.
    return spark.createDataFrame(rows, "id long, name string, phone string")


def test_customer_search_is_literal_and_unicode_aware(spark):
    df = _summary(spark, [(1, "ADÉ Bello", "0801"), (2, "ade", "0802"), (3, None, "08%1"),
                          (4, " Adé", "0803"), (5, "a_e", "0804")])
    assert {r.id for r in search_customers(df, "adé").collect()} == {1, 4}
    assert {r.id for r in search_customers(df, "ADÉ").collect()} == {1, 4}
    assert {r.id for r in search_customers(df, "%").collect()} == {3}
    assert {r.id for r in search_customers(df, "a_e").collect()} == {5}
    assert {r.id for r in search_customers(df, " Ad").collect()} == {4}


def test_unpaid_search_trims_and_treats_percent_and_underscore_as_wildcards(spark):
    # Made-up customers, staff and sales for the test.
    customers = spark.createDataFrame(
        [(1, "Ade Bello", "0801", None, T0), (2, "Tunde", "0802", None, T0),
         (3, "ADE", "0803", None, T0), (4, "Bola", "0804", None, T0)], CUSTOMERS)
    users = spark.createDataFrame(
        [(7, "u7", "Staff Seven", "staff", None, None, True, T0, T0)], USERS)
    sales = spark.createDataFrame(
        [(10 + c, c, 7, None, "unpaid", None, None, T0 + dt.timedelta(hours=c), T0)
         for c in (1, 2, 3, 4)] + [(20, 1, 7, None, "paid", None, None, T0, T0)], SALES)
    items = spark.createDataFrame([], SALE_ITEMS)
    ledger = Ledger(users=users, services=None, customers=customers, sales=sales,
                    items=items, pricelist_docs=None)
    assert [r.id for r in unpaid_sales(ledger, "  ade ").collect()] == [13, 11]
    assert [r.id for r in unpaid_sales(ledger, "a_e").collect()] == [13, 11]
    assert [r.id for r in unpaid_sales(ledger, "B%a").collect()] == [14]
    assert [r.id for r in unpaid_sales(ledger, "b%L").collect()] == [14, 11]
    assert [r.id for r in unpaid_sales(ledger, "   ").collect()] == [14, 13, 12, 11]
    assert all(r.item_count is None for r in unpaid_sales(ledger, "").collect())


def test_report_days_follow_the_time_zone(spark):
    from ledger_analytics.operators.reports import daily_revenue, weekly_revenue
    # Made-up sales just before and after midnight in Lagos (UTC+1).
    sales = spark.createDataFrame(
        [(1, 1, 7, 100, "paid", None, None, dt.datetime(2026, 3, 13, 22, 30), T0),
         (2, 1, 7, 200, "paid", None, None, dt.datetime(2026, 3, 13, 23, 30), T0),
         (3, 1, 7, 400, "paid", None, None, dt.datetime(2026, 3, 14, 23, 30), T0)],
        "id long, customer_id long, staff_id long, total_amount int, payment_status string, "
        "payment_date timestamp_ntz, payment_method string, created_at timestamp_ntz, "
        "updated_at timestamp_ntz")
    sales = sales.withColumn("total_amount", F.col("total_amount").cast("decimal(10,2)"))
    utc = daily_revenue(sales, "2026-03-14").collect()[0]
    lagos = daily_revenue(sales, "2026-03-14", tz="Africa/Lagos").collect()[0]
    assert (utc.revenue, utc.sales_count) == (400, 1)
    assert (lagos.revenue, lagos.sales_count) == (200, 1)
    days = {r.date: r.sales_count
            for r in weekly_revenue(sales, "2026-03-15", tz="Africa/Lagos").collect()}
    assert days == {dt.date(2026, 3, 13): 1, dt.date(2026, 3, 14): 1, dt.date(2026, 3, 15): 1}
