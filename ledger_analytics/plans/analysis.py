"""Jobs that look across sales and feeds: account statements, price simulations and load forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.operators import orders as O
from ledger_analytics.operators import load_forecast, price_simulation, pricing, statements
from ledger_analytics.operators.sequence import max_id
from ledger_analytics.session import stored
from ledger_analytics.sources.ledger import load_ledger, read_feed, read_table
from ledger_analytics.sources.pricelist import read_pricelist


def customer_statements(spark: SparkSession, path: str) -> DataFrame:
    """Every customer's charges, payments and reversals in time order with a running
    balance, over the stored sales and those that the order feed adds."""
    ledger = load_ledger(spark, path)
    orders = stored(O.accepted(O.validate_orders(read_feed(spark, path, "order_feed"), ledger.users, ledger.services)),
                    "accepted-orders")
    customers = stored(O.upsert_customers(ledger.customers, orders), "statement-customers")
    added = O.as_sale_headers(O.new_sales(orders, customers, max_id(ledger.sales)))
    return statements.account_statements(customers, ledger.sales.unionByName(added),
                                         read_feed(spark, path, "payment_updates"))


def simulate_price_changes(spark: SparkSession, path: str) -> DataFrame:
    """Revenue of all past sales under the stored price list and under the edited one."""
    flat = pricing.flatten_pricelist(read_pricelist(spark, read_table(spark, path, "pricelist_docs"), None))
    return price_simulation.simulate_price_changes(
        read_table(spark, path, "sale_items"), flat, read_feed(spark, path, "pricelist_changes"))


def forecast_service_load(spark: SparkSession, path: str, as_of: str = "2026-03-31", dates: int = 13) -> DataFrame:
    """Garments that each service will receive on each of the 28 days after ``as_of``.

    The same forecast from ``dates`` - 1 earlier days, 28 days apart, shows how good it is.
    """
    last = dt.date.fromisoformat(as_of)
    loads = load_forecast.daily_loads(read_table(spark, path, "sale_items"), read_table(spark, path, "sale_headers"))
    return load_forecast.forecast_loads(loads, [last - dt.timedelta(days=28 * k) for k in range(dates)])
