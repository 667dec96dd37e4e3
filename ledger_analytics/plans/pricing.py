"""Price-list and order-pricing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.operators import pricing as PR
from ledger_analytics.session import new_output_dir
from ledger_analytics.sinks.snapshot import read_back, write_table
from ledger_analytics.sources.ledger import read_feed, read_table
from ledger_analytics.sources.pricelist import read_pricelist


def _flat(spark: SparkSession, path: str, fallback_path: str | None) -> DataFrame:
    docs = read_table(spark, path, "pricelist_docs")
    return PR.flatten_pricelist(read_pricelist(spark, docs, fallback_path))


def flatten_pricelist(spark: SparkSession, path: str,
                      fallback_path: str | None = None) -> DataFrame:
    return _flat(spark, path, fallback_path)


def effective_prices(spark: SparkSession, path: str,
                     fallback_path: str | None = None) -> DataFrame:
    return PR.effective_prices(_flat(spark, path, fallback_path)).orderBy(
        "section", "item_name", "service_index")


def bulk_discount_for_orders(spark: SparkSession, path: str) -> DataFrame:
    return PR.bulk_discount_for_orders(read_feed(spark, path, "order_feed"),
                                       _flat(spark, path, None))


def quote_feed_orders(spark: SparkSession, path: str) -> DataFrame:
    return PR.quote_orders(read_feed(spark, path, "order_feed"),
                           _flat(spark, path, None))


def price_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Line rows for every basket line with an offered price; the others go to a quarantine table."""
    out = new_output_dir(spark, "priced-lines")
    write_table(PR.price_order_lines(read_feed(spark, path, "order_feed"), _flat(spark, path, None)),
                out, "lines")
    lines = read_back(spark, out, "lines")
    write_table(PR.refused_lines(lines), out, "quarantine")
    return PR.accepted_lines(lines)


def reprice_feed_orders(spark: SparkSession, path: str) -> DataFrame:
    return PR.reprice_orders(read_feed(spark, path, "order_feed"), _flat(spark, path, None))
