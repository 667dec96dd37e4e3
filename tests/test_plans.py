"""Plan shape and invariants: pushed-down filters, no cartesian products or
Python row evaluation, and figures that must add up."""

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from ledger_analytics import session
from ledger_analytics.operators import listings as listings_operators
from ledger_analytics.operators import pricing as PR
from ledger_analytics.operators import updates
from ledger_analytics.plans import changes, ingest, listings, pricing, reports
from ledger_analytics.session import shared_dir
from ledger_analytics.sinks.snapshot import items_with_month, write_ledger
from ledger_analytics.sources.ledger import load_ledger, read_feed
from ledger_analytics.sources.pricelist import read_pricelist

JOBS = [reports.daily_revenue, reports.revenue_kpis, reports.revenue_by_service,
        reports.admin_dashboard_kpis, reports.yearly_revenue, listings.sales_list_year,
        listings.unpaid_sales_search, listings.customer_summary, listings.sale_details,
        listings.staff_sales_month, listings.yearly_sales_page, pricing.quote_feed_orders,
        pricing.price_feed_lines]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cartesian_product_or_python_rows(spark, sf_dir, job):
    plan = _plan(job(spark, sf_dir))
    for bad in ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_period_filter_reaches_the_scan(spark, sf_dir):
    df = reports.daily_revenue(spark, sf_dir)
    scan = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters" in scan and "GreaterThanOrEqual(created_at" in scan.replace(" ", "")


def test_unpaid_paid_and_null_status_add_up(spark, sf_dir):
    day = reports.daily_sales_summary(spark, sf_dir).collect()[0]
    null_status = (spark.read.parquet(f"{sf_dir}/sale_headers.parquet")
                   .filter(F.to_date("created_at") == "2026-03-14")
                   .filter(~F.col("payment_status").isin("paid", "unpaid")
                           | F.col("payment_status").isNull())
                   .agg(F.coalesce(F.sum("total_amount"), F.lit(0))).collect()[0][0])
    assert day.paid_amount + day.unpaid_amount + null_status == day.total_revenue
    per_staff = reports.staff_sales_summary_day(spark, sf_dir).collect()
    assert sum(r.paid_amount + r.unpaid_amount for r in per_staff) == day.total_revenue


def test_months_add_up_to_the_year(spark, sf_dir):
    rows = reports.yearly_revenue(spark, sf_dir).collect()
    total = [r for r in rows if r.is_total][0]
    assert sum(r.revenue for r in rows if not r.is_total) == total.revenue
    dense = reports.yearly_revenue_dense(spark, sf_dir).collect()
    assert sum(r.sales_count for r in dense) == total.sales_count


def test_pricelist_document_round_trip(spark, sf_dir):
    merged = changes.apply_pricelist_changes(spark, sf_dir)
    base = shared_dir(spark).removeprefix("file:")
    found = glob.glob(f"{base}/pricelist-changes/*/pricelist_docs.parquet")
    written = max(found, key=lambda f: os.path.getmtime(f))
    docs = spark.read.parquet(written)
    again = PR.flatten_pricelist(read_pricelist(spark, docs))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in merged.collect()]


def test_write_pricelist_round_trip(spark, sf_dir, tmp_path):
    from ledger_analytics.sinks.snapshot import write_pricelist
    from ledger_analytics.sources.ledger import read_table
    flat = PR.flatten_pricelist(read_pricelist(spark, read_table(spark, sf_dir, "pricelist_docs")))
    write_pricelist(flat, str(tmp_path))
    docs = spark.read.parquet(str(tmp_path / "pricelist_docs.parquet"))
    again = PR.flatten_pricelist(read_pricelist(spark, docs))
    assert [tuple(r) for r in again.collect()] == [tuple(r) for r in flat.collect()]


def test_read_order_feed_keeps_one_row_per_request(spark, sf_dir):
    from ledger_analytics.sources.feeds import read_order_feed
    parsed = read_order_feed(spark, sf_dir)
    raw = spark.read.parquet(f"{sf_dir}/order_feed.parquet")
    assert parsed.count() == raw.select("seq").distinct().count()
    assert parsed.filter(~F.col("is_object")).count() > 0


def _scans(df, table):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return len(re.findall(rf"Location: .*{table}", df._jdf.queryExecution().explainString(mode)))


@pytest.fixture
def stored_plans(monkeypatch):
    """The tables that a job writes on its way."""
    plans = []

    def record(df, kind):
        plans.append(df)
        return session.stored(df, kind)

    for module in (listings_operators, updates):
        monkeypatch.setattr(module, "stored", record)
    return plans


def test_lists_scan_their_tables_once_or_twice(spark, sf_dir, stored_plans):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [listings.yearly_sales_page(spark, sf_dir), *stored_plans]
        assert sum(_scans(df, "sale_headers") for df in plans) == 2
        stored_plans.clear()
        plans = [listings.unpaid_sales_search(spark, sf_dir), *stored_plans]
        assert [sum(_scans(df, table) for df in plans) for table in ("sale_headers", "customers", "sale_items")] == [1, 1, 1]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_order_bodies_are_not_shuffled_to_look_phones_up(spark, sf_dir):
    plan = listings.lookup_feed_customers(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "body" in plan
    assert not any("Exchange" in line and "body" in line for line in plan.splitlines())


def test_next_snapshot_does_not_look_up_months_of_old_lines(spark, sf_dir, tmp_path):
    first = write_ledger(load_ledger(spark, sf_dir), str(tmp_path / "first"))
    ledger = load_ledger(spark, first)
    run = ingest.ingest_feed(spark, ledger, read_feed(spark, sf_dir, "order_feed"), str(tmp_path / "second"))
    lines = ingest.ingested_ledger(spark, ledger, run).items
    assert _scans(items_with_month(lines, ledger.sales), "first/sale_headers") == 0
    months = spark.read.parquet(f"{run.snapshot}/sale_items.parquet").selectExpr("id", "sale_id", "sale_month")
    sales = load_ledger(spark, run.snapshot).sales.selectExpr("id sale_id", "substring(cast(created_at as string), 1, 7) m")
    assert months.count() > ledger.items.count()
    assert months.join(sales, "sale_id", "left").where("not sale_month <=> m").isEmpty()
