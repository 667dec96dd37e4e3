"""Requests at the edges of what the ledger accepts.  All rows are made up."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from compare import assert_same, duck_for
from ledger_analytics.functions.text import day_and_time, iso_utc
from ledger_analytics.operators import details as D
from ledger_analytics.operators import orders as O
from ledger_analytics.operators import pricing as PR
from ledger_analytics.plans import listings, streams
from ledger_analytics.plans.ingest import ingest_feed
from ledger_analytics.schemas import ORDER_FEED
from ledger_analytics.sources.conform import conform_schema
from ledger_analytics.sources.ledger import load_ledger
from ledger_analytics.sources.pricelist import read_pricelist
from ledger_analytics.streaming import ledger as SL

NOON = dt.datetime(2026, 4, 2, 12)


def line(**changes):
    return {"service_id": 1, "item_type": "[MALE] Shirt (Washing)", "quantity": 1, "total_pieces": 1,
            "unit_price": "10.00", "subtotal": "10.00"} | changes


def feed(spark, *requests, staff=7):
    rows = [(seq, NOON, staff if not isinstance(r, tuple) else r[1], json.dumps({
        "customer_name": "Test Person", "customer_phone": f"0800000000{seq}", "items": r[0] if isinstance(r, tuple) else r,
        "payment_status": "unpaid"})) for seq, r in enumerate(requests, 1)]
    return spark.createDataFrame(rows, ORDER_FEED)


def test_amounts_are_exact_and_refused_when_too_large(spark, sf_dir):
    ledger = load_ledger(spark, sf_dir)
    requests = feed(spark, [line(subtotal="10.005"), line(subtotal="10.005")], [line(total_pieces=99999999999)],
                    [line(subtotal="123456789012.00")], [5, line()], ([line()], None))
    run = ingest_feed(spark, ledger, requests)
    assert {r.seq: r.total_amount for r in run.table(spark, "new_sales").collect()} == {1: Decimal("20.01")}
    reasons = {r.seq: r.reason for r in run.table(spark, "order_quarantine").collect()}
    assert reasons == {2: "bad_line", 3: "bad_line", 4: "bad_line", 5: "unknown_staff"}


def test_pricing_edges(spark):
    flat = spark.createDataFrame(
        [("male", 0, "Shirt", 1000, None, None, None, 1200, None, None),
         ("male", 1, "Shirt", 50, None, None, None, 60, None, None),
         ("tiers", 0, "Bulk", None, None, None, None, None, 40, Decimal(10))],
        "section string, position int, name string, base int, price0 int, price1 int, price2 int, price3 int, "
        "threshold int, discount_pct decimal(5,2)")
    requests = feed(spark, [line(quantity="1.25"), line(quantity=99999999), line(item_type="Shirt")],
                    [5, line(total_pieces=40)])
    lines = PR.price_order_lines(requests, flat)
    assert [(r.seq, r.line_no, r.subtotal) for r in PR.accepted_lines(lines).orderBy("seq", "line_no").collect()] == [
        (1, 1, Decimal("1500.00")), (2, 2, Decimal("1080.00"))]
    assert {(r.seq, r.line_no): r.reason for r in PR.refused_lines(lines).collect()} == {
        (1, 2): "amount_too_large", (1, 3): "unreadable_item_type", (2, 1): "unreadable_item_type"}
    assert {r.seq: r.pieces for r in PR.bulk_discount_for_orders(requests, flat).collect()} == {1: 3, 2: 40}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.sql("SELECT timestamp_ntz '2025-03-09 02:30:00.5' AS t")
        assert tuple(df.select(iso_utc(df.t), day_and_time(df.t)).first()) == (
            "2025-03-09T02:30:00.500Z", "09/03/2025 02:30")
        text = spark.createDataFrame([("2025-03-09T02:30:00Z",)], "created_at string")
        assert conform_schema(text, "sale_headers").first().created_at == dt.datetime(2025, 3, 9, 2, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_customer_pages(spark, sf_dir):
    assert_same(listings.customer_orders_page(spark, sf_dir), duck_for(sf_dir), D.CUSTOMER_ORDERS_PAGE_SQL)


def test_daily_stream_reads_folders(spark, sf_dir, tmp_path):
    sales = pq.read_table(f"{sf_dir}/sale_headers.parquet")
    folder = tmp_path / "sale_headers.parquet"
    for part in range(2):
        month = folder / f"sale_month=2026-0{part + 1}"
        month.mkdir(parents=True)
        pq.write_table(sales.slice(part * 200, 200 if not part else None), month / "part-0.parquet")
    assert streams.stream_daily_revenue(spark, str(tmp_path)).collect() == \
        streams.stream_daily_revenue(spark, sf_dir).collect()


def test_payment_before_its_order(spark, sf_dir, tmp_path):
    ledger = load_ledger(spark, sf_dir)
    new_id = max(r.id for r in ledger.sales.select("id").collect()) + 1
    (tmp_path / "orders").mkdir(), (tmp_path / "payments").mkdir()
    feed(spark).coalesce(1).write.mode("append").parquet(str(tmp_path / "orders"))
    spark.createDataFrame([(1, NOON, new_id, "paid", "cash")],
                          "seq long, event_ts timestamp_ntz, sale_id long, payment_status string, payment_method string"
                          ).coalesce(1).write.mode("append").parquet(str(tmp_path / "payments"))
    folders = [str(tmp_path / name) for name in ("changes", "checkpoint", "orders", "payments")]
    SL.run_ledger_stream(spark, sf_dir, *folders)
    feed(spark, [line()]).coalesce(1).write.mode("append").parquet(folders[2])
    SL.run_ledger_stream(spark, sf_dir, *folders)
    sale = SL.current_ledger(spark, folders[0], sf_dir).sales.where(f"id = {new_id}").first()
    assert (sale.payment_status, sale.payment_method, sale.updated_at) == ("paid", "cash", NOON)


def test_body_must_be_one_object(spark, sf_dir, tmp_path):
    """Text or a second object after the first refuses an order in every job; of a key given twice the last counts."""
    good = json.dumps({"customer_name": "Test Person", "customer_phone": "08000000001", "items": [line()],
                       "payment_status": "unpaid"})
    bodies = {1: good, 2: good + " trailing", 3: good + good, 4: f"  {good}\n", 5: good + ',"end"',
              6: '{"customer_name": "Old", ' + good[1:], 7: f"[{good}]", 8: good + "]"}
    requests = spark.createDataFrame([(seq, NOON, 7, body) for seq, body in bodies.items()], ORDER_FEED)
    ledger, one_object = load_ledger(spark, sf_dir), {1, 4, 6}
    run = ingest_feed(spark, ledger, requests)
    assert {r.seq: r.body for r in run.table(spark, "order_quarantine").where("reason = 'malformed'").collect()} == {
        seq: body for seq, body in bodies.items() if seq not in one_object}
    assert {r.seq for r in run.table(spark, "new_sales").collect()} == one_object
    assert run.table(spark, "customers").where("phone = '08000000001'").first().name == "Test Person"
    flat = PR.flatten_pricelist(read_pricelist(spark, ledger.pricelist_docs))
    for job in (PR.bulk_discount_for_orders, PR.price_order_lines):
        assert {r.seq for r in job(requests, flat).collect()} == one_object, job.__name__
    (tmp_path / "orders").mkdir(), (tmp_path / "payments").mkdir()
    requests.coalesce(1).write.mode("append").parquet(str(tmp_path / "orders"))
    folders = [str(tmp_path / name) for name in ("changes", "checkpoint", "orders", "payments")]
    SL.run_ledger_stream(spark, sf_dir, *folders)
    assert SL.current_ledger(spark, folders[0], sf_dir).sales.count() == ledger.sales.count() + len(one_object)
