"""Streams end equal to the batch results, also over many batches, restarts
and redelivered files."""

import os

import pyarrow.parquet as pq

import feed_model as M
from compare import assert_same
from ledger_analytics.plans import streams as P
from ledger_analytics.streaming import commits as C
from ledger_analytics.streaming import daily_revenue as DR
from ledger_analytics.streaming import ledger as SL

DAILY_SQL = """
SELECT CAST(created_at AS DATE) AS date, SUM(total_amount) AS revenue, COUNT(*) AS sales_count
FROM sale_headers GROUP BY 1 ORDER BY 1
"""


def test_daily_revenue_stream_equals_batch(spark, sf_dir, duck):
    assert_same(P.stream_daily_revenue(spark, sf_dir), duck, DAILY_SQL, ordered=True)


def test_daily_revenue_resumes(spark, sf_dir, duck, tmp_path):
    src = str(tmp_path / "sales")
    table = pq.read_table(os.path.join(sf_dir, "sale_headers.parquet"))
    os.makedirs(src)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    DR.run_daily_revenue(spark, src, out, cp)
    pq.write_table(table.slice(half), os.path.join(src, "b.parquet"))
    DR.run_daily_revenue(spark, src, out, cp)
    DR.run_daily_revenue(spark, src, out, cp)
    assert_same(DR.daily_revenue_table(spark, out), duck, DAILY_SQL, ordered=True)


def test_ledger_stream_equals_batch(spark, sf_dir):
    got = {r.id: r.asDict() for r in P.stream_ledger_updates(spark, sf_dir).collect()}
    assert got == M.sales_after_payments(sf_dir)


def test_ledger_stream_in_any_order_and_redelivery(spark, sf_dir, tmp_path):
    """Late orders, early payments, copies and a restart end in the batch result."""
    feeds = str(tmp_path / "feeds")
    os.makedirs(feeds)
    base, cp = str(tmp_path / "changes"), str(tmp_path / "cp")
    tables = {name: pq.read_table(os.path.join(sf_dir, f"{name}.parquet")).sort_by([("seq", "descending")])
              for name in ("order_feed", "payment_updates")}

    def deliver(part, start, length=None):
        for name, table in tables.items():
            first = int(start * table.num_rows)
            pq.write_table(table.slice(first, length and int(length * table.num_rows)),
                           os.path.join(feeds, f"{name}-{part}.parquet"))

    def run():
        SL.run_ledger_stream(spark, sf_dir, base, cp, feeds, feeds, "order_feed-*.parquet",
                             "payment_updates-*.parquet", max_files_per_trigger=1)
        return {r.id: r.asDict() for r in SL.current_ledger(spark, base, sf_dir).sales.collect()}

    # Lowest seqs last, so that each delivery moves the ids of all before it.
    deliver("a", 0, 0.4)
    assert len(run()) < len(M.sales_after_payments(sf_dir))
    deliver("b", 0.3, 0.3)
    deliver("c", 0.5)
    assert run() == M.sales_after_payments(sf_dir)


def test_ledger_stream_works_through_new_orders_only(spark, sf_dir, tmp_path):
    feed = pq.read_table(os.path.join(sf_dir, "order_feed.parquet")).sort_by("seq")
    feeds, base = tmp_path / "feeds", str(tmp_path / "changes")
    feeds.mkdir()
    (tmp_path / "payments").mkdir()
    late, n = 120, feed.num_rows
    # The second delivery follows the first; the third brings one order from near its end.
    seq = feed["seq"].to_pylist()
    keep = [i for i in range(n) if seq[i] != seq[n - late]]
    parts = [keep[:n // 2], keep[n // 2:], [n - late]]
    numbered = []
    for number, part in enumerate(parts):
        pq.write_table(feed.take(part), feeds / f"{number}.parquet")
        SL.run_ledger_stream(spark, sf_dir, base, str(tmp_path / "checkpoint"), str(feeds), str(tmp_path / "payments"))
        rows = C.committed_rows(spark, base, "new_sales.parquet", keep_batch=True).where(f"batch_id = {number}")
        numbered.append({r.seq for r in rows.select("seq").collect()})
    accepted = M.ingested(sf_dir)[0]
    assert numbered[0] | numbered[1] | numbered[2] == set(accepted)
    assert not numbered[0] & (numbered[1] | numbered[2])
    assert numbered[2] == {s for s in accepted if s >= seq[n - late]}
    ledger = SL.current_ledger(spark, base, sf_dir)
    sales = {r.id: r.customer_id for r in ledger.sales.collect()}
    assert {s["sale_id"]: s["customer_id"] for s in accepted.values()}.items() <= sales.items()
    assert {r.phone: (r.id, r.name, r.address) for r in ledger.customers.collect()} == {
        phone: tuple(c[:3]) for phone, c in M.upserted(sf_dir).items()}
    lines = {line["item_id"] for line in M.ingested(sf_dir)[1].values()}
    assert lines <= {r.id for r in ledger.items.select("id").collect()}
