"""Order-feed validation, customer upsert and ingest agree with a sequential model."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

import feed_model as M
from ledger_analytics.operators import orders
from ledger_analytics.operators.customers import merge_people, people
from ledger_analytics.operators.orders import validate_orders
from ledger_analytics.operators.sequence import next_ids, running_total
from ledger_analytics.plans import ingest as P
from ledger_analytics.schemas import ORDER_FEED
from ledger_analytics.session import stored
from ledger_analytics.sinks.snapshot import items_with_month
from ledger_analytics.sources.feeds import LINE_AS_TEXT
from ledger_analytics.sources.ledger import load_ledger, read_feed


@pytest.fixture(scope="module", params=["sf", "odd"])
def where(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_validation_reasons(spark, where):
    want = {seq: why for seq, (_, _, why) in M.validated(where).items() if why is not None}
    got = {r.seq: r.reason for r in P.validate_order_feed(spark, where).collect()}
    assert got == want


def test_customer_upsert(spark, where):
    want = M.upserted(where)
    known = {c["phone"] for c in M.rows(where, "customers")}
    got = P.upsert_customers_from_feed(spark, where).collect()
    assert len(got) == len(M.rows(where, "customers")) + sum(
        1 for p in want if p not in known)
    for r in got:
        row = want[r.phone]
        if row[0] == r.id:
            assert (r.name, r.address, r.created_at) == tuple(row[1:]), r


def test_ingest_sales_and_lines(spark, where):
    sales, lines = M.ingested(where)
    got = {r.seq: r.asDict() for r in P.ingest_order_feed(spark, where).collect()}
    assert set(got) == set(sales)
    for seq, row in got.items():
        assert {k: row[k] for k in sales[seq]} == sales[seq], seq
    got_lines = {(r.seq, r.line_no): r.asDict() for r in P.ingest_order_lines(spark, where).collect()}
    assert set(got_lines) == set(lines)
    for key, row in got_lines.items():
        assert {k: row[k] for k in lines[key]} == lines[key], key


def test_snapshot_is_complete_and_partitioned(spark, sf_dir):
    run = P.ingest_feed(spark, load_ledger(spark, sf_dir), P.read_feed(spark, sf_dir, "order_feed"))
    new = load_ledger(spark, run.snapshot)
    old = load_ledger(spark, sf_dir)
    added = run.table(spark, "new_sales").count()
    assert new.sales.count() == old.sales.count() + added
    assert new.items.count() == old.items.count() + run.table(spark, "new_lines").count()
    assert "sale_month" in spark.read.parquet(f"{run.snapshot}/sale_headers.parquet").columns


def test_running_total_matches_python(spark):
    keys = [5, 1, 99, 1000003, 7, 42, 3_000_000, 8]
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k long, w long")
    from pyspark.sql import functions as F
    got = {r.k: r.t for r in running_total(df, "k", "t", F.col("w")).collect()}
    acc, want = 0, {}
    for k in sorted(keys):
        acc += k % 3
        want[k] = acc
    assert got == want


def test_running_total_over_many_buckets(spark, monkeypatch):
    from pyspark.sql import functions as F

    from ledger_analytics.operators import sequence
    monkeypatch.setattr(sequence, "ROWS_PER_BUCKET", 3)
    keys = [5, 1, 99, 1000003, 7, 42, 3_000_000, 8, 13, 500, 501, 2]
    df = spark.createDataFrame([(k, k % 4) for k in keys], "k long, w long")
    got = {r.k: r.t for r in sequence.running_total(df, "k", "t", F.col("w")).collect()}
    acc, want = 0, {}
    for k in sorted(keys):
        acc += k % 4
        want[k] = acc
    assert got == want
    ranks = {r.k: r.id for r in sequence.next_ids(df, "k", 100).collect()}
    assert ranks == {k: 100 + i for i, k in enumerate(sorted(keys), 1)}


def test_large_feed_is_validated_without_a_shuffle_of_all_bodies(spark, sf_dir):
    # Made-up bodies; some requests came more than once.
    rows = [(seq, datetime(2025, 1, 1), 1, f"body {seq}") for seq in (*range(40), 7, 7, 9)]
    feed = stored(spark.createDataFrame(rows, ORDER_FEED).repartition(
        2 * spark.sparkContext.defaultParallelism), "made-up-feed")
    ledger = load_ledger(spark, sf_dir)
    checked = validate_orders(feed, ledger.users, ledger.services)
    assert sorted((r.seq, r.body, r.reason) for r in checked.collect()) == sorted(
        {(r[0], r[3], "malformed") for r in rows})
    plan = checked._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" not in plan
    # Only repeated requests are grouped, next to the list of service ids.
    grouped = checked._jdf.queryExecution().optimizedPlan().toString()
    assert grouped.count("Aggregate [seq") == 1 and grouped.count("LeftSemi") == 1


def test_sales_are_numbered_without_their_other_columns(spark, sf_dir, tmp_path, monkeypatch):
    numbered = []

    def record(df, *args):
        numbered.append(df.columns)
        return next_ids(df, *args)

    monkeypatch.setattr(orders, "next_ids", record)
    ledger = load_ledger(spark, sf_dir)
    validated = P.validate(spark, ledger, read_feed(spark, sf_dir, "order_feed"), str(tmp_path))
    accepted = orders.accepted(validated)
    sales = orders.new_sales(accepted, ledger.customers, 10)
    assert sales.count() == accepted.count() and numbered == [["seq", "customer_phone"]]


def test_lines_are_numbered_across_ranges_of_requests(spark, monkeypatch):
    # Made-up requests of 1 to 3 lines, with gaps between their numbers.
    line = ("3", "Shirt", "2", None, "10.00", "20.00", "")
    rows = [(7 * n, datetime(2025, 1 + n % 3, 1), [line] * (1 + n % 3)) for n in range(60)]
    requests = spark.createDataFrame(rows, f"seq long, event_ts timestamp_ntz, items array<{LINE_AS_TEXT}>")
    sales = spark.createDataFrame([(seq, 500 + n) for n, (seq, _, _) in enumerate(rows)], "seq long, sale_id long")
    for name, value in {"coalescePartitions.enabled": "false", "autoBroadcastJoinThreshold": "-1"}.items():
        spark.conf.set(f"spark.sql.adaptive.{name}", value)
    ranges = []
    monkeypatch.setattr(orders, "stored", lambda df, kind: ranges.append(stored(df, kind)) or ranges[-1])
    try:
        lines = orders.new_lines(requests, sales, 1000)
        got = sorted((r.item_id, r.seq, r.line_no, r.sale_id, r.sale_month, r.total_pieces) for r in lines.collect())
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert ranges[0].select(F.shiftright("_order", 33)).distinct().count() > 1
    want = [(seq, k + 1, 500 + n, f"{ts:%Y-%m}", 1) for n, (seq, ts, items) in enumerate(rows) for k in range(len(items))]
    assert got == [(1001 + i, *row) for i, row in enumerate(want)]


def test_lines_are_shuffled_once_to_find_their_month(spark):
    # Made-up sales and lines; one line has no sale.
    sales = spark.createDataFrame([(n, datetime(2025, 1 + n % 12, 3)) for n in range(50)], "id long, created_at timestamp_ntz")
    items = spark.createDataFrame([(n, n // 3, "Shirt") for n in range(151)], "id long, sale_id long, item_type string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = items_with_month(items, sales)
        assert found._jdf.queryExecution().sparkPlan().toString().count("Join") == 0
        assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(tuple, found.collect())) == [
        (n, n // 3, "Shirt", f"2025-{1 + n // 3 % 12:02}" if n < 150 else None) for n in range(151)]


def test_only_sales_of_duplicate_customers_look_up_the_kept_one(spark, sf_dir):
    ledger = load_ledger(spark, sf_dir)
    persons = stored(people(ledger.customers), "people")
    merged = merge_people(ledger, persons).sales
    kept = {old: r.id for r in persons.collect() for old in r.merged_ids}
    assert {r.id: r.customer_id for r in merged.collect()} == {
        r.id: kept.get(r.customer_id, r.customer_id) for r in ledger.sales.collect()}
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Union") == 1
