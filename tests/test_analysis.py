"""Account statements, double orders and price simulations against row-by-row models."""

import collections
import datetime as dt
import decimal
import json

import pytest

import feed_model as M
from ledger_analytics.operators import price_simulation
from ledger_analytics.operators.double_orders import find_double_orders
from ledger_analytics.operators import sequence
from ledger_analytics.operators.pricing import flatten_pricelist
from ledger_analytics.plans import analysis, ingest
from ledger_analytics.schemas import FEED_TABLES
from ledger_analytics.sources.ledger import load_ledger, read_table
from ledger_analytics.sources.pricelist import read_pricelist

D = decimal.Decimal


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_customer_statements(spark, request, folder, monkeypatch):
    path = request.getfixturevalue(folder)
    monkeypatch.setattr(sequence, "ROWS_PER_BUCKET", 1_500)  # one busy customer spans several ranges
    known = {c.id for c in ingest.upsert_customers_from_feed(spark, path).select("id").collect()}
    sales = M.rows(path, "sale_headers") + [
        {**s.asDict(), "id": s.sale_id} for s in ingest.ingest_order_feed(spark, path).collect()]
    updates = collections.defaultdict(dict)
    for u in M.rows(path, "payment_updates"):
        if u["payment_status"] in ("paid", "unpaid"):
            updates[u["sale_id"]][u["seq"]] = u
    entries, owed = collections.defaultdict(list), collections.Counter()
    for s in sales:
        if s["customer_id"] not in known:
            continue
        total, paid = s["total_amount"], s["payment_status"] == "paid"
        own = entries[s["customer_id"]]
        own.append((s["created_at"], s["id"], 0, 0, "charge", total))
        if paid:
            own.append((s["payment_date"] or s["created_at"], s["id"], 1, 0, "payment", -total))
        for seq, u in sorted(updates[s["id"]].items()):
            if (u["payment_status"] == "paid") != paid:
                paid = not paid
                own.append((u["event_ts"], s["id"], 2, seq, "payment" if paid else "reversal", -total if paid else total))
        owed[s["customer_id"]] += 0 if paid else total
    want = {}
    for customer, own in entries.items():
        balance = D(0)
        for position, (ts, sale, _, seq, kind, amount) in enumerate(sorted(own), 1):
            balance += amount
            want[customer, position] = (ts, sale, kind, seq or None, amount, balance)
        assert balance == owed[customer]
    got = analysis.customer_statements(spark, path).collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): tuple(r[2:]) for r in got} == want


def test_double_orders(spark, sf_dir):
    """Made-up orders: only equal baskets within ten minutes of each other count as doubles."""
    ledger = load_ledger(spark, sf_dir)
    shirt = {"service_id": 1, "item_type": "shirt", "quantity": 1, "unit_price": 5, "subtotal": 5.5}
    coat = {"service_id": 2, "item_type": "coat", "quantity": "2.0", "unit_price": 9.5, "subtotal": 19}
    same_coat = {**coat, "quantity": 2, "unit_price": "9.50", "total_pieces": 4, "description": "blue"}
    start = dt.datetime(2026, 5, 1, 12)
    staff = ledger.users.first().id

    def order(seq, seconds, items, phone="08011112222", staff_id=staff, **fields):
        body = {"customer_name": "Ada", "customer_phone": phone, "items": items, **fields}
        return seq, start + dt.timedelta(seconds=seconds), staff_id, json.dumps(body)

    feed = [order(7, 0, [shirt, coat]), order(3, 600, [same_coat, shirt], customer_name="A."),
            order(9, 1_200, [shirt, coat]), order(9, 1_200, [shirt, coat]),  # a redelivered copy
            order(11, 1_801, [shirt, coat]),                   # a second too late
            order(12, 60, [shirt, shirt, coat]), order(13, 60, [shirt, coat, coat]),
            order(14, 60, [shirt, coat], phone="08011112222 "),
            order(15, 60, [shirt, coat], payment_status="refunded"), order(16, 60, [])]
    found = find_double_orders(spark.createDataFrame(feed, FEED_TABLES["order_feed"]), ledger.users, ledger.services)
    assert [tuple(r) for r in found.collect()] == [
        (3, [3, 7, 9], staff, "08011112222", D("24.50"), D("49.00"))]


def offered_price(item, slot):
    price = item[4 + slot] if item[4 + slot] is not None else item[3]
    return M.q(price, 2) if price is not None and price > 0 else None


def best_tier(tiers, pieces):
    reached = [(t[8], -t[1], t[9]) for t in tiers if t[8] is not None and t[8] <= pieces]
    return max(reached)[2] if reached else D(0)


def test_price_simulation(spark, sf_dir):
    flat = M.flat(M.document(sf_dir))
    items = [e for e in flat if e[0] != "tiers"]
    tiers = [e for e in flat if e[0] == "tiers"]
    # Made-up edits: a dearer and renamed item, one withdrawn, one service withdrawn, a higher discount.
    edits = [(1, "edit", "male", 0, "name", "New name"), (2, "edit", "male", 0, "price3", "7777.77"),
             (3, "delete", "male", 1, None, None), (4, "edit", "female", 0, "price1", "0"),
             (5, "edit", "tiers", tiers[0][1], "discountPct", "12.5"), (6, "add", "male", None, None, items[0][2])]
    changes = spark.createDataFrame(
        [(seq, dt.datetime(2026, 5, 1), *rest) for seq, *rest in edits], FEED_TABLES["pricelist_changes"])

    def edited(item):
        item = list(item)
        if item[:2] == ["male", 0]:
            item[7] = D("7777.77")
        if item[:2] == ["female", 0]:
            item[5] = D(0)
        return item

    new_tiers = [(*t[:9], D("12.5")) if t is tiers[0] else t for t in tiers]
    book = {}
    for item in items:
        for slot, service in enumerate(M.SERVICES):
            if (old := offered_price(item, slot)) is not None:
                new = None if item[:2] == ("male", 1) else offered_price(edited(item), slot)
                book.setdefault(f"[{item[0].upper()}] {item[2]} ({service})", (item[0], item[2], slot, old, new))
    lines, pieces = M.rows(sf_dir, "sale_items"), collections.Counter()
    for line in lines:
        pieces[line["sale_id"]] += line["quantity"] if line["total_pieces"] is None else line["total_pieces"]
    want = collections.defaultdict(lambda: [D(0)] * 4)
    for line in lines:
        if (entry := book.get(line["item_type"])) is None:
            continue
        revenue = [M.q(price * (100 - best_tier(t, pieces[line["sale_id"]])) * line["quantity"] / 100, 2) if price else D(0)
                   for price, t in ((entry[3], tiers), (entry[4], new_tiers))]
        want[entry] = [a + b for a, b in zip(want[entry], (line["quantity"], line["subtotal"], *revenue))]
    stored_list = flatten_pricelist(read_pricelist(spark, read_table(spark, sf_dir, "pricelist_docs"), None))
    sold = read_table(spark, sf_dir, "sale_items")
    got = price_simulation.simulate_price_changes(sold, stored_list, changes).collect()
    assert {tuple(r[:5]): list(r[5:]) for r in got} == dict(want)
    assert any(r.new_price is None for r in got) and any(r.new_revenue > r.old_revenue for r in got)

    unchanged = price_simulation.simulate_price_changes(sold, stored_list, changes.limit(0))
    assert unchanged.filter("old_revenue != new_revenue OR old_price != new_price").count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_price_simulation_job(spark, request, folder):
    got = analysis.simulate_price_changes(spark, request.getfixturevalue(folder))
    assert got.count() == got.select("section", "item_name", "service_index").distinct().count() > 0
