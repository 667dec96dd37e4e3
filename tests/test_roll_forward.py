"""Rolling all feeds forward, and merging customers, against models over plain rows."""

import os
from collections import defaultdict

import feed_model as M
from ledger_analytics.operators.customers import people
from ledger_analytics.operators.details import sale_details
from ledger_analytics.plans import changes
from ledger_analytics.plans.ingest import merge_duplicate_customers
from ledger_analytics.plans.roll_forward import roll_forward
from ledger_analytics.sinks.snapshot import read_back
from ledger_analytics.sources.ledger import load_ledger


def test_feeds_apply_one_after_the_other(spark, sf_dir, tmp_path):
    # The ledger as the order feed finds it: staff and services have changed.
    changed = {"staff_users": changes.apply_staff_changes, "service_catalog": changes.apply_service_changes}
    before = str(tmp_path / "before")
    for name, job in changed.items():
        job(spark, sf_dir).write.parquet(f"{before}/{name}.parquet")
    for file in os.listdir(sf_dir):
        if file.removesuffix(".parquet") not in changed:
            os.symlink(os.path.join(sf_dir, file), os.path.join(before, file))

    sales = M.sales_after_payments(before)
    _, new_lines = M.ingested(before)
    lines = {i["id"]: i for i in M.rows(before, "sale_items")}
    lines |= {i["item_id"]: {**i, "id": i["item_id"]} for i in new_lines.values()}
    edits = {e["seq"]: e for e in M.rows(before, "item_edits")}
    for _, e in sorted(edits.items()):
        line = lines.get(e["item_id"])
        if e["has_description"] and line and (
                e["actor_role"] == "admin" or e["actor_id"] == sales[line["sale_id"]]["staff_id"]):
            line["description"] = e["description"]
    services = {s["id"]: s["name"] for s in M.rows(before, "service_catalog")}
    of_sale = defaultdict(list)
    for key in sorted(lines):
        line = lines[key]
        if line["service_id"] in services:
            of_sale[line["sale_id"]].append((key, services[line["service_id"]], line["subtotal"], line["description"]))
    staff = {u["id"]: u["full_name"] for u in M.rows(before, "staff_users")}
    names = {c[0]: c[1] for c in M.upserted(before).values()}
    want = {s["id"]: (s["total_amount"], s["payment_status"], s["payment_date"], names[s["customer_id"]],
                      staff[s["staff_id"]], of_sale[s["id"]])
            for s in sales.values() if s["staff_id"] in staff and s["customer_id"] in names}

    out = roll_forward(spark, sf_dir, str(tmp_path / "after"))
    got = {r.id: (r.total_amount, r.payment_status, r.payment_date, r.customer_name, r.staff_name,
                  [(i.item_id, i.service_name, i.subtotal, i.description) for i in r["items"]])
           for r in sale_details(load_ledger(spark, out)).collect()}
    assert got == want
    assert len(got) > len(M.rows(sf_dir, "sale_headers"))
    assert read_back(spark, out, "constraint_violations").columns == ["table_name", "rule", "column_name", "row_key"]
    for feed in ("staff_changes", "service_changes", "pricelist_changes", "payment_updates", "item_edits"):
        assert "reason" in read_back(spark, f"{out}/_work/{feed}", "quarantine").columns


def test_one_person_for_phones_with_equal_digits(spark):
    # Made-up customers.
    rows = [(5, "E", "0801-234", None), (2, "B", "0801 234", "Road 2"), (3, "C", "none", None), (4, "D", "", None),
            (6, "F", "none", None), (7, "G", "٠801234", None), (8, "H", "+801234", None)]
    customers = spark.createDataFrame(rows, "id long, name string, phone string, address string").selectExpr(
        "*", "timestamp_ntz '2026-01-01 00:00:00' created_at")
    assert {r.id: (r.name, r.merged_ids) for r in people(customers).collect()} == {
        2: ("B", [2, 5]), 3: ("C", [3]), 4: ("D", [4]), 6: ("F", [6]), 7: ("G", [7, 8])}


def test_merged_customers_keep_all_sales(spark, sf_dir):
    persons = defaultdict(list)
    for phone, (key, name, *_) in M.upserted(sf_dir).items():
        digits = "".join(c for c in phone if c in "0123456789")
        persons[digits or f"#{key}"].append((key, name))
    new, _ = M.ingested(sf_dir)
    spent = defaultdict(list)
    for s in [*M.rows(sf_dir, "sale_headers"), *new.values()]:
        spent[s["customer_id"]].append((s["total_amount"], s["payment_status"]))
    want = {}
    for rows in persons.values():
        own = [s for key, _ in rows for s in spent[key]]
        want[min(rows)[0]] = (min(rows)[1], sorted(key for key, _ in rows), len(own), sum(a for a, _ in own),
                              sum(a for a, status in own if status == "unpaid"))
    got = {r.id: (r.name, r.merged_ids, r.total_orders, r.total_spent, r.outstanding_amount)
           for r in merge_duplicate_customers(spark, sf_dir).collect()}
    assert got == want
