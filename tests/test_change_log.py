"""The change log undoes a roll-forward, and names the request behind every change."""

import datetime as dt
import decimal

import feed_model as M
from ledger_analytics.operators import change_log as CL
from ledger_analytics.plans.roll_forward import change_log, roll_forward
from ledger_analytics.sources.ledger import load_ledger

TABLES = {"staff_users": "users", "service_catalog": "services", "customers": "customers",
          "sale_headers": "sales", "sale_items": "items"}


def _parse(text, like):
    """The logged text as a value of the Spark type ``like``."""
    if text is None or like == "string":
        return text
    if like == "boolean":
        return {"true": True, "false": False}[text]
    if like == "timestamp_ntz":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S.%f")
    return decimal.Decimal(text)


def test_undoing_the_log_restores_the_ledger(spark, sf_dir, tmp_path):
    out = roll_forward(spark, sf_dir, str(tmp_path / "after"))
    log = change_log(spark, sf_dir, out).collect()
    assert len({(r.table_name, r.row_id, r.column_name) for r in log}) == len(log)
    old, new = load_ledger(spark, sf_dir), load_ledger(spark, out)
    for table, name in TABLES.items():
        before = getattr(old, name)
        types = dict(before.dtypes)
        rows = {r.id: r.asDict() for r in getattr(new, name).select(before.columns).collect()}
        changes = [r for r in log if r.table_name == table]
        assert {r.change for r in changes} == {"added", "changed"}
        for r in changes:
            if r.change == "added":
                assert (r.column_name, r.old_value, r.new_value) == ("", None, None)
                del rows[r.row_id]
            else:
                assert _parse(r.new_value, types[r.column_name]) == rows[r.row_id][r.column_name]
                rows[r.row_id][r.column_name] = _parse(r.old_value, types[r.column_name])
        assert rows == {r.id: r.asDict() for r in before.collect()}, table
    assert all((r.seq is None) == (r.table_name == "pricelist_docs") for r in log)
    assert [tuple(r) for r in log if r.table_name == "pricelist_docs"] == [
        ("pricelist_docs", 1, "changed", "data", None, None, None, None)]

    # The request behind a change is the last one that set the value.
    paid = {}
    for u in sorted(M.rows(sf_dir, "payment_updates"), key=lambda u: u["seq"]):
        if u["payment_status"] in ("paid", "unpaid"):
            paid[u["sale_id"]] = u["seq"]
    for r in log:
        if r.table_name == "sale_headers" and r.change == "changed":
            assert (r.feed, r.seq) == ("payment_updates", paid[r.row_id])
    event_of = {(feed, row["seq"]): row["event_ts"] for feed in ("staff_changes", "service_changes", "order_feed")
                for row in M.rows(sf_dir, feed)}
    created = {table: {r.id: r.created_at for r in getattr(new, name).select("id", "created_at").collect()}
               for table, name in TABLES.items() if table != "sale_items"}
    for r in log:
        if r.change == "added" and r.table_name in created:
            assert event_of[r.feed, r.seq] == created[r.table_name][r.row_id]
        if r.column_name == "updated_at" and r.feed != "payment_updates":
            assert _parse(r.new_value, "timestamp_ntz") == event_of[r.feed, r.seq]


def test_the_last_request_that_set_a_value_counts(spark):
    # Made-up staff changes: 3 repeats the name of 2, 4 only changes the phone, 5 is refused.
    changes = spark.createDataFrame([
        (1, "create", None, "admin", "new", "New One", "staff", False, False),
        (2, "update", 7, "admin", None, "Ada", None, None, False),
        (3, "update", 7, "staff", "", "Ada", "admin", None, False),
        (4, "update", 7, "staff", None, None, None, None, True),
        (5, "update", 7, "staff", None, "Eve", None, None, False),
        (6, "delete", 7, "admin", None, None, None, None, None),
    ], "seq long, op string, id long, actor_role string, username string, full_name string, role string, "
       "has_address boolean, has_phone boolean")
    users = spark.createDataFrame([(7,)], "id long")
    added, setters = CL.staff_requests(users, changes, spark.createDataFrame([(5,)], "seq long"))
    assert [tuple(r) for r in added.collect()] == [(8, 1)]
    assert [r.asDict() for r in setters.collect()] == [{
        "id": 7, "username": None, "full_name": 3, "role": None, "address": None, "phone": 4, "is_active": 6,
        "updated_at": 6}]


def test_null_and_empty_text_differ(spark):
    columns = "id long, name string, updated_at timestamp_ntz"
    at = dt.datetime(2026, 3, 1, 9, 5)
    before = spark.createDataFrame([(1, None, at), (2, "a", None), (3, "x", at)], columns)
    after = spark.createDataFrame([(1, "", at), (2, "a ", at), (3, "x", at)], columns)
    setters = spark.createDataFrame([(1, 5, 6), (2, 7, 8), (3, 9, 9), (4, 10, 10)], "id long, name long, updated_at long")
    got = {tuple(r)[1:] for r in CL.changed_values("t", "f", setters, before, after).collect()}
    assert got == {(1, "changed", "name", None, "", "f", 5), (2, "changed", "name", "a", "a ", "f", 7),
                   (2, "changed", "updated_at", None, "2026-03-01 09:05:00.000000", "f", 8)}
