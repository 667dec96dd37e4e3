"""Conforming legacy column types, on made-up rows."""

import datetime as dt
import decimal

from ledger_analytics.sources.conform import conform_schema


def test_legacy_types_become_canonical(spark):
    # Made-up legacy sale rows: money as double, timestamps as text, no method.
    legacy = spark.createDataFrame(
        [(1, 2, 3, 12.345, "paid", "2026-03-14 08:05:09", "2026-03-14T08:05:09.000Z",
          "2026-03-14 08:05:09.250001"),
         (2, 2, 3, 0.005, None, None, "2026-03-14T08:05:09.123Z", "2026-03-14T08:05:09Z")],
        "id long, customer_id long, staff_id long, total_amount double, payment_status string, "
        "payment_date string, created_at string, updated_at string")
    rows = {r.id: r for r in conform_schema(legacy, "sale_headers").collect()}
    assert rows[1].total_amount == decimal.Decimal("12.35")
    assert rows[2].total_amount == decimal.Decimal("0.01")
    assert rows[1].payment_date == rows[1].created_at == dt.datetime(2026, 3, 14, 8, 5, 9)
    assert rows[1].updated_at == dt.datetime(2026, 3, 14, 8, 5, 9, 250001)
    assert rows[2].created_at == dt.datetime(2026, 3, 14, 8, 5, 9, 123000)
    assert rows[2].payment_method is None and rows[2].payment_date is None


def test_zero_one_flags_and_missing_contacts(spark):
    # Made-up legacy staff rows without address and phone columns.
    legacy = spark.createDataFrame(
        [(1, "a", "A", "admin", 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         (2, "b", "B", "staff", 0, "2024-01-01 00:00:00", "2024-01-01 00:00:00"),
         (3, "c", "C", "staff", None, "2024-01-01 00:00:00", "2024-01-01 00:00:00")],
        "id long, username string, full_name string, role string, is_active int, "
        "created_at string, updated_at string")
    out = conform_schema(legacy, "staff_users")
    assert out.columns == ["id", "username", "full_name", "role", "address", "phone",
                           "is_active", "created_at", "updated_at"]
    assert [(r.id, r.is_active, r.address) for r in out.orderBy("id").collect()] == [
        (1, True, None), (2, False, None), (3, None, None)]
