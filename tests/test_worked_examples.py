"""Reports, lists and refused changes against results worked out by hand.

All people, sales and requests are made up.
"""

import datetime as dt
from decimal import Decimal as D

import pytest

from ledger_analytics.operators import customers as C
from ledger_analytics.operators import listings as L
from ledger_analytics.operators import reports as R
from ledger_analytics.operators import updates as U
from ledger_analytics.plans import reports as P
from ledger_analytics.schemas import CUSTOMERS, ITEM_EDITS, PAYMENT_UPDATES, PRICELIST_DOCS, SALE_ITEMS, SALES, SERVICES, USERS
from ledger_analytics.sinks.snapshot import write_ledger
from ledger_analytics.sources.ledger import Ledger

# A Saturday; the Sunday before it is 8 March.
TODAY = "2026-03-14"
OLD = dt.datetime(2024, 1, 1)


def at(month, day, hour=12, year=2026):
    return dt.datetime(year, month, day, hour)


def sale(number, customer, staff, amount, status, when, method=None):
    return (number, customer, staff, None if amount is None else D(amount), status, None, method, when, when)


def line(number, sale_id, service, quantity, pieces, subtotal):
    return (number, sale_id, service, "[MALE] Shirt (Washing)", D(quantity), pieces, D(subtotal), D(subtotal), None)


@pytest.fixture(scope="module")
def ledger(spark):
    sales = [
        sale(1, 1, 7, "100.00", "paid", at(3, 14, 0), "pos"), sale(2, 1, 7, "50.50", "unpaid", at(3, 14, 23)),
        sale(3, 2, 8, "30.00", None, at(3, 14)), sale(4, 2, 8, "7.00", "unpaid", at(3, 8)),
        sale(5, 1, 7, "11.00", "paid", at(3, 7)), sale(6, 1, 7, "13.00", "paid", at(3, 6)),
        sale(7, 2, 7, "17.00", "unpaid", at(2, 12, 0)), sale(8, 2, 8, "19.00", "unpaid", at(2, 11, 23)),
        sale(9, 9, 99, "23.00", "unpaid", at(12, 31, 23, 2025)), sale(10, 1, 7, "29.00", "paid", at(3, 15, 0))]
    items = [
        line(1, 1, 1, "2.0", 3, "60.00"), line(2, 1, 2, "1.5", None, "40.00"), line(3, 2, 1, "1.0", 5, "50.50"),
        line(4, 4, 1, "4.0", None, "7.00"), line(5, 7, 2, "6.0", 6, "17.00"), line(6, 8, 2, "9.0", 9, "19.00"),
        line(7, 5, 3, "8.0", 8, "11.00")]
    return Ledger(
        users=spark.createDataFrame([
            (7, "ada", "Ada", "staff", None, None, None, OLD, OLD), (8, "bo", "Bo", "admin", "x", "1", False, at(1, 1), OLD)], USERS),
        services=spark.createDataFrame([
            (1, "Washing", None, D(1), True, OLD, OLD), (2, "Pressing", None, D(1), None, OLD, OLD)], SERVICES),
        customers=spark.createDataFrame([
            (1, "Grand Hotel", "0800", None, OLD), (2, "Test 50%", "0900", "", at(1, 2))], CUSTOMERS),
        sales=spark.createDataFrame(sales, SALES), items=spark.createDataFrame(items, SALE_ITEMS),
        pricelist_docs=spark.createDataFrame([(1, "{}", OLD)], PRICELIST_DOCS))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue(ledger):
    day = dt.date(2026, 3, 14)
    assert rows(R.daily_revenue(ledger.sales, TODAY)) == [(day, D("180.50"), 3)]
    assert rows(R.weekly_revenue(ledger.sales, TODAY)) == [
        (day, D("180.50"), 3), (dt.date(2026, 3, 8), D("7.00"), 1), (dt.date(2026, 3, 7), D("11.00"), 1)]
    # The first Sunday of 2026 is 4 January, the first Monday 5 January.
    assert rows(R.monthly_revenue(ledger.sales, TODAY, "sunday")) == [(9, D("24.00"), 2), (10, D("187.50"), 4)]
    assert rows(R.monthly_revenue(ledger.sales, TODAY, "monday")) == [(9, D("31.00"), 3), (10, D("180.50"), 3)]
    assert rows(R.yearly_revenue(ledger.sales, 2026)) == [
        (2, False, D("36.00"), 2), (3, False, D("240.50"), 7), (None, True, D("276.50"), 9)]
    assert rows(R.daily_sales_summary(ledger.sales, TODAY)) == [(3, D("180.50"), D("100.00"), D("50.50"))]
    assert rows(R.staff_sales_summary(ledger.sales, "last_7", TODAY)) == [
        (7, 2, D("100.00"), D("50.50")), (8, 2, D("0.00"), D("37.00"))]


def test_a_day_in_another_time_zone(ledger):
    # Lagos is one hour ahead: its 14 March holds neither sale 2 (23:00 UTC) nor anything new.
    assert rows(R.daily_revenue(ledger.sales, TODAY, "Africa/Lagos")) == [(dt.date(2026, 3, 14), D("130.00"), 2)]


def test_dashboard(spark, ledger, tmp_path):
    """The dashboard's parts, read from a written snapshot."""
    shown = P.admin_dashboard(spark, write_ledger(ledger, str(tmp_path / "snapshot")), TODAY)
    assert rows(shown["kpis"]) == [(
        D("180.50"), 3, D("198.50"), D("211.50"), D("4.5"), D("16.5"), D("16.5"), 5, D("116.50"))]
    assert rows(shown["revenue_by_service"]) == [(1, "Washing", 3, D("117.50")), (2, "Pressing", 2, D("57.00"))]
    assert rows(shown["garments_by_service"]) == [(2, "Pressing", D("7.5"), 2), (1, "Washing", D("7.0"), 3)]
    assert [r[0] for r in rows(shown["outstanding_sales"])] == [2, 4, 7, 8]


def test_lists(ledger):
    assert rows(L.sales_ledger(ledger, "last_7", TODAY)) == [
        (2, D("50.50"), at(3, 14, 23), "unpaid", 7, "Ada", "Grand Hotel", "0800"),
        (3, D("30.00"), at(3, 14), None, 8, "Bo", "Test 50%", "0900"),
        (1, D("100.00"), at(3, 14, 0), "paid", 7, "Ada", "Grand Hotel", "0800"),
        (4, D("7.00"), at(3, 8), "unpaid", 8, "Bo", "Test 50%", "0900")]
    # A sale of an unknown customer and staff member stays in the list.
    assert rows(L.sales_page(ledger, 2025)) == [
        (1, 9, D("23.00"), at(12, 31, 23, 2025), "unpaid", 99, None, None, None)]
    assert [r.id for r in L.sales_ledger(ledger, "year", year=2026, service_id=2).collect()] == [1, 7, 8]
    assert rows(L.unpaid_sales(ledger, "50%")) == [
        (4, D("7.00"), at(3, 8), "Test 50%", "0900", "Bo", D("4.0")),
        (7, D("17.00"), at(2, 12, 0), "Test 50%", "0900", "Ada", D("6.0")),
        (8, D("19.00"), at(2, 11, 23), "Test 50%", "0900", "Bo", D("9.0"))]
    assert [r.id for r in L.staff_directory(ledger.users).collect()] == [7]
    assert [r.name for r in L.active_services(ledger.services).collect()] == ["Pressing", "Washing"]


@pytest.mark.parametrize("page,ids", [(1, [10, 2, 3]), (2, [1, 4, 5]), (3, [6, 7, 8]), (4, [])])
def test_pages(ledger, page, ids):
    got = L.sales_page(ledger, 2026, page, 3).collect()
    assert [(r.position, r.id) for r in got] == list(enumerate(ids, 3 * page - 2))


def test_customer_summary(ledger):
    got = {r["name"]: r for r in C.customer_summary(ledger).collect()}
    assert list(got) == ["Test 50%", "Grand Hotel"]
    assert [got["Test 50%"][c] for c in got["Test 50%"].__fields__[-3:]] == [4, D("73.00"), D("43.00")]


def test_refused_payments_carry_their_reason(spark, ledger):
    updates = spark.createDataFrame([
        (1, at(4, 1), 2, "paid", "pos"), (2, at(4, 2), 2, "Paid", "pos"), (3, at(4, 3), 77, "paid", None),
        (4, at(4, 4), 1, None, None)], PAYMENT_UPDATES)
    merged, refused = U.apply_payments(ledger.sales, updates)
    changed = merged.where("id = 2").first()
    assert (changed.payment_status, changed.payment_date, changed.payment_method) == ("paid", at(4, 1), "pos")
    assert {r.seq: r.reason for r in refused.collect()} == {2: "bad_status", 3: "unknown_sale", 4: "bad_status"}


def test_refused_edits_carry_their_reason(spark, ledger):
    edits = spark.createDataFrame([
        (1, OLD, 1, 7, "staff", True, "torn"), (2, OLD, 1, 8, "staff", True, "x"), (3, OLD, 1, 8, "admin", False, None),
        (4, OLD, 99, 8, "admin", True, "x"), (5, OLD, 4, 7, "admin", True, "")],
        ITEM_EDITS)
    merged, refused = U.apply_description_edits(ledger.items, ledger.sales, edits)
    assert {r.id: r.description for r in merged.collect() if r.description is not None} == {1: "torn", 4: ""}
    assert {r.seq: r.reason for r in refused.collect()} == {
        2: "not_authorized", 3: "missing_description", 4: "unknown_item"}
