"""Lists, customer reports and sale details match their reference SQL."""

import pytest

from ledger_analytics.operators import customers as C
from ledger_analytics.operators import details as D
from ledger_analytics.operators import listings as L
from ledger_analytics.plans import listings as P
from compare import assert_same, duck_for

CASES = [
    (P.sales_in_period, L.SALES_IN_LAST_31_DAYS_SQL, False),
    (P.filter_sales, L.UNPAID_SALES_OF_STAFF_7_SQL, False),
    (P.sales_list_day, L.SALES_LIST_DAY_SQL, True),
    (P.sales_list_last_7, L.SALES_LIST_LAST_7_SQL, True),
    (P.sales_list_month, L.SALES_LIST_MONTH_SQL, True),
    (P.sales_list_year, L.SALES_LIST_YEAR_SQL, True),
    (P.sales_list_last_7_filtered, L.SALES_LIST_LAST_7_STAFF_7_SERVICE_3_SQL, True),
    (P.sales_with_service, L.SALES_OF_2025_WITH_SERVICE_3_SQL, False),
    (P.yearly_sales_page, L.UNPAID_2025_PAGE_3_SQL, True),
    (P.yearly_sales_count, L.UNPAID_2025_COUNT_SQL, True),
    (P.latest_sales, L.LATEST_5_SALES_SQL, False),
    (P.outstanding_sales, L.OUTSTANDING_SALES_SQL, True),
    (P.unpaid_sales_search, L.UNPAID_SALES_SEARCH_ADE_SQL, True),
    (P.staff_directory, L.ACTIVE_STAFF_DIRECTORY_SQL, True),
    (P.active_services, L.ACTIVE_SERVICES_SQL, True),
    (P.customer_summary, C.CUSTOMER_SUMMARY_SQL, False),
    (P.search_customers, C.CUSTOMERS_MATCHING_ADE_SQL, False),
    (P.lookup_feed_customers, C.FEED_PHONE_LOOKUP_SQL, False),
    (P.customer_orders_flat, C.CUSTOMER_ORDERS_FLAT_SQL, False),
    (P.sale_details, D.SALE_DETAILS_SQL, False),
    (P.staff_sales_day, D.STAFF_7_SALES_DAY_SQL, True),
    (P.staff_sales_last_7, D.STAFF_7_SALES_LAST_7_SQL, True),
    (P.staff_sales_month, D.STAFF_7_SALES_MONTH_SQL, True),
    (P.build_receipts, D.RECEIPTS_SQL, False),
    (P.label_sales_admin, D.ADMIN_LABELS_2025_SQL, False),
    (P.label_sales_staff, D.STAFF_LABELS_MONTH_SQL, False),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same(job(spark, sf_dir), duck, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, ordered)


def test_page_bounds():
    assert L.page_bounds(None, None) == (0, 50)
    assert L.page_bounds(0, 0) == (0, 50)
    assert L.page_bounds(3, 1000) == (1000, 500)
    with pytest.raises(ValueError):
        L.page_bounds(1, -1)


def test_pages_cover_the_list_once(spark, sf_dir):
    ledger = P.load_ledger(spark, sf_dir)
    total = L.sales_count(ledger, 2025, 500).collect()[0]
    seen = []
    for page in range(1, total.total_pages + 1):
        seen += [r.id for r in L.sales_page(ledger, 2025, page, 500).collect()]
    assert len(seen) == len(set(seen)) == total.total
