"""Reports match their reference SQL on the sf0.01 tables."""

import pytest

from ledger_analytics.operators import reports as R
from ledger_analytics.plans import reports as P
from compare import assert_same, duck_for

CASES = [
    (P.daily_revenue, R.DAILY_REVENUE_SQL, True),
    (P.weekly_revenue, R.WEEKLY_REVENUE_SQL, True),
    (P.monthly_revenue_by_week, R.MONTHLY_REVENUE_BY_SUNDAY_WEEK_SQL, True),
    (P.monthly_revenue_by_monday_week, R.MONTHLY_REVENUE_BY_MONDAY_WEEK_SQL, True),
    (P.monthly_revenue_by_iso_week, R.MONTHLY_REVENUE_BY_ISO_WEEK_SQL, True),
    (P.yearly_revenue, R.YEARLY_REVENUE_SQL, False),
    (P.yearly_revenue_dense, R.YEARLY_REVENUE_DENSE_SQL, True),
    (P.revenue_kpis, R.REVENUE_KPIS_SQL, True),
    (P.garment_counts, R.GARMENT_COUNTS_SQL, True),
    (P.revenue_by_service, R.REVENUE_BY_SERVICE_SQL, True),
    (P.garments_by_service, R.GARMENTS_BY_SERVICE_SQL, True),
    (P.daily_sales_summary, R.DAILY_SALES_SUMMARY_SQL, True),
    (P.outstanding_summary, R.OUTSTANDING_SUMMARY_SQL, True),
    (P.staff_sales_summary_day, R.STAFF_SALES_SUMMARY_DAY_SQL, True),
    (P.staff_sales_summary_last_7, R.STAFF_SALES_SUMMARY_LAST_7_SQL, True),
    (P.staff_sales_summary_month, R.STAFF_SALES_SUMMARY_MONTH_SQL, True),
    (P.admin_dashboard_kpis, R.ADMIN_DASHBOARD_KPIS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same(job(spark, sf_dir), duck, sql, ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_on_odd_rows(spark, odd_dir, job, sql, ordered):
        assert_same(job(spark, odd_dir), duck_for(odd_dir), sql, ordered)


def test_empty_day_gives_one_zero_row(spark, sf_dir):
    row = P.daily_revenue(spark, sf_dir, as_of="1990-01-01").collect()
    assert len(row) == 1 and row[0].sales_count == 0 and row[0].revenue == 0


def test_empty_year_keeps_total_row(spark, sf_dir):
    rows = P.yearly_revenue(spark, sf_dir, year=1990).collect()
    assert [(r.month, r.is_total, r.sales_count) for r in rows] == [(None, True, 0)]
