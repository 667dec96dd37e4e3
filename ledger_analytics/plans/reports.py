"""Revenue, garment, receivables and staff-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.functions.periods import months_of, period_months
from ledger_analytics.operators import reports as R
from ledger_analytics.operators.listings import outstanding_sales
from ledger_analytics.plans import REPORT_DATE, REPORT_YEAR
from ledger_analytics.sources.ledger import load_ledger, read_table


def _sales(spark: SparkSession, path: str, *periods: str, as_of=None,
           year: int | None = None) -> DataFrame:
    """Sales, pruned to the months of ``periods`` in a month-partitioned snapshot."""
    months = (months_of(*[period_months(p, as_of, year) for p in periods])
              if periods else None)
    return read_table(spark, path, "sale_headers", months)


def _ledger(spark: SparkSession, path: str, *periods: str, as_of=None):
    return load_ledger(spark, path, months_of(*[period_months(p, as_of) for p in periods]))


def daily_revenue(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.daily_revenue(_sales(spark, path, "day", as_of=as_of), as_of)


def weekly_revenue(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.weekly_revenue(_sales(spark, path, "last_8", as_of=as_of), as_of)


def monthly_revenue_by_week(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.monthly_revenue(_sales(spark, path, "month", as_of=as_of), as_of, "sunday")


def monthly_revenue_by_monday_week(spark: SparkSession, path: str,
                                   as_of=REPORT_DATE) -> DataFrame:
    return R.monthly_revenue(_sales(spark, path, "month", as_of=as_of), as_of, "monday")


def monthly_revenue_by_iso_week(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.monthly_revenue(_sales(spark, path, "month", as_of=as_of), as_of, "iso")


def yearly_revenue(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.yearly_revenue(_sales(spark, path, "year", year=year), year)


def yearly_revenue_dense(spark: SparkSession, path: str, year: int = REPORT_YEAR) -> DataFrame:
    return R.yearly_revenue_dense(spark, _sales(spark, path, "year", year=year), year)


def revenue_kpis(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.revenue_kpis(_sales(spark, path, "last_8", "month", as_of=as_of), as_of)


def garment_counts(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.garment_counts(_ledger(spark, path, "last_8", "month", as_of=as_of), as_of)


def revenue_by_service(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.revenue_by_service(_ledger(spark, path, "last_31", as_of=as_of), as_of)


def garments_by_service(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.garments_by_service(_ledger(spark, path, "last_31", as_of=as_of), as_of)


def daily_sales_summary(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.daily_sales_summary(_sales(spark, path, "day", as_of=as_of), as_of)


def outstanding_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.outstanding_summary(_sales(spark, path))


def staff_sales_summary_day(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.staff_sales_summary(_sales(spark, path, "day", as_of=as_of), "day", as_of)


def staff_sales_summary_last_7(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.staff_sales_summary(_sales(spark, path, "last_7", as_of=as_of), "last_7", as_of)


def staff_sales_summary_month(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.staff_sales_summary(_sales(spark, path, "month", as_of=as_of), "month", as_of)


def admin_dashboard_kpis(spark: SparkSession, path: str, as_of=REPORT_DATE) -> DataFrame:
    return R.admin_dashboard_kpis(load_ledger(spark, path), as_of)


def admin_dashboard(spark: SparkSession, path: str, as_of=REPORT_DATE) -> dict[str, DataFrame]:
    """Everything the administrator dashboard shows, from one loaded snapshot:
    headline figures, revenue and garments per service, and unpaid sales."""
    ledger = load_ledger(spark, path)
    return {
        "kpis": R.admin_dashboard_kpis(ledger, as_of),
        "revenue_by_service": R.revenue_by_service(ledger, as_of),
        "garments_by_service": R.garments_by_service(ledger, as_of),
        "outstanding_sales": outstanding_sales(ledger),
    }
