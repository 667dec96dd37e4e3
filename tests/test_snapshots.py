"""Jobs read month-partitioned snapshots with partition pruning and the same results."""

from compare import spark_rows
from ledger_analytics.plans import listings, reports
from ledger_analytics.sinks.snapshot import write_ledger
from ledger_analytics.sources.ledger import load_ledger


def test_partitioned_snapshot_gives_same_reports(spark, sf_dir, tmp_path):
    out = write_ledger(load_ledger(spark, sf_dir), str(tmp_path / "snap"))
    for job in (reports.revenue_by_service, reports.revenue_kpis, reports.yearly_revenue,
                listings.sales_list_month, listings.staff_sales_last_7):
        assert spark_rows(job(spark, out)) == spark_rows(job(spark, sf_dir)), job.__name__
    plan = reports.daily_revenue(spark, out)._jdf.queryExecution().executedPlan().toString()
    assert "sale_month" in plan and "PartitionFilters" in plan
