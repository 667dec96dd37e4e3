"""Load forecasts: a worked week, no look ahead, and less error than repeating the last week."""

import collections
import datetime as dt
import decimal

import pytest

import feed_model as M
from ledger_analytics.operators.load_forecast import daily_loads, forecast_loads
from ledger_analytics.plans import analysis
from ledger_analytics.sources.ledger import read_table

AS_OF = dt.date(2026, 3, 31)


def test_steady_weeks_are_repeated(spark):
    """Made-up loads: twice as many garments on Mondays, none on Sundays, one service long given up."""
    days = [AS_OF - dt.timedelta(days=k) for k in range(364)]
    load = {day: (2, 1, 1, 1, 1, 1, 0)[day.weekday()] for day in days}
    rows = [(s, day, decimal.Decimal(s * n)) for day, n in load.items() if n for s in (1, 3)] + [(8, dt.date(2024, 5, 1), decimal.Decimal(9))]
    loads = spark.createDataFrame(rows, "service_id long, day date, load decimal(20,1)")
    got = {(r.service_id, r.day): r.forecast for r in forecast_loads(loads, [AS_OF]).collect()}
    ahead = [AS_OF + dt.timedelta(days=k) for k in range(1, 29)]
    assert got == pytest.approx({(s, day): s * (2, 1, 1, 1, 1, 1, 0)[day.weekday()] * (s != 8)
                                 for s in (1, 3, 8) for day in ahead})


def test_later_sales_change_nothing(spark, sf_dir):
    date = AS_OF - dt.timedelta(days=28)
    loads = daily_loads(read_table(spark, sf_dir, "sale_items"), read_table(spark, sf_dir, "sale_headers"))
    whole, cut = (sorted(forecast_loads(x, [date]).collect()) for x in (loads, loads.filter(loads.day <= date)))
    assert whole == cut and whole


def test_error_is_below_repeating_the_last_week(spark, sf_dir):
    day_of = {s["id"]: s["created_at"].date() for s in M.rows(sf_dir, "sale_headers")}
    load = collections.Counter()
    for line in M.rows(sf_dir, "sale_items"):
        if line["sale_id"] in day_of:
            load[line["service_id"], day_of[line["sale_id"]]] += float(line["quantity"])
    error = naive = 0
    got = analysis.forecast_service_load(spark, sf_dir).collect()
    assert len({r.as_of for r in got}) == 13 and min(r.forecast for r in got) >= 0
    for r in got:
        if r.as_of < AS_OF:
            back = (r.day - r.as_of).days
            last_week = r.as_of - dt.timedelta(days=6 - (back - 1) % 7)
            error += abs(r.forecast - load[r.service_id, r.day])
            naive += abs(load[r.service_id, last_week] - load[r.service_id, r.day])
    assert error <= 0.88 * naive
