"""Runnable jobs: each takes a Spark session and the folder of a ledger snapshot.

A job loads the tables it needs, applies the operators and returns the result
DataFrame.  Report parameters (report date, year, filters) are keyword
arguments whose defaults are the shop's standard month-end report settings.
"""

import datetime as dt

# Default report date and year of the standard reports.
REPORT_DATE = dt.date(2026, 3, 14)
REPORT_YEAR = 2025
