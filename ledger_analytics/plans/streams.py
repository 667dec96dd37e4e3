"""Streaming jobs over the feed folders of a ledger snapshot.

Each run uses a fresh output folder and checkpoint under the shared folder,
consumes every available file and stops; calling the stream functions again
with the same folders resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.session import new_output_dir
from ledger_analytics.sources.ledger import table_path
from ledger_analytics.streaming import daily_revenue as DR
from ledger_analytics.streaming import ledger as SL


def stream_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    base = new_output_dir(spark, "daily-revenue-stream")
    DR.run_daily_revenue(spark, table_path(path, "sale_headers"), f"{base}/table",
                         f"{base}/checkpoint")
    return DR.daily_revenue_table(spark, f"{base}/table")


def stream_ledger_updates(spark: SparkSession, path: str) -> DataFrame:
    base = new_output_dir(spark, "ledger-stream")
    SL.run_ledger_stream(spark, path, f"{base}/changes", f"{base}/checkpoint",
                         orders_dir=table_path(path, "order_feed"),
                         payments_dir=table_path(path, "payment_updates"))
    return SL.current_ledger(spark, f"{base}/changes", path).sales
