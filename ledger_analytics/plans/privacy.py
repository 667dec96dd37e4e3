"""A copy of the ledger and its feeds that can be handed to outsiders."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from ledger_analytics.operators.pseudonyms import pseudonymise_orders, pseudonymise_table
from ledger_analytics.schemas import FEED_TABLES, LEDGER_TABLES
from ledger_analytics.session import new_output_dir
from ledger_analytics.sinks.snapshot import read_back, write_table
from ledger_analytics.sources.ledger import MONTH_COLUMN, read_feed, read_table


def pseudonymise(spark: SparkSession, path: str, out: str, secret: str) -> str:
    """Write all ledger tables and feeds in ``path`` to the new folder ``out``, with codes
    for personal text.

    Every table is read, coded and written in one pass, so personal text is in no file.
    Plans show the secret: keep query logs of this job as safe as the ledger itself.
    """
    for table in LEDGER_TABLES:
        copy = pseudonymise_table(read_table(spark, path, table, keep_month=True), table, secret)
        write_table(copy, out, table, MONTH_COLUMN if MONTH_COLUMN in copy.columns else None)
    for table in FEED_TABLES:
        feed = read_feed(spark, path, table)
        write_table(pseudonymise_orders(feed, secret) if table == "order_feed"
                    else pseudonymise_table(feed, table, secret), out, table)
    return out


def pseudonymise_ledger(spark: SparkSession, path: str, secret: str | None = None) -> DataFrame:
    """The order feed of a pseudonymised copy of the whole ledger.

    Reports and ingest give the same figures on the copy; only searches for a name or
    phone, and merging phones by their digits, find nothing there.  Without a ``secret``
    a random one is used and forgotten, so that two copies cannot be linked.
    """
    out = pseudonymise(spark, path, new_output_dir(spark, "pseudonymised-ledgers"), secret or secrets.token_hex(32))
    return read_back(spark, out, "order_feed")
