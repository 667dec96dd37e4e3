"""Audit trail of applied change feeds: every row added and every value changed.

A row can only differ from before if a request named it.  So the log starts from
the accepted requests, reduced to the last one that set each column of each row,
and looks up only those rows in the ledger before and after.  Its cost follows the
feeds, not a comparison of two whole ledgers.

Each of the functions per table returns a pair: the rows that requests added
(``id``, ``seq``), and for stored rows ``id`` with one column for every ledger
column that requests can set, holding the seq of the last that did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.operators import updates as U
from ledger_analytics.operators.orders import customer_changes
from ledger_analytics.operators.sequence import max_id, next_ids
from ledger_analytics.session import stored

Requests = tuple[DataFrame, DataFrame]

def _accepted(changes: DataFrame, refused: DataFrame) -> DataFrame:
    return changes.join(refused.select("seq"), "seq", "left_anti")


def _last_seq(sets: Column) -> Column:
    return F.max(F.when(sets, F.col("seq")))


def _created(accepted: DataFrame, table: DataFrame) -> DataFrame:
    """Accepted creates with the ids they got: they follow the largest, by seq."""
    return next_ids(accepted.filter(F.col("op") == "create").select("seq"), "seq", max_id(table)).select("id", "seq")


def staff_requests(users: DataFrame, changes: DataFrame, refused: DataFrame) -> Requests:
    accepted = stored(_accepted(changes, refused), "accepted-staff-changes")
    update = F.col("op") == "update"
    return _created(accepted, users), accepted.filter(F.col("op") != "create").groupBy("id").agg(
        _last_seq(update & (F.col("username") != "")).alias("username"),
        _last_seq(update & (F.col("full_name") != "")).alias("full_name"),
        _last_seq(update & (F.col("role") != "") & (F.col("actor_role") == "admin")).alias("role"),
        _last_seq(update & F.col("has_address")).alias("address"),
        _last_seq(update & F.col("has_phone")).alias("phone"),
        _last_seq(F.col("op") == "delete").alias("is_active"),
        F.max("seq").alias("updated_at"))


def service_requests(services: DataFrame, changes: DataFrame, refused: DataFrame) -> Requests:
    accepted = stored(_accepted(changes, refused), "accepted-service-changes")
    return _created(accepted, services), accepted.filter(F.col("op") != "create").groupBy("id").agg(
        *[_last_seq(F.col("op") == "update").alias(name) for name in ("name", "description", "base_price")],
        _last_seq(F.col("op") == "delete").alias("is_active"),
        F.max("seq").alias("updated_at"))


def customer_requests(before: DataFrame, after: DataFrame, orders: DataFrame) -> Requests:
    """Customers are known to the accepted ``orders`` by phone."""
    changes = stored(customer_changes(orders).select(
        "phone", F.col("first.seq").alias("first"), F.col("latest_name.seq").alias("name"),
        F.col("latest_address.seq").alias("address")), "customer-changes")
    added = after.filter(F.col("id") > max_id(before)).select("id", "phone")
    return (added.join(changes, "phone").select("id", F.col("first").alias("seq")),
            before.select("id", "phone").join(changes, "phone").select("id", "name", "address"))


def sale_requests(updates: DataFrame) -> DataFrame:
    """A payment request sets the whole payment state, so the last valid one counts."""
    return U.latest_payments(updates).select("id", *[
        F.col("u.seq").alias(name) for name in ("payment_status", "payment_date", "payment_method", "updated_at")])


def line_requests(edits: DataFrame, refused: DataFrame) -> DataFrame:
    return _accepted(edits, refused).groupBy(F.col("item_id").alias("id")).agg(F.max("seq").alias("description"))


def as_text(value: Column, data_type: str) -> Column:
    """The value as text; timestamps always with six decimals."""
    text = value.cast("string")
    if data_type != "timestamp_ntz":
        return text
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def added_rows(table: str, feed: str, added: DataFrame) -> DataFrame:
    return added.select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("added").alias("change"),
        F.lit("").alias("column_name"), F.lit(None).cast("string").alias("old_value"),
        F.lit(None).cast("string").alias("new_value"), F.lit(feed).alias("feed"), "seq")


def changed_values(table: str, feed: str, setters: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row for each value that differs, null being a value of its own."""
    types = dict(before.dtypes)
    columns = [name for name in setters.columns if name != "id"]

    def texts(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.struct(*[as_text(F.col(c), types[c]).alias(c) for c in columns]).alias(name))

    # Written, so that Spark knows how few rows to look up.
    named = stored(setters.select("id", F.struct(*columns).alias("by")), "changed-rows")
    values = F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"old.{c}").alias("old_value"), F.col(f"new.{c}").alias("new_value"),
        F.col(f"by.{c}").alias("seq")) for c in columns])
    rows = named.join(texts(before, "old"), "id").join(texts(after, "new"), "id").select("id", F.inline(values))
    return rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit("changed").alias("change"),
        "column_name", "old_value", "new_value", F.lit(feed).alias("feed"), "seq")


def changed_pricelist(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row if the flattened price lists differ in any item or tier, else none."""
    nothing = F.lit(None).cast("string")
    return before.exceptAll(after).unionByName(after.exceptAll(before)).select(
        F.lit("pricelist_docs").alias("table_name"), F.lit(1).cast("bigint").alias("row_id"),
        F.lit("changed").alias("change"), F.lit("data").alias("column_name"), nothing.alias("old_value"),
        nothing.alias("new_value"), nothing.alias("feed"), F.lit(None).cast("bigint").alias("seq")).distinct()
