"""Replace personal text in the ledger and its feeds by codes.

A code is a keyed hash of the text and its kind, so equal texts of one kind get equal
codes in every table and joins, upserts and uniqueness rules work on the copy as
before.  Without the secret nobody can test a guess, such as a list of all phone numbers.
Null, absent and empty values say whether something was given, and stay.

Codes are 20 letters (80 bits): among a billion different texts, two share a code with
a chance of about one in two million.  They have no digits, so no two phones look like
one number in different punctuation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.functions import json as J

# Table -> column -> kind of personal text.
_ACCOUNT = {"username": "username", "full_name": "name", "phone": "phone", "address": "address"}
PERSONAL = {
    "staff_users": _ACCOUNT,
    "staff_changes": _ACCOUNT,
    "customers": {"name": "name", "phone": "phone", "address": "address"},
    "sale_items": {"description": "description"},
    "item_edits": {"description": "description"},
}

LINE_VALUES = ("service_id", "item_type", "quantity", "total_pieces", "unit_price", "subtotal")


def code(text: Column, kind: str, secret: str) -> Column:
    """20 letters for a text that is neither null nor empty; these stay."""
    inner = F.sha2(F.concat(F.lit(f"{secret}/{kind}/"), text), 256)
    digest = F.sha2(F.concat(F.lit(f"{secret}/"), inner), 256)
    return F.when(text == "", text).otherwise(F.translate(F.substring(digest, 1, 20), "0123456789", "ghijklmnop"))


def pseudonymise_table(df: DataFrame, table: str, secret: str) -> DataFrame:
    return df.withColumns({name: code(F.col(name), kind, secret) for name, kind in PERSONAL.get(table, {}).items()})


def _coded(value: Column, kind: str, secret: str) -> Column:
    """A JSON value with its text as a code; absent and JSON null stay."""
    return F.when(J.is_given(value), code(J.text(value), kind, secret).cast("variant")).otherwise(value)


def _json(*fields: Column) -> Column:
    """A JSON object of the fields that are present; JSON null is a value."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})


def pseudonymise_orders(feed: DataFrame, secret: str) -> DataFrame:
    """The order feed, row by row, with codes in the bodies.

    Only the fields of a sale request and of its lines remain, as any other could hold
    personal text.  For the same reason a body that is no JSON object becomes '', and
    ``items`` that are no list, or lines that are no object, become null.  So does an
    address that is not text, which the ledger ignores.
    """
    v = F.col("v")
    null = F.parse_json(F.lit("null"))
    address, items = J.field(v, "customer_address"), J.field(v, "items")
    parsed = feed.select("seq", "event_ts", "staff_id", J.document(feed.sparkSession, F.col("body")).alias("v")).select(
        "*", F.try_variant_get(items, "$", "array<variant>").alias("lines"))

    def line(x: Column) -> Column:
        return F.when(J.is_object(x), F.struct(
            *[J.field(x, name).alias(name) for name in LINE_VALUES],
            _coded(J.field(x, "description"), "description", secret).alias("description")))

    def body(lines: Column) -> Column:
        return _json(
            _coded(J.field(v, "customer_name"), "name", secret).alias("customer_name"),
            _coded(J.field(v, "customer_phone"), "phone", secret).alias("customer_phone"),
            F.when(J.is_string(address), _coded(address, "address", secret))
            .when(address.isNotNull(), null).alias("customer_address"),
            lines.alias("items"),
            J.field(v, "payment_status").alias("payment_status"),
            J.field(v, "payment_method").alias("payment_method"))

    return parsed.select("seq", "event_ts", "staff_id", F.when(~J.is_object(v), "").when(
        F.col("lines").isNull() & items.isNotNull(), body(null)).otherwise(
        body(F.transform("lines", line))).alias("body"))
