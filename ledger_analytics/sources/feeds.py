"""Order-feed requests: parse raw JSON bodies into typed, flagged columns.

Each feed row holds one submitted sale request as raw JSON, which must fill the
whole body.  Request fields
are read from a VARIANT parse with their JSON type in view (absent vs. null,
string vs. number, and whether the body is a JSON object at all); the lines
are read with ``from_json`` as text fields and typed after exploding, where
the casts run in generated code.  Nothing is dropped here: malformed bodies
keep ``is_object = false`` so validation can quarantine them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledger_analytics.functions import json as J
from ledger_analytics.session import stored
from ledger_analytics.sources.ledger import read_feed

# Amounts are stored with these types and compared and summed as submitted.
SUBMITTED_MONEY = "decimal(12,2)"
SUBMITTED_QTY = "decimal(10,1)"
EXACT = "decimal(38,10)"


LINE_FIELDS = ("service_id", "item_type", "quantity", "total_pieces", "unit_price",
               "subtotal", "description")

# Line fields are read as text: a JSON string gives its value, a number its
# digits, anything else its JSON text, so "a number or a numeric string" is
# exactly "text that casts to a number".
LINE_AS_TEXT = "struct<" + ",".join(f"{name}:string" for name in LINE_FIELDS) + ">"
LINES_AS_TEXT = f"struct<items:array<{LINE_AS_TEXT}>>"


def _integral(text: Column) -> Column:
    value = text.try_cast("decimal(38,4)")
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def line_values(x: Column) -> dict[str, Column]:
    """Typed values of one submitted line (a struct of text fields)."""
    return {
        "service_id": _integral(x["service_id"]),
        "item_type": x["item_type"],
        "quantity": x["quantity"].try_cast(SUBMITTED_QTY),
        "quantity_exact": x["quantity"].try_cast(EXACT),
        "pieces_exact": x["total_pieces"].try_cast(EXACT),
        "unit_price": x["unit_price"].try_cast(SUBMITTED_MONEY),
        "subtotal": x["subtotal"].try_cast(SUBMITTED_MONEY),
        "subtotal_exact": x["subtotal"].try_cast(EXACT),
        "description": x["description"],
    }


def line_is_complete(x: Column) -> Column:
    """The line has a service id, item type, quantity, unit price and
    subtotal, each amount a number or numeric string that the ledger can store."""
    v = line_values(x)
    return F.coalesce(v["service_id"].isNotNull() & v["item_type"].isNotNull()
                      & v["quantity"].isNotNull()
                      & v["unit_price"].try_cast("decimal(10,2)").isNotNull()
                      & v["subtotal"].try_cast("decimal(10,2)").isNotNull()
                      & (v["pieces_exact"].isNull()
                         | v["pieces_exact"].try_cast("int").isNotNull()), F.lit(False))


def order_lines(requests: DataFrame, *keep: str, outer: bool = False) -> DataFrame:
    """One typed row per submitted line (line_no from 1), with ``seq`` and
    the ``keep`` columns.  Lines are exploded first and typed in a plain
    projection, so the casts run in generated code.  With ``outer`` a request
    without lines keeps one row whose line columns are null."""
    explode = F.posexplode_outer if outer else F.posexplode
    exploded = requests.select("seq", *keep, explode("items").alias("_pos", "_x"))
    values = line_values(F.col("_x"))
    return exploded.select(
        "seq", *keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[c.alias(name) for name, c in values.items()],
        line_is_complete(F.col("_x")).alias("is_complete"))


def parse_order_feed(feed: DataFrame) -> DataFrame:
    """Typed view of the order feed; one row per input row (copies included).

    Columns: seq, event_ts, staff_id, body, is_object, customer_name,
    customer_phone, phone_is_string, customer_address, address_is_string,
    has_status, payment_status, payment_method, items (null unless a JSON
    list; each line a struct of text fields, see ``order_lines``).
    """
    v = J.document(feed.sparkSession, F.col("body"))
    lines = F.from_json(F.col("body"), LINES_AS_TEXT)["items"]
    parsed = feed.select("seq", "event_ts", "staff_id", "body", v.alias("v"), lines.alias("l"))
    v = F.col("v")
    phone, address = J.field(v, "customer_phone"), J.field(v, "customer_address")
    status = J.field(v, "payment_status")
    is_list = F.coalesce(J.json_type(J.field(v, "items")).startswith("ARRAY"), F.lit(False))
    # A list whose elements are not all objects does not read at once; then each is
    # read on its own, and one that is no object stands for an incomplete line.
    blank = F.struct(*[F.lit(None).cast("string").alias(n) for n in LINE_FIELDS])
    elements = F.from_json(F.col("body"), "struct<items:array<string>>")["items"]
    one_by_one = F.transform(elements, lambda x: F.coalesce(F.from_json(x, LINE_AS_TEXT), blank))
    items = F.when(F.col("l").isNotNull(), F.col("l")).when(is_list, one_by_one)
    return parsed.select(
        "seq", "event_ts", "staff_id", "body",
        J.is_object(v).alias("is_object"),
        J.text(J.field(v, "customer_name")).alias("customer_name"),
        J.text(phone).alias("customer_phone"),
        J.is_string(phone).alias("phone_is_string"),
        J.text(address).alias("customer_address"),
        J.is_string(address).alias("address_is_string"),
        J.is_given(status).alias("has_status"),
        J.text(status).alias("payment_status"),
        J.text(J.field(v, "payment_method")).alias("payment_method"),
        items.alias("items"),
    )


def distinct_requests(feed: DataFrame) -> DataFrame:
    """One row per seq: redelivered copies of a request are identical rows.

    Bodies are long, so of a large feed only the seqs are shuffled, and the few requests
    that came more than once.  A feed that few tasks read is shuffled whole, which spreads
    the parsing over all cores.
    """
    if 2 * feed.rdd.getNumPartitions() < feed.sparkSession.sparkContext.defaultParallelism:
        return feed.dropDuplicates(["seq"])
    # Written, so that Spark knows how few they are and sends them to the scan of the feed.
    repeated = stored(feed.groupBy(F.col("seq").alias("_seq")).count().filter("count > 1").select("_seq"),
                      "repeated-requests")
    same = F.col("seq").eqNullSafe(F.col("_seq"))
    return feed.join(repeated, same, "left_anti").unionByName(
        feed.join(repeated, same, "left_semi").dropDuplicates(["seq"]))


def read_order_feed(spark: SparkSession, path: str) -> DataFrame:
    """The order feed of a ledger folder, one parsed row per distinct request
    (malformed bodies kept, flagged ``is_object = false``)."""
    return parse_order_feed(distinct_requests(read_feed(spark, path, "order_feed")))
