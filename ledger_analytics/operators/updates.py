"""Batch merges of payment updates, line-description edits and catalogue changes.

Each merge equals applying its change rows one at a time in ``seq`` order.
Because a later change to the same row overwrites an earlier one, the merge
is a grouped ``max`` of a (seq, values...) struct per target row followed by
one left join to the table: partial aggregation keeps a hot row cheap and no
step needs the changes in a single task.  Every merge also returns the
refused change rows with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledger_analytics.operators.sequence import max_id, next_ids
from ledger_analytics.session import stored

PAYMENT_STATUSES = ("paid", "unpaid")
# Bits of the filter in ``split_by_ids``, kept in words of 64.
FILTER_BITS = 1 << 24


def _blank_to_null(c):
    return F.when(c != "", c)


def split_by_ids(df: DataFrame, changes: DataFrame, column: str = "id") -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose id in ``column`` may be in that of ``changes``, and all others.

    Few rows of a large table change, so only the first part need be shuffled to join the
    changes.  The ids are looked up in a bitmap of their hashes, which has the same size
    however many changes there are.
    """
    slot = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    word, bit = F.floor(slot / 64), (slot % 64).cast("int")
    words = changes.groupBy(word.alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("_bits"))
    marked = df.join(F.broadcast(words), word == F.col("_word"), "left")
    possible = F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))
    return marked.filter(possible).select(df.columns), marked.filter(~possible).select(df.columns)


def check_payments(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Every distinct request with ``reason``, null where the status is exactly 'paid'
    or 'unpaid' and the sale exists; copies of one seq count once."""
    distinct = stored(updates.dropDuplicates(["seq"]), "payment-requests")
    # Only the sales that requests name are looked up.
    named = stored(distinct.select(F.col("sale_id").alias("id")).distinct(), "paid-sales")
    known = sales.select("id").join(named, "id", "left_semi").select(
        F.col("id").alias("sale_id"), F.lit(True).alias("_known")).distinct()
    return distinct.join(known, "sale_id", "left").withColumn(
        "reason",
        F.when(~F.coalesce(F.col("payment_status").isin(*PAYMENT_STATUSES), F.lit(False)),
               "bad_status")
        .when(F.col("_known").isNull(), "unknown_sale")).drop("_known")


def latest_payments(updates: DataFrame) -> DataFrame:
    """Per sale id the last of ``updates`` with a valid status, as ``u``."""
    return (updates.filter(F.col("payment_status").isin(*PAYMENT_STATUSES))
            .groupBy(F.col("sale_id").alias("id"))
            .agg(F.max(F.struct("seq", "payment_status", "payment_method", "event_ts")).alias("u")))


def pay(sales: DataFrame, last: DataFrame) -> DataFrame:
    """``sales`` with status, payment date, method and update time of ``latest_payments``."""
    has = F.col("u").isNotNull()
    paid = F.col("u.payment_status") == "paid"
    return sales.join(last, "id", "left").select(
        "id", "customer_id", "staff_id", "total_amount",
        F.when(has, F.col("u.payment_status")).otherwise(F.col("payment_status"))
        .alias("payment_status"),
        F.when(has, F.when(paid, F.col("u.event_ts"))).otherwise(F.col("payment_date"))
        .alias("payment_date"),
        F.when(has, _blank_to_null(F.col("u.payment_method"))).otherwise(F.col("payment_method"))
        .alias("payment_method"),
        "created_at",
        F.when(has, F.col("u.event_ts")).otherwise(F.col("updated_at")).alias("updated_at"))


def apply_payments(sales: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sales after the last valid request of each, and the refused requests."""
    checked = check_payments(sales, updates)
    last = stored(latest_payments(checked.filter(F.col("reason").isNull())), "latest-payments")
    named, others = split_by_ids(sales, last)
    return pay(named, last).unionByName(others), checked.filter(F.col("reason").isNotNull())


def apply_description_edits(items: DataFrame, sales: DataFrame,
                            edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Set line descriptions from edits by admins or by the staff member who
    made the sale; the last accepted edit per line wins and null or '' are
    stored as given."""
    # Only edited lines look up their sale; written, so that Spark knows how few they are.
    edited = stored(items.select(F.col("id").alias("item_id"), "sale_id").join(
        edits.select("item_id"), "item_id", "left_semi"), "edited-lines")
    owners = edited.join(sales.select(F.col("id").alias("sale_id"), F.col("staff_id").alias("_owner")),
                         "sale_id").select("item_id", "_owner")
    checked = (edits.join(edited.select("item_id", F.lit(True).alias("_known")), "item_id", "left")
               .join(owners, "item_id", "left"))
    admin = F.coalesce(F.col("actor_role") == "admin", F.lit(False))
    owner = F.coalesce(F.col("actor_id") == F.col("_owner"), F.lit(False))
    checked = checked.withColumn(
        "reason",
        F.when(~F.col("has_description"), "missing_description")
        .when(F.col("_known").isNull(), "unknown_item")
        .when(~admin & ~owner, "not_authorized")).drop("_known", "_owner")
    last = stored(checked.filter(F.col("reason").isNull())
                  .groupBy(F.col("item_id").alias("id"))
                  .agg(F.max(F.struct("seq", "description")).alias("e")), "latest-descriptions")
    named, others = split_by_ids(items, last)
    merged = named.join(last, "id", "left").select(
        *[F.when(F.col("e").isNotNull(), F.col("e.description")).otherwise(F.col(name)).alias(name)
          if name == "description" else name for name in items.columns])
    return merged.unionByName(others), checked.filter(F.col("reason").isNotNull())


def apply_service_changes(services: DataFrame,
                          changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Create, update and soft-delete services in seq order.

    A create needs a name and a non-zero price and takes the next id in seq
    order among accepted creates.  Update and delete need an id that exists at
    that point (created earlier in the batch counts); update needs a name and
    a price and overwrites name, description and price; delete only clears
    ``is_active``.
    """
    op = F.col("op")
    create_ok = ((op == "create") & F.col("name").isNotNull() & (F.col("name") != "")
                 & F.col("base_price").isNotNull() & (F.col("base_price") != 0))
    creates = changes.filter(create_ok)
    created = next_ids(creates, "seq", max_id(services), "new_id").select(
        F.col("new_id").alias("id"), "name", "description", "base_price",
        F.lit(True).alias("is_active"), F.col("event_ts").alias("created_at"),
        F.col("event_ts").alias("updated_at"), F.col("seq").alias("_since"))
    catalogue = services.withColumn("_since", F.lit(None).cast("bigint")).unionByName(created)
    known = catalogue.select(F.col("id").alias("_id"), "_since")
    edits = changes.filter(op.isin("update", "delete"))
    edits = edits.join(known, edits["id"] == known["_id"], "left")
    exists_then = F.col("_id").isNotNull() & (F.col("_since").isNull()
                                              | (F.col("_since") < F.col("seq")))
    edits = edits.withColumn(
        "reason",
        F.when(F.col("id").isNull() | ~exists_then, "unknown_id")
        .when((op == "update") & (F.col("name").isNull() | F.col("base_price").isNull()),
              "missing_field")).drop("_id", "_since")
    refused_creates = changes.filter((op == "create") & ~create_ok).withColumn(
        "reason", F.lit("invalid_create"))
    other = changes.filter(~op.isin("create", "update", "delete") | op.isNull()).withColumn(
        "reason", F.lit("unknown_op"))
    good = edits.filter(F.col("reason").isNull())
    per_id = good.groupBy("id").agg(
        F.max(F.when(op == "update", F.struct("seq", "name", "description", "base_price")))
        .alias("u"),
        F.max(F.when(op == "delete", F.lit(True))).alias("deleted"),
        F.max(F.struct("seq", "event_ts")).alias("last"))
    has = F.col("u").isNotNull()
    merged = catalogue.drop("_since").join(per_id, "id", "left").select(
        "id",
        F.when(has, F.col("u.name")).otherwise(F.col("name")).alias("name"),
        F.when(has, F.col("u.description")).otherwise(F.col("description")).alias("description"),
        F.when(has, F.col("u.base_price")).otherwise(F.col("base_price")).alias("base_price"),
        F.when(F.col("deleted"), F.lit(False)).otherwise(F.col("is_active")).alias("is_active"),
        "created_at",
        F.coalesce(F.col("last.event_ts"), F.col("updated_at")).alias("updated_at"))
    rejects = (edits.filter(F.col("reason").isNotNull()).select(*changes.columns, "reason")
               .unionByName(refused_creates).unionByName(other))
    return merged, rejects
