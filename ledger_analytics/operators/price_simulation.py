"""What past sales would have earned under an edited price list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.operators.pricelist_edits import apply_pricelist_changes, edit_entries
from ledger_analytics.operators.pricing import SERVICE_NAMES, discount_bands, with_discount


def offered(entries: DataFrame, position: str) -> DataFrame:
    """(section, position, name, service_index, price) of every service an item offers."""
    slots = F.posexplode(F.array(*[F.col(f"price{i}") for i in range(4)])).alias("service_index", "slot")
    return (entries.filter(F.col("section").isin("male", "female"))
            .select("section", F.col(position).cast("int").alias("position"), "name", "base", slots)
            .select("section", "position", "name", "service_index",
                    F.coalesce("slot", "base").cast("decimal(10,2)").alias("price"))
            .filter(F.col("price") > 0))


def price_book(flat: DataFrame, changes: DataFrame) -> DataFrame:
    """Old and new price by line label.  An item is followed by its old position, so a new
    name or place doesn't matter; ``new_price`` is null where it is no longer offered."""
    edited, _ = edit_entries(flat, changes)
    new = offered(edited.filter("_group = 0"), "_order").select(
        "section", "position", "service_index", F.col("price").alias("new_price"))
    service = F.get(F.array(*[F.lit(n) for n in SERVICE_NAMES]), F.col("service_index"))
    first = offered(flat, "position").groupBy("section", "name", "service_index").agg(
        F.min(F.struct("position", "price")).alias("item"))
    return (first.select("section", "name", "service_index", "item.position", F.col("item.price").alias("old_price"))
            .join(new, ["section", "position", "service_index"], "left")
            .select("section", F.col("name").alias("item_name"), "service_index", "old_price", "new_price",
                    F.concat(F.lit("["), F.upper("section"), F.lit("] "), "name", F.lit(" ("), service, F.lit(")"))
                    .alias("item_type")))


def earned(price: Column, discount_pct: Column) -> Column:
    """Revenue of a line, rounded half up to cents from the exact product."""
    factor = (F.lit(100) - discount_pct).cast("decimal(5,2)")
    return F.round((price * factor).cast("decimal(16,4)") * F.col("quantity") / 100, 2).cast("decimal(20,2)")


def simulate_price_changes(items: DataFrame, flat: DataFrame, changes: DataFrame) -> DataFrame:
    """Revenue of all sale lines under the stored and the edited price list, per item and service.

    Bulk discounts follow the pieces of the whole sale, lines of unlisted items included.
    """
    pieces = F.coalesce(F.col("total_pieces").cast("decimal(11,1)"), F.col("quantity"))
    lines = items.select("item_type", "quantity", "subtotal",
                         F.sum(pieces).over(Window.partitionBy("sale_id")).alias("pieces"))
    listed = lines.join(F.broadcast(price_book(flat, changes)), "item_type")
    new_flat, _ = apply_pricelist_changes(flat, changes)
    for name, bands in (("old_pct", discount_bands(flat)), ("new_pct", discount_bands(new_flat))):
        listed = with_discount(listed, bands).drop("label").withColumnRenamed("discount_pct", name)
    return listed.groupBy("section", "item_name", "service_index", "old_price", "new_price").agg(
        F.sum("quantity").cast("decimal(20,1)").alias("quantity"),
        F.sum("subtotal").cast("decimal(20,2)").alias("billed"),
        F.sum(earned(F.col("old_price"), F.col("old_pct"))).cast("decimal(20,2)").alias("old_revenue"),
        F.sum(F.coalesce(earned(F.col("new_price"), F.col("new_pct")), F.lit(0))).cast("decimal(20,2)")
        .alias("new_revenue"))
