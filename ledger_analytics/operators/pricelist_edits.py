"""Price-list editor changes: add, edit and delete entries by position.

Positions refer to the document before the batch, so changes do not depend on
each other: per (section, position, field) the latest edit wins, deleted
positions disappear even if edited, additions follow the surviving entries in
seq order, and positions are then renumbered from 0.  The whole price list is
one document, so every step here works on a table bounded by that document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.operators.pricing import (
    FLAT_COLUMNS, NEW_ITEM_BASE, NEW_ITEM_PRICES, NEW_TIER_PCT, NEW_TIER_THRESHOLD,
    trim_outer)

ITEM_FIELDS = ("name", "base", "price0", "price1", "price2", "price3")
TIER_FIELDS = ("label", "threshold", "discountPct")

# Leading number of a text, as the editor's parseFloat reads it.
NUMBER_PREFIX = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def parse_float(value: Column, dtype: str) -> Column:
    """The leading number of the trimmed text, null when there is none."""
    prefix = F.regexp_extract(trim_outer(value), NUMBER_PREFIX, 0)
    return F.when(prefix != "", prefix.try_cast("double").try_cast(dtype))


def edit_entries(flat: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries after the batch, not yet renumbered, and the refused changes.

    Stored entries have ``_group`` 0 and their old position as ``_order``, added ones
    ``_group`` 1 and the seq of their change.
    """
    sizes = flat.groupBy("section").agg(F.count(F.lit(1)).alias("_size"))
    op, section, field = F.col("op"), F.col("section"), F.col("field")
    is_items = section.isin("male", "female")
    checked = changes.join(sizes, "section", "left").withColumn(
        "reason",
        F.when(~op.isin("add", "edit", "delete") | op.isNull(), "unknown_op")
        .when(~section.isin("male", "female", "tiers") | section.isNull(), "unknown_section")
        .when((op != "add") & (F.col("position").isNull() | (F.col("position") < 0)
                               | (F.col("position") >= F.coalesce("_size", F.lit(0)))),
              "position_out_of_range")
        .when((op == "edit") & ~F.coalesce(
            F.when(is_items, field.isin(*ITEM_FIELDS)).otherwise(field.isin(*TIER_FIELDS)),
            F.lit(False)), "unknown_field")).drop("_size")
    good = checked.filter(F.col("reason").isNull())

    deleted = good.filter(op == "delete").select("section", "position").distinct()
    edits = good.filter(op == "edit")
    latest = {f: F.max(F.when(field == f, F.struct("seq", "value"))) for f in
              ("name", "base", "price0", "price1", "price2", "price3", "label", "threshold",
               "discountPct")}
    per_entry = edits.groupBy("section", "position").agg(
        *[agg.alias(f"e_{f}") for f, agg in latest.items()])

    def pick(edit: str, parsed: Column, original: str) -> Column:
        return F.when(F.col(edit).isNotNull(), parsed).otherwise(F.col(original))

    money = "decimal(10,2)"
    kept = (flat.join(deleted, ["section", "position"], "left_anti")
            .join(per_entry, ["section", "position"], "left"))
    tiers = F.col("section") == "tiers"
    kept = kept.select(
        "section", F.lit(0).alias("_group"), F.col("position").cast("bigint").alias("_order"),
        F.when(tiers, pick("e_label", F.col("e_label.value"), "name"))
        .otherwise(pick("e_name", F.col("e_name.value"), "name")).alias("name"),
        pick("e_base", parse_float(F.col("e_base.value"), money), "base").alias("base"),
        *[pick(f"e_price{i}", parse_float(F.col(f"e_price{i}.value"), money), f"price{i}")
          .alias(f"price{i}") for i in range(4)],
        pick("e_threshold", F.coalesce(parse_float(F.col("e_threshold.value"), "double")
                                       .try_cast("int"), F.lit(0)), "threshold").alias("threshold"),
        pick("e_discountPct", F.coalesce(parse_float(F.col("e_discountPct.value"),
                                                     "decimal(5,2)"),
                                         F.lit(0).cast("decimal(5,2)")), "discount_pct")
        .alias("discount_pct"))
    adds = good.filter(op == "add")
    item_add = is_items
    added = adds.select(
        "section", F.lit(1).alias("_group"), F.col("seq").alias("_order"),
        F.col("value").alias("name"),
        F.when(item_add, F.lit(NEW_ITEM_BASE)).cast(money).alias("base"),
        *[F.when(item_add, F.lit(p)).cast(money).alias(f"price{i}")
          for i, p in enumerate(NEW_ITEM_PRICES)],
        F.when(~item_add, F.lit(NEW_TIER_THRESHOLD)).cast("int").alias("threshold"),
        F.when(~item_add, F.lit(NEW_TIER_PCT)).cast("decimal(5,2)").alias("discount_pct"))
    return kept.unionByName(added), checked.filter(F.col("reason").isNotNull())


def apply_pricelist_changes(flat: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The flattened price list after the batch, and the refused changes."""
    entries, refused = edit_entries(flat, changes)
    order = Window.partitionBy("section").orderBy("_group", "_order")
    result = (entries
              .withColumn("position", (F.row_number().over(order) - 1).cast("int"))
              .select(*FLAT_COLUMNS))
    rank = (F.when(F.col("section") == "male", 0).when(F.col("section") == "female", 1)
            .otherwise(2))
    return result.orderBy(rank, "position"), refused


def renest(flat: DataFrame, updated_at: Column) -> DataFrame:
    """Rebuild the price-list document (row id 1) from flattened rows, both
    sections present even when empty, entries in position order."""
    items = F.struct("position", F.struct(
        "name", "base", F.array(*[F.col(f"price{i}") for i in range(4)]).alias("prices")
    ).alias("v"))
    tier = F.struct("position", F.struct(
        "threshold", F.col("discount_pct").alias("discountPct"), F.col("name").alias("label")
    ).alias("v"))

    def section_list(name: str, entry: Column) -> Column:
        listed = F.sort_array(F.collect_list(F.when(F.col("section") == name, entry)))
        return F.transform(listed, lambda x: x["v"])

    doc = flat.agg(
        section_list("tiers", tier).alias("bulkDiscounts"),
        section_list("male", items).alias("male"),
        section_list("female", items).alias("female"))
    return doc.select(F.lit(1).alias("id"),
                      F.to_json(F.struct("bulkDiscounts", "male", "female")).alias("data"),
                      updated_at.alias("updated_at"))
