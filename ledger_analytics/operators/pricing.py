"""Pricing: flatten the price list, resolve effective prices, pick bulk-discount
tiers, quote baskets and build the stored line rows.

The flattened price list comes from a single document, so its size is bounded
by that one row; it is the one side these operators broadcast explicitly.
Basket lines are exploded from requests that are already hash-partitioned by
``seq`` (after removing redelivered copies), so the per-basket sums that follow
reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.sources.feeds import (
    distinct_requests, line_values, order_lines, parse_order_feed)

# Service slots of the price list, in slot order; service id = slot + 1.
SERVICE_NAMES = ["Hanging", "Pressing", "Express", "Washing"]

# New entries added by the price-list editor start from these values.
NEW_ITEM_BASE = 1000
NEW_ITEM_PRICES = [1200, 800, 1500, 1000]
NEW_TIER_THRESHOLD = 40
NEW_TIER_PCT = 5

FLAT_COLUMNS = ["section", "position", "name", "base", "price0", "price1", "price2", "price3",
                "threshold", "discount_pct"]

ITEM_TYPE_PATTERN = r"^\[([^\]]*)\] (.*) \(([^()]*)\)$"


def _section_rank(c: Column) -> Column:
    return (F.when(c == "male", 0).when(c == "female", 1).when(c == "tiers", 2)
            .otherwise(3))


def flatten_pricelist(doc: DataFrame) -> DataFrame:
    """One row per item (male, then female) and per tier, in document order."""
    frames = []
    for section in ("male", "female"):
        items = doc.select(F.posexplode(F.col(f"doc.{section}")).alias("position", "item"))
        frames.append(items.select(
            F.lit(section).alias("section"), F.col("position").cast("int"),
            F.col("item.name").alias("name"), F.col("item.base").alias("base"),
            *[F.get(F.col("item.prices"), i).alias(f"price{i}") for i in range(4)],
            F.lit(None).cast("int").alias("threshold"),
            F.lit(None).cast("decimal(5,2)").alias("discount_pct")))
    tiers = doc.select(F.posexplode(F.col("doc.bulkDiscounts")).alias("position", "tier"))
    frames.append(tiers.select(
        F.lit("tiers").alias("section"), F.col("position").cast("int"),
        F.col("tier.label").alias("name"), F.lit(None).cast("decimal(10,2)").alias("base"),
        *[F.lit(None).cast("decimal(10,2)").alias(f"price{i}") for i in range(4)],
        F.col("tier.threshold").alias("threshold"),
        F.col("tier.discountPct").alias("discount_pct")))
    out = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return out.orderBy(_section_rank(F.col("section")), "position")


def effective_prices(flat: DataFrame) -> DataFrame:
    """One row per offered (section, item, service): the slot price, or the
    base when the slot is absent or null; 0 or less means not offered.  Of items
    with the same name in a section the first counts."""
    items = (flat.filter(F.col("section").isin("male", "female")).groupBy("section", "name")
             .agg(F.min(F.struct("position", "base", *[f"price{i}" for i in range(4)])).alias("i"))
             .select("section", "name", "i.*"))
    slots = F.explode(F.array(*[
        F.struct(F.lit(i).alias("service_index"), F.col(f"price{i}").alias("slot"))
        for i in range(4)])).alias("s")
    names = F.array(*[F.lit(n) for n in SERVICE_NAMES])
    return (items.select("section", F.col("name").alias("item_name"), "base", slots)
            .select("section", "item_name", F.col("s.service_index").cast("int")
                    .alias("service_index"),
                    F.coalesce(F.col("s.slot"), F.col("base")).alias("price"))
            .filter(F.col("price") > 0)
            .select("section", "item_name", "service_index",
                    F.get(names, F.col("service_index")).alias("service_name"),
                    (F.col("service_index") + 1).cast("bigint").alias("service_id"),
                    F.col("price").cast("decimal(10,2)").alias("price")))


def discount_bands(flat: DataFrame) -> DataFrame:
    """Non-overlapping piece ranges [lo, hi) with the tier that applies there.

    The tier with the highest threshold at or below the piece count wins,
    whatever its percentage, and the earlier tier wins equal thresholds.
    """
    tiers = flat.filter(F.col("section") == "tiers").filter(F.col("threshold").isNotNull())
    best = (tiers.groupBy("threshold")
            .agg(F.min(F.struct("position", "discount_pct", "name")).alias("t")))
    order = Window.orderBy("threshold")
    return best.select(
        F.col("threshold").cast("bigint").alias("lo"),
        F.lead("threshold").over(order).cast("bigint").alias("hi"),
        F.col("t.discount_pct").alias("discount_pct"), F.col("t.name").alias("label"))


def with_discount(baskets: DataFrame, bands: DataFrame) -> DataFrame:
    """Attach discount_pct and label by ``pieces``; no tier gives 0 and ''."""
    cond = ((baskets["pieces"] >= bands["lo"])
            & (bands["hi"].isNull() | (baskets["pieces"] < bands["hi"])))
    joined = baskets.join(F.broadcast(bands), cond, "left")
    return joined.select(
        *[baskets[c] for c in baskets.columns],
        F.coalesce(bands["discount_pct"], F.lit(0)).cast("decimal(5,2)").alias("discount_pct"),
        F.coalesce(bands["label"], F.lit("")).alias("label"))


def basket_requests(feed: DataFrame) -> DataFrame:
    """Distinct requests whose body is a JSON object with an items list."""
    parsed = parse_order_feed(distinct_requests(feed))
    return parsed.filter(F.col("is_object") & F.col("items").isNotNull())


def basket_lines(requests: DataFrame) -> DataFrame:
    """One row per submitted line with its item read from item_type, plus
    one row with null line columns for a basket without lines."""
    lines = order_lines(requests, outer=True)
    label = F.col("item_type")
    service = F.regexp_extract(label, ITEM_TYPE_PATTERN, 3)
    names = F.array(*[F.lit(n) for n in SERVICE_NAMES])
    shaped = label.rlike(ITEM_TYPE_PATTERN)
    return lines.select(
        "*",
        F.when(shaped, F.lower(F.regexp_extract(label, ITEM_TYPE_PATTERN, 1)))
        .alias("p_section"),
        F.when(shaped, F.regexp_extract(label, ITEM_TYPE_PATTERN, 2)).alias("p_name"),
        F.when(shaped, F.array_position(names, service) - 1).cast("int")
        .alias("p_service_index"))


def _priced(lines: DataFrame, prices: DataFrame) -> DataFrame:
    book = prices.select(F.col("section").alias("p_section"), F.col("item_name").alias("p_name"),
                         F.col("service_index").alias("p_service_index"),
                         F.col("service_name").alias("p_service_name"), "price")
    return lines.join(F.broadcast(book), ["p_section", "p_name", "p_service_index"], "left")


def _line_pieces() -> Column:
    """Pieces of one line: null, absent or non-numeric count 0."""
    return F.coalesce(F.col("pieces_exact").try_cast("bigint"), F.lit(0))


def basket_pieces(requests: DataFrame) -> DataFrame:
    """Per basket: total pieces; null, absent or non-numeric pieces count 0."""
    pieces = F.aggregate(
        F.col("items"), F.lit(0).cast("bigint"),
        lambda acc, x: acc + F.coalesce(line_values(x)["pieces_exact"].try_cast("bigint"), F.lit(0)))
    return requests.select("seq", pieces.alias("pieces"))


def bulk_discount_for_orders(feed: DataFrame, flat: DataFrame) -> DataFrame:
    return with_discount(basket_pieces(basket_requests(feed)), discount_bands(flat))


def _priced_baskets(feed: DataFrame, flat: DataFrame) -> DataFrame:
    """Every basket line priced, with its basket's pieces and discount.

    The requests are hash-partitioned by seq after removing copies, so the
    per-basket window below needs no further shuffle.
    """
    lines = _priced(basket_lines(basket_requests(feed)), effective_prices(flat))
    per_basket = Window.partitionBy("seq")
    lines = lines.withColumn("pieces", F.sum(_line_pieces()).over(per_basket))
    return with_discount(lines, discount_bands(flat))


def quote_orders(feed: DataFrame, flat: DataFrame) -> DataFrame:
    """Per basket: raw total (price times whole quantity), pieces, tier,
    discount amount and final total, all unrounded."""
    lines = _priced_baskets(feed, flat)
    whole_qty = F.coalesce(F.col("quantity_exact").try_cast("bigint"), F.lit(0))
    out = lines.groupBy("seq").agg(
        F.sum(F.coalesce(F.col("price") * whole_qty, F.lit(0))).alias("raw_total"),
        F.first("pieces").alias("pieces"), F.first("discount_pct").alias("discount_pct"),
        F.first("label").alias("label"))
    raw_total = F.coalesce(F.col("raw_total"), F.lit(0)).cast("decimal(22,2)")
    discount = (raw_total * F.col("discount_pct") / F.lit(100)).cast("decimal(30,6)")
    return out.select(
        "seq", raw_total.alias("raw_total"), "pieces", "discount_pct", "label",
        discount.alias("discount_amount"),
        (raw_total - discount).cast("decimal(30,6)").alias("final_total"))


def trim_outer(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$", "")


def price_order_lines(feed: DataFrame, flat: DataFrame) -> DataFrame:
    """Basket lines as the ledger stores them, with ``reason`` where it can't.

    With d = price * (1 - pct / 100): unit_price = round(d, 2) and subtotal =
    round(d * quantity, 2), both half up, from the unrounded d and quantity.
    Lines without an offered price or with amounts too large to store have a
    reason; it is null for the others.
    """
    lines = _priced_baskets(feed, flat).filter(F.col("line_no").isNotNull())
    given = F.col("quantity_exact")
    # Ten digits before the point are more than a stored quantity can have.
    fits = F.coalesce(F.abs(given) < 10_000_000_000, F.lit(True))
    qty = F.coalesce(F.when(fits & (given != 0), given), F.lit(1)).cast("decimal(20,8)")
    d = (F.col("price") * (F.lit(100) - F.col("discount_pct"))).cast("decimal(16,4)") / 100
    pieces = F.col("pieces_exact").try_cast("int")
    desc = trim_outer(F.col("description"))
    stored = lines.select(
        "seq", "line_no", F.col("item_type").alias("submitted_item_type"), "p_section", "price",
        (F.col("p_service_index") + 1).cast("bigint").alias("service_id"),
        F.concat(F.lit("["), F.upper("p_section"), F.lit("] "), F.col("p_name"), F.lit(" ("),
                 F.col("p_service_name"), F.lit(")")).alias("item_type"),
        F.when(fits, qty).try_cast("decimal(10,1)").alias("quantity"),
        F.coalesce(F.when(pieces != 0, pieces), F.lit(1)).cast("int").alias("total_pieces"),
        (F.col("pieces_exact").isNotNull() & pieces.isNull()).alias("_too_many"),
        F.round(d, 2).try_cast("decimal(10,2)").alias("unit_price"),
        F.round(F.try_multiply(d.cast("decimal(16,6)"), qty), 2).try_cast("decimal(10,2)")
        .alias("subtotal"),
        F.when(desc != "", desc).alias("description"),
        F.col("subtotal").alias("submitted_subtotal"))
    too_large = (F.col("quantity").isNull() | F.col("subtotal").isNull()
                 | F.col("unit_price").isNull() | F.col("_too_many"))
    return stored.withColumn("reason", F.when(F.col("p_section").isNull(), "unreadable_item_type")
                             .when(F.col("price").isNull(), "not_offered")
                             .when(too_large, "amount_too_large")).drop("p_section", "price", "_too_many")


def accepted_lines(lines: DataFrame) -> DataFrame:
    """The priced lines that can be stored."""
    return lines.filter(F.col("reason").isNull()).drop(
        "reason", "submitted_subtotal", "submitted_item_type")


def refused_lines(lines: DataFrame) -> DataFrame:
    """The other lines, each with its item type as submitted and the reason."""
    return lines.filter(F.col("reason").isNotNull()).select(
        "seq", "line_no", F.col("submitted_item_type").alias("item_type"), "reason")


def reprice_orders(feed: DataFrame, flat: DataFrame) -> DataFrame:
    """Priced lines whose submitted numeric subtotal differs from the price list."""
    lines = price_order_lines(feed, flat)
    return (lines.filter(F.col("reason").isNull() & F.col("submitted_subtotal").isNotNull()
                         & (F.col("submitted_subtotal") != F.col("subtotal")))
            .select("seq", "line_no", "item_type",
                    F.col("submitted_subtotal").cast("decimal(12,2)").alias("submitted_subtotal"),
                    F.col("subtotal").alias("expected_subtotal"),
                    (F.col("submitted_subtotal") - F.col("subtotal")).cast("decimal(13,2)")
                    .alias("difference")))
