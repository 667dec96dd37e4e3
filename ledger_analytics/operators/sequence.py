"""Dense numbering in key order without a single-partition window.

New ledger rows get ids "largest existing id plus rank", like an
auto-increment column.  A plain ``row_number()`` over the whole table would
move every row into one task.  Instead Spark deals the rows into ranges of the
(unique) key that it balances by a sample of the keys, however these are spread.
Rows are numbered inside each range, and the range's starting offset comes from
the totals of the ranges before it, a table with one row for each
``ROWS_PER_BUCKET`` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.session import new_output_dir, stored

ROWS_PER_BUCKET = 200_000
# ``monotonically_increasing_id`` has the partition above these bits and the row's place in it below.
PLACE_BITS = 33


def place(position: str) -> Column:
    """Place (0, 1, ...) in its partition of a row with that ``monotonically_increasing_id``."""
    return F.col(position).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def totals_before(totals: DataFrame, bucket: str, sums: dict[str, str]) -> DataFrame:
    """For each row of the short table ``totals`` the sums over rows of smaller ``bucket``."""
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(bucket, *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(name) for name, c in sums.items()])


def running_total(df: DataFrame, key: str, out: str, weight: Column | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` (default 1) over rows whose ``key`` is
    less than or equal to this row's, in ascending ``key`` order.

    ``key`` must be unique and integral.  With the default weight ``out`` is
    the 1-based rank of the row.
    """
    w = F.lit(1).cast("bigint") if weight is None else weight.cast("bigint")
    buckets = math.ceil(df.count() / ROWS_PER_BUCKET)
    if buckets > 1 and weight is None:
        return _ranked(df, key, out, buckets)
    tagged = df.withColumn("_w", w)
    if buckets <= 1:
        tagged = tagged.withColumn("_bucket", F.lit(0))
    else:
        # Written, so that both uses below see the same ranges.
        path = new_output_dir(df.sparkSession, "numbering")
        tagged = (tagged.repartitionByRange(buckets, key)
                  .withColumn("_bucket", F.spark_partition_id()))
        tagged.write.parquet(path)
        tagged = df.sparkSession.read.schema(tagged.schema).parquet(path)
    inside = Window.partitionBy("_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ranked = tagged.withColumn("_inside", F.sum("_w").over(inside))
    totals = tagged.groupBy("_bucket").agg(F.sum("_w").alias("_total"))
    offsets = totals_before(totals, "_bucket", {"_offset": "_total"})
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + F.col("_inside")).cast("bigint"))
            .drop("_bucket", "_w", "_inside", "_offset"))


def _ranked(df: DataFrame, key: str, out: str, buckets: int) -> DataFrame:
    """Add ``out`` = rank by ``key``, from each row's place in its sorted range: one shuffle."""
    dealt = stored(df.repartitionByRange(buckets, key).sortWithinPartitions(key).withColumn(
        "_position", F.monotonically_increasing_id()), "numbering")
    bucket = F.shiftright("_position", PLACE_BITS)
    offsets = totals_before(dealt.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_total")),
                            "_bucket", {"_offset": "_total"})
    return dealt.join(F.broadcast(offsets), bucket == F.col("_bucket")).select(
        *df.columns, (F.col("_offset") + place("_position") + 1).cast("bigint").alias(out))


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add each of ``sums`` as a running sum within ``group``, in ascending ``order``.

    ``order`` must be unique within a group, and ``df`` cheap to read again.  Rows are
    dealt into balanced ranges of (group, order), so a group with very many rows spans
    many tasks.  At most one group of a range began before it; only these groups need
    the sums of earlier ranges, a table no longer than there are ranges.
    """
    ranges = max(1, math.ceil(df.count() / ROWS_PER_BUCKET))
    dealt = stored(df.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id()),
                   "running-sums")
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(group, "_range").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
               .select(group, "_range", *[F.sum(name).over(earlier).alias(f"_{name}") for name in sums],
                       F.count("*").over(earlier).alias("_earlier"))
               .filter("_earlier > 0").drop("_earlier"))
    inside = Window.partitionBy("_range", group).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    summed = dealt.select("*", *[F.sum(value).over(inside).alias(name) for name, value in sums.items()])
    return summed.join(F.broadcast(carried), [group, "_range"], "left").select(
        *df.columns, *[(F.col(name) + F.coalesce(f"_{name}", F.lit(0))).alias(name) for name in sums])


def next_ids(df: DataFrame, key: str, start: int, out: str = "id") -> DataFrame:
    """``out`` = ``start`` + rank of the row by ``key`` (1, 2, ...)."""
    return running_total(df, key, "_rank").withColumn(
        out, (F.lit(start) + F.col("_rank")).cast("bigint")).drop("_rank")


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest id of a table (0 when empty): one aggregate, one row back."""
    value = df.agg(F.max(column)).first()[0]
    return int(value) if value is not None else 0
