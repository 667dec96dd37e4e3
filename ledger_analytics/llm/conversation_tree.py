"""The tree of shared conversation openings, with totals for every subtree.

Conversations that start with the same turns share the nodes of these turns, so the
tree shows how much text would be computed once instead of many times.

A node is known by digests summed over its turns, which running sums give for all
turns at once.  Subtree totals are then passed upwards in time-forward manner: nodes
are sorted from the deepest level up, and each sends its totals to its parent through a
priority queue that spills to disk, which hands them over when the parent's turn comes.
The tree is cut into shards for this.  Nodes with up to ``FAN`` conversations
below a busier parent form the first shards, those with up to ``FAN`` squared
the next ones, and so on.  A shard thus has at most ``FAN`` nodes on each level, however
many conversations share an opening, and its top passes its totals on to the
next round, summed up by parent before they are shuffled.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.llm.common import written

FAN = 1_000
# So many messages to parents are held in memory by a task.
QUEUE = 200_000
TOTALS = "key string, parent string, shard string, n_children long, n_leaves long, saved long"


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` of them in memory.

    The others lie in sorted runs in unnamed files, which end with the queue.
    """

    def __init__(self, limit: int):
        self.limit, self.heap, self.runs = limit, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            file = tempfile.TemporaryFile()
            for spilled in sorted(self.heap):
                pickle.dump(spilled, file)
            pickle.dump(None, file)
            file.seek(0)
            self.heap = []
            heapq.heappush(self.runs, (pickle.load(file), len(self.runs), file))

    def pop_equal(self, priority: tuple):
        """Remove and yield the items that start with ``priority``, which must be the lowest."""
        while self.heap and self.heap[0][:len(priority)] == priority:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:len(priority)] == priority:
            item, number, file = self.runs[0]
            yield item
            following = pickle.load(file)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, number, file))


def running_sums(df: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """``df`` with a running sum of each of ``sums`` over its group in ``order``.

    Spark deals the rows into ranges, so a group of any size is spread over tasks;
    the sums of a group's earlier ranges are added afterwards.
    """
    ranged = written(df.select("*", *(value.alias(f"_{name}") for name, value in sums.items()))
                     .repartitionByRange(group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy(group, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = written(
        ranged.groupBy(group, "_part").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in sums))
        .select(group, "_part", *(F.sum(f"_{name}").over(before).alias(f"_{name}_before") for name in sums))
        .where(F.col(f"_{next(iter(sums))}_before").isNotNull()), "earlier-ranges")
    return (ranged.select(df.columns + ["_part"] + [F.sum(f"_{name}").over(within).alias(name) for name in sums])
            .join(earlier, [group, "_part"], "left")
            .select(*df.columns, *((F.col(name) + F.coalesce(f"_{name}_before", F.lit(0))).alias(name) for name in sums)))


def node_key(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(":", depth, *(s.cast("decimal(38,0)") for s in sums)))


def opening_nodes(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key, parent, n_chars): the node that each turn leads its conversation to."""
    text, role = (F.coalesce(name, F.lit("")) for name in ("text", "role"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(role, text).alias("first"), F.xxhash64(text, F.lit(1), role).alias("second"),
        F.length(text).cast("long").alias("n_chars"))
    placed = running_sums(rows, "conv_id", ["turn", "role", "first", "second"], {"depth": F.lit(1).cast("long")})
    # The position is part of what is summed, so equal sums mean equal turns in equal order.
    terms = [F.xxhash64("depth", name).cast("decimal(20,0)") for name in ("first", "second")]
    summed = running_sums(placed.select("conv_id", "depth", "n_chars", *(t.alias(f"t{i}") for i, t in enumerate(terms))),
                          "conv_id", ["depth"], {f"s{i}": F.col(f"t{i}") for i in (0, 1)})
    return summed.select(
        "conv_id", "depth", node_key(F.col("depth"), F.col("s0"), F.col("s1")).alias("key"),
        node_key(F.col("depth") - 1, F.col("s0") - F.col("t0"), F.col("s1") - F.col("t1")).alias("parent"), "n_chars")


def pass_totals_up(nodes: DataFrame, queue_limit: int) -> DataFrame:
    """TOTALS of the nodes of whole shards; ``from_*`` columns hold what other shards passed on."""
    def run(batches):
        queue = SpillingQueue(queue_limit)
        for batch in batches:
            rows = []
            for key, parent, shard, depth, n_convs, n_chars, children, leaves, saved in zip(
                    *(column.to_pylist() for column in batch.columns)):
                saved += (n_convs - 1) * n_chars
                for *_, leaves_below, saved_below in queue.pop_equal((-depth, key)):
                    children, leaves, saved = children + 1, leaves + leaves_below, saved + saved_below
                leaves = leaves if children else 1
                rows.append((key, parent, shard, children, leaves, saved))
                if key != shard:
                    queue.push((1 - depth, parent, key, leaves, saved))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [field.split()[0] for field in TOTALS.split(", ")]
    types = [pa.string()] * 3 + [pa.int64()] * 3
    return (nodes.select("key", "parent", "shard", "depth", "n_convs", "n_chars", "from_children", "from_leaves", "from_saved")
            .repartition("shard").sortWithinPartitions(F.desc("depth"), "key").mapInArrow(run, TOTALS))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None, fan: int = FAN,
                      queue_limit: int = QUEUE) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree, and the node at which each conversation ends.

    ``turns`` has conv_id, turn, role and text; null role or text is empty, turns
    without a conv_id belong to no conversation, a null turn comes first, and repeated
    rows are repeated turns.  Turns with equal numbers are ordered by role and a
    digest of the text, alike in every conversation.  ``conversations`` (conv_id) may name
    conversations without turns; these end at the root, which has no text.

    Nodes: key, conv_id (the smallest in the node), depth, parent_conv_id (root: null),
    n_convs, n_children, n_leaves and saved (characters of all texts below and at the
    node that come again in further conversations).  Without conversations there are
    none.  Ends: conv_id, key.
    """
    spark = turns.sparkSession
    places = written(opening_nodes(turns), "conversation-places")
    root = node_key(F.lit(0), F.lit(0), F.lit(0))
    ids = places.select("conv_id")
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")))
    at_root = ids.distinct().select("conv_id", F.lit(0).cast("long").alias("depth"), root.alias("key"),
                                    F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("n_chars"))
    places = written(places.unionByName(at_root), "conversation-places")
    nodes = written(places.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.min(name).alias(name) for name in ("depth", "parent", "n_chars"))), "conversation-nodes")
    most = nodes.agg(F.max("n_convs")).first()[0] or 0
    bounds = [fan]
    while bounds[-1] < most:
        bounds.append(bounds[-1] * fan)
    level = reduce(lambda total, bound: total + (F.col("n_convs") > bound).cast("int"), bounds, F.lit(0))
    nodes = nodes.withColumn("level", level)

    # A node's shard is named by the first node of its level on the way from the root.
    busy = written(nodes.where("level > 0").select("key", "level"), "busy-nodes")
    tops = places.join(busy, "key", "left").groupBy("conv_id", F.coalesce("level", F.lit(0)).alias("level")).agg(
        F.min_by("key", "depth").alias("shard"))
    nodes = written(nodes.join(tops, ["conv_id", "level"]), "conversation-nodes")
    totals = spark.createDataFrame([], TOTALS)
    for number in range(len(bounds)):
        received = totals.where("key = shard").groupBy(F.col("parent").alias("key")).agg(
            F.count(F.lit(1)).alias("from_children"), F.sum("n_leaves").alias("from_leaves"), F.sum("saved").alias("from_saved"))
        now = nodes.where(F.col("level") == number).join(received, "key", "left").fillna(
            0, ["from_children", "from_leaves", "from_saved"])
        totals = totals.unionByName(written(pass_totals_up(now, queue_limit), "subtree-totals"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    tree = nodes.select("key", "conv_id", "depth", "parent", "n_convs").join(
        totals.drop("parent", "shard"), "key").join(parents, "parent", "left")
    return (tree.select("key", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved"),
            places.groupBy("conv_id").agg(F.max_by("key", "depth").alias("key")))
