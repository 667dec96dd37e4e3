"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found with a Gray-order index: sorted
by Gray rank, neighbours share most bits, so a tree over that order keeps in
each node the bits on which everything below agrees.  Two nodes that differ in
too many of these bits are dropped together with all pairs below them.

The index is spread over the cluster by segments of the fingerprint: of m
segments at most d can hold d differing bits, so linked fingerprints agree on
some m - d segments and meet in the partition of these.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import id_and_text, map_rows, written
from ledger_analytics.llm.components import connected_components

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 500_000
# Expected fingerprints that agree on a set of segments by chance; more segments are used beyond it.
MAX_CHANCE_GROUP = 512
# Fingerprints that one task compares with each other.
MAX_GROUP = 200_000


def simhash(text: str, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit integer; zero without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:last].tolist(), ends[min(shingle, len(words)) - 1:].tolist())], np.uint64)
    counts = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint): SimHash of the word shingles of each whole text.

    Words are separated by ASCII white space and A-Z is lower-cased.  A text
    shorter than a shingle is one shingle; null, empty or blank text gives zero.
    """
    return map_rows(id_and_text(docs, id_col, text_col), "doc_id long, fingerprint long",
                    lambda: lambda doc_id, text: (doc_id, simhash(text, shingle)))


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each 64-bit pattern in the reflected Gray sequence."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; each label is the smallest index of its group."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up


def linked_groups(values: np.ndarray, key: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct fingerprints and the group label of each.

    Groups join fingerprints that agree on the bits of ``key`` and differ in at
    most ``distance`` others.  Pairs of tree nodes are followed from the root
    down, a bounded number at once; those that are already in one group are
    dropped, so a dense group costs little more than its size.
    """
    key = np.uint64(key)
    values = np.unique(values)
    values = values[np.lexsort((gray_rank(values), values & key))]
    labels = np.arange(len(values))
    # Levels from leaves to root: start of each node, shared bits, their pattern.
    levels = [(labels.copy(), np.full(len(values), ~np.uint64(0)), values)]
    while len(levels[-1][0]) > 1:
        starts = np.arange(0, len(values), FANOUT ** len(levels))
        every, some = np.bitwise_and.reduceat(values, starts), np.bitwise_or.reduceat(values, starts)
        levels.append((starts, ~(every ^ some), every))
    children, step = np.arange(FANOUT), PAIRS_AT_ONCE // FANOUT ** 2
    todo = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(levels) > 1 else []
    while todo:
        level, a, b = todo.pop()
        starts = levels[level][0]
        low, high = np.minimum.reduceat(labels, starts), np.maximum.reduceat(labels, starts)
        apart = np.minimum(low[a], low[b]) != np.maximum(high[a], high[b])
        a, b, level = a[apart] * FANOUT, b[apart] * FANOUT, level - 1
        x = np.repeat(a[:, None] + children, FANOUT, axis=1).ravel()
        y = np.tile(b[:, None] + children, (1, FANOUT)).ravel()
        real = (x <= y) & (y < len(levels[level][0]))
        x, y = x[real], y[real]
        _, shared, pattern = levels[level]
        differ = (pattern[x] ^ pattern[y]) & shared[x] & shared[y]
        near = (np.bitwise_count(differ) <= distance) & (differ & key == 0)
        x, y = x[near], y[near]
        if level:
            todo += [(level, x[at:at + step], y[at:at + step]) for at in range(0, len(x), step)]
        else:
            merge_labels(labels, x, y)
    return values, labels


def segment_keys(count: int, distance: int) -> list[int]:
    """Bit masks of which two fingerprints within ``distance`` share at least one.

    More fingerprints get longer keys, so that few meet by chance.
    """
    segments = distance + 1
    while count / 2 ** (64 * (segments - distance) / segments) > MAX_CHANCE_GROUP:
        segments += 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(bounds, bounds[1:])]
    return [sum(chosen) for chosen in combinations(masks, segments - distance)]


def longer_keys(key: int, distance: int) -> list[int]:
    """Masks that add to ``key`` a share of the other bits each.

    Of two fingerprints within ``distance`` that agree on ``key``, one share at
    least holds no differing bit.
    """
    free = [1 << bit for bit in range(64) if not key >> bit & 1]
    return [key | sum(free[part::distance + 1]) for part in range(distance + 1)]


def signed(key: int) -> int:
    return key - (key >> 63 << 64)


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that join all fingerprints of ``distinct`` within ``distance`` bits.

    Fingerprints that agree on a key form a group, which one task searches; a
    group of n gets at most n - 1 links, not all its pairs.  Groups of more
    than MAX_GROUP are divided by longer keys until all are small enough.
    """
    def index(batches):
        parts = [[column.to_numpy().view(np.uint64) for column in b.columns] for b in batches]
        if not parts:
            return
        which, values = (np.concatenate(x) for x in zip(*parts))
        for key in np.unique(which):
            ordered, labels = linked_groups(values[which == key], int(key), distance)
            moved = labels != np.arange(len(labels))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ordered[labels[moved]].view(np.int64)), pa.array(ordered[moved].view(np.int64))], ["a", "b"])

    keys = segment_keys(distinct.count(), distance)
    routed = distinct.select(F.explode(F.array(*[F.lit(signed(key)) for key in keys])).alias("key"), "fingerprint")
    group = ["key", "shared"]
    found = []
    while True:
        routed = routed.withColumn("shared", F.col("fingerprint").bitwiseAND(F.col("key")))
        # With no more than ``distance`` bits left, a group is small and all linked.
        large = written(routed.where(F.bit_count("key") < 64 - distance).groupBy(group).count().where(
            F.col("count") > MAX_GROUP).select(group), "large-groups")
        found.append(routed.join(large, group, "left_anti").repartition(*group).select("key", "fingerprint")
                     .mapInArrow(index, "a long, b long"))
        divided = [r.key for r in large.select("key").distinct().collect()]
        if not divided:
            return reduce(DataFrame.unionByName, found).distinct()
        longer = distinct.sparkSession.createDataFrame(
            [(key, signed(new)) for key in divided for new in longer_keys(key % (1 << 64), distance)],
            "key long, longer long")
        routed = written(routed.join(large, group, "left_semi").join(F.broadcast(longer), "key").select(
            F.col("longer").alias("key"), "fingerprint"), "divided-groups")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents link when their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest doc_id reachable over links.  Documents without
    words share the fingerprint zero and link like any other.  Repeated rows
    each give a row; a null id gets the component of its fingerprint's others.
    """
    printed = written(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = written(printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")),
                       "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance)).withColumnRenamed("node", "fingerprint")
    # Only fingerprints that share a component or have several documents need a lookup.
    grouped = written(distinct.join(roots, "fingerprint", "left").where("root is not null or n > 1")
                      .withColumn("root", F.coalesce("root", "fingerprint")), "grouped-fingerprints")
    smallest = written(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    lookup = written(grouped.join(smallest, "root").select("fingerprint", "component_id"), "component-lookup")
    return printed.join(lookup, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.coalesce("component_id", "doc_id").alias("component_id"))
