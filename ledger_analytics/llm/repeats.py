"""Remove every passage of a given length that occurs more than once in a corpus.

The passages are ordered as in a suffix array, by bucket-pointer refinement:
suffixes start in buckets of equal q-grams, and a bucket is refined by the bucket
identifiers of its suffixes at later offsets.  Each refinement joins two
identifiers of the last one, so the compared length doubles each time.

Identifiers are 64-bit hashes instead of ranks, so that tasks agree on them
without a common sort.  Not every suffix enters the first buckets: each passage
is represented by the smallest q-gram in it, its anchor.  Equal passages have
equal anchors at the same place, so only passages whose anchor's bucket holds
several need refinement.  Small buckets are refined by one task each.  For anchors
common in the corpus, Spark compares whole ranges of neighbouring passages: a range
found twice is repeated, one whose common bytes stand nowhere else is not, and only
what lies between is compared again in narrower ranges, down to single passages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import id_and_text, map_rows, written
from ledger_analytics.session import new_output_dir

LENGTH = 400
GRAM = 32
# Positions of an anchor within a passage.
PLACES = LENGTH - GRAM + 1
BLOCK = 1 << 22
POSITION = np.uint64((1 << 24) - 1)
# No task holds the bucket of an anchor with more places than this in the corpus.
COMMON = 2_000
REFINE_BYTES = 4_000_000
# Passages in a range of a common anchor, from the first comparison to the last.
WIDTHS = (64, 8, 1)


def join_buckets(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifier of the bucket in which both given identifiers follow each other."""
    x = first * np.uint64(0x9E3779B97F4A7C15) + later
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the 32-byte gram at each position of a byte array."""
    bucket = data.astype(np.uint64)
    for width in (1, 2, 4):
        bucket = bucket[:-width] | bucket[width:] << np.uint64(8 * width)
    for width in (8, 16):
        bucket = join_buckets(bucket[:-width], bucket[width:])
    return bucket


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    before = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[width - 1:width - 1 + count])


def anchors(text: bytes) -> list[np.ndarray]:
    """Anchors of a text's passages: bucket, context, place, first and last passage start.

    The context identifies all bytes of these passages and the anchor's place in
    them.  Long texts are read in overlapping blocks.
    """
    data = np.frombuffer(text, np.uint8)
    parts = []
    for offset in range(0, len(data) - LENGTH + 1, BLOCK):
        bucket = gram_buckets(data[offset:offset + BLOCK + LENGTH - 1])
        # The position in the low bits settles ties in favour of the first.
        least = window_minimum(bucket & ~POSITION | np.arange(len(bucket), dtype=np.uint64), PLACES)
        place = (least & POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(np.diff(place)) + 1])
        last = np.concatenate([first[1:] - 1, [len(place) - 1]])
        place = place[first]
        context = join_buckets((place - first).astype(np.uint64), (last - first).astype(np.uint64))
        size = last - first + LENGTH
        # Three runs of 256 bytes cover up to 768 bytes.
        for start in (first, first + (size - 256) // 2, last + LENGTH - 256):
            for step in range(0, 256, GRAM):
                context = join_buckets(context, bucket[start + step])
        parts.append([bucket[place].view(np.int64), context.view(np.int64), place + offset, first + offset, last + offset])
    return [np.concatenate(column) for column in zip(*parts)]


def passage_ranges(text: bytes, place: int, first: int, last: int, width: int) -> list[np.ndarray]:
    """Ranges of up to ``width`` passages of an anchor: bucket, context, first and last passage start.

    Ranges begin at fixed distances from the anchor.  The bucket identifies the
    bytes that all passages of a full range share, the context all bytes of the
    passages that this range has.
    """
    bucket = gram_buckets(np.frombuffer(text[first:last + LENGTH], np.uint8))
    for step in (32, 64, 128):
        bucket = join_buckets(bucket[:-step], bucket[step:])
    number = np.arange((place - last) // width, (place - first) // width + 1)
    high = place - first - number * width
    low = high - width + 1
    start, end = np.maximum(low, 0), np.minimum(high, last - first)

    def identify(a, b, *known):
        # Two runs of 256 bytes cover all bytes from a to the end of the passage at b.
        return join_buckets(join_buckets(join_buckets(*(k.astype(np.uint64) for k in known)), bucket[a]),
                            bucket[b + LENGTH - 256]).view(np.int64)

    return [identify(high, low, number, np.full(len(number), width)),
            identify(start, end, place - first - start, place - first - end), start + first, end + first]


def repeated_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the passages at ``starts`` equal another of them, by refining buckets."""
    bucket, width = gram_buckets(data), GRAM
    active = np.arange(len(starts))
    while len(active):
        step = min(width, LENGTH - width)
        bucket = join_buckets(bucket[:-step], bucket[step:])
        width += step
        own = bucket[starts[active]]
        order = np.argsort(own)
        same = own[order[1:]] == own[order[:-1]]
        active = active[order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]]
        if width == LENGTH:
            break
    found = np.zeros(len(starts), bool)
    found[active] = True
    return found


def runs(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of each run of successive numbers."""
    breaks = np.flatnonzero(np.diff(places) != 1)
    return list(zip(places[np.concatenate([[0], breaks + 1])].tolist(),
                    places[np.concatenate([breaks, [len(places) - 1]])].tolist())) if len(places) else []


def find_anchors(texts: DataFrame) -> DataFrame:
    """Every anchor of every text, one row each."""
    def find(batches):
        for batch in batches:
            keys, found = [], []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if len(content := text.as_py()) >= LENGTH:
                    found.append(anchors(content))
                    keys.append(np.full(len(found[-1][0]), key))
            if keys:
                columns = [np.concatenate(keys), *(np.concatenate(c) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["key", "bucket", "context", "place", "first", "last"])

    return texts.mapInArrow(find, "key long, bucket long, context long, place long, first long, last long")


def refine(passages: DataFrame) -> DataFrame:
    """(key, first, last): runs of passage starts that occur elsewhere, for rows marked ``wanted``."""
    def find(batches):
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in range(5))):
                # Rows come by bucket, and a bucket is refined together.
                if size >= REFINE_BYTES and row[0] != held[-1][0]:
                    yield from refined(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield from refined(held)

    def refined(rows):
        data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
        counts = np.array([len(r[4]) - LENGTH + 1 for r in rows])
        offsets = np.cumsum([0, *(len(r[4]) for r in rows[:-1])])
        ends = np.cumsum(counts)
        starts = np.arange(ends[-1]) + np.repeat(offsets - (ends - counts), counts)
        found = repeated_starts(data, starts)
        out = [(key, first + a, first + b) for (_, key, first, wanted, _), low, high in zip(rows, ends - counts, ends)
               if wanted for a, b in runs(np.flatnonzero(found[low:high]))]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["key", "first", "last"])

    return passages.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        find, "key long, first long, last long")


def find_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Every range of passages of the ``examples`` in each text, one row each."""
    def find(batches):
        for batch in batches:
            rows, found = [], []
            for key, content, examples in zip(*(batch.column(c) for c in range(3))):
                key, content = key.as_py(), content.as_py()
                for e in examples.as_py():
                    found.append(passage_ranges(content, e["place"], e["first"], e["last"], width))
                    rows.append((len(found[-1][0]), key, e["place"], e["wanted"]))
            if rows:
                counts, *same = (np.array(c) for c in zip(*rows))
                columns = [*(np.repeat(c, counts) for c in same), *(np.concatenate(c) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                                 ["key", "place", "wanted", "bucket", "context", "first", "last"])

    return texts.mapInArrow(
        find, "key long, place long, wanted boolean, bucket long, context long, first long, last long")


def refine_common(examples: DataFrame, with_examples: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(key, first, last): runs of repeated passages among the ``examples`` of common anchors."""
    found = []
    for width in WIDTHS:
        ranges = written(find_ranges(with_examples(examples), width), "passage-ranges")
        contexts = written(ranges.groupBy("context").agg(
            F.count("*").alias("copies"), F.min(F.struct("key", "place", "first", "last", "bucket", "wanted")).alias("one")),
            "range-contexts").select("context", "copies", "one.*").withColumn("wanted", F.expr("wanted and copies = 1"))
        found.append(ranges.where("wanted").join(contexts.where("copies > 1"), "context", "left_semi").select(
            "key", "first", "last"))
        # A bucket with one context has nothing more to tell.
        mixed = contexts.groupBy("bucket").agg(F.count("*").alias("n"), F.max("wanted").alias("open")).where("n > 1 and open")
        examples = contexts.join(mixed.select("bucket"), "bucket")
    return reduce(DataFrame.unionByName, found)


def bucketed(df: DataFrame, column: str) -> DataFrame:
    """``df`` written in as many buckets of ``column`` as a shuffle has partitions.

    Joins on that column read the buckets as they are and shuffle the other side
    only.  The catalogue needs the table's name no longer than it takes to read it.
    """
    spark = df.sparkSession
    path, count = new_output_dir(spark, "bucketed"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"bucketed_{path.rsplit('/', 1)[1]}"
    df.repartition(count, column).write.option("path", path).bucketBy(count, column).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table


def repeated_passages(texts: DataFrame) -> DataFrame:
    """(key, first, last): runs of starts of passages that also start elsewhere in ``texts`` (key, content)."""
    every = written(find_anchors(texts), "anchors")
    shared = written(every.groupBy("bucket").agg(
        F.count("*").alias("n"), (F.min("context") != F.max("context")).alias("mixed")).where("n > 1"), "shared-anchors")
    every = written(every.join(shared, "bucket"), "repeated-anchors")
    contexts = written(every.groupBy("context").agg(
        F.count("*").alias("copies"), F.min(F.struct("key", "place", "first", "last", "bucket", "n", "mixed")).alias("one")),
        "anchor-contexts")
    # Written by itself, so that its own size decides between a broadcast and a join that can split a hot context.
    copied = written(contexts.where("copies > 1").select("context"), "copied-contexts")
    whole = every.join(copied, "context").select("key", "first", "last")

    # One example of each context is compared with the other contexts of its bucket.
    examples = written(contexts.where("one.mixed").select("one.*", (F.col("copies") == 1).alias("wanted")),
                       "anchor-examples")

    def with_examples(chosen):
        by_text = written(chosen.groupBy("key").agg(
            F.collect_list(F.struct("bucket", "place", "first", "last", "wanted")).alias("examples")), "text-examples")
        return texts.join(by_text, "key").select("key", "content", "examples")

    def cut(key, content, examples):
        return key, [{**e, "passage": content[e["first"]:e["last"] + LENGTH]} for e in examples]

    passages = map_rows(with_examples(examples.where(F.col("n") <= COMMON)),
                        "key long, found array<struct<bucket:long,first:long,wanted:boolean,passage:binary>>", lambda: cut)
    partial = refine(passages.select("key", F.explode("found").alias("f")).select(
        "f.bucket", "key", "f.first", "f.wanted", "f.passage"))
    return whole.unionByName(partial).unionByName(
        refine_common(examples.where(F.col("n") > COMMON), with_examples))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, n_bytes, spans, kept): each text without the bytes of repeated passages.

    A passage is any 400 bytes of UTF-8 text; it is repeated when it also starts
    anywhere else in the table, the same text included.  ``spans`` are the
    removed runs as (start, end) in bytes, ``kept`` the bytes left.  Null text is
    empty, and shorter texts are kept whole.  Equal rows are copies of each other.
    """
    texts = bucketed(id_and_text(docs, id_col, text_col).select(
        F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.col("text").cast("binary").alias("content")), "key")
    found = written(repeated_passages(texts.select("key", "content")), "repeated-passages")
    spans = written(found.groupBy("key").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("found")),
                    "repeated-spans")

    def remove(doc_id, content, found):
        merged = []
        for f in found or ():
            start, end = f["first"], f["last"] + LENGTH
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(end, merged[-1][1])
            else:
                merged.append([start, end])
        edges = [0, *(edge for span in merged for edge in span), len(content)]
        return (doc_id, len(content), [{"start": a, "end": b} for a, b in merged],
                b"".join(content[a:b] for a, b in zip(edges[::2], edges[1::2])))

    return map_rows(texts.join(spans, "key", "left").select("doc_id", "content", "found"),
                    "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary", lambda: remove)
