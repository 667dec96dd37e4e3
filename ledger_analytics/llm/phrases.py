"""Phrases whose words stand together far more often than apart.

Texts are cut into chunks by their content: a chunk starts wherever the fingerprint
of two words is a multiple of ``TRIGGER``, so equal passages give equal chunks wherever they
stand.  The distinct chunks with their frequencies are a dictionary that is much
smaller than a corpus full of copies.  Chunks overlap by up to three words, so that every
phrase lies whole in the chunk in which it starts, and is counted there alone, once
for each time that the chunk occurs.

A phrase can only be frequent if all its parts are.  So words are counted first, then
pairs of frequent words, and then longer phrases made of frequent pairs.  A bit table of fixed size tells it; where bits are shared, rare phrases are counted as
well and dropped by their exact count.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledger_analytics.llm.common import SLICE_BYTES, row_slices, written

TRIGGER = 32
# A chunk without a trigger ends after so many words.
LONGEST_CHUNK = 256
LONGEST_PHRASE = 4
LEAST_COUNT = 30
# A candidate is part of a longer one that has at least this percentage of its occurrences.
ABSORBED = 80
SCALE = 2_000_000
FILTER_BITS = 1 << 27

SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09]] = True
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words:
    """The words of an Arrow array of texts, lower-cased, and where phrases may run.

    ``content`` has every word followed by a space, or by a line feed at the end of a piece.
    ``start`` is each word's place in it, ``piece_end`` the number of the first word after its
    piece, and ``text`` the number of its text.
    """

    def __init__(self, texts: pa.Array):
        texts = pc.binary_join_element_wise(texts.cast(pa.large_binary()), *(
            pa.scalar(value, pa.large_binary()) for value in (b"", b"\n")))
        ends = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
        content = LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[:ends[-1]]]
        breaks = BREAKS[content]
        inside = ~(breaks | SPACES[content])
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        first, after = edges[::2], edges[1::2]
        broken = np.cumsum(breaks, dtype=np.int32)
        ends_piece = broken[np.append(first[1:], len(content)) - 1] > broken[after] - breaks[after]
        content[after] = np.where(ends_piece, 10, 32)
        inside[after] = True
        self.content = content[inside]
        self.length = after - first
        self.start = np.append(0, np.cumsum(self.length + 1))
        last = np.flatnonzero(ends_piece)
        self.piece_end = last[np.searchsorted(last, np.arange(len(first)))] + 1 if len(first) else first
        self.text = np.searchsorted(ends, first, side="right") - 1

    def array(self) -> pa.Array:
        """The words as an Arrow array."""
        keep = np.ones(len(self.content), bool)
        keep[self.start[1:] - 1] = False
        offsets = np.append(0, np.cumsum(self.length)).astype(np.int64)
        return pa.Array.from_buffers(pa.large_string(), len(self.length), [
            None, pa.py_buffer(offsets), pa.py_buffer(self.content[keep])])


def chunks_of(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The chunks of all texts, and how many of its words start in each."""
    words = Words(texts)
    if not len(words.length):
        return [], np.zeros(0, int)
    sums = np.add.reduceat(words.content.astype(np.uint64), words.start[:-1]) + (words.length.astype(np.uint64) << np.uint64(12))
    window = (sums * np.uint64(0x9E3779B97F4A7C15) + np.append(sums[1:], np.uint64(0))) * np.uint64(0xC2B2AE3D27D4EB4F)
    starts = ((window >> np.uint64(40)) % np.uint64(TRIGGER) == 0) | (np.diff(words.text, prepend=-1) != 0)
    number = np.arange(len(starts))
    since = number - np.maximum.accumulate(np.where(starts, number, 0))
    starts = np.flatnonzero(starts | (since % LONGEST_CHUNK == 0))
    ends = np.append(starts[1:], len(number))
    reach = np.minimum(ends + LONGEST_PHRASE - 1, words.piece_end[ends - 1])
    content = words.content.tobytes()
    return [content[a:b] for a, b in zip(words.start[starts].tolist(), words.start[reach].tolist())], ends - starts


def by_language(batch: pa.RecordBatch):
    """(language, rows) of each language of a batch, whose first column it is."""
    for language in pc.unique(batch.column(0)).to_pylist():
        yield language, batch.filter(pc.equal(batch.column(0), language))


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """(lang, chunk, own, times): the distinct chunks of all texts."""
    def parse(batches):
        for batch in batches:
            for part in row_slices(batch, SLICE_BYTES):
                for language, rows in by_language(part):
                    chunks, own = chunks_of(rows.column(1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([language] * len(chunks), pa.string()), pa.array(chunks, pa.binary()).cast(pa.string()),
                         pa.array(own, pa.int32())], ["lang", "chunk", "own"])

    return docs.mapInArrow(parse, "lang string, chunk string, own int").groupBy("lang", "chunk", "own").agg(
        F.count(F.lit(1)).alias("times"))


def bits_of(language: str, words: list[np.ndarray]) -> np.ndarray:
    """The bit of each phrase, given the digests of its first words, second words and so on."""
    mixed = np.full(len(words[0]), xxhash.xxh64_intdigest(language), np.uint64)
    for digests in words:
        mixed = (mixed ^ digests) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed % np.uint64(FILTER_BITS)


def digests_of(words: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in words.to_pylist()], np.uint64)


def frequent_bits(phrases: DataFrame, n: int) -> np.ndarray:
    """Bit table of ``phrases`` (lang, phrase) of ``n`` words, of FILTER_BITS whatever their number."""
    def bits(batches):
        for batch in batches:
            for language, rows in by_language(batch):
                words = pc.split_pattern(rows.column(1), " ").flatten()
                digests = digests_of(words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bits_of(language, [digests[i::n] for i in range(n)]).astype(np.int64))], ["bit"])

    rows = phrases.select("lang", "phrase").mapInArrow(bits, "bit long").groupBy(F.expr("bit div 64").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return table.view(np.uint8)


def count_phrases(dictionary: DataFrame, lengths: list[int], part: int, frequent) -> DataFrame:
    """(lang, phrase, length, count) of the phrases with these numbers of words.

    ``frequent`` is the broadcast bit table of phrases of ``part`` words; phrases that
    hold one that is not in it may be missing.  With ``part`` 0 every phrase counts.
    """
    def count(batches):
        for batch in batches:
            for rows in row_slices(batch, SLICE_BYTES):
                for language, chunks in by_language(rows):
                    yield from count_chunks(language, Words(chunks.column(1)), *(chunks.column(i).to_numpy() for i in (2, 3)))

    def count_chunks(language, words, own, times):
        number = np.arange(len(words.length))
        first_word = np.append(0, np.cumsum(np.bincount(words.text, minlength=len(own))))[:-1]
        starts = number - first_word[words.text] < own[words.text]
        encoded = words.array().dictionary_encode()
        word, known = encoded.indices.to_numpy(), encoded.dictionary
        common = np.ones(len(number), bool)
        if part:
            digests, at = digests_of(known)[word], number[number + part <= words.piece_end]
            bit = bits_of(language, [digests[at + i] for i in range(part)])
            common[:] = False
            common[at] = frequent.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1
        for n in lengths:
            at = number[starts & common & (number + n <= words.piece_end)]
            for later in range(1, n - part + 1 if part else 1):
                at = at[common[at + later]]
            if not len(at):
                continue
            # Phrases are numbered word by word, so that equal numbers mean equal words.
            phrase = np.zeros(len(at), np.int64)
            for i in range(n):
                _, sample, phrase = np.unique(phrase * len(known) + word[at + i], return_index=True, return_inverse=True)
            text = [known.take(pa.array(word[at[sample] + i])) for i in range(n)]
            text = pc.binary_join_element_wise(*text, pa.scalar(" ", pa.large_string())) if n > 1 else text[0]
            total = np.zeros(len(sample), np.int64)
            np.add.at(total, phrase, times[words.text[at]])
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(total), pa.string()), text.cast(pa.string()), pa.array(np.full(len(total), n, np.int32)),
                 pa.array(total)], ["lang", "phrase", "length", "count"])

    return dictionary.select("lang", "chunk", "own", "times").mapInArrow(
        count, "lang string, phrase string, length int, count long").groupBy("lang", "phrase", "length").agg(
        F.sum("count").alias("count"))


def part_of(words: Column, first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, first, length), " ")


def collocations(docs: DataFrame, top: int = 2_000, least_count: int = LEAST_COUNT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of each language.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of
    the language; ``score`` is SCALE * a / (l + r), rounded down.  Phrases have two to
    LONGEST_PHRASE words and ``least_count`` occurrences, and do not cross punctuation or
    lines.  Null texts are empty, a null lang is ``und``, repeated rows count
    again, and ties go by count and then by the phrase's bytes.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    dictionary = written(chunk_dictionary(texts), "chunks")
    words = written(count_phrases(dictionary, [1], 0, None), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("n"))
    counted = [written(words.where(F.col("count") >= least_count), "frequent-phrases")]
    # All longer phrases are told from their pairs of words, in one pass.
    for part, lengths in ((1, [2]), (2, list(range(3, LONGEST_PHRASE + 1)))):
        frequent = docs.sparkSession.sparkContext.broadcast(frequent_bits(counted[-1], part))
        counted.append(written(count_phrases(dictionary, lengths, part, frequent).where(
            F.col("count") >= least_count), "frequent-phrases"))
    counts = reduce(DataFrame.unionByName, counted)
    candidates = counts.where("length > 1").withColumn("words", F.split("phrase", " "))

    inner = candidates.where("length > 2").select(
        "lang", "count", "words", "length", F.explode(F.sequence(F.lit(2), F.col("length") - 1)).alias("size")).select(
        "lang", "count", "words", "size", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("first"))
    longer = inner.groupBy("lang", part_of(F.col("words"), F.col("first"), F.col("size")).alias("phrase")).agg(
        F.max("count").alias("longer"))
    kept = candidates.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED * F.col("count")))

    cuts = kept.select("lang", "phrase", F.col("count").alias("a"), "words", "length",
                       F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part_of(F.col("words"), 1, F.col("k")).alias("left"),
                       part_of(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr(f"cast(a as decimal(20,0)) * {SCALE} div (cast(l as decimal(20,0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
