"""Language identification by which languages contain a text's character n-grams.

The n-grams of every language form a Bloom filter.  The filters are kept bit-sliced:
a slot holds one bit for each language, so ANDing the slots of an n-gram gives all
languages that contain it at once.  A text belongs to the language that contains most of
its n-grams, after taking off what the filter's false positives are expected to add.

A language contains an n-gram if it is common there, also compared with
the language where it is most common.  That bounds the filters, whatever the
size of the corpus, and keeps out what noise and quotations bring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledger_analytics.llm.common import SLICE_BYTES, row_slices, written

UNKNOWN = "und"
LENGTHS = (1, 2, 3, 4)
# So many documents of each language are learned from at most, picked by a digest of text and language.
MAX_EXAMPLES = 5_000
SLOTS = 1 << 21
HASHES = 2
# Share of a language's n-grams of one length from which one is common.
LEAST_SHARE = 1e-5
# How many times more common it may be in another language.
RIVAL = 3.0
BLOCK = 1 << 20


@dataclass(frozen=True)
class LanguageFilters:
    """``slots`` has a row for each 64 languages; ``false_positives`` is a share for each language."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray


def letters_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def code_points(texts: list[str], letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts with a 0 on either side of every word, and the text of each."""
    lower = [f" {text.lower()} " for text in texts]
    points = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in lower])
    points = np.where(letters[points], points, 0)
    keep = (points > 0) | (np.append(points[1:], 0) > 0) | (np.append(0, points[:-1]) > 0)
    return points[keep].astype(np.uint64), text[keep]


def ngrams(points: np.ndarray, text: np.ndarray):
    """(digests, texts) of the n-grams of each length, in blocks of bounded size.

    An n-gram is a word or part of it, with or without the 0 on either side.
    """
    for start in range(0, len(points), BLOCK):
        for n in LENGTHS:
            part, of = points[start:start + BLOCK + n - 1], text[start:start + BLOCK + n - 1]
            count = len(part) - n + 1
            if count > 0:
                digest, valid = np.full(count, n, np.uint64), of[:count] == of[n - 1:]
                if n <= 2:
                    valid &= (part[:count] > 0) | (part[n - 1:] > 0)
                for i in range(n):
                    letter = part[i:i + count]
                    if 0 < i < n - 1:
                        valid &= letter > 0
                    digest = (digest ^ letter) * np.uint64(0x9E3779B97F4A7C15)
                    digest ^= digest >> np.uint64(32)
                yield n, digest[valid], of[:count][valid]


def slots_of(digests: np.ndarray) -> list[np.ndarray]:
    return [(digests >> np.uint64(21 * i)) % np.uint64(SLOTS) for i in range(HASHES)]


def learn_languages(examples: DataFrame, most: int = MAX_EXAMPLES) -> LanguageFilters:
    """Filters of all languages in ``examples`` (text, lang); rows without either tell nothing.

    Of a language with more than ``most`` texts, those with the smallest digests count.
    """
    known = examples.where("text is not null and lang is not null").select("lang", "text", F.xxhash64("text", "lang").alias("digest"))
    smallest = known.select("lang", "digest").withColumn(
        "number", F.row_number().over(Window.partitionBy("lang").orderBy("digest"))).where(F.col("number") <= most)
    limits = smallest.groupBy("lang").agg(F.max("digest").alias("limit"))
    chosen = known.join(F.broadcast(limits), "lang").where("digest <= limit").select("lang", "text")

    def count(batches):
        letters = letters_table()
        for batch in batches:
            for part in row_slices(batch, SLICE_BYTES):
                langs = np.array(part.column(0).to_pylist(), object)
                for lang in dict.fromkeys(langs):
                    texts = [t for t, own in zip(part.column(1).to_pylist(), langs == lang) if own]
                    for n, digests, _ in ngrams(*code_points(texts, letters)):
                        found, counts = np.unique(digests, return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(found), pa.string()), pa.array(np.full(len(found), n, np.int32)),
                             pa.array(found.view(np.int64)), pa.array(counts)], ["lang", "n", "ngram", "count"])

    counts = chosen.mapInArrow(count, "lang string, n int, ngram long, count long").groupBy("lang", "n", "ngram").agg(
        F.sum("count").alias("count"))
    counts = written(counts, "language-ngrams")
    totals = counts.groupBy("lang", "n").agg(F.sum("count").alias("total"))
    common = counts.join(totals, ["lang", "n"]).withColumn("share", F.col("count") / F.col("total")).where(
        F.col("share") >= LEAST_SHARE).withColumn(
        "highest", F.max("share").over(Window.partitionBy("n", "ngram"))).where(F.col("share") * RIVAL >= F.col("highest"))
    # At most 1 / LEAST_SHARE n-grams of each length and language are common.
    table = common.select("lang", "ngram").toArrow()
    lang = np.array(table["lang"].to_pylist(), object)
    languages = sorted(set(lang))
    slots = np.zeros((len(languages) // 64 + 1, SLOTS), np.uint64)
    fill = np.zeros(len(languages))
    for number, name in enumerate(languages):
        bit = np.uint64(1) << np.uint64(number % 64)
        row = slots[number // 64]
        for at in slots_of(table["ngram"].to_numpy()[lang == name].view(np.uint64)):
            row[at] |= bit
        fill[number] = np.count_nonzero(row & bit) / SLOTS
    return LanguageFilters(languages, slots, fill ** HASHES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text), repeated ids included.

    ``score`` is the share of the text's n-grams that the language contains, corrected for
    false positives.  Texts that are null or have no letter are UNKNOWN with score 0, as
    are all texts if no language was learned; equal shares go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def identify(batches):
        letters, known = letters_table(), shared.value
        for batch in batches:
            for part in row_slices(batch, SLICE_BYTES):
                texts = [text or "" for text in part.column(1).to_pylist()]
                total, hits = np.zeros(len(texts)), np.zeros((len(known.languages), len(texts)))
                for _, digests, text in ngrams(*code_points(texts, letters)):
                    total += np.bincount(text, minlength=len(texts))
                    slots = slots_of(digests)
                    for number in range(len(known.languages)):
                        if number % 64 == 0:
                            row = known.slots[number // 64]
                            masks = row[slots[0]]
                            for at in slots[1:]:
                                masks &= row[at]
                        hits[number] += np.bincount(text[masks >> np.uint64(number % 64) & np.uint64(1) == 1], minlength=len(texts))
                rate = known.false_positives[:, None]
                shares = np.clip((hits / np.maximum(total, 1) - rate) / (1 - rate), 0, 1)
                best = shares.argmax(axis=0) if len(shares) else np.zeros(len(texts), int)
                found = total > 0 if len(shares) else np.zeros(len(texts), bool)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([known.languages[b] if f else UNKNOWN for b, f in zip(best, found)], pa.string()),
                     pa.array([float(shares[b, i]) if f else 0.0 for i, (b, f) in enumerate(zip(best, found))], pa.float64())],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        identify, "doc_id long, lang_pred string, score double")
