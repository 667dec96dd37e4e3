"""Find benchmark passages in documents, also when their parts are reordered.

Greedy string tiling covers a benchmark text with the longest passages it shares
with a document: seeds (runs of MIN_TILE equal words) bring the two together,
running Karp-Rabin hashes find the longest common runs, and runs are marked from
the longest down without overlap.  The share of the benchmark text that is
covered decides, so the order of the passages does not matter.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import id_and_text, map_rows, written

MIN_TILE = 5
MIN_COVERAGE = 0.8
# Benchmark characters that are sent to the executors at once.
BLOCK_CHARS = 4_000_000
WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)
ITEMS = "array<struct<item:long,coverage:double,tiles:array<struct<item_start:int,doc_start:int,length:int>>>>"


def running_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` words, from one multiply and add per step."""
    total = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for k in range(length):
        total = total * BASE + words[k:k + len(total)]
    return total


def common_runs(item: np.ndarray, doc: np.ndarray, min_tile: int) -> np.ndarray:
    """Longest common runs of at least ``min_tile`` words, as rows of item start, document start and length.

    Seeds that follow each other in both texts are held as one run, so a phrase
    repeated all through both takes a row for each shift, not for each pair of places.
    """
    hashes = running_hashes(doc, min_tile)
    order = np.argsort(hashes, kind="stable")
    values = running_hashes(item, min_tile)
    low, high = (np.searchsorted(hashes[order], values, side=side) for side in ("left", "right"))
    runs, shifts, starts = [], np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(len(values) + 1):
        # Shifts between the texts at which a seed starts at word i of the item.
        places = order[low[i]:high[i]] if i < len(values) else order[:0]
        for k in range(min_tile if len(places) else 0):
            places = places[doc[places + k] == item[i + k]]
        now = places - i
        ended = ~np.isin(shifts, now, assume_unique=True)
        if ended.any():
            runs.append(np.stack([starts[ended], starts[ended] + shifts[ended], i - 1 - starts[ended] + min_tile], axis=1))
        new = now[~np.isin(now, shifts, assume_unique=True)]
        shifts = np.concatenate([shifts[~ended], new])
        starts = np.concatenate([starts[~ended], np.full(len(new), i)])
    return np.concatenate(runs) if runs else np.zeros((0, 3), np.int64)


def without_words(runs: np.ndarray, side: int, start: int, end: int, min_tile: int) -> np.ndarray:
    """What is left of ``runs`` when words ``start`` to ``end`` of the item (side 0) or document (1) are taken."""
    first = runs[:, side]
    last = first + runs[:, 2]
    before, after = runs.copy(), runs.copy()
    before[:, 2] = np.minimum(last, start) - first
    skipped = np.maximum(end - first, 0)
    after += np.stack([skipped, skipped, -skipped], axis=1)
    return np.concatenate([before[before[:, 2] >= min_tile], after[(after[:, 2] >= min_tile)]])


def tile(item: np.ndarray, doc: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs as (item start, document start, length), longest first.

    Ties go to the earliest place in the item, then in the document.
    """
    runs, tiles = common_runs(item, doc, min_tile), []
    while len(runs):
        longest = runs[runs[:, 2] == runs[:, 2].max()]
        i, j, length = longest[np.lexsort((longest[:, 1], longest[:, 0]))[0]].tolist()
        tiles.append((i, j, length))
        runs = without_words(without_words(runs, 0, i, i + length, min_tile), 1, j, j + length, min_tile)
    return tiles


def contamination(items: list[tuple[int, str]], min_tile: int, min_coverage: float):
    """A function that gives the benchmark items covered by a text."""
    codes: dict[str, int] = {}
    coded = []
    for item, text in items:
        words = WORD.findall(text.lower())
        if words:
            coded.append((item, np.array([codes.setdefault(w, len(codes) + 1) for w in words], np.uint64)))
    # Items shorter than a tile are matched as one run.
    lengths = sorted({min(min_tile, len(words)) for _, words in coded})
    seeds = {n: defaultdict(set) for n in lengths}
    for at, (_, words) in enumerate(coded):
        n = min(min_tile, len(words))
        for value in running_hashes(words, n).tolist():
            seeds[n][value].add(at)
    tables = {n: np.array(sorted(found), np.uint64) for n, found in seeds.items()}

    def covered(text: str) -> list[dict]:
        doc = np.array([codes.get(w, 0) for w in WORD.findall(text.lower())], np.uint64)
        known = np.concatenate([[0], np.cumsum(doc > 0)])
        near = set()
        for n, table in tables.items():
            if len(doc) >= n and (full := np.flatnonzero(known[n:] - known[:-n] == n)).size:
                values = running_hashes(doc, n)[full]
                hit = table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values
                for value in set(values[hit].tolist()):
                    near |= seeds[n][value]
        found = []
        for at in sorted(near):
            item, words = coded[at]
            tiles = tile(words, doc, min(min_tile, len(words)))
            share = sum(length for _, _, length in tiles) / len(words)
            if share >= min_coverage:
                found.append({"item": item, "coverage": share, "tiles": [
                    {"item_start": i, "doc_start": j, "length": length} for i, j, length in tiles]})
        return found

    return covered


def benchmark_blocks(benchmark: DataFrame, block_chars: int):
    """The benchmark as lists of (item_id, text), each of bounded size."""
    block, size = [], 0
    for row in benchmark.toLocalIterator():
        if block and size + len(row.text) > block_chars:
            yield block
            block, size = [], 0
        block.append((row.doc_id, row.text))
        size += len(row.text)
    if block:
        yield block


def contaminated(docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE,
                 min_coverage: float = MIN_COVERAGE, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, items): the documents that contain benchmark texts, with their tiles.

    Words are runs of letters, digits and underscores, case ignored.  A
    benchmark of any size is compared block by block, each block with all
    documents; a document found by several blocks has one row for each.  Null,
    empty or clean documents give no row; items without words match nothing.
    """
    texts = id_and_text(docs, id_col, text_col)
    spark = docs.sparkSession
    schema = f"doc_id long, items {ITEMS}"
    found = spark.createDataFrame([], schema)
    for block in benchmark_blocks(id_and_text(benchmark, item_col, item_text_col), block_chars):
        sent = spark.sparkContext.broadcast(block)

        def make(sent=sent):
            covered = contamination(sent.value, min_tile, min_coverage)
            return lambda doc_id, text: (doc_id, covered(text))

        # Written, so that the block can be dropped before the next one is sent.
        found = found.unionByName(written(map_rows(texts, schema, make).where(F.size("items") > 0), "contaminated"))
        sent.destroy()
    return found
