"""Greedy string tiling against a plain search for the longest run, and texts that repeat one phrase."""

import random
import tracemalloc

import numpy as np

from ledger_analytics.llm.decontaminate import contaminated, tile


def plain_tiles(item, doc, least):
    """Longest free common run first, found by trying every pair of places."""
    free, tiles = [set(range(len(item))), set(range(len(doc)))], []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                n = 0
                while i + n in free[0] and j + n in free[1] and item[i + n] == doc[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return tiles
        tiles.append((i, j, n))
        free[0] -= set(range(i, i + n))
        free[1] -= set(range(j, j + n))


def test_tiles_equal_a_plain_search():
    rng = random.Random(2)
    for _ in range(150):
        letters = rng.choice([1, 2, 3, 6])
        item, doc = ([rng.randint(1, letters) for _ in range(rng.randint(3, 25))] for _ in range(2))
        least = rng.choice([1, 2, 3])
        assert tile(np.array(item, np.uint64), np.array(doc, np.uint64), least) == plain_tiles(item, doc, least)


def test_one_word_repeated_very_often():
    tracemalloc.start()
    assert tile(np.ones(60, np.uint64), np.ones(200_000, np.uint64), 5) == [(0, 0, 60)]
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()


def test_blocks_of_a_large_benchmark(spark):
    items = [(n, " ".join(f"w{n}x{k}" for k in range(12))) for n in range(6)]
    benchmark = spark.createDataFrame([*items, (9, None)], "item_id long, text string")
    docs = spark.createDataFrame([(n, f"before {text} after") for n, text in items] + [(7, "clean"), (8, None)],
                                 "doc_id long, text string")
    for size in (10, 150, 10_000):
        found = contaminated(docs, benchmark, block_chars=size).collect()
        assert sorted((r.doc_id, r["items"][0]["item"]) for r in found) == [(n, n) for n in range(6)]
    assert contaminated(docs, benchmark.limit(0)).count() == contaminated(docs.limit(0), benchmark).count() == 0
