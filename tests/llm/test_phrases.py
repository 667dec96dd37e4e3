"""Phrase counts and scores against plain counting, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from ledger_analytics.llm import phrases

DOC = "doc_id long, text string, lang string, rank string"


def counted(rows, top, least):
    """The result of ``collocations`` by counting every phrase of every text."""
    count, size = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = lang or "und"
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            count[lang].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    result = []
    for lang, f in count.items():
        frequent = [p for p in f if len(p) > 1 and f[p] >= least]
        absorbed = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                    if j - i < len(p) and 100 * f[p] >= 80 * f[p[i:j]]}
        scored = []
        for p in set(frequent) - absorbed:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, l, r, size[lang], -score)
                   for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize("longest", [5, 256])
def test_phrases_equal_plain_counting(spark, monkeypatch, longest):
    monkeypatch.setattr(phrases, "LONGEST_CHUNK", longest)
    rng = random.Random(5)
    words = ["a", "New", "YORK", "new", "york", "city", "été", "x\u00a0y", "É", "o'clock", "b" * 40, "😀"]
    texts = ["".join(rng.choice(words) + rng.choice([" "] * 8 + ["  ", "\t", ". ", ",", "\n", "\r\n", " - "])
                     for _ in range(rng.randint(0, 300))) for _ in range(60)]
    texts += texts[:20] + [None, "", " ", "?!", "a " * 20_000, "end of a text without any break"]
    rows = [(n, text, rng.choice(["en", "en", "fr", None]), "x") for n, text in enumerate(texts)]
    got = sorted(map(tuple, phrases.collocations(spark.createDataFrame(rows, DOC), top=40, least_count=6).collect()))
    assert got == counted(rows, 40, 6)
    assert len(got) > 60


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], DOC)).count() == 0
