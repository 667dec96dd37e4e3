"""Language identification on texts made up of invented words, and on held-out documents."""

import random

import pytest

from ledger_analytics.llm import queries
from ledger_analytics.llm.language import identify_languages, learn_languages

DOC = "doc_id long, text string, lang string, score string"


def invented(rng, letters):
    """A function that makes texts of words over a few syllables of its own."""
    syllables = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 3))) for _ in range(12)]
    return lambda n: " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_more_languages_than_bits_in_a_slot(spark):
    rng = random.Random(7)
    speak = {f"l{i:02}": invented(rng, "abcdefghijklmnopqrstuvwxyzéüñßжшы") for i in range(70)}
    examples = spark.createDataFrame([(0, make(60), lang, "x") for lang, make in speak.items() for _ in range(6)], DOC)
    filters = learn_languages(examples)
    assert filters.languages == sorted(speak) and len(filters.slots) == 2
    asked = [(i, make(25), lang, "x") for i, (lang, make) in enumerate(speak.items())]
    got = {r.doc_id: r for r in identify_languages(spark.createDataFrame(asked, DOC), filters).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang, _ in asked) >= 67
    assert all(0 <= r.score <= 1 for r in got.values())


def test_texts_without_letters_and_odd_rows(spark):
    rng = random.Random(8)
    one, two = invented(rng, "abcd"), invented(rng, "mnop")
    examples = spark.createDataFrame([(n, make(80), lang, None) for n in range(3) for lang, make in (("aa", one), ("mm", two))]
                                     + [(9, None, "zz", None), (9, "text", None, None), (9, "123", "yy", None)], DOC)
    filters = learn_languages(examples)
    assert filters.languages == ["aa", "mm"]
    rows = [(1, None, "aa", "x"), (2, "", "aa", "x"), (3, "12 +- \u0300 !", "aa", "x"), (None, one(9).upper(), "mm", "x"),
            (4, two(200_000), "aa", "x"), (4, two(3), "aa", "x")]
    got = sorted((r.doc_id or 0, r.lang_pred) for r in identify_languages(spark.createDataFrame(rows, DOC), filters).collect())
    assert got == [(0, "aa"), (1, "und"), (2, "und"), (3, "und"), (4, "mm"), (4, "mm")]
    nothing = learn_languages(examples.limit(0))
    assert {(r.lang_pred, r.score) for r in identify_languages(examples, nothing).collect()} == {("und", 0.0)}
    assert identify_languages(examples.limit(0), filters).count() == 0


@pytest.mark.parametrize("most", [20, 5_000])
def test_held_out_documents(spark, sf_dir, most):
    docs = queries.read(spark, sf_dir, "documents")
    found = identify_languages(docs.where("doc_id % 3 = 0"), learn_languages(docs.where("doc_id % 3 > 0"), most))
    wrong = found.join(docs, "doc_id").where("lang <> lang_pred").count()
    assert wrong <= 0.02 * found.count()
