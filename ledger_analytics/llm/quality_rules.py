"""Keep or drop documents by surface rules and by likeness to trusted text.

Every document gets a log-likelihood ratio: how much likelier its word n-grams
are under a multinomial fitted to trusted documents than under one fitted to the
whole corpus.  N-grams are hashed into a fixed number of buckets, so both models
have a bounded size while their counts cover every word of every document.
All work is done by built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ledger_analytics.llm.common import SPACE, id_and_text, written

BUCKETS = 65_536
# At most this many trusted documents fit the trusted model.
MAX_TRUSTED = 10_000
SMOOTHING = 20.0
MIN_SCORE = -0.08
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
SYMBOLS = "#*$%&|<>"


def words_of(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    return F.array_remove(F.split(text, "[\\x20\\x09-\\x0D]+"), "")


def let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also where lambdas refer to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column, window: int) -> Column:
    """How many words lie in a window of ``window`` words found twice or more.

    ``hashes`` has one value for each word, and windows are compared by a 64-bit
    hash of theirs.  Only texts with a repeated window pay for the sort.
    """
    windows = F.when(F.size(hashes) > window, F.transform(
        F.sequence(F.lit(1), F.size(hashes) - (window - 1)),
        lambda i: F.xxhash64(F.slice(hashes, i, window))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w, window)).otherwise(0))


def covered(windows: Column, window: int) -> Column:
    """Words under the windows whose hash occurs more than once."""
    def is_repeated(ordered):
        return lambda x, k: F.coalesce(x["h"] == F.get(ordered, k - 1)["h"], F.lit(False)) | F.coalesce(
            x["h"] == F.get(ordered, k + 1)["h"], F.lit(False))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = let(ordered, lambda o: F.sort_array(F.transform(F.filter(o, is_repeated(o)), lambda x: x["i"])))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-window).alias("last")),
        lambda done, i: F.struct((done["n"] + F.least(F.lit(window), i - done["last"])).alias("n"), i.alias("last")),
        lambda done: done["n"])


def surface_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word, symbol and repetition counts of every whole text, and its word hashes.

    Null text has no words.  n_dup_lines counts lines with a word that equal an
    earlier line; n_repeat_words counts words in repeated 8-word windows.
    """
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE, "")) > 0)
    return id_and_text(docs, id_col, text_col).select(
        "doc_id", F.transform(words_of(text), lambda w: F.xxhash64(w)).alias("hashes"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).withColumn("n_words", F.size("hashes").cast("long")).withColumn(
        "n_repeat_words", repeated_words(F.col("hashes"), WINDOW).cast("long"))


def gram_buckets(hashes: Column, buckets: int) -> Column:
    """Bucket of each word and of each pair of neighbouring words."""
    pairs = F.zip_with(hashes, F.slice(hashes, 2, F.greatest(F.size(hashes) - 1, F.lit(0))),
                       lambda a, b: F.when(b.isNotNull(), F.pmod(F.xxhash64(a, b), F.lit(buckets)).cast("int")))
    return F.concat(F.transform(hashes, lambda h: F.pmod(h, F.lit(buckets)).cast("int")), F.array_compact(pairs))


def bucket_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                  max_trusted: int = MAX_TRUSTED, smoothing: float = SMOOTHING) -> DataFrame:
    """(bucket, ratio): the log-likelihood ratio of every bucket that occurs.

    The corpus model counts every document.  The trusted model counts up to
    ``max_trusted`` of the documents named in ``trusted``, chosen by a hash of
    the id.  Both counts, on the scale of the trusted one, are raised by
    ``smoothing``, so that buckets seen too rarely to compare say nothing.  Without
    trusted documents every ratio is zero.
    """
    chosen = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).distinct().orderBy(
        F.xxhash64("trusted_id"), "trusted_id").limit(max_trusted)
    counts = id_and_text(docs, "doc_id", "text").join(
        F.broadcast(chosen), F.col("doc_id") == F.col("trusted_id"), "left").select(
        F.col("trusted_id").isNotNull().cast("long").alias("good"),
        F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes")
    ).select("good", F.explode(gram_buckets(F.col("hashes"), buckets)).alias("bucket")
             ).groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    counts = written(counts, "gram-counts")
    total, good = (counts.select(F.sum(c).cast("double")).scalar() for c in ("n", "good"))
    expected = F.col("n") * good / total
    ratio = F.log((F.col("good") + smoothing) / (F.coalesce(expected, F.lit(0.0)) + smoothing))
    return written(counts.select("bucket", ratio.alias("ratio")), "gram-ratios")


def quality_rules(docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE,
                  buckets: int = BUCKETS) -> DataFrame:
    """Measures, score and verdict of every document of ``docs`` (doc_id, text).

    ``trusted`` names trusted documents by doc_id.  A document fails at once
    with under 20 words or with over 30 percent of its words in repeated
    windows; others are kept when their mean ratio reaches ``min_score``.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    ratios = bucket_ratios(docs, trusted, buckets)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    # A row's n-grams stay in one task, where they are summed before the shuffle.
    grams = surface_measures(docs).withColumn("row", F.monotonically_increasing_id()).select(
        "row", "doc_id", *measures,
        F.explode_outer(gram_buckets(F.col("hashes"), buckets)).alias("bucket"))
    scored = grams.join(F.broadcast(ratios), "bucket", "left").groupBy("row").agg(
        *[F.first(c).alias(c) for c in ("doc_id", *measures)], F.avg("ratio").alias("score"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.select(
        "doc_id", *measures, failed.alias("base_failed"),
        (~failed & (F.coalesce("score", F.lit(0.0)) >= min_score)).alias("kept"), "score")
