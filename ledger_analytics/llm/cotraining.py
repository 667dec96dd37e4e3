"""Document quality from two views that teach each other.

One classifier sees only the text, the other only the metadata.  In each round
either one labels the unlabelled documents it is sure of for the other to learn
from.  Both are then calibrated on labelled documents kept aside, and their
evidence is added up to score every document.  Being good and being free of toxic
words are learned as two labels in the same way; a document must pass both.

Words, languages and sources enter the views by how often labelled documents with
them have each label.  Words count only where that differs beyond chance.

Models are logistic regressions.  Spark sums what a Newton step needs over all
documents, so training uses every labelled and every confidently labelled
document while only sums of fixed size reach the driver.
"""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledger_analytics.llm.common import map_rows, written

ROUNDS = 3
NEWTON_STEPS = 4
CONFIDENT = 0.95
# What a label given by the other view counts against a reviewer's.
PSEUDO_WEIGHT = 0.25
RIDGE = 1.0
# So many labelled documents, picked by a digest of their ids, are about the most that are learned from.
MAX_LABELLED = 50_000
# One labelled document in so many is kept aside for calibration.
HELD_OUT = 5
PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
WORD = re.compile(r"\w+")
# Words are counted in the first so many buckets, languages and sources in as many after them.
BUCKETS = 1 << 18
LABELS = ("good", "clean")
# So many documents with the average label are added to the counts of each bucket.
SMOOTHING = 4.0
# Twice the log-likelihood ratio from which a word tells something about a label.
SIGNIFICANT = 16.0


def word_buckets(text: str) -> list[int]:
    """Bucket of each different word, case ignored."""
    return [crc32(word.encode()) % BUCKETS for word in set(WORD.findall(text.lower()))]


def metadata_buckets(lang: str | None, source: str | None) -> list[int]:
    """Buckets of the language and the source; null has none."""
    return [BUCKETS + crc32(f"{name}={value}".encode()) % BUCKETS
            for name, value in (("lang", lang), ("source", source)) if value is not None]


def label_evidence(labelled: DataFrame) -> np.ndarray:
    """What each bucket says for each of LABELS, as log-odds against the average document.

    ``labelled`` has text, lang, source and the labels.  Tasks count its documents by
    bucket and label, Spark adds the counts up.
    """
    def count(batches):
        total = np.zeros((2 * len(LABELS), 2 * BUCKETS), np.int64)
        for batch in batches:
            for text, lang, source, *labels in zip(*(c.to_pylist() for c in batch.columns)):
                at = np.unique(word_buckets(text) + metadata_buckets(lang, source))
                for number, label in enumerate(labels):
                    if label is not None and len(at):
                        total[2 * number + int(label > 0), at] += 1
        at = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *(pa.array(n[at]) for n in total)], names)

    names = ["bucket", *(f"{label}_{value}" for label in LABELS for value in (0, 1))]
    counts = labelled.select("text", "lang", "source", *LABELS).mapInArrow(
        count, ", ".join(f"{name} long" for name in names)).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names[1:]))
    totals = labelled.select(*(F.count_if((F.col(label) > 0) == bool(value)) for label in LABELS for value in (0, 1))).first()
    table, evidence = counts.toArrow(), np.zeros((len(LABELS), 2 * BUCKETS))
    bucket = table["bucket"].to_numpy()
    for number, label in enumerate(LABELS):
        bad, good = (table[f"{label}_{value}"].to_numpy().astype(float) for value in (0, 1))
        all_bad, all_good = totals[2 * number:2 * number + 2]
        if all_bad and all_good:
            share = all_good / (all_bad + all_good)
            n = np.maximum(bad + good, 1)
            ratio = 2 * sum(k * np.log(np.maximum(k, 1) / (n * p)) for k, p in ((good, share), (bad, 1 - share)))
            odds = np.log((good + SMOOTHING * share) / (bad + SMOOTHING * (1 - share))) - np.log(share / (1 - share))
            evidence[number, bucket] = np.where((ratio >= SIGNIFICANT) | (bucket >= BUCKETS), odds, 0.0)
    return evidence


def text_view(text: str, evidence: np.ndarray) -> list[float]:
    """Shares of kinds of characters, repetition, length, and the words for and against each label.

    Square roots spread small shares.
    """
    told = evidence[:, word_buckets(text)]
    content = text.encode()
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    shares = [*counts[PUNCTUATION], counts[48:58].sum(), counts[65:91].sum(), counts[97:123].sum(), counts[128:].sum()]
    return [1.0, *np.sqrt(np.array(shares) / max(1, len(content))).tolist(),
            len(set(words)) / max(1, len(words)), len(set(lines)) / max(1, len(lines)), np.log1p(len(words)) / 10,
            *np.sqrt(np.maximum(told, 0).sum(axis=1)).tolist(), *np.sqrt(np.maximum(-told, 0).sum(axis=1)).tolist()]


def metadata_view(lang: str | None, source: str | None, n_chars: int | None, evidence: np.ndarray) -> list[float]:
    """What language and source say for each label, and the stated length."""
    told = [evidence[:, metadata_buckets(*pair)].sum(axis=1) for pair in ((lang, None), (None, source))]
    return [1.0, *np.concatenate(told).tolist(), np.log1p(max(0, n_chars or 0)) / 10]


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


def newton_step(rows: DataFrame, models: list[np.ndarray], examples) -> list[np.ndarray]:
    """One step for several logistic regressions in one pass over ``rows``.

    ``examples`` turns an Arrow batch into (features, labels, weights) for each
    model.  Tasks sum gradients and curvatures, Spark adds these up cell by cell.
    """
    sizes = [len(model) for model in models]

    def sums(batches):
        total = [np.zeros((n, n + 1)) for n in sizes]
        for batch in batches:
            if batch.num_rows:
                for matrix, model, (x, y, weight) in zip(total, models, examples(batch)):
                    p = probability(x, model)
                    matrix[:, :-1] += (x * (weight * p * (1 - p))[:, None]).T @ x
                    matrix[:, -1] += x.T @ (weight * (y - p))
        flat = np.concatenate([matrix.ravel() for matrix in total])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["cell", "value"])

    cells = rows.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    flat = np.zeros(sum(n * (n + 1) for n in sizes))
    for row in cells.collect():
        flat[row.cell] = row.value
    stepped = []
    for n, model in zip(sizes, models):
        matrix, flat = flat[:n * (n + 1)].reshape(n, n + 1), flat[n * (n + 1):]
        stepped.append(model + np.linalg.solve(matrix[:, :-1] + RIDGE * np.eye(n), matrix[:, -1] - RIDGE * model))
    return stepped


def views_of(batch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text view, metadata view, label (NaN without) and held-out mark of a batch."""
    def matrix(column):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)

    return (matrix(batch.column(0)), matrix(batch.column(1)), batch.column(2).to_numpy(zero_copy_only=False),
            batch.column(3).to_numpy(zero_copy_only=False))


def train(rows: DataFrame, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the text and the metadata classifier after ``rounds`` exchanges."""
    first = rows.select(F.size("text_view"), F.size("metadata_view")).first()
    models = [np.zeros(n) for n in first] if first else [np.zeros(1), np.zeros(1)]
    for number in range(rounds if first else 0):
        teachers = models[::-1]

        def examples(batch, number=number, teachers=teachers):
            *views, label, held = views_of(batch)
            for view, other, teacher in zip(views, views[::-1], teachers):
                taught = probability(other, teacher)
                sure = np.isnan(label) & (np.maximum(taught, 1 - taught) >= CONFIDENT) & (number > 0)
                weight = np.where(np.isnan(label), PSEUDO_WEIGHT * sure, 1.0 * ~held)
                yield view, np.where(np.isnan(label), taught > 0.5, np.nan_to_num(label)), weight

        for _ in range(NEWTON_STEPS):
            models = newton_step(rows, models, examples)
    return tuple(models)


def calibrate(rows: DataFrame, models: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Offset and slope that turn each classifier's score into log-odds, and the log-odds of good documents."""
    def examples(batch):
        *views, label, held = views_of(batch)
        weight, label = 1.0 * (held & ~np.isnan(label)), np.nan_to_num(label)
        for view, model in zip(views, models):
            yield np.stack([np.ones(len(view)), view @ model], axis=1), label, weight
        yield np.ones((len(label), 1)), label, weight

    fitted = [np.array([0.0, 1.0]), np.array([0.0, 1.0]), np.zeros(1)]
    for _ in range(NEWTON_STEPS):
        fitted = newton_step(rows, fitted, examples)
    return fitted


def classify_quality(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, threshold: float = 0.5,
                     label_col: str = "quality", toxic_col: str = "toxic", max_labelled: int = MAX_LABELLED) -> DataFrame:
    """(doc_id, text_score, metadata_score, score, clean_score, kept) for every row of ``docs``.

    ``docs`` has doc_id, text, lang, source and n_chars; ``labels`` has doc_id, a
    label of 1 (good) or 0, and one of 1 (toxic) or 0.  The first three scores are
    probabilities of being good, clean_score that of not being toxic; ``kept``
    needs both.  Null texts are empty, null metadata carries no evidence, of
    several labels of a document the worst counts, and without any labels every
    score is one half.  Of more than ``max_labelled`` labelled documents a random
    share of about that many is used.
    """
    known = written(labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.min(F.col(label_col).cast("double")).alias("good"),
        F.min(1 - F.col(toxic_col).cast("double")).alias("clean")), "document-labels")
    share = max_labelled / max(1, known.count())
    # Small enough to be sent to where the documents are read, so that no text is shuffled.
    known = F.broadcast(known.where(F.pmod(F.xxhash64("doc_id", F.lit("labelled")), F.lit(1 << 20)) < share * (1 << 20)))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "lang", "source", "n_chars")
    evidence = docs.sparkSession.sparkContext.broadcast(label_evidence(texts.where(~held).join(known, "doc_id")))
    views = map_rows(
        texts, "doc_id long, text_view array<double>, metadata_view array<double>",
        lambda: lambda doc_id, text, *metadata: (
            doc_id, text_view(text, evidence.value), metadata_view(*metadata, evidence.value)))
    rows = written(views.join(known, "doc_id", "left").withColumn("held", held), "quality-views")
    columns = ["text_view", "metadata_view", "good", "held"]
    fitted = []
    for label in LABELS:
        training = rows.select("text_view", "metadata_view", label, "held")
        models = train(training, rounds)
        fitted.append((models, calibrate(training, models)))

    def score(batches):
        for batch in batches:
            if batch.num_rows:
                views, scores = views_of(batch.select(columns)), []
                for models, (text, metadata, (prior,)) in fitted:
                    odds = [fit[0] + fit[1] * (view @ model) for fit, view, model in zip((text, metadata), views, models)]
                    scores += [1 / (1 + np.exp(-np.clip(o, -30, 30))) for o in (*odds, odds[0] + odds[1] - prior)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(scores[at]) for at in (0, 1, 2, 5))],
                    ["doc_id", "text_score", "metadata_score", "score", "clean_score"])

    return rows.mapInArrow(
        score, "doc_id long, text_score double, metadata_score double, score double, clean_score double").withColumn(
        "kept", (F.col("score") >= threshold) & (F.col("clean_score") >= threshold))
