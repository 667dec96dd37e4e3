"""Runnable jobs over a folder of tables, with production parameters.

Each takes (spark, folder), reads whole tables and returns the operator's
result for every row, with digests in place of long texts and byte strings.
"""

from __future__ import annotations

import hashlib
import os
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.llm import bpe
from ledger_analytics.llm.common import written
from ledger_analytics.llm.conversation_tree import conversation_tree
from ledger_analytics.llm.cotraining import classify_quality
from ledger_analytics.llm.decontaminate import contaminated
from ledger_analytics.llm.html_text import extract_text
from ledger_analytics.llm.language import identify_languages, learn_languages
from ledger_analytics.llm.phrases import collocations
from ledger_analytics.llm.quality_rules import quality_rules
from ledger_analytics.llm.repeats import remove_repeats
from ledger_analytics.llm.secrets import scan_secrets, span_digest
from ledger_analytics.llm.simhash import near_duplicates
from ledger_analytics.llm.url_filter import example_urls, filter_urls, train_url_classifier
from ledger_analytics.llm.warc import read_archives, write_archives
from ledger_analytics.session import new_output_dir

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that reviewers labelled good and not toxic."""
    return read(spark, folder, "labels").where("quality = 1 and toxic = 0")


def tokenizer_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The 50k byte-level BPE ranks of the tokenizer folder (default: $TOKENIZER_DIR)."""
    return bpe.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark text, with the items and how much of each they cover."""
    found = contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", F.array_max("items.coverage").alias("coverage"), "items")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number, places and digest of the secrets in every document."""
    spans = scan_secrets(read(spark, folder, "documents"))
    kinds = F.col("spans.kind")
    counts = [(F.size("spans") - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
              for kind in ("assign", "access", "hex", "novel")]
    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return spans.select("doc_id", *counts[:3], F.sha2(span_digest(base), 256).alias("base_sha256"),
                        span_digest(F.col("spans")).alias("spans"), counts[3])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules(read(spark, folder, "documents"), trusted_documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the encoded and decoded form of every document."""
    ranks = tokenizer_ranks()
    decoded = bpe.decode(bpe.encode(read(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("content", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read(spark, folder, "documents"), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return filter_urls(read(spark, folder, "pages"), train_url_classifier(example_urls(spark)), URL_RULES)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through WARC archives."""
    path = new_output_dir(spark, "warc")
    write_archives(read(spark, folder, "pages"), path)

    def page_of(record: str):
        return F.regexp_extract(record, "urn:page:(-?[0-9]+)", 1).cast("long")

    records = written(read_archives(spark, path).select(
        "record_id", "refers_to", "type", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest")), "archive-records")
    held = records.where("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    return records.join(held.distinct(), "refers_to", "left").select(
        page_of("record_id").alias("page_id"), F.coalesce("payload_bytes", "bytes").alias("payload_bytes"),
        F.coalesce("payload_digest", "digest").alias("payload_digest"), F.col("type").alias("record_type"),
        F.when(F.col("type") == "revisit", page_of("refers_to")).alias("refers_to"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from every document as repeated passages, and a digest of the rest."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by the co-trained text and metadata classifiers."""
    return classify_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def id_list_digests(members: DataFrame) -> DataFrame:
    """(key, digest): SHA-256 of each key's conv_ids in ascending order, joined by commas.

    Tasks join the ids of their own range of (key, conv_id) into long pieces, so the task
    that digests a key with very many ids reads few rows and holds one piece.
    """
    def pieces(batches):
        for batch in batches:
            rows = [(key, ids[0], ",".join(map(str, ids))) for key, group in groupby(
                zip(*(c.to_pylist() for c in batch.columns)), key=itemgetter(0)) for ids in [[i for _, i in group]]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "first", "ids"])

    def digests(batches):
        last, digest = None, None
        for batch in batches:
            done = []
            for key, _, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    done += [(last, digest.hexdigest())] if digest else []
                    last, digest = key, hashlib.sha256(ids.encode())
                else:
                    digest.update(f",{ids}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)], ["key", "digest"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([last]), pa.array([digest.hexdigest()])], ["key", "digest"])

    joined = members.select("key", "conv_id").repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id").mapInArrow(pieces, "key string, first long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").mapInArrow(digests, "key string, digest string")


def conversation_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the tree of shared openings, with a digest of the conversations that end there."""
    nodes, ends = conversation_tree(turns, conversations)
    return nodes.join(id_list_digests(ends), "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most cohesive phrases of each language."""
    return collocations(read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(docs, learn_languages(docs.where(F.coalesce(~held_out, F.lit(True)))))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
