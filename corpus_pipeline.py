"""Turn a document table into token ids for training, stage by stage.

Each stage takes (spark, docs, folder): the documents that the one before it
kept, and the folder of tables it may consult.  ``run`` writes and rereads the
documents between stages, so a lost executor repeats one stage at most.

Ids may be null or repeated: stages that drop documents tell rows apart by a key
of their own, which stays with a row until the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.llm import bpe
from ledger_analytics.llm.common import written
from ledger_analytics.llm.decontaminate import contaminated
from ledger_analytics.llm.quality_rules import quality_rules
from ledger_analytics.llm.queries import read, tokenizer_ranks, trusted_documents
from ledger_analytics.llm.secrets import redact_secrets
from ledger_analytics.llm.simhash import near_duplicates


# Marks the column that holds the keys, whose name depends on what the documents have.
KEY_MARK = {"corpus_pipeline": "row key"}


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with a unique key for each row, and the name of its column.

    Keys are written with the rows, so that they stay the same, and go with them to later stages.
    """
    for field in docs.schema:
        if field.metadata == KEY_MARK:
            return docs, field.name
    name, taken = "row_key", {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return written(docs.select("*", F.monotonically_increasing_id().alias(name, metadata=KEY_MARK)), "keyed-documents"), name


def without(docs: DataFrame, dropped: DataFrame, key: str, kind: str) -> DataFrame:
    """``docs`` without the keys in ``dropped``, written first so that Spark knows how many there are."""
    return docs.join(written(dropped.select(key), kind), key, "left_anti").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    docs, key = keyed(docs)
    trusted = docs.join(trusted_documents(spark, folder), "doc_id", "left_semi").select(F.col(key).alias("doc_id"))
    verdicts = quality_rules(docs.select(F.col(key).alias("doc_id"), "text"), trusted)
    return without(docs, verdicts.where("not kept").withColumnRenamed("doc_id", key), key, "rejected")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the first with the smallest id, null ids last."""
    docs, key = keyed(docs)
    groups = near_duplicates(docs, shingle=4, distance=4, id_col=key).select(F.col("doc_id").alias(key), "component_id")
    members = written(docs.select(key, "doc_id").join(groups, key), "near-duplicate-groups")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", key))[key].alias(key))
    return without(docs, members.join(first, key, "left_anti"), key, "near-duplicates")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark text."""
    docs, key = keyed(docs)
    found = contaminated(docs, read(spark, folder, "benchmark"), id_col=key)
    return without(docs, found.withColumnRenamed("doc_id", key), key, "contaminated")


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay, with null and empty texts as they are."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, token_ids): ids packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no tokens; every row gives one, also of repeated and null ids.
    """
    return bpe.encode(docs, tokenizer_ranks()).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret redaction", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The token ids of all documents in ``folder`` that pass every stage."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
