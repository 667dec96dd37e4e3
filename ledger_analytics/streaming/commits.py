"""Exactly-once output for ``foreachBatch``: one folder per batch id plus a
commit record written last.

A replayed batch (after a crash between writing and the checkpoint's commit)
finds its commit record and does nothing; a batch that died half way is
rewritten into a fresh attempt folder, so no folder is ever written twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F


def commits(spark: SparkSession, base: str) -> DataFrame | None:
    try:
        return spark.read.schema("batch_id long, path string").json(f"{base}/_commits")
    except AnalysisException:
        return None


def committed_path(spark: SparkSession, base: str, batch_id: int) -> str | None:
    table = commits(spark, base)
    if table is None:
        return None
    row = table.filter(F.col("batch_id") == batch_id).first()
    return row["path"] if row else None


def attempt_dir(base: str, batch_id: int) -> str:
    # The leading letter keeps Spark from reading the partition value as a number.
    return f"{base}/batches/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}"


def commit(spark: SparkSession, base: str, batch_id: int, path: str) -> None:
    record = spark.createDataFrame([(batch_id, path)], "batch_id long, path string")
    record.coalesce(1).write.mode("append").json(f"{base}/_commits")


def committed_rows(spark: SparkSession, base: str, table: str | None = None,
                   keep_batch: bool = False) -> DataFrame | None:
    """Rows of all committed attempts under ``base/batches`` (a semi join with
    the commit records, so half-written attempts are never read).

    None if no attempt has written ``table``; ``keep_batch`` keeps ``batch_id``.
    """
    records = commits(spark, base)
    if records is None:
        return None
    suffix = f"/{table}" if table else ""
    done = records.select(
        "batch_id", F.regexp_extract("path", r"attempt=([0-9a-f]+)", 1).alias("attempt"))
    try:
        rows = spark.read.option("basePath", f"{base}/batches").parquet(
            f"{base}/batches/batch_id=*/attempt=*{suffix}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    rows = rows.join(F.broadcast(done), ["batch_id", "attempt"], "left_semi").drop("attempt")
    return rows if keep_batch else rows.drop("batch_id")
