"""Per-day revenue kept current while sales arrive as a stream.

A sale's amount and creation time never change, so per-day totals are plain
sums: each micro-batch aggregates only its own rows by UTC day and appends
those partial totals under its batch id; the table's reader adds the partials
per day.  No streaming state is kept, so nothing is dropped for arriving late
and the job's memory does not grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledger_analytics.schemas import SALES
from ledger_analytics.streaming import commits as C


def partial_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy(F.to_date("created_at").alias("date")).agg(
        F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("sales_count"))


def run_daily_revenue(spark: SparkSession, source_dir: str, out: str, checkpoint: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int | None = None):
    """Consume every available sales file, then stop (a restart resumes)."""
    # Looking files up by themselves takes a single file, a folder and its partitions alike.
    reader = (spark.readStream.schema(SALES).option("pathGlobFilter", file_glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if C.committed_path(spark, out, batch_id):
            return
        target = C.attempt_dir(out, batch_id)
        partial_totals(batch).write.parquet(target)
        C.commit(spark, out, batch_id, target)

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def daily_revenue_table(spark: SparkSession, out: str) -> DataFrame:
    """The per-day result: committed partial totals added up per day."""
    partials = C.committed_rows(spark, out)
    if partials is None:
        return spark.createDataFrame([], "date date, revenue decimal(20,2), sales_count bigint")
    return (partials.groupBy("date")
            .agg(F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
                 F.sum("sales_count").cast("bigint").alias("sales_count"))
            .orderBy("date"))
