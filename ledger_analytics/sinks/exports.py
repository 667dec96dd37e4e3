"""CSV and JSON exports of reports.

The yearly CSV is one text line per sale built by column expressions (no
Python per row), sorted newest first by a distributed range sort; the header
row sorts ahead of every sale so it lands at the top of the first file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledger_analytics.functions.text import csv_field, csv_quoted, iso_utc

CSV_HEADER = "Sale ID,Date,Customer,Phone,Staff,Amount,Payment Status"
JSON_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def sales_csv_lines(listing: DataFrame) -> DataFrame:
    """(sale_id, created_at, line) for each row of a sales list.

    Every field is made non-null first: ``concat_ws`` skips nulls, which would
    shift the columns after an empty field.
    """
    blank = F.lit("")
    line = F.concat_ws(",",
                       F.coalesce(F.col("id").cast("string"), blank),
                       F.coalesce(iso_utc(F.col("created_at")), blank),
                       csv_quoted(F.col("customer_name")),
                       csv_field(F.col("customer_phone")),
                       csv_quoted(F.col("staff_name")),
                       F.coalesce(F.col("total_amount"),
                                  F.lit(0).cast("decimal(10,2)")).cast("string"),
                       F.coalesce(F.col("payment_status"), F.lit("")))
    return listing.select(F.col("id").alias("sale_id"), "created_at", line.alias("line"))


def write_sales_csv(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Write the header and the lines, newest first, as text files."""
    header = spark.createDataFrame([(None, None, CSV_HEADER, 0)],
                                   "sale_id long, created_at timestamp_ntz, line string, "
                                   "is_row int")
    rows = lines.withColumn("is_row", F.lit(1))
    (header.unionByName(rows)
     .orderBy("is_row", F.col("created_at").desc(), F.col("sale_id").desc())
     .select("line")
     .write.mode("errorifexists").text(path))
    return path


def write_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines with null fields kept and full timestamp precision."""
    (df.write.mode("errorifexists")
     .option("ignoreNullFields", "false")
     .option("timestampNTZFormat", JSON_TIMESTAMP)
     .json(path))
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("timestampNTZFormat", JSON_TIMESTAMP)
            .json(path))


# Reference SQL (DuckDB dialect) of the CSV lines of the 2025 sales list.
SALES_CSV_2025_SQL = """
SELECT s.id AS sale_id,
  concat_ws(',', CAST(s.id AS VARCHAR), strftime(s.created_at, '%Y-%m-%dT%H:%M:%S.%g') || 'Z',
    '"' || replace(COALESCE(c.name, ''), '"', '""') || '"',
    CASE WHEN regexp_matches(COALESCE(c.phone, ''), '[,"\r\n]')
         THEN '"' || replace(c.phone, '"', '""') || '"' ELSE COALESCE(c.phone, '') END,
    '"' || replace(COALESCE(u.full_name, ''), '"', '""') || '"',
    printf('%.2f', COALESCE(s.total_amount, 0)), COALESCE(s.payment_status, '')) AS line
FROM sale_headers s LEFT JOIN staff_users u ON u.id = s.staff_id
LEFT JOIN customers c ON c.id = s.customer_id
WHERE year(s.created_at) = 2025
ORDER BY s.created_at DESC, s.id DESC
"""
