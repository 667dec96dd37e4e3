"""The price-list document: read it from the ledger, or from a file as fallback.

The whole price list is one JSON value in row ``id = 1`` of ``pricelist_docs``:
``{"bulkDiscounts": [{threshold, discountPct, label}], "male": [{name, base,
prices}], "female": [...]}``.  ``prices`` is positional: slot 0 Hanging, 1
Pressing, 2 Express, 3 Washing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

ITEM = T.StructType([T.StructField("name", T.StringType()),
                     T.StructField("base", T.DecimalType(10, 2)),
                     T.StructField("prices", T.ArrayType(T.DecimalType(10, 2)))])
TIER = T.StructType([T.StructField("threshold", T.IntegerType()),
                     T.StructField("discountPct", T.DecimalType(5, 2)),
                     T.StructField("label", T.StringType())])
DOCUMENT = T.StructType([T.StructField("bulkDiscounts", T.ArrayType(TIER)),
                         T.StructField("male", T.ArrayType(ITEM)),
                         T.StructField("female", T.ArrayType(ITEM))])

SECTIONS = ("male", "female")


def _usable(doc):
    return F.json_object_keys(doc).isNotNull()


def read_pricelist(spark: SparkSession, docs: DataFrame,
                   fallback_path: str | None = None) -> DataFrame:
    """One row ``doc`` (struct of DOCUMENT) from row 1, else from the file.

    The choice is made inside the plan: both candidates are unioned with a
    priority and the best readable one is kept, so no driver round trip is
    needed.  When neither is readable the job fails with an error.
    """
    stored = (docs.filter(F.col("id") == 1)
              .select(F.col("data").alias("text"), F.lit(0).alias("priority")))
    candidates = stored
    if fallback_path:
        from_file = (spark.read.text(fallback_path, wholetext=True)
                     .select(F.col("value").alias("text"), F.lit(1).alias("priority")))
        candidates = candidates.unionByName(from_file)
    readable = candidates.filter(_usable(F.col("text")))
    best = readable.agg(F.min_by("text", "priority").alias("text"))
    doc = F.from_json(F.col("text"), DOCUMENT)
    return best.select(
        F.when(F.col("text").isNull(),
               F.raise_error(F.lit("no readable price list in the ledger or the fallback file")))
        .otherwise(doc).alias("doc"))
