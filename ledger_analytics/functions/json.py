"""Reading fields of loosely typed JSON documents held as VARIANT values.

Requests arrive as raw JSON text in which fields may be absent or null, values
may be strings or numbers, and whole bodies may be truncated.
``document`` turns each body into a VARIANT once (null when it is not one JSON
value and nothing else); the other helpers read one field with its JSON type in
view, all inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession, functions as F


def document(spark: SparkSession, body: Column) -> Column:
    """``body`` as a VARIANT if the whole text is one JSON value, else null.

    Spark's parser stops after the first value and ignores what follows.  So the
    body is read as the first element of a list whose second and last element is the
    body's own hash: only a body that ends with its value lets that be found.
    Of a key given twice the last value counts, which is a setting of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    end = F.xxhash64(body)
    both = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), end.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == end, F.try_variant_get(both, "$[0]", "variant"))


def field(v: Column, name: str) -> Column:
    """The sub-value at key ``name`` (SQL null when the key is absent)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def json_type(sub: Column) -> Column:
    """JSON type name of a sub-value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, OBJECT<...>, ARRAY<...> or VOID for JSON null."""
    return F.schema_of_variant(sub)


def is_given(sub: Column) -> Column:
    """The key is present and not JSON null."""
    return sub.isNotNull() & ~F.is_variant_null(sub)


def is_string(sub: Column) -> Column:
    return F.coalesce(json_type(sub) == "STRING", F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def text(sub: Column) -> Column:
    """The value as text (numbers as their text); null when absent or null."""
    return F.when(is_given(sub), F.try_variant_get(sub, "$", "string"))
