"""Bring any legacy extract of a ledger table to the canonical schema.

Older deployments of the shop's database lack some columns (payment method,
staff contact details, line descriptions and piece counts), keep money as
floating point, booleans as 0/1 and timestamps as text.  ``conform_schema``
maps every such variant onto one schema so that all later jobs see the same
types: an absent column becomes null, 0/1 becomes false/true, a double becomes
``decimal(10,2)`` rounded half up, and both text forms of a timestamp
(``YYYY-MM-DD HH:MM:SS`` and ISO ``YYYY-MM-DDTHH:MM:SS.sssZ``) parse to the
same UTC instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledger_analytics.schemas import LEDGER_TABLES


TIMESTAMP_TEXT = r"^\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?$"


def _parse_timestamp_text(c: Column) -> Column:
    # Read without a zone, so that the session's own zone can't shift the time.
    text = F.regexp_replace(F.trim(c), "Z$", "")
    return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(T.TimestampNTZType()))


def _conform_column(c: Column, source: T.DataType, target: T.DataType) -> Column:
    if source == target:
        return c
    if isinstance(target, T.TimestampNTZType):
        if isinstance(source, T.StringType):
            return _parse_timestamp_text(c)
        if isinstance(source, T.TimestampType):
            return F.convert_timezone(F.lit("UTC"), c).cast(target)
        return c.cast(target)
    if isinstance(target, T.BooleanType):
        if isinstance(source, (T.IntegralType, T.DecimalType, T.FloatType, T.DoubleType)):
            return F.when(c.isNull(), None).otherwise(c != 0)
        if isinstance(source, T.StringType):
            low = F.lower(F.trim(c))
            return (F.when(low.isin("1", "true", "t"), True)
                    .when(low.isin("0", "false", "f"), False))
        return c.cast(target)
    if isinstance(target, T.DecimalType):
        if isinstance(source, (T.FloatType, T.DoubleType)):
            # Go through the shortest decimal text of the double so that 12.345
            # (stored as 12.3449999...) rounds half up to 12.35.
            exact = (c.cast("string")).try_cast(T.DecimalType(38, 10))
            return (F.round(exact, target.scale)).try_cast(target)
        return (c).try_cast(target)
    if isinstance(target, T.StringType):
        return c.cast(target)
    return (c).try_cast(target)


def conform_schema(df: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Return ``df`` with exactly the canonical columns of ``table`` and those in ``keep``.

    Columns the variant lacks are null; extra columns (such as a password
    hash) are dropped, so credentials never enter the ledger jobs.
    """
    target = LEDGER_TABLES[table]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        if field.name in present:
            col = _conform_column(F.col(field.name), present[field.name], field.dataType)
        else:
            col = F.lit(None).cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols, *keep)
