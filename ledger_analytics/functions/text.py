"""Display formats: slip numbers, customer and status labels, money text, CSV fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def non_empty(c: Column) -> Column:
    """``c`` unless it is null or the empty string."""
    return F.when(c != "", c)


def slip_number(sale_id: Column) -> Column:
    """'#' and the id zero-padded to eight digits; longer ids in full."""
    return F.format_string("#%08d", sale_id)


def naira(amount: Column) -> Column:
    """'NGN 1,234.5': grouped thousands, at most three decimals, no trailing zeros."""
    return F.concat(F.lit("NGN "),
                    F.call_function("format_number",
                                    F.coalesce(amount, F.lit(0)).cast("decimal(20,3)"),
                                    F.lit("#,##0.###")))


def csv_quoted(c: Column) -> Column:
    """Always quoted, inner quotes doubled, null as an empty quoted field."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(c, F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))


def csv_field(c: Column) -> Column:
    """Bare unless it holds a comma, quote or line break; then quoted."""
    value = F.coalesce(c, F.lit(""))
    needs_quotes = value.rlike('[,"\\r\\n]')
    return F.when(needs_quotes, csv_quoted(value)).otherwise(value)


def iso_utc(moment: Column) -> Column:
    """A time without zone as ISO text in UTC with milliseconds.

    Built from its text form: formatting functions go through the session's time
    zone, where the hour may not exist.
    """
    text = moment.cast("string")
    return F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8), F.lit("."),
                    F.rpad(F.substring(text, 21, 3), 3, "0"), F.lit("Z"))


def day_and_time(moment: Column) -> Column:
    """A time without zone as dd/MM/yyyy HH:mm."""
    text = moment.cast("string")
    return F.concat(F.substring(text, 9, 2), F.lit("/"), F.substring(text, 6, 2), F.lit("/"),
                    F.substring(text, 1, 4), F.lit(" "), F.substring(text, 12, 5))
