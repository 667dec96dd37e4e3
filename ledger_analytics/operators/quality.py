"""Ledger constraint checks: the keys, references, not-null rules, enums and
text lengths the operational database declares but Parquet does not enforce.

Per-row rules (not-null, enum, length) are evaluated together in one scan of
each table; keys and uniqueness are grouped counts and references are anti
joins.  The violations of all rules are stacked into one table of
(table_name, rule, column_name, row_key).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from ledger_analytics.sources.ledger import Ledger

NOT_NULL = {
    "staff_users": ["username", "full_name", "role"],
    "service_catalog": ["name", "base_price"],
    "customers": ["name", "phone"],
    "sale_headers": ["customer_id", "staff_id", "total_amount"],
    "sale_items": ["sale_id", "service_id", "item_type", "quantity", "unit_price", "subtotal"],
}

# Longest text, in characters, each column may hold.
MAX_LENGTH = {
    ("staff_users", "username"): 50,
    ("staff_users", "full_name"): 100,
    ("service_catalog", "name"): 50,
    ("customers", "name"): 100,
    ("customers", "phone"): 20,
    ("customers", "address"): 255,
    ("sale_items", "item_type"): 100,
}

UNIQUE = [("customers", "phone"), ("staff_users", "username")]

FOREIGN_KEYS = [
    ("sale_headers", "customer_id", "customers"),
    ("sale_headers", "staff_id", "staff_users"),
    ("sale_items", "sale_id", "sale_headers"),
    ("sale_items", "service_id", "service_catalog"),
]

ENUMS = {("staff_users", "role"): ("admin", "staff"),
         ("sale_headers", "payment_status"): ("paid", "unpaid")}


def _tables(ledger: Ledger) -> dict[str, DataFrame]:
    return {"staff_users": ledger.users, "service_catalog": ledger.services,
            "customers": ledger.customers, "sale_headers": ledger.sales,
            "sale_items": ledger.items}


def _rows(df: DataFrame, table: str, rule: str, column: str, key) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"), key.cast("string").alias("row_key"))


def _row_rules(name: str) -> list[tuple[str, str, object]]:
    """(rule, column, violated-predicate) for the per-row rules of a table."""
    rules = [("not_null", column, F.col(column).isNull()) for column in ["id", *NOT_NULL[name]]]
    rules += [("enum", column, F.col(column).isNotNull() & ~F.col(column).isin(*allowed))
              for (table, column), allowed in ENUMS.items() if table == name]
    rules += [("length", column, F.length(column) > limit)
              for (table, column), limit in MAX_LENGTH.items() if table == name]
    return rules


def check_constraints(ledger: Ledger) -> DataFrame:
    """Violations of all rules; per-row rules take one scan per table."""
    tables = _tables(ledger)
    parts = []
    for name, df in tables.items():
        hits = F.array(*[F.when(violated, F.struct(F.lit(rule).alias("rule"),
                                                   F.lit(column).alias("column_name")))
                         for rule, column, violated in _row_rules(name)])
        per_row = (df.select("id", F.explode(F.array_compact(hits)).alias("v"))
                   .select(F.lit(name).alias("table_name"), "v.rule", "v.column_name",
                           F.col("id").cast("string").alias("row_key")))
        parts.append(per_row)
        repeated = (df.filter(F.col("id").isNotNull()).groupBy("id").count()
                    .filter(F.col("count") > 1))
        parts.append(_rows(repeated, name, "primary_key", "id", F.col("id")))
    for name, column in UNIQUE:
        repeated = (tables[name].filter(F.col(column).isNotNull()).groupBy(column).count()
                    .filter(F.col("count") > 1))
        parts.append(_rows(repeated, name, "unique", column, F.col(column)))
    for name, column, parent in FOREIGN_KEYS:
        keys = tables[parent].select(F.col("id").alias(column))
        orphans = tables[name].filter(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(_rows(orphans, name, "foreign_key", column, F.col("id")))
    return reduce(DataFrame.unionByName, parts)


def _sql() -> str:
    parts = []
    for name in NOT_NULL:
        parts.append(f"SELECT '{name}', 'primary_key', 'id', CAST(id AS VARCHAR) FROM {name} "
                     f"WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1")
        for column in ["id", *NOT_NULL[name]]:
            parts.append(f"SELECT '{name}', 'not_null', '{column}', CAST(id AS VARCHAR) "
                         f"FROM {name} WHERE {column} IS NULL")
    for name, column in UNIQUE:
        parts.append(f"SELECT '{name}', 'unique', '{column}', {column} FROM {name} "
                     f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING COUNT(*) > 1")
    for name, column, parent in FOREIGN_KEYS:
        parts.append(f"SELECT '{name}', 'foreign_key', '{column}', CAST(id AS VARCHAR) "
                     f"FROM {name} t WHERE {column} IS NOT NULL AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.id = t.{column})")
    for (name, column), allowed in ENUMS.items():
        values = ", ".join(f"'{v}'" for v in allowed)
        parts.append(f"SELECT '{name}', 'enum', '{column}', CAST(id AS VARCHAR) FROM {name} "
                     f"WHERE {column} IS NOT NULL AND {column} NOT IN ({values})")
    for (name, column), limit in MAX_LENGTH.items():
        parts.append(f"SELECT '{name}', 'length', '{column}', CAST(id AS VARCHAR) FROM {name} "
                     f"WHERE length({column}) > {limit}")
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB dialect) listing every constraint violation.
LEDGER_CONSTRAINT_VIOLATIONS_SQL = _sql()
