"""Account statements: what each customer was charged and paid, with a running balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledger_analytics.operators.sequence import running_sums
from ledger_analytics.operators.updates import PAYMENT_STATUSES
from ledger_analytics.session import stored


def account_entries(customers: DataFrame, sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Every charge, payment and reversal of the sales whose customer is known.

    A sale is charged when made, and paid at once if it is recorded as paid.  Payment
    requests then count in seq order, and only where they turn the sale's state.
    ``step`` orders the entries of a sale that have the same time.
    """
    paid = F.coalesce(F.col("payment_status") == "paid", F.lit(False))
    known = stored(sales.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi").select(
        F.col("id").alias("sale_id"), "customer_id", "total_amount", "created_at",
        F.when(paid, F.coalesce("payment_date", "created_at")).alias("paid_at")), "charged-sales")

    def entry(ts, step, kind, amount):
        return F.struct(F.col(ts).alias("entry_ts"), F.lit(step).alias("step"), F.lit(kind).alias("kind"),
                        amount.cast("decimal(10,2)").alias("amount"))

    total = F.col("total_amount")
    recorded = known.select(
        "customer_id", "sale_id", F.lit(None).cast("bigint").alias("update_seq"),
        F.inline(F.array_compact(F.array(
            entry("created_at", 0, "charge", total),
            F.when(F.col("paid_at").isNotNull(), entry("paid_at", 1, "payment", -total))))))

    requests = updates.filter(F.col("payment_status").isin(*PAYMENT_STATUSES)).dropDuplicates(["seq"])
    in_order = Window.partitionBy("sale_id").orderBy("seq")
    now = F.col("payment_status") == "paid"
    turned = (requests.join(known, "sale_id")
              .withColumn("_was", F.coalesce(F.lag(now).over(in_order), F.col("paid_at").isNotNull()))
              .filter(now != F.col("_was"))
              .select("customer_id", "sale_id", F.col("seq").alias("update_seq"), F.col("event_ts").alias("entry_ts"),
                      F.lit(2).alias("step"), F.when(now, "payment").otherwise("reversal").alias("kind"),
                      F.when(now, -total).otherwise(total).cast("decimal(10,2)").alias("amount")))
    return recorded.unionByName(turned)


def account_statements(customers: DataFrame, sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Each customer's entries in time order, numbered from 1, with the balance after each."""
    entries = stored(account_entries(customers, sales, updates), "account-entries")
    return running_sums(entries, "customer_id", ["entry_ts", "sale_id", "step", "update_seq"],
                        {"position": F.lit(1).cast("bigint"), "balance": F.col("amount")}).select(
        "customer_id", "position", "entry_ts", "sale_id", "kind", "update_seq", "amount",
        F.col("balance").cast("decimal(20,2)").alias("balance"))
