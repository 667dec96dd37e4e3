"""Display formats on made-up sales list rows."""

from pyspark.sql import functions as F

from ledger_analytics.operators.details import label_ledger


def _listing(spark):
    # Made-up sales list rows for the test.
    return spark.createDataFrame(
        [(1, "1234.50", "Ade", "0801", "paid", "pos"),
         (123456789, "1200.00", "", "0802", None, ""),
         (3, None, None, None, "", "transfer"),
         (4, "0.05", None, "", "unpaid", None)],
        "id long, total_amount string, customer_name string, customer_phone string, "
        "payment_status string, payment_method string").withColumn(
        "total_amount", F.col("total_amount").cast("decimal(10,2)"))


def test_admin_labels(spark):
    rows = {r.id: r for r in label_ledger(_listing(spark), "admin").collect()}
    assert (rows[1].customer_label, rows[1].amount_label, rows[1].status_label) == (
        "Ade", "NGN 1,234.5", "paid")
    assert (rows[123456789].customer_label, rows[123456789].amount_label) == ("0802", "NGN 1,200")
    assert (rows[3].customer_label, rows[3].amount_label, rows[3].status_label) == (
        "Walk-in", "NGN 0", "")
    assert rows[4].amount_label == "NGN 0.05"


def test_staff_and_history_labels(spark):
    rows = {r.id: r for r in label_ledger(_listing(spark), "staff").collect()}
    assert (rows[1].slip_no, rows[1].status_label) == ("#00000001", "paid (POS)")
    assert rows[123456789].slip_no == "#123456789"
    assert rows[123456789].status_label == "—"
    assert rows[3].status_label == "— (TRANSFER)"
    assert rows[123456789].customer_label == "Walk-in"
    history = {r.id: r.history_label for r in label_ledger(_listing(spark), "history").collect()}
    assert history == {1: "PAID", 123456789: "OWING", 3: "OWING", 4: "OWING"}
