"""Constraint checks and exports: SQL agreement, file layout and round trips."""

import glob

from compare import assert_same, duck_for, spark_rows
from ledger_analytics.operators import details as D
from ledger_analytics.operators.quality import LEDGER_CONSTRAINT_VIOLATIONS_SQL
from ledger_analytics.plans import quality as P
from ledger_analytics.sinks.exports import CSV_HEADER, SALES_CSV_2025_SQL
from ledger_analytics.sources.ledger import load_ledger


def test_constraints_match_sql(spark, sf_dir, duck):
    assert_same(P.check_ledger_constraints(spark, sf_dir), duck, LEDGER_CONSTRAINT_VIOLATIONS_SQL)


def test_constraints_on_odd_rows(spark, odd_dir):
    got = P.check_ledger_constraints(spark, odd_dir)
    assert_same(got, duck_for(odd_dir), LEDGER_CONSTRAINT_VIOLATIONS_SQL)


def test_csv_lines_match_sql(spark, sf_dir, duck, tmp_path):
    out = str(tmp_path / "csv")
    got = P.export_yearly_sales_csv(spark, sf_dir, out=out)
    assert_same(got, duck, SALES_CSV_2025_SQL, ordered=True)
    files = sorted(glob.glob(f"{out}/part-*.txt"))
    text = "".join(open(f, encoding="utf-8").read() for f in files)
    assert text.startswith(CSV_HEADER + "\n")
    assert all(open(f, encoding="utf-8").read().endswith("\n") for f in files)
    lines = text.splitlines()[1:]
    assert lines == [r.line for r in got.collect()]


def test_csv_quoting(spark):
    # Made-up names and phones that need quoting.
    listing = spark.createDataFrame(
        [(1, None, None, 'Ade "Big" O', "080,1", None, None)],
        "id long, created_at timestamp_ntz, total_amount decimal(10,2), customer_name string, "
        "customer_phone string, staff_name string, payment_status string")
    from ledger_analytics.sinks.exports import sales_csv_lines
    line = sales_csv_lines(listing).collect()[0].line
    assert line == '1,,"Ade ""Big"" O","080,1","",0.00,'


def test_json_round_trip(spark, sf_dir, tmp_path):
    back = P.export_sale_details_json(spark, sf_dir, out=str(tmp_path / "json"))
    original = D.sale_details(load_ledger(spark, sf_dir))
    assert back.schema.simpleString() == original.schema.simpleString()
    assert sorted(spark_rows(back), key=repr) == sorted(spark_rows(original), key=repr)
    text = open(sorted(glob.glob(str(tmp_path / "json" / "part-*.json")))[0]).read()
    assert '"payment_date":null' in text
