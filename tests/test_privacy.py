"""The pseudonymised copy: no personal text, yet the same results."""

import json
from collections import Counter

import feed_model as M
import pytest
from ledger_analytics.operators.pseudonyms import PERSONAL, code, pseudonymise_orders
from ledger_analytics.plans import changes, ingest, privacy, reports
from ledger_analytics.schemas import FEED_TABLES, LEDGER_TABLES
from ledger_analytics.sinks.snapshot import read_back
from pyspark.sql import functions as F

SECRET = "made up for the test"


@pytest.fixture(scope="module")
def copy(spark, sf_dir, tmp_path_factory):
    return privacy.pseudonymise(spark, sf_dir, str(tmp_path_factory.mktemp("copy") / "ledger"), SECRET)


def _personal_texts(path, read):
    """(kind, text) of every personal value of the tables and order bodies."""
    found = Counter((kind, row[column]) for table, columns in PERSONAL.items() for row in read(path, table)
                    for column, kind in columns.items())
    for row in read(path, "order_feed"):
        try:
            body = json.loads(row["body"])
        except ValueError:
            continue
        if isinstance(body, dict):
            found.update((kind, body.get(f"customer_{kind}")) for kind in ("name", "phone", "address"))
            found.update(("description", line.get("description")) for line in body.get("items") or [])
    return found


def test_codes_stand_for_texts_one_to_one(spark, sf_dir, copy):
    def read(path, table):
        return [r.asDict() for r in read_back(spark, path, table).collect()]

    old, new = _personal_texts(sf_dir, read), _personal_texts(copy, read)
    texts = {key: n for key, n in old.items() if key[1]}
    codes = {key: n for key, n in new.items() if key[1]}
    assert {key: n for key, n in old.items() if not key[1]} == {key: n for key, n in new.items() if not key[1]}
    want = spark.createDataFrame(list(texts), "kind string, text string").select("kind", "text", F.coalesce(*[
        F.when(F.col("kind") == kind, code(F.col("text"), kind, SECRET))
        for kind in ("name", "username", "phone", "address", "description")]).alias("code")).collect()
    assert {(r.kind, r.code): texts[r.kind, r.text] for r in want} == codes
    assert len(codes) == len(texts)
    assert all(len(c) == 20 and c.isalpha() for _, c in codes)

    # Everything else is as it was.
    for table in [*LEDGER_TABLES, *FEED_TABLES]:
        hidden = {*PERSONAL.get(table, {}), "body"}
        before, after = [Counter(tuple(v for k, v in sorted(row.items()) if k not in hidden) for row in read(path, table))
                         for path in (sf_dir, copy)]
        assert before == after, table


def test_bodies_keep_all_other_values(spark, sf_dir, copy):
    personal = {"customer_name", "customer_phone", "customer_address", "description"}
    fields = {*personal, "items", "payment_status", "payment_method"}

    def visible(text):
        try:
            body = json.loads(text)
        except ValueError:
            return ""
        if not isinstance(body, dict):
            return ""
        body = {k: v for k, v in body.items() if k in fields}
        for part in [body, *(body.get("items") or [])]:
            part.update({k: "code" for k in personal if part.get(k)})
        return body

    old = {r["seq"]: visible(r["body"]) for r in M.rows(sf_dir, "order_feed")}
    assert old == {r.seq: visible(r.body) for r in read_back(spark, copy, "order_feed").collect()}


def test_jobs_give_the_same_results_on_the_copy(spark, sf_dir, copy):
    def rows(df):
        return Counter(map(str, df.collect()))

    for job in (ingest.ingest_order_feed, reports.revenue_by_service, changes.apply_payment_updates):
        assert rows(job(spark, sf_dir)) == rows(job(spark, copy)), job
    refused = [rows(ingest.validate_order_feed(spark, path).select("seq", "reason")) for path in (sf_dir, copy)]
    assert refused[0] == refused[1]
    staff = [rows(changes.apply_staff_changes(spark, path).drop("username", "full_name", "address", "phone"))
             for path in (sf_dir, copy)]
    assert staff[0] == staff[1]


def test_odd_bodies(spark):
    # Made-up requests.
    bodies = [None, "", "[]", '"Ada"', '{"customer_name":"Ada"', "{}", '{"customer_name":null,"note":"call Ada"}',
              '{"customer_phone":801,"customer_address":5,"items":"Ada"}',
              '{"customer_address":" ","items":["Ada",null,{"description":"","who":"Ada","quantity":"2.50"}]}']
    feed = spark.createDataFrame([(i, 7, b) for i, b in enumerate(bodies)], "seq long, staff_id long, body string")
    got = {r.seq: r.body for r in pseudonymise_orders(
        feed.withColumn("event_ts", F.lit("2026-03-01").cast("timestamp_ntz")), "s").collect()}
    phone, blank = spark.range(1).select(code(F.lit("801"), "phone", "s"), code(F.lit(" "), "address", "s")).first()
    assert [got[i] for i in range(5)] == [""] * 5
    assert [json.loads(got[i]) for i in range(5, 9)] == [
        {}, {"customer_name": None}, {"customer_phone": phone, "customer_address": None, "items": None},
        {"customer_address": blank, "items": [None, None, {"description": "", "quantity": "2.50"}]}]
