"""Pricing operators agree with a row-by-row Python model of the pricing rules."""

import decimal

import pytest

import feed_model as M
from ledger_analytics.plans import pricing as P
from ledger_analytics.sources.pricelist import read_pricelist
from ledger_analytics.operators import pricing as PR

D = decimal.Decimal


@pytest.fixture(scope="module", params=["sf", "odd"])
def where(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def test_flatten(spark, where):
    got = [tuple(r) for r in P.flatten_pricelist(spark, where).collect()]
    assert got == M.flat(M.document(where))


def test_effective_prices(spark, where):
    got = {(r.section, r.item_name, r.service_index): r.price
           for r in P.effective_prices(spark, where).collect()}
    assert got == M.effective(M.document(where))


def test_bulk_discount(spark, where):
    doc = M.document(where)
    want = {seq: (M.pieces_of(lines), *M.tier_for(doc, M.pieces_of(lines)))
            for seq, lines in M.baskets(where).items()}
    got = {r.seq: (r.pieces, r.discount_pct, r.label)
           for r in P.bulk_discount_for_orders(spark, where).collect()}
    assert got == want


def test_quotes(spark, where):
    got = {r.seq: (r.raw_total, r.pieces, r.discount_pct, r.label, r.discount_amount,
                   r.final_total) for r in P.quote_feed_orders(spark, where).collect()}
    assert got == M.quotes(where)


def test_price_lines_and_repricing(spark, where):
    want = M.priced_lines(where)
    got = {(r.seq, r.line_no): r.asDict() for r in P.price_feed_lines(spark, where).collect()}
    assert set(got) == set(want)
    for key, row in got.items():
        model = want[key]
        for col in ("service_id", "item_type", "quantity", "total_pieces", "unit_price",
                    "subtotal", "description"):
            assert row[col] == model[col], (key, col, row[col], model[col])
    diffs = {(r.seq, r.line_no): r.difference for r in P.reprice_feed_orders(spark, where).collect()}
    assert diffs == {k: m["submitted"] - m["subtotal"] for k, m in want.items()
                     if m["submitted"] is not None and m["submitted"] != m["subtotal"]}


def test_fallback_file_used_when_row_missing(spark, sf_dir, tmp_path):
    docs = spark.read.parquet(f"{sf_dir}/pricelist_docs.parquet")
    text = docs.collect()[0].data
    file = tmp_path / "pricelist.json"
    file.write_text(text)
    empty = docs.filter("id = 2")
    flat = PR.flatten_pricelist(read_pricelist(spark, empty, str(file)))
    assert flat.count() == len(M.flat(M.document(sf_dir)))


def test_missing_everywhere_fails(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/pricelist_docs.parquet").filter("id = 2")
    with pytest.raises(Exception):
        PR.flatten_pricelist(read_pricelist(spark, docs, None)).collect()
