"""Change-feed merges equal applying each change one at a time in seq order."""

import decimal
import re

import pytest

import feed_model as M
from ledger_analytics.operators import updates
from ledger_analytics.plans import changes as P

D = decimal.Decimal


@pytest.fixture(scope="module", params=["sf", "odd"])
def where(request, sf_dir, odd_dir):
    return sf_dir if request.param == "sf" else odd_dir


def _by_seq(path, name):
    seen = {}
    for r in M.rows(path, name):
        seen.setdefault(r["seq"], r)
    return [seen[k] for k in sorted(seen)]


def test_payment_updates(spark, where):
    sales = {}
    for s in M.rows(where, "sale_headers"):
        sales.setdefault(s["id"], dict(s))
    for u in _by_seq(where, "payment_updates"):
        if u["payment_status"] in ("paid", "unpaid") and u["sale_id"] in sales:
            s = sales[u["sale_id"]]
            s["payment_status"] = u["payment_status"]
            s["payment_date"] = u["event_ts"] if u["payment_status"] == "paid" else None
            s["payment_method"] = u["payment_method"] or None
            s["updated_at"] = u["event_ts"]
    got = P.apply_payment_updates(spark, where).collect()
    assert len(got) == len(M.rows(where, "sale_headers"))
    for r in got:
        want = sales[r.id]
        if r.customer_id == want["customer_id"]:
            assert r.asDict() == want, r.id


def test_description_edits(spark, where):
    owner = {s["id"]: s["staff_id"] for s in M.rows(where, "sale_headers")}
    items = {i["id"]: dict(i) for i in M.rows(where, "sale_items")}
    for e in _by_seq(where, "item_edits"):
        item = items.get(e["item_id"])
        if not e["has_description"] or item is None:
            continue
        if e["actor_role"] != "admin" and e["actor_id"] != owner.get(item["sale_id"]):
            continue
        item["description"] = e["description"]
    got = {r.id: r.description for r in P.apply_item_description_edits(spark, where).collect()}
    assert got == {k: v["description"] for k, v in items.items()}


def test_service_changes(spark, where):
    table = {s["id"]: dict(s) for s in M.rows(where, "service_catalog")}
    next_id = max(table)
    for c in _by_seq(where, "service_changes"):
        if c["op"] == "create":
            if c["name"] in (None, "") or c["base_price"] in (None, 0):
                continue
            next_id += 1
            table[next_id] = dict(id=next_id, name=c["name"], description=c["description"],
                                  base_price=c["base_price"], is_active=True,
                                  created_at=c["event_ts"], updated_at=c["event_ts"])
        elif c["op"] in ("update", "delete") and c["id"] in table:
            s = table[c["id"]]
            if c["op"] == "update":
                if c["name"] is None or c["base_price"] is None:
                    continue
                s.update(name=c["name"], description=c["description"],
                         base_price=c["base_price"])
            else:
                s["is_active"] = False
            s["updated_at"] = c["event_ts"]
    got = {r.id: r.asDict() for r in P.apply_service_changes(spark, where).collect()}
    assert got == table


def test_staff_changes(spark, where):
    users = M.rows(where, "staff_users")
    want, _ = M.fold_changes(users, _by_seq(where, "staff_changes"))
    got = {r.id: r.asDict() for r in P.apply_staff_changes(spark, where).collect()}
    assert got == want


def _ts(day):
    import datetime as dt
    return dt.datetime(2026, 3, 31) + dt.timedelta(days=day)


def _change(seq, op, id=None, actor=1, by="admin", **kw):
    base = dict(seq=seq, event_ts=_ts(seq), op=op, id=id, actor_id=actor, actor_role=by,
                username=None, full_name=None, role=None, has_address=False, address=None,
                has_phone=False, phone=None)
    base.update(kw)
    return base


def _staff_case():
    # Made-up staff accounts and change requests for the test.
    users = [dict(id=1, username="ada", full_name="Ada", role="admin", address=None, phone=None,
                  is_active=True, created_at=_ts(1), updated_at=_ts(1)),
             dict(id=2, username="bo", full_name="Bo", role="staff", address="x", phone=None,
                  is_active=None, created_at=_ts(1), updated_at=_ts(1))]
    changes = [
        _change(2, "update", 2, actor=2, by="staff", username="ada"),      # name taken
        _change(3, "update", 1, username="ada2"),                          # frees "ada"
        _change(4, "update", 2, actor=2, by="staff", username="ada"),      # now free
        _change(5, "create", username="ada2", full_name="C", role="staff"),  # taken by 1
        _change(6, "create", username="cy", full_name="Cy", role="staff"),   # gets id 3
        _change(7, "update", 3, actor=3, by="staff", full_name="Cyd", role="admin"),
        _change(8, "update", 2, actor=2, by="staff"),                      # empty patch
        _change(9, "update", 2, has_address=True, address=None),           # address to null
        _change(10, "delete", 3, actor=3, by="staff"),                     # not an admin
        _change(11, "delete", 3),
        _change(12, "update", 9),                                          # unknown id
        _change(13, "update", 2, role="boss"),                             # bad role
        _change(14, "update", 3, username="ada2"),                         # held by 1
        _change(15, "update", 1, username="ada3"),                         # frees "ada2"
        _change(16, "update", 3, username="ada2"),                         # now free
        _change(17, "create", username="ada3", full_name="D", role="staff"),  # taken
    ]
    return users, changes


def test_staff_fold_rules():
    users, changes = _staff_case()
    table, refused = M.fold_changes(users, changes)
    assert dict(refused) == {2: "username_taken", 5: "username_taken", 8: "empty_update",
                             10: "not_admin", 12: "unknown_id", 13: "bad_role",
                             14: "username_taken", 17: "username_taken"}
    assert table[1]["username"] == "ada3" and table[2]["username"] == "ada"
    assert table[3]["full_name"] == "Cyd" and table[3]["role"] == "staff"
    assert table[3]["is_active"] is False
    assert table[2]["address"] is None and table[2]["updated_at"] == _ts(9)
    assert table[3]["username"] == "ada2"


def test_staff_changes_match_in_order_model(spark):
    from ledger_analytics.operators.staff import apply_staff_changes
    from ledger_analytics.schemas import STAFF_CHANGES, USERS
    users, changes = _staff_case()
    want, refused = M.fold_changes(users, changes)
    got, rejects = apply_staff_changes(spark.createDataFrame(users, USERS),
                                       spark.createDataFrame(changes, STAFF_CHANGES))
    assert {r.id: r.asDict() for r in got.collect()} == want
    assert {r.seq: r.reason for r in rejects.collect()} == dict(refused)


def _parse_float(text):
    m = re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", (text or "").strip())
    return D(m.group(0)) if m else None


def test_pricelist_changes(spark, where):
    doc = M.document(where)
    sections = {"male": [dict(x) for x in doc.get("male") or []],
                "female": [dict(x) for x in doc.get("female") or []],
                "tiers": [dict(x) for x in doc.get("bulkDiscounts") or []]}
    size = {k: len(v) for k, v in sections.items()}
    edits, deletes, adds = {}, set(), []
    for c in _by_seq(where, "pricelist_changes"):
        sec, pos = c["section"], c["position"]
        if sec not in sections:
            continue
        if c["op"] == "add":
            adds.append((sec, c["value"]))
        elif pos is None or not 0 <= pos < size[sec]:
            continue
        elif c["op"] == "delete":
            deletes.add((sec, pos))
        elif c["op"] == "edit":
            edits[(sec, pos, c["field"])] = c["value"]
    want = []
    for sec in ("male", "female", "tiers"):
        out = []
        for pos, e in enumerate(sections[sec]):
            if (sec, pos) in deletes:
                continue
            if sec == "tiers":
                row = [e.get("label"), None, None, None, None, None, e.get("threshold"),
                       M.number(e.get("discountPct"))]
                for f, v in [(f, edits.get((sec, pos, f))) for f in TIER_FIELDS]:
                    if (sec, pos, f) not in edits:
                        continue
                    if f == "label":
                        row[0] = v
                    elif f == "threshold":
                        n = _parse_float(v)
                        row[6] = int(n) if n is not None else 0
                    else:
                        n = _parse_float(v)
                        row[7] = M.q(n, 2) if n is not None else D(0)
            else:
                prices = e.get("prices") or []
                row = [e.get("name"), M.number(e.get("base")),
                       *[M.number(prices[i]) if i < len(prices) else None for i in range(4)],
                       None, None]
                for i, f in enumerate(("name", "base", "price0", "price1", "price2", "price3")):
                    if (sec, pos, f) in edits:
                        v = edits[(sec, pos, f)]
                        if f == "name":
                            row[0] = v
                        else:
                            n = _parse_float(v)
                            row[i] = M.q(n, 2) if n is not None else None
            out.append(row)
        for s, v in adds:
            if s == sec:
                out.append([v, None, None, None, None, None, 40, D(5)] if sec == "tiers" else
                           [v, D(1000), D(1200), D(800), D(1500), D(1000), None, None])
        want += [(sec, i, *r) for i, r in enumerate(out)]
    got = [tuple(r) for r in P.apply_pricelist_changes(spark, where).collect()]
    assert got == want


TIER_FIELDS = ("label", "threshold", "discountPct")


@pytest.mark.parametrize("block", [3, 1000])
def test_long_chain_of_staff_changes(spark, monkeypatch, block):
    """Each rename waits for the one before it, and new accounts rename themselves in turn."""
    # Made-up staff accounts and change requests for the test.
    from ledger_analytics.operators import staff
    from ledger_analytics.schemas import STAFF_CHANGES, USERS
    monkeypatch.setattr(staff, "BLOCK", block)
    n = 200 if block == 1000 else 12
    users = [dict(id=i, username=f"u{i}", full_name="N", role="staff", address=None, phone=None, is_active=True,
                  created_at=_ts(1), updated_at=_ts(1)) for i in range(1, n + 1)]
    # Account 1 cannot take a held name, so no later account gets the name before its own.
    changes = [_change(i, "update", i, username=f"u{i - 1 or n}") for i in range(1, n + 1)]
    changes += [_change(n + 1, "update", n, username="free")]
    changes += [_change(n + 1 + i, "update", i, username=f"u{i - 1 or n}") for i in range(1, n)]
    changes += [_change(2 * n + 1, "create", username="new", full_name="New", role="staff"),
                _change(2 * n + 2, "update", n + 1, username="u1"), _change(2 * n + 3, "update", n + 1, username="new"),
                _change(2 * n + 4, "delete", n + 2), _change(2 * n + 5, "update", n + 1, username="newer"),
                _change(2 * n + 6, "create", username="new", full_name="Next", role="staff")]
    want, refused = M.fold_changes(users, changes)
    got, rejects = staff.apply_staff_changes(
        spark.createDataFrame(users, USERS), spark.createDataFrame(changes, STAFF_CHANGES))
    assert {r.id: r.asDict() for r in got.collect()} == want
    assert {r.seq: r.reason for r in rejects.collect()} == dict(refused)
    assert len(refused) >= n


def test_few_rows_are_looked_up_in_the_changes(spark):
    rows = spark.range(20_000).selectExpr("nullif(id, 0) id", "id % 7 v")
    changed = [3, 64, 8191, 19_999]
    named, others = updates.split_by_ids(rows, spark.createDataFrame([(i,) for i in changed], "id long"))
    found = {r.id for r in named.collect()}
    assert found >= set(changed) and len(found) < 100
    assert named.unionByName(others).exceptAll(rows).isEmpty() and named.count() + others.count() == 20_000
