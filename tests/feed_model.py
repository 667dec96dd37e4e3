"""Plain-Python models of the order-feed and price-list rules, row by row.

They read the Parquet files directly and follow each written rule literally,
so the Spark operators can be checked against an independent implementation.
"""

from __future__ import annotations

import decimal
import json
import os
import re

import pyarrow.parquet as pq

D = decimal.Decimal
SERVICES = ["Hanging", "Pressing", "Express", "Washing"]
PATTERN = re.compile(r"^\[([^\]]*)\] (.*) \(([^()]*)\)$", re.S)


def rows(path, name):
    return pq.read_table(os.path.join(path, f"{name}.parquet")).to_pylist()


def number(v):
    """A JSON number or numeric string as Decimal, else None."""
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return D(repr(v)) if isinstance(v, float) else D(v)
    if isinstance(v, str):
        try:
            x = D(v.strip())
        except decimal.InvalidOperation:
            return None
        return x if x.is_finite() else None
    return None


def q(x, places):
    return x.quantize(D(1).scaleb(-places), rounding=decimal.ROUND_HALF_UP)


def document(path):
    docs = [r for r in rows(path, "pricelist_docs") if r["id"] == 1]
    return json.loads(docs[0]["data"])


def flat(doc):
    out = []
    for sec in ("male", "female"):
        for pos, it in enumerate(doc.get(sec) or []):
            prices = it.get("prices") or []
            slots = [number(prices[i]) if i < len(prices) else None for i in range(4)]
            out.append((sec, pos, it.get("name"), number(it.get("base")), *slots, None, None))
    for pos, t in enumerate(doc.get("bulkDiscounts") or []):
        out.append(("tiers", pos, t.get("label"), None, None, None, None, None,
                    t.get("threshold"), number(t.get("discountPct"))))
    return out


def effective(doc):
    book = {}
    for sec, _, name, base, *rest in flat(doc):
        if sec == "tiers":
            continue
        for i in range(4):
            price = rest[i] if rest[i] is not None else base
            if price is not None and price > 0:
                book[(sec, name, i)] = price
    return book


def tier_for(doc, pieces):
    best = None
    for pos, t in enumerate(doc.get("bulkDiscounts") or []):
        th = t.get("threshold")
        if th is not None and th <= pieces and (best is None or th > best[0]):
            best = (th, pos, number(t.get("discountPct")), t.get("label"))
    return (D(0), "") if best is None else (best[2], best[3])


def baskets(path):
    seen = {}
    for r in rows(path, "order_feed"):
        seen.setdefault(r["seq"], r)
    out = {}
    for seq, r in seen.items():
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body.get("items"), list):
            out[seq] = body["items"]
    return out


def pieces_of(lines):
    total = 0
    for x in lines:
        n = number(x.get("total_pieces")) if isinstance(x, dict) else None
        total += int(n) if n is not None else 0
    return total


def parse_label(x):
    label = x.get("item_type") if isinstance(x, dict) else None
    if not isinstance(label, str):
        return None
    m = PATTERN.match(label)
    if not m or m.group(3) not in SERVICES:
        return None
    return m.group(1).lower(), m.group(2), SERVICES.index(m.group(3))


def quotes(path):
    doc = document(path)
    book = effective(doc)
    out = {}
    for seq, lines in baskets(path).items():
        raw = D(0)
        for x in lines:
            key = parse_label(x)
            if key is None or key not in book:
                continue
            qty = number(x.get("quantity"))
            raw += book[key] * (int(q(qty, 4)) if qty is not None else 0)
        pieces = pieces_of(lines)
        pct, label = tier_for(doc, pieces)
        disc = raw * pct / 100
        out[seq] = (raw, pieces, pct, label, disc, raw - disc)
    return out


def priced_lines(path):
    doc = document(path)
    book = effective(doc)
    out = {}
    for seq, lines in baskets(path).items():
        pct, _ = tier_for(doc, pieces_of(lines))
        for n, x in enumerate(lines, 1):
            key = parse_label(x)
            if key is None or key not in book:
                continue
            d = book[key] * (100 - pct) / 100
            qty = number(x.get("quantity"))
            qty = q(qty, 1) if qty is not None else None
            qty = qty if qty else D(1)
            pieces = number(x.get("total_pieces"))
            pieces = int(q(pieces, 4)) if pieces is not None else 0
            desc = x.get("description")
            desc = desc.strip() if isinstance(desc, str) else desc
            sub = number(x.get("subtotal"))
            out[(seq, n)] = dict(
                service_id=key[2] + 1,
                item_type=f"[{key[0].upper()}] {key[1]} ({SERVICES[key[2]]})",
                quantity=qty, total_pieces=pieces or 1, unit_price=q(d, 2),
                subtotal=q(d * qty, 2), description=desc or None,
                submitted=q(sub, 2) if sub is not None else None)
    return out


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


def _integral(v):
    n = number(v)
    return int(n) if n is not None and n == int(n) else None


def validated(path):
    """seq -> (row, body, reason) for every distinct request."""
    services = {r["id"] for r in rows(path, "service_catalog")}
    staff = {r["id"] for r in rows(path, "staff_users")}
    first = {}
    for r in rows(path, "order_feed"):
        first.setdefault(r["seq"], r)
    out = {}
    for seq, r in first.items():
        try:
            body = json.loads(r["body"])
        except ValueError:
            body = None
        out[seq] = (r, body, _reason(r, body, services, staff))
    return out


def _reason(r, body, services, staff):
    if not isinstance(body, dict):
        return "malformed"
    for key in ("customer_name", "customer_phone"):
        if body.get(key) in (None, ""):
            return "missing_customer"
    items = body.get("items")
    if not isinstance(items, list) or not items:
        return "no_items"
    for x in items:
        if not isinstance(x, dict):
            return "bad_line"
        if any(x.get(k) is None for k in ("service_id", "item_type", "quantity", "unit_price",
                                          "subtotal")):
            return "bad_line"
        if any(number(x.get(k)) is None for k in ("quantity", "unit_price", "subtotal")):
            return "bad_line"
        sid = _integral(x.get("service_id"))
        if sid is None or sid not in services:
            return "bad_line"
    if "payment_status" in body and body["payment_status"] is not None \
            and body["payment_status"] not in ("paid", "unpaid"):
        return "bad_status"
    if r["staff_id"] not in staff:
        return "unknown_staff"
    return None


def accepted_requests(path):
    return sorted(((seq, r, b) for seq, (r, b, why) in validated(path).items() if why is None),
                  key=lambda t: t[0])


def upserted(path):
    """phone -> (id, name, address, created_at) after the accepted requests."""
    customers = {}
    for c in rows(path, "customers"):
        customers.setdefault(c["phone"], [c["id"], c["name"], c["address"], c["created_at"]])
    next_id = max([c["id"] for c in rows(path, "customers")] or [0])
    for seq, r, b in accepted_requests(path):
        phone = _text(b["customer_phone"])
        if phone not in customers:
            next_id += 1
            customers[phone] = [next_id, None, None, r["event_ts"]]
        customers[phone][1] = _text(b["customer_name"])
        address = b.get("customer_address")
        if isinstance(address, str) and address != "":
            customers[phone][2] = address
    return customers


def ingested(path):
    """(sales by seq, lines by (seq, line_no)) the feed appends."""
    customers = upserted(path)
    by_phone = {}
    for c in rows(path, "customers"):
        by_phone[c["phone"]] = min(by_phone.get(c["phone"], c["id"]), c["id"])
    sale_id = max([s["id"] for s in rows(path, "sale_headers")] or [0])
    item_id = max([i["id"] for i in rows(path, "sale_items")] or [0])
    sales, lines = {}, {}
    for seq, r, b in accepted_requests(path):
        sale_id += 1
        phone = _text(b["customer_phone"])
        status = _text(b.get("payment_status"))
        method = _text(b.get("payment_method"))
        total = sum((number(x["subtotal"]) for x in b["items"]), D(0))
        sales[seq] = dict(
            sale_id=sale_id, customer_id=by_phone.get(phone, customers[phone][0]),
            staff_id=r["staff_id"], total_amount=q(total, 2), payment_status=status,
            payment_date=r["event_ts"] if status == "paid" else None,
            payment_method=method or None, created_at=r["event_ts"],
            line_count=len(b["items"]))
        for n, x in enumerate(b["items"], 1):
            item_id += 1
            pieces = number(x.get("total_pieces"))
            pieces = int(pieces) if pieces is not None else 0
            desc = _text(x.get("description"))
            lines[(seq, n)] = dict(
                item_id=item_id, sale_id=sale_id, service_id=_integral(x["service_id"]),
                item_type=_text(x["item_type"]), quantity=q(number(x["quantity"]), 1),
                total_pieces=pieces or 1, unit_price=q(number(x["unit_price"]), 2),
                subtotal=q(number(x["subtotal"]), 2), description=desc or None)
    return sales, lines


def sales_after_payments(path):
    """id -> sale row after the order feed and then the payment updates."""
    sales = {s["id"]: dict(s) for s in rows(path, "sale_headers")}
    new, _ = ingested(path)
    for seq, s in new.items():
        sales[s["sale_id"]] = dict(
            id=s["sale_id"], customer_id=s["customer_id"], staff_id=s["staff_id"],
            total_amount=s["total_amount"], payment_status=s["payment_status"],
            payment_date=s["payment_date"], payment_method=s["payment_method"],
            created_at=s["created_at"], updated_at=s["created_at"])
    seen = {}
    for u in rows(path, "payment_updates"):
        seen.setdefault(u["seq"], u)
    for seq in sorted(seen):
        u = seen[seq]
        if u["payment_status"] in ("paid", "unpaid") and u["sale_id"] in sales:
            s = sales[u["sale_id"]]
            s.update(payment_status=u["payment_status"],
                     payment_date=u["event_ts"] if u["payment_status"] == "paid" else None,
                     payment_method=u["payment_method"] or None, updated_at=u["event_ts"])
    return sales


STAFF_ROLES = ("admin", "staff")


def _present(value) -> bool:
    return value is not None and not (isinstance(value, float) and value != value) and value != ""


def _value(value):
    return None if value is None or (isinstance(value, float) and value != value) else value


def fold_changes(users: list[dict], changes: list[dict]) -> tuple[dict, list[tuple]]:
    """Apply ``changes`` to ``users`` one at a time; return users by id and
    refused (seq, reason) pairs."""
    table = {u["id"]: dict(u) for u in users}
    next_id = max(table, default=0)
    refused = []

    def taken(name, by=None):
        return any(u["username"] == name and uid != by for uid, u in table.items())

    for c in sorted(changes, key=lambda c: c["seq"]):
        admin = c["actor_role"] == "admin"
        op, ts = c["op"], c["event_ts"]
        target = _value(c["id"])
        if op == "create":
            if not admin:
                reason = "not_admin"
            elif not _present(c["username"]) or not _present(c["full_name"]):
                reason = "missing_field"
            elif c["role"] not in STAFF_ROLES:
                reason = "bad_role"
            elif taken(c["username"]):
                reason = "username_taken"
            else:
                next_id += 1
                table[next_id] = dict(
                    id=next_id, username=c["username"], full_name=c["full_name"],
                    role=c["role"], address=_value(c["address"]) if c["has_address"] else None,
                    phone=_value(c["phone"]) if c["has_phone"] else None, is_active=True,
                    created_at=ts, updated_at=ts)
                continue
        elif op == "update":
            if target is None or target not in table:
                reason = "unknown_id"
            elif not admin and c["actor_id"] != target:
                reason = "not_authorized"
            else:
                patch = {}
                if _present(c["username"]):
                    patch["username"] = c["username"]
                if _present(c["full_name"]):
                    patch["full_name"] = c["full_name"]
                if _present(c["role"]) and admin:
                    patch["role"] = c["role"]
                if c["has_address"]:
                    patch["address"] = _value(c["address"])
                if c["has_phone"]:
                    patch["phone"] = _value(c["phone"])
                if not patch:
                    reason = "empty_update"
                elif "role" in patch and patch["role"] not in STAFF_ROLES:
                    reason = "bad_role"
                elif "username" in patch and taken(patch["username"], by=target):
                    reason = "username_taken"
                else:
                    table[target].update(patch, updated_at=ts)
                    continue
        elif op == "delete":
            if not admin:
                reason = "not_admin"
            elif target is None or target not in table:
                reason = "unknown_id"
            else:
                table[target].update(is_active=False, updated_at=ts)
                continue
        else:
            reason = "unknown_op"
        refused.append((c["seq"], reason))
    return table, refused
