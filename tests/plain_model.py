"""A plain-Python model of the feed rules, row by row, for comparing with the Spark jobs.

It reads the tables with pyarrow, decodes with Python codecs, applies records
one at a time in feed order into dictionaries, and prices each article with
loops. It is only meant for small tables.
"""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

INT_RE = re.compile(r"^[+-]?[0-9]+$")
NUM_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
CODECS = {None: "latin-1", "latin-1": "latin-1", "iso-8859-1": "latin-1", "utf-8": "utf-8",
          "cp1251": "cp1251", "windows-1251": "cp1251"}


def strip_blanks(s):
    return s.strip(" ")


def parse_int(fields, i):
    if len(fields) <= i:
        return None
    t = strip_blanks(fields[i])
    return int(t) if INT_RE.match(t) else None


def parse_num(fields, i):
    if len(fields) <= i:
        return None
    t = strip_blanks(fields[i].replace(",", "."))
    if not NUM_RE.match(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def load(tables_dir):
    files = pq.read_table(f"{tables_dir}/feed_files.parquet").to_pylist()
    lines = pq.read_table(f"{tables_dir}/feed_lines.parquet").to_pylist()
    return files, lines


def decoded_lines(files, lines):
    reg = {f["feed_id"]: f for f in files}
    seen = {}
    for row in lines:
        seen[(row["feed_id"], row["line_no"])] = row["raw"]
    out = []
    for (fid, ln), raw in seen.items():
        f = reg[fid]
        label = f["encoding"].lower() if f["encoding"] else None
        text = raw.decode(CODECS[label], errors="ignore")
        if ln == 1 and text.startswith("﻿"):
            text = text[1:]
        text = text.rstrip("\r\n")
        out.append((f["supplier_id"], f["issued_at"], fid, ln, text))
    out.sort(key=lambda r: (r[1], r[2], r[3]))
    return out


def catalog(files, lines):
    articles, steps = {}, {}
    for supplier, _issued, _fid, _ln, text in decoded_lines(files, lines):
        if not text or text[0] not in "AZ":
            continue
        f = text.split(";")
        if text[0] == "A":
            if len(f) < 3:
                continue
            key = (supplier, f[2])
            name = f[3] if len(f) > 3 else ""
            unit = f[5] if len(f) > 5 and f[5] else None
            ptype = parse_int(f, 7)
            value = parse_num(f, 8)
            lst = value if ptype in (1, 9) else None
            pur = value if ptype == 2 else None
            a = articles.setdefault(key, {"name": "", "unit": None, "list_price": None, "purchase_price": None})
            if name:
                a["name"] = name
            if unit is not None:
                a["unit"] = unit
            if lst is not None:
                a["list_price"] = lst
            if pur is not None:
                a["purchase_price"] = pur
            a["raw_line"] = text
        else:
            if len(f) < 6:
                continue
            steps[(supplier, f[2], f[3])] = {
                "description": f[5],
                "price_kind": parse_int(f, 7),
                "sign": f[8] if len(f) > 8 else None,
                "base_price_type": parse_int(f, 9),
                "value": parse_num(f, 11),
                "min_quantity": parse_num(f, 14),
                "max_quantity": parse_num(f, 15),
                "raw_line": text,
            }
    return articles, steps


def ladder(steps, supplier, article_no):
    mine = [(code, s) for (sup, art, code), s in steps.items() if sup == supplier and art == article_no]
    return sorted(mine, key=lambda cs: (cs[1]["min_quantity"] is not None, cs[1]["min_quantity"] or 0.0, cs[0]))


def _eligible(lad, base):
    return [s for _c, s in lad if s["price_kind"] == 1 and s["base_price_type"] == base]


def _band(lad, base, q):
    for s in _eligible(lad, base):
        lo = s["min_quantity"] if s["min_quantity"] is not None else 0.0
        hi = s["max_quantity"] if s["max_quantity"] is not None else math.inf
        if lo <= q <= hi:
            return s["value"]
    return None


def _entry(lad, base):
    el = _eligible(lad, base)
    return el[0]["value"] if el else None


def price(article, lad, overhead, quantity, digits=2):
    def rnd(x):
        return None if x is None else round(x, digits) + 0.0

    q = 1.0 if quantity is None else quantity

    def resolve(base, own):
        for v in (_band(lad, base, q), own, _entry(lad, base)):
            if v is not None:
                return v
        return None

    lst = resolve(1, article["list_price"])
    pur = resolve(2, article["purchase_price"])
    disc = rnd((1 - pur / lst) * 100) if lst is not None and lst > 0 and pur not in (None, 0) else None
    calc = rnd(pur * (1 + overhead / 100)) if pur is not None else None
    sale = lst if lst is not None else calc
    mark = rnd((sale / calc - 1) * 100) if calc not in (None, 0) and sale is not None else None
    row = {
        "name": article["name"], "unit": article["unit"], "list_price": lst,
        "supplier_discount_pct": disc, "purchase_price": pur, "overhead_pct": overhead,
        "calculated_purchase_price": calc, "markup_pct": mark, "sale_price": sale,
    }
    positive = quantity is not None and quantity > 0
    row["quantity"] = quantity if positive else None
    for c, v in (("list_price", lst), ("purchase_price", pur), ("calculated_purchase_price", calc), ("sale_price", sale)):
        row[f"total_{c}"] = rnd(v * quantity) if positive and v is not None else None
    return row


def price_list(files, lines, overhead=12.5, quantity=20.0):
    articles, steps = catalog(files, lines)
    by_article = {}
    for (sup, art, code), s in steps.items():
        by_article.setdefault((sup, art), []).append((code, s))
    out = {}
    for key, a in articles.items():
        lad = sorted(by_article.get(key, []), key=lambda cs: (cs[1]["min_quantity"] is not None, cs[1]["min_quantity"] or 0.0, cs[0]))
        out[key] = price(a, lad, overhead, quantity)
    return out
