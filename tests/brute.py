"""Plain-Python versions of the statement rules, one statement at a time.

Written directly from the rule descriptions with loops and dicts, without
Spark, to cross-check the distributed operators on small tables.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

MONTHS = {m: i + 1 for i, m in enumerate(
    ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"])}
NUMERIC = re.compile(r"^(\d{1,2})([/-])(\d{1,2})\2(\d{4}|\d{2})$", re.ASCII)
NAMED = re.compile(r"^(\d{1,2})(?:\s+([A-Za-z]{3})\s+|-([A-Za-z]{3})-)(\d{4}|\d{2})$", re.ASCII)


def parse_date(text):
    if text is None:
        return None
    t = text.strip()
    m = NUMERIC.match(t)
    if m:
        d, mo, y = int(m.group(1)), int(m.group(3)), m.group(4)
    else:
        m = NAMED.match(t)
        if not m:
            return None
        d, mo, y = int(m.group(1)), MONTHS.get((m.group(2) or m.group(3)).lower()), m.group(4)
        if mo is None:
            return None
    year = int(y)
    if len(y) == 2:
        year += 1900 if year >= 69 else 2000
    try:
        return dt.date(year, mo, d)
    except ValueError:
        return None


def parse_amount(text) -> Decimal:
    s = "".join(ch for ch in (text or "") if ch in "0123456789.")
    if not s or not re.fullmatch(r"\d*\.?\d*", s) or not re.search(r"\d", s):
        return Decimal("0.00")
    return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


SIGNATURES = [("HDFC BANK", "HDFC"), ("HDFC", "HDFC"), ("CITY UNION BANK", "CUB"),
              ("INDIAN OVERSEAS BANK", "IOB"), ("PUNJAB NATIONAL BANK", "PNB"), ("STATE BANK OF INDIA", "SBI"),
              ("DEBIT(RS)", "IOB"), ("CREDIT(RS)", "IOB"), ("DATE(VALUE", "IOB"), ("DR AMOUNT", "PNB"),
              ("CR AMOUNT", "PNB"), ("TXN NO.", "PNB"), ("(CID:9)", "SBI"), ("ACCOUNT STATEMENT FROM", "SBI"),
              ("CITY UNION", "CUB")]


def detect_banks(page_rows):
    pages = defaultdict(list)
    for r in page_rows:
        pages[r["statement_id"]].append((r["page"], r["text"] or ""))
    out = {}
    for sid, ps in pages.items():
        text = " ".join(t for _, t in sorted(ps)[:2]).upper()
        out[sid] = next((code for sig, code in SIGNATURES if sig in text), "UNKNOWN")
    return out


def is_header(layout, w):
    t, x0, top = w["text"], w["x0"], w["top"]
    if layout == "HDFC":
        return t in ("Date", "Narration")
    if layout == "CUB":
        return t == "Date" and x0 < 50
    if layout == "IOB":
        return "Date" in t and x0 < 60 and top > 200
    return t == "Txn" and x0 < 60


def is_fallback(layout, w):
    t, x0, top = w["text"], w["x0"], w["top"]
    if layout == "HDFC":
        return top > 215 and x0 < 50 and parse_date(t) is not None
    if layout == "CUB":
        return top > 50 and 25 <= x0 < 103 and parse_date(t) is not None
    if layout == "SBI":
        return top > 30 and x0 < 95 and re.fullmatch(r"[0-9]{1,2}", t) is not None
    return False


def header_top(layout, words):
    for w in sorted(words, key=lambda w: w["word_idx"]):
        if is_header(layout, w):
            return w["top"]
    fb = [w["top"] for w in words if is_fallback(layout, w)]
    return min(fb) - 5 if fb else None


GAPS = {"CUB": 12.0, "IOB": 10.0, "SBI": 11.0}
MARKERS = {"HDFC": ["STATEMENTSUMMARY", "DRCOUNT", "CRCOUNT", "CLOSINGBAL", "GENERATEDON"],
           "IOB": ["AVAILABLEBALANCE", "COMPUTERGENERATEDSTATEMENT", "DOESNOTREQUIRE"],
           "SBI": ["OPENINGBALANCE", "CLOSINGBALANCE", "TOTALDEBIT", "TOTALCREDIT"]}
OUT = {"date": "date_text", "narration": "narration_text", "ref_no": "ref_text", "cheque": "ref_text",
       "value_date": "value_date_text", "debit": "debit_text", "credit": "credit_text", "balance": "balance_text"}


def tenth(top) -> Decimal:
    return Decimal(repr(top)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)


def assign_lines(layout, words):
    if layout == "HDFC":
        return {w["word_idx"]: round(w["top"] / 8.6) for w in words}
    ys = sorted({tenth(w["top"]) for w in words})
    line_of, line, prev = {}, 0, None
    for y in ys:
        if prev is None or y - prev > Decimal(str(GAPS[layout])):
            line += 1
        line_of[y] = line
        prev = y
    return {w["word_idx"]: line_of[tenth(w["top"])] for w in words}


def band(bands, layout, x0):
    for name, lo, hi in bands.get(layout, []):
        if lo <= x0 < hi:
            return name
    return None


def page_lines(layout, words, bands):
    """(header_top, {line: [words]}, cutoff, cells by line) of one page."""
    top = header_top(layout, words)
    if top is None:
        return None, {}, None, {}
    below = [w for w in words if w["top"] > top]
    lines_of = assign_lines(layout, below)
    lines = defaultdict(list)
    for w in below:
        lines[lines_of[w["word_idx"]]].append(w)
    cutoff = None
    for ln in sorted(lines):
        text = "".join(w["text"] for w in sorted(lines[ln], key=lambda w: (w["x0"], w["word_idx"]))).upper()
        if any(m in text for m in MARKERS.get(layout, [])):
            cutoff = ln
            break
    cells = {}
    for ln, ws in lines.items():
        if cutoff is not None and ln >= cutoff:
            continue
        banded = [(w, band(bands, layout, w["x0"])) for w in ws]
        banded = [(w, b) for w, b in banded if b is not None]
        if not banded:
            continue
        key = (lambda w: (w["x0"], w["word_idx"])) if layout == "HDFC" else (lambda w: (w["top"], w["x0"], w["word_idx"]))
        row = {k: "" for k in ["date_text", "narration_text", "ref_text", "value_date_text", "debit_text",
                               "credit_text", "balance_text"]}
        for b in set(b for _, b in banded):
            if b in OUT:
                row[OUT[b]] = " ".join(w["text"] for w in sorted([w for w, bb in banded if bb == b], key=key))
        dates = sorted([w for w, b in banded if b == "date"], key=lambda w: (w["top"], w["x0"], w["word_idx"]))
        row["iob_date"] = next((d for d in (parse_date(re.sub(r"^[()]+|[()]+$", "", w["text"])) for w in dates)
                                if d is not None), None)
        cells[ln] = row
    return top, lines, cutoff, cells


def build(words_rows, page_rows, layout_rows):
    """Everything the layout operators produce, per statement page."""
    banks = detect_banks(page_rows)
    bands = defaultdict(list)
    for r in layout_rows:
        bands[r["bank"]].append((r["column_name"], r["x_start"], r["x_end"]))
    pages = defaultdict(list)
    for w in words_rows:
        pages[(w["statement_id"], w["page"])].append(w)
    result = {}
    for (sid, page), ws in pages.items():
        bank = banks.get(sid, "UNKNOWN")
        layout = "HDFC" if bank == "UNKNOWN" else bank
        if layout == "PNB":
            continue
        result[(sid, page)] = (bank, layout) + page_lines(layout, ws, bands)
    return result, banks, bands


def transactions(built):
    """Transactions per statement, numbered by (page, line)."""
    per_statement = defaultdict(list)
    for (sid, page), (bank, layout, top, lines, cutoff, cells) in sorted(built.items()):
        opened = None
        for ln in sorted(cells):
            c = cells[ln]
            date = c["iob_date"] if layout == "IOB" else parse_date(c["date_text"])
            if date is not None:
                if layout == "CUB":
                    ref = c["ref_text"].replace("-", "").strip()
                    value = date
                elif layout == "IOB":
                    ref, value = c["ref_text"], date
                else:
                    ref, value = c["ref_text"], parse_date(c["value_date_text"]) or date
                opened = {"statement_id": sid, "bank": bank, "layout": layout, "page": page, "date": date,
                          "narration": c["narration_text"], "ref_no": ref, "value_date": value,
                          "debit": parse_amount(c["debit_text"]), "credit": parse_amount(c["credit_text"]),
                          "balance": parse_amount(c["balance_text"])}
                per_statement[sid].append(opened)
            elif opened is not None and layout in ("HDFC", "SBI"):
                if c["narration_text"] != "":
                    opened["narration"] += " " + c["narration_text"]
                fills = ["debit", "credit", "balance"] if layout == "HDFC" else ["balance"]
                for a in fills:
                    if opened[a] == 0:
                        opened[a] = parse_amount(c[f"{a}_text"])
        opened = None
    out = []
    for sid, rows in per_statement.items():
        for i, r in enumerate(rows, 1):
            out.append(dict(r, seq=i))
    return out


def pnb_transactions(cell_rows):
    per = defaultdict(list)
    for r in sorted(cell_rows, key=lambda r: (r["statement_id"], r["page"], r["table_idx"], r["row_idx"])):
        cells = r["cells"]
        if cells is None or len(cells) < 7:
            continue
        c = [(x if x is not None else "") for x in cells] + [""] * 8
        if "Txn" in c[0] and "No" in c[0]:
            continue
        date = parse_date(c[1].strip())
        if date is None:
            continue
        bal = re.sub(r"[^0-9,.]", "", c[7].replace("\n", " ")).rstrip(".")
        per[r["statement_id"]].append({"statement_id": r["statement_id"], "date": date,
                                       "narration": c[2].replace("\n", " ").strip(), "ref_no": c[0].strip(),
                                       "value_date": date, "debit": parse_amount(c[5]),
                                       "credit": parse_amount(c[6]), "balance": parse_amount(bal)})
    return [dict(r, seq=i) for sid, rows in per.items() for i, r in enumerate(rows, 1)]
