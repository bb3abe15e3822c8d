"""Plain-Python versions of the report and warehouse rules.

Loops and dicts over raw rows, written from the rule descriptions, used to
cross-check the DataFrame operators on small tables. The daily fact and
history are simulated run by run, the way a scheduler would execute them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")
REPORT_UPI = re.compile(r"^UPI-([A-Z0-9 &']+?)(?:-[A-Z0-9@]{4,}|-[0-9]|$)", re.I)
REPORT_POS = re.compile(r"POS\s+([A-Z][A-Z0-9 &']+)", re.I)
REPORT_TRANSFER = re.compile(r"(?:NEFT|IMPS|RTGS)[-/: ]+\S+[-/: ]+([A-Z][A-Z0-9 ]+)", re.I)
WH_UPI = re.compile(r"^UPI-([A-Z0-9 &']+?)-")
WH_POS = re.compile(r"^POS\s+([A-Z][A-Z0-9 &']+)")
WH_TRANSFER = re.compile(r"^(?:NEFT|IMPS|RTGS)[-/ :]+\S+[-/ :]+([A-Z][A-Z0-9 ]+)")


def money(x) -> Decimal:
    return Decimal(repr(float(x))).quantize(CENT, rounding=ROUND_HALF_UP)


def title(s):
    if s is None:
        return None
    out, prev = [], False
    for ch in s:
        cased = ch.isupper() or ch.islower() or ch.istitle()
        out.append((ch.lower() if prev else ch.upper()) if cased else ch)
        prev = cased
    return "".join(out)


def merchant_report(narration: str) -> str:
    s = narration.strip()
    for p in (REPORT_UPI, REPORT_POS, REPORT_TRANSFER):
        m = p.search(s)
        if m:
            return title(m.group(1).strip())[:40]
    return s[:40]


def merchant_warehouse(narration):
    if narration is None:
        return None
    u = narration.upper()
    for p in (WH_UPI, WH_POS, WH_TRANSFER):
        m = p.search(u)
        if m:
            return title(m.group(1))
    return title(u)


def load_rules(rule_rows):
    rules = []
    for r in rule_rows:
        flag = (r["requires_credit"] or "").strip().lower() == "true"
        rules.append({"line_no": r["line_no"], "priority": r["priority"], "category": r["category"],
                      "keyword": r["keyword"].lower() if r["keyword"] is not None else None,
                      "requires_credit": flag})
    rules.sort(key=lambda r: (r["priority"] is None, r["priority"] or 0, r["line_no"]))
    for i, r in enumerate(rules, 1):
        r["rule_rank"] = i
    return rules


def matching(rules, narration, credit):
    text = (narration or "").lower()
    return [r for r in rules if r["keyword"] is not None and r["keyword"] in text
            and (not r["requires_credit"] or (credit or 0) > 0)]


def category(rules, narration, credit):
    hits = matching(rules, narration, credit)
    if hits:
        return hits[0]["category"]
    return "Other Income" if (credit or 0) > 0 else "Other Expense"


# ---- report path --------------------------------------------------------------

def enriched(raw, rules):
    first = {}
    for r in raw:
        s = r["statement_id"]
        first[s] = min(first.get(s, r["_loaded_at"]), r["_loaded_at"])
    rows = {}
    for r in raw:
        if r["_loaded_at"] != first[r["statement_id"]]:
            continue
        row = dict(r, narration=r["narration"] if r["narration"] is not None else "",
                   debit=r["debit"] if r["debit"] is not None else 0.0,
                   credit=r["credit"] if r["credit"] is not None else 0.0)
        rows[(row["statement_id"], row["seq"])] = row
    kept = {}
    for key in sorted(rows):
        r = rows[key]
        k = (r["statement_id"], r["txn_date"], r["narration"][:30], r["debit"], r["credit"])
        if k not in kept:
            kept[k] = r
    out = []
    for r in kept.values():
        out.append({"statement_id": r["statement_id"], "seq": r["seq"], "txn_date": r["txn_date"],
                    "narration": r["narration"], "ref_no": r["ref_no"], "value_date": r["value_date"],
                    "debit": money(r["debit"]), "credit": money(r["credit"]),
                    "balance": money(r["balance"]) if r["balance"] is not None else None,
                    "merchant": merchant_report(r["narration"]),
                    "category": category(rules, r["narration"], r["credit"]), "is_anomaly": False,
                    "bank_name": r["bank_name"]})
    return out


def by_statement(rows):
    g = defaultdict(list)
    for r in rows:
        g[r["statement_id"]].append(r)
    for v in g.values():
        v.sort(key=lambda r: (r["txn_date"], r["seq"]))
    return g


def debit_stats(rows):
    out = {}
    for s, rs in by_statement(rows).items():
        d = [float(r["debit"]) for r in rs if r["debit"] > 0]
        if d:
            mean = sum(d) / len(d)
            std = math.sqrt(sum((x - mean) ** 2 for x in d) / len(d))
        else:
            mean = std = 0.0
        out[s] = {"statement_id": s, "n_debits": len(d), "mean_debit": mean, "std_debit": std,
                  "threshold": mean + 2 * std}
    return out


def anomalies(rows):
    stats = debit_stats(rows)
    out = []
    for r in rows:
        st = stats[r["statement_id"]]
        if st["n_debits"] >= 3 and r["debit"] > 0 and float(r["debit"]) > st["threshold"]:
            out.append(dict(r, is_anomaly=True, mean_debit=st["mean_debit"]))
    return out


def category_order(rs):
    totals, first, counts = defaultdict(Decimal), {}, Counter()
    for r in rs:
        totals[r["category"]] += r["debit"] if r["debit"] != 0 else r["credit"]
        counts[r["category"]] += 1
        first.setdefault(r["category"], (r["txn_date"], r["seq"]))
    cats = sorted(totals, key=lambda c: (-totals[c], first[c]))
    return [(c, totals[c], counts[c]) for c in cats]


def top_merchants(rs):
    totals, first = defaultdict(Decimal), {}
    for r in rs:
        if r["debit"] > 0:
            totals[r["merchant"]] += r["debit"]
            first.setdefault(r["merchant"], (r["txn_date"], r["seq"]))
    ms = sorted(totals, key=lambda m: (-totals[m], first[m]))[:10]
    return [(i + 1, m, totals[m]) for i, m in enumerate(ms)]


def summaries(rows):
    out = {}
    flagged = Counter(r["statement_id"] for r in anomalies(rows))
    for s, rs in by_statement(rows).items():
        spend = sum((r["debit"] for r in rs if r["debit"] > 0), Decimal("0.00"))
        income = sum((r["credit"] for r in rs if r["credit"] > 0), Decimal("0.00"))
        out[s] = {"statement_id": s, "total_spend": spend, "total_income": income,
                  "net_cash_flow": income - spend, "transactions": len(rs), "anomalies": flagged[s],
                  "top_category": category_order(rs)[0][0]}
    return out


def reason(merchant, amount, date, mean, cat):
    ratio = float(amount) / mean
    merchant, cat = merchant or "", cat or ""
    return (f"{merchant} — Rs. {round(amount):,} on {date.strftime('%d %b %Y')}. This is {ratio:.1f}x your "
            f"average spend of Rs. {round(mean):,}. Category: {cat}.")


# ---- warehouse ------------------------------------------------------------------

def fmt_money(x):
    return "" if x is None else str(money(x))


def transaction_id(r):
    parts = [r["account_id"] or "", r["txn_date"].isoformat() if r["txn_date"] else "", r["narration"] or "",
             fmt_money(r["debit"]), fmt_money(r["credit"])]
    return hashlib.md5("|".join(parts).encode("utf-8")).hexdigest()


def dedupe_loads(raw):
    best = {}
    for r in raw:
        k = (r["account_id"], r["txn_date"], r["narration"], r["debit"], r["credit"], r["balance"])
        o = (r["_loaded_at"], r["statement_id"], r["seq"])
        if k not in best or o < best[k][0]:
            best[k] = (o, r)
    return [r for _, r in best.values()]


def staged(raw, rules):
    out = []
    for r in dedupe_loads(raw):
        narr = r["narration"].strip() if r["narration"] is not None else None
        ref = r["ref_no"].strip() if r["ref_no"] is not None else None
        credit = money(r["credit"] if r["credit"] is not None else 0.0)
        out.append({"transaction_id": transaction_id(r), "account_id": r["account_id"],
                    "statement_id": r["statement_id"], "seq": r["seq"], "_loaded_at": r["_loaded_at"],
                    "txn_date": r["txn_date"], "narration": narr, "ref_no": ref or None,
                    "debit_amount": money(r["debit"] if r["debit"] is not None else 0.0),
                    "credit_amount": credit,
                    "merchant": merchant_warehouse(r["narration"]),
                    "category": category(rules, narr, credit)})
    return out


def score(rows, stats_rows):
    by_acct = defaultdict(list)
    for r in stats_rows:
        if r["debit_amount"] > 0:
            by_acct[r["account_id"]].append(float(r["debit_amount"]))
    stats = {}
    for a, d in by_acct.items():
        mean = sum(d) / len(d)
        stats[a] = (mean, math.sqrt(sum((x - mean) ** 2 for x in d) / len(d)))
    out = []
    for r in rows:
        mean, std = stats.get(r["account_id"], (None, None))
        flag = mean is not None and r["debit_amount"] > 0 and float(r["debit_amount"]) > mean + 2 * std
        out.append(dict(r, is_anomaly=bool(flag)))
    return out


def run_instants(raw):
    days = sorted({r["_loaded_at"].date() for r in raw})
    return [dt.datetime.combine(d + dt.timedelta(days=1), dt.time(), tzinfo=raw[0]["_loaded_at"].tzinfo)
            for d in days]


def daily_fact(raw, rules):
    """Run the daily fact job at every run instant, inserting unseen ids."""
    fact, ids = [], set()
    for at in run_instants(raw):
        visible = [r for r in raw if r["_loaded_at"] < at]
        rows = score(staged(visible, rules), staged(visible, rules))
        new = [dict(r, inserted_at=at) for r in rows if r["transaction_id"] not in ids]
        ids.update(r["transaction_id"] for r in new)
        fact.extend(new)
    return fact


def dominant(rows):
    counts = defaultdict(Counter)
    for r in rows:
        if r["merchant"] is not None:
            counts[r["merchant"]][r["category"]] += 1
    return {m: min(c.items(), key=lambda kv: (-kv[1], kv[0])) for m, c in counts.items()}


def daily_history(raw, rules):
    history = []
    for at in run_instants(raw):
        dom = dominant(staged([r for r in raw if r["_loaded_at"] < at], rules))
        open_rows = {h["merchant"]: h for h in history if h["valid_to"] is None}
        for m, (cat, _) in dom.items():
            h = open_rows.get(m)
            if h is None or h["category"] != cat:
                if h is not None:
                    h["valid_to"] = at
                history.append({"merchant": m, "category": cat, "valid_from": at, "valid_to": None})
    return history
