"""Balances, monthly payments, payees and recovered statements against plain versions on whole small tables."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import pytest

import brute
import brute_ledger
from conftest import rows_of, spark_rows
from ledgerlens import jobs
from ledgerlens.operators import accounts
from ledgerlens.operators.extract import BANK_NAMES
from ledgerlens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_dir):
    root = str(data_dir / request.param)
    raw = [r.asDict() for r in read_table(spark, root, "raw_transactions").collect()]
    return {"root": root, "raw": raw, "staged": brute_ledger.staged(raw, [])}


def test_average_balances(spark, case):
    first = {}
    for r in case["raw"]:
        key = r["account_id"], r["statement_id"]
        first[key] = min(first.get(key, r["_loaded_at"]), r["_loaded_at"])
    rows = [r for r in case["raw"] if r["_loaded_at"] == first[r["account_id"], r["statement_id"]]]
    spans, balances = defaultdict(list), defaultdict(list)
    for r in rows:
        spans[r["account_id"], r["statement_id"]].append(r["txn_date"])
        if r["balance"] is not None:
            balances[r["account_id"]].append((r["txn_date"], r["_loaded_at"], r["statement_id"], r["seq"], brute_ledger.money(r["balance"])))
    days = {(a, min(d) + dt.timedelta(k)) for (a, _), d in spans.items() for k in range((max(d) - min(d)).days + 1)}
    months = defaultdict(list)
    for account, day in sorted(days):
        known = [b for b in balances[account] if b[0] <= day]
        if known:
            months[account, day.replace(day=1)].append((max(known)[4], day))
    want = [{"account_id": a, "month": m, "days": len(d), "average_balance": float(sum(b for b, _ in d)) / len(d),
             "lowest_balance": min(d)[0], "lowest_date": min(d)[1]} for (a, m), d in months.items()]
    assert want and spark_rows(jobs.average_balances(spark, case["root"]), list(want[0])) == rows_of(want, want[0])


def plain_payments(rows):
    months = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["narration"] is None or r["debit_amount"] <= 0:
            continue
        pieces = re.split(r"[\s!-/:-?\[-`{-~]+", r["narration"].lower())
        label = " ".join(p for p in pieces if p and not re.search("[0-9]", p))
        if label:
            months[r["account_id"], label][r["txn_date"].year * 12 + r["txn_date"].month].append((r["txn_date"], r["debit_amount"]))
    found = []
    for (account, label), own in months.items():
        run = []
        for month in range(min(own), max(own) + 2):
            if len(own.get(month, [])) == 1:
                run += own[month]
                continue
            if len(run) >= 3:
                amounts = [a for _, a in run]
                found.append({"account_id": account, "label": label, "first_date": run[0][0], "last_date": run[-1][0], "payments": len(run),
                              "min_amount": min(amounts), "max_amount": max(amounts), "total_amount": sum(amounts)})
            run = []
    return found


def test_monthly_payments(spark, case):
    columns = ["account_id", "label", "first_date", "last_date", "payments", "min_amount", "max_amount", "total_amount"]
    assert spark_rows(jobs.monthly_payments(spark, case["root"]), columns) == rows_of(plain_payments(case["staged"]), columns)


def test_a_month_with_two_payments_ends_a_run(spark):
    # Made-up payments: three months, one with two, four months across a year's end.
    dates = [(2024, m) for m in (1, 2, 3, 4, 4)] + [(2024, 10), (2024, 11), (2024, 12), (2025, 1)]
    rows = [{"account_id": "a", "narration": f"ACH/{m}77 Rent-{y} Flat", "txn_date": dt.date(y, m, k % 9 + 1), "debit_amount": brute_ledger.money(k + 1)}
            for k, (y, m) in enumerate(dates)]
    table = spark.createDataFrame([tuple(r.values()) for r in rows], "account_id string, narration string, txn_date date, debit_amount decimal(18,2)")
    found = accounts.monthly_payments(table)
    assert sorted(r["payments"] for r in found.collect()) == [3, 4]
    assert spark_rows(found) == rows_of(plain_payments(rows), found.columns)


def plain_payees(rows):
    names, handles, group = Counter(), defaultdict(set), {}
    for r in rows:
        if r["merchant"] is None:
            continue
        names[r["merchant"]] += 1
        text = r["narration"] or ""
        for at in (m.start() for m in re.finditer("@", text)):
            before, after = re.search(r"[A-Za-z0-9._]*\Z", text[:at])[0], re.match("[A-Za-z0-9]*", text[at + 1:])[0]
            if before and after:
                handles[f"{before}@{after}".lower()].add(r["merchant"])
    group = {m: {m} for m in names}
    for linked in handles.values():
        whole = set().union(*(group[m] for m in linked))
        for m in whole:
            group[m] = whole
    return {m: (min(group[m], key=lambda x: (-names[x], x)), names[m]) for m in names}


def test_payee_groups(spark, case):
    got = {r["merchant"]: (r["payee"], r["txn_count"]) for r in jobs.payee_groups(spark, case["root"]).collect()}
    assert got == plain_payees(case["staged"]) and any(m != payee for m, (payee, _) in got.items())


def test_handles_that_follow_one_another(spark):
    rows = [("A", "x a.b_1@ok@Bank z"), ("B", "OK@bank"), ("C", "@ok c@ d@-e"), ("D", "a.B_1@OK"), ("E", None), (None, "ok@bank")]  # made up
    table = spark.createDataFrame([(m, n, brute_ledger.money(1)) for m, n in rows], "merchant string, narration string, debit_amount decimal(18,2)")
    got = {r["merchant"]: (r["payee"], r["txn_count"]) for r in accounts.payee_groups(table).collect()}
    assert got == plain_payees([{"merchant": m, "narration": n} for m, n in rows]) and got["D"][0] == "A"


def test_recovered_statements(spark, sf01):
    read = lambda name: [r.asDict() for r in read_table(spark, sf01, name).collect()]
    words, layouts, cells = read("statement_words"), read("bank_layouts"), read("statement_cells")
    built, banks, _ = brute.build(words, read("page_text"), layouts)
    pnb = {s for s, b in banks.items() if b == "PNB"}
    known = {t["statement_id"] for t in brute.transactions(built)} | {t["statement_id"] for t in brute.pnb_transactions(
        [c for c in cells if c["statement_id"] in pnb])}
    unread = [w for w in words if w["statement_id"] not in known]
    best = {}
    for rank, (bank, name) in enumerate(BANK_NAMES.items()):
        pages = [{"statement_id": s, "page": 1, "text": name} for s in {w["statement_id"] for w in unread}]
        tries = defaultdict(list)
        for t in sorted(brute.transactions(brute.build(unread, pages, layouts)[0]), key=lambda t: t["seq"]):
            tries[t["statement_id"]].append({**t, "bank": bank})
        for statement, rows in tries.items():
            fit = sum((b["debit"] > 0 or b["credit"] > 0) and b["balance"] == a["balance"] + b["credit"] - b["debit"] for a, b in zip(rows, rows[1:]))
            best[statement] = max(best.get(statement, ((-1,), [])), ((fit, len(rows), -rank), rows), key=lambda x: x[0])
    columns = ["statement_id", "seq", "bank", "date", "narration", "ref_no", "value_date", "debit", "credit", "balance"]
    want = [t for _, rows in best.values() for t in rows]
    assert want and spark_rows(jobs.recover_unread_statements(spark, sf01), columns) == rows_of(want, columns)
