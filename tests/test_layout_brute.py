"""Layout operators against the plain-Python rules, on whole small tables."""

from __future__ import annotations

import pytest

import brute
from conftest import rows_of, spark_rows
from ledgerlens import jobs
from ledgerlens.operators import layout
from ledgerlens.sources.tables import read_table

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, spark, data_dir):
    root = str(data_dir / request.param)
    words = [r.asDict() for r in read_table(spark, root, "statement_words").collect()]
    pages = [r.asDict() for r in read_table(spark, root, "page_text").collect()]
    layouts = [r.asDict() for r in read_table(spark, root, "bank_layouts").collect()]
    cells = [r.asDict() for r in read_table(spark, root, "statement_cells").collect()]
    built, banks, bands = brute.build(words, pages, layouts)
    return {"root": root, "words": words, "cells": cells, "built": built, "banks": banks, "bands": bands}


def test_detect_bank(spark, case):
    got = spark_rows(jobs.detect_bank(spark, case["root"]), ["statement_id", "bank"])
    assert got == rows_of([{"statement_id": k, "bank": v} for k, v in case["banks"].items()],
                          ["statement_id", "bank"])


def test_table_start(spark, case):
    cols = ["statement_id", "page", "bank", "header_top"]
    want = [{"statement_id": s, "page": p, "bank": v[1], "header_top": v[2]} for (s, p), v in case["built"].items()]
    assert spark_rows(jobs.table_start(spark, case["root"]), cols) == rows_of(want, cols)


def test_assign_columns(spark, case):
    cols = ["statement_id", "page", "word_idx", "bank", "column_name"]
    layout_of = {(s, p): v[1] for (s, p), v in case["built"].items()}
    want = [{"statement_id": w["statement_id"], "page": w["page"], "word_idx": w["word_idx"],
             "bank": layout_of[(w["statement_id"], w["page"])],
             "column_name": brute.band(case["bands"], layout_of[(w["statement_id"], w["page"])], w["x0"])}
            for w in case["words"] if (w["statement_id"], w["page"]) in layout_of]
    assert spark_rows(jobs.assign_columns(spark, case["root"]), cols) == rows_of(want, cols)


def test_lines_by_gap(spark, case):
    cols = ["statement_id", "page", "word_idx", "bank", "line"]
    want = []
    for (s, p), (bank, layout, top, lines, cutoff, cells) in case["built"].items():
        if layout in brute.GAPS:
            for ln, ws in lines.items():
                want += [{"statement_id": s, "page": p, "word_idx": w["word_idx"], "bank": layout, "line": ln}
                         for w in ws]
    assert spark_rows(jobs.lines_by_gap(spark, case["root"]), cols) == rows_of(want, cols)


def test_footer_cutoff(spark, case):
    cols = ["statement_id", "page", "bank", "cutoff_line"]
    want = [{"statement_id": s, "page": p, "bank": v[1], "cutoff_line": v[4]}
            for (s, p), v in case["built"].items() if v[4] is not None]
    assert spark_rows(jobs.footer_cutoff(spark, case["root"]), cols) == rows_of(want, cols)


def test_line_cells(spark, case):
    cols = ["statement_id", "page", "line", "bank", "date_text", "narration_text", "ref_text", "value_date_text",
            "debit_text", "credit_text", "balance_text"]
    want = []
    for (s, p), (bank, layout, top, lines, cutoff, cells) in case["built"].items():
        for ln, c in cells.items():
            want.append(dict(c, statement_id=s, page=p, line=ln, bank=layout))
    assert spark_rows(jobs.line_cells(spark, case["root"]), cols) == rows_of(want, cols)


TX = ["statement_id", "seq", "date", "narration", "ref_no", "value_date", "debit", "credit", "balance"]


@pytest.mark.parametrize("layout", ["HDFC", "CUB", "IOB", "SBI"])
def test_extract_word_layouts(spark, case, layout):
    want = [t for t in brute.transactions(case["built"]) if t["layout"] == layout]
    got = spark_rows(getattr(jobs, f"extract_{layout.lower()}")(spark, case["root"]), TX)
    assert got == rows_of(want, TX)


def test_merge_continuations(spark, case):
    cols = ["statement_id", "seq", "page", "narration", "debit", "credit", "balance"]
    want = [t for t in brute.transactions(case["built"]) if t["layout"] == "HDFC"]
    assert spark_rows(jobs.merge_continuations(spark, case["root"]), cols) == rows_of(want, cols)


def test_extract_pnb(spark, case):
    want = brute.pnb_transactions(case["cells"])
    assert spark_rows(jobs.extract_pnb(spark, case["root"]), TX) == rows_of(want, TX)


def test_extract_transactions(spark, case):
    cols = TX + ["bank"]
    words = brute.transactions(case["built"])
    pnb_ids = {s for s, b in case["banks"].items() if b == "PNB"}
    pnb = [dict(t, bank="PNB") for t in brute.pnb_transactions(
        [c for c in case["cells"] if c["statement_id"] in pnb_ids])]
    assert spark_rows(jobs.extract_transactions(spark, case["root"]), cols) == rows_of(words + pnb, cols)


def test_normalise_dates_examples():
    assert brute.parse_date("22/05/2026").isoformat() == "2026-05-22"


def test_statement_report_batch(spark, case):
    import re as _re
    import brute_ledger as BL
    files = [r.asDict() for r in read_table(spark, case["root"], "statement_files").collect()]
    pnb_ids = {s for s, b in case["banks"].items() if b == "PNB"}
    tx = [dict(t) for t in brute.transactions(case["built"])] + \
        [dict(t, bank="PNB") for t in brute.pnb_transactions([c for c in case["cells"] if c["statement_id"] in pnb_ids])]
    rules = BL.load_rules([r.asDict() for r in read_table(spark, case["root"], "category_rules").collect()])

    def admission(f):
        p, body = f["path"], f["content"]
        if not p.lower().endswith(".pdf"):
            return "not_pdf"
        if f["length"] == 0 or not body:
            return "empty"
        if f["length"] > 20 * 1048576:
            return "too_large"
        if bytes(body[:5]) != b"%PDF-":
            return "bad_header"
        return None

    admitted_ids = {_re.sub(r"\.[^.]*$", "", f["path"].rsplit("/", 1)[-1]) for f in files if admission(f) is None}
    raw = [{"statement_id": t["statement_id"], "seq": t["seq"], "txn_date": t["date"], "narration": t["narration"],
            "ref_no": t["ref_no"], "value_date": t["value_date"], "debit": float(t["debit"]),
            "credit": float(t["credit"]), "balance": float(t["balance"]), "bank_name": t["bank"],
            "_loaded_at": 0} for t in tx if t["statement_id"] in admitted_ids]
    summaries = BL.summaries(BL.enriched(raw, rules))
    bank_of = {t["statement_id"]: t["bank"] for t in tx}
    want = []
    for f in files:
        sid = _re.sub(r"\.[^.]*$", "", f["path"].rsplit("/", 1)[-1])
        reason = admission(f)
        row = {"path": f["path"], "statement_id": sid, "status": "rejected", "reject_reason": reason, "bank": None,
               "total_spend": None, "transactions": None, "anomalies": None, "top_category": None}
        if reason is None:
            if sid in summaries:
                s = summaries[sid]
                row.update(status="ok", bank=bank_of[sid], total_spend=s["total_spend"],
                           transactions=s["transactions"], anomalies=s["anomalies"], top_category=s["top_category"])
            else:
                row.update(reject_reason="no_transactions")
        want.append(row)
    cols = list(want[0].keys())
    assert spark_rows(jobs.statement_report_batch(spark, case["root"]), cols) == rows_of(want, cols)


def test_raw_landing(spark, case):
    import datetime as _dt
    pnb_ids = {s for s, b in case["banks"].items() if b == "PNB"}
    tx = [dict(t) for t in brute.transactions(case["built"])] + \
        [dict(t, bank="PNB") for t in brute.pnb_transactions([c for c in case["cells"] if c["statement_id"] in pnb_ids])]
    kept = {}
    for t in sorted(tx, key=lambda t: (t["statement_id"], t["seq"])):
        k = (t["statement_id"], t["date"], t["narration"][:30], t["debit"], t["credit"])
        kept.setdefault(k, t)
    period = {}
    for t in kept.values():
        lo, hi = period.get(t["statement_id"], (t["date"], t["date"]))
        period[t["statement_id"]] = (min(lo, t["date"]), max(hi, t["date"]))
    want = [{"statement_id": t["statement_id"], "seq": t["seq"], "txn_date": t["date"], "narration": t["narration"],
             "ref_no": t["ref_no"] or None, "value_date": t["value_date"], "debit": float(t["debit"]),
             "credit": float(t["credit"]), "balance": float(t["balance"]), "bank_name": t["bank"],
             "statement_period_start": period[t["statement_id"]][0],
             "statement_period_end": period[t["statement_id"]][1],
             "_loaded_at": _dt.datetime(2026, 1, 10)} for t in kept.values()]
    cols = list(want[0].keys())
    got = jobs.raw_landing(spark, case["root"])
    assert spark_rows(got, cols) == rows_of(want, cols)


def test_a_large_word_table_is_dealt_into_more_tasks(spark, case, monkeypatch):
    pages = spark.range(1000).selectExpr("'made up' AS statement_id", "CAST(id AS INT) AS page", "1D AS top")
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(layout, "WORDS_PER_TASK", 1000 // (own + 5))
    assert layout.words_by_page(pages).rdd.getNumPartitions() > own
    monkeypatch.setattr(layout, "WORDS_PER_TASK", len(case["words"]) // (own + 5) + 1)
    test_lines_by_gap(spark, case)
