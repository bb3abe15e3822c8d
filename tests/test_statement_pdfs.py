"""Whole statement PDFs: decoding, reports from a folder, and the same folder as a stream."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

import brute
import brute_ledger
from conftest import rows_of, spark_rows
from ledgerlens import jobs
from ledgerlens.plans.folder_load import folder_to_warehouse
from ledgerlens.plans.kept_warehouse import KeptWarehouse
from ledgerlens.plans.report_batch import folder_reports
from ledgerlens.session import job_dir
from ledgerlens.sources.files import decode_files, statement_decode
from ledgerlens.sources.pdf import Page, read_pdf
from ledgerlens.sources.rules import load_category_rules
from ledgerlens.sources.tables import STATEMENT_PDFS, read_table
from ledgerlens.streaming.reports import reported, start_report_stream

STRING = re.compile(r"BT /F1 8 Tf 1 0 0 1 (\S+) (\S+) Tm \((.*)\) Tj ET", re.DOTALL)


def rejected(f):
    if not f["path"].lower().endswith(".pdf"):
        return "not_pdf"
    if not f["length"] or not f["content"]:
        return "empty"
    if f["length"] > 20 * 1048576:
        return "too_large"
    if bytes(f["content"][:5]) != b"%PDF-":
        return "bad_header"
    return None if b"%%EOF" in bytes(f["content"]) else "decode_error"


def plainly_decoded(body):
    """(page, table, row, item, text, x0, top) of every word and cell, and each page's strings, line by line."""
    rows, texts, page, level, at = [], defaultdict(list), 0, 0, [-1, -1, -1]
    for line in bytes(body).decode().replace(") Tj ET\n", ") Tj ET\0").replace("\nBT ", "\0BT ").replace("\0\n", "\0").split("\0"):
        shown = STRING.fullmatch(line)
        if shown:
            text = re.sub(r"\\(.)", r"\1", shown[3], flags=re.DOTALL)
            texts[page].append(text)
            if level == 0:
                rows.append([page, None, None, sum(r[0] == page and r[1] is None for r in rows), text, float(shown[1]),
                             round(height - float(shown[2]), 1)])
            else:
                rows[-1][4] = text if rows[-1][4] is None else f"{rows[-1][4]}\n{text}"
            continue
        for part in line.split("\n"):
            box = re.search(r"/MediaBox \[0 0 760 (\S+)\]", part)
            if box:
                page, height, at = page + 1, float(box[1]), [-1, -1, -1]
                texts[page] = []
            elif part.endswith(" BMC"):
                level += 1
                at[level - 1] += 1
                at[level:] = [-1] * (3 - level)
                if level == 3:
                    rows.append([page, *at, None, None, None])
            elif part == "EMC":
                level -= 1
    return [(*r[:4], r[4] or "", *r[5:]) if r[1] is not None else tuple(r) for r in rows], texts


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, spark, data_dir):
    root = str(data_dir / request.param)
    files = [r.asDict() for r in read_table(spark, root, "statement_pdfs").collect()]
    return {"root": root, "files": files, "decoded": {f["path"]: plainly_decoded(f["content"]) for f in files if not rejected(f)}}


def test_words_and_cells_of_whole_files(spark, case):
    columns = ["path", "page", "table_idx", "row_idx", "item_idx", "text", "x0", "top", "error"]
    want = [dict(zip(columns, (path, *row, None))) for path, (rows, _) in case["decoded"].items() for row in rows]
    want += [dict.fromkeys(columns) | {"path": f["path"], "error": "decode_error"} for f in case["files"] if rejected(f) == "decode_error"]
    assert want and spark_rows(jobs.statement_decode(spark, case["root"]), columns) == rows_of(want, columns)


def plain_transactions(case, spark):
    """Transactions of every decoded file by the plain rules, with the path as statement_id."""
    words, cells, pages = [], defaultdict(lambda: defaultdict(list)), []
    for path, (rows, texts) in case["decoded"].items():
        pages += [{"statement_id": path, "page": p, "text": " ".join(t)} for p, t in texts.items()]
        for page, table, row, item, text, x0, top in rows:
            if table is None:
                words.append({"statement_id": path, "page": page, "word_idx": item, "text": text, "x0": x0, "top": top})
            else:
                cells[path][page, table, row].append(text)
    built, banks, _ = brute.build(words, pages, [r.asDict() for r in read_table(spark, case["root"], "bank_layouts").collect()])
    ruled = [{"statement_id": path, "page": p, "table_idx": t, "row_idx": r, "cells": row}
             for path, own in cells.items() if banks[path] == "PNB" for (p, t, r), row in own.items()]
    return [dict(t) for t in brute.transactions(built)] + [dict(t, bank="PNB") for t in brute.pnb_transactions(ruled)]


def test_folder_reports(spark, case):
    tx = plain_transactions(case, spark)
    rules = brute_ledger.load_rules([r.asDict() for r in read_table(spark, case["root"], "category_rules").collect()])
    summaries = brute_ledger.summaries(brute_ledger.enriched(
        [{"txn_date": t["date"], "bank_name": t["bank"], "_loaded_at": 0, **t,
          **{c: float(t[c]) for c in ("debit", "credit", "balance")}} for t in tx], rules))
    banks = {t["statement_id"]: t["bank"] for t in tx}
    measures = ["total_spend", "transactions", "anomalies", "top_category"]
    want = []
    for f in case["files"]:
        found = summaries.get(f["path"]) if not rejected(f) else None
        want.append({"path": f["path"], "account_id": f["account_id"], "statement_id": re.sub(r"\.[^.]*$", "", f["path"].split("/")[-1]),
                     "status": "ok" if found else "rejected", "reject_reason": None if found else rejected(f) or "no_transactions",
                     "bank": banks[f["path"]] if found else None, **{m: found[m] if found else None for m in measures}})
    columns = list(want[0])
    assert {r["reject_reason"] for r in want} >= {None, "decode_error", "no_transactions"}
    assert spark_rows(jobs.folder_reports(spark, case["root"]), columns) == rows_of(want, columns)


def test_folder_to_warehouse(spark, case):
    files, kept = {f["path"]: f for f in case["files"]}, {}
    for t in sorted(plain_transactions(case, spark), key=lambda t: (t["statement_id"], t["seq"])):
        kept.setdefault((t["statement_id"], t["date"], t["narration"][:30], t["debit"], t["credit"]), t)
    raw = [{**t, "txn_date": t["date"], "bank_name": t["bank"], "account_id": files[t["statement_id"]]["account_id"],
            "_loaded_at": files[t["statement_id"]]["modification_time"], **{c: float(t[c]) for c in ("debit", "credit", "balance")}}
           for t in kept.values()]
    rules = brute_ledger.load_rules([r.asDict() for r in read_table(spark, case["root"], "category_rules").collect()])
    want = [{**r, "path": r["statement_id"]} for r in brute_ledger.daily_fact(raw, rules)]
    columns = ["path", "seq", "account_id", "txn_date", "merchant", "debit_amount", "credit_amount", "category", "is_anomaly", "inserted_at"]
    assert want and spark_rows(jobs.folder_to_warehouse(spark, case["root"]), columns) == rows_of(want, columns)


def test_loading_a_folder_again_changes_nothing(spark, sf001):
    pdfs, rules, layouts = (read_table(spark, sf001, name) for name in ("statement_pdfs", "category_rules", "bank_layouts"))
    kept = KeptWarehouse(spark, job_dir(spark, "twice"))
    rules = load_category_rules(rules)
    first = spark_rows(folder_to_warehouse(kept, pdfs, rules, layouts, fail_on_test_failure=False))
    rows = kept.raw().count()
    assert first == spark_rows(folder_to_warehouse(kept, pdfs, rules, layouts)) and kept.raw().count() == rows


def test_a_stream_of_files_gives_the_same_reports(spark, sf001):
    files = read_table(spark, sf001, "statement_pdfs")
    rules, layouts = load_category_rules(read_table(spark, sf001, "category_rules")), read_table(spark, sf001, "bank_layouts")
    base = job_dir(spark, "folder-stream")
    halves = files.randomSplit([0.5, 0.5], seed=1)

    def run():
        arriving = spark.readStream.schema(STATEMENT_PDFS).option("maxFilesPerTrigger", 1).parquet(f"{base}/in/*")
        start_report_stream(arriving, lambda new, folder: folder_reports(new, rules, layouts, folder), f"{base}/out", f"{base}/log",
                            available_now=True).awaitTermination()

    halves[0].coalesce(1).write.parquet(f"{base}/in/1")
    run()
    halves[1].union(halves[0].limit(2)).coalesce(1).write.parquet(f"{base}/in/2")  # two files arrive again
    run()
    assert spark_rows(reported(spark, f"{base}/out")) == spark_rows(jobs.folder_reports(spark, sf001))


def made_up_body(*content):
    return "".join(f"<< /Type /Page /MediaBox [0 0 760 800] >>\nstream\n{c}\nendstream\n" for c in content).encode() + b"%%EOF"


def test_strings_that_look_like_marks():
    # Made-up page content: escapes, marks spelled out in text, line ends in strings, cells without strings.
    first = r"1 0 0 1 10.5 700.04 Tm (a \(b\) \\ EMC) Tj 1 0 0 1 20 690 Tm (/Table BMC) Tj"
    second = "/Table BMC /TR BMC /TD BMC EMC /TD BMC 1 0 0 1 5 5 Tm (one) Tj 1 0 0 1 5 4 Tm (t\nwo) Tj EMC EMC EMC 1 0 0 1 0 0 Tm (é) Tj"
    assert read_pdf(made_up_body(first, second, "q Q")) == [
        Page("a (b) \\ EMC /Table BMC", [("a (b) \\ EMC", 10.5, 100.0), ("/Table BMC", 20.0, 110.0)], []),
        Page("one t\nwo é", [("é", 0.0, 800.0)], [[["", "one\nt\nwo"]]]), Page("", [], [])]
    with pytest.raises(ValueError):
        read_pdf(b"%PDF-1.4 cut off")


def test_any_decoder_can_be_passed(spark):
    # Made-up bodies for a made-up decoder.
    files = spark.createDataFrame([("/a/x.pdf", 9, bytearray(b"%PDF-one two")), ("/b/x.pdf", 9, bytearray(b"%PDF-")),
                                   ("/c/x.txt", 9, bytearray(b"%PDF-never"))], "path string, length long, content binary")

    def words(body):
        texts = body[5:].decode().split()
        return [Page(" ".join(texts), [(t, 1.0 / len(texts), 2.0) for t in texts], [])] if texts else [][0]

    rows = {(r["path"], r["item_idx"]): (r["statement_id"], r["text"], r["error"]) for r in statement_decode(files, words).collect()}
    assert rows == {("/a/x.pdf", 0): ("x", "one", None), ("/a/x.pdf", 1): ("x", "two", None), ("/b/x.pdf", None): ("x", None, "decode_error")}
    assert decode_files(files.limit(0)).count() == 0
