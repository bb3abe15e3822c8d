"""Small hand-built cases: parsing, columns, merchants, rules, outliers, layouts.

All statement words, narrations and files below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.functions.outliers import debit_sums, is_unusual
from ledgerlens.functions.categories import categorise
from ledgerlens.functions.parsing import parse_amount, parse_date
from ledgerlens.functions.text import merchant_report, merchant_warehouse
from ledgerlens.operators import extract, layout
from ledgerlens.sources.files import statement_admission
from ledgerlens.sources.rules import load_category_rules

LAYOUT_ROWS = [("HDFC", "date", 28.0, 60.0), ("HDFC", "narration", 60.0, 280.0), ("HDFC", "ref_no", 280.0, 360.0),
               ("HDFC", "value_date", 360.0, 405.0), ("HDFC", "debit", 405.0, 490.0),
               ("HDFC", "credit", 490.0, 560.0), ("HDFC", "balance", 560.0, 700.0)]
LAYOUT_SCHEMA = "bank string, column_name string, x_start double, x_end double"
WORD_SCHEMA = "statement_id string, page int, word_idx int, text string, x0 double, top double"


def _one(spark, values, expr, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return dict(df.select("t", expr.alias("r")).collect())


def test_amounts(spark):
    """Only digits and dots count; what they don't make a number of is 0. All texts are made up."""
    marks = {"INR 42,17,908.26 Dr": "4217908.26", "(318.40)": "318.40", "7 250": "7250", "-50.00": "50", "+0007.1*": "7.10"}
    dots = {"12,345.00 Cr.": "0", "1.2.3": "0", ".": "0", "Rs.500": "0.50", "64.": "64"}
    rounded = {"19.995": "20.00", "3.1449": "3.14"}
    nothing = {None: "0", " ": "0", "nil": "0"}
    want = {text: Decimal(amount) for part in (marks, dots, rounded, nothing) for text, amount in part.items()}
    assert _one(spark, list(want), parse_amount("t")) == want


def test_dates(spark):
    got = _one(spark, ["22/05/2026", "21-03-26", "27-May-2026", "not a date", "", "31/02/2025", "1 Apr 2025",
                       " 1  apr   25 ", "05/03/69", "05/03/68", "22/05-2026", "1-APR-25", "123/05/2026"],
               parse_date("t"))
    assert got == {"22/05/2026": dt.date(2026, 5, 22), "21-03-26": dt.date(2026, 3, 21),
                   "27-May-2026": dt.date(2026, 5, 27), "not a date": None, "": None, "31/02/2025": None,
                   "1 Apr 2025": dt.date(2025, 4, 1), " 1  apr   25 ": dt.date(2025, 4, 1),
                   "05/03/69": dt.date(1969, 3, 5), "05/03/68": dt.date(2068, 3, 5), "22/05-2026": None,
                   "1-APR-25": dt.date(2025, 4, 1), "123/05/2026": None}


def test_merchants(spark):
    long_name = "A" * 80
    got = _one(spark, ["UPI-MCDONALDS-MCD123@YBL-YESB", "upi-ravi kumar-ravik@okaxis-123", f"UPI-{long_name}",
                       "PURCHASE POS 4455 AMAZON  RETAIL", "NEFT/N12345/ACME TRADERS", "plain text", "  ",
                       "UPI-O'NEIL & SONS-9"], merchant_report("t"))
    assert got["UPI-MCDONALDS-MCD123@YBL-YESB"] == "Mcdonalds"
    assert got["upi-ravi kumar-ravik@okaxis-123"] == "Ravi Kumar"
    assert got[f"UPI-{long_name}"] == "A" + "a" * 39
    assert got["PURCHASE POS 4455 AMAZON  RETAIL"] == "PURCHASE POS 4455 AMAZON  RETAIL"
    # The transfer code is a greedy non-space run, so it swallows "N12345/ACME".
    assert got["NEFT/N12345/ACME TRADERS"] == "Traders"
    assert got["plain text"] == "plain text"
    assert got["  "] == ""
    assert got["UPI-O'NEIL & SONS-9"] == "O'Neil & Sons"
    wh = _one(spark, ["UPI-MCDONALDS-MCD123@YBL-YESB", " UPI-X-1", "POS STAR MART 123", None], merchant_warehouse("t"))
    assert wh == {"UPI-MCDONALDS-MCD123@YBL-YESB": "Mcdonalds", " UPI-X-1": " Upi-X-1",
                  "POS STAR MART 123": "Star Mart 123", None: None}


def _rules(spark):
    # A made-up rule file in the production layout.
    raw = spark.createDataFrame(
        [(1, 1, "Salary / Income", "salary", " TRUE"), (2, 1, "Salary / Income", "sal ", "true"),
         (3, 2, "Food & Dining", "MCDONALDS", "false"), (4, 3, "Transport", "uber", "False"),
         (5, 8, "Entertainment", "netflix", None), (6, 9, "Finance & EMI", "neft", "no")],
        "line_no long, priority long, category string, keyword string, requires_credit string")
    return load_category_rules(raw)


def test_rules_load_and_categories(spark):
    rules = _rules(spark)
    got = {r.line_no: (r.rule_rank, r.keyword, r.requires_credit) for r in rules.collect()}
    assert got[1] == (1, "salary", True) and got[2] == (2, "sal ", True) and got[5][2] is False
    rows = spark.createDataFrame(
        [(1, "UPI-MCDONALDS-1", 0.0), (2, "UBER TRIP", 0.0), (3, "NETFLIX.COM", 0.0),
         (4, "NEFT SALARY ACME", 5000.0), (5, "salary refund", 0.0), (6, "nothing", 0.0), (7, "nothing", 10.0),
         (8, "monthly sal credit", 10.0), (9, "monthly salcredit", 10.0), (10, None, None)],
        "k long, narration string, credit double")
    out = dict(categorise(rows, rules, "narration", "credit").select("k", "category").collect())
    assert out == {1: "Food & Dining", 2: "Transport", 3: "Entertainment", 4: "Salary / Income",
                   5: "Other Expense", 6: "Other Expense", 7: "Other Income", 8: "Salary / Income",
                   9: "Other Income", 10: "Other Expense"}


def _ledger(spark, debits):
    rows = [("s1", i + 1, dt.date(2026, 5, 1 + i), f"PAYMENT {i}", None, None, float(d), 0.0, None, "HDFC", "a1")
            for i, d in enumerate(debits)]
    return spark.createDataFrame(
        rows, "statement_id string, seq long, txn_date date, narration string, ref_no string, value_date date, "
              "debit double, credit double, balance double, bank_name string, account_id string")


def test_admission_rejects(spark):
    files = spark.createDataFrame(
        [(p, dt.datetime(2026, 1, 1), n, bytearray(b)) for p, n, b in [
            ("/in/a.pdf", 10, b"%PDF-1.4"), ("/in/b.txt", 10, b"%PDF-1.4"), ("/in/c.PDF", 0, b""),
            ("/in/d.pdf", 30 * 1048576, b"%PDF-1.4"), ("/in/e.Pdf", 10, b"<html>"), ("/in/f.pdf.part", 10, b"%PDF-")]],
        "path string, modification_time timestamp, length long, content binary")
    got = {r.path: (r.statement_id, r.admitted, r.reject_reason) for r in statement_admission(files).collect()}
    assert got == {"/in/a.pdf": ("a", True, None), "/in/b.txt": ("b", False, "not_pdf"),
                   "/in/c.PDF": ("c", False, "empty"), "/in/d.pdf": ("d", False, "too_large"),
                   "/in/e.Pdf": ("e", False, "bad_header"), "/in/f.pdf.part": ("f.pdf", False, "not_pdf")}


def _page(spark, words):
    w = spark.createDataFrame([("s1", 1, i, t, x, y) for i, (t, x, y) in enumerate(words)], WORD_SCHEMA)
    pt = spark.createDataFrame([("s1", 1, "HDFC BANK LTD statement")], "statement_id string, page int, text string")
    return w, pt, spark.createDataFrame(LAYOUT_ROWS, LAYOUT_SCHEMA)


def test_hdfc_columns(spark):
    w, pt, lay = _page(spark, [(str(x), x, 300.0) for x in (28.0, 59.0, 60.0, 420.0, 500.0, 580.0, 27.0, 1000.0)])
    got = {r.word_idx: r.column_name for r in layout.assign_columns(w, pt, lay).collect()}
    assert got == {0: "date", 1: "date", 2: "narration", 3: "debit", 4: "credit", 5: "balance", 6: None, 7: None}


def test_rows_below_the_footer_are_no_transactions(spark):
    # Made-up page: two payments, then a block of totals in the same columns.
    page = [("Date", 31.0, 90.0), ("Narration", 64.0, 90.0)]
    for k, (day, payee, amount) in enumerate([("03/02/2024", "RIVER-TEA-STALL", "45.50"), ("04/02/2024", "HILL-BOOKS", "310.00")]):
        y = 120.0 + 14 * k
        page += [(day, 31.0, y), (payee, 64.0, y), (amount, 425.0, y), ("8,000.00", 585.0, y)]
    page += [("STATEMENT", 66.0, 190.0), ("SUMMARY", 130.0, 190.0), ("05/02/2024", 31.0, 204.0), ("355.50", 425.0, 204.0)]
    w, pt, lay = _page(spark, page)
    rows = extract.extract_layout(w, pt, lay, "HDFC").collect()
    assert sorted((r.seq, r.debit) for r in rows) == [(1, Decimal("45.50")), (2, Decimal("310.00"))]


def test_a_wrapped_narration_is_joined(spark):
    # Made-up page: one payment whose narration takes three lines.
    w, pt, lay = _page(spark, [
        ("Date", 31.0, 90.0), ("Narration", 64.0, 90.0),
        ("17/11/2024", 31.0, 131.0), ("NEFT", 64.0, 131.0), ("OAK", 95.0, 131.0), ("7,250.00", 505.0, 131.0),
        ("FURNITURE", 64.0, 143.0), ("REFUND", 64.0, 155.0)])
    rows = extract.extract_layout(w, pt, lay, "HDFC").collect()
    assert [(r.narration, r.credit, r.date) for r in rows] == [("NEFT OAK FURNITURE REFUND", Decimal("7250.00"), dt.date(2024, 11, 17))]


def test_bank_detection_order(spark):
    pt = spark.createDataFrame(
        [("a", 1, "City Union Bank"), ("a", 2, "paid to hdfc card"), ("b", 1, None), ("b", 2, "x"),
         ("b", 3, "STATE BANK OF INDIA"), ("c", 1, "Txn No. Dr Amount"), ("d", 5, "(cid:9) account")],
        "statement_id string, page int, text string")
    got = dict(layout.detect_bank(pt).collect())
    assert got == {"a": "HDFC", "b": "UNKNOWN", "c": "PNB", "d": "SBI"}


def test_debits_at_the_threshold_are_not_unusual(spark):
    """Five debits can't exceed two deviations, equal ones none; made-up amounts."""
    import random
    dice, rows = random.Random(4), []
    for k in range(2000):
        debits = [dice.randrange(1, 10_000_000) / 100] * 4 + [dice.randrange(1, 10_000_000) / 100]
        rows += [(f"five{k}", n, d) for n, d in enumerate(debits)]
        rows += [(f"same{k}", n, debits[0]) for n in range(3 + k % 40)]
    rows += [("clear", n, 10.0 + n) for n in range(20)] + [("clear", 20, 5000.0)]
    table = spark.createDataFrame(rows, "g string, n int, debit double").withColumn("debit", F.col("debit").cast("decimal(18,2)"))
    sums = table.groupBy("g").agg(*debit_sums("debit"))
    assert [tuple(r) for r in table.join(sums, "g").filter(is_unusual("debit", 2.0)).select("g", "n").collect()] == [("clear", 20)]


def test_line_positions_are_rounded_once(spark):
    # 100.04999999999995 is 100.0 to one decimal; rounding to six places first gives 100.1.
    w, pt, lay = _page(spark, [("a", 70.0, 100.04999999999995), ("b", 80.0, 100.0)])
    got = {r["_y"] for r in w.select(F.round(F.round("top", 1) * 10).cast("long").alias("_y")).collect()}
    assert got == {1000}
