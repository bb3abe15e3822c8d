"""Reading a real landing folder and a rule file written as CSV.

The files below are made up for the tests.
"""

from __future__ import annotations

from ledgerlens.sources.files import list_folder, statement_admission, statement_scan
from ledgerlens.sources.rules import load_category_rules, read_rules_csv


def test_rule_csv_keeps_keyword_spaces(spark, tmp_path):
    path = tmp_path / "rules.csv"
    path.write_text("line_no,priority,category,keyword,requires_credit\n"
                    "1,1,Salary / Income,sal ,true\n"
                    "2,2,Food & Dining, EAT,False\n"
                    "3,9,Finance & EMI,emi,\n")
    rules = {r.line_no: (r.keyword, r.requires_credit)
             for r in load_category_rules(read_rules_csv(spark, str(path))).collect()}
    assert rules == {1: ("sal ", True), 2: (" eat", False), 3: ("emi", False)}


def test_landing_folder_listing(spark, tmp_path):
    folder = tmp_path / "landing" / "hdfc"
    folder.mkdir(parents=True)
    (folder / "stm_1.pdf").write_bytes(b"%PDF-1.7\nbody")
    (folder / "stm 2 (copy).PDF").write_bytes(b"<html>error</html>")
    (folder / "notes.txt").write_bytes(b"hello")
    (folder / "stm_3.pdf.part").write_bytes(b"%PDF-1.4")
    files = list_folder(spark, str(tmp_path / "landing"))
    scanned = {r.statement_id for r in statement_scan(files).collect()}
    assert scanned == {"stm_1", "stm 2 (copy)"}
    admitted = {r.statement_id: r.reject_reason for r in statement_admission(files).collect()}
    assert admitted == {"stm_1": None, "stm 2 (copy)": "bad_header", "notes": "not_pdf", "stm_3.pdf": "not_pdf"}
