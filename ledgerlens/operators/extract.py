"""Transaction extraction per bank layout, and routing by detected bank.

Word layouts (HDFC, CUB, IOB, SBI) are rebuilt together from
:class:`~ledgerlens.operators.layout.WordTable` lines in one pipeline; PNB
statements arrive as ruled-table cells. Every extractor returns
``statement_id, seq, date, narration, ref_no, value_date, debit, credit,
balance`` with amounts as DECIMAL(18,2) and ``seq`` numbering the rows of a
statement from 1 in page order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_date, sql_string, strip_ws
from ledgerlens.operators.layout import WordTable, detect_bank, merge_lines, sequence_by_page
from ledgerlens.session import checkpoint

TRANSACTION_COLUMNS = ["statement_id", "seq", "date", "narration", "ref_no", "value_date",
                       "debit", "credit", "balance"]


def word_transactions(table: WordTable) -> DataFrame:
    """Transactions of all word-layout statements, with bank, layout and page."""
    merged = merge_lines(table.table_lines())
    return sequence_by_page(merged, ["page"], ["line"], materialise=True)


def extract_layout(words: DataFrame, page_text: DataFrame, layouts: DataFrame, layout: str) -> DataFrame:
    """Transactions of the statements read with one word layout."""
    return word_transactions(WordTable(words, page_text, layouts, only=layout)).select(*TRANSACTION_COLUMNS)


def _cell(i: int) -> str:
    return f"coalesce(try_element_at(cells, {i}), '')"


def extract_pnb(cells: DataFrame) -> DataFrame:
    """PNB statements from ruled-table rows.

    Rows with fewer than 7 cells, header rows (first cell naming 'Txn' and
    'No') and rows whose second cell is not a date are skipped. Missing or
    NULL cells read as ''. The balance keeps digits, commas and dots and
    loses trailing dots ('Cr.'/'Dr.' suffixes).
    """
    first = _cell(1)
    header = F.expr(f"contains({first}, 'Txn') AND contains({first}, 'No')")
    date = parse_date(_cell(2))
    balance_text = (f"regexp_replace(regexp_replace(replace({_cell(8)}, '\\n', ' '), '[^0-9,.]', ''), "
                    f"{sql_string(r'[.]+$')}, '')")
    rows = (cells.filter(F.col("cells").isNotNull() & (F.size("cells") >= 7) & ~header & date.isNotNull())
            .select("statement_id", "page", "table_idx", "row_idx",
                    date.alias("date"),
                    strip_ws(f"replace({_cell(3)}, '\\n', ' ')").alias("narration"),
                    strip_ws(first).alias("ref_no"),
                    date.alias("value_date"),
                    parse_amount(_cell(6)).alias("debit"),
                    parse_amount(_cell(7)).alias("credit"),
                    parse_amount(balance_text).alias("balance")))
    return sequence_by_page(rows, ["page", "table_idx"], ["row_idx"]).select(*TRANSACTION_COLUMNS)


def extract_transactions(words: DataFrame, cells: DataFrame, page_text: DataFrame,
                         layouts: DataFrame) -> DataFrame:
    """Every statement's transactions from its own bank's extractor.

    The bank is detected from page text (no page text: UNKNOWN, read with the
    HDFC layout). A statement detected as PNB uses only its cells; all others
    only their words. The result carries the detected bank.
    """
    cols = ["statement_id", "seq", "bank", "date", "narration", "ref_no", "value_date",
            "debit", "credit", "balance"]
    word_rows = word_transactions(WordTable(words, page_text, layouts)).select(*cols)
    pnb_ids = detect_bank(page_text).filter(F.col("bank") == "PNB").select("statement_id")
    pnb_rows = (extract_pnb(cells.join(pnb_ids, "statement_id", "left_semi"))
                .withColumn("bank", F.lit("PNB")))
    return word_rows.unionByName(pnb_rows.select(*cols))


# A first page with this text is read in the bank's layout.
BANK_NAMES = {"HDFC": "HDFC", "CUB": "CITY UNION BANK", "IOB": "INDIAN OVERSEAS BANK", "SBI": "STATE BANK OF INDIA"}


def recover_unread(words: DataFrame, cells: DataFrame, page_text: DataFrame, layouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions of the statements that their detected bank's layout can't read.

    Each such statement is read in every word layout. The one with the most transactions whose
    balance follows from the one before is chosen, then the one with more transactions, then
    the first of ``BANK_NAMES``. Returns the transactions with the layout as bank, and the
    statement_id of those that no layout reads.
    """
    read = extract_transactions(words, cells, page_text, layouts).select("statement_id").distinct()
    unread = checkpoint(words.select("statement_id").distinct().join(read, "statement_id", "left_anti"))
    own = words.join(unread, "statement_id", "left_semi")
    tries = None
    for rank, (bank, name) in enumerate(BANK_NAMES.items()):
        as_bank = unread.select("statement_id", F.lit(1).alias("page"), F.lit(name).alias("text"))
        rows = extract_layout(own, as_bank, layouts, bank).withColumns({"bank": F.lit(bank), "rank": F.lit(rank)})
        tries = rows if tries is None else tries.unionByName(rows)
    before = F.lag("balance").over(Window.partitionBy("statement_id", "bank").orderBy("seq"))
    fits = ((F.col("debit") > 0) | (F.col("credit") > 0)) & (F.col("balance") == before + F.col("credit") - F.col("debit"))
    tries = checkpoint(tries.withColumn("fits", F.coalesce(fits, F.lit(False))))
    best = (tries.groupBy("statement_id", "bank", "rank").agg(F.count_if("fits").alias("fit"), F.count(F.lit(1)).alias("n"))
            .groupBy("statement_id").agg(F.max_by("bank", F.struct("fit", "n", -F.col("rank"))).alias("bank")))
    return (tries.join(best, ["statement_id", "bank"], "left_semi").select("statement_id", "seq", "bank", *TRANSACTION_COLUMNS[2:]),
            unread.join(best, "statement_id", "left_anti"))
