"""Statement layout reconstruction from positioned words.

Words (text, x0, top per page) are turned into table lines and column texts:

* ``detect_bank``      – issuing bank from the text of the first two pages.
* ``table_start``      – per page, the top of the table header (or a fallback).
* ``assign_columns``   – each word's layout column by its left edge.
* ``lines_by_grid``    – lines by quantised vertical position (HDFC).
* ``lines_by_gap``     – lines that break where the vertical step exceeds a gap.
* ``footer_cutoff``    – per page, the first summary/footer line.
* ``line_cells``       – one row per table line with a text per column.

Partitioning: everything below the page level is computed inside one
``(statement_id, page)`` hash partitioning. Per-page header positions come
from one partial aggregation over the words; the words are then joined to
their page row on ``(statement_id, page)``, and that single shuffle serves
every later window (line numbering, footer search, continuation merging) and
line aggregation. Pages are small and bounded, so a very large statement is
spread over many tasks instead of landing on one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_date, parse_date_sql, sql_string, strip_ws
from ledgerlens.session import broadcast_if_small, checkpoint

# Bank signatures in the order they are tested; the first one contained in the
# upper-cased text of a statement's first two pages decides its bank.
BANK_SIGNATURES = [
    ("HDFC BANK", "HDFC"),
    ("HDFC", "HDFC"),
    ("CITY UNION BANK", "CUB"),
    ("INDIAN OVERSEAS BANK", "IOB"),
    ("PUNJAB NATIONAL BANK", "PNB"),
    ("STATE BANK OF INDIA", "SBI"),
    ("DEBIT(RS)", "IOB"),
    ("CREDIT(RS)", "IOB"),
    ("DATE(VALUE", "IOB"),
    ("DR AMOUNT", "PNB"),
    ("CR AMOUNT", "PNB"),
    ("TXN NO.", "PNB"),
    ("(CID:9)", "SBI"),
    ("ACCOUNT STATEMENT FROM", "SBI"),
    ("CITY UNION", "CUB"),
]
UNKNOWN_BANK = "UNKNOWN"
# Statements of unknown bank are read with this layout.
DEFAULT_LAYOUT = "HDFC"
# Banks whose statements arrive as positioned words; PNB arrives as table cells.
WORD_LAYOUT_BANKS = ["HDFC", "CUB", "IOB", "SBI"]

# HDFC groups words into lines on a fixed grid of this height (points).
GRID_LINE_HEIGHT = 8.6
# Other word layouts break lines where the vertical step exceeds this gap (points).
LINE_GAPS = {"CUB": 12.0, "IOB": 10.0, "SBI": 11.0}
# A line whose joined, upper-cased text contains one of these starts the footer.
FOOTER_MARKERS = {
    "HDFC": ["STATEMENTSUMMARY", "DRCOUNT", "CRCOUNT", "CLOSINGBAL", "GENERATEDON"],
    "IOB": ["AVAILABLEBALANCE", "COMPUTERGENERATEDSTATEMENT", "DOESNOTREQUIRE"],
    "SBI": ["OPENINGBALANCE", "CLOSINGBALANCE", "TOTALDEBIT", "TOTALCREDIT"],
}
# Layouts that merge undated continuation lines, and the amounts a
# continuation may fill when the opening line shows 0.
CONTINUATION_FILLS = {"HDFC": ["debit", "credit", "balance"], "SBI": ["balance"]}
AMOUNTS = ["debit", "credit", "balance"]
# The fallback table start lies this far above the topmost fallback word.
FALLBACK_HEADER_OFFSET = 5.0

# Output column texts, and the layout column names that feed them.
CELL_COLUMNS = {
    "date_text": ["date"],
    "narration_text": ["narration"],
    "ref_text": ["ref_no", "cheque"],
    "value_date_text": ["value_date"],
    "debit_text": ["debit"],
    "credit_text": ["credit"],
    "balance_text": ["balance"],
}

PAGE = ["statement_id", "page"]
# A task sorts about this many words at most, whatever the size of the table.
WORDS_PER_TASK = 1_000_000


def _page_window() -> Window:
    return Window.partitionBy(*PAGE)


def detect_bank(page_text: DataFrame, signatures: list[tuple[str, str]] = BANK_SIGNATURES) -> DataFrame:
    """One row per statement: its bank from the first two pages' text.

    The two lowest page numbers are kept with a per-statement top-2 (planned
    as a partial window-group limit before the shuffle), then joined by a
    space, upper-cased and tested against the signatures in order.
    """
    w = Window.partitionBy("statement_id").orderBy("page")
    first = (page_text.select("statement_id", "page", F.coalesce("text", F.lit("")).alias("text"))
             .withColumn("_r", F.row_number().over(w))
             .filter(F.col("_r") <= 2))
    joined = first.groupBy("statement_id").agg(
        F.expr("upper(array_join(sort_array(collect_list(struct(page, text))).text, ' '))").alias("_t"))
    branches = " ".join(f"WHEN contains(_t, {sql_string(sig)}) THEN {sql_string(code)}" for sig, code in signatures)
    return joined.select("statement_id", F.expr(f"CASE {branches} ELSE {sql_string(UNKNOWN_BANK)} END").alias("bank"))


def layout_of(bank: Column) -> Column:
    """The layout a detected bank is read with (unknown banks use HDFC's)."""
    return F.when(bank.isNull() | (bank == F.lit(UNKNOWN_BANK)), F.lit(DEFAULT_LAYOUT)).otherwise(bank)


def statement_banks(ids: DataFrame, page_text: DataFrame) -> DataFrame:
    """Add bank (detected; UNKNOWN without page text) and layout to rows
    keyed by statement_id, such as one row per page. Joining the small
    per-page rows (not the words) to the per-statement banks keeps the words
    in their page partitioning."""
    detected = detect_bank(page_text)
    return (ids.join(detected, "statement_id", "left")
            .withColumn("bank", F.coalesce("bank", F.lit(UNKNOWN_BANK)))
            .withColumn("layout", layout_of(F.col("bank"))))


def words_by_page(words: DataFrame) -> DataFrame:
    """Words hash-partitioned by (statement_id, page), the partitioning every
    page-level step reuses. Key columns are never NULL; stating it before the
    shuffle lets every branch share one exchange. A table with more words than the
    session's shuffle partitions should hold is dealt into more of them."""
    parts = words.count() // WORDS_PER_TASK + 1
    more = [parts] if parts > int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return (words.filter(F.col("statement_id").isNotNull() & F.col("page").isNotNull() & F.col("top").isNotNull())
            .repartition(*more, *PAGE))


def _header_candidates(words: DataFrame) -> DataFrame:
    """Per page, the header top and the fallback top of every word layout.

    One partial aggregation over the words. Date parsing runs only on words
    already inside a layout's fallback zone.
    """
    text, x0, top, idx = F.col("text"), F.col("x0"), F.col("top"), F.col("word_idx")
    is_date = parse_date("text").isNotNull()
    return words.groupBy(*PAGE).agg(
        F.min_by(top, F.when(text.isin("Date", "Narration"), idx)).alias("h_HDFC"),
        F.min_by(top, F.when((text == "Date") & (x0 < 50), idx)).alias("h_CUB"),
        F.min_by(top, F.when(text.contains("Date") & (x0 < 60) & (top > 200), idx)).alias("h_IOB"),
        F.min_by(top, F.when((text == "Txn") & (x0 < 60), idx)).alias("h_SBI"),
        F.min(F.when((top > 215) & (x0 < 50) & is_date, top)).alias("f_HDFC"),
        F.min(F.when((top > 50) & (x0 >= 25) & (x0 < 103) & is_date, top)).alias("f_CUB"),
        F.min(F.when((top > 30) & (x0 < 95) & text.rlike(r"^[0-9]{1,2}$"), top)).alias("f_SBI"),
    )


def _select_by_layout(prefix: str) -> Column:
    expr = None
    for bank in WORD_LAYOUT_BANKS:
        cond = F.col("layout") == F.lit(bank)
        val = F.col(f"{prefix}_{bank}") if f"{prefix}_{bank}" != "f_IOB" else F.lit(None).cast("double")
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def table_start(words: DataFrame, page_text: DataFrame) -> DataFrame:
    """Per word-layout page: statement_id, page, bank (layout), header_top.

    header_top is the top of the page's first header word (extraction order),
    else the topmost fallback word's top minus 5, else NULL (the page then
    yields no transactions). PNB statements are skipped.
    """
    pages = statement_banks(_header_candidates(words), page_text).filter(F.col("layout") != F.lit("PNB"))
    header = F.coalesce(_select_by_layout("h"), _select_by_layout("f") - F.lit(FALLBACK_HEADER_OFFSET))
    return pages.select("statement_id", "page", "bank", "layout", header.alias("header_top"))


def _band_join(words: DataFrame, layouts: DataFrame, how: str) -> DataFrame:
    bands = broadcast_if_small(layouts.select(
        F.col("bank").alias("_band_bank"), "column_name", "x_start", "x_end"))
    cond = ((F.col("layout") == F.col("_band_bank"))
            & (F.col("x0") >= F.col("x_start")) & (F.col("x0") < F.col("x_end")))
    return words.join(bands, cond, how).drop("_band_bank", "x_start", "x_end")


def assign_columns(words: DataFrame, page_text: DataFrame, layouts: DataFrame) -> DataFrame:
    """Every word of a word-layout statement with its layout column (NULL when
    x0 lies in no half-open band ``[x_start, x_end)``)."""
    words = words_by_page(words)
    pages = statement_banks(words.select(*PAGE).distinct(), page_text).filter(F.col("layout") != F.lit("PNB"))
    tagged = words.join(pages, PAGE)
    return (_band_join(tagged, layouts, "left")
            .select("statement_id", "page", "word_idx", F.col("layout").alias("bank"), "column_name"))


def grid_line(top: Column) -> Column:
    """Line number on the HDFC grid: top / 8.6, halves to even."""
    return F.rint(top / F.lit(GRID_LINE_HEIGHT)).cast("long")


def lines_by_grid(words: DataFrame) -> DataFrame:
    """statement_id, page, word_idx, line for every word (grid rule)."""
    return words.select("statement_id", "page", "word_idx", grid_line(F.col("top")).alias("line"))


def _gap_tenths(layout: Column) -> Column:
    expr = None
    for bank, gap in LINE_GAPS.items():
        cond = layout == F.lit(bank)
        v = F.lit(int(round(gap * 10)))
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr


def _with_lines(words: DataFrame) -> DataFrame:
    """Add ``line`` per page: the grid rule for HDFC, the gap rule otherwise.

    Gap rule: y is top rounded half away from zero to a tenth of a point,
    held as integer tenths so the comparison with the gap is exact.
    Consecutive words in y order with a step above the gap start a new line;
    a running sum of the starts numbers the lines from 1. Both rules are one
    projection over one window, so the words are read once.
    """
    y10 = F.round(F.round("top", 1) * 10).cast("long")
    w = Window.partitionBy(*PAGE).orderBy("_y10", "word_idx")
    prev = F.lag("_y10").over(w)
    starts = F.when(prev.isNull() | ((F.col("_y10") - prev) > _gap_tenths(F.col("layout"))), 1).otherwise(0)
    gap_line = F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long")
    return (words.withColumn("_y10", y10)
            .withColumn("_start", starts)
            .withColumn("line", F.when(F.col("layout") == F.lit(DEFAULT_LAYOUT), grid_line(F.col("top")))
                        .otherwise(gap_line))
            .drop("_y10", "_start"))


class WordTable:
    """Words below each page's table header, with layout, line and column.

    Built once per input and reused by the line, footer and extraction
    operators so they share one plan. ``only`` names the one layout whose pages
    are wanted; the words of others are dropped where they meet their page.
    """

    def __init__(self, words: DataFrame, page_text: DataFrame, layouts: DataFrame, only: str | None = None):
        # One shuffle of the words by page; the header search, the join back
        # to the page rows and every later window reuse this partitioning.
        words = words_by_page(words)
        self.pages = table_start(words, page_text)
        if only:
            self.pages = self.pages.filter(F.col("layout") == only)
        below = (words.join(self.pages.filter(F.col("header_top").isNotNull()), PAGE)
                 .filter(F.col("top") > F.col("header_top")))
        self.words = _band_join(_with_lines(below), layouts, "left")
        self.layouts = layouts

    def lines(self) -> DataFrame:
        """One row per (statement_id, page, line) of words below the header.

        Carries the footer text (all words, x0 order, no separator,
        upper-cased), the footer flag, the number of banded words, and one text
        per cell column: the column's words joined by spaces, ordered by x0 for
        HDFC and by (top, x0) otherwise, ties by word_idx. ``iob_date`` is the
        first date-column word, in (top, x0) order, that parses as a date once
        outer parentheses are removed.
        """
        k1 = f"CASE WHEN layout = '{DEFAULT_LAYOUT}' THEN x0 ELSE top END"
        k2 = f"CASE WHEN layout = '{DEFAULT_LAYOUT}' THEN 0D ELSE x0 END"
        unparen = "regexp_replace(text, '^[()]+|[()]+$', '')"
        iob = f"CASE WHEN layout = 'IOB' AND column_name = 'date' THEN {parse_date_sql(unparen)} END"
        aggs = [
            F.expr("upper(array_join(sort_array(collect_list(struct(x0, word_idx, text))).text, ''))")
            .alias("footer_text"),
            F.count("column_name").alias("banded_words"),
            F.expr(f"min_by({iob}, CASE WHEN {iob} IS NOT NULL THEN struct(top, x0, word_idx) END)").alias("iob_date"),
        ]
        for out, names in CELL_COLUMNS.items():
            wanted = ", ".join(sql_string(n) for n in names)
            picked = (f"collect_list(CASE WHEN column_name IN ({wanted}) THEN "
                      f"named_struct('k1', {k1}, 'k2', {k2}, 'word_idx', word_idx, 'text', text) END)")
            aggs.append(F.expr(f"array_join(sort_array({picked}).text, ' ')").alias(out))
        lines = self.words.groupBy("statement_id", "page", "line", "bank", "layout").agg(*aggs)
        branches = []
        for bank, markers in FOOTER_MARKERS.items():
            hit = " OR ".join(f"contains(footer_text, {sql_string(m)})" for m in markers)
            branches.append(f"WHEN layout = {sql_string(bank)} THEN {hit}")
        lines = lines.withColumn("is_footer", F.expr(f"coalesce(CASE {' '.join(branches)} END, false)"))
        cutoff = F.min(F.when(F.col("is_footer"), F.col("line"))).over(_page_window())
        return lines.withColumn("cutoff_line", cutoff)

    def footer_cutoff(self) -> DataFrame:
        return (self.lines().filter(F.col("layout").isin(*FOOTER_MARKERS.keys()) & F.col("is_footer"))
                .groupBy("statement_id", "page", F.col("layout").alias("bank"))
                .agg(F.min("line").alias("cutoff_line")))

    def table_lines(self) -> DataFrame:
        """Lines above the page's footer that hold at least one banded word."""
        lines = self.lines()
        return lines.filter((F.col("banded_words") > 0)
                            & (F.col("cutoff_line").isNull() | (F.col("line") < F.col("cutoff_line"))))


def line_cells(table: WordTable) -> DataFrame:
    return table.table_lines().select(
        "statement_id", "page", "line", F.col("layout").alias("bank"), *CELL_COLUMNS.keys())


def lines_by_gap(table: WordTable) -> DataFrame:
    return (table.words.filter(F.col("layout").isin(*LINE_GAPS.keys()))
            .select("statement_id", "page", "word_idx", F.col("layout").alias("bank"), "line"))


def merge_lines(lines: DataFrame) -> DataFrame:
    """Turn table lines of every word layout into transactions, in one pass.

    A line opens a transaction when it is dated: its date column parses as a
    date (IOB: its first date-column word, outer parentheses removed). HDFC
    and SBI merge the undated lines that follow on the same page into the
    open transaction (narration appended after a space when non-empty; an
    amount still 0 takes the first non-zero continuation amount: debit,
    credit and balance for HDFC, balance only for SBI). CUB and IOB drop
    undated lines. Lines before a page's first dated line are dropped and
    nothing crosses a page. A running count of dated lines per page numbers
    the transactions, so the merge is one window and one aggregation inside
    the page partitioning.
    """
    layout = F.col("layout")
    w = Window.partitionBy(*PAGE).orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    dated = F.when(layout == F.lit("IOB"), F.col("iob_date")).otherwise(parse_date("date_text"))
    merging = layout.isin(*CONTINUATION_FILLS.keys())
    staged = (lines.withColumn("_date", dated)
              .withColumn("_txn", F.sum(F.when(F.col("_date").isNotNull(), 1).otherwise(0)).over(w))
              .filter((F.col("_txn") > 0) & (merging | F.col("_date").isNotNull()))
              .select("statement_id", "page", "line", "bank", "layout", "_txn", "_date", "narration_text",
                      "ref_text", "value_date_text",
                      *[parse_amount(f"{a}_text").alias(a) for a in AMOUNTS]))
    cont = F.col("_date").isNull()
    aggs = [
        F.min_by(F.struct("line", "_date", "narration_text", "ref_text", "value_date_text", *AMOUNTS),
                 F.col("line")).alias("_open"),
        F.sort_array(F.collect_list(F.when(cont & (F.col("narration_text") != ""),
                                           F.struct("line", "narration_text")))).alias("_more"),
    ]
    for a in AMOUNTS:
        aggs.append(F.min_by(a, F.when(cont & (F.col(a) != 0), F.col("line"))).alias(f"_fill_{a}"))
    merged = staged.groupBy("statement_id", "page", "bank", "layout", "_txn").agg(*aggs)
    narration = F.expr("concat_ws(' ', _open.narration_text, _more.narration_text)")
    date = F.col("_open._date")
    gap_layout = layout.isin("CUB", "IOB")
    cols = [F.col("statement_id"), F.col("page"), F.col("bank"), F.col("layout"),
            F.col("_open.line").alias("line"), date.alias("date"), narration.alias("narration"),
            F.when(layout == F.lit("CUB"), strip_ws("replace(_open.ref_text, '-', '')"))
            .otherwise(F.col("_open.ref_text")).alias("ref_no"),
            F.when(gap_layout, date)
            .otherwise(F.coalesce(parse_date("_open.value_date_text"), date)).alias("value_date")]
    for a in AMOUNTS:
        v = F.col(f"_open.{a}")
        fills = F.lit(False)
        for bank, names in CONTINUATION_FILLS.items():
            if a in names:
                fills = fills | (layout == F.lit(bank))
        cols.append(F.when(fills & (v == 0), F.coalesce(F.col(f"_fill_{a}"), v)).otherwise(v).alias(a))
    return merged.select(*cols)


def sequence_by_page(df: DataFrame, page_cols: list[str], order_cols: list[str],
                     materialise: bool = False) -> DataFrame:
    """Number rows 1.. per statement in (page_cols, order_cols) order as ``seq``.

    Rows are numbered within each page (a bounded window); a statement-level
    prefix sum runs over the much smaller per-page row counts and is joined
    back, so a statement with very many rows is never one task's window.
    The rows feed both the counts and the join; with ``materialise`` they
    are checkpointed once (reliable checkpoint in the shared folder) so an
    expensive upstream plan is not evaluated twice.
    """
    if materialise:
        df = checkpoint(df)
    within = Window.partitionBy("statement_id", *page_cols).orderBy(*order_cols)
    numbered = df.withColumn("_n", F.row_number().over(within))
    counts = numbered.groupBy("statement_id", *page_cols).agg(F.count(F.lit(1)).alias("_c"))
    before = (Window.partitionBy("statement_id").orderBy(*page_cols)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_c").over(before), F.lit(0))).drop("_c")
    return (numbered.join(offsets, ["statement_id", *page_cols])
            .withColumn("seq", (F.col("_off") + F.col("_n")).cast("long"))
            .drop("_n", "_off"))
