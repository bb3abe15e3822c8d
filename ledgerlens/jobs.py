"""Ready-to-run jobs over a folder of input tables.

Each function takes ``(spark, root)`` where ``root`` holds the input tables
as ``<name>.parquet`` (statement_files, page_text, statement_words,
statement_cells, raw_transactions, category_rules, bank_layouts), and
returns the job's result as a DataFrame. Jobs that write tables write them
under a fresh folder in the session's shared checkpoint folder and return
what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import parse_amount, parse_date
from ledgerlens.functions.text import merchant_report as merchant_report_expr
from ledgerlens.functions.text import merchant_warehouse as merchant_warehouse_expr
from ledgerlens.functions.categories import categorise as categorise_rows
from ledgerlens.operators import accounts, extract, incremental, keywords, layout, marts, quality, report, warehouse
from ledgerlens.plans import report_batch, warehouse_jobs
from ledgerlens.plans.folder_load import folder_to_warehouse as load_folder
from ledgerlens.plans.kept_warehouse import KeptWarehouse
from ledgerlens.session import checkpoint, job_dir
from ledgerlens.sources import files as file_ops
from ledgerlens.sources.rules import load_category_rules
from ledgerlens.sources.tables import read_table

# Instant used as "now" and as the landing time when a job is run without one.
DEFAULT_NOW = dt.datetime(2026, 1, 10, 0, 0, 0, tzinfo=dt.timezone.utc)
SAMPLE_MART_QUESTION = """
SELECT account_id, date_trunc('month', txn_date) AS month, SUM(debit_amount) AS spend
FROM fct_transactions
WHERE category = 'Food & Dining' AND debit_amount > 0
GROUP BY account_id, date_trunc('month', txn_date)
ORDER BY spend DESC
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return load_category_rules(_t(spark, root, "category_rules"))


def _word_inputs(spark: SparkSession, root: str) -> list[DataFrame]:
    return [_t(spark, root, name) for name in ("statement_words", "page_text", "bank_layouts")]


def _word_table(spark: SparkSession, root: str, only: str | None = None) -> layout.WordTable:
    return layout.WordTable(*_word_inputs(spark, root), only)


# ---- layout reconstruction -------------------------------------------------

def detect_bank(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's issuing bank from the upper-cased text of its first two pages."""
    return layout.detect_bank(_t(spark, root, "page_text"))


def table_start(spark: SparkSession, root: str) -> DataFrame:
    """Per word-layout page, the top of the table header (or the fallback position); NULL skips the page."""
    return layout.table_start(_t(spark, root, "statement_words"), _t(spark, root, "page_text")).select(
        "statement_id", "page", F.col("layout").alias("bank"), "header_top")


def assign_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every word of a word-layout statement with its layout column by left edge (half-open bands)."""
    return layout.assign_columns(_t(spark, root, "statement_words"), _t(spark, root, "page_text"),
                                 _t(spark, root, "bank_layouts"))


def lines_by_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every word's line on the fixed 8.6-point grid (halves to even)."""
    return layout.lines_by_grid(_t(spark, root, "statement_words"))


def lines_by_gap(spark: SparkSession, root: str) -> DataFrame:
    """Words below the header of gap-layout pages (CUB, IOB, SBI) with their line numbers."""
    return layout.lines_by_gap(_word_table(spark, root))


def footer_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Per page, the first summary/footer line; it and everything below it are not transactions."""
    return _word_table(spark, root).footer_cutoff()


def line_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per table line with the joined text of each layout column."""
    return layout.line_cells(_word_table(spark, root))


def merge_continuations(spark: SparkSession, root: str) -> DataFrame:
    """HDFC-layout transactions: dated lines with their undated continuation lines merged in."""
    tx = extract.word_transactions(_word_table(spark, root, "HDFC"))
    return tx.select("statement_id", "seq", "page", "narration", "debit", "credit", "balance")


def extract_hdfc(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of statements read with the HDFC layout (also unknown banks)."""
    return extract.extract_layout(*_word_inputs(spark, root), "HDFC")


def extract_cub(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of City Union Bank statements."""
    return extract.extract_layout(*_word_inputs(spark, root), "CUB")


def extract_iob(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of Indian Overseas Bank statements."""
    return extract.extract_layout(*_word_inputs(spark, root), "IOB")


def extract_sbi(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of State Bank of India statements."""
    return extract.extract_layout(*_word_inputs(spark, root), "SBI")


def extract_pnb(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of Punjab National Bank statements from their ruled-table rows."""
    return extract.extract_pnb(_t(spark, root, "statement_cells"))


def extract_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every statement's transactions from its own bank's extractor, with the detected bank."""
    return extract.extract_transactions(_t(spark, root, "statement_words"), _t(spark, root, "statement_cells"),
                                        _t(spark, root, "page_text"), _t(spark, root, "bank_layouts"))


def normalise_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct word and PNB date cell text with its parsed day-first date (NULL if none)."""
    words = _t(spark, root, "statement_words").select("text")
    cells = _t(spark, root, "statement_cells").select(F.try_element_at("cells", F.lit(2)).alias("text"))
    texts = words.unionByName(cells).filter(F.col("text").isNotNull()).distinct()
    return texts.select("text", parse_date("text").alias("parsed_date"))


def normalise_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct PNB amount cell text with its parsed non-negative amount."""
    cells = _t(spark, root, "statement_cells").filter(F.col("cells").isNotNull())
    texts = cells.select(F.explode(F.array(*[F.try_element_at("cells", F.lit(i)) for i in (6, 7, 8)])).alias("text"))
    return texts.distinct().select("text", parse_amount("text").alias("amount"))


# ---- report path -------------------------------------------------------------

def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return report.enrich(report.ledger_from_raw(_t(spark, root, "raw_transactions")), _rules(spark, root))


def _enriched_shared(spark: SparkSession, root: str) -> DataFrame:
    """Enriched rows checkpointed once, for jobs that read them from several
    branches (statistics, rankings, anomalies)."""
    return checkpoint(_enriched(spark, root))


def category_rules_load(spark: SparkSession, root: str) -> DataFrame:
    """The keyword rule file normalised and ranked in application order."""
    return _rules(spark, root)


def dedupe_statement(spark: SparkSession, root: str) -> DataFrame:
    """Identity of the rows each statement keeps after dropping repeats (first load only)."""
    return report.dedupe_statement(report.ledger_from_raw(_t(spark, root, "raw_transactions"))).select(
        "statement_id", "seq")


def duplicate_payments(spark: SparkSession, root: str) -> DataFrame:
    """Repeat groups collapsed by the statement de-duplication, for review."""
    return report.duplicate_payments(report.ledger_from_raw(_t(spark, root, "raw_transactions")))


def merchant_report(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct narration with the merchant name the statement report shows."""
    n = _t(spark, root, "raw_transactions").select("narration").filter(F.col("narration").isNotNull()).distinct()
    return n.select("narration", merchant_report_expr("narration").alias("merchant"))


def merchant_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct narration with the merchant name the warehouse stores."""
    n = _t(spark, root, "raw_transactions").select("narration").distinct()
    return n.select("narration", merchant_warehouse_expr("narration").alias("merchant"))


def categorise(spark: SparkSession, root: str) -> DataFrame:
    """The rule category of every raw row."""
    key = ["statement_id", "seq", "_loaded_at"]
    rows = (_t(spark, root, "raw_transactions")
            .groupBy(*key).agg(F.min(F.struct(F.coalesce("narration", F.lit("")).alias("narration"),
                                              F.coalesce("credit", F.lit(0.0)).alias("credit"))).alias("_r"))
            .select(*key, "_r.narration", "_r.credit"))
    return categorise_rows(rows, _rules(spark, root), "narration", "credit").select(*key, "category")


def clean_and_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's cleaned listing: de-duplicated rows with merchant and category."""
    return _enriched(spark, root).select(*report.ENRICHED_COLUMNS)


def monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Income, expense and net cash flow per statement and calendar month."""
    return report.monthly_summary(_enriched(spark, root))


def account_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    """Income, expense and net per account and calendar month, across its statements."""
    return report.account_cash_flow(report.ledger_from_raw(_t(spark, root, "raw_transactions")))


def balance_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose printed balance doesn't follow from the amounts: lost, doubled or misread transactions."""
    return report.balance_breaks(report.ledger_from_raw(_t(spark, root, "raw_transactions")))


def statement_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Months without a statement between an account's statements, to spot missing uploads."""
    return report.statement_coverage(_t(spark, root, "raw_transactions"))


def category_summary(spark: SparkSession, root: str) -> DataFrame:
    """Money and transaction count per statement and category."""
    return report.category_summary(_enriched(spark, root))


def top_merchants(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's ten merchants with the largest total debits."""
    return report.top_merchants(_enriched(spark, root))


def debit_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's positive-debit count, mean, population deviation and outlier threshold."""
    return report.debit_stats(_enriched(spark, root))


def spending_stats(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's nine spending measures."""
    return report.spending_stats(_enriched(spark, root))


def statement_summary(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's headline summary: spend, income, net flow, counts and top category."""
    return report.statement_summary(_enriched_shared(spark, root))


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each statement's debits far above its usual debit size."""
    return report.detect_anomalies(_enriched_shared(spark, root))


def anomaly_reasons(spark: SparkSession, root: str) -> DataFrame:
    """A plain-language reason for each unusual debit of a statement."""
    return report.anomaly_reasons(_enriched_shared(spark, root))


def statement_digest(spark: SparkSession, root: str) -> DataFrame:
    """One nested digest per statement for question answering."""
    return report.statement_digest(_enriched_shared(spark, root))


def summary_messages(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown-escaped chat digest message per statement."""
    return report.summary_messages(report.statement_summary(_enriched_shared(spark, root)))


def summary_json(spark: SparkSession, root: str) -> DataFrame:
    """Writes one JSON document per statement and returns them."""
    return report_batch.write_summary_json(report.statement_summary(_enriched_shared(spark, root)), job_dir(spark, "summary_json"))


def report_tables(spark: SparkSession, root: str) -> DataFrame:
    """Writes the six report datasets; returns rows written per dataset and statement."""
    enriched = _enriched_shared(spark, root)
    out = job_dir(spark, "report_tables")
    report_batch.write_reports(enriched, out)
    frames = [spark.read.parquet(f"{out}/{name}").groupBy("statement_id").agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("dataset", F.lit(name)) for name in report_batch.REPORT_DATASETS]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result.select("dataset", "statement_id", "rows")


# ---- warehouse ---------------------------------------------------------------

def _raw(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "raw_transactions")


def _staged(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.stage_transactions(_raw(spark, root))


def _categorised(spark: SparkSession, root: str) -> DataFrame:
    return warehouse.categorised_transactions(_staged(spark, root), _rules(spark, root))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact; it reads the categorised rows twice (rows and account sums), so they are stored once."""
    return warehouse.fact_transactions(checkpoint(_categorised(spark, root)))


def surrogate_key(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct id field set of the raw table with its stable transaction id."""
    return warehouse.surrogate_keys(_raw(spark, root))


def dedupe_loads(spark: SparkSession, root: str) -> DataFrame:
    """Identity of the raw rows kept after removing re-load repeats (earliest load wins)."""
    return warehouse.dedupe_loads(_raw(spark, root)).select("statement_id", "seq", "_loaded_at")


def stage_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged warehouse rows: ids, trimmed text, decimal amounts, warehouse merchant."""
    return _staged(spark, root).select(*warehouse.STAGED_COLUMNS)


def keyword_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every (staged row, rule) match, for auditing the categorisation."""
    return warehouse.staged_keyword_matches(_staged(spark, root), _rules(spark, root)).drop("_rule_rank")


def categorised_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows with their best-matching rule category."""
    return _categorised(spark, root).select(
        "statement_id", "seq", "_loaded_at", "transaction_id", "account_id", "txn_date", "merchant",
        "debit_amount", "credit_amount", "category")


def fact_transactions(spark: SparkSession, root: str) -> DataFrame:
    """The transaction fact, flagged against each account's whole debit history."""
    return _fact(spark, root)


def anomaly_context(spark: SparkSession, root: str) -> DataFrame:
    """Flagged facts with the account's mean debit, as context for explanations."""
    return warehouse.anomaly_context(_fact(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension from the first to the last staged date."""
    return marts.dim_date(_staged(spark, root))


def dim_merchant(spark: SparkSession, root: str) -> DataFrame:
    """The merchant dimension with counts and first and last dates."""
    return marts.dim_merchant(_staged(spark, root))


def dim_category(spark: SparkSession, root: str) -> DataFrame:
    """The observed categories with income/expense group."""
    return marts.dim_category(_categorised(spark, root))


def agg_monthly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Income, expense, net and count per account and calendar month."""
    categorised = checkpoint(_categorised(spark, root))
    return marts.agg_monthly_summary(marts.month_totals(warehouse.fact_transactions(categorised)), marts.dim_date(categorised))


def agg_category_spend(spark: SparkSession, root: str) -> DataFrame:
    """Money and count per account and category with the category group."""
    categorised = checkpoint(_categorised(spark, root))
    return marts.agg_category_spend(marts.category_totals(warehouse.fact_transactions(categorised)), marts.dim_category(categorised))


def dominant_category(spark: SparkSession, root: str) -> DataFrame:
    """Each merchant's most frequent category."""
    return marts.dominant_category(_categorised(spark, root))


def top_merchants_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Each account's ten merchants with the largest total debits over the whole fact."""
    return marts.top_merchants_by_account(_categorised(spark, root))


def category_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly debit spend on one category (default Food & Dining) per account."""
    return marts.category_by_month(_categorised(spark, root))


def reload_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per statement: loads, raw rows and rows the warehouse discards as repeats."""
    return marts.reload_audit(_raw(spark, root))


def rule_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per rule: staged rows matched and decided; plus the two fallback categories."""
    return marts.rule_coverage(_staged(spark, root), _rules(spark, root))


def keyword_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Keywords that, added to the rule file, would cover the most spending that no rule matches yet."""
    return keywords.keyword_suggestions(_staged(spark, root), _rules(spark, root))


# ---- incremental tables --------------------------------------------------------

def _kept(spark: SparkSession, root: str, name: str, with_marts: bool = False) -> KeptWarehouse:
    """A new kept warehouse with all loads appended and all daily runs applied."""
    kept = KeptWarehouse(spark, job_dir(spark, name))
    kept.append(_raw(spark, root))
    kept.refresh(_rules(spark, root), with_marts)
    return kept


def fact_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The kept fact table after every daily run: only unseen ids inserted, flags frozen at insertion."""
    return _kept(spark, root, "facts").fact().select(*incremental.INCREMENTAL_COLUMNS)


def fact_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Overwrites a fact table with a full rebuild and returns its rows."""
    path = f"{job_dir(spark, 'fact_full_refresh')}/fact"
    fact = warehouse_jobs.overwrite_fact(_raw(spark, root), _rules(spark, root), path)
    return fact.select("statement_id", "seq", "_loaded_at", "transaction_id", "account_id", "txn_date",
                       "debit_amount", "credit_amount", "category", "is_anomaly")


def merchant_category_history(spark: SparkSession, root: str) -> DataFrame:
    """Validity history of each merchant's dominant category after every daily run."""
    return _kept(spark, root, "history").history()


# ---- data quality ----------------------------------------------------------------

def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return warehouse_jobs.full_refresh_tables(_raw(spark, root), _rules(spark, root), materialise=True).as_dict()


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the 24 declared not-null columns."""
    return quality.check_not_null(_tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    """Duplicated values in the declared unique columns."""
    return quality.check_unique(_tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Values outside the declared category and category-group domains."""
    return quality.check_accepted_values(_tables(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    """Fact dimension keys without a dimension row."""
    return quality.check_relationships(_tables(spark, root))


def check_debit_xor_credit(spark: SparkSession, root: str) -> DataFrame:
    """Facts carrying both a debit and a credit."""
    return quality.check_debit_xor_credit(_categorised(spark, root))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Whether the raw table's latest load is more than two days old."""
    return quality.check_freshness(_raw(spark, root), DEFAULT_NOW)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure counts of all 36 declared data tests."""
    return quality.quality_report(_tables(spark, root))


# ---- jobs and sinks ------------------------------------------------------------------

def warehouse_daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every daily run over the loads: facts, dimensions, aggregates, history, explanations and the
    declared tests, whose report it returns. A scheduled job passes ``fail_on_test_failure`` to
    :meth:`KeptWarehouse.refresh`, so that a failed test fails the run."""
    return _kept(spark, root, "warehouse", with_marts=True).quality_report()


def explanations_sink(spark: SparkSession, root: str) -> DataFrame:
    """Replaces an explanations table with one reason per flagged fact and returns it."""
    path = f"{job_dir(spark, 'explanations')}/explanations"
    warehouse_jobs.write_explanations(_fact(spark, root), path)
    return spark.read.parquet(path)


def model_explanations(spark: SparkSession, root: str) -> DataFrame:
    """One sentence per flagged fact from a language-model writer (template when none)."""
    return warehouse_jobs.model_explanations(warehouse.anomaly_context(_fact(spark, root)))


def mart_sql(spark: SparkSession, root: str) -> DataFrame:
    """A sample read-only question over the six marts (food spend by month), at most 100 rows."""
    tables = warehouse_jobs.full_refresh_tables(_raw(spark, root), _rules(spark, root), materialise=True)
    return warehouse_jobs.mart_sql(tables, SAMPLE_MART_QUESTION)


def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Extracts every statement, stamps one load time, appends to a raw table."""
    rows = warehouse_jobs.raw_landing(_t(spark, root, "statement_words"), _t(spark, root, "statement_cells"),
                                      _t(spark, root, "page_text"), _t(spark, root, "bank_layouts"), DEFAULT_NOW)
    kept = KeptWarehouse(spark, job_dir(spark, "raw"))
    kept.append(rows.withColumn("account_id", F.lit(None)))
    return kept.raw().select(
        "statement_id", "seq", "txn_date", "narration", "ref_no", "value_date", "debit", "credit", "balance",
        "bank_name", "statement_period_start", "statement_period_end", "_loaded_at")


def raw_append(spark: SparkSession, root: str) -> DataFrame:
    """Appends the loads to an empty raw table; reports rows per load and running totals."""
    kept = KeptWarehouse(spark, job_dir(spark, "raw"))
    kept.append(_raw(spark, root))
    return warehouse_jobs.raw_append_report(kept.loads())


# ---- uploads -----------------------------------------------------------------------

def statement_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every statement PDF in the listing with its statement id."""
    return file_ops.statement_scan(_t(spark, root, "statement_files"))


def statement_admission(spark: SparkSession, root: str) -> DataFrame:
    """Each listed file accepted or rejected with the first failed rule."""
    return file_ops.statement_admission(_t(spark, root, "statement_files")).drop("modification_time")


def statement_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected uploads per arrival day and reason."""
    return file_ops.statement_rejects(file_ops.statement_admission(_t(spark, root, "statement_files")))


def _statement_inputs(spark: SparkSession, root: str) -> report_batch.StatementInputs:
    return report_batch.StatementInputs(
        files=_t(spark, root, "statement_files"), page_text=_t(spark, root, "page_text"),
        words=_t(spark, root, "statement_words"), cells=_t(spark, root, "statement_cells"),
        rules=_rules(spark, root), layouts=_t(spark, root, "bank_layouts"))


def statement_report_batch(spark: SparkSession, root: str) -> DataFrame:
    """Reports for every listed file (admit, extract, clean, summarise, flag, write)."""
    out = job_dir(spark, "reports")
    return report_batch.statement_report_batch(_statement_inputs(spark, root), out_dir=out)


def statement_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every word and table cell of the uploaded PDF files; damaged files stay as rows."""
    return file_ops.statement_decode(_t(spark, root, "statement_pdfs"))


def folder_reports(spark: SparkSession, root: str) -> DataFrame:
    """From whole PDF files to reports in one call: admit, decode, extract, clean, summarise, flag and write."""
    return report_batch.folder_reports(_t(spark, root, "statement_pdfs"), _rules(spark, root), _t(spark, root, "bank_layouts"),
                                       job_dir(spark, "folder_reports"))


def folder_to_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Loads whole PDF files into a new kept warehouse and returns its fact table."""
    kept = KeptWarehouse(spark, job_dir(spark, "warehouse"))
    fact = load_folder(kept, _t(spark, root, "statement_pdfs"), _rules(spark, root), _t(spark, root, "bank_layouts"),
                       fail_on_test_failure=False)
    return fact.select(F.col("statement_id").alias("path"), "seq", "account_id", "txn_date", "merchant", "debit_amount",
                       "credit_amount", "balance", "category", "bank_name", "is_anomaly", "inserted_at")


# ---- accounts and payees -------------------------------------------------------------

def average_balances(spark: SparkSession, root: str) -> DataFrame:
    """Average and lowest daily closing balance per account and month."""
    return accounts.average_balances(_raw(spark, root))


def monthly_payments(spark: SparkSession, root: str) -> DataFrame:
    """What each account pays once a month, such as subscriptions, rent and loan instalments."""
    return accounts.monthly_payments(_staged(spark, root))


def payee_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which merchant names are the same payee, by the payment handles they share."""
    return accounts.payee_groups(checkpoint(_staged(spark, root)))


def recover_unread_statements(spark: SparkSession, root: str) -> DataFrame:
    """Transactions of statements that their detected layout can't read, in the layout that fits. The
    statements that no layout reads are written beside the job's other files."""
    rows, unreadable = extract.recover_unread(*[_t(spark, root, name) for name in (
        "statement_words", "statement_cells", "page_text", "bank_layouts")])
    unreadable.write.parquet(f"{job_dir(spark, 'recovered')}/unreadable")
    return rows
