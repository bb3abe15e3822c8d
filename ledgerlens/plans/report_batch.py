"""Statement report batch: from a folder listing, or whole PDF files, to per-statement reports.

Admit uploads, extract transactions of admitted statements only, clean and
enrich them, summarise and flag unusual debits, then write the six report
datasets and one JSON summary per statement. Every listed file gets a
report row: rejected uploads and statements without transactions are kept
as 'rejected' rows with a reason.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.extract import extract_transactions
from ledgerlens.operators.report import (ENRICHED_COLUMNS, category_summary, detect_anomalies, enrich,
                                         monthly_summary, statement_summary, top_merchants)
from ledgerlens.session import checkpoint
from ledgerlens.sources.files import (Decoder, decode_files, page_cells, page_texts, page_words, reject_reason,
                                      statement_admission, statement_name)
from ledgerlens.sources.pdf import read_pdf

REPORT_COLUMNS = ["path", "statement_id", "status", "reject_reason", "bank", "total_spend", "total_income",
                  "net_cash_flow", "transactions", "anomalies", "top_category"]
FOLDER_COLUMNS = ["path", "account_id", *REPORT_COLUMNS[1:]]
REPORT_DATASETS = ["summary", "transactions", "monthly", "categories", "merchants", "anomalies"]
SUMMARY_JSON_FIELDS = ["total_spend", "total_income", "net_cash_flow", "transactions", "anomalies", "top_category"]


@dataclass
class StatementInputs:
    files: DataFrame
    page_text: DataFrame
    words: DataFrame
    cells: DataFrame
    rules: DataFrame
    layouts: DataFrame


def ledger_from_extracted(tx: DataFrame) -> DataFrame:
    """Extracted transactions in the ledger shape the report expects."""
    return tx.select("statement_id", "seq", F.col("date").alias("txn_date"), "narration", "ref_no",
                     "value_date", "debit", "credit", "balance", F.col("bank").alias("bank_name"))


def admitted_transactions(inputs: StatementInputs, admission: DataFrame) -> DataFrame:
    """Extract only statements with an admitted upload (checked before decoding)."""
    ok = admission.filter(F.col("admitted")).select("statement_id").distinct()

    def pick(df: DataFrame) -> DataFrame:
        return df.join(ok, "statement_id", "left_semi")

    return extract_transactions(pick(inputs.words), pick(inputs.cells), pick(inputs.page_text), inputs.layouts)


def report_rows(admission: DataFrame, summary: DataFrame, banks: DataFrame) -> DataFrame:
    """One report row per listed file."""
    j = admission.join(summary, "statement_id", "left").join(banks, "statement_id", "left")
    has_rows = F.col("transactions").isNotNull()
    status = F.when(F.col("admitted") & has_rows, F.lit("ok")).otherwise(F.lit("rejected"))
    reason = F.when(~F.col("admitted"), F.col("reject_reason")).when(~has_rows, F.lit("no_transactions"))
    ok = F.col("admitted") & has_rows
    measures = [F.when(ok, F.col(c)).alias(c) for c in REPORT_COLUMNS[5:]]
    kept = [c for c in ("path", "account_id", "statement_id") if c in admission.columns]
    return j.select(*kept, status.alias("status"), reason.alias("reject_reason"),
                    F.when(ok, F.col("bank")).alias("bank"), *measures)


def summary_json(summary: DataFrame) -> DataFrame:
    """statement_id and one JSON document of the summary (nulls kept)."""
    doc = F.to_json(F.struct(*SUMMARY_JSON_FIELDS), {"ignoreNullFields": "false"})
    return summary.select("statement_id", doc.alias("summary_json"))


def write_summary_json(summary: DataFrame, path: str) -> DataFrame:
    """Write each summary as one JSON document, one per line beside its statement_id; returns them as read back."""
    nested = summary.select("statement_id", F.struct(*SUMMARY_JSON_FIELDS).alias("summary"))
    nested.write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return summary_json(summary.sparkSession.read.schema(nested.schema).json(path).select("statement_id", "summary.*"))


def write_reports(enriched: DataFrame, out_dir: str) -> DataFrame:
    """Write the six report datasets (Parquet, clustered by statement) and the JSON summaries.

    The transaction listing marks unusual debits and shows zero amounts as blanks (NULL).
    Unusual debits and summaries are worked out once: later datasets read what was written.
    Each dataset replaces its own folder under ``out_dir``. Returns the summaries.
    """
    def written(name: str, df: DataFrame) -> DataFrame:
        df.sortWithinPartitions("statement_id").write.mode("overwrite").parquet(f"{out_dir}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    unusual = written("anomalies", detect_anomalies(enriched))
    summary = written("summary", statement_summary(enriched, unusual))
    marked = unusual.select("statement_id", "seq", F.lit(True).alias("_unusual"))
    listing = enriched.join(marked, ["statement_id", "seq"], "left").withColumn("is_anomaly", F.coalesce("_unusual", F.lit(False)))
    written("transactions", listing.select(*[F.nullif(F.col(c), F.lit(0)).alias(c) if c in ("debit", "credit") else F.col(c)
                                             for c in ENRICHED_COLUMNS]))
    written("monthly", monthly_summary(enriched))
    written("categories", category_summary(enriched))
    written("merchants", top_merchants(enriched))
    write_summary_json(summary, f"{out_dir}/summary_json")
    return summary


def statement_banks(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("statement_id").agg(F.max("bank_name").alias("bank"))


def statement_report_batch(inputs: StatementInputs, out_dir: str | None = None) -> DataFrame:
    """Report rows for every listed file; writes reports when ``out_dir`` is given.

    The enriched rows feed seven outputs, so they are checkpointed once
    (reliable checkpoint in the session's shared folder) to cut the lineage.
    """
    admission = statement_admission(inputs.files)
    enriched = enrich(ledger_from_extracted(admitted_transactions(inputs, admission)), inputs.rules)
    if out_dir is None:
        summary = statement_summary(enriched)
    else:
        enriched = checkpoint(enriched)
        summary = write_reports(enriched, out_dir)
    return report_rows(admission, summary, statement_banks(enriched)).select(*REPORT_COLUMNS)


def folder_reports(files: DataFrame, rules: DataFrame, layouts: DataFrame, out_dir: str,
                   decoder: Decoder = read_pdf) -> DataFrame:
    """From a folder of whole statement PDFs to finished reports.

    ``files`` is a listing with whole bodies (path, modification_time, length, content, and
    account_id where known). Each path is a statement of its own. Files are checked before
    they are decoded; rejected ones, ones that can't be decoded and ones without transactions
    stay as rows with a reject_reason. The six report datasets and the JSON summaries go to
    ``out_dir``, with the path as statement_id. Returns one row per file.
    """
    pages = checkpoint(decode_files(files, decoder))
    enriched = checkpoint(enrich(ledger_from_extracted(transactions_of_pages(pages, layouts)), rules))
    summary = write_reports(enriched, out_dir)
    account = F.col("account_id") if "account_id" in files.columns else F.lit(None).cast("string")
    failed = pages.where("error is not null").select("path", "error")
    listed = (files.select("path", account.alias("account_id"), F.col("path").alias("statement_id"), reject_reason().alias("reason"))
              .join(failed, "path", "left").withColumn("reject_reason", F.coalesce("reason", "error"))
              .withColumn("admitted", F.col("reject_reason").isNull()))
    return report_rows(listed, summary, statement_banks(enriched)).withColumn(
        "statement_id", statement_name(F.col("path"))).select(*FOLDER_COLUMNS)


def transactions_of_pages(pages: DataFrame, layouts: DataFrame) -> DataFrame:
    """Transactions of decoded pages, by each statement's own bank; statement_id is the path."""
    return extract_transactions(page_words(pages), page_cells(pages), page_texts(pages), layouts)
