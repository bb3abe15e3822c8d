"""From a folder of whole statement PDFs to the kept warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.plans.kept_warehouse import KeptWarehouse
from ledgerlens.plans.report_batch import transactions_of_pages
from ledgerlens.plans.warehouse_jobs import landed
from ledgerlens.session import checkpoint
from ledgerlens.sources.files import Decoder, decode_files
from ledgerlens.sources.pdf import read_pdf


def folder_to_warehouse(kept: KeptWarehouse, files: DataFrame, rules: DataFrame, layouts: DataFrame,
                        decoder: Decoder = read_pdf, fail_on_test_failure: bool = True) -> DataFrame:
    """Load the files that the warehouse doesn't have yet, apply the daily runs and return the fact table.

    Each file (path, account_id, modification_time, length, content) with transactions is one
    load, with its path as statement_id and its modification time as load time. Files that are
    rejected, damaged or empty add nothing. A second call with the same folder decodes only
    what gave no rows before, and leaves the facts as they are.
    """
    known = kept.loads().select(F.col("statement_id").alias("path"), F.col("_loaded_at").alias("modification_time"))
    new = files.join(known, ["path", "modification_time"], "left_anti")
    pages = checkpoint(decode_files(new, decoder))
    loads = new.select(F.col("path").alias("statement_id"), "account_id", F.col("modification_time").alias("_loaded_at"))
    kept.append(landed(transactions_of_pages(pages, layouts)).join(loads, "statement_id"))
    kept.refresh(rules, fail_on_test_failure=fail_on_test_failure)
    return kept.fact()
