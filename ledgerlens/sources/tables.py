"""Explicit schemas of the input tables and a reader that enforces them.

Schemas are never inferred: every read selects and casts the declared
columns, so column pruning reaches the Parquet scan and a drifting file
schema fails early instead of changing results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATEMENT_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

STATEMENT_PDFS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("account_id", T.StringType()),
    *STATEMENT_FILES.fields[1:],
])

PAGE_TEXT = T.StructType([
    T.StructField("statement_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

STATEMENT_WORDS = T.StructType([
    T.StructField("statement_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("word_idx", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("x0", T.DoubleType()),
    T.StructField("top", T.DoubleType()),
])

STATEMENT_CELLS = T.StructType([
    T.StructField("statement_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("table_idx", T.IntegerType()),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

RAW_TRANSACTIONS = T.StructType([
    T.StructField("account_id", T.StringType()),
    T.StructField("statement_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("narration", T.StringType()),
    T.StructField("ref_no", T.StringType()),
    T.StructField("value_date", T.DateType()),
    T.StructField("debit", T.DoubleType()),
    T.StructField("credit", T.DoubleType()),
    T.StructField("balance", T.DoubleType()),
    T.StructField("bank_name", T.StringType()),
    T.StructField("statement_period_start", T.DateType()),
    T.StructField("statement_period_end", T.DateType()),
    T.StructField("_loaded_at", T.TimestampType()),
])

CATEGORY_RULES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("priority", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("keyword", T.StringType()),
    T.StructField("requires_credit", T.StringType()),
])

BANK_LAYOUTS = T.StructType([
    T.StructField("bank", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("x_start", T.DoubleType()),
    T.StructField("x_end", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "statement_files": STATEMENT_FILES,
    "statement_pdfs": STATEMENT_PDFS,
    "page_text": PAGE_TEXT,
    "statement_words": STATEMENT_WORDS,
    "statement_cells": STATEMENT_CELLS,
    "raw_transactions": RAW_TRANSACTIONS,
    "category_rules": CATEGORY_RULES,
    "bank_layouts": BANK_LAYOUTS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast a DataFrame to ``schema``, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with its declared schema."""
    schema = SCHEMAS[name]
    return conform(spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet"), schema)
