"""Statement uploads: folder listing, admission checks and decoding.

The listing has the shape Spark's ``binaryFile`` source produces (path,
modification_time, length, content); :func:`list_folder` reads a real
landing folder into it. Admission never drops a file silently: every file
gets a row, rejected ones with the first failed rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerlens.session import checkpoint
from ledgerlens.sources.pdf import Page, read_pdf

MAX_UPLOAD_MB = 20
PDF_MAGIC_HEX = "255044462D"  # the five bytes '%PDF-'


def list_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """A landing folder as a file listing (every file; admission filters)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
            .load(folder)
            .select("path", F.col("modificationTime").alias("modification_time"), "length", "content"))


def _file_name(path: F.Column) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def is_pdf_name(path: F.Column) -> F.Column:
    return F.lower(path).endswith(".pdf")


def statement_scan(files: DataFrame) -> DataFrame:
    """Every '.pdf' file (any case), with the statement id from its name
    (last path segment without its 4-character suffix)."""
    name = _file_name(F.col("path"))
    return (files.filter(is_pdf_name(F.col("path")))
            .select(F.expr("substring(element_at(split(path, '/'), -1), 1, "
                           "length(element_at(split(path, '/'), -1)) - 4)").alias("statement_id"),
                    "path", "modification_time", "length")
            .withColumn("statement_id", F.coalesce("statement_id", name)))


def statement_name(path: F.Column) -> F.Column:
    """The file name without its last suffix."""
    return F.regexp_replace(_file_name(path), r"\.[^.]*$", "")


def reject_reason(max_mb: int = MAX_UPLOAD_MB) -> F.Column:
    """The first admission rule that a file fails, or NULL: not_pdf, empty, too_large (listed length), bad_header."""
    content = F.col("content")
    return (F.when(~is_pdf_name(F.col("path")), F.lit("not_pdf"))
              .when((F.col("length") == 0) | content.isNull() | (F.length(content) == 0), F.lit("empty"))
              .when(F.col("length") > F.lit(max_mb * 1048576), F.lit("too_large"))
              .when(F.hex(F.substring(content, 1, 5)) != F.lit(PDF_MAGIC_HEX), F.lit("bad_header")))


def statement_admission(files: DataFrame, max_mb: int = MAX_UPLOAD_MB) -> DataFrame:
    """Accept or reject each file; reject_reason is the first failed rule (see :func:`reject_reason`)."""
    reason = reject_reason(max_mb)
    return files.select(
        "path", statement_name(F.col("path")).alias("statement_id"), "length",
        reason.isNull().alias("admitted"), reason.alias("reject_reason"), "modification_time")


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86_400)).cast("int"))


def statement_rejects(admission: DataFrame) -> DataFrame:
    """Rejected uploads per UTC arrival day and reason: files and bytes."""
    return (admission.filter(~F.col("admitted"))
            .groupBy(utc_date(F.col("modification_time")).alias("arrival_date"), "reject_reason")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")))


# One row for each page; a file that can't be decoded has one row with an error instead.
DECODED = ("path string, page int, text string, words array<struct<text:string,x0:double,top:double>>, "
           "tables array<array<array<string>>>, error string")
Decoder = Callable[[bytes], Iterable[Page]]
FILES_AT_ONCE = 20  # whole files sent to a decoding process in one batch
PAGES_AT_ONCE = 50


def decode_files(files: DataFrame, decoder: Decoder = read_pdf, max_mb: int = MAX_UPLOAD_MB) -> DataFrame:
    """Pages of the files that :func:`statement_admission` accepts, by a per-file ``decoder``.

    ``decoder(content)`` returns the file's pages in order (see
    :class:`~ledgerlens.sources.pdf.Page`); they are numbered from 1. A file on which it
    fails becomes one row with error ``decode_error``. Each path is decoded by itself, even
    if names or bodies are equal. Several tables come from the result, so store it first.
    """
    kinds = to_arrow_schema(T.StructType.fromDDL(DECODED))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                try:
                    rows = [{"path": path, "page": k, "text": page.text, "tables": page.tables,
                             "words": [dict(zip(("text", "x0", "top"), word)) for word in page.words]}
                            for k, page in enumerate(decoder(content.as_py()), 1)]
                except Exception:  # one bad file must not fail the job
                    rows = [{"path": path, "error": "decode_error"}]
                for k in range(0, len(rows), PAGES_AT_ONCE):
                    yield pa.RecordBatch.from_pylist(rows[k:k + PAGES_AT_ONCE], schema=kinds)

    # Spark reads the batch size when the job runs, so it stays lowered.
    conf, size = files.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(conf.get(size)) <= FILES_AT_ONCE:
        conf.set(size, FILES_AT_ONCE)
    return files.where(reject_reason(max_mb).isNull()).select("path", "content").mapInArrow(decode, DECODED)


def page_texts(pages: DataFrame) -> DataFrame:
    """statement_id (the path), page and text of every decoded page."""
    return pages.where("error is null").select(F.col("path").alias("statement_id"), "page", "text")


def page_words(pages: DataFrame) -> DataFrame:
    """The words outside tables as rows, in the shape of the statement_words table; statement_id is the path."""
    return (pages.select("path", "page", F.posexplode("words").alias("word_idx", "word"))
            .select(F.col("path").alias("statement_id"), "page", "word_idx", "word.text", "word.x0", "word.top"))


def page_cells(pages: DataFrame) -> DataFrame:
    """The rows of tables, in the shape of the statement_cells table; statement_id is the path."""
    return (pages.select("path", "page", F.posexplode("tables").alias("table_idx", "rows"))
            .select(F.col("path").alias("statement_id"), "page", "table_idx", F.posexplode("rows").alias("row_idx", "cells")))


def statement_decode(files: DataFrame, decoder: Decoder = read_pdf) -> DataFrame:
    """Every word and every table cell of the admitted files, one row each.

    Words have item_idx (from 0 per page), x0 and top; cells have table_idx, row_idx and
    item_idx (their place in the row). A file that can't be decoded stays as one row with an
    error.
    """
    pages = checkpoint(decode_files(files, decoder))
    none = F.lit(None)
    words = page_words(pages).select(
        F.col("statement_id").alias("path"), "page", none.cast("int").alias("table_idx"), none.cast("int").alias("row_idx"),
        F.col("word_idx").alias("item_idx"), "text", "x0", "top", none.cast("string").alias("error"))
    cells = page_cells(pages).select(
        F.col("statement_id").alias("path"), "page", "table_idx", "row_idx", F.posexplode("cells").alias("item_idx", "text"),
        none.cast("double").alias("x0"), none.cast("double").alias("top"), none.cast("string").alias("error"))
    failed = pages.where("error is not null").select(
        "path", *[none.cast("int").alias(c) for c in ("page", "table_idx", "row_idx", "item_idx")], none.cast("string").alias("text"),
        none.cast("double").alias("x0"), none.cast("double").alias("top"), "error")
    return words.union(cells).union(failed).select(
        "path", statement_name(F.col("path")).alias("statement_id"), "page", "table_idx", "row_idx", "item_idx", "text",
        "x0", "top", "error")
