"""From raw documents to packed training sequences.

``run(spark, root)`` applies the stages in order to the ``documents`` table below
``root``. Each stage takes (spark, docs, root) and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, jaccard, language, lines, packing
from ledgerlens.llm.common import stored
from ledgerlens.llm.queries import documents, ranks_file


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the documents whose text is in a known language.

    Out go texts without letters and those of which no language has half the letters.
    """
    own = F.struct(*[c for c in docs.columns if c != "text"]).alias("own")  # kept apart from the model's columns
    found = language.identify(docs.select("doc_id", "text", own), language.train(docs))
    return (found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5))
            .select(*[F.col("text") if c == "text" else F.col("own").getField(c).alias(c) for c in docs.columns]))


def without_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the lines that a source repeats on many of its documents."""
    return lines.drop_boilerplate(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies.

    Of rows that repeat both doc_id and text, one stays; rows without doc_id all stay.
    """
    groups = jaccard.similar_documents(docs)
    copies = groups.where("component_id <> doc_id").select("doc_id")
    left = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    repeated = stored(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, exact or edited.

    Items of one or two words, such as bare answers, occur in clean documents too and drop none.
    """
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items.where(decontamination.word_count("text") >= 3))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of at most 1,024."""
    return packing.pack_documents(docs, ranks_file())


STAGES = [
    ("language identification", identified),
    ("line de-duplication", without_boilerplate),
    ("near-copy removal", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("sequence packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents below ``root``; returns the packed pieces."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
