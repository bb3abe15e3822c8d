"""Ready-to-run corpus jobs over a folder of Parquet tables.

Each takes (spark, root) and applies one operator to all documents of the
``documents`` table; where an operator's output is long, the job reduces it to
checksums and spans for comparison between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import (decontamination, fingerprints, infilling, jaccard, language, lines, packing, personal_data,
                            scoring, sharding, spans, urls)
from ledgerlens.llm.common import stored


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def ranks_file() -> str:
    """Ranks of the byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def remainder(n: int):
    """Remainder of the CRC-32 of doc_id as text, which deals documents into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % n


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024, with a checksum of the ids."""
    pieces = packing.token_pieces(documents(spark, root), ranks_file()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(stored(pieces, "pieces"))


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of every text under a model learnt from nine tenths of them."""
    docs = documents(spark, root)
    model, scores = scoring.train_and_score(docs, remainder(10) != 0)
    return scores.select(
        "doc_id", (remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def balanced_shards(spark: SparkSession, root: str) -> DataFrame:
    """Spread documents that are filed by source over 24 shards of near equal bytes."""
    docs = documents(spark, root).select("doc_id", "text", "source")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    placed = sharding.reshard(docs, F.pmod(F.xxhash64("source"), F.lit(24)), size, 24)
    written = sharding.rewrite_shards(placed.drop("source"), all_shards=True)
    return written.select("doc_id", size.alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_trial(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, compared with an edited copy's and the next document's."""
    return fingerprints.edit_trial(documents(spark, root))


def unrepeated_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the passages that an earlier document has."""
    return spans.drop_repeated_spans(documents(spark, root))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learnt from the labels of two thirds of them."""
    docs = documents(spark, root)
    model = language.train(docs.where(remainder(3) != 1))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", (remainder(3) == 1).alias("held_out"), "lang_pred", "score", "lang_spans")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold an item of the benchmark table, exact or edited."""
    return decontamination.find_leaks(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word sequences in common."""
    return jaccard.similar_documents(documents(spark, root), words=3, percent=90)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts, a checksum of the basic kinds and all spans."""
    found = personal_data.personal_data(documents(spark, root))
    text = "transform({}, s -> concat_ws(':', s.kind, s.start, s.end))"
    basic = "filter(spans, s -> s.kind in ('email', 'ip', 'card', 'phone'))"
    count = lambda kind: F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")),
                        F.sha2(F.expr(f"array_join({text.format(basic)}, ',')"), 256).alias("base_sha256"),
                        F.expr(f"array_join({text.format('spans')}, ',')").alias("spans"))


def site_texts(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that their source repeats on many of them."""
    return lines.drop_boilerplate(documents(spark, root))


# Verdict, host and path: a rule covers the host's subdomains and all paths that start alike.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block the url of every page, by rules and by the words of hosts and paths.

    Words to split names by come from the pages themselves; urls in which an unwanted word
    stands alone are the examples of unwanted ones.
    """
    pages = spark.read.parquet(f"{root}/pages.parquet")
    examples = pages.select(urls.host().alias("host"), urls.path().alias("path"))
    alone = rf"(?i)\b({'|'.join(urls.UNWANTED)})\b"
    examples = examples.withColumn("unwanted", F.concat("host", "path").rlike(alone))
    return urls.judge(pages, urls.train(examples, urls.common_words(pages, "html")), URL_RULES)


def infilling_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document cut at lines for filling in its middle, with checksums of the new and the restored text."""
    made = infilling.fill_in_middle(documents(spark, root))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("text", 256).alias("output_sha256"),
                       F.sha2(infilling.restored("text", "form"), 256).alias("restored_sha256"))
