"""Drop the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

BROADCAST_LINES = 4_000_000  # hashes of 8 bytes; beyond that, texts are shuffled to their site's lines
PARTS = 64


def boilerplate_lines(docs: DataFrame, site: str, ratio: float, min_pages: int) -> DataFrame:
    """Per site, the hashes of lines on more than ``ratio`` of its pages.

    Pages hold a bounded number of lines on average, so a site has at most
    that number divided by ``ratio`` of them. A line counts once a page; blank
    lines don't count. Pages with the same lines are copies of one page and count
    once, so a text isn't boilerplate for being copied often.
    """
    page = docs.select(F.col(site).alias("site"), F.expr(
        "array_distinct(transform(filter(split(text, '\\n'), l -> trim(l) <> ''), l -> xxhash64(trim(l))))").alias("lines")).distinct()
    pages = page.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    seen = page.select("site", F.explode("lines").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    return (seen.where(F.col("n") >= min_pages).alias("s").join(pages.alias("p"), F.expr("s.site <=> p.site"))
            .where(F.col("n") > F.lit(ratio) * F.col("pages"))
            .groupBy("s.site").agg(F.collect_set("line").alias("common")))


def drop_boilerplate(docs: DataFrame, site: str = "source", ratio: float = 0.05, min_pages: int = 2) -> DataFrame:
    """Return ``docs`` without the lines on more than ``ratio`` of their site's pages.

    ``site`` names the column with a page's host. A line on fewer than ``min_pages``
    pages isn't repeated and stays. Null and empty texts stay as
    they are; pages without a site form one site; copies of a page count as one.
    """
    common = stored(boilerplate_lines(docs, site, ratio, min_pages), "common-lines")
    common = common.select(F.col("site").alias("__site"), F.col("common").alias("__common"))
    same = docs[site].eqNullSafe(common["__site"])
    if (common.agg(F.sum(F.size("__common") + 10)).first()[0] or 0) <= BROADCAST_LINES:
        joined = docs.join(F.broadcast(common), same, "left")
    else:  # a site may hold a third of all pages, so its pages are dealt over several keys
        common = common.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        part = F.pmod(F.xxhash64(docs["text"]), F.lit(PARTS))
        joined = docs.join(common, same & (part == common["__part"]), "left")
    kept = F.expr("""case when __common is null then text else array_join(filter(split(text, '\\n'),
        l -> not array_contains(__common, xxhash64(trim(l)))), '\\n') end""")
    return joined.withColumn("text", kept).select(*docs.columns)
