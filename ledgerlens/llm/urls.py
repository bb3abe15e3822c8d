"""URL filter: rules first, then a word model of host and path."""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

COMMON = 1 << 18  # words held are at least one in so many, so at most that many are sent to workers
LONGEST = 24  # letters of a word that a host name is split into
# Words that mark a URL as unwanted where they stand alone, to learn from.
UNWANTED = ["ads", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "pills", "poker", "porn",
            "sex", "spam", "torrent", "viagra", "warez", "xxx"]


def host(url: str = "url") -> Column:
    """What follows the first ``://``, up to the path, query or fragment; A-Z in lower case."""
    name = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(name, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path(url: str = "url") -> Column:
    """What follows the host, up to the query or fragment."""
    return F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule (verdict, host, path) that fits the columns host and path, as a struct.

    A rule fits its host and all subdomains, if the path starts with the rule's; null if none fits.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1]) + len(r[2])):
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def common_words(texts: DataFrame, column: str) -> dict[str, float]:
    """Log10 shares of the words a-z in all of ``column``; markup in angle brackets is left out."""
    plain = F.regexp_replace(F.lower(F.coalesce(F.col(column), F.lit(""))), r"<[^>]*>", " ")
    counts = stored(texts.select(F.explode(F.regexp_extract_all(plain, F.lit("[a-z]+"), F.lit(0))).alias("word"))
                    .where(F.length("word") <= LONGEST).groupBy("word").agg(F.count(F.lit(1)).alias("n")), "words")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    held = counts.where(F.col("n") * COMMON >= total).toArrow().to_pydict()
    return {w: math.log10(n / total) for w, n in zip(held["word"], held["n"])}


class Splitter:
    """Splits names written as one word into the most likely words (unigram Viterbi)."""

    def __init__(self, words: dict[str, float]):
        self.words = words
        self.unknown = min(words.values(), default=0.0)
        self.split = lru_cache(1 << 16)(self._split)

    def _split(self, run: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(run) + 1):
            best.append(max((best[start][0] + self.words.get(run[start:end], self.unknown - 1.0 * (end - start)), start)
                            for start in range(max(0, end - LONGEST), end)))
        found, end = [], len(run)
        while end:
            found.append(run[best[end][1]:end])
            end = best[end][1]
        return tuple(found[::-1])

    def tokens(self, name: str, route: str) -> list[str]:
        """Words of the host, and those of the path with a slash before them; digits are left out."""
        return ([w for run in re.findall("[a-z]+", name) for w in self.split(run)]
                + [f"/{w}" for run in re.findall("[a-z]+", route.lower()) for w in self.split(run)])


@dataclass
class Model:
    words: dict[str, float]  # log10 shares, to split names by
    weights: dict[str, float]  # log odds of each token that a URL is unwanted
    prior: float


def train(urls: DataFrame, words: dict[str, float]) -> Model:
    """Multinomial naive Bayes from all labelled ``urls`` (host, path, unwanted).

    Tokens that make up less than one in ``COMMON`` count for neither side, so the model
    has a fixed size bound. Without an example of either kind nothing is unwanted.
    """
    shared = urls.sparkSession.sparkContext.broadcast(words)

    def count(batches):
        splitter = Splitter(shared.value)
        for batch in batches:
            found: dict[str, list[int]] = {"": [0, 0]}  # the empty token counts the URLs
            for name, route, unwanted in zip(*(batch.column(k).to_pylist() for k in range(3))):
                for token in ["", *splitter.tokens(name, route)]:
                    found.setdefault(token, [0, 0])[bool(unwanted)] += 1
            yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), *(pa.array(c, pa.int64()) for c in zip(*found.values()))],
                                             ["token", "good", "bad"])

    counts = stored(urls.select("host", "path", "unwanted").mapInArrow(count, "token string, good long, bad long")
                    .groupBy("token").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")), "tokens")
    good, bad, distinct = counts.where("token <> ''").agg(
        F.coalesce(F.sum("good"), F.lit(0)), F.coalesce(F.sum("bad"), F.lit(0)), F.count(F.lit(1))).first()
    held = {r["token"]: (r["good"], r["bad"]) for r in
            counts.where((F.col("token") == "") | ((F.col("good") + F.col("bad")) * COMMON >= good + bad)).collect()}
    urls_good, urls_bad = held.pop("", (0, 0))
    if not urls_good or not urls_bad:
        return Model(words, {}, -math.inf)
    weights = {t: math.log((b + 1) / (bad + distinct)) - math.log((g + 1) / (good + distinct)) for t, (g, b) in held.items()}
    return Model(words, weights, math.log(urls_bad / urls_good))


def judge(pages: DataFrame, model: Model, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Allow or block every url of ``pages`` (page_id, url).

    The longest rule that fits decides; without one, the word model does. A url that is
    null or has no ``://`` has an empty host and path and is allowed unless most examples
    were unwanted. Returns page_id, host, path, rule, verdict and score (the model's log
    odds that the url is unwanted), a row for each row; other columns are left out.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        splitter = Splitter(model.words)
        for batch in batches:
            sums = [model.prior + sum(model.weights.get(t, 0.0) for t in splitter.tokens(name, route))
                    for name, route in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.float64())], ["page_id", "host", "path", "score"])

    parsed = pages.select(F.col("page_id").cast("long"), host().alias("host"), path().alias("path"))
    fit = F.col("fit")
    return (parsed.mapInArrow(score, "page_id long, host string, path string, score double")
            .withColumn("fit", matched_rule(rules))
            .select("page_id", "host", "path", fit["rule"].alias("rule"),
                    F.coalesce(fit["verdict"], F.when(F.col("score") > 0, "block").otherwise("allow")).alias("verdict"), "score"))
