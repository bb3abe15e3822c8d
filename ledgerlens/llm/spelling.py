"""Spelling variants: words one edit apart, found by k-d trees over their letter counts.

One edit changes a word's letter counts by at most one letter gained and one lost. So
the words near a word lie in few boxes of a tree that splits words by letter counts,
and only their letters are compared in order. The same search runs twice: once to send
words to the cells (large boxes) that they can reach, and again within each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored

LETTERS = "A-Za-zÀ-ÿ"  # of which words are made; all have one-byte codes in Latin-1
CELL = 10_000  # words in a cell, about
LEAF = 32  # words compared at once
SAMPLE = 200_000  # words that decide where cells are divided, never which words are compared


def runs(docs: DataFrame) -> DataFrame:
    """doc_id and word: every run of letters of every whole text (null: none), with A-Z in lower case."""
    word = F.col("word")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    found = F.explode(F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit(f"[{LETTERS}]+"), F.lit(0)))
    return docs.select("doc_id", found.alias("word")).select(
        "doc_id", F.when(word.rlike("[À-Þ]"), F.translate(word, capitals, capitals.lower())).otherwise(F.lower(word)).alias("word"))


def codes(words: list[bytes]) -> np.ndarray:
    """Letters of equally long words, a row for each word."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each word has each letter, a row for each letter (a-z, then À-ÿ)."""
    counts = np.zeros((90, len(letters)), np.int32)
    words = np.arange(len(letters))
    for column in letters.T:
        counts[np.where(column < 0xC0, column - np.uint8(97), column - np.uint8(0xC0 - 26)), words] += 1
    return counts


def tree(counts: np.ndarray, words: np.ndarray, most: int):
    """Nested (letter, most of it on the left, left, right), with the words of each leaf.

    Only words with equal letter counts can fill a leaf beyond ``most``.
    """
    if len(words) > most:
        own = counts[:, words]
        letter = int(own.var(axis=1).argmax())
        limit = int(own[letter].mean())
        left = own[letter] <= limit
        if not left.all():
            return letter, limit, tree(counts, words[left], most), tree(counts, words[~left], most)
    return words


def reached(node, counts: np.ndarray, gained: int, lost: int) -> Iterator[tuple]:
    """Each leaf, with the words that reach its box by ``gained`` letters more and ``lost`` others less."""
    none = np.zeros(counts.shape[1], np.int32)
    waiting = [(node, np.arange(counts.shape[1]), none, none, {}, {})]
    while waiting:
        node, words, lacking, over, low, high = waiting.pop()
        if not len(words):
            continue
        if not isinstance(node, tuple):
            yield node, words
            continue
        letter, limit, left, right = node
        own = counts[letter, words]
        more = over + np.maximum(own - limit, 0) - (np.maximum(own - high[letter], 0) if letter in high else 0)
        less = lacking + np.maximum(limit + 1 - own, 0) - np.maximum(low.get(letter, 0) - own, 0)
        there = more <= lost
        waiting.append((left, words[there], lacking[there], more[there], low, {**high, letter: limit}))
        there = less <= gained
        waiting.append((right, words[there], less[there], over[there], {**low, letter: limit + 1}, high))


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether word i of ``a`` and word j of ``b`` differ by exactly one edit, for all i and j."""
    if a.shape[1] > b.shape[1]:
        return one_edit(b, a).T
    if a.shape[1] == b.shape[1]:
        different = np.zeros((len(a), len(b)), np.int32)
        for p in range(a.shape[1]):
            different += a[:, p, None] != b[None, :, p]
        return different == 1
    alike = np.ones((len(a), len(b)), bool)
    same = alike.copy()
    for p in range(a.shape[1]):
        same &= a[:, p, None] == b[None, :, p]
        alike &= same | (a[:, p, None] == b[None, :, p + 1])
    return alike


def by_length(words: list[bytes]) -> dict[int, np.ndarray]:
    """Places of the words of each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return {int(n): np.flatnonzero(lengths == n) for n in np.unique(lengths)}


#: Length of the near word less that of the word, letters gained and letters lost.
EDITS = [(0, 1, 1), (1, 1, 0), (-1, 0, 1)]


def cells(words: DataFrame) -> dict[int, tuple]:
    """For each word length, a tree whose leaves are numbers of cells of about ``CELL`` words."""
    sizes = {r["length"]: r["count"] for r in words.groupBy(F.length("word").alias("length")).count().collect()}
    share = sum(sizes.values()) // SAMPLE + 1
    sample = [w.encode("latin-1") for w in words.where(F.pmod(F.xxhash64("word"), F.lit(share)) == 0)
              .toArrow()["word"].to_pylist()]
    places, found, numbers = by_length(sample), {}, iter(range(1 << 60))

    def numbered(node):
        return (*node[:2], *map(numbered, node[2:])) if isinstance(node, tuple) else next(numbers)

    for length, size in sizes.items():
        own = places.get(length, np.arange(0))
        counts = letter_counts(codes([sample[k] for k in own])) if len(own) else np.zeros((90, 0), np.int32)
        found[length] = numbered(tree(counts, np.arange(len(own)), max(1, len(own) * CELL // size)))
    return found


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, near_n and near: how many of ``words`` (word, n) are near each word, and the
    most frequent of them (of equally frequent ones the first in code-point order)."""
    trees = cells(words)

    def send(batches):
        for batch in batches:
            own = [w.encode("latin-1") for w in batch.column(0).to_pylist()]
            rows, to, home = [], [], []
            for length, places in by_length(own).items():
                counts = letter_counts(codes([own[k] for k in places]))
                at = np.empty(len(places), np.int64)
                for cell, there in reached(trees[length], counts, 0, 0):
                    at[there] = cell
                for longer, gained, lost in EDITS:
                    if length + longer in trees:
                        for cell, there in reached(trees[length + longer], counts, gained, lost):
                            rows.append(places[there])
                            to.append(np.full(len(there), cell))
                            home.append(at[there] == cell)
            if rows:
                sent = batch.take(pa.array(np.concatenate(rows)))
                yield from pa.Table.from_arrays([*sent.columns, pa.array(np.concatenate(to)), pa.array(np.concatenate(home))],
                                                ["word", "n", "cell", "home"]).to_batches(50_000)

    def search(table: pa.Table) -> pa.Table:
        own = [w.encode("latin-1") for w in table["word"].to_pylist()]
        n, home = table["n"].to_numpy(), np.flatnonzero(table["home"].to_numpy())
        home = home[np.lexsort((np.array([own[k] for k in home]), -n[home]))]  # the better form first
        there = codes([own[k] for k in home])
        boxes = tree(letter_counts(there), np.arange(len(home)), LEAF)
        near, best = np.zeros(len(own), np.int64), np.full(len(own), len(home))
        for length, places in by_length(own).items():
            letters = codes([own[k] for k in places])
            gained, lost = next(e[1:] for e in EDITS if length + e[0] == there.shape[1])
            for leaf, asking in reached(boxes, letter_counts(letters), gained, lost):
                for part in np.array_split(asking, len(asking) * len(leaf) // 1_000_000 + 1):
                    close = one_edit(letters[part], there[leaf])
                    near[places[part]] += close.sum(axis=1)
                    first = np.where(close.any(axis=1), leaf[close.argmax(axis=1)], len(home))
                    best[places[part]] = np.minimum(best[places[part]], first)
        use = np.flatnonzero(near)
        form = home[best[use]]
        return pa.table({"word": table["word"].take(pa.array(use)), "n_near": near[use], "near_n": n[form],
                         "near": table["word"].take(pa.array(form))})

    found = (words.select("word", "n").mapInArrow(send, "word string, n long, cell long, home boolean")
             .groupBy("cell").applyInArrow(search, "word string, n_near long, near_n long, near string"))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), "best.near")


def variants(found: DataFrame, letters: int = 5, least: int = 3, times: int = 2) -> DataFrame:
    """Which of the words in ``found`` (column word, a row for each time it occurs) are variants of others.

    Words count from ``letters`` letters and ``least`` occurrences (n) on. Two are near if they
    differ by one inserted, deleted or replaced letter. A word's form is its most frequent near
    word, if that is at least ``times`` as frequent; its root is the last of the forms that follow
    from it. Returns word, n, n_near, form, form_n (null without a form) and root; null words
    and other columns are left out, and an empty table gives an empty one.
    """
    counted = stored(found.where(F.length("word") >= letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                     .where(F.col("n") >= least), "words")
    formed = F.col("near_n") >= times * F.col("n")
    forms = stored(counted.join(near_words(counted), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near")).alias("form"),
        F.when(formed, F.col("near_n")).alias("form_n")), "forms")
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the forms followed
        after = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = stored(links.join(after, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                   F.col("next").isNotNull().alias("moved")), "roots")
        links = followed.drop("moved")
        if followed.where("moved").isEmpty():
            break
    return forms.join(links, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
