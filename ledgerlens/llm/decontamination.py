"""Find benchmark items, exact or edited, inside training documents."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_texts

ITEMS_AT_ONCE = 20_000
SEED = 3  # words in a seed
SEPARATE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_words(text: str) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.lower().encode("utf-8", "replace").translate(SEPARATE).split()


def word_count(text: str) -> Column:
    """How many words ``split_words`` finds in a column."""
    return F.size(F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"), F.lit(0)))


def seed_keys(words: np.ndarray, base: int, size: int = SEED) -> np.ndarray:
    """One number for every run of ``size`` words, -1 where an unknown word (0) is in it."""
    if len(words) < size:
        return np.zeros(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(words, size)
    return np.where((runs > 0).all(axis=1), runs @ base ** np.arange(size, dtype=np.int64), -1)


def align(items: list[np.ndarray], passages: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each item in its passage, as a share of the item's words.

    A matching word counts 1; a changed, missing or added one costs 1.
    """
    a = np.full((len(items), max(map(len, items))), -1, dtype=np.int32)
    b = np.full((len(items), max(map(len, passages))), -2, dtype=np.int32)
    for k, (item, passage) in enumerate(zip(items, passages)):
        a[k, :len(item)], b[k, :len(passage)] = item, passage
    place = np.arange(b.shape[1], dtype=np.int32)
    row, best = np.zeros((len(items), b.shape[1] + 1), dtype=np.int32), np.zeros(len(items), dtype=np.int32)
    for column in a.T:
        step = np.maximum(row[:, :-1] + np.where(b == column[:, None], 1, -1), row[:, 1:] - 1)
        row[:, 1:] = np.maximum.accumulate(np.maximum(step, 0) + place, axis=1) - place
        np.maximum(best, row.max(axis=1), out=best)
    return best / np.array([len(i) for i in items])


class Items:
    """A block of benchmark items as word numbers, with their rare seeds."""

    def __init__(self, ids: list[int], texts: list[list[bytes]]):
        self.ids = ids
        self.words = {w: k + 1 for k, w in enumerate(sorted({w for t in texts for w in t}))}
        self.texts = [self.numbers(t) for t in texts]
        self.keys = self.item = self.place = np.zeros(0, dtype=np.int64)
        self.phrases: dict[int, dict[int, list[int]]] = {}  # items shorter than a seed: length, key, items
        for k, words in enumerate(self.texts):
            if len(words) < SEED:
                key = int(seed_keys(words, len(self.words) + 1, len(words))[0])
                self.phrases.setdefault(len(words), {}).setdefault(key, []).append(k)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))

    def choose_seeds(self, counts: np.ndarray, reach: int) -> None:
        """Keep the rarest of every ``reach`` seeds in a row, by the corpus counts of their words.

        Any stretch of reach + 2 unchanged words then holds a seed. Counts of single words
        barely move when an item itself is repeated in the corpus.
        """
        rarity = -np.log((counts + 1.0) / (counts.sum() + 1.0))
        chosen = []
        for k, words in enumerate(self.texts):
            if len(words) < SEED:
                continue
            keys = seed_keys(words, len(self.words) + 1)
            worth = np.lib.stride_tricks.sliding_window_view(rarity[words], SEED).sum(axis=1)
            spans = np.lib.stride_tricks.sliding_window_view(worth, min(reach, len(worth)))
            chosen += [(keys[p], k, p) for p in np.unique(spans.argmax(axis=1) + np.arange(len(spans)))]
        self.keys, self.item, self.place = np.array(sorted(chosen), dtype=np.int64).reshape(-1, 3).T

    def short_items(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, end) of the first place of every item that is shorter than a seed."""
        found = []
        for size, items in self.phrases.items():
            keys, first = np.unique(seed_keys(words, len(self.words) + 1, size), return_index=True)
            found += [(k, at, at + size) for key, at in zip(keys.tolist(), first.tolist()) for k in items.get(key, ())]
        return found

    def candidates(self, words: np.ndarray) -> list[tuple[int, int, int]]:
        """(item, first word, end) of the passages of a document that share a seed with an item."""
        keys = seed_keys(words, len(self.words) + 1)
        at = np.flatnonzero(keys >= 0)
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        hits = high - low
        if not hits.any():
            return []
        seeds = np.repeat(high - np.cumsum(hits), hits) + np.arange(hits.sum())
        found = sorted(zip(self.item[seeds].tolist(), (np.repeat(at, hits) - self.place[seeds]).tolist()))
        passages: list[list[int]] = []
        for item, start in found:
            length = len(self.texts[item])
            if passages and passages[-1][0] == item and start <= passages[-1][1] + length:
                passages[-1][2] = start + length
            else:
                passages.append([item, start, start + length])
        return [(i, max(0, a - len(self.texts[i]) // 4 - 2), min(len(words), b + len(self.texts[i]) // 4 + 2))
                for i, a, b in passages]


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.5, min_words: int = 8, reach: int = 4) -> DataFrame:
    """Pairs doc_id, item_id of documents that hold a benchmark item, with the best score.

    Columns: doc_id, item_id, score (see ``align``), first_word and end_word of the
    passage. The benchmark is taken in blocks of ``ITEMS_AT_ONCE`` items, each
    compared with all documents through its rare seeds. Items under ``min_words``
    words are too short to tell an edited copy from chance, so only their exact words
    count. Null texts and texts without words are never found. Repeated rows give
    repeated pairs.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    blocks = benchmark.count() // ITEMS_AT_ONCE + 1
    found = [_leaks_of(texts, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), min_score, min_words, reach)
             for k in range(blocks)]
    leaks = found[0]
    for more in found[1:]:
        leaks = leaks.union(more)
    return leaks


def _leaks_of(texts: DataFrame, block: DataFrame, min_score: float, min_words: int, reach: int) -> DataFrame:
    rows = [(r["item_id"], split_words(r["text"])) for r in block.where("text is not null").select("item_id", "text").toLocalIterator()]
    rows = [(i, w) for i, w in rows if w]
    items = Items([i for i, _ in rows], [w for _, w in rows])
    context = texts.sparkSession.sparkContext
    plain = context.broadcast(items)

    def count(batches):
        total = np.zeros(len(plain.value.words) + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(plain.value.numbers(split_words(text.as_py())), minlength=len(total))
        there = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(total[there])], ["word", "n"])

    counts = np.zeros(len(items.words) + 1, dtype=np.int64)
    for r in texts.select("text").transform(map_texts, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        counts[r["word"]] = r["n"]
    items.choose_seeds(counts, reach)
    shared = context.broadcast(items)

    def compare(batches):
        items = shared.value
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                places, ours, theirs = [], [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    words = items.numbers(split_words(text.as_py()))
                    for item, a, b in items.candidates(words) + items.short_items(words):
                        places.append((doc_id, items.ids[item], a, b))
                        ours.append(items.texts[item])
                        theirs.append(words[a:b])
                best: dict[tuple, tuple] = {}
                by_length = sorted(range(len(places)), key=lambda k: len(theirs[k]))
                for some in (by_length[k:k + 256] for k in range(0, len(places), 256)):
                    for k, score in zip(some, align([ours[k] for k in some], [theirs[k] for k in some]).tolist()):
                        least = min_score if len(ours[k]) >= min_words else 1
                        if score >= least and score > best.get(places[k][:2], (0,))[0]:
                            best[places[k][:2]] = (score, *places[k][2:])
                if best:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*((*k, *v) for k, v in best.items())), (
                            pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))],
                        ["doc_id", "item_id", "score", "first_word", "end_word"])

    return texts.transform(map_texts, compare, "doc_id long, item_id long, score double, first_word int, end_word int")
