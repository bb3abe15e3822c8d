"""Document fingerprints from Lempel-Ziv phrases, compared like compression."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import map_texts, stored

BINS = 128  # minimum hashes in a signature, 16 bits each
LONG_WORD = 24  # a longer run without white space is parsed character by character
MASK = (1 << 64) - 1


def phrases(text: str) -> set[int]:
    """Hashes of the Lempel-Ziv (1978) phrases of the text's words.

    Text without spaces, such as Chinese, is parsed by its characters. A phrase is the longest one seen before plus one word, so phrases grow where
    the text repeats itself.
    """
    words = text.split()
    if words and len(max(words, key=len)) > LONG_WORD:
        words = [p for w in words for p in (w if len(w) > LONG_WORD else [w])]
    seen: set[int] = set()
    phrase = 0
    for word in map(xxh3_64_intdigest, words):
        phrase = (phrase * 0x9E3779B97F4A7C15 + word) & MASK
        if phrase not in seen:
            seen.add(phrase)
            phrase = 0
    return seen


def signature(text: str) -> np.ndarray:
    """The smallest phrase hash in each of ``BINS`` equal ranges; 0 marks an empty one."""
    hashes = np.fromiter(phrases(text), np.uint64)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes.sort()
    ranges = (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    found = np.zeros(BINS, dtype=">u2")
    found[ranges[first]] = (hashes[first] & np.uint64(0xFFFF)) | np.uint64(1)
    return found


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common phrases, 0 to 1; two texts without words are alike."""
    used = np.count_nonzero(a | b)
    return float(np.count_nonzero((a == b) & (a != 0)) / used) if used else 1.0


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (hexadecimal) of every whole text; null counts as empty."""

    def sign(batches):
        for batch in batches:
            signs = [signature(t.as_py() or "").tobytes().hex() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signs, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(map_texts, sign, "doc_id long, fingerprint string")


TRIAL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
         "near_edited double, near_next double")


def _trial(doc_id, text: str, sign: np.ndarray, after: str, after_sign: np.ndarray) -> tuple:
    cut = len(text) // 3
    edited = text[:len(text) - cut] + after[:cut]
    edited_sign = signature(edited)
    return (doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), sign.tobytes(),
            edited_sign.tobytes(), likeness(sign, edited_sign), likeness(sign, after_sign))


def edit_trial(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with an edited copy's and a stranger's.

    The edited copy has its last third replaced by the start of the next document
    in descending doc_id order (after the last comes the first). Texts are dealt
    out by ranges of doc_id and stream through each range in order; only the first
    and the last text of each range are kept to join the ranges up. Repeated ids
    follow one another in any order; null ids come last.
    """

    def compare(batches):
        fields = [*[f.split()[0] for f in TRIAL.split(", ")], "edge", "text"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.binary(), pa.float64(), pa.float64(), pa.int32(), pa.string()]
        last = None
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                sign = signature(text)
                if last is None:
                    rows.append((doc_id, *[None] * 6, 0, text))
                else:
                    rows.append((*_trial(*last, text, sign), None, None))
                last = doc_id, text, sign
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], fields)
        if last:
            yield pa.RecordBatch.from_arrays(
                [pa.array([x], k) for x, k in zip((last[0], *[None] * 6, 1, last[1]), kinds)], fields)

    def join_up(batches):
        for batch in batches:
            rows = [_trial(r["doc_id"], r["text"], signature(r["text"]), r["after"], signature(r["after"]))
                    for r in batch.to_pylist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in TRIAL.split(", ")])

    order = F.col("doc_id").desc_nulls_last()
    tried = stored(docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(order).sortWithinPartitions(order)
                   .transform(map_texts, compare, TRIAL + ", edge int, text string"), "trial")
    # Two rows for each range, so one ordered window over them stays small.
    ranges = Window.orderBy(order, "edge")
    edges = (tried.where("edge is not null").select("doc_id", "edge", "text")
             .withColumn("after", F.coalesce(F.lead("text").over(ranges), F.first("text").over(ranges)))
             .where("edge = 1").select("doc_id", "text", "after"))
    both = tried.where("edge is null").drop("edge", "text").union(edges.transform(map_texts, join_up, TRIAL))
    return both.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")})
