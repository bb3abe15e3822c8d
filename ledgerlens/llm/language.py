"""Language identification with spans for mixed-language text."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_texts

BUCKETS = 1 << 16  # letter trigrams are hashed into this many
UNKNOWN = "und"
# First and last code point of the scripts that tell languages apart; 1 is any other letter.
SCRIPTS = {2: (0x0041, 0x024F), 3: (0x0370, 0x03FF), 4: (0x0400, 0x052F), 5: (0x0530, 0x058F), 6: (0x0590, 0x05FF),
           7: (0x0600, 0x077F), 8: (0x0900, 0x097F), 9: (0x0980, 0x09FF), 10: (0x0B80, 0x0BFF), 11: (0x0E00, 0x0E7F),
           12: (0x10A0, 0x10FF), 13: (0x1100, 0x11FF), 14: (0x3040, 0x30FF), 15: (0x4E00, 0x9FFF), 16: (0xAC00, 0xD7AF)}
N_SCRIPTS = 17


@lru_cache(maxsize=1)
def script_of() -> np.ndarray:
    """Script number of every code point; 0 for what isn't a letter."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), np.uint8, 0x110000)
    for script, (first, last) in SCRIPTS.items():
        letters[first:last + 1] *= script
    return letters


def lowered(text: str) -> str:
    """Lower case, with one character for each of the text's."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)


def features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the text's letters, their scripts, and the bucket of the trigram around each.

    Whatever isn't a letter counts as the same word boundary.
    """
    points = np.frombuffer(lowered(text).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    scripts = script_of()[points]
    padded = np.zeros(len(points) + 2, dtype=np.uint32)
    padded[1:-1] = np.where(scripts > 0, points, 0)
    at = np.flatnonzero(scripts)
    mixed = padded[at] * np.uint32(0x9E3779B1) + padded[at + 1] * np.uint32(0x85EBCA77) + padded[at + 2] * np.uint32(0xC2B2AE3D)
    return at, scripts[at], (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)


@dataclass
class Model:
    languages: list[str]
    scores: np.ndarray  # log probability of each trigram bucket, by language
    allowed: np.ndarray  # 0 where a language is written in a script, else a large penalty
    switch: float  # what a change of language costs, in the same logarithms

    def spans(self, text: str) -> list[tuple[int, int, str, int]]:
        """Language spans of the text: (start, end, language, letters in it)."""
        at, scripts, buckets = features(text)
        if not len(at) or not self.languages:
            return []
        first = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        path = self.path(self.word_scores(buckets, first) + self.allowed[scripts[first]])
        turns = np.flatnonzero(np.diff(path, prepend=-1))
        letters = np.diff(np.append(first[turns], len(at)))
        ends = np.append(at[first[turns[1:]] - 1], at[-1]) + 1
        return [(int(a), int(b), self.languages[path[t]], int(n)) for a, b, t, n in zip(at[first[turns]], ends, turns, letters)]

    def word_scores(self, buckets: np.ndarray, first: np.ndarray, at_once: int = 4096) -> np.ndarray:
        """Score of each word by language, ``at_once`` words at a time, as texts can be very long."""
        edges, scores = np.append(first, len(buckets)), np.empty((len(first), len(self.languages)))
        for k in range(0, len(first), at_once):
            start, end = edges[k], edges[min(k + at_once, len(first))]
            scores[k:k + at_once] = np.add.reduceat(self.scores[buckets[start:end]], first[k:k + at_once] - start, axis=0)
        return scores

    def path(self, words: np.ndarray) -> np.ndarray:
        """The best language for each word, by the Viterbi algorithm.

        Where no stretch of words gains more than half a switch costs by leaving the
        overall best language, the path never leaves it, and the steps are saved: a
        path with n switches has at most n + 1 such stretches.
        """
        best = int(words.sum(axis=0).argmax())
        gain = np.zeros((len(words) + 1, words.shape[1]))
        np.subtract(words, words[:, best:best + 1], out=gain[1:])
        np.cumsum(gain, axis=0, out=gain)
        gain -= np.minimum.accumulate(gain, axis=0)
        if gain.max() <= self.switch / 2:
            return np.full(len(words), best)
        came, total = np.empty(words.shape, dtype=np.int32), np.zeros(words.shape[1])
        stay = np.arange(words.shape[1])
        for k, word in enumerate(words):
            top = int(total.argmax())
            move = total[top] - self.switch > total
            came[k] = np.where(move, top, stay)
            total = np.where(move, total[top] - self.switch, total) + word
        path = np.empty(len(words), dtype=np.int64)
        now = int(total.argmax())
        for k in range(len(words) - 1, -1, -1):
            path[k] = now
            now = came[k, now]
        return path


def train(labelled: DataFrame, max_rows: int = 20_000, switch: float = 15.0) -> Model:
    """Learn from the columns text and lang; rows without either teach nothing.

    Fits on about ``max_rows`` rows, chosen by a hash of the text, as letter
    trigrams saturate soon. What reaches the driver is a count for each language
    and trigram bucket. A language counts as written in a script that has at least
    a hundredth of its letters.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    share = min(1.0, max_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def count(batches):
        for batch in batches:
            counts: dict[str, np.ndarray] = {}
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                _, scripts, buckets = features(text.as_py())
                own = counts.setdefault(lang, np.zeros(BUCKETS + N_SCRIPTS, dtype=np.int64))
                own += np.bincount(np.concatenate((buckets, scripts + np.uint32(BUCKETS))), minlength=len(own))
            for lang, own in counts.items():
                there = np.flatnonzero(own)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(there), pa.string()), pa.array(there),
                                                  pa.array(own[there])], ["lang", "bucket", "n"])

    counted = sample.transform(map_texts, count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    table = np.zeros((BUCKETS + N_SCRIPTS, len(languages)))
    table[counted["bucket"].to_numpy(), [languages.index(x) for x in counted["lang"].to_pylist()]] = counted["n"].to_numpy()
    letters, scripts = table[:BUCKETS], table[BUCKETS:]
    allowed = np.where(scripts >= 0.01 * scripts.sum(axis=0), 0.0, -1e3)
    allowed[allowed.max(axis=1, initial=-1e3) < 0] = 0.0  # a script that no language uses rules none out
    return Model(languages, np.log((letters + 0.1) / (letters.sum(axis=0) + 0.1 * BUCKETS)), allowed, switch)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add lang_pred, score and lang_spans to ``docs``, from nothing but the text.

    lang_spans lists the (start, end, lang) stretches of the whole text; lang_pred
    is the language with the most letters and score its share of them. A text that
    is null or has no letter gets 'und', score 0 and no spans.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score", "lang_spans")]
    at, shared = columns.index("text"), docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches):
        for batch in batches:
            names, scores, spans = [], [], []
            for text in batch.column(at):
                found = shared.value.spans(text.as_py() or "")
                letters: dict[str, int] = {}
                for *_, lang, n in found:
                    letters[lang] = letters.get(lang, 0) + n
                top = max(letters, key=letters.get, default=UNKNOWN)
                names.append(top)
                scores.append(letters[top] / sum(letters.values()) if letters else 0.0)
                spans.append([{"start": a, "end": b, "lang": lang} for a, b, lang, _ in found])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(spans, pa.list_(span))], [*columns, "lang_pred", "score", "lang_spans"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*columns).transform(
        map_texts, label, schema + ", lang_pred string, score double, lang_spans array<struct<start:int,end:int,lang:string>>")
