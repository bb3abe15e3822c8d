"""Remove passages that repeat across documents, sentence by sentence."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import map_texts, stored

# White space after a full stop, question or exclamation mark, a line's end, or a full-width mark.
END = re.compile(r"(?:(?<=[.!?])\s|\n|[\u3002\uff01\uff1f])\s*")
PARTS = 64  # a repeated run's rows are dealt over as many join keys


def sentence_runs(text: str, long_sentence: int) -> list[tuple[int, int, int]]:
    """(hash, start, end) of every two consecutive sentences, and of every single one of ``long_sentence`` words.

    A longer run occurs again exactly where all the pairs in it do, so pairs cover the
    same sentences as runs of every length. White space and letter case don't count.
    """
    edges = [0, *(m.end() for m in END.finditer(text)), len(text)]
    found = [(a, b, w) for a, b in zip(edges, edges[1:]) if (w := text[a:b].lower().split())]
    hashes = [xxh3_64_intdigest(" ".join(w)) for _, _, w in found]
    both = np.array(hashes, dtype=np.uint64).tobytes()
    runs = [(xxh3_64_intdigest(both[8 * k:8 * k + 16]), found[k][0], found[k + 1][1]) for k in range(len(found) - 1)]
    runs += [(h, a, b) for h, (a, b, w) in zip(hashes, found) if len(w) >= long_sentence]
    return [(h - (1 << 63), a, b) for h, a, b in runs]


def drop_repeated_spans(docs: DataFrame, long_sentence: int = 50) -> DataFrame:
    """Remove from ``docs`` every run of two or more sentences that occurs earlier in the corpus.

    So goes a single sentence of at least ``long_sentence`` words. The first
    occurrence, by doc_id and place, stays. Returns all columns of
    ``docs`` with the shortened text, plus removed: array of the (start, end)
    character spans taken out of the original text, empty for an untouched one. A
    column of that name in ``docs`` is replaced.
    Null and empty texts and rows without doc_id stay as they are; rows that share
    a doc_id count as one document.
    """

    def runs(batches):
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                rows = [(h, doc_id, a, b) for doc_id, text in zip(part.column(0).to_pylist(), part.column(1))
                        for h, a, b in sentence_runs(text.as_py(), long_sentence)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                        pa.int64(), pa.int64(), pa.int32(), pa.int32()))], ["run", "id", "start", "end"])

    spans = stored(docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
                   .transform(map_texts, runs, "run long, id long, start int, end int"), "runs")
    # A run may hold a third of all rows: its first place goes to each of the parts that its rows are dealt over.
    spans = spans.withColumn("part", F.pmod(F.xxhash64("id", "start"), F.lit(PARTS)).cast("int"))
    repeated = (spans.groupBy("run").agg(F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last"),
                                         F.expr("bit_or(shiftleft(1L, part))").alias("parts"))
                .where("first <> last")
                .select("run", "first", F.explode(F.expr(f"filter(sequence(0, {PARTS - 1}), p -> getbit(parts, p) = 1)")).alias("part")))
    later = (spans.join(repeated, ["run", "part"]).where("struct(id, start) <> first")
             .groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("__spans")))

    columns = [c for c in docs.columns if c != "removed"]
    at = columns.index("text")

    def cut(batches):
        for batch in batches:
            texts, removed = [], []
            for text, spans in zip(batch.column(at), batch.column("__spans").to_pylist()):
                text, gone = text.as_py(), []
                for s in sorted(spans or [], key=lambda s: s["start"]):
                    if gone and s["start"] <= gone[-1]["end"]:
                        gone[-1]["end"] = max(gone[-1]["end"], s["end"])
                    else:
                        gone.append(dict(s))
                if gone:
                    edges = [0, *[x for s in gone for x in (s["start"], s["end"])], len(text)]
                    text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(text)
                removed.append(gone)
            kept = [pa.array(texts, pa.string()) if k == at else c for k, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                [*columns, "removed"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return (docs.select(*columns).join(later, docs["doc_id"] == later["id"], "left").drop(later["id"])
            .transform(map_texts, cut, schema + ", removed array<struct<start:int,end:int>>"))
