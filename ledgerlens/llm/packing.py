"""Best-fit packing of tokenised documents into training sequences."""

from __future__ import annotations

import base64
from collections import Counter
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_texts, numbered, stored

# How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

END_OF_TEXT = "<|endoftext|>"  # its own token where a text spells it out, with the id after the ranks


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces.

    Returns doc_id, piece, start, length, ids (little-endian 32-bit token ids).
    A document of at most ``capacity`` tokens stays whole; a longer one is cut
    into full pieces, and only its first piece may be shorter. A null text counts
    as empty and gives one piece with the end token. Repeated rows are packed as
    often as they occur.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches):
        encode = partial(_encoding(ranks.value).encode, allowed_special="all")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
                start, end = 0, (len(ids) - 1) % capacity + 1
                while start < len(ids):
                    rows.append((doc_id, len(rows), start, end - start, ids[start:end].tobytes()))
                    start, end = end, end + capacity
                first = len(rows) - -(-len(ids) // capacity)
                for k in range(first, len(rows)):
                    rows[k] = (doc_id, k - first, *rows[k][2:])
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_texts, cut, "doc_id long, piece int, start long, length long, ids binary")


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Pack pieces, given as a count for each length, into bins of ``capacity``.

    Each bin is filled greedily with the longest piece that still fits. Then its
    shortest piece gives way to two unpacked pieces if they fill the room it
    leaves more tightly. While the counts allow it, the same bin is the next
    outcome too, so it is made as often as possible at once: the work depends on
    the number of lengths, not of pieces. Returns (times, lengths in the bin).
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    sizes, bins = np.arange(capacity + 1), []
    while left.any():
        free, gap, packed = left.copy(), capacity, []
        while True:
            fits = np.flatnonzero(free[: gap + 1])
            if not len(fits):
                break
            longest = int(fits[-1])
            times = min(int(free[longest]), gap // longest)
            packed += [longest] * times
            free[longest] -= times
            gap -= longest * times
        if gap:
            room = gap + packed[-1]
            # The longest free length up to each room, and up to what is left beside each first piece.
            upto = np.maximum.accumulate(np.where(free > 0, sizes, 0))
            first = np.flatnonzero(free[: room + 1])
            second = upto[room - first]
            alone = (second == first) & (free[first] < 2)
            second = np.where(alone, upto[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > packed[-1]:
                k = int(both.argmax())
                packed[-1:] = [int(first[k]), int(second[k])]
        need = Counter(packed)
        times = min(int(left[s]) // n for s, n in need.items())
        for s, n in need.items():
            left[s] -= times * n
        bins.append((times, packed))
    return bins


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (columns doc_id, piece, length, ...).

    Pieces of one length are interchangeable, so only the count of each length
    reaches the driver. It decides the bins; every piece then takes the place of
    its number among the pieces of its length. ``pieces`` is read twice and should
    be a stored table. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places, taken, sequence = [], Counter(), 0
    for times, packed in best_two_fit(counts, capacity):
        offset = 0
        for length in packed:
            places.append((length, taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(places) or [(0, 0, 0, 0)], dtype=np.int64)
    starts = (table[:, 0] << 48) + table[:, 1]

    def place(batches):
        for batch in batches:
            number = batch.column("__number").to_numpy()
            at = np.searchsorted(starts, (batch.column("length").to_numpy() << 48) + number, "right") - 1
            kept = batch.drop_columns(["__number"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(table[at, 2] + number - table[at, 1]), pa.array(table[at, 3])],
                [*kept.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered(pieces, "length", ["doc_id", "piece"], sum(counts.values()), "__number").select(
        *pieces.columns, "__number").transform(map_texts, place, schema)


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Tokenise, cut and pack whole documents; the token ids stay in ``ids``."""
    return pack_pieces(stored(token_pieces(docs, ranks_file, capacity, end_id), "pieces"), capacity)
