"""Fill-in-the-middle examples: a text's middle lines moved to its end."""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import map_texts

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"  # stand before the three parts
WINDOW = 16  # bytes that decide whether a chunk ends after them
SHORTEST, USUAL, LONGEST = 128, 512, 2048  # bytes of a chunk
HELD = 1 << 15  # chunks that a worker remembers, at most 64 MB
BLOCK = 1 << 16  # bytes hashed at once
STEP = 0x9E3779B97F4A7C15

# Powers of STEP and of its inverse, so that a window's hash is a difference of two running sums.
_UP = np.cumprod(np.full(BLOCK + WINDOW, STEP, np.uint64))
_DOWN = np.cumprod(np.full(BLOCK + WINDOW, pow(STEP, -1, 1 << 64), np.uint64))


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end: after windows whose rolling hash is in a fixed range.

    So equal passages are cut alike wherever they stand, but for their edges.
    """
    found: list[int] = []
    values = np.frombuffer(data, np.uint8)
    for start in range(0, len(data) - WINDOW, BLOCK):
        part = values[start:start + BLOCK + WINDOW].astype(np.uint64) + np.uint64(1)
        sums = np.cumsum(part * part * _UP[:len(part)])
        rolling = (sums[WINDOW:] - sums[:-WINDOW]) * _DOWN[WINDOW:len(part)]
        found += (np.flatnonzero((rolling >> np.uint64(32)) % np.uint64(USUAL) == 0) + start + WINDOW + 1).tolist()
    ends, last, k = [], 0, 0
    while last < len(data):
        k = bisect_left(found, last + SHORTEST, k)
        last = min(found[k] if k < len(found) else len(data), last + LONGEST, len(data))
        ends.append(last)
    return ends


def characters(data: bytes) -> int:
    """Code points that start in ``data``, which may begin or end within one."""
    return len(data) if data.isascii() else int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


class Lines:
    """Finds line ends in texts; counts of chunks that texts share are worked out once."""

    def __init__(self):
        self.held: dict[bytes, tuple[int, int]] = {}

    def summary(self, chunk: bytes) -> tuple[int, int]:
        """Line ends and code points in a chunk. The dictionary compares whole chunks, not hashes only."""
        found = self.held.get(chunk)
        if found is None:
            if len(self.held) >= HELD:
                self.held.clear()
            found = self.held[chunk] = chunk.count(b"\n"), characters(chunk)
        return found

    def parts(self, data: bytes, first: int, second: int) -> tuple[int, list[tuple[int, int]]]:
        """The text's number of lines n, and the places (byte, code point) after ``first`` % (n + 1)
        and ``second`` % (n + 1) lines, the smaller first. The last line may lack its line end."""
        ends = chunk_ends(data)
        lines, chars = [0], [0]
        for start, end in zip([0, *ends], ends):
            n, c = self.summary(data[start:end])
            lines.append(lines[-1] + n)
            chars.append(chars[-1] + c)
        n = lines[-1] + (data[-1:] not in (b"", b"\n"))
        places = []
        for wanted in sorted((first % (n + 1), second % (n + 1))):
            if wanted > lines[-1]:
                places.append((len(data), chars[-1]))
                continue
            chunk = max(bisect_left(lines, wanted) - 1, 0)
            start = at = ends[chunk - 1] if chunk else 0
            for _ in range(wanted - lines[chunk]):
                at = data.index(b"\n", at) + 1
            places.append((at, chars[chunk] + characters(data[start:at])))
        return n, places


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Cut every whole text (doc_id, text) at two random line ends and put the middle last.

    ``percent`` of the documents are changed, ``suffix_first`` percent of these with the
    suffix before the prefix (form spm), the others with the prefix first (psm). A text
    that is empty or null, or holds one of the marks, stays as it is (plain). doc_id and
    ``seed`` decide all this, so repeated rows give equal results; a null doc_id counts as
    empty. Returns doc_id, n (lines), form, prefix_chars, middle_chars (null if plain) and
    text; other columns are left out.
    """
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def cut(batches):
        known = Lines()
        for batch in batches:
            rows = []
            for doc_id, text, key in zip(*(batch.column(k) for k in range(3))):
                data, key = (text.as_py() or "").encode(), key.as_py()
                first, second, use, order = (int(key[k:k + 8], 16) for k in range(0, 32, 8))
                n, ((a, before), (b, upto)) = known.parts(data, first, second)
                if not data or use % 100 >= percent or any(m in data for m in marks):
                    rows.append((doc_id.as_py(), n, "plain", None, None, data))
                    continue
                parts = [marks[0] + data[:a], marks[1] + data[b:]]
                form = "spm" if order % 100 < suffix_first else "psm"
                rows.append((doc_id.as_py(), n, form, before, upto - before,
                             b"".join((parts if form == "psm" else parts[::-1]) + [marks[2] + data[a:b]])))
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
            made = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([*made[:5], made[5].cast(pa.string())],
                                             ["doc_id", "n", "form", "prefix_chars", "middle_chars", "text"])

    doc_id = F.col("doc_id").cast("long")
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return docs.select(doc_id.alias("doc_id"), "text", key.alias("key")).transform(
        map_texts, cut, "doc_id long, n long, form string, prefix_chars long, middle_chars long, text string", 200)


def restored(text: Column | str, form: Column | str) -> Column:
    """The text as it was before :func:`fill_in_middle`, from the new text and its form."""
    text, form = (F.col(c) if isinstance(c, str) else c for c in (text, form))

    def after(whole: Column, head: Column) -> Column:
        return F.substring(whole, F.length(head) + 1 + len(MIDDLE), F.length(whole))

    body = F.substring(text, F.lit(1 + len(PREFIX)), F.length(text))
    one = F.when(form == "psm", F.substring_index(body, SUFFIX, 1)).otherwise(F.substring_index(body, PREFIX, 1))
    rest = after(body, one)
    two = F.substring_index(rest, MIDDLE, 1)
    middle = after(rest, two)
    return (F.when(form == "psm", F.concat(one, middle, two)).when(form == "spm", F.concat(two, middle, one))
            .otherwise(text))
