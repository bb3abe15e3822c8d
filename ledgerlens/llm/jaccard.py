"""Join documents whose sets of word n-grams are nearly equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import components, map_texts, stored

# Blocks of a sketch that are compared, and blocks for each n-gram that may differ. Fewer and
# wider blocks keep apart texts that merely share a passage. Two sets exactly at the threshold
# agree in at least a fifth of all blocks, so they miss each other in 72 of them about once in
# ten million times; more alike sets far less often.
BLOCKS, WIDTH = 72, 0.64
ROW, COLUMN, WHOLE = range(3)  # a set's side in a comparison of chunks; WHOLE where a family is one chunk


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words.

    Letters A-Z count as lower case; words end at ASCII white space. A shorter text
    is one run; one without words has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found))
    if len(found) > words:
        total = np.zeros(len(found) - words + 1, dtype=np.uint64)
        for k in range(words):
            total = mixed(total + hashes[k:len(found) - words + 1 + k])
        return np.unique(total)
    return np.array([xxh3_64_intdigest(hashes.tobytes())], dtype=np.uint64) if found else hashes


def size_bands(percent: int) -> list[int]:
    """First set size of each band; a band spans two steps of the allowed size ratio."""
    first = [1]
    while first[-1] < 1 << 40:
        first.append(first[-1] * 100 * 100 // percent ** 2 + 1)
    return first


def sketch_keys(found: np.ndarray, percent: int, bands: list[int]) -> np.ndarray:
    """Keys of which two sets with at least ``percent`` % Jaccard similarity share one.

    Each n-gram falls into one block of a sketch and flips the block's 64-bit parity
    word, so the blocks that differ are at most as many as the n-grams that only one
    set has. A very small set gets one block more than may differ, so one agrees. A larger set
    gets fewer, wider blocks and as many splits as give ``BLOCKS`` of them. The smaller
    set's size band fixes the number of blocks; a set takes part in its own band and in
    those where a smaller partner may be. An empty block tells nothing and gives no key.
    """
    keys = []
    size = len(found)
    low = np.searchsorted(bands, -(-percent * size // 100), "right") - 1
    for band in range(low, np.searchsorted(bands, size, "right")):
        blocks = (100 - percent) * (bands[band + 1] - 1) // percent + 1
        left = 1 if blocks == 1 else 4 * blocks
        if blocks >= 8:
            blocks, left = int(blocks * WIDTH) + 1, BLOCKS
        for split in range(-(-left // blocks)):
            values = mixed(found + np.uint64(0x9E3779B97F4A7C15 * (split + 1) % (1 << 64)))
            block = ((values >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
            if blocks > left - split * blocks:
                values, block = values[block < left - split * blocks], block[block < left - split * blocks]
            order = np.argsort(block)
            first = np.flatnonzero(np.diff(block[order].astype(np.int64), prepend=-1))
            if len(first):
                parity = np.bitwise_xor.reduceat(values[order], first)
                keys.append(mixed(mixed(parity) + block[order][first] * np.uint64(256) + np.uint64(split + (band << 32))))
    return np.concatenate(keys) if keys else found


def sketches(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two hashes that name the set, and its sketch keys."""
    bands = size_bands(percent)

    def sketch(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1)):
                    found = shingles(text.as_py(), words)
                    rows.append((doc_id, len(found), int(np.bitwise_xor.reduce(mixed(found)).view(np.int64)),
                                 int(found.sum(dtype=np.uint64).view(np.int64)), sketch_keys(found, percent, bands).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())))],
                    ["doc_id", "n_shingles", "name1", "name2", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(
        map_texts, sketch, "doc_id long, n_shingles long, name1 long, name2 long, keys array<long>")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets have at least ``percent`` % Jaccard similarity."""
    one, two = (sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab")
    both = pairs.join(one, "a").join(two, "b").select(
        "a", "b", F.size(F.array_intersect("set_a", "set_b")).cast("long").alias("common"),
        (F.size("set_a") + F.size("set_b")).cast("long").alias("sizes"))
    return both.where(F.lit(100 + percent) * F.col("common") >= F.lit(percent) * F.col("sizes")).select("a", "b")


def unsettled(shared: DataFrame, near: DataFrame) -> DataFrame:
    """Groups of sets that share a sketch key but aren't all connected yet: family, id, component, size.

    ``shared`` (key, id, size) holds the keys of more than one set, ``near`` the components so
    far. Keys of the same sets make one group.
    """
    held = shared.join(near, "id", "left").withColumn("component", F.coalesce("component", "id"))
    groups = held.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"), F.bit_xor(F.xxhash64("id")).alias("name1"),
                                     F.bit_xor(F.xxhash64("id", F.lit(1))).alias("name2")).where("first < last")
    families = groups.groupBy("name1", "name2").agg(F.min("key").alias("key"))
    return held.join(families.select("key"), "key").select(F.col("key").alias("family"), "id", "component", "size")


def compared(members: DataFrame, sets: DataFrame, percent: int, volume: int = 1_000_000) -> DataFrame:
    """Links between the sets of one family that pivots left apart, as pairs (a, b).

    ``members``: family, id, component, size. Whoever isn't in the family's largest
    component is compared with all members. A family of more than about ``volume`` n-grams,
    where each set counts as 300 more, as the pairs take memory too, is cut into chunks on both
    sides. Each pair of chunks is one group of bounded size, in which
    common n-grams are counted by matrix products. A group returns every id with the
    smallest one it is connected to, not all its pairs.
    """
    parts = members.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("size") + 300).alias("volume"))
    chunks = parts.groupBy("family").agg(F.max(F.struct("n", "component", "volume")).alias("main"), F.sum("volume").alias("all")).where(
        F.col("all") > volume).select("family", F.col("main.component").alias("main"), ((F.col("all") - F.col("main.volume")) / volume + 1).cast("int").alias("rows"),
                                      (F.col("all") / volume + 1).cast("int").alias("columns"))
    # One family may hold most sets, so it is dealt over many tasks.
    dealt = members.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(64)).cast("int")).join(
        chunks.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(63)))), ["family", "part"], "left")
    placed = lambda df, i, j, side: df.withColumn("i", i).withColumn("j", j).select("family", "i", "j", F.lit(side).alias("side"), "id", "component")
    among = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    places = (placed(dealt.where("main is null"), F.lit(0), F.lit(0), WHOLE)
              .union(placed(dealt.where("component <> main"), among("rows"), every("columns"), ROW))
              .union(placed(dealt.where("main is not null"), every("rows"), among("columns"), COLUMN)))

    def compare(table: pa.Table) -> pa.Table:
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        is_row, is_column = side == ROW, side != ROW
        if side[0] == WHOLE:
            _, own, n = np.unique(table["component"].to_numpy(), return_inverse=True, return_counts=True)
            is_row = own != np.argmax(n)
        lists = table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        owner = np.repeat(np.arange(len(ids)), sizes)
        _, element, times = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        shared = times[element] > 1  # the others are in no intersection
        owner, element = owner[shared], np.unique(element[shared], return_inverse=True)[1]
        order = np.argsort(element, kind="stable")
        owner, element = owner[order], element[order]
        common = np.zeros((np.count_nonzero(is_row), np.count_nonzero(is_column)), dtype=np.float32)
        width = min(2048, int(element[-1]) + 1) if len(element) else 1
        for first in range(0, int(element[-1]) + 1 if len(element) else 0, width):
            own = slice(*np.searchsorted(element, (first, first + width)))
            there = np.zeros((len(ids), width), dtype=np.float32)
            there[owner[own], element[own] - first] = 1
            common += there[is_row] @ there[is_column].T
        rows, columns = np.flatnonzero(is_row), np.flatnonzero(is_column)
        linked = np.empty(common.shape, dtype=bool)
        for k, row in enumerate(rows):  # row by row, as wide integers of all pairs take much memory
            linked[k] = (100 + percent) * common[k].astype(np.int64) >= percent * (sizes[row] + sizes[columns])
        low, top = ids.copy(), np.iinfo(np.int64).max
        while True:
            over = np.broadcast_to(low[columns][None, :], linked.shape).min(axis=1, initial=top, where=linked)
            low[rows] = np.minimum(low[rows], over)
            under = np.broadcast_to(low[rows][:, None], linked.shape).min(axis=0, initial=top, where=linked)
            if (under >= low[columns]).all():
                break
            low[columns] = np.minimum(low[columns], under)
        apart = low != ids
        return pa.table({"a": low[apart], "b": ids[apart]})

    return places.join(sets.withColumnRenamed("doc_id", "id"), "id").groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents link when the Jaccard similarity of their ``words``-word n-gram sets
    is at least ``percent`` %; component_id is the smallest doc_id reachable by links.
    Documents with equal sets are one from the start. Of the sets with a common sketch
    key, each is first compared with the smallest id alone. Sets that are connected by
    then need no more comparing; the others are compared with all sets they share a key with.
    A text without words links with nothing. Rows that share a doc_id count as one
    document for links; each returns a row.
    """
    table = stored(sketches(docs, words, percent), "sketches")
    equal = stored(table.where("n_shingles > 0 and doc_id is not null").groupBy("name1", "name2")
                   .agg(F.min("doc_id").alias("id")), "equal")
    keys = table.join(equal.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").select(
        F.explode("keys").alias("key"), F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"))
    pivots = keys.groupBy("key").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last").select("key", "a")
    shared = stored(keys.join(pivots, "key").groupBy("key", "id").agg(F.min("a").alias("a"), F.max("size").alias("size")), "shared")
    stars = stored(shared.where("id > a").select("a", F.col("id").alias("b")).distinct(), "stars")

    def sets_of(batches):
        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                found = [shingles(t.as_py(), words).view(np.int64) for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    # Dealt by doc_id at every size: the ids grow with the documents.
    sets = stored(docs.select(F.col("doc_id").cast("long"), "text").hint("merge").join(
        shared.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"])
        .transform(map_texts, sets_of, "doc_id long, shingles array<long>"), "sets")
    links = stored(verified(stars, sets, percent), "links")
    members = stored(unsettled(shared, components(links)), "members")
    final = components(links.union(compared(members, sets, percent)))
    named = equal.join(final, "id", "left").select("name1", "name2", F.coalesce("component", "id").alias("component_id"))
    return table.select("doc_id", "n_shingles", "name1", "name2").join(named, ["name1", "name2"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
