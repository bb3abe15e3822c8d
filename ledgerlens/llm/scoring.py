"""N-gram language model in a log-frequency Bloom filter."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.common import map_texts, stored
from ledgerlens.llm.jaccard import mixed

STEP = 1.25  # counts are known up to this factor
SHARES = 16  # steps in which the share of a context's known successors is held
PROBES = 5
BITS = 20  # of the filter, for each entry
LEAST = 2  # an n-gram seen less often isn't held
PORTION = 6 << 20  # bytes of text, about a million words, that are worked on at a time


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of the texts, one after the other, each text with an empty word as its end; and each one's number of words.

    Letters A-Z count as lower case; words end at ASCII white space.
    """
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts.fill_null("")))
    # Splitting leaves an empty word after a space at the end, and as the only one of an empty text.
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")))
    return found.flatten().dictionary_encode(), pc.list_value_length(found).to_numpy().astype(np.int64)


def portions(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """The batches' rows, joined up to about ``size`` bytes."""
    parts: list[pa.RecordBatch] = []
    held = 0
    for batch in batches:
        for part in (batch.slice(k, 100) for k in range(0, batch.num_rows, 100)):
            parts.append(part)
            held += part.nbytes
            if held >= size:
                yield pa.Table.from_batches(parts)
                parts, held = [], 0
    if parts:
        yield pa.Table.from_batches(parts)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in ``sorted_keys``, -1 where it isn't there."""
    if not len(sorted_keys) or not len(keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def grouped(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order in which equal keys follow each other by size, and where in it each distinct key starts.

    A key's lowest bits make room for its place, as sorting numbers is many times faster
    than ``np.argsort`` or ``np.unique``. 40 bits and more are left of it.
    """
    bits = np.uint64(len(keys).bit_length())
    both = (keys >> bits << bits) | np.arange(len(keys), dtype=np.uint64)
    both.sort()
    order = (both & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    both >>= bits
    return order, np.flatnonzero(np.concatenate((both[:1] == both[:1], both[1:] != both[:-1])))


def numbers(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each key's number among the distinct ones, from what ``grouped`` returns."""
    result = np.empty(len(order), np.int64)
    result[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
    return result


def longer(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of the n-grams that add each position's word to the n-gram that ends before it."""
    return np.concatenate((keys[:1], mixed(keys[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])))


class Filter:
    """Bloom filter over (key, level): a key's value is the number of levels found in a row.

    All bits of an entry lie in one 64-bit word, so asking for it reads the memory once.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._hold(np.repeat(keys, values) + _levels(values), BITS)

    def _hold(self, entries: np.ndarray, bits_each: int) -> None:
        entries = mixed(entries)
        self.size = np.uint64(len(entries) * bits_each // 64 + 1)
        bits = np.zeros(int(self.size) * 64, dtype=bool)
        word = self._word(entries) << np.uint64(6)
        for k in range(PROBES):
            bits[word | self._bit(entries, k)] = True
        self.bits = np.packbits(bits, bitorder="little").view("<u8")

    def _word(self, entries: np.ndarray) -> np.ndarray:
        return ((entries >> np.uint64(32)) * self.size) >> np.uint64(32)

    @staticmethod
    def _bit(entries: np.ndarray, probe: int) -> np.ndarray:
        return (entries >> np.uint64(6 * probe)) & np.uint64(63)

    def has(self, keys: np.ndarray, levels: np.ndarray | int) -> np.ndarray:
        """Whether each key has the level asked for."""
        entries = mixed(keys + np.asarray(levels, dtype=np.uint64))
        asked = np.uint64(1) << self._bit(entries, 0)
        for k in range(1, PROBES):
            asked |= np.uint64(1) << self._bit(entries, k)
        return (self.bits[self._word(entries)] & asked) == asked

    def values(self, keys: np.ndarray) -> np.ndarray:
        """Each key's value. A key has all levels up to it, so it is found by doubling and halving steps."""
        low, asking, step = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys)), 1
        high = low.copy()
        while len(asking):
            there = self.has(keys[asking], step)
            low[asking[there]], high[asking[~there]] = step, step
            asking, step = asking[there], step * 2
        while len(asking := np.flatnonzero(high - low > 1)):
            middle = (low[asking] + high[asking]) // 2
            there = self.has(keys[asking], middle)
            low[asking[there]], high[asking[~there]] = middle[there], middle[~there]
        return low


class ShareFilter(Filter):
    """Bloom filter over the binary digits of each key's value, from 1 to 31.

    Shares are mostly large, so they have far fewer digits than levels.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._hold(np.concatenate([keys[values >> k & 1 > 0] + np.uint64(k) for k in range(5)]), 2 * BITS)

    def values(self, keys: np.ndarray) -> np.ndarray:
        return sum(self.has(keys, k).astype(np.int64) << k for k in range(5))


def _levels(values: np.ndarray) -> np.ndarray:
    return (np.arange(values.sum()) - np.repeat(np.cumsum(values) - values, values) + 1).astype(np.uint64)


@dataclass
class Blocks:
    """A filter of any size in blocks by ranges of keys. They stay in a table; keys are brought to their block."""

    table: DataFrame  # block, filter; without a row where a range has no keys
    parts: range  # numbers of all ranges


def opened(table: pa.Table, name: str) -> Filter:
    """The filter in the first row of a table's column."""
    return pickle.loads(table[name][0].as_buffer())


def block_of(keys: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` equal ranges each key is in, by its first 16 bits."""
    return (((keys >> np.uint64(48)) * np.uint64(n)) >> np.uint64(16)).astype(np.int64)


def inner(keys: np.ndarray) -> np.ndarray:
    """The next 32 bits of each key, which stand for it in its range."""
    return (keys >> np.uint64(16)).astype(np.uint32)


def widened(keys: np.ndarray) -> np.ndarray:
    """Keys of a filter from what ``inner`` returns, with room for levels between them."""
    return keys.astype(np.uint64) << np.uint64(32)


def cut(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The values as bytes, in parts from each of ``starts`` on."""
    values = np.ascontiguousarray(values)
    ends = np.append(starts, len(values)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(values)])


def packed(keys: np.ndarray, n: int, **columns: np.ndarray) -> pa.Table:
    """Sorted keys and their ``columns`` as one row for each of ``n`` ranges, with all its values as bytes.

    So a shuffle moves a few long rows instead of one for each n-gram.
    """
    block = block_of(keys, n)
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    return pa.table({"block": block[starts], "keys": cut(inner(keys), starts), **{name: cut(values, starts) for name, values in columns.items()}})


def unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(np.frombuffer(part.as_buffer(), kind) for part in table[name])])


def filter_row(block: pa.ChunkedArray, held: Filter) -> pa.Table:
    return pa.table({"block": block[:1], "filter": pa.array([pickle.dumps(held)], pa.binary())})


def blocks(entries: DataFrame, n: int) -> Blocks:
    """Filter over ``entries`` (key, value) in ``n`` ranges of keys."""

    def build(table: pa.Table) -> pa.Table:
        keys = widened(inner(table["key"].to_numpy().view(np.uint64)))
        return filter_row(table["block"], Filter(keys, table["value"].to_numpy()))

    return Blocks(stored(entries.withColumn("block", F.expr(f"shiftright(shiftrightunsigned(key, 48) * {n}L, 16)"))
                         .groupBy("block").applyInArrow(build, "block long, filter binary"), "filter"), range(n))


def level(counts: np.ndarray) -> np.ndarray:
    """Counts on the filter's logarithmic scale, from 1."""
    return (np.floor(np.log(counts / LEAST) / np.log(STEP) + 1e-9) + 1).astype(np.int64)


@dataclass
class Model:
    vocabulary: DataFrame  # word, n: the count of every training token
    tokens: int
    distinct: int
    words: np.ndarray  # the common words, sorted, and their counts
    counts: np.ndarray
    single: Blocks  # levels of the words
    longer: list[tuple[Blocks, Blocks]]  # for each length from two words on: levels of n-grams, and shares of contexts


def _squeezed(places: np.ndarray) -> bytes:
    """Places as compressed bytes: first the lowest byte of each, then the next ones, which are mostly alike."""
    return pa.compress(places.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _coded(texts: DataFrame, learn: Column) -> DataFrame:
    """Texts of about a million words in each row, so that they are split into words only once.

    Returns row, ids, learn and lengths (of each text), their distinct words' hashes and each word's place among these.
    """

    def code(batches):
        row = TaskContext.get().partitionId() << 40
        for part in portions(batches, PORTION):
            part = part.combine_chunks()
            words, lengths = words_of(part["text"].combine_chunks())
            hashes = np.fromiter(map(xxh3_64_intdigest, words.dictionary.cast(pa.binary()).to_pylist()), np.uint64, len(words.dictionary))
            learnt = part["learn"].to_numpy().astype(bool)
            yield pa.RecordBatch.from_arrays(
                [pa.array([row]), pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["doc_id"].combine_chunks()),
                 *[pa.array([x], pa.binary()) for x in (learnt.tobytes(), lengths.tobytes(), hashes.tobytes(), _squeezed(words.indices.to_numpy()))]],
                ["row", "ids", "learn", "lengths", "words", "places"])
            row += len(part)

    ids = F.col("doc_id").cast("long") if "doc_id" in texts.columns else F.lit(None).cast("long")
    return stored(texts.select(ids.alias("doc_id"), F.coalesce(learn, F.lit(False)).alias("learn"), "text").transform(
        map_texts, code, "row long, ids array<long>, learn binary, lengths binary, words binary, places binary"), "texts")


def _decoded(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes, each word's place among them, text lengths, and each word's place in its text."""
    lengths = np.frombuffer(row["lengths"], np.int64)
    n = int(lengths.sum())
    at = np.frombuffer(pa.decompress(row["places"], 4 * n, codec="zstd"), np.uint8).reshape(4, n).T.copy().view("<u4")[:, 0]
    return np.frombuffer(row["words"], np.uint64), at, lengths, np.arange(n) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for k in range(batch.num_rows) for row in batch.slice(k, 1).to_pylist())


def _learnt(row: dict, lengths: np.ndarray) -> np.ndarray:
    """Whether each word is in a text to learn from."""
    return np.repeat(np.frombuffer(row["learn"], bool), lengths)


def _counted(texts: DataFrame) -> DataFrame:
    """How often each word occurs: word, n."""

    def count(batches):
        for row in _rows(batches):
            words, at, lengths, _ = _decoded(row)
            n = np.bincount(at[_learnt(row, lengths)], minlength=len(words))
            yield pa.RecordBatch.from_arrays([pa.array(words[n > 0].view(np.int64)), pa.array(n[n > 0])], ["word", "n"])

    return (texts.select("learn", "lengths", "words", "places").mapInArrow(count, "word long, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _held(texts: DataFrame, order: int, shorter: Blocks) -> tuple[Blocks, Blocks]:
    """Filters of the n-grams of ``order`` words and of their contexts, in the ranges of ``shorter``, which holds the contexts' levels."""
    n = len(shorter.parts)

    def count(batches):
        for row in _rows(batches):
            words, at, lengths, place = _decoded(row)
            context = words = words[at]
            for _ in range(order - 2):
                context = longer(context, words)
            use = np.flatnonzero((place >= order - 1) & _learnt(row, lengths))
            keys, context = longer(context, words)[use], context[use - 1]
            places, starts = grouped(keys)
            times, first = np.diff(np.append(starts, len(keys))), places[starts]
            context = context[first]
            yield from packed(keys[first], n, ranges=(context >> np.uint64(48)).astype(np.uint16), contexts=inner(context),
                              counts=times.astype(np.uint32)).to_batches()

    def build(table: pa.Table) -> pa.Table:
        keys = widened(unpacked(table, "keys", np.uint32))
        places, starts = grouped(keys)
        counts = np.add.reduceat(unpacked(table, "counts", np.uint32)[places], starts, dtype=np.int64)
        use, first = counts >= LEAST, places[starts]
        first, levels = first[use], level(counts[use])
        own = filter_row(table["block"], Filter(keys[first], levels))
        contexts = ((unpacked(table, "ranges", np.uint16)[first].astype(np.uint64) << np.uint64(48))
                    | (unpacked(table, "contexts", np.uint32)[first].astype(np.uint64) << np.uint64(16)))
        places, starts = grouped(contexts)
        sums = np.add.reduceat(STEP ** levels[places].astype(float), starts) if len(starts) else np.zeros(0)
        known = packed(contexts[places[starts]], n, sums=sums)
        none = lambda k: pa.nulls(k, pa.binary())
        return pa.concat_tables([own.append_column("keys", none(1)).append_column("sums", none(1)),
                                 pa.table({"block": known["block"], "filter": none(len(known)), "keys": known["keys"], "sums": known["sums"]})])

    def shares(held: pa.Table, table: pa.Table) -> pa.Table:
        if not len(table) or not len(held):
            return pa.table({"block": pa.array([], pa.int64()), "filter": pa.array([], pa.binary())})
        keys = widened(unpacked(table, "keys", np.uint32))
        places, starts = grouped(keys)
        sums, keys = np.add.reduceat(unpacked(table, "sums", np.float64)[places], starts), keys[places[starts]]
        share = np.ceil(sums / STEP ** opened(held, "filter").values(keys).astype(float) * SHARES - 1e-9)
        # Both counts are rounded down by less than a step, so no share is over 1.25.
        return filter_row(table["block"], ShareFilter(keys, np.clip(share, 1, 31).astype(np.int64)))

    counted = texts.select("learn", "lengths", "words", "places").mapInArrow(
        count, "block long, keys binary, ranges binary, contexts binary, counts binary")
    built = stored(counted.groupBy("block").applyInArrow(build, "block long, filter binary, keys binary, sums binary"), "grams")
    contexts = built.where("filter is null").select("block", "keys", "sums")
    contexts = shorter.table.groupBy("block").cogroup(contexts.groupBy("block")).applyInArrow(shares, "block long, filter binary")
    return Blocks(built.where("filter is not null").select("block", "filter"), shorter.parts), Blocks(stored(contexts, "contexts"), shorter.parts)


def train(texts: DataFrame, order: int = 3, common_words: int = 1 << 22, block: int = 1 << 21) -> Model:
    """Count the n-grams of all ``texts`` (column text; null counts as empty).

    The count of every word stays in a distributed table; the words that make up at
    least one in ``common_words`` of all tokens, so at most that many, are also sent to
    the workers. Every n-gram seen at least ``LEAST`` times goes into a Bloom filter,
    which grows with the texts and so is built and kept in blocks, one for about
    ``block`` tokens. It holds an n-gram's count on a logarithmic scale, and for a context the
    share of it that the filter's longer n-grams account for, by their counts on that scale.
    """
    return _trained(_coded(texts, F.lit(True)), order, common_words, block)


def _trained(texts: DataFrame, order: int = 3, common_words: int = 1 << 22, block: int = 1 << 21) -> Model:
    vocabulary = stored(_counted(texts), "vocabulary")
    tokens, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    table = vocabulary.where(F.col("n") * F.lit(common_words) >= tokens).toArrow()
    words = table["word"].to_numpy().view(np.uint64)
    rank = np.argsort(words)
    value = (F.floor(F.log(F.col("n") / LEAST) / float(np.log(STEP)) + 1e-9) + 1).cast("long").alias("value")
    single = blocks(vocabulary.where(F.col("n") >= LEAST).select(F.col("word").alias("key"), value), tokens // block + 1)
    held, shorter = [], single
    for n in range(2, order + 1):
        held.append(_held(texts, n, shorter))
        shorter = held[-1][0]
    return Model(vocabulary, tokens, distinct, words[rank], table["n"].to_numpy()[rank], single, held)


def _looked_up(texts: DataFrame, order: int, levels: Blocks, shares: Blocks | None) -> DataFrame:
    """Levels, and shares as contexts, of the distinct n-grams of ``order`` words in each row of ``texts``.

    Returns row, length, block, n and found: of ``n`` n-grams by order of keys, compressed, first a byte
    for each one's level and then one for each one's share.
    """
    n = len(levels.parts)

    def ask(batches):
        for row in _rows(batches):
            own, at, _, place = _decoded(row)
            keys = own
            if order > 1:
                keys = words = own[at]
                for _ in range(order - 1):
                    keys = longer(keys, words)
                keys = keys[place >= order - 1]
            places, starts = grouped(keys)
            asked = packed(keys[places[starts]], n)
            yield from asked.append_column("row", pa.array(np.full(len(asked), row["row"]))).to_batches()

    def read(held: pa.Table, asked: pa.Table) -> pa.Table:
        keys = widened(unpacked(asked, "keys", np.uint32))
        found = np.zeros((2, len(keys)), np.uint8)  # the largest count has 196 levels
        if len(held):
            found[0] = opened(held, "filter").values(keys)
            if held["shares"][0].is_valid:
                known = np.flatnonzero(found[0])
                found[1, known] = opened(held, "shares").values(keys[known])
        sizes = pc.binary_length(asked["keys"]).to_numpy().astype(np.int64) // 4
        ends = np.cumsum(sizes)
        parts = [pa.compress(found[:, end - size:end].tobytes(), codec="zstd", asbytes=True) for end, size in zip(ends, sizes)]
        return pa.table({"row": asked["row"], "block": asked["block"], "n": sizes, "found": pa.array(parts, pa.binary())})

    asked = texts.select("row", "lengths", "words", "places").mapInArrow(ask, "block long, keys binary, row long")
    held = (levels.table.withColumn("shares", F.lit(None).cast("binary")) if shares is None else
            levels.table.join(shares.table.withColumnRenamed("filter", "shares"), "block", "left"))
    return stored(held.groupBy("block").cogroup(asked.groupBy("block")).applyInArrow(
        read, "row long, block long, n long, found binary").withColumn("length", F.lit(order)), "levels")


def score(docs: DataFrame, model: Model, trust: float = 0.95) -> DataFrame:
    """Score every whole text of ``docs`` (doc_id, text; null counts as empty).

    Returns doc_id, n_tokens, n_known, base_score and score. base_score is the log10
    probability under smoothed word counts alone. score mixes in the filter's n-grams: a
    word's probability after a context is ``trust`` times its share of the context's
    count, plus what the context's known successors leave over times its probability
    after the context without the first word. Common words are scored at once; the
    counts of all others are joined to them by word. Repeated rows give repeated scores.
    """
    return _scored(_coded(docs, F.lit(False)), model, trust)


def train_and_score(docs: DataFrame, learn: Column) -> tuple[Model, DataFrame]:
    """``train`` on the texts for which ``learn`` holds and ``score`` all, with each text split into words once."""
    texts = _coded(docs, learn)
    model = _trained(texts)
    return model, _scored(texts, model)


def _scored(texts: DataFrame, model: Model, trust: float = 0.95) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast((model.words, model.counts))
    total, orders = model.tokens + 0.1 * (model.distinct + 1), len(model.longer) + 1
    levels, shares = [model.single, *[own for own, _ in model.longer]], [*[contexts for _, contexts in model.longer], None]
    held = reduce(DataFrame.unionByName, [_looked_up(texts, k, *pair) for k, pair in enumerate(zip(levels, shares), 1)])

    def mix(texts: pa.Table, held: pa.Table) -> pa.Table:
        words, counts = shared.value
        row = texts.to_pylist()[0]
        own, at, lengths, place = _decoded(row)
        found, starts = own[at], np.cumsum(lengths) - lengths
        held = held.sort_by([("length", "ascending"), ("block", "ascending")])
        scale = STEP ** np.arange(-255.0, 256.0)

        def looked_up(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
            replies = held.filter(pc.equal(held["length"], length)).select(["n", "found"]).to_pylist()
            parts = [np.frombuffer(pa.decompress(r["found"], 2 * r["n"], codec="zstd"), np.uint8).reshape(2, -1) for r in replies]
            return tuple(np.concatenate([np.zeros((2, 0), np.uint8), *parts], axis=1)[:, numbers(*grouped(keys))])

        common = find(words, own)
        plain = np.where(common >= 0, (counts[common] + 0.1) / total, 1.0) if len(counts) else np.ones(len(own))
        base, common = np.log10(plain)[at], (common >= 0)[at]
        # A word's probability is chance + rest * its plain one, which only follows by join if it isn't common.
        chance, rest = np.where(common, plain[at], 0.0), np.where(common, 0.0, 1.0)
        keys, (known, shares) = found, (x[at] for x in looked_up(own, 1))
        for n in range(2, orders + 1):
            keys, use = longer(keys, found), np.flatnonzero(place >= n - 1)
            levels, next_shares = looked_up(keys[use], n)
            after = known[use - 1] > 0
            use, levels, next_shares = use[after], levels[after], next_shares[after]
            left = shares[use - 1] / SHARES
            ratio = np.where(levels > 0, np.minimum(1.0, scale[255 + levels.astype(np.int64) - known[use - 1]]), 0.0)
            # Rounded counts can add up to more than the context's; its successors then share one.
            ratio /= np.maximum(left, 1.0)
            left = 1 - trust * np.minimum(left, 1.0)
            chance[use] = trust * ratio + left * chance[use]
            rest[use] *= left
            known, shares = np.zeros((2, len(found)), np.uint8)
            known[use], shares[use] = levels, next_shares
        rare = np.flatnonzero(~common)
        sums = lambda x: np.add.reduceat(x, starts)
        bounds = np.searchsorted(rare, np.append(starts, len(found)))
        others = pa.StructArray.from_arrays([pa.array(found[rare].view(np.int64)), pa.array(chance[rare].astype(np.float32)),
                                             pa.array(rest[rare].astype(np.float32))], ["word", "chance", "rest"])
        return pa.table({
            "row": np.arange(row["row"], row["row"] + len(starts)), "doc_id": pa.array(row["ids"], pa.int64()), "n_tokens": lengths,
            "known": sums(common.astype(np.int64)), "base": sums(base), "own": sums(np.log10(np.where(common, chance, 1.0))),
            "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), others)})

    parts = stored(texts.drop("learn").groupBy("row").cogroup(held.groupBy("row")).applyInArrow(
        mix, "row long, doc_id long, n_tokens long, known long, base double, own double, "
             "rare array<struct<word:long,chance:float,rest:float>>"), "parts")
    plain = (F.coalesce("n", F.lit(0)) + 0.1) / F.lit(total)
    rare = (parts.select("row", F.inline("rare")).join(model.vocabulary, "word", "left").groupBy("row").agg(
        F.sum(F.log10(plain)).alias("base_log"), F.sum(F.log10(F.col("chance") + F.col("rest") * plain)).alias("log"), F.count("n").alias("more")))
    return parts.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("base_log", F.lit(0.0))).alias("base_score"), (F.col("own") + F.coalesce("log", F.lit(0.0))).alias("score"))
