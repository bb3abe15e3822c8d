"""Move documents between storage shards with the fewest bytes in transit."""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import id_hash, new_path, numbered


def cheapest_transfers(sizes: list[int], capacities: list[int], cost) -> dict[tuple[int, int], int]:
    """Minimum-cost flow from old shards to new ones: bytes to send for each (old, new).

    ``sizes`` and ``capacities`` sum to the same total; ``cost(i, j)`` is the
    price of a byte sent from i to j. Sends along the cheapest path of the
    residual network until every old shard is placed.
    """
    old, new = len(sizes), len(capacities)
    left, room = list(sizes), list(capacities)
    flow: dict[tuple[int, int], int] = {}
    while any(left):
        price = {i: 0 for i in range(old) if left[i]}
        via: dict[int, int] = {}
        queue = deque(price)
        while queue:
            at = queue.popleft()
            steps = [(old + j, cost(at, j)) for j in range(new)] if at < old else [
                (i, -cost(i, at - old)) for i in range(old) if flow.get((i, at - old))]
            for to, step in steps:
                if price[at] + step < price.get(to, float("inf")):
                    price[to], via[to] = price[at] + step, at
                    queue.append(to)
        end = at = min((old + j for j in range(new) if room[j]), key=price.__getitem__)
        path = []
        while at in via:
            path.append((via[at], at))
            at = via[at]
        amount = min(left[at], room[end - old], *(flow[b, a - old] for a, b in path if a >= old))
        for a, b in path:
            if a < old:
                flow[a, b - old] = flow.get((a, b - old), 0) + amount
            else:
                flow[b, a - old] -= amount
        left[at] -= amount
        room[end - old] -= amount
    return {k: v for k, v in flow.items() if v}


def place_blocks(blocks: list[tuple[int, int, int]], shards: int) -> list[int]:
    """New shard of each block (old shard, block, bytes), with shards of near equal bytes.

    The flow says how much of each old shard goes where; its blocks, largest
    first, go where most of that is still due. Last, blocks move from the fullest
    to the emptiest shard as long as that brings the two closer.
    """
    olds = max([shards, *(b[0] + 1 for b in blocks)])
    size = np.array([b[2] for b in blocks], dtype=np.int64)
    old = np.array([b[0] for b in blocks], dtype=np.int64)
    held = [int(size[old == i].sum()) for i in range(olds)]
    total = sum(held)
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    due = np.zeros((olds, shards), dtype=np.int64)
    for (i, j), amount in cheapest_transfers(held, capacities, lambda i, j: int(i != j)).items():
        due[i, j] = amount
    to = np.zeros(len(blocks), dtype=np.int64)
    for k in np.argsort(-size, kind="stable"):
        to[k] = due[old[k]].argmax()
        due[old[k], to[k]] -= size[k]
    load = np.bincount(to, weights=size, minlength=shards).astype(np.int64)
    while True:
        full, bare = int(load.argmax()), int(load.argmin())
        here = np.flatnonzero((to == full) & (size > 0) & (size < load[full] - load[bare]))
        if not len(here):
            return to.tolist()
        k = here[np.abs(size[here] * 2 - (load[full] - load[bare])).argmin()]
        to[k] = bare
        load[full] -= size[k]
        load[bare] += size[k]


def reshard(docs: DataFrame, old_shard: Column, size: Column, shards: int, blocks: int = 512) -> DataFrame:
    """Add old_shard, shard and slot (gapless from 0 in each shard) to ``docs``.

    Every old shard is cut into ``blocks`` blocks by a hash of doc_id; only their
    sizes reach the driver, at most old shards x blocks of them. New shards get
    near equal bytes, and as few bytes as possible leave the shard they are in.
    Repeated rows are kept; a null old shard is shard 0 and a null size 0; an empty
    table gives an empty result. Columns of ``docs`` named like the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    cut = docs.select(*kept, old_shard.cast("int").alias("old_shard"), size.cast("long").alias("__size")).withColumns({"old_shard": F.coalesce("old_shard", F.lit(0)),
                            "__size": F.coalesce("__size", F.lit(0)),
                            "__block": F.pmod(id_hash("doc_id"), F.lit(blocks)).cast("int")})
    sums = [tuple(r) for r in cut.groupBy("old_shard", "__block").agg(F.sum("__size"), F.count(F.lit(1))).collect()]
    to = place_blocks([s[:3] for s in sums], shards) if sums else []
    moves = docs.sparkSession.createDataFrame([(a, b, j) for (a, b, *_), j in zip(sums, to)],
                                              "old_shard int, __block int, shard int")
    placed = cut.join(F.broadcast(moves), ["old_shard", "__block"]).drop("__block", "__size")
    return numbered(placed, "shard", ["doc_id"], sum(s[3] for s in sums), "slot").select(
        *kept, "old_shard", "shard", "slot")


def rewrite_shards(placed: DataFrame, path: str | None = None, all_shards: bool = False) -> DataFrame:
    """Write the files of the shards whose documents change, one folder per shard.

    A shard that neither gains nor loses a document keeps the files it has, unless
    ``all_shards`` asks for a first full layout. Returns the written table.
    """
    if not all_shards:
        moved = placed.where("old_shard <> shard")
        changed = moved.select("shard").union(moved.select("old_shard")).distinct()
        placed = placed.join(F.broadcast(changed), "shard", "left_semi")
    path = path or new_path(placed, "shards")
    placed.write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)
