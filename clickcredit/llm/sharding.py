"""Shards of equal size from a consistent-hash ring with bounded loads."""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Places of each shard on the ring.
REPLICAS = 512

#: Positions that are numbered together.
STRETCH = 16_384


def virtual_nodes(shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Places on the ring, in order, and the shard that each belongs to."""
    places = [(xxhash.xxh64_intdigest(f"{shard}/{i}", 7) - 2**63, shard) for shard in range(shards) for i in range(REPLICAS)]
    places.sort()
    return np.array([p for p, _ in places], np.int64), np.array([s for _, s in places])


def fill(counts: np.ndarray, owners: np.ndarray, shards: int) -> list[list[tuple[int, int]]]:
    """How many keys of each arc go to which shards.

    Arcs fill their own shard first.  What doesn't fit goes on clockwise to the next places whose
    shard has room.  Room is the even share; the odd keys go to the shards that are hit most.
    """
    wanted = np.bincount(owners, counts, shards)
    room = np.full(shards, int(counts.sum()) // shards)
    room[np.argsort(-wanted, kind="stable")[:int(counts.sum()) % shards]] += 1
    parts: list[list[tuple[int, int]]] = []
    over = np.zeros(len(counts), int)
    for arc, (count, owner) in enumerate(zip(counts.tolist(), owners.tolist())):
        own = min(count, int(room[owner]))
        room[owner] -= own
        over[arc] = count - own
        parts.append([(own, owner)] if own else [])
    moving: deque[list[int]] = deque()
    for turn in range(2):
        for arc, owner in enumerate(owners.tolist()):
            while moving and room[owner]:
                source, left = moving[0]
                taken = min(left, int(room[owner]))
                parts[source].append((taken, owner))
                room[owner] -= taken
                moving[0][1] -= taken
                if not moving[0][1]:
                    moving.popleft()
            if turn == 0 and over[arc]:
                moving.append([arc, int(over[arc])])
    return parts


def free(name: str, columns: list[str]) -> str:
    """``name``, with underscores before it until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


@dataclass
class Ring:
    """Stretches of the ring by the largest key in each, and the shard of each."""

    ends: np.ndarray
    shards: np.ndarray

    def place(self, docs: DataFrame, key: str, shard: str, stretch: str) -> DataFrame:
        """``docs`` with the ``stretch`` that a column ``key`` falls into, and the ``shard`` of that.

        The ring is sent to the tasks as a table: for each of 4096 ranges of keys, the stretches that reach into it.
        """
        cells = np.arange(-(1 << 11), 1 << 11)
        low = np.searchsorted(self.ends, cells << 52)
        high = np.searchsorted(self.ends, (cells << 52) + ((1 << 52) - 1))
        rows = [(int(cell), [(int(self.ends[i]), int(self.shards[i]), i) for i in range(a, b + 1)])
                for cell, a, b in zip(cells, low.tolist(), high.tolist())]
        cell, near = free("_cell", docs.columns), free("_near", docs.columns)
        table = docs.sparkSession.createDataFrame(rows, f"{cell} long, {near} array<struct<end: long, shard: int, number: int>>")
        found = docs.join(F.broadcast(table), F.shiftright(F.col(key), 52) == F.col(cell))
        hit = found.withColumn(near, F.filter(near, lambda x: x["end"] >= F.col(key)))
        return hit.select(*docs.columns, F.col(near)[0]["shard"].alias(shard), F.col(near)[0]["number"].alias(stretch))


def ring_key(docs: DataFrame) -> Column:
    """A document's place on the ring: a hash of its id, or of all its columns if it has none."""
    return F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(*docs.columns))


def balanced_ring(docs: DataFrame, shards: int) -> Ring:
    """A ring that deals the rows of ``docs`` to ``shards`` shards, no two more than a row apart.

    Keys belong to the next virtual node clockwise, and continue to later ones where a shard is full.
    The driver sees a count for each virtual node and the keys at which an arc is split between
    shards; both are bounded by the number of virtual nodes.  Rows with equal ids share a key
    and stay together, so only they can upset the balance.
    """
    places, owners = virtual_nodes(shards)
    ends, owners = np.append(places, 2**63 - 1), np.append(owners, owners[0])
    keyed = Ring(ends, owners).place(docs.select(ring_key(docs).alias("key")), "key", "shard", "arc")
    counts = np.zeros(len(ends), int)
    for row in keyed.groupBy("arc").count().collect():
        counts[row["arc"]] = row["count"]
    parts = fill(counts, owners, shards)
    cuts = [(arc, int(rank)) for arc, pieces in enumerate(parts) if len(pieces) > 1
            for rank in np.cumsum([n for n, _ in pieces])[:-1]]
    last = {}
    if cuts:
        wanted = docs.sparkSession.createDataFrame(cuts, "arc int, rank int")
        split = keyed.join(F.broadcast(wanted.select("arc").distinct()), "arc")
        ranked = split.withColumn("rank", F.row_number().over(Window.partitionBy("arc").orderBy("key")))
        last = {(r["arc"], r["rank"]): r["key"] for r in ranked.join(F.broadcast(wanted), ["arc", "rank"]).collect()}
    stretches = []
    for arc, pieces in enumerate(parts):
        rank = 0
        for i, (n, shard) in enumerate(pieces):
            rank += n
            stretches.append((int(ends[arc]) if i == len(pieces) - 1 else last[arc, rank], shard))
        if not pieces:
            stretches.append((int(ends[arc]), int(owners[arc])))
    return Ring(np.array([e for e, _ in stretches], np.int64), np.array([s for _, s in stretches]))


def assign(docs: DataFrame, ring: Ring) -> DataFrame:
    """``docs`` with the column ``shard``, new or replaced; rows stay where they are and in their order."""
    kept = [c for c in docs.columns if c != "shard"]
    key, shard, stretch = (free(name, docs.columns) for name in ("_key", "_shard", "_stretch"))
    return ring.place(docs.withColumn(key, ring_key(docs)), key, shard, stretch).select(*kept, F.col(shard).alias("shard"))


def assign_in_order(docs: DataFrame, ring: Ring, position: str) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a row's number in its shard in the order of ``position``.

    Slots have no gaps and start from 0.  ``position`` is dropped, and columns named ``shard``
    or ``slot`` are replaced.  Rows are numbered within stretches of positions, so no task
    orders a whole shard.  Rows with equal positions come in any order, those without one first.  An
    empty table stays empty.
    """
    stretch, rank, start = (free(name, docs.columns) for name in ("_part", "_rank", "_start"))
    part = F.coalesce(F.floor(F.col(position) / STRETCH), F.lit(-2**62))
    before = Window.partitionBy("shard").orderBy(stretch)
    placed = assign(docs, ring).withColumn(stretch, part)
    starts = (placed.groupBy("shard", stretch).count()
              .select("shard", stretch, (F.sum("count").over(before) - F.col("count")).alias(start)))
    inside = Window.partitionBy("shard", stretch).orderBy(position)
    return (placed.withColumn(rank, F.row_number().over(inside)).join(starts, ["shard", stretch])
            .select(*[c for c in docs.columns if c not in ("shard", "slot", position)], "shard",
                    (F.col(start) + F.col(rank) - 1).alias("slot")))


def with_slots(docs: DataFrame, ring: Ring) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, a row's number in its shard, without gaps from 0.

    Columns of these names are replaced.

    Rows are numbered within their stretch of the ring, of which a shard has hundreds, and
    stretches by their order, so no task orders a whole shard.
    """
    key, shard, stretch, rank, start = (free(name, docs.columns) for name in ("_key", "_shard", "_stretch", "_rank", "_start"))
    keyed = ring.place(docs.withColumn(key, ring_key(docs)), key, shard, stretch)
    sizes = np.zeros(len(ring.ends), int)
    for row in keyed.groupBy(stretch).count().collect():
        sizes[row[stretch]] = row["count"]
    starts = np.zeros(len(sizes), int)
    used: dict[int, int] = {}
    for i, (size, owner) in enumerate(zip(sizes.tolist(), ring.shards.tolist())):
        starts[i] = used.get(owner, 0)
        used[owner] = int(starts[i]) + size
    table = docs.sparkSession.createDataFrame(pd.DataFrame({stretch: np.arange(len(sizes), dtype=np.int32), start: starts}))
    inside = Window.partitionBy(stretch).orderBy(key, "doc_id")
    return (keyed.withColumn(rank, F.row_number().over(inside)).join(F.broadcast(table), stretch)
            .select(*[c for c in docs.columns if c not in ("shard", "slot")], F.col(shard).alias("shard"),
                    (F.col(start) + F.col(rank) - 1).alias("slot")))
