"""Removal of byte strings that occur more than once in a corpus.

A repeated string is a group of suffixes that agree in their first ``length`` bytes.  Such
groups come from a radix sort that starts at the most significant digit, stops at that depth
and drops what is alone after each pass.  The digits are chosen so that the first pass needs
one row for some 80 bytes of text instead of one for each byte: every string's first digit is
the smallest-hashed ``GRAM`` bytes in it, its anchor, which neighbouring strings share and
equal strings have at the same place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickcredit.llm.scratch import stored

GRAM = 40

#: Bytes looked at together; longer texts take several passes, so that memory is bounded.
CHUNK = 1 << 18

#: Different surroundings of one anchor that a task compares; of more, each string is counted on its own.
GROUP_ROWS = 4096

BASE = 0x9E3779B97F4A7C15
MIX = np.random.default_rng(1).integers(0, 2**64, 256, np.uint64) | np.uint64(1)


def _powers(base: int) -> np.ndarray:
    factors = np.full(CHUNK + 4096, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class Rolling:
    """Hashes of any stretch of a piece of text, in constant time from running sums."""

    up, down = _powers(BASE), _powers(pow(BASE, -1, 2**64))

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(MIX[data] * self.up[:len(data)], dtype=np.uint64, out=self.sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.down[start]


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(29)


def _pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces that together hold every string of ``length`` bytes exactly once."""
    for at in range(0, len(data) - length + 1, CHUNK):
        yield at, data[at:at + CHUNK + length - 1]


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings that share an anchor: first start, last start, anchor hash, hash of the whole run.

    The run's hash covers the bytes of all its strings and the anchor's place in them, so
    runs with equal hashes hold equal strings.
    """
    found = []
    for at, piece in _pieces(data, length):
        rolling = Rolling(piece)
        places = np.arange(len(piece) - GRAM + 1)
        grams = _scrambled((rolling.sums[GRAM:] - rolling.sums[:-GRAM]) * rolling.down[:len(places)])
        # The low bits hold the place: of equal grams the leftmost counts.
        keys = grams >> np.uint64(20) << np.uint64(20) | places.astype(np.uint64)
        span = length - GRAM + 1
        padded = np.full(-(-len(keys) // span) * span, 2**64 - 1, np.uint64)
        padded[:len(keys)] = keys
        blocks = padded.reshape(-1, span)
        left = np.minimum.accumulate(blocks, axis=1).ravel()
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
        starts = len(keys) - span + 1
        place = (np.minimum(right[:starts], left[span - 1:span - 1 + starts]) & np.uint64(0xFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:] - 1, starts - 1)
        gram = place[first]
        whole = rolling.hashes(first, last + length) + _scrambled(((gram - first) << 20 | (last - first)).astype(np.uint64))
        found.append((first + at, last + at, grams[gram], whole))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2


def _batch(names: list[str], columns: list[list[np.ndarray]], types: list[pa.DataType]) -> pa.RecordBatch:
    arrays = [np.concatenate(c) if c else np.zeros(0, np.int64) for c in columns]
    arrays = [a.view(np.int64) if a.dtype == np.uint64 else a for a in arrays]
    return pa.RecordBatch.from_arrays([pa.array(a).cast(t) for a, t in zip(arrays, types)], names)


def _bytes(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Where strings of ``length`` bytes that start more than once in ``texts(key, text, ...)`` begin.

    Returns runs ``(key, first, last)`` of starts; they may touch or overlap.
    """
    def anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], [], []]
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                runs = anchors(_bytes(text), length)
                for column, values in zip(columns, (np.full(len(runs[0]), key), *runs)):
                    column.append(values)
            yield _batch(["key", "first", "last", "gram", "whole"], columns,
                         [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()])

    # First pass: runs whose anchor is found nowhere else hold no repeated string.
    runs = texts.select("key", "text").mapInArrow(anchored, "key long, first int, last int, gram long, whole long")
    # Counts are stored before they are joined, so that a join can split an anchor or a run that is very common.
    shared = stored(runs.groupBy("gram").count().where("count > 1").select("gram"), "repeats-grams")
    runs = stored(runs.join(shared, "gram"), "repeats-shared")

    # Second pass: runs that are equal as a whole are repeated as a whole.
    kinds = stored(runs.groupBy("gram", "whole").agg(F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one")),
                   "repeats-kinds")
    equal = runs.join(kinds.where("n > 1").select("gram", "whole"), ["gram", "whole"]).select("key", "first", "last")

    # Last pass: one run of each kind is compared string by string, where an anchor has several kinds.
    several = (kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
               .select("gram", (F.col("kinds") > GROUP_ROWS).alias("crowded")))
    partly = (kinds.join(several, "gram").select("gram", "crowded", "one.*")
              .groupBy("key").agg(F.collect_list(F.struct("gram", "crowded", "first", "last")).alias("runs")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r["gram"], r["crowded"], key, r["first"], data[r["first"]:r["last"] + length].tobytes())
                    for key, data, found in zip(batch.column("key").to_pylist(), map(_bytes, batch.column("text")), batch.column("runs"))
                    for r in found.as_py()]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (
                pa.int64(), pa.bool_(), pa.int64(), pa.int32(), pa.binary()))], ["gram", "crowded", "key", "first", "piece"])

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of repeated strings among the pieces with one anchor, which follow each other."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            grams = batch.column(0).to_numpy()
            whole = int(np.searchsorted(grams, grams[-1])) if len(grams) else 0
            if held and len(grams) and held[-1].column(0)[-1].as_py() != grams[0]:
                yield _repeated(held, length)
                held = []
            if whole:
                yield _repeated([*held, batch.slice(0, whole)], length)
                held = []
            held.append(batch.slice(whole))
        yield _repeated(held, length)

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, string = _strings([batch], length)
            yield _batch(["key", "start", "gram", "string"],
                         [[batch.column(2).to_numpy()[row]], [start], [batch.column(0).to_numpy()[row]], [string]],
                         [pa.int64(), pa.int32(), pa.int64(), pa.int64()])

    pieces = texts.join(partly, "key").mapInArrow(cut, "gram long, crowded boolean, key long, first int, piece binary")
    few = (pieces.where("not crowded").repartition("gram").sortWithinPartitions("gram")
           .mapInArrow(together, "key long, first int, last int"))
    # Pieces of very common anchors don't fit into one task; their strings are counted one by one.
    strings = pieces.where("crowded").mapInArrow(spelled, "key long, start int, gram long, string long")
    again = strings.groupBy("gram", "string").count().where("count > 1").select("gram", "string")
    many = strings.join(again, ["gram", "string"]).select("key", F.col("start").alias("first"), F.col("start").alias("last"))
    return equal.union(few).union(many)


def _strings(batches: list[pa.RecordBatch], length: int) -> tuple[np.ndarray, ...]:
    """All strings in pieces (gram, crowded, key, first, piece): number of the piece, start and hash."""
    rows, starts, strings = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    number = 0
    for batch in batches:
        for first, piece in zip(batch.column(3).to_pylist(), batch.column(4)):
            data = _bytes(piece)
            at = np.arange(len(data) - length + 1)
            rows.append(np.full(len(at), number))
            starts.append(first + at)
            strings.append(Rolling(data).hashes(at, at + length))
            number += 1
    return np.concatenate(rows), np.concatenate(starts), np.concatenate(strings)


def _repeated(batches: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    """Runs of starts whose strings occur more than once, with the same anchor."""
    row, start, string = _strings(batches, length)
    keys = np.concatenate([np.zeros(0, np.int64), *(b.column(2).to_numpy() for b in batches)])
    grams = np.concatenate([np.zeros(0, np.int64), *(b.column(0).to_numpy() for b in batches)])
    order = np.lexsort((string, grams[row]))
    same = (np.diff(string[order]) == 0) & (np.diff(grams[row][order]) == 0)
    again = np.zeros(len(row) + 2, bool)
    again[order[:-1][same] + 1] = again[order[1:][same] + 1] = True
    edge = np.concatenate([[True], np.diff(row) != 0, [True]]) if len(row) else np.ones(1, bool)
    first = np.flatnonzero(again[1:-1] & (~again[:-2] | edge[:len(row)]))
    last = np.flatnonzero(again[1:-1] & (~again[2:] | edge[1:]))
    return _batch(["key", "first", "last"], [[keys[row[first]]], [start[first]], [start[last]]], [pa.int64(), pa.int32(), pa.int32()])


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs(doc_id, text)``.

    Each byte covered by a string of ``length`` bytes (at least 80) that also starts anywhere
    else, in the same text or another, is removed; what is left is ``kept``, as binary, since a
    cut may fall inside a character.  All occurrences go, the first too.  Texts are judged as
    they came in.  Null texts count as empty; a repeated row is a copy, so its text goes if it is
    long enough.  Different texts may share a doc_id or have none.  Extra columns are ignored.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM} bytes")
    # Ids tell texts apart as long as none is used twice; otherwise texts are known by a hash of both.
    ids = docs.where("doc_id is not null").groupBy(F.col("doc_id").cast("long")).count()
    unique = ids.where("count > 1").isEmpty()
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")) if unique else F.xxhash64(F.col("doc_id").cast("long"), "text")
    texts = docs.select(F.col("doc_id").cast("long"), key.alias("key"), "text")
    # Both joins with the texts move the same columns, so that the texts are shuffled once.
    spans = (repeated_spans(texts, length)
             .groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data = _bytes(text)
                edges = np.zeros(len(data) + 1, np.int32)
                if found.is_valid:
                    np.add.at(edges, found.values.field("first").to_numpy(), 1)
                    np.add.at(edges, found.values.field("last").to_numpy() + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                rows.append((len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)),
                             data[~gone].tobytes()))
            counts = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array([r[3] for r in rows], pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, "key", "left")
            .mapInArrow(kept, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
