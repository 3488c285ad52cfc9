"""Near-duplicate documents by SimHash fingerprints and bit-sliced distances."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from clickcredit.llm.components import connected_components
from clickcredit.llm.scratch import stored

BITS = 64
ALL_BITS = 2**BITS - 1

#: Distinct fingerprints in a bucket up to which it is compared as it is.
BUCKET_ROWS = 4096

#: Shingles hashed at a time, so that memory doesn't grow with the text.
CHUNK = 1 << 16


def fingerprint(text: str | None, width: int = 3) -> int:
    """SimHash of a text: bit i is 1 if it is set in over half of the shingle hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.  A text with
    fewer than ``width`` words is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(width, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - width + 1]
    ends = ends[width - 1:]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at:at + CHUNK].tolist(), ends[at:at + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
        counts += _set_bits(hashes)
    majority = np.packbits(counts * 2 > len(starts), bitorder="little")
    return int(majority.view(np.uint64)[0])


def _set_bits(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit, summed in bytes over runs of 255 hashes first."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    whole = len(bits) // 255 * 255
    runs = bits[:whole].reshape(-1, 255, BITS).sum(axis=1, dtype=np.uint8)
    return runs.sum(axis=0, dtype=np.int64) + bits[whole:].sum(axis=0, dtype=np.int64)


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``(doc_id, bits)``: each document's fingerprint as a signed long."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def block_masks(blocks: int, radius: int) -> list[int]:
    """Masks of ``blocks - radius`` out of ``blocks`` bit ranges.

    Fingerprints within the radius differ in at most ``radius`` ranges, so they agree under
    at least one mask.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    ranges = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(kept) for kept in combinations(ranges, blocks - radius)]


def links_within(values: list[int], radius: int) -> list[tuple[int, int]]:
    """Pairs ``(value, first)`` that connect all values linked within ``radius`` bits.

    The values' bits are stored as planes: bit j of plane b is bit b of value j.  A value is
    compared with all later ones at once: each plane that differs is added to their
    distances, which are held as carry-save counters, one bit per value and digit.  The block
    is abandoned when all distances exceed the radius.  Links only join sets, so there are
    fewer pairs than values.
    """
    varying = 0
    for value in values:
        varying |= value ^ values[0]
    planes = []
    for bit in range(BITS):
        if varying >> bit & 1:
            text = "".join("1" if value >> bit & 1 else "0" for value in reversed(values))
            planes.append((bit, int(text, 2)))
    root = list(range(len(values)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    digits = (radius + 1).bit_length()
    every = (1 << len(values)) - 1
    for i, value in enumerate(values):
        later = every >> (i + 1) << (i + 1)
        counters = [0] * digits
        # Counters start so that they overflow on the first bit beyond the radius.
        start = (1 << digits) - radius - 1
        for digit in range(digits):
            if start >> digit & 1:
                counters[digit] = later
        within = later
        for bit, plane in planes:
            carry = (plane ^ later if value >> bit & 1 else plane) & within
            for digit in range(digits):
                counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
            within &= ~carry
            if not within:
                break
        while within:
            j = within.bit_length() - 1
            within ^= 1 << j
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    return [(values[i], values[find(i)]) for i in range(len(values)) if find(i) != i]


def near_links(distinct: DataFrame, radius: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``distinct(bits)`` within ``radius`` bits.

    Fingerprints meet in buckets of equal masked bits.  Where more than ``BUCKET_ROWS``
    distinct fingerprints share a bucket, they meet under longer masks instead, which leave
    so few free bits that a bucket can't grow with the corpus.  Both sets of masks bring every
    pair within the radius together, so no link is lost.
    """
    keyed = _keyed(distinct, block_masks(radius + 2, radius))
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    few = _buckets(keyed.join(sizes.where(F.col("count") <= BUCKET_ROWS), ["mask", "key"]))
    crowded = keyed.join(sizes.where(F.col("count") > BUCKET_ROWS), ["mask", "key"]).select("bits").distinct()
    many = _buckets(_keyed(crowded, block_masks(radius + 7, radius)))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = [pair for values in batch.column(0)
                     for pair in links_within([v & ALL_BITS for v in values.as_py()], radius)]
            both = np.array(pairs, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return few.union(many).mapInArrow(compared, "a long, b long")


def _keyed(distinct: DataFrame, masks: list[int]) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(_signed(m))).alias("key"))
                     for i, m in enumerate(masks)])
    return distinct.select("bits", F.explode(keys).alias("k")).select("bits", "k.mask", "k.key")


def _buckets(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("mask", "key").agg(F.collect_list("bits").alias("values")).where("size(values) > 1").select("values")


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def hex_digits(bits: str) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def rooted(distinct: DataFrame, radius: int) -> DataFrame:
    """``distinct(bits, ...)`` with ``root``, which is equal for all fingerprints linked within ``radius`` bits."""
    roots = connected_components(near_links(distinct.select("bits"), radius))
    return (distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left")
            .withColumn("root", F.coalesce("root", "bits")))


def near_duplicates(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Documents link if their fingerprints differ in at most ``radius`` bits; a component's id
    is the smallest doc_id reachable over links.  Null and empty texts have fingerprint 0 and
    link like any other.  Repeated rows are returned as often as they come.  Rows without a
    doc_id take part, but never give a component its id.  Extra columns are ignored.

    Copies collapse to one fingerprint before anything is compared, so a group of copies
    costs no more than one document.
    """
    hashed = stored(fingerprints(docs, width), "simhash-fingerprints")
    placed = rooted(hashed.groupBy("bits").agg(F.min("doc_id").alias("first_id")), radius)
    firsts = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (hashed.join(placed.join(firsts, "root").select("bits", "component_id"), "bits")
            .select("doc_id", hex_digits("bits").alias("fingerprint"), "component_id"))


def keep_first(docs: DataFrame, width: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, one with the smallest doc_id.

    Rows are told apart by a stored number, so of rows that share an id, or have none, one stays too.
    Rows without a doc_id stay only where no other row of the component has one.
    """
    # Documents travel as one column, so that theirs can't clash with those made here.
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "simhash-rows")
    # The fingerprints carry the number in place of the id.
    bits = fingerprints(numbered.select(F.col("row").alias("doc_id"), "doc.text"), width).withColumnRenamed("doc_id", "row")
    hashed = stored(bits.join(numbered.select("row", F.col("doc.doc_id").cast("long").alias("doc_id")), "row"), "simhash-fingerprints")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    placed = rooted(hashed.groupBy("bits").agg(F.min(rank).alias("first")), radius)
    kept = placed.groupBy("root").agg(F.min("first").alias("first")).select("first.row")
    dropped = hashed.select("row").join(kept, "row", "left_anti")
    return numbered.join(dropped, "row", "left_anti").select("doc.*")
