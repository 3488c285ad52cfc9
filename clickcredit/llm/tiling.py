"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Words that a shared stretch must have at least.
SEED = 5

#: Benchmark words that tasks hold at a time; a larger benchmark is compared in several blocks.
BLOCK_WORDS = 2_000_000

WORD = re.compile(r"\w+")
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def rolled(words: np.ndarray, size: int = SEED) -> np.ndarray:
    """Karp-Rabin style hashes of all stretches of ``size`` word numbers, at most ``SEED``."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i, factor in enumerate(FACTORS[:size]):
        total = total * np.uint64(0x100000001B3) + words[i:i + count].astype(np.uint64) * factor
    return total


class Benchmark:
    """A block of benchmark items as word numbers, with an index of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.numbers: dict[str, int] = {}
        self.items = {}
        self.seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        #: Items too short for a seed, by their length and their words.
        self.short: dict[int, dict[tuple[int, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            words = WORD.findall(text.lower())
            numbers = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], np.int64)
            self.items[item] = numbers
            if 0 < len(numbers) < SEED:
                self.short[len(numbers)][tuple(numbers.tolist())].append(item)
            for at, seed in enumerate(rolled(numbers).tolist()):
                self.seeds[seed].append((item, at))
        self.hashes = np.sort(np.fromiter(self.seeds, np.uint64, len(self.seeds)))
        self.short = {size: dict(found) for size, found in self.short.items()}
        self.short_hashes = {size: np.concatenate([rolled(np.array(words), size) for words in found]) for size, found in self.short.items()}

    def coverage(self, text: str) -> dict[int, float]:
        """The share of each item's words that tiles from the text cover, for items that share a seed or are shorter and held as a whole."""
        words = WORD.findall(text.lower())
        numbers = np.fromiter((self.numbers.get(w, 0) for w in words), np.int64, len(words))
        whole = {item: 1.0 for size, known in self.short_hashes.items()
                 for at in np.flatnonzero(np.isin(rolled(numbers, size), known)).tolist()
                 for item in self.short[size].get(tuple(numbers[at:at + size].tolist()), ())}
        hashes = rolled(numbers)
        if not len(hashes) or not len(self.hashes):
            return whole
        near = self.hashes[np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)]
        shared: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for at in np.flatnonzero(near == hashes).tolist():
            for item, place in self.seeds[int(hashes[at])]:
                if np.array_equal(numbers[at:at + SEED], self.items[item][place:place + SEED]):
                    shared[item][at - place].append(place)
        return whole | {item: tiled(lines, len(self.items[item])) / len(self.items[item]) for item, lines in shared.items()}


def tiled(shifts: dict[int, list[int]], length: int) -> int:
    """Words of an item covered by greedy tiles.

    ``shifts`` holds where seeds start in the item, by how far the text is shifted against it.
    Seeds in a row form a match.  The longest match is marked first; what earlier tiles left of
    a match counts as a match again, as long as it has ``SEED`` words.  Words of the text and of
    the item are used once.
    """
    matches = []
    for shift, places in shifts.items():
        places = np.array(sorted(places))
        for run in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1):
            matches.append((-(len(run) + SEED - 1), int(run[0]), shift))
    heapq.heapify(matches)
    item_used = np.zeros(length, bool)
    text_used: set[int] = set()
    while matches and not item_used.all():
        size, start, shift = heapq.heappop(matches)
        free = [p for p in range(start, start - size) if not item_used[p] and p + shift not in text_used]
        if len(free) == -size:
            item_used[free] = True
            text_used.update(p + shift for p in free)
            continue
        for run in np.split(np.array(free, int), np.flatnonzero(np.diff(free) > 1) + 1):
            if len(run) >= SEED:
                heapq.heappush(matches, (-len(run), int(run[0]), shift))
    return int(item_used.sum())


def blocks(benchmark: DataFrame) -> Iterator[tuple[list[int | None], Benchmark]]:
    """The distinct rows of ``benchmark(item_id, text)`` in blocks of about ``BLOCK_WORDS`` words.

    A block knows its items by their number in it, since ids may be missing or stand for
    several texts; the ids come in a list beside it.
    """
    ids, texts, words = [], [], 0
    for row in benchmark.where("text is not null").select("item_id", "text").distinct().toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        words += row["text"].count(" ") + 1
        if words >= BLOCK_WORDS:
            yield ids, Benchmark(list(enumerate(texts)))
            ids, texts, words = [], [], 0
    if texts:
        yield ids, Benchmark(list(enumerate(texts)))


def contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, item_id, coverage)`` for documents that hold a benchmark item.

    An item is held if tiles of at least ``SEED`` words, in any order, cover ``threshold`` of
    its words; case and punctuation don't count.  Every whole text is compared with all items,
    block by block; tasks hold one block, so memory doesn't grow with the benchmark.  Null and empty
    texts hold nothing, and items of fewer than ``SEED`` words are held only as a whole.  Repeated
    documents are reported as often as they come, repeated items once.  Texts that share an
    item_id are items of their own, and so are those without one.  Extra columns are ignored.
    """
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), "text")
    found = texts.sparkSession.createDataFrame([], "doc_id long, item_id long, coverage double")
    for i, (ids, block) in enumerate(blocks(benchmark)):
        def compare(batches: Iterator[pa.RecordBatch], ids: list[int | None] = ids, block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = [(doc, ids[item], share) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1))
                        for item, share in block.coverage(text.as_py()).items() if share >= threshold]
                columns = list(zip(*rows)) or [(), (), ()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], ["doc_id", "item_id", "coverage"])

        part = texts.mapInArrow(compare, found.schema)
        found = found.union(part) if i else part
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark item; null texts stay.

    Rows are judged where they are read, so no text is shuffled.
    """
    kept = docs
    for _, block in blocks(benchmark):
        def judged(batches: Iterator[pa.RecordBatch], block: Benchmark = block) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shares = (max(block.coverage(text.as_py() or "").values(), default=0) for text in batch.column("text"))
                yield batch.filter(pa.array([share < threshold for share in shares], pa.bool_()))

        kept = kept.mapInArrow(judged, docs.schema)
    return kept
