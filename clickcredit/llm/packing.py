"""Documents cut and packed into token sequences of one length, with even attention costs."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Ends of documents that are packed together.
POOL = 4096

#: Characters of text whose ids are remembered, in each Python process.
REMEMBERED = 1 << 24

#: Estimated cost of a piece with n tokens: LINEAR * n + QUADRATIC * n**2, for the layers' width and for attention.
LINEAR, QUADRATIC = 1.0, 1 / 1024

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

#: Byte-level vocabularies never join a space before a visible character to what precedes it.
UNIT = re.compile(r" (?=[^\s\u180e])")

#: A space that doesn't begin a unit.
INNER = re.compile(r" (?:[\s\u180e]|\Z)")


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> Callable[[str], bytes]:
    """A function from a text to its ids as little-endian 32-bit integers.

    ``vocabulary`` is the JSON text of a byte-level tokenizer.  Words and their spaces are encoded once and
    remembered, since a corpus repeats them.  Tasks that follow each other in one process share the function
    and what it remembers.
    """
    # A task has one core, and threads of its own would only wait for it.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    names = tokenizer.get_vocab()
    # A byte-level vocabulary spells each byte as one character.
    width = np.zeros(max(names.values()) + 1, np.int64)
    width[list(names.values())] = [len(name) for name in names]
    known: dict[str, bytes] = {}
    held = 0

    def learn(units: list[str]) -> None:
        """Encodes units, each after its space, as one text, and cuts its ids by their bytes."""
        ids = np.array(tokenizer.encode_batch_fast([" " + " ".join(units)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * np.searchsorted(width[ids].cumsum(), np.cumsum([1 + (len(u) if u.isascii() else len(u.encode())) for u in units])) + 4
        ends, raw = ends.tolist(), ids.tobytes()
        known.update((unit, raw[a:b]) for unit, a, b in zip(units, [0, *ends], ends))

    def encode(text: str) -> bytes:
        nonlocal held
        if held > REMEMBERED:
            known.clear()
            held = 0
        first, *units = text.split(" ")
        new = list(set(units).difference(known))
        if new and INNER.search(" " + " ".join(new)):
            first, *units = UNIT.split(text)
            new = list(set(units).difference(known))
        held += sum(map(len, new))
        for at in range(0, len(new), POOL):
            learn(new[at:at + POOL])
        # No unit begins with another space, so what precedes the first one has a key of its own.
        start = " " + first
        if start not in known:
            held += len(start)
            known[start] = np.array(tokenizer.encode_batch_fast([first], add_special_tokens=False)[0].ids, "<u4").tobytes()
        return known[start] + b"".join(map(known.__getitem__, units))

    return encode


def cost(length: np.ndarray | int) -> np.ndarray | float:
    return LINEAR * length + QUADRATIC * length * length


def pack(lengths: list[int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(item, start, length, sequence, offset)`` that fill sequences of ``size`` tokens.

    Items come by descending cost, and each joins the cheapest sequence that has room for it.  Those
    that fit nowhere are cut over the room that is left.  What doesn't fill a whole sequence
    goes to shorter ones, whose lengths are powers of two, so no token of padding is needed.
    """
    total = sum(lengths)
    rest = total % size
    room = np.array([size] * (total // size) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1], np.int64)
    limit, spent = room.copy(), np.zeros(len(room))
    pieces, homeless = [], []

    def put(item: int, start: int, length: int, sequence: int) -> None:
        pieces.append((item, start, length, sequence, int(limit[sequence] - room[sequence])))
        room[sequence] -= length
        spent[sequence] += cost(length)

    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = np.where(room >= lengths[item], spent, np.inf)
        cheapest = int(fits.argmin()) if len(fits) else 0
        if len(fits) and fits[cheapest] < np.inf:
            put(item, 0, lengths[item], cheapest)
        else:
            homeless.append(item)
    gaps = iter(np.argsort(-room, kind="stable").tolist())
    gap = next(gaps, None)
    for item in homeless:
        start = 0
        while start < lengths[item]:
            if not room[gap]:
                gap = next(gaps)
            length = min(int(room[gap]), lengths[item] - start)
            put(item, start, length, gap)
            start += length
    return pieces


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 1024, end: int = 0) -> DataFrame:
    """Pieces of all documents in sequences of ``size`` tokens, one row for each piece.

    ``docs`` has the columns ``doc_id`` and ``text``; others are ignored.  A document is the ids of its
    text by the tokenizer whose JSON is ``vocabulary``, followed by the id ``end``.  Whole
    sequences are cut from its start.  The rest is packed with those of other documents in
    the same part of the table, so nothing is shuffled and no group can grow with the corpus.

    ``start`` counts the document's ids before a piece, ``ids`` holds its own as little-endian
    32-bit integers, ``doc_tokens`` is the document's length, and ``offset`` the piece's place in the
    sequence ``sequence_id``.  Sequences have no padding: the few that aren't full have a power of
    two as their length.

    Null and empty texts are documents of the one id ``end``.  Repeated rows, and rows without a
    doc_id, are documents of their own.  An empty table gives no pieces.  One text has to fit in a task.
    """
    if size < 1:
        raise ValueError("sequences need room for a token")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, last = encoder(vocabulary), np.array([end], "<u4").tobytes()
        first = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []
        pool: list[tuple[int | None, int, bytes, int]] = []

        def emptied() -> pa.RecordBatch:
            nonlocal first
            for item, start, length, sequence, offset in pack([len(ids) // 4 for _, _, ids, _ in pool], size):
                doc, before, ids, tokens = pool[item]
                rows.append((doc, before + start, length, ids[4 * start:4 * (start + length)], tokens, first + sequence, offset))
            first = max((r[5] for r in rows), default=first) + 1
            batch = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            pool.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + last
                tokens = len(ids) // 4
                whole = tokens - tokens % size
                for start in range(0, whole, size):
                    rows.append((doc, start, size, ids[4 * start:4 * (start + size)], tokens, first, 0))
                    first += 1
                if whole < tokens:
                    pool.append((doc, whole, ids[4 * whole:], tokens))
                if len(pool) >= POOL or len(rows) >= POOL:
                    yield emptied()
        if pool or rows:
            yield emptied()

    return docs.selectExpr("cast(doc_id as long)", "text").mapInArrow(packed, SCHEMA)
