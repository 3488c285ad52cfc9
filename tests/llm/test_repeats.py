"""Removal of repeated strings against a comparison of all strings."""

import random
import re
from collections import Counter

import pytest

from clickcredit.llm import repeats


def expected(texts: list[str], length: int) -> list[tuple[int, int, int, bytes]]:
    data = [t.encode() for t in texts]
    count = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if count[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        rows.append((len(d), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(d, gone) if not g)))
    return rows


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Invented words with shared passages, near copies, runs of one letter and short periods."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared, found = prose(60), []
    for i in range(60):
        parts = [prose(rng.randint(5, 80)), shared[rng.randint(0, 60):rng.randint(120, len(shared))], prose(20)]
        found.append("".join(parts[: rng.randint(1, 3)]))
    found += [found[0], found[1][:150] + "x" + found[1][151:], "a" * 300, "b" * 100, "ab" * 200, "c" * 101, "", prose(30) * 3]
    return found


@pytest.mark.parametrize("group_rows", [4096, 2])
def test_all_repeated_strings_go(spark, texts, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in repeats.remove_repeats(docs, 100).collect())
    assert [(*r[1:4], bytes(r[4])) for r in found] == expected(texts, 100)


def test_long_texts_are_cut_into_overlapping_pieces(spark, texts, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 64)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted(tuple(r) for r in repeats.remove_repeats(docs, 100).collect())
    assert [(*r[1:4], bytes(r[4])) for r in found] == expected(texts, 100)
