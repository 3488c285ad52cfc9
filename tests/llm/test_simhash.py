"""SimHash fingerprints and their links against plain loops."""

import random
import re

import numpy as np
import pytest
import xxhash

from clickcredit.llm import simhash


def plain(text: str, width: int = 3) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_is_the_majority_of_shingle_hashes(monkeypatch):
    monkeypatch.setattr(simhash, "CHUNK", 300)
    for text in ("", " ", "one", "One two", "a b c", "É Ü ß a\x0bb c d", " ".join(str(i % 97) for i in range(1500))):
        assert simhash.fingerprint(text) == plain(text)


def clusters(values: list[int], radius: int) -> dict[int, int]:
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


@pytest.fixture(scope="module")
def values() -> list[int]:
    rng = random.Random(5)
    found = set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 6)):
            found.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
    return sorted(found)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_planes_link_the_same_sets(values, radius):
    root = {v: v for v in values}
    for value, first in simhash.links_within(values, radius):
        root[value] = first
    assert len(set(root.values())) == len(set(clusters(values, radius).values()))


@pytest.mark.parametrize("bucket_rows", [4096, 1])
def test_no_link_is_lost_between_buckets(spark, values, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "bits long"), 2)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    expected = clusters(values, 2)
    named = dict(zip(values, signed))
    groups: dict[int, set[int]] = {}
    for v, r in expected.items():
        groups.setdefault(r, set()).add(named[v])
    assert {frozenset(g) for g in groups.values()} == \
        {frozenset(v for v in signed if roots.get(v, v) == r) for r in {roots.get(v, v) for v in signed}}


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(1000, 1001)], "a long, b long")
    roots = {r["node"]: r["root"] for r in simhash.connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000}
