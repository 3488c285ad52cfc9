"""Mixing keeps sources within a block of their weights; shards stay even and move little."""

from collections import Counter

import numpy as np

import corpus_pipeline
from clickcredit.llm import mixing, sharding
from clickcredit.llm.scratch import stored


def distance_from_target(mixed, weights, rows):
    """The most documents by which a source is off its exact weight anywhere in the first ``rows`` positions."""
    order = np.array([r["source"] for r in mixed.where(mixed.position < rows).orderBy("position").select("source").collect()])
    assert len(order) == rows
    share = {s: w / sum(weights.values()) for s, w in weights.items()}
    return max(abs(np.cumsum(order == s) - np.arange(1, rows + 1) * w).max() for s, w in share.items())


def test_sources_stay_close_to_their_exact_weights(spark):
    few = {"a": 5.0, "b": 3.0, "c": 1.5, "d": 0.001}
    # One source is ten times as large as each of 20 others; weights are the roots of the sizes.
    many = {"big": 10**0.5} | {f"s{i}": 1.0 for i in range(20)}
    for weights, rows in ((few, 60_000), (many, 160_000)):
        total = sum(weights.values())
        docs = [(s, ) for s, w in weights.items() for _ in range(int(rows * w / total) + 20)]
        table = spark.createDataFrame([(i, s) for i, (s, ) in enumerate(docs)], "doc_id long, source string")
        assert distance_from_target(mixing.mix(table, weights), weights, rows) < 16


def test_many_small_sources_and_rows_without_one_are_spread_over_the_order(spark):
    # 2,000 sources of 10 rows have a weight of 10 ** 0.5 each, the 10,000 rows without a source one of 100.
    rows = [(i, f"s{i % 2000}") for i in range(20_000)] + [(i, None) for i in range(20_000, 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    mixed = mixing.mix(docs, mixing.softened_weights(docs)).where("position < 10000")
    early = Counter(r["source"] for r in mixed.collect())
    assert len(early) == 2001 and abs(early[None] / 10_000 - 100 / (100 + 2000 * 10**0.5)) < 0.005
    assert {n for s, n in early.items() if s} <= {4, 5, 6}


def test_every_row_has_its_place_and_weights_hold_while_all_sources_last(spark):
    rows = [(i, "big" if i % 10 else "small") for i in range(40_000)] + [(40_000, None), (40_001, "unnamed")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string"), {"big": 3.0, "small": 1.0, mixing.REST: 0.01})
    found = sorted((r["position"], r["source"]) for r in mixed.collect())
    assert len(found) == len({p for p, _ in found}) == len(rows)
    early = Counter(s for p, s in found if p < 12_000)
    assert abs(early["small"] / early["big"] - 1 / 3) < 0.01


def test_shards_are_even_and_keys_stay_when_one_is_added(spark):
    docs = spark.range(10_007).withColumnRenamed("id", "doc_id")
    shards = {}
    for n in (8, 9):
        rows = sharding.with_slots(docs, sharding.balanced_ring(docs, n)).collect()
        counts = Counter(r["shard"] for r in rows)
        assert len(counts) == n and max(counts.values()) - min(counts.values()) <= 1
        assert {(r["shard"], r["slot"]) for r in rows} == {(s, i) for s, c in counts.items() for i in range(c)}
        shards[n] = {r["doc_id"]: r["shard"] for r in rows}
        ring = sharding.balanced_ring(docs, n)
        assert {r["doc_id"]: r["shard"] for r in sharding.assign(docs, ring).collect()} == shards[n]
    moved = sum(shards[8][i] != shards[9][i] for i in shards[8]) / len(shards[8])
    assert moved < 0.25  # a ninth has to move


def test_shards_of_a_stored_corpus_are_mixed_by_slot(spark):
    docs = spark.createDataFrame([(i, "big" if i % 10 else "small") for i in range(40_000)], "doc_id long, source string")
    mixed = stored(corpus_pipeline.mix_sources(spark, docs, ""), "test-mix")
    rows = stored(corpus_pipeline.shard(spark, mixed, ""), "test-shards").collect()
    shards = {}
    for r in rows:
        shards.setdefault(r["shard"], {})[r["slot"]] = r["source"]
    assert len({r["doc_id"] for r in rows}) == 40_000 and len(shards) == corpus_pipeline.SHARDS
    # The weights are 3 to 1, and the small source lasts for 16,000 of the 40,000 rows.
    early = Counter()
    for slots in shards.values():
        assert sorted(slots) == list(range(len(slots)))
        assert "small" not in [slots[i] for i in range(len(slots) // 2, len(slots))]
        early.update(slots[i] for i in range(300))
    assert abs(early["small"] / early.total() - 0.25) < 0.02


def test_documents_are_mixed_without_passing_through_python(spark):
    # Python workers of their own for the order took memory from executors that already hold some.
    docs = spark.range(20_000).selectExpr("id as doc_id", "if(id % 9 = 0, 'a', 'b') as source")
    mixed = mixing.mix(docs, mixing.softened_weights(docs))
    assert "EvalPython" not in mixed._jdf.queryExecution().toString()
    assert [r["position"] for r in mixed.select("position").orderBy("position").collect()] == list(range(20_000))
