"""Hard negatives against comparing each anchor with every row."""

import math

import numpy as np

from clickcredit.llm import negatives

SCHEMA = "id long, label int, vector array<float>, score string, width string"


def mined(rows, every, k):
    """All negatives in plain Python; ids are unique."""
    whole = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
             if None not in (i, label, v) and v and None not in v and all(map(math.isfinite, v))]
    found = set()
    for anchor, label, a in whole:
        if anchor % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in whole if i != anchor and len(v) == len(a))
        for s, positive, _ in [x for x in scored if x[2] == label][:k]:
            near = [(i, -t) for t, i, other in scored if other != label and 80 * -s <= 100 * -t <= 100 * -s][:k]
            found |= {(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(near, 1)}
    return found


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(negatives, "CELLS", 1200)  # several blocks and parts
    monkeypatch.setattr(negatives, "LEAF", 8)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=8) * rng.choice([0.02, 0.3, 2])).tolist()) for i in range(900)]
    rows += [(1000 + i, i % 3, [0.5] * 8) for i in range(150)]  # ties
    # Rows that take no part, vectors of another width, and a vector of zeros.
    rows += [(2000, None, [0.1] * 8), (2001, 1, None), (2010, 1, [0.1] * 7 + [None]), (2020, 2, [math.nan] * 8), (2030, 2, [math.inf] + [0.1] * 7),
             (None, 1, [0.5] * 8), (2040, 1, []), (2050, 1, [1.0, 2.0]), (2051, 1, [1.0, 2.0]), (2052, 0, [1.0, 1.5]), (2060, 3, [0.0] * 8)]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows + rows[:50]], SCHEMA)
    found = [tuple(r) for r in negatives.mine_negatives(table, "id % 10 = 0").collect()]
    assert len(found) == len(set(found)) > 1000 and set(found) == mined(rows, 10, 5)
    assert negatives.mine_negatives(table.limit(0), "id % 10 = 0").count() == 0


def test_large_components_have_exact_scores(spark):
    rows = [(0, 0, [3e6, 1.0]), (1, 0, [3e6, 3.0]), (2, 1, [3e6, 2.0]), (3, 1, [3e6, 4.0]), (4, 1, [1e30, 1.0])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = {tuple(r) for r in negatives.mine_negatives(table, "id = 0").collect()}
    square = (256 * 3_000_000)**2
    assert found == {(0, 1, 1, 2, square + 3 * 65536, square + 2 * 65536)}


def test_nodes_cover_their_rows_and_lie_apart(monkeypatch):
    monkeypatch.setattr(negatives, "LEAF", 64)
    points = np.random.default_rng(1).normal(size=(3000, 3))
    rows, nodes = [], [negatives.cover_tree(points, np.arange(3000))]
    for node in nodes:
        nodes += node.children
        rows += [] if node.rows is None else node.rows.tolist()
        for i, a in enumerate(node.children):
            assert all(np.linalg.norm(a.centre - b.centre) > 0 for b in node.children[:i])
        if node.rows is not None:
            assert np.linalg.norm(points[node.rows] - node.centre, axis=1).max() <= node.radius
    assert sorted(rows) == list(range(3000)) and len(nodes) > 30
