"""Hard negatives: rows of another label that score nearly as high as an anchor's positives."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clickcredit.llm.scratch import stored

#: Vector components that one task searches, and those of the anchors that it searches for.
CELLS = 1 << 21

#: Rows of a node that is compared row by row, and the most children of one that isn't.
LEAF, CHILDREN = 2048, 16


@dataclass
class Node:
    """Rows around a centre, none farther from it than ``radius``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray | None
    children: list[Node]


def cover_tree(points: np.ndarray, ids: np.ndarray) -> Node:
    """A cover tree: a node's children are apart from each other, and cover its rows with half its radius.

    Where that takes too many children, the next level shrinks the radius by less.  Leaves hold
    their rows in the order of ``ids``.
    """
    def grown(rows: np.ndarray, centre: np.ndarray) -> Node:
        far = np.linalg.norm(points[rows] - centre, axis=1)
        node = Node(centre, float(far.max()), None, [])
        if len(rows) <= LEAF or node.radius == 0:
            node.rows = rows[np.argsort(ids[rows], kind="stable")]
            return node
        nearest, centres = np.zeros(len(rows), int), [centre]
        while len(centres) < CHILDREN and far.max() > node.radius / 2:
            centres.append(points[rows[far.argmax()]])
            apart = np.linalg.norm(points[rows] - centres[-1], axis=1)
            nearest[apart < far] = len(centres) - 1
            far = np.minimum(far, apart)
        node.children = [grown(rows[nearest == i], c) for i, c in enumerate(centres) if (nearest == i).any()]
        return node

    return grown(np.arange(len(points)), points[0])


class Candidates:
    """Rows to search for high inner products.

    Each row gets one more component that gives all the same norm.  Then the inner product with an
    anchor falls as the distance from it grows, and a node's radius bounds the products of its rows.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        squares = (vectors.astype(float)**2).sum(axis=1)
        self.square = float(squares.max())
        self.tree = cover_tree(np.column_stack([vectors, np.sqrt(self.square - squares)]), ids)

    def search(self, anchor: int, label: int, vector: np.ndarray, windows: list[tuple[int, int]], best: int,
               same_label: bool) -> list[list[tuple[int, int]]]:
        """The ``best`` pairs ``(score, id)`` with a score in each window ``(low, high)``, of the label or of all others.

        Nodes come by the highest score that they may hold in the window, until none can hold a better one.
        """
        square = float((vector.astype(float)**2).sum())
        # Floats hold whole numbers exactly up to 2**53; above that, integers do.
        exact = float if square * self.square < 2.0**104 else np.int64
        query, there = vector.astype(exact), np.append(vector, 0).astype(float)
        slack = 1e-7 * (square + self.square)
        bounds: dict[int, tuple[float, float]] = {}
        scored: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def bound(node: Node) -> tuple[float, float]:
            if id(node) not in bounds:
                distance = float(np.linalg.norm(node.centre - there))
                near, far = max(0.0, distance - node.radius), distance + node.radius
                middle = (square + self.square) / 2
                bounds[id(node)] = middle - far * far / 2 - slack, middle - near * near / 2 + slack
            return bounds[id(node)]

        def scores(node: Node) -> tuple[np.ndarray, np.ndarray]:
            if id(node) not in scored:
                rows = node.rows[((self.labels[node.rows] == label) == same_label) & (self.ids[node.rows] != anchor)]
                scored[id(node)] = (self.vectors[rows].astype(exact) @ query).astype(np.int64), self.ids[rows]
            return scored[id(node)]

        found = []
        for low, high in windows:
            top: list[tuple[int, int]] = []
            heap, pushed = [(-min(bound(self.tree)[1], high), 0, self.tree)], 0
            while heap and (len(top) < best or -heap[0][0] >= top[-1][0]):
                node = heapq.heappop(heap)[2]
                if node.rows is not None:
                    score, ids = scores(node)
                    inside = np.flatnonzero((score >= low) & (score <= high))
                    inside = inside[np.argsort(-score[inside], kind="stable")[:best]]
                    top = sorted([*top, *zip(score[inside].tolist(), ids[inside].tolist())], key=lambda x: (-x[0], x[1]))[:best]
                for child in node.children:
                    least, most = bound(child)
                    if most >= low and least <= high:
                        pushed += 1
                        heapq.heappush(heap, (-min(most, high), pushed, child))
            found.append(top)
        return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``(id, label, vector, width)`` with each component times ``scale``, rounded down, of rows that can take part."""
    values = F.transform("vector", lambda x: x.cast("double") * scale)
    usable = (F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x))
              & (F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x) < 2.0**62))
    return (rows.withColumn("values", values).where(usable)
            .select("id", "label", F.transform("values", lambda x: F.floor(x).cast("long")).alias("vector"), F.size("values").alias("width")))


def search_blocks(anchors: DataFrame, candidates: DataFrame, best: int, same_label: bool) -> DataFrame:
    """``(anchor_id, number, score, id, rank)``: the best candidates in each window of each anchor, of its own label or of all others.

    ``anchors`` has ``(anchor_id, label, vector, width, windows)``.  Candidates come in blocks of as many rows as a task can
    hold, apart by label where only that is searched, and anchors in parts of the same size.  Each task searches
    one block for one part, so neither a large label nor many anchors fill a task, and only the best rows leave it.
    """
    family = ["width", "family"]
    joined = lambda rows: rows.withColumn("family", F.col("label") if same_label else F.lit(0))
    tasks = lambda rows, name: stored(
        joined(rows).groupBy(*family).agg(F.ceil(F.count("*") * F.first("width") / CELLS).cast("int").alias(name)), f"negatives-{name}")
    upto = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    dealt = lambda key, n: F.pmod(F.xxhash64(key), F.col(n)).cast("int")
    sizes = tasks(anchors, "parts").join(tasks(candidates, "blocks"), family)
    keys = [*family, "part", "block"]
    left = (joined(anchors).join(sizes, family).withColumn("part", dealt("anchor_id", "parts"))
            .select(*family, "part", upto("blocks").alias("block"), "anchor_id", "label", "vector", "windows"))
    right = (joined(candidates).join(sizes, family).withColumn("block", dealt("id", "blocks"))
             .select(*family, upto("parts").alias("part"), "block", "id", "label", "vector"))

    def searched(wanted: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if len(wanted) and len(held):
            rows = Candidates(held["id"].to_numpy(), held["label"].to_numpy(), matrix(held["vector"]))
            for anchor, label, vector, windows in zip(*(wanted[c].to_pylist() for c in ("anchor_id", "label")),
                                                      matrix(wanted["vector"]), wanted["windows"].to_pylist()):
                limits = [(w["low"], w["high"]) for w in windows]
                for window, top in zip(windows, rows.search(anchor, label, vector, limits, best, same_label)):
                    found += [(anchor, window["number"], *pair) for pair in top]
        columns = zip(*found) if found else [[]] * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "number", "score", "id"])

    found = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
             .applyInArrow(searched, "anchor_id long, number long, score long, id long"))
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def mine_negatives(rows: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``: the hardest negatives beside each positive.

    ``rows`` has the columns ``id``, ``label`` and ``vector``; others are ignored.  ``anchors`` is an SQL condition on
    ``id``.  A row's score is its inner product with the anchor, in whole numbers after components are multiplied by
    ``scale`` and rounded down.  An anchor's positives are the ``positives`` rows of its label that score
    highest.  A positive's negatives are the ``negatives`` highest-scoring rows of other labels whose score is at most
    the positive's and at least ``least_percent`` per cent of it.  Ties go to the smaller id.

    Rows without an id, a label or a vector, or with a null or non-finite component, take no part, nor do
    vectors too long for their scores to fit 64 bits.  Vectors are compared with those of their own
    width.  Repeated rows count once, and no row that shares the anchor's id is its positive or negative.
    Ids that different rows share give one anchor for each id: its row of the least label and vector.

    The search is exact.  Its work grows with anchors times rows, less what the trees skip.
    """
    usable = stored(whole_vectors(rows, scale).distinct(), "negatives-vectors")
    first = F.min(F.struct("label", "vector", "width")).alias("row")
    chosen = stored(usable.where(anchors).groupBy(F.col("id").alias("anchor_id")).agg(first).select("anchor_id", "row.*"), "negatives-anchors")
    window = lambda number, low, high: F.struct(F.lit(number).alias("number"), low.alias("low"), high.alias("high"))
    anything = F.array(window(0, F.lit(-2**63), F.lit(2**63 - 1)))
    near = stored(search_blocks(chosen.withColumn("windows", anything), usable, positives, same_label=True)
                  .select("anchor_id", F.col("rank").alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  "negatives-positives")
    low = F.ceil(F.col("positive_score").cast("decimal(20,0)") * least_percent / 100).cast("long")
    windows = near.groupBy("anchor_id").agg(F.collect_list(window(F.col("number"), low, F.col("positive_score"))).alias("windows"))
    found = search_blocks(chosen.join(windows, "anchor_id"), usable, negatives, same_label=False)
    return (found.join(near, ["anchor_id", "number"])
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
