"""Order of a corpus in which every stretch holds the sources in their target weights."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Name under which a dictionary of weights holds that of all sources it doesn't name.
REST = "(rest)"

#: Rows that are numbered together, on average.
BUCKET_ROWS = 4096

#: Most stretches of the order that are numbered apart.
STRETCHES = 10_000

#: Stands for a weight of 0, so that such a source comes last.
LEAST = 1e-100


def softened_weights(docs: DataFrame, power: float = 0.5, source: str = "source") -> DataFrame:
    """Target weights ``(source, weight)`` that grow with the ``power`` of a source's size; rows without a source are one too."""
    return docs.groupBy(F.col(source).alias("source")).agg(F.pow(F.count("*"), F.lit(power)).alias("weight"))


def never_null(name: Column) -> Column:
    """A key for joins that tells null from every name."""
    return F.coalesce(F.concat(F.lit("="), name.cast("string")), F.lit(""))


def mix(docs: DataFrame, weights: DataFrame | dict[str, float], source: str = "source", position: str = "position") -> DataFrame:
    """``docs`` with a ``position``: ordered by it, the sources interleave in their target weights.

    Every row stays.  A source's documents come in the order of a hash of their ids, and its
    k-th document is due at k / weight; the document due first comes next.  When a source is
    used up, the others go on in proportion.  Due times come from the exact weights, so
    a source's distance from its target doesn't grow with the corpus.  It is at most one
    document and the source's share of one document for each other source.

    ``weights`` is a table ``(source, weight)``, in which the source may be null, or a
    dictionary.  Sources that a dictionary doesn't name, null among them, are pooled under
    ``REST``.  Sources and pools without a weight get what the others have for as many rows.
    Positions count from 0 without gaps.  No weights and no rows are fine.  Other columns are
    kept; one named ``position`` is replaced.

    Both sources and the whole order are numbered in small parts, so a source may hold most of
    the corpus, and there may be any number of sources.
    """
    columns = [c for c in docs.columns if c != position]
    name = F.col(source)
    if isinstance(weights, dict):
        name = F.when(name.isin([s for s in weights if s != REST]), name).otherwise(REST)
        weights = docs.sparkSession.createDataFrame([(s, float(w)) for s, w in weights.items()], "source string, weight double")
    weights = weights.select(never_null(F.col("source")).alias("_name"), F.col("weight").cast("double").alias("_weight"))
    # Rows without an id are spread by all their columns.
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(*columns))
    # Documents travel as one column, so that theirs can't clash with those made here.
    named = docs.select(F.struct(*columns).alias("_doc"), F.col("doc_id").alias("_id"), never_null(name).alias("_name"), key.alias("_key"))
    rated = F.col("_weight").isNotNull()
    total, known, weight = (
        named.groupBy("_name").count().join(weights, "_name", "left")
        .agg(F.sum("count"), F.sum(F.when(rated, F.col("count"))), F.sum("_weight")).first())
    if not total:
        return docs.select(*columns, F.lit(0).cast("long").alias(position))
    usual = weight / known if known and weight else 1.0

    placed = named.withColumn("_bucket", F.pmod("_key", F.lit(-(-total // BUCKET_ROWS))))
    whole = Window.partitionBy("_name")
    starts = (placed.groupBy("_name", "_bucket").count()
              .withColumn("_start", F.sum("count").over(whole.orderBy("_bucket")) - F.col("count"))
              .withColumn("_size", F.sum("count").over(whole))
              .join(weights, "_name", "left")
              .select("_name", "_bucket", "_start",
                      F.greatest(F.coalesce("_weight", F.col("_size") * usual), F.lit(LEAST)).alias("_weight")))
    inside = Window.partitionBy("_name", "_bucket").orderBy("_key", "_id")
    # Sources start at different times within their first document's, or equal ones would come in turns of all.
    offset = F.pmod(F.xxhash64("_name", F.lit("offset")), F.lit(1 << 20)) / (1 << 20)
    due = (placed.withColumn("_rank", F.row_number().over(inside) - 1)
           .join(starts, ["_name", "_bucket"])
           .withColumn("_due", (F.col("_start") + F.col("_rank") + offset) / F.col("_weight"))
           .select("_doc", "_name", "_key", "_id", "_due"))
    return numbered(due, ["_due", "_name", "_key", "_id"], min(STRETCHES, -(-total // BUCKET_ROWS)), position).select("_doc.*", position)


def numbered(rows: DataFrame, order: list[str], stretches: int, position: str) -> DataFrame:
    """``rows`` with their number in an ``order`` whose first column is a double, counted in stretches of similar size."""
    first = order[0]
    cuts = [i / stretches for i in range(1, stretches)]
    edges = np.unique(rows.agg(F.percentile_approx(first, cuts, 20 * stretches)).first()[0]) if cuts else np.array([])
    edges = edges[np.isfinite(edges)]

    if len(edges):
        # Not a number comes last, as in Spark's order.
        bounds = [-np.inf, *edges.tolist(), np.inf]
        cut = Bucketizer(splits=bounds, inputCol=first, outputCol="_stretch", handleInvalid="keep").transform(rows)
    else:
        cut = rows.withColumn("_stretch", F.lit(0))
    cut = cut.withColumn("_stretch", F.col("_stretch").cast("int"))
    sizes = np.zeros(len(edges) + 2, int)
    for row in cut.groupBy("_stretch").count().collect():
        sizes[row["_stretch"]] = row["count"]
    starts = rows.sparkSession.createDataFrame(pd.DataFrame({"_stretch": np.arange(len(sizes), dtype=np.int32), "_before": np.cumsum(sizes) - sizes}))
    inside = Window.partitionBy("_stretch").orderBy(*order)
    return (cut.withColumn("_rank", F.row_number().over(inside)).join(F.broadcast(starts), "_stretch")
            .withColumn(position, (F.col("_before") + F.col("_rank") - 1).cast("long")))
