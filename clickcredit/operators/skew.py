"""Skew guards for joins on visitor ids.

A single visitor id (a crawler, or the null id) can hold a large share of all
visits.  A sort-merge join on ``visitor_id`` alone would send all of its rows
to one task.  :func:`hot_keys` finds the ids that hold at least ``min_rows``
rows and at least ``min_share`` of all rows: the share keeps the list bounded
(at most ``1 / min_share`` ids, a few megabytes to broadcast), while the
absolute floor keeps ordinary visitors out of it on small tables.  Any id left
unsalted therefore holds under ``max(min_rows, min_share * total)`` rows.  Each
hot id gets a number of salt buckets that grows with its row count, so a bucket
holds at most about ``rows_per_bucket`` rows however large the table.
:func:`salt` then spreads each hot id's rows over its buckets (by a hash of the
row, so a retried task computes the same salt) while :func:`replicate` copies
the few rows on the other side once per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds at least this share of the rows (at most 100,000 keys)...
HOT_SHARE = 1e-5
#: ...and at least this many rows.
MIN_HOT_ROWS = 1_000
#: Fewest salt buckets of a hot key.
SALT_BUCKETS = 32
#: Rows one salt bucket of a hot key should hold at most.
ROWS_PER_BUCKET = 1_000_000
#: Salt buckets of rows without a key: they never match, so they may go anywhere.
NULL_BUCKETS = 4096
SALT = "_salt"
BUCKETS = "_buckets"


def hot_keys(df: DataFrame, key: str = "visitor_id", min_share: float = HOT_SHARE,
             rows_per_bucket: int = ROWS_PER_BUCKET, min_buckets: int = SALT_BUCKETS,
             min_rows: int = MIN_HOT_ROWS) -> DataFrame:
    """Non-null keys holding at least ``min_rows`` rows and ``min_share`` of the rows of ``df``.

    Returns ``key`` and ``_buckets``: the larger of ``min_buckets`` and the
    key's rows divided by ``rows_per_bucket``.  The count per key is a partial
    (map-side combined) aggregate, and the total is a scalar subquery, so the
    result is planned lazily.  At most ``1 / min_share`` rows can qualify.
    """
    total = df.select(F.count(F.lit(1)).alias("n"))
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    buckets = F.greatest(F.lit(min_buckets), F.ceil(F.col("_rows") / F.lit(rows_per_bucket))).cast("int")
    floor = F.greatest(F.lit(float(min_rows)), total.scalar() * F.lit(min_share))
    return (counts.where(F.col("_rows") >= floor)
            .select(key, buckets.alias(BUCKETS)))


def _flag(df: DataFrame, hot: DataFrame, key: str) -> DataFrame:
    """Attach each row's bucket count: that of its hot key, or 1."""
    marked = hot.select(F.col(hot.columns[0]).alias("_hot_key"), F.col(BUCKETS).alias("_hot_buckets"))
    return (df.join(F.broadcast(marked), df[key] == marked["_hot_key"], "left")
              .drop("_hot_key")
              .withColumn("_hot_buckets", F.coalesce(F.col("_hot_buckets"), F.lit(1))))


def salt(df: DataFrame, hot: DataFrame | None, key: str = "visitor_id",
         hash_cols: Sequence[str] | None = None) -> DataFrame:
    """Add a salt column: a row hash modulo the bucket count for hot and null keys, else 0."""
    if hot is None:
        return df.withColumn(SALT, F.lit(0))
    spread = F.when(F.col(key).isNull(), NULL_BUCKETS).otherwise(F.col("_hot_buckets"))
    cols = [F.col(c) for c in (hash_cols or df.columns)]
    return (_flag(df, hot, key)
            .withColumn(SALT, F.pmod(F.xxhash64(*cols), spread).cast("int"))
            .drop("_hot_buckets"))


def replicate(df: DataFrame, hot: DataFrame | None, key: str = "visitor_id") -> DataFrame:
    """Copy the rows of hot keys once per bucket of the key; other rows get salt 0.

    Rows without a key are spread, not copied.
    """
    if hot is None:
        return df.withColumn(SALT, F.lit(0))
    own = F.pmod(F.xxhash64(*df.columns), F.lit(NULL_BUCKETS)).cast("int")
    return (_flag(df, hot, key)
            .withColumn(SALT, F.explode(F.when(F.col(key).isNull(), F.array(own)).otherwise(
                F.sequence(F.lit(0), F.col("_hot_buckets") - 1))))
            .drop("_hot_buckets"))
