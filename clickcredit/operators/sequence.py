"""Ordered per-key operators that stay balanced when one key holds a large share of rows.

A window partitioned by the key alone sends all of a key's rows to one task.
Here rows are windowed per (key, time bucket) instead, and each bucket's first
row is stitched to the last row of the key's previous bucket through a
per-bucket summary (one row per key and bucket, so its window is small).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.expressions import asc_last, epoch_micros, order_fields


def time_buckets(df: DataFrame, key: str, ts: str, busy: DataFrame | None, out: str = "_time_bucket",
                 fine: str = "minute", coarse: str = "hour") -> DataFrame:
    """Add ``out``: ``ts`` truncated to ``coarse``, or to ``fine`` for the keys listed in ``busy``.

    Each key always uses one unit, so ``out`` never decreases along a key's
    time order and can serve as the ``bucket`` of :func:`with_previous`.  Busy
    keys (a bounded list, such as :func:`~clickcredit.operators.skew.hot_keys`)
    get many small buckets, so no window over (key, bucket) holds a large share
    of a busy key, while other keys keep few, larger buckets and a small summary.
    """
    coarse_col = F.date_trunc(coarse, ts)
    if busy is None:
        return df.withColumn(out, coarse_col)
    marked = busy.select(F.col(busy.columns[0]).alias("_busy_key")).withColumn("_busy", F.lit(True))
    return (df.join(F.broadcast(marked), df[key] == marked["_busy_key"], "left")
            .withColumn(out, F.when(F.col("_busy"), F.date_trunc(fine, ts)).otherwise(coarse_col))
            .drop("_busy_key", "_busy"))


def with_previous(df: DataFrame, key: str, order: Sequence[str], value: str, bucket: Column,
                  out: str = "prev_value") -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the same ``key`` in ``order``.

    ``order`` columns sort ascending with nulls last and must give a total
    order within a key; ``bucket`` must not decrease along that order (a
    truncation of its leading timestamp, such as the hour).  ``out`` is null
    on a key's first row; ``has_prev`` tells that row apart from a null value.
    """
    w = Window.partitionBy(key, "_bucket").orderBy(*[F.asc_nulls_last(c) for c in order])
    rows = (df.withColumn("_bucket", bucket)
            .withColumn("_pos", F.row_number().over(w))
            .withColumn("_lag", F.lag(value).over(w)))
    last_of_bucket = F.max(F.struct(*order_fields(asc_last(*order)), F.col(value).alias("_v")))["_v"]
    summary = rows.groupBy(key, "_bucket").agg(last_of_bucket.alias("_last"))
    per_key = Window.partitionBy(key).orderBy("_bucket")
    summary = summary.select(key, "_bucket", F.lag("_last").over(per_key).alias("_before"),
                             (F.row_number().over(per_key) > 1).alias("_earlier"))
    first_in_bucket = F.col("_pos") == 1
    return (rows.join(summary, [key, "_bucket"])
            .withColumn(out, F.when(first_in_bucket, F.col("_before")).otherwise(F.col("_lag")))
            .withColumn("has_prev", F.when(first_in_bucket, F.col("_earlier")).otherwise(F.lit(True)))
            .drop("_bucket", "_pos", "_lag", "_before", "_earlier"))


def session_pieces(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Each key's rows in sections of time as long as the gap: ``key, section, piece_start, piece_end, visits``.

    Rows of one section are less than the gap apart, so they always belong to one session.
    """
    section = F.floor(epoch_micros(ts) / (gap_seconds * 1_000_000)).alias("section")
    return df.groupBy(key, section).agg(F.min(ts).alias("piece_start"), F.max(ts).alias("piece_end"), F.count(F.lit(1)).alias("visits"))


def join_pieces(pieces: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Sessions ``key, session_start, session_end, visits`` from pieces that are at most the gap apart.

    A key has at most one piece for each section of time, however many rows it has.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))
    order = Window.partitionBy(key).orderBy("piece_start")
    new = F.coalesce(F.col("piece_start") - F.lag("piece_end").over(order) > gap, F.lit(True))
    return (pieces.withColumn("_new", new).withColumn("_session", F.sum(F.col("_new").cast("int")).over(order))
            .groupBy(key, "_session").agg(F.min("piece_start").alias("session_start"), F.max("piece_end").alias("session_end"),
                                          F.sum("visits").alias("visits"))
            .drop("_session"))
