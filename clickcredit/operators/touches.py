"""Per-visitor touch operators: last/first touch, following leads, latest paid instant.

Per-visitor picks are aggregates (``min`` over an ordering struct), not
windows partitioned by visitor: Spark combines them map-side, so a visitor
holding a large share of the visits never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.expressions import (PAID_MEDIA, SESSION_KEY, asc_last,
                                               epoch_micros, first_by_order, is_paid)
from clickcredit.operators.skew import SALT, hot_keys, replicate, salt

LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def paid_sessions(sessions: DataFrame, media: Sequence[str] = PAID_MEDIA,
                  any_case: bool = False, sources: Sequence[str] | None = None) -> DataFrame:
    """Sessions whose medium is paid (case-sensitive unless ``any_case``), optionally of ``sources``."""
    cond = is_paid("medium", media, any_case)
    if sources is not None:
        cond = cond & F.col("source").isin(list(sources))
    return sessions.where(cond)


def latest_session(sessions: DataFrame,
                   payload: Sequence[str] = ("visit_date",) + SESSION_KEY) -> DataFrame:
    """One row per visitor id (null ids form one group): the latest session.

    A null ``visit_date`` counts as latest; ties go to the smallest source,
    medium, campaign, nulls last.
    """
    order = [(epoch_micros("visit_date"), "desc", "first"), *asc_last(*SESSION_KEY)]
    return (sessions.groupBy("visitor_id")
            .agg(first_by_order(order, payload).alias("_row"))
            .select("visitor_id", "_row.*"))


def earliest_session(sessions: DataFrame, ties: Sequence[str] = SESSION_KEY,
                     payload: Sequence[str] = ("visit_date",) + SESSION_KEY,
                     key: str = "visitor_id") -> DataFrame:
    """One row per ``key`` (nulls form one group): the earliest session, nulls last.

    Ties on time go to the smallest values of ``ties``, nulls last.
    """
    order = asc_last("visit_date", *ties)
    return (sessions.groupBy(key)
            .agg(first_by_order(order, payload).alias("_row"))
            .select(key, "_row.*"))


def following_leads(visits: DataFrame, leads: DataFrame, how: str = "left",
                    hot: DataFrame | str | None = "auto", lookback_days: int | None = None) -> DataFrame:
    """Pair each visit with every lead of the same visitor created at or after it.

    Not an as-of join: all following leads match, with no lookback limit, and
    with ``how="left"`` a visit without one is kept once with null lead
    columns.  Null visitor ids or times never match.  ``hot`` names the visitor
    ids to salt (``"auto"`` finds them with :func:`~clickcredit.operators.skew.hot_keys`);
    their visits are spread over many tasks and their few leads copied to each.
    With ``lookback_days`` a visit only matches leads created at most that
    many days after it.
    """
    if isinstance(hot, str):
        hot = hot_keys(visits, "visitor_id")
    lead_cols = [c for c in leads.columns if c != "visitor_id"]
    left = salt(visits, hot, "visitor_id", hash_cols=visits.columns)
    right = replicate(leads.select(F.col("visitor_id").alias("_lead_visitor"), *lead_cols),
                      hot, "_lead_visitor").withColumnRenamed(SALT, "_lead_salt")
    cond = ((left["visitor_id"] == right["_lead_visitor"])
            & (left[SALT] == right["_lead_salt"])
            & (right["created_at"] >= left["visit_date"]))
    if lookback_days is not None:
        cond = cond & (left["visit_date"] >= right["created_at"] - F.make_dt_interval(F.lit(lookback_days)))
    return left.join(right, cond, how).drop("_lead_visitor", "_lead_salt", SALT)


def first_following_lead(visits: DataFrame, leads: DataFrame,
                         lead_payload: Sequence[str] = LEAD_COLUMNS) -> DataFrame:
    """Attach to each visit (one per visitor) its first following lead, or none.

    The first lead is the one with the smallest ``created_at``, then
    ``lead_id``, nulls last.  ``visits`` holds one row per visitor, so the
    join is not skewed and the grouping reuses the join's partitioning.
    """
    visit_cols = visits.columns
    pairs = following_leads(visits, leads.select("visitor_id", *lead_payload), "left", hot=None)
    order = asc_last("created_at", "lead_id")
    return (pairs.groupBy(*visit_cols)
            .agg(first_by_order(order, lead_payload).alias("_lead"))
            .select(*visit_cols, "_lead.*"))


def latest_paid_instant(sessions: DataFrame, media: Sequence[str] = PAID_MEDIA) -> DataFrame:
    """Every session at each visitor's latest paid instant, paid or not.

    The instant is the greatest non-null ``visit_date`` among the visitor's
    sessions whose lower-cased medium is paid; null visitor ids never match.
    The join back is on (visitor, instant), which spreads a busy visitor over
    many join keys.
    """
    latest = (paid_sessions(sessions, media, any_case=True)
              .where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
              .groupBy("visitor_id").agg(F.max("visit_date").alias("visit_date")))
    return latest.join(sessions, ["visitor_id", "visit_date"], "inner")
