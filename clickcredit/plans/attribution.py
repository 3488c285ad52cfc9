"""Multi-touch attribution: first touch, last non-direct click, linear, time decay,
position based, assisted conversions, conversion paths, Markov removal effects and
Shapley credit.

A lead's touches are the distinct visits of its visitor at or before the lead's
creation.  Credit comes from running totals along each visitor's timeline
(:mod:`clickcredit.operators.timeline`), so visits are never paired with every
later lead.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions.expressions import SESSION_KEY, asc_last, days_between, order_fields, status_won
from clickcredit.operators.sequence import time_buckets, with_previous
from clickcredit.operators.skew import hot_keys
from clickcredit.operators.timeline import busy_with_leads, last_visit_before, later_leads, running, timeline, visits_with_lead
from clickcredit.plans.analytics import distinct_leads, first_visits, lookback_last_paid_click
from clickcredit.session import written

TOUCH_ORDER = ("visit_date", *SESSION_KEY, "_rest")
NO_MEDIUM = "(none)"
#: Half-lives in an era of time-decay weights; 2 to that power has to fit a floating-point number.
ERA = 128


def _key_out():
    return [F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign")]


def _visit_rows(sessions: DataFrame) -> DataFrame:
    """Visits with a visitor id and a time.

    Nothing depends on content and landing page but whether two visits are the same, so a hash of these two,
    ``_rest``, takes the place of the long texts.
    """
    rest = F.xxhash64("content", "landing_page", F.col("content").isNull(), F.col("landing_page").isNull())
    return (sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
            .select("visitor_id", "visit_date", *SESSION_KEY, rest.alias("_rest")))


def touches(sessions: DataFrame) -> DataFrame:
    """Distinct visits with a visitor id and a time."""
    return _visit_rows(sessions).distinct()


def attributable_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id with a visitor id and a creation time."""
    return (distinct_leads(leads).where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
            .select("lead_id", "visitor_id", "created_at", "amount", "status_id"))


def busy_visitors(sessions: DataFrame) -> DataFrame:
    """Visitor ids to salt in visit-lead joins, counted on the raw visits.

    Counting raw rows of the ``visitor_id`` column alone reads one column and
    skips the full-row ``distinct`` of :func:`touches`; repeats barely move a
    visitor's share, and the choice only spreads work, never changes results.
    """
    return hot_keys(sessions.select("visitor_id"))


def _credit_by_key(picked: DataFrame) -> DataFrame:
    won = status_won()
    return (picked.groupBy(*_key_out())
            .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(won, 1)).alias("purchases_count"),
                 F.sum("amount").alias("revenue")))


def first_touch_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead wholly to its earliest touch; leads, purchases and revenue per UTM key.

    That is the visitor's first visit, if it isn't later than the lead.
    """
    return _credit_by_key(first_visits(sessions).join(attributable_leads(leads), "visitor_id")
                          .where(F.col("visit_date") <= F.col("created_at")))


def last_non_direct_click(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead to its latest touch with a medium, or its latest touch when none has one."""
    return _credit_by_key(last_visit_before(sessions, attributable_leads(leads), preferred=F.col("medium").isNotNull()))


def _journeys(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Timelines of touches and leads, with ``n``, the number of touches so far, and ``seen``, the time of the last one.

    A lead has the UTM key of its last touch.  Totals read the timeline again, so it is written: it
    holds only the visits of visitors with a lead.
    """
    lead_rows = attributable_leads(leads).select("visitor_id", "created_at", F.coalesce("amount", F.lit(0)).alias("amount"))
    touch = lambda c: F.when(~F.col("is_lead"), c)
    rows = running(timeline(_visit_rows(sessions), lead_rows, once=True), {"n": touch(F.lit(1))}, ties=(*SESSION_KEY, "_rest"),
                   last={"_last": touch(F.struct("at", *SESSION_KEY))})
    return written(rows.select("visitor_id", "_busy", "_time_bucket", "at", "is_lead", "amount", "n", F.col("_last.at").alias("seen"),
                               *[F.col(f"_last.{c}").alias(c) for c in SESSION_KEY]), "journeys")


def _credited(rows: DataFrame, weight: Column, revenue: Column) -> DataFrame:
    """Sums of what touches with a later lead are credited with, per UTM key."""
    return (rows.where(~F.col("is_lead") & (F.col("later") > 0)).groupBy(*_key_out())
            .agg(F.sum(weight).alias("credited_leads"), F.sum(revenue).alias("credited_revenue")))


def _lead_share(share: Column) -> dict[str, Column]:
    """What the leads after a touch add up to: their number, a share of each, and that share of each amount."""
    share = F.when(F.col("is_lead") & (F.col("n") > 0), share)
    return {"later": F.col("is_lead").cast("int"), "share": share, "money": share * F.col("amount")}


def linear_attribution(sessions: DataFrame, leads: DataFrame, journeys: DataFrame | None = None) -> DataFrame:
    """Each lead split equally over its touches; credited leads and revenue per UTM key.

    A lead after n touches gives each of them 1/n, so a touch gets the sum of that share over
    all later leads.  ``journeys`` are those of the same tables, if they are at hand.
    """
    rows = running(journeys or _journeys(sessions, leads), _lead_share(1 / F.col("n")), backwards=True)
    return _credited(rows, F.col("share"), F.col("money"))


def time_decay_attribution(sessions: DataFrame, leads: DataFrame, half_life_days: float = 7.0, journeys: DataFrame | None = None) -> DataFrame:
    """Each lead split over its touches with weights halving every ``half_life_days`` before it.

    Only the distances between a lead's touches matter for their shares, so weights are taken against the
    start of an era of ERA half-lives, and fit a floating-point number however long the history is.  A lead
    belongs to the era of its last touch.  It is shared by touches of that era and the one before; older ones
    would get less than a number's precision.
    """
    rows = (journeys or _journeys(sessions, leads)).where("seen is not null")
    age = lambda c: days_between(F.lit("1970-01-01").cast("timestamp_ntz"), c) / F.lit(half_life_days)
    rows = rows.withColumn("_era", F.floor(age("seen") / ERA))
    last = sessions.agg(F.floor(age(F.max("visit_date")) / ERA)).scalar()
    rows = rows.union(rows.where(~F.col("is_lead") & (F.col("_era") < last)).withColumn("_era", F.col("_era") + 1))
    rows = (rows.withColumn("_grown", F.pow(F.lit(2.0), age("at") - F.col("_era") * ERA))
            .withColumn("visitor_id", F.struct("visitor_id", "_era")))
    rows = running(rows, {"_sum": F.when(~F.col("is_lead"), F.col("_grown"))})
    rows = running(rows, _lead_share(1 / F.col("_sum")), backwards=True)
    return _credited(rows, F.col("share") * F.col("_grown"), F.col("money") * F.col("_grown"))


def position_based_attribution(sessions: DataFrame, leads: DataFrame, ends: float = 0.4, journeys: DataFrame | None = None) -> DataFrame:
    """40% of each lead to its first and last touches and 20% spread over the touches between.

    One touch takes 1 and two touches 0.5 each.  The visitor's first touch is first for all later
    leads.  Another touch gets a middle share of all later leads; what the last touch of a lead gets
    beyond that is added from the lead, which has the UTM key of that touch.
    """
    n = F.col("n")
    first = F.when(n == 1, 1.0).when(n == 2, 0.5).otherwise(ends)
    last = F.when(n == 1, 0.0).when(n == 2, 0.5).otherwise(ends)
    middle = F.when(n > 2, (1.0 - 2 * ends) / (n - 2)).otherwise(0.0)
    inner = {"between": F.when(F.col("is_lead"), middle), "between_money": F.when(F.col("is_lead"), middle * F.col("amount"))}
    rows = running((journeys or _journeys(sessions, leads)).where(n > 0), _lead_share(first) | inner, backwards=True)
    pick = lambda own, all_leads, rest: F.when(F.col("is_lead"), own).when(n == 1, F.col(all_leads)).otherwise(F.col(rest))
    return (rows.where("later > 0").groupBy(*_key_out())
            .agg(F.sum(pick(last - middle, "share", "between")).alias("credited_leads"),
                 F.sum(pick((last - middle) * F.col("amount"), "money", "between_money")).alias("credited_revenue")))


def assisted_conversions(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per UTM key: leads it closed as last touch, and leads it only assisted earlier.

    A key takes part in all leads after a visitor's first touch with it.
    """
    rows = attributable_leads(leads)
    part = (later_leads(sessions.select("visitor_id", "visit_date", *SESSION_KEY), rows, {"later": F.lit(1)})
            .groupBy("visitor_id", *SESSION_KEY).agg(F.max("later").alias("later")).where("later > 0"))
    last = last_visit_before(sessions, rows).select(*_key_out(), F.lit(0).alias("later"), F.lit(1).alias("last"))
    return (part.select(*_key_out(), "later", F.lit(0).alias("last")).union(last)
            .groupBy("utm_source", "utm_medium", "utm_campaign")
            .agg(F.sum("last").alias("last_touch_leads"), (F.sum("later") - F.sum("last")).alias("assisted_leads")))


def top_conversion_paths(sessions: DataFrame, leads: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most common medium paths to a lead, runs of one medium collapsed.

    Steps are the starts of runs, numbered along each visitor's timeline.  A path's key is the number of its
    steps with two sums of hashes of each step's medium and number, which are running totals too.
    So leads are counted by short keys, and only paths that reach the last rank, ties included, are spelled
    out, each from one lead that has it.
    """
    rows = attributable_leads(leads)
    busy = busy_with_leads(sessions, rows)
    t = visits_with_lead(_visit_rows(sessions), rows, busy).distinct().drop("_busy").withColumn("_m", F.coalesce("medium", F.lit(NO_MEDIUM)))
    t = time_buckets(t, "visitor_id", "visit_date", busy)
    marked = with_previous(t, "visitor_id", TOUCH_ORDER, "_m", F.col("_time_bucket"), "_pm")
    starts = written(marked.where(~F.col("has_prev") | (F.col("_pm") != F.col("_m"))).select("visitor_id", *TOUCH_ORDER, "_m"), "path-starts")
    ties = TOUCH_ORDER[1:]
    steps = written(running(timeline(starts, rows.select("visitor_id", "created_at", "amount")),
                            {"steps": (~F.col("is_lead")).cast("int")}, ties=ties), "path-steps")
    part = lambda seed: F.when(~F.col("is_lead"), F.pmod(F.xxhash64("_m", "steps", F.lit(seed)), F.lit(1 << 40)))
    keyed = running(steps, {"_a": part(1), "_b": part(2)}, ties=ties).where("is_lead and steps > 0")
    counts = (keyed.groupBy("steps", "_a", "_b")
              .agg(F.count(F.lit(1)).alias("leads_count"), F.sum("amount").alias("revenue"), F.min(F.struct("visitor_id", "steps")).alias("_lead"))
              .withColumn("_rank", F.rank().over(Window.orderBy(F.desc("leads_count")))).where(F.col("_rank") <= k)
              .select("_a", "_b", "leads_count", "revenue", "_lead.*").withColumnRenamed("steps", "_length"))
    spelled = (steps.where("not is_lead").select("visitor_id", "steps", "_m").join(counts, "visitor_id").where("steps <= _length")
               .groupBy("_a", "_b", "_length", "leads_count", "revenue")
               .agg(F.array_sort(F.collect_list(F.struct("steps", "_m"))).alias("_steps")))
    return (spelled.select(F.array_join("_steps._m", " > ").alias("path"), "leads_count", "revenue")
            .orderBy(F.desc("leads_count"), F.asc("path")).limit(k))


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited per UTM key by first touch, 30-day last paid click, linear, time decay and position.

    No model credits visits of visitors without a lead, so all of them read the visits that the journeys hold.
    """
    keys = ["utm_source", "utm_medium", "utm_campaign"]
    journeys = _journeys(sessions, leads)
    visits = journeys.where(~F.col("is_lead")).select("visitor_id", F.col("at").alias("visit_date"), *SESSION_KEY)
    parts = [
        first_touch_attribution(visits, leads).select(*keys, F.col("leads_count").alias("first_touch")),
        lookback_last_paid_click(visits, leads).where(F.col("visit_date").isNotNull())
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("last_paid")),
        linear_attribution(visits, leads, journeys=journeys).select(*keys, F.col("credited_leads").alias("linear")),
        time_decay_attribution(visits, leads, journeys=journeys).select(*keys, F.col("credited_leads").alias("time_decay")),
        position_based_attribution(visits, leads, journeys=journeys).select(*keys, F.col("credited_leads").alias("position")),
    ]
    models = ["first_touch", "last_paid", "linear", "time_decay", "position"]
    stacked = None
    for part, name in zip(parts, models):
        row = part.select(*keys, *[(F.col(name) if m == name else F.lit(None)).cast(
            "long" if m in ("first_touch", "last_paid") else "double").alias(m) for m in models])
        stacked = row if stacked is None else stacked.unionByName(row)
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(
        "long" if m in ("first_touch", "last_paid") else "double").alias(m) for m in models])


# --------------------------------------------------------------------------
# Markov chain removal effects
# --------------------------------------------------------------------------

START, CONVERSION, NULL_STATE = "(start)", "(conversion)", "(null)"
#: Precedes a medium's name as a state, so that no medium is taken for one of the others.
MEDIUM = "medium "


def markov_transitions(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Transition counts of visitor paths: start, mediums in time order, then conversion or null.

    A visitor converts when a lead of theirs is created at or after their
    first visit; their path stops at the first such lead.
    """
    t = touches(sessions).withColumn("_m", F.concat(F.lit(MEDIUM), F.coalesce("medium", F.lit(NO_MEDIUM))))
    first = t.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    lead_rows = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("visitor_id").alias("_lv"), "created_at")
    conv = (first.join(lead_rows, (first["visitor_id"] == lead_rows["_lv"])
                       & (lead_rows["created_at"] >= first["_first"]), "left")
            .groupBy("visitor_id").agg(F.min("created_at").alias("_conv")))
    kept = (t.join(conv, "visitor_id")
            .where(F.col("_conv").isNull() | (F.col("visit_date") <= F.col("_conv"))))
    kept = time_buckets(kept, "visitor_id", "visit_date", busy_visitors(sessions))
    steps = with_previous(kept, "visitor_id", TOUCH_ORDER, "_m", F.col("_time_bucket"), "_pm")
    inner = steps.select(F.when(F.col("has_prev"), F.col("_pm")).otherwise(F.lit(START)).alias("src"),
                         F.col("_m").alias("dst"))
    last = (kept.groupBy("visitor_id", "_conv")
            .agg(F.max(F.struct(*order_fields(asc_last(*TOUCH_ORDER)), F.col("_m").alias("m")))["m"].alias("src")))
    terminal = last.select("src", F.when(F.col("_conv").isNotNull(), F.lit(CONVERSION))
                           .otherwise(F.lit(NULL_STATE)).alias("dst"))
    return inner.unionByName(terminal).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))


def removal_effects(counts: dict[tuple[str, str], int], mediums: list[str]) -> np.ndarray:
    """The share of conversions that is lost when each medium is taken out of the chain.

    These are the conversions of paths that visit the medium: the chance to reach it from the
    start, times the chance to convert from there.  One inverse gives both for all media.
    """
    index = {state: i for i, state in enumerate([START, *mediums])}
    moves, converts, out = np.zeros((len(index), len(index))), np.zeros(len(index)), np.zeros(len(index))
    for (src, dst), n in counts.items():
        out[index[src]] += n
        if dst == CONVERSION:
            converts[index[src]] += n
        elif dst in index:
            moves[index[src], index[dst]] += n
    visits = np.linalg.inv(np.eye(len(index)) - moves / out[:, None])
    chance = visits @ (converts / out)
    if chance[0] <= 0:
        return np.zeros(len(mediums))
    return (visits[0] / np.diag(visits) * chance / chance[0])[1:]


MARKOV_SCHEMA = T.StructType([T.StructField("medium", T.StringType()),
                              T.StructField("removal_effect", T.DoubleType()),
                              T.StructField("credited_conversions", T.DoubleType())])


def markov_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Credit conversions to mediums by their removal effect in a first-order Markov chain.

    The transition counts are aggregated on the cluster; only the count
    matrix (one cell per pair of distinct mediums) reaches the driver, where
    the absorbing chain is solved once for all of them.
    """
    spark: SparkSession = sessions.sparkSession
    rows = markov_transitions(sessions, leads).collect()
    counts = {(r["src"], r["dst"]): int(r["n"]) for r in rows}
    mediums = sorted({s for s, _ in counts if s != START} | {d for _, d in counts if d not in (CONVERSION, NULL_STATE)})
    converted = sum(n for (_, d), n in counts.items() if d == CONVERSION)
    if not counts:
        return spark.createDataFrame([], MARKOV_SCHEMA)
    effects = dict(zip(mediums, removal_effects(counts, mediums).tolist()))
    total = sum(effects.values())
    out = [(m.removeprefix(MEDIUM), effects[m], converted * effects[m] / total if total > 0 else 0.0) for m in mediums]
    return spark.createDataFrame(out, MARKOV_SCHEMA)


def shapley_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Credit conversions to mediums by Shapley values of the medium sets visitors touched.

    The game's value of a set S of mediums is the number of converting
    visitors whose touched set lies within S.  That game is a sum of one
    unanimity game per converting visitor, so each medium's Shapley value is
    the sum over converting visitors who touched it of one over the size of
    their set; it is computed exactly, without enumerating coalitions.
    Paths are cut at the first lead as in :func:`markov_attribution`.
    """
    t = touches(sessions).withColumn("_m", F.coalesce("medium", F.lit(NO_MEDIUM)))
    first = t.groupBy("visitor_id").agg(F.min("visit_date").alias("_first"))
    lead_rows = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull()).select(
        F.col("visitor_id").alias("_lv"), "created_at")
    conv = (first.join(lead_rows, (first["visitor_id"] == lead_rows["_lv"])
                       & (lead_rows["created_at"] >= first["_first"]), "left")
            .groupBy("visitor_id").agg(F.min("created_at").alias("_conv")))
    kept = (t.join(conv, "visitor_id").where(F.col("_conv").isNull() | (F.col("visit_date") <= F.col("_conv")))
            .select("visitor_id", "_m", F.col("_conv").isNotNull().alias("_converted")).distinct())
    sizes = kept.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("_k"))
    rows = kept.join(sizes, "visitor_id")
    return (rows.groupBy(F.col("_m").alias("medium"))
            .agg(F.count(F.lit(1)).alias("visitors"),
                 F.count(F.when(F.col("_converted"), 1)).alias("converting_visitors"),
                 F.sum(F.when(F.col("_converted"), 1.0 / F.col("_k")).otherwise(0.0)).alias("shapley_conversions")))


# --------------------------------------------------------------------------
# DuckDB statements restating the exact models
# --------------------------------------------------------------------------

_PAIRS_SQL = """
l AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads
      WHERE visitor_id IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT DISTINCT * FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
p AS (SELECT l.lead_id, l.amount, l.status_id, l.created_at, t.visit_date, t.source, t.medium, t.campaign,
             t.content, t.landing_page
      FROM l JOIN t ON t.visitor_id = l.visitor_id AND t.visit_date <= l.created_at)
"""

_KEY_ORDER = "source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST"
_TOUCH_ORDER_SQL = f"visit_date ASC, {_KEY_ORDER}, content ASC NULLS LAST, landing_page ASC NULLS LAST"

FIRST_TOUCH_ATTRIBUTION_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY visit_date ASC, {_KEY_ORDER}) AS rn FROM p)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, count(*) AS leads_count,
       count(*) FILTER (WHERE status_id = 142) AS purchases_count, CAST(sum(amount) AS BIGINT) AS revenue
FROM r WHERE rn = 1 GROUP BY 1, 2, 3
"""

LAST_NON_DIRECT_CLICK_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY (medium IS NULL) ASC, visit_date DESC,
                                   {_KEY_ORDER}) AS rn FROM p)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, count(*) AS leads_count,
       count(*) FILTER (WHERE status_id = 142) AS purchases_count, CAST(sum(amount) AS BIGINT) AS revenue
FROM r WHERE rn = 1 GROUP BY 1, 2, 3
"""

LINEAR_ATTRIBUTION_SQL = f"""
WITH {_PAIRS_SQL},
w AS (SELECT *, 1.0 / count(*) OVER (PARTITION BY lead_id) AS w FROM p)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, sum(w) AS credited_leads,
       sum(w * coalesce(amount, 0)) AS credited_revenue
FROM w GROUP BY 1, 2, 3
"""

TIME_DECAY_ATTRIBUTION_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT *, pow(2.0, -((epoch_us(created_at) - epoch_us(visit_date)) / 86400000000.0) / 7.0) AS raw FROM p),
w AS (SELECT *, raw / sum(raw) OVER (PARTITION BY lead_id) AS w FROM r)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, sum(w) AS credited_leads,
       sum(w * coalesce(amount, 0)) AS credited_revenue
FROM w GROUP BY 1, 2, 3
"""

POSITION_BASED_ATTRIBUTION_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY {_TOUCH_ORDER_SQL}) AS rn,
             count(*) OVER (PARTITION BY lead_id) AS n FROM p),
w AS (SELECT *, CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5 WHEN rn = 1 OR rn = n THEN 0.4
                     ELSE 0.2 / (n - 2) END AS w FROM r)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, sum(w) AS credited_leads,
       sum(w * coalesce(amount, 0)) AS credited_revenue
FROM w GROUP BY 1, 2, 3
"""

ASSISTED_CONVERSIONS_SQL = f"""
WITH {_PAIRS_SQL},
r AS (SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY visit_date DESC, {_KEY_ORDER}) AS rn FROM p),
last AS (SELECT lead_id, source AS ls, medium AS lm, campaign AS lc FROM r WHERE rn = 1),
k AS (SELECT DISTINCT lead_id, source, medium, campaign FROM p),
j AS (SELECT k.*, (k.source IS NOT DISTINCT FROM last.ls AND k.medium IS NOT DISTINCT FROM last.lm
                   AND k.campaign IS NOT DISTINCT FROM last.lc) AS is_last
      FROM k JOIN last USING (lead_id))
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign,
       count(*) FILTER (WHERE is_last) AS last_touch_leads, count(*) FILTER (WHERE NOT is_last) AS assisted_leads
FROM j GROUP BY 1, 2, 3
"""

TOP_CONVERSION_PATHS_SQL = f"""
WITH {_PAIRS_SQL},
m AS (SELECT *, coalesce(medium, '(none)') AS m FROM p),
r AS (SELECT *, lag(m) OVER (PARTITION BY lead_id ORDER BY {_TOUCH_ORDER_SQL}) AS pm FROM m),
paths AS (SELECT lead_id, any_value(amount) AS amount,
                 string_agg(m, ' > ' ORDER BY {_TOUCH_ORDER_SQL}) FILTER (WHERE pm IS NULL OR pm <> m) AS path
          FROM r GROUP BY lead_id)
SELECT path, count(*) AS leads_count, CAST(sum(amount) AS BIGINT) AS revenue
FROM paths GROUP BY path ORDER BY leads_count DESC, path ASC LIMIT 20
"""


def _comparison_sql() -> str:
    from clickcredit.plans.analytics import LOOKBACK_LAST_PAID_CLICK_SQL
    parts = [
        ("first_touch", f"SELECT utm_source, utm_medium, utm_campaign, leads_count AS v FROM ({FIRST_TOUCH_ATTRIBUTION_SQL})"),
        ("last_paid", f"SELECT utm_source, utm_medium, utm_campaign, count(*) AS v FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) "
                      "WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3"),
        ("linear", f"SELECT utm_source, utm_medium, utm_campaign, credited_leads AS v FROM ({LINEAR_ATTRIBUTION_SQL})"),
        ("time_decay", f"SELECT utm_source, utm_medium, utm_campaign, credited_leads AS v FROM ({TIME_DECAY_ATTRIBUTION_SQL})"),
        ("position", f"SELECT utm_source, utm_medium, utm_campaign, credited_leads AS v FROM ({POSITION_BASED_ATTRIBUTION_SQL})"),
    ]
    union = " UNION ALL ".join(f"SELECT '{name}' AS model, * FROM ({q})" for name, q in parts)
    cols = ", ".join(
        f"CAST(coalesce(sum(v) FILTER (WHERE model = '{name}'), 0) AS {'BIGINT' if name in ('first_touch', 'last_paid') else 'DOUBLE'}) AS {name}"
        for name, _ in parts)
    return f"SELECT utm_source, utm_medium, utm_campaign, {cols} FROM ({union}) u GROUP BY 1, 2, 3"


ATTRIBUTION_MODEL_COMPARISON_SQL = _comparison_sql()
