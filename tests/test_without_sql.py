"""Queries whose result no single SQL statement states: Markov and Shapley credit
against brute force, sketches against exact counts, the visitor sample, the CSV
round trip, windowed counts against a batch count, and the nightly refresh."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.plans import attribution
from clickcredit.sources import tables as t

PATH_ORDER = ["visit_date", "source", "medium", "campaign"]


def _pdf(spark, folder, name):
    return t.read_table(spark, folder, name).toPandas()


def _paths(spark, folder):
    """Per visitor: mediums of their distinct visits up to the first lead at or after
    the first visit, in time order, and whether that lead exists."""
    s = _pdf(spark, folder, "sessions").dropna(subset=["visitor_id", "visit_date"]).drop_duplicates()
    s["m"] = s["medium"].fillna("(none)")
    leads = _pdf(spark, folder, "leads").dropna(subset=["visitor_id", "created_at"])
    out = {}
    for vid, g in s.groupby("visitor_id"):
        first = g["visit_date"].min()
        after = leads.loc[(leads["visitor_id"] == vid) & (leads["created_at"] >= first), "created_at"]
        conv = after.min() if len(after) else None
        kept = g if conv is None else g[g["visit_date"] <= conv]
        kept = kept.sort_values(PATH_ORDER, na_position="last", kind="mergesort")
        out[vid] = (list(kept["m"]), conv is not None)
    return out


def _absorb(counts, states, removed):
    transient = [x for x in states if x not in ("conversion", "null") and x != removed]
    idx = {x: i for i, x in enumerate(transient)}
    leaving = {}
    for (a, _), n in counts.items():
        leaving[a] = leaving.get(a, 0) + n
    q = np.zeros((len(transient), len(transient)))
    r = np.zeros(len(transient))
    for (a, b), n in counts.items():
        if a not in idx:
            continue
        if b == "conversion":
            r[idx[a]] += n / leaving[a]
        elif b in idx:
            q[idx[a], idx[b]] += n / leaving[a]
    return np.linalg.solve(np.eye(len(transient)) - q, r)[idx["start"]]


def test_markov_matches_brute_force(spark, odd):
    paths = _paths(spark, odd)
    counts = {}
    for mediums, converted in paths.values():
        seq = ["start", *mediums, "conversion" if converted else "null"]
        for a, b in zip(seq, seq[1:]):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    mediums = sorted({m for ms, _ in paths.values() for m in ms})
    states = ["start", *mediums, "conversion", "null"]
    base = _absorb(counts, states, None)
    effects = {m: 1 - _absorb(counts, states, m) / base for m in mediums}
    converting = sum(c for _, c in paths.values())
    got = {r["medium"]: r for r in jobs.markov_attribution(spark, odd).collect()}
    assert sorted(got) == mediums
    for m in mediums:
        assert math.isclose(got[m]["removal_effect"], effects[m], rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(got[m]["credited_conversions"], converting * effects[m] / sum(effects.values()),
                            rel_tol=1e-9, abs_tol=1e-12)


def test_shapley_matches_coalition_enumeration(spark, odd):
    paths = _paths(spark, odd)
    mediums = sorted({m for ms, _ in paths.values() for m in ms})
    bit = {m: 1 << i for i, m in enumerate(mediums)}
    n = len(mediums)
    # v(S) = converting visitors whose touched set lies within S, by a subset-sum transform.
    v = np.zeros(1 << n)
    for ms, converted in paths.values():
        if converted:
            v[sum(bit[m] for m in set(ms))] += 1
    for i in range(n):
        for mask in range(1 << n):
            if mask & (1 << i):
                v[mask] += v[mask ^ (1 << i)]
    fact = [math.factorial(k) for k in range(n + 1)]
    expected = {}
    for m in mediums:
        b = bit[m]
        total = 0.0
        for mask in range(1 << n):
            if mask & b:
                continue
            size = bin(mask).count("1")
            total += fact[size] * fact[n - size - 1] / fact[n] * (v[mask | b] - v[mask])
        expected[m] = total
    got = {r["medium"]: r["shapley_conversions"] for r in jobs.shapley_attribution(spark, odd).collect()}
    assert sorted(got) == mediums
    for m in mediums:
        assert math.isclose(got[m], expected[m], rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(sum(got.values()), sum(c for _, c in paths.values()), rel_tol=1e-9)


def test_approx_daily_visitors_within_five_percent(spark, sf001):
    s = t.read_sessions(spark, sf001).where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    exact = (s.groupBy(F.to_date("visit_date").alias("d"), F.col("medium").alias("m"))
             .agg(F.count(F.lit(1)).alias("exact_visits"), F.count_distinct("visitor_id").alias("exact")))
    got = jobs.approx_daily_visitors(spark, sf001)
    assert got.columns == ["visit_day", "utm_medium", "visits", "visitors_estimate"]
    joined = got.join(exact, got.visit_day.eqNullSafe(exact.d) & got.utm_medium.eqNullSafe(exact.m),
                      "full").toPandas()
    assert len(joined) == exact.count() == got.count()
    assert (joined["visits"] == joined["exact_visits"]).all()
    assert ((joined["visitors_estimate"] - joined["exact"]).abs() <= 0.05 * joined["exact"]).all()


def test_approx_quantiles_within_rank_bound(spark, sf001):
    s = _pdf(spark, sf001, "sessions").dropna(subset=["visitor_id", "visit_date"])
    s = s.sort_values(["visitor_id", "visit_date", "source", "medium", "campaign"], na_position="last")
    first = s.groupby("visitor_id").head(1)[["visitor_id", "visit_date", "medium"]]
    leads = _pdf(spark, sf001, "leads").drop_duplicates("lead_id").dropna(subset=["visitor_id", "created_at"])
    pairs = leads.merge(first, on="visitor_id")
    pairs = pairs[pairs["created_at"] >= pairs["visit_date"]]
    pairs["hours"] = (pairs["created_at"] - pairs["visit_date"]).dt.total_seconds() / 3600
    got = jobs.approx_time_to_lead_quantiles(spark, sf001).toPandas()
    assert len(got) == pairs["medium"].nunique(dropna=False)
    for _, row in got.iterrows():
        group = pairs[pairs["medium"].isna()] if row["medium"] is None else pairs[pairs["medium"] == row["medium"]]
        values = np.sort(group["hours"].to_numpy())
        n = len(values)
        assert row["leads_count"] == n
        for q, name in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            ranks = np.nonzero(np.isclose(values, row[name], rtol=0, atol=1e-9))[0] + 1
            assert len(ranks), (name, row[name])
            assert np.min(np.abs(ranks - q * n)) <= max(0.01 * n, 1)


def test_approx_top_campaigns_bounds(spark, sf001):
    s = t.read_sessions(spark, sf001).where("visitor_id IS NOT NULL")
    exact = (s.groupBy(F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                       F.col("campaign").alias("utm_campaign"))
             .agg(F.count_distinct("visitor_id").alias("exact")).toPandas())
    got = jobs.approx_top_campaigns(spark, sf001).toPandas()
    keys = ["utm_source", "utm_medium", "utm_campaign"]
    assert len(got) == min(10, len(exact))
    v10 = exact["exact"].nlargest(10).iloc[-1]
    merged = got.merge(exact.fillna("\0"), left_on=[got[k].fillna("\0") for k in keys],
                       right_on=keys, how="left", suffixes=("", "_e"))
    assert merged["exact"].notna().all()
    assert (merged["exact"] >= 0.95 * v10).all()
    assert ((merged["visitors_estimate"] - merged["exact"]).abs() <= 0.05 * merged["exact"]).all()
    must = exact[exact["exact"] > 1.05 * v10].fillna("\0")
    returned = set(map(tuple, got[keys].fillna("\0").to_numpy()))
    assert set(map(tuple, must[keys].to_numpy())) <= returned


def test_visitor_sample_keeps_whole_histories_and_is_reproducible(spark, sf001, odd):
    sample = jobs.visitor_sample(spark, sf001)
    assert sample.columns == ["visitor_id", "visit_date", "landing_page", "source", "medium", "campaign", "content"]
    members = sample.select("visitor_id").distinct()
    assert sample.where("visitor_id IS NULL").count() == 0
    sessions = t.read_sessions(spark, sf001)
    assert sample.count() == sessions.join(members, "visitor_id", "left_semi").count()
    again = jobs.visitor_sample(spark, sf001).repartition(7)
    assert sorted(r[0] for r in again.select("visitor_id").distinct().collect()) == sorted(
        r[0] for r in members.collect())
    # Membership depends on the id alone: a visitor in both tables is in or out in both.
    odd_members = {r[0] for r in jobs.visitor_sample(spark, odd).select("visitor_id").distinct().collect()}
    both = {r[0] for r in t.read_sessions(spark, odd).select("visitor_id").distinct()
            .join(sessions.select("visitor_id").distinct(), "visitor_id").collect()}
    sf_members = {r[0] for r in members.collect()}
    assert odd_members & both == sf_members & both


def test_csv_export_round_trip(spark, odd):
    got = jobs.report_csv_export(spark, odd)
    mart = jobs.last_paid_click_mart(spark, odd)
    trunc = [F.date_trunc("millisecond", c).cast("timestamp_ntz").alias(c) if c in ("visit_date", "created_at")
             else F.col(c) for c in mart.columns]
    expected = mart.select(*trunc).withColumn(
        "closing_reason", F.when(F.col("closing_reason") == "", None).otherwise(F.col("closing_reason")))
    assert got.columns == mart.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    files = glob.glob(os.path.join(os.path.dirname(_local(got.inputFiles()[0])), "*.csv"))
    with open(files[0], encoding="utf-8", newline="") as fh:
        header = next(csv.reader(fh))
    assert header == mart.columns


def _local(uri: str) -> str:
    return uri[len("file:"):] if uri.startswith("file:") else uri


def test_windowed_visits_never_exceed_batch_counts(spark, odd):
    got = jobs.streaming_windowed_visits(spark, odd)
    assert got.columns == ["window_start", "window_end", "utm_medium", "visits"]
    assert got.where("visits <= 0").count() == 0
    assert got.groupBy("window_start", "utm_medium").count().where("count > 1").count() == 0
    s = t.read_sessions(spark, odd).where("visit_date IS NOT NULL")
    batch = (s.groupBy(F.window(F.col("visit_date").cast("timestamp"), "15 minutes").alias("w"),
                       F.col("medium").alias("m"))
             .agg(F.count(F.lit(1)).alias("batch_visits"))
             .select(F.col("w.start").cast("timestamp_ntz").alias("ws"), "m", "batch_visits"))
    joined = got.join(batch, got.window_start.eqNullSafe(batch.ws) & got.utm_medium.eqNullSafe(batch.m), "left")
    # A closed window holds every on-time visit and nothing else; visits later than the
    # lateness bound may be missing, so a window never holds more than the batch count.
    assert joined.where("batch_visits IS NULL OR visits > batch_visits").count() == 0
    assert got.agg(F.sum("visits")).first()[0] >= 0.5 * s.count()


def test_nightly_refresh_resumes(spark, odd, scratch_dir):
    from clickcredit.plans.refresh import nightly_refresh
    out = os.path.join(scratch_dir, "refresh")
    first = {r["step"]: r["status"] for r in nightly_refresh(spark, odd, out).collect()}
    assert set(first.values()) == {"done"}
    again = {r["step"]: r["status"] for r in nightly_refresh(spark, odd, out).collect()}
    assert again == {k: "skipped" for k in first}
    funnel = spark.read.parquet(os.path.join(out, "reports", "daily_channel_funnel"))
    assert funnel.count() > 0



def test_time_decay_with_visits_decades_apart(spark):
    """Invented visits: one of 1970 by a visitor without leads, and a visitor with leads in 1971, 2023 and long after the last visit."""
    visits = [("old", "1970-01-02", "x"), ("a", "1970-06-01", "early"), ("a", "1970-06-08", "later"), ("a", "2023-06-01", "new"), ("a", "2023-06-15", "newer"),
              ("b", "2023-06-10", "newer")]
    leads = [("1", "a", "1971-01-01", 300), ("2", "a", "2023-07-01", 500), ("3", "a", "2060-01-01", 1000), ("4", "b", "2023-06-11", 7)]
    day = lambda d: dt.datetime.fromisoformat(d)
    sessions = spark.createDataFrame([(v, day(d), "p", "s", "m", c, None) for v, d, c in visits], t.SESSIONS_SCHEMA)
    table = spark.createDataFrame([(i, v, day(d), amount, None, 142, None) for i, v, d, amount in leads], t.LEADS_SCHEMA)
    found = {r["utm_campaign"]: (r["credited_leads"], r["credited_revenue"]) for r in attribution.time_decay_attribution(sessions, table).collect()}
    assert found["early"] == pytest.approx((1 / 3, 100)) and found["later"] == pytest.approx((2 / 3, 200))
    assert found["new"] == pytest.approx((2 / 5, 300)) and found["newer"] == pytest.approx((8 / 5 + 1, 1207))
    assert set(found) == {"early", "later", "new", "newer"}
