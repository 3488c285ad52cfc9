"""Models judged on held-out units: propensity by area under the ROC curve, deal
amount against the median baseline, the forecast against a history-mean baseline on the
last week, and shape checks of the forecast and segments."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.sources import tables as t

HOLDOUT_START = pd.Timestamp("2023-06-21")


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    pos = labels == 1
    n1, n0 = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_lead_propensity_ranks_holdout_visitors(spark, sf001):
    got = jobs.lead_propensity(spark, sf001).toPandas()
    assert list(got.columns) == ["visitor_id", "score", "in_holdout"]
    assert got["visitor_id"].is_unique
    assert got["score"].between(0, 1).all()
    s = t.read_sessions(spark, sf001).where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    first = s.groupBy("visitor_id").agg(F.min("visit_date").alias("first"))
    leads = t.read_leads(spark, sf001).select("visitor_id", "created_at")
    labels = (first.join(leads, "visitor_id", "left")
              .groupBy("visitor_id", "first")
              .agg(F.max((F.col("created_at") >= F.col("first")).cast("int")).alias("label"))
              .fillna(0, ["label"]).toPandas())
    assert len(labels) == len(got)
    units = got.merge(labels, on="visitor_id")
    assert (units["in_holdout"] == (units["first"] >= HOLDOUT_START)).all()
    holdout = units[units["in_holdout"]]
    assert _auc(holdout["label"].to_numpy(), holdout["score"].to_numpy()) >= 0.55


def test_purchase_propensity_ranks_holdout_leads(spark, sf001):
    got = jobs.purchase_propensity(spark, sf001).toPandas()
    assert list(got.columns) == ["lead_id", "score", "in_holdout"]
    final = jobs.lead_status_upsert(spark, sf001).select(
        "lead_id", "created_at", F.coalesce(F.col("status_id") == 142, F.lit(False)).cast("int").alias("label"))
    final = final.toPandas()
    assert got["lead_id"].is_unique and len(got) == len(final)
    assert got["score"].between(0, 1).all()
    units = got.merge(final, on="lead_id")
    assert (units["in_holdout"] == (units["created_at"] >= HOLDOUT_START)).all()
    holdout = units[units["in_holdout"]]
    assert _auc(holdout["label"].to_numpy(), holdout["score"].to_numpy()) >= 0.55


def test_deal_amount_beats_the_median(spark, sf001):
    got = jobs.deal_amount_regression(spark, sf001).toPandas()
    assert list(got.columns) == ["lead_id", "predicted_amount", "in_holdout"]
    won = (jobs.lead_status_upsert(spark, sf001).where("status_id = 142 AND amount > 0")
           .select("lead_id", "amount", "created_at").toPandas())
    assert got["lead_id"].is_unique and set(got["lead_id"]) == set(won["lead_id"])
    assert (got["predicted_amount"] > 0).all()
    units = got.merge(won, on="lead_id")
    assert (units["in_holdout"] == (units["created_at"] >= HOLDOUT_START)).all()
    train, holdout = units[~units["in_holdout"]], units[units["in_holdout"]]
    model_mae = (holdout["predicted_amount"] - holdout["amount"]).abs().mean()
    median_mae = (train["amount"].median() - holdout["amount"]).abs().mean()
    assert model_mae <= 0.8 * median_mae


def test_daily_leads_forecast_covers_the_next_week(spark, sf001):
    got = jobs.daily_leads_forecast(spark, sf001).toPandas()
    last_day = t.read_leads(spark, sf001).agg(F.max(F.to_date("created_at"))).first()[0]
    assert (got["forecast_leads"] >= 0).all()
    days = sorted(got["day"].unique())
    assert days == [last_day + pd.Timedelta(days=i).to_pytimedelta() for i in range(1, 8)]
    assert got.groupby("medium").size().eq(7).all()
    assert not got.duplicated(["day", "medium"]).any()


def test_visitor_segments_cover_every_visitor_once(spark, sf001):
    got = jobs.visitor_channel_clusters(spark, sf001).toPandas()
    visitors = (t.read_sessions(spark, sf001).where("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
                .select("visitor_id").distinct().count())
    assert got["visitor_id"].is_unique and len(got) == visitors
    assert got["segment"].nunique() <= 6
    sizes = got.groupby("segment").size()
    assert (got["segment_visitors"] == got["segment"].map(sizes)).all()


def test_leads_forecast_beats_the_history_mean_on_the_last_week(spark, sf001):
    got = jobs.leads_forecast_backtest(spark, sf001).toPandas()
    assert list(got.columns) == ["medium", "days", "actual_leads", "forecast_leads", "mae", "baseline_mae"]
    assert (got["days"] == 7).all() and got["medium"].is_unique
    last_week = (t.read_leads(spark, sf001).dropDuplicates(["lead_id"]).where("created_at IS NOT NULL")
                 .agg(F.max(F.to_date("created_at"))).first()[0])
    recent = (t.read_leads(spark, sf001).dropDuplicates(["lead_id"])
              .where(F.to_date("created_at") > F.date_sub(F.lit(last_week), 7)).count())
    assert got["actual_leads"].sum() <= recent
    assert (got["mae"] * got["days"]).sum() < (got["baseline_mae"] * got["days"]).sum()
