"""Running totals along timelines against all pairs of visits and leads."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from clickcredit import jobs
from clickcredit.operators import skew, timeline
from clickcredit.plans import attribution
from clickcredit.sources import tables as t

START = dt.datetime(2023, 6, 1)


@pytest.fixture(scope="module")
def events() -> tuple[list, list]:
    """Invented visits and leads, many at the same minute; visitor 0 is busy, some ids and times are null."""
    rng = random.Random(2)
    at = lambda: START + dt.timedelta(minutes=rng.randrange(600)) if rng.random() > 0.02 else None
    visitor = lambda: None if rng.random() < 0.02 else str(rng.choice([0, 0, 0, *range(30)]))
    visits = [(visitor(), at(), rng.choice("abc"), rng.choice(["x", "y", None]), None) for _ in range(2000)]
    leads = [(visitor(), at(), str(i), rng.randrange(3)) for i in range(300)]
    return visits, leads


@pytest.fixture(params=[1000, 20])
def frames(spark, events, monkeypatch, request):
    monkeypatch.setattr(skew.hot_keys, "__defaults__", (*skew.hot_keys.__defaults__[:-1], request.param))
    return (spark.createDataFrame(events[0], "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string"),
            spark.createDataFrame(events[1], "visitor_id string, created_at timestamp_ntz, lead_id string, amount int"))


def test_later_leads_equal_all_pairs(frames, events):
    visits, leads = events
    found = timeline.later_leads(*frames, {"n": F.lit(1), "money": F.col("amount")})
    with_lead = {v for v, t, *_ in leads if v and t}
    expected = []
    for v, t, *_ in visits:
        if v in with_lead and t:
            later = [amount for w, c, _, amount in leads if w == v and c and c >= t]
            expected.append((v, t, len(later), sum(later)))
    assert sorted(tuple(r) for r in found.select("visitor_id", "visit_date", "n", "money").collect()) == sorted(expected)


def test_last_visit_equals_the_latest_of_all(frames, events):
    visits, leads = events
    found = timeline.last_visit_before(*frames, payload=("source", "medium"), preferred=F.col("medium").isNotNull())
    order = lambda row: (row[3] is not None, row[1], [-ord(c) for c in row[2]], row[3] is not None and -ord(row[3]))
    expected = {}
    for v, c, lead, _ in leads:
        earlier = [row for row in visits if v and c and row[0] == v and row[1] and row[1] <= c]
        if earlier:
            expected[lead] = max(earlier, key=order)[1:4]
    assert {r["lead_id"]: (r["visit_date"], r["source"], r["medium"]) for r in found.collect()} == expected


def test_compared_models_share_one_set_of_journeys(spark, odd, monkeypatch):
    names = []
    write = attribution.written
    monkeypatch.setattr(attribution, "written", lambda df, name: names.append(name) or write(df, name))
    assert jobs.attribution_model_comparison(spark, odd).count() > 0
    assert names == ["journeys"]


def test_compared_models_read_visits_from_the_journeys(spark, tmp_path):
    """Invented visits and leads: repeats, no visitor, no time, no tags, a visitor without a lead and a lead without a visit."""
    at = lambda day: START + dt.timedelta(days=day)
    visits = [("a", at(0), "p", "vk", "cpc", "x", None), ("a", at(0), "p", "vk", "cpc", "x", None), ("a", at(2), "p", None, None, None, None),
              ("b", at(0), "p", "vk", "cpc", "y", None), (None, at(0), "p", "vk", "cpc", "y", None), ("a", None, "p", "vk", "cpc", "z", None)]
    leads = [("1", "a", at(3), 5, None, 142, None), ("1", "a", at(3), 5, None, 142, None), ("2", "c", at(3), 5, None, 142, None),
             ("3", None, at(3), 5, None, 142, None), ("4", "a", None, 5, None, 142, None)]
    spark.createDataFrame(visits, t.SESSIONS_SCHEMA).write.parquet(f"{tmp_path}/sessions.parquet")
    spark.createDataFrame(leads, t.LEADS_SCHEMA).write.parquet(f"{tmp_path}/leads.parquet")
    found = jobs.attribution_model_comparison(spark, str(tmp_path))
    assert not [name for name in found.inputFiles() if "sessions.parquet" in name]
    late = 2 ** (2 / 7) / (1 + 2 ** (2 / 7))
    assert {r["utm_source"]: tuple(r)[3:] for r in found.collect()} == {
        "vk": (1, 1, 0.5, pytest.approx(1 - late), 0.5), None: (0, 0, 0.5, pytest.approx(late), 0.5)}


@pytest.fixture
def crawler(spark):
    """Visits of one invented visitor in eight parts, and a lead of theirs; joins don't send the smaller table around."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    visits = spark.range(0, 4000, 1, 8).select(
        F.lit("crawler").alias("visitor_id"), (F.lit(START).cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("id"))).alias("visit_date"),
        *[F.lit("x").alias(c) for c in ("source", "medium", "campaign", "content", "landing_page")])
    leads = spark.createDataFrame([("crawler", START + dt.timedelta(days=1), "1")], "visitor_id string, created_at timestamp_ntz, lead_id string")
    yield visits, leads
    spark.conf.set(threshold, before)


def test_visits_of_a_busy_visitor_stay_in_many_tasks(crawler):
    rows = timeline.timeline(*crawler).where("not is_lead")
    assert rows.count() == 4000
    assert rows.groupBy(F.spark_partition_id()).count().count() == 8
