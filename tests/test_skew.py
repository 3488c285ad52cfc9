"""Salted visit-lead joins: bucket counts grow with a hot key's rows, and salting never
changes the joined rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clickcredit.operators.skew import SALT, hot_keys, replicate, salt
from clickcredit.operators.touches import following_leads


def _visits(spark):
    start = dt.datetime(2023, 6, 1)
    rows = [("hot", start + dt.timedelta(minutes=i), "cpc") for i in range(1000)]
    rows += [("cold", start + dt.timedelta(hours=i), None) for i in range(5)]
    rows += [(None, start, "cpc"), ("hot", start + dt.timedelta(minutes=3), "cpc")]  # a null id and a repeat
    return spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz, medium string")


def _leads(spark):
    rows = [("hot", "1", dt.datetime(2023, 6, 1, 10)), ("hot", "2", dt.datetime(2023, 6, 2)),
            ("cold", "3", dt.datetime(2023, 6, 1, 2, 30)), ("gone", "4", dt.datetime(2023, 6, 3)),
            (None, "5", dt.datetime(2023, 6, 3))]
    return spark.createDataFrame(rows, "visitor_id string, lead_id string, created_at timestamp_ntz")


def test_bucket_count_grows_with_rows(spark):
    hot = {r["visitor_id"]: r["_buckets"] for r in
           hot_keys(_visits(spark), min_share=0.5, rows_per_bucket=100, min_buckets=2, min_rows=10).collect()}
    assert hot == {"hot": 11}
    small = {r["visitor_id"]: r["_buckets"] for r in
             hot_keys(_visits(spark), min_share=0.5, rows_per_bucket=10_000, min_buckets=4, min_rows=10).collect()}
    assert small == {"hot": 4}


def test_salt_spreads_and_replicate_covers_every_bucket(spark):
    visits, leads = _visits(spark), _leads(spark)
    hot = hot_keys(visits, min_share=0.5, rows_per_bucket=100, min_buckets=2, min_rows=10)
    salted = salt(visits, hot, "visitor_id").groupBy("visitor_id").agg(
        F.count_distinct(SALT).alias("used"), F.max(SALT).alias("top"))
    used = {r["visitor_id"]: (r["used"], r["top"]) for r in salted.collect()}
    assert used["hot"][0] > 5 and used["hot"][1] <= 10
    assert used["cold"] == (1, 0)
    copies = {r["lead_id"]: r["n"] for r in replicate(leads, hot).groupBy("lead_id").agg(
        F.count_distinct(SALT).alias("n")).collect()}
    assert copies == {"1": 11, "2": 11, "3": 1, "4": 1, "5": 1}


def test_salted_join_equals_plain_join(spark):
    visits, leads = _visits(spark), _leads(spark)
    hot = hot_keys(visits, min_share=0.5, rows_per_bucket=100, min_buckets=2, min_rows=10)
    salted = following_leads(visits, leads, "left", hot=hot)
    plain = following_leads(visits, leads, "left", hot=None)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0
    inner = following_leads(visits, leads, "inner", hot=hot)
    assert inner.count() == following_leads(visits, leads, "inner", hot=None).count()


def test_previous_value_over_mixed_buckets_equals_a_plain_lag(spark):
    from pyspark.sql import Window

    from clickcredit.operators.sequence import time_buckets, with_previous

    start = dt.datetime(2023, 6, 1)
    media = ["cpc", "organic", None, "cpm"]
    rows = [("busy", start + dt.timedelta(seconds=37 * i), media[i % 4], i) for i in range(600)]
    rows += [("calm", start + dt.timedelta(minutes=50 * i), media[(i * 3) % 4], i) for i in range(40)]
    df = spark.createDataFrame(rows, "visitor_id string, visit_date timestamp_ntz, medium string, n int")
    busy = spark.createDataFrame([("busy",)], "visitor_id string")
    bucketed = time_buckets(df, "visitor_id", "visit_date", busy)
    per_key = {r["visitor_id"]: r["b"] for r in
               bucketed.groupBy("visitor_id").agg(F.count_distinct("_time_bucket").alias("b")).collect()}
    assert per_key["busy"] > per_key["calm"] / 2 and per_key["busy"] >= 300
    got = with_previous(bucketed, "visitor_id", ["visit_date", "n"], "medium", F.col("_time_bucket"), "prev")
    w = Window.partitionBy("visitor_id").orderBy("visit_date", "n")
    expected = df.select("visitor_id", "n", F.lag("medium").over(w).alias("prev"),
                         (F.row_number().over(w) > 1).alias("has_prev"))
    assert got.select("visitor_id", "n", "prev", "has_prev").exceptAll(expected).count() == 0
    assert got.count() == expected.count()
