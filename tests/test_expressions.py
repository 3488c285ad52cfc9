"""Rounding, date-label and elapsed-time helpers at their boundaries."""

from __future__ import annotations

import datetime as dt

from clickcredit.functions import expressions as X


def test_round_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(23, 160), (-23, 160), (1, 3), (2, 3), (5, 0), (None, 4)], "n long, d long")
    got = [r[0] for r in df.select(X.rounded_ratio("n", "d", factor=100)).collect()]
    assert got == [14.38, -14.38, 33.33, 66.67, None, None]


def test_round_to_whole(spark):
    df = spark.createDataFrame([(5, 2), (7, 2), (8, 3)], "n long, d long")
    assert [r[0] for r in df.select(X.rounded_ratio("n", "d", scale=0)).collect()] == [3.0, 4.0, 3.0]


def test_whole_days_truncates_24_hour_periods(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 6, 1, 23, 0), dt.datetime(2023, 6, 2, 1, 0)),
                                (dt.datetime(2023, 6, 1, 10, 0), dt.datetime(2023, 6, 4, 9, 0))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(X.whole_days("a", "b")).collect()] == [0, 2]


def test_epoch_micros_keeps_fractions(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 0, 1, 5),)], "a timestamp_ntz")
    assert df.select(X.epoch_micros("a")).collect()[0][0] == 1_000_005


def test_day_labels(spark):
    df = spark.createDataFrame([(dt.date(2023, 6, 7),), (dt.date(2023, 6, 29),)], "d date")
    rows = df.select(X.weekday_label("d"), X.week_of_month("d"), X.month_label("d"), X.week_start("d")).collect()
    assert tuple(rows[0]) == ("wednesday", "1", "June     ", dt.date(2023, 6, 5))
    assert tuple(rows[1])[:2] == ("thursday ", "5")


def test_purchase_rules_three_valued(spark):
    df = spark.createDataFrame([(None, 141, 5), (None, 142, 0), (X.COMPLETED_REASON, 143, None),
                                (X.SALE_REASON + " ", 142, 1)],
                               "closing_reason string, status_id int, amount long")
    rows = df.select(X.reason_or_status(), X.paid_amount(), X.successful_sale()).collect()
    assert [tuple(r) for r in rows] == [(None, True, False), (True, False, False), (True, False, False),
                                        (True, True, False)]


def test_first_by_order_prefers_nulls_last(spark):
    df = spark.createDataFrame([("k", None, "x"), ("k", "b", "y"), ("k", "a", "z")], "k string, o string, v string")
    got = df.groupBy("k").agg(X.first_by_order(X.asc_last("o"), ("v",)).alias("r")).select("r.v").collect()
    assert got[0][0] == "z"
