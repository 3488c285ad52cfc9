"""Reports on the hand-built edge fixture, against results worked out by hand."""

from __future__ import annotations

import pytest

from clickcredit.plans import analytics
from tests.fixtures import day, frames, ts


@pytest.fixture(scope="module")
def data(spark):
    return frames(spark)


def rows_of(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_last_paid_click_mart_and_its_views(data):
    s, l, _, _ = data
    assert {(r.visitor_id, r.visit_date, r.utm_campaign, r.lead_id) for r in analytics.last_paid_click_mart(s, l).collect()} == {
        ("a", ts("06-02", "10:00"), "x", "1"), ("b", ts("06-02", "12:00"), "x", "2"), ("c", ts("06-02", "09:00"), "y", None),
        ("e", ts("06-05", "08:00"), "z", None)}
    assert rows_of(analytics.campaign_daily_rank(s, l)) == {
        (day("06-02"), "vk", "cpc", "x", 2, 1000, 1), (day("06-02"), "yandex", "cpc", "y", 1, None, 2),
        (day("06-05"), "telegram", "cpp", "z", 1, None, 1)}
    assert rows_of(analytics.cumulative_campaign_revenue(s, l)) == {
        (day("06-02"), "vk", "cpc", "x", 0, 0), (day("06-04"), "vk", "cpc", "x", 1000, 1000)}


def test_latest_paid_visit(data):
    assert rows_of(analytics.latest_paid_visit(data[0])) == {
        ("a", ts("06-02", "10:00"), "vk", "cpc", "x"), ("b", ts("06-02", "12:00"), "vk", "cpc", "x"),
        ("c", ts("06-02", "09:00"), "yandex", "cpc", "y"), ("c", ts("06-02", "09:00"), "google", "organic", None),
        ("d", ts("06-08", "08:00"), "VK", "CPC", "x"), ("e", ts("06-05", "08:00"), "telegram", "cpp", "z")}


def test_weekly_campaign_performance(data):
    assert rows_of(analytics.weekly_campaign_performance(*data)) == {
        (day("05-29"), "vk", "cpc", "x", 2, 110, 3, 2, 1500), (day("05-29"), "yandex", "cpc", "y", 1, 70, 0, 0, None),
        (day("05-29"), "google", "organic", None, 1, None, 0, 0, None), (day("06-05"), "VK", "CPC", "x", 1, None, 1, 1, 300),
        (day("06-05"), "telegram", "cpp", "z", 1, None, 0, 0, None)}


def test_spend_reconciliation(data):
    assert rows_of(analytics.spend_reconciliation(*data)) == {(day("06-02"), 170, 170, 0), (day("06-03"), 10, 0, 10)}
