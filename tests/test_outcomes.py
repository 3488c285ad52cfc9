"""Outcome queries on hand-worked rows."""

import math

import pytest

from clickcredit import jobs
from clickcredit.sources import tables as t
from tests.fixtures import SALE, frames, ts

#: Changes of the leads in the edge fixture: a win before the lead doesn't count, the first one after it does.
UPDATES = [(1, "1", ts("06-04", "08:00"), 142, SALE, 1), (2, "1", ts("06-05", "10:00"), 142, SALE, 800),
           (3, "1", ts("06-05", "10:00"), 142, SALE, 900), (3, "1", ts("06-05", "10:00"), 142, SALE, 900),
           (4, "1", ts("06-07", "10:00"), 143, None, 0), (5, "3", ts("06-20", "12:00"), 142, SALE, 500),
           (6, "5", ts("06-03", "08:00"), 142, SALE, 200), (7, "4", ts("06-10", "08:00"), 143, None, 300),
           (8, "unknown", ts("06-10", "08:00"), 142, SALE, 5)]


@pytest.fixture(scope="module")
def data(spark):
    sessions, leads, _, _ = frames(spark)
    return sessions, leads.union(leads.limit(2)), spark.createDataFrame(UPDATES, t.LEAD_UPDATES_SCHEMA)


def rows_of(df) -> set[tuple]:
    return {tuple(r) for r in df.collect()}


def test_budget_reallocation_balances_marginal_leads(spark, sf001):
    rows = jobs.budget_reallocation(spark, sf001).collect()
    moved = [r for r in rows if r["new_spend"] != r["current_spend"]]
    assert len(moved) > 1
    assert math.isclose(sum(r["new_spend"] for r in rows), sum(r["current_spend"] for r in rows))
    assert sum(r["expected_leads"] for r in rows) >= sum(r["current_leads"] for r in rows)
    # b follows from two points of a key's curve; the value of one more rouble is the same for all.
    slopes = []
    for r in moved:
        b = math.log(r["expected_leads"] / r["current_leads"]) / math.log(r["new_spend"] / r["current_spend"])
        slopes.append(b * r["expected_leads"] / r["new_spend"])
    assert max(slopes) / min(slopes) < 1.0001
