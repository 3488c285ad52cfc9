"""A tiny hand-built data set with one visitor per edge case.

a: first touch two days 23 hours before its lead, last paid click, then a later organic visit;
b: two leads, one at the exact instant of the visit; c: a paid and an organic visit at the
same instant, no lead; d: upper-case tags; e: a paid click after its lead; f: no medium.
"""

from __future__ import annotations

import datetime as dt

from clickcredit.sources import tables as t


def ts(month_day: str, hm: str) -> dt.datetime:
    m, d = (int(x) for x in month_day.split("-"))
    h, mi = (int(x) for x in hm.split(":"))
    return dt.datetime(2023, m, d, h, mi)


def day(month_day: str) -> dt.date:
    m, d = (int(x) for x in month_day.split("-"))
    return dt.date(2023, m, d)


SALE = "Успешная продажа"
DONE = "Успешно реализовано"

SESSIONS = [
    ("a", ts("06-01", "10:00"), "https://x.test/a", "yandex", "cpc", "x", None),
    ("a", ts("06-02", "10:00"), "https://x.test/a", "vk", "cpc", "x", None),
    ("a", ts("06-03", "10:00"), "https://x.test/a", "google", "organic", None, None),
    ("b", ts("06-02", "12:00"), "https://x.test/b", "vk", "cpc", "x", None),
    ("c", ts("06-02", "09:00"), "https://x.test/c", "yandex", "cpc", "y", None),
    ("c", ts("06-02", "09:00"), "https://x.test/c", "google", "organic", None, None),
    ("d", ts("06-08", "08:00"), "https://x.test/d", "VK", "CPC", "x", None),
    ("e", ts("06-01", "08:00"), "https://x.test/e", "vk", "cpc", "x", None),
    ("e", ts("06-05", "08:00"), "https://x.test/e", "telegram", "cpp", "z", None),
    ("f", ts("06-29", "00:00"), "https://x.test/f", "direct", None, None, None),
]

LEADS = [
    ("1", "a", ts("06-04", "09:00"), 1000, SALE, 142, "base"),
    ("2", "b", ts("06-02", "12:00"), 0, None, 141, "pro"),
    ("3", "b", ts("06-06", "13:00"), 500, SALE, 142, "pro"),
    ("4", "d", ts("06-09", "08:00"), 300, DONE, 143, "base"),
    ("5", "e", ts("06-03", "08:00"), 200, SALE, 142, "mentor"),
]


def _ad(date: str, source: str, medium: str, campaign: str, spent: int, ad_id: int):
    return (ad_id, 1, "campaign", source, medium, campaign, "v1", day(date), spent)


VK_ADS = [_ad("06-02", "vk", "cpc", "x", 60, 1), _ad("06-02", "vk", "cpc", "x", 40, 2),
          _ad("06-03", "vk", "cpc", "x", 10, 1)]
YA_ADS = [_ad("06-02", "yandex", "cpc", "y", 70, 7)]


def frames(spark):
    return (spark.createDataFrame(SESSIONS, t.SESSIONS_SCHEMA), spark.createDataFrame(LEADS, t.LEADS_SCHEMA),
            spark.createDataFrame(VK_ADS, t.ADS_SCHEMA), spark.createDataFrame(YA_ADS, t.ADS_SCHEMA))
