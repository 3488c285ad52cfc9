"""Data-quality and traffic checks over the raw tables.

These expose what silently distorts attribution: crawlers, tag spellings,
orphan leads, spend without visits, repeated rows and contradictory CRM
states.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.expressions import (COMPLETED_REASON, PAID_MEDIA, SALE_REASON, UTM_KEY,
                                               hours_between, is_paid, paid_amount, reason_or_status,
                                               rounded_ratio, status_won, successful_sale)
from clickcredit.operators.spend import stacked_ads
from clickcredit.plans.analytics import distinct_leads
from clickcredit.plans.sqlsnippets import PAID_LIST_SQL, ratio_sql


def _valid_visits(sessions: DataFrame) -> DataFrame:
    return sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())


# --------------------------------------------------------------------------
# Leads
# --------------------------------------------------------------------------

def lead_purchase_flags(leads: DataFrame) -> DataFrame:
    """Per lead, the four purchase rules side by side."""
    return distinct_leads(leads).select(
        "lead_id", reason_or_status().alias("reason_or_status"), paid_amount().alias("paid_amount"),
        successful_sale().alias("successful_sale"), status_won().alias("status_won"))


LEAD_PURCHASE_FLAGS_SQL = """
SELECT DISTINCT lead_id, (closing_reason = 'Успешно реализовано' OR status_id = 142) AS reason_or_status,
       (amount IS NOT NULL AND amount <> 0) AS paid_amount,
       coalesce(closing_reason = 'Успешная продажа', false) AS successful_sale, status_id = 142 AS status_won
FROM leads
"""


def status_reason_mismatch(leads: DataFrame) -> DataFrame:
    """Leads whose status and closing reason contradict each other (exact text match)."""
    success = F.coalesce(F.col("closing_reason").isin(SALE_REASON, COMPLETED_REASON), F.lit(False))
    won = F.coalesce(status_won(), F.lit(False))
    kind = (F.when(won & ~success, F.lit("won without success reason"))
            .when(~won & success, F.lit("success reason without won status")))
    return (distinct_leads(leads).select("lead_id", "status_id", "closing_reason", kind.alias("kind"))
            .where(F.col("kind").isNotNull()))


STATUS_REASON_MISMATCH_SQL = """
WITH l AS (SELECT DISTINCT lead_id, status_id, closing_reason FROM leads),
k AS (SELECT *, coalesce(closing_reason IN ('Успешная продажа', 'Успешно реализовано'), false) AS ok,
             coalesce(status_id = 142, false) AS won FROM l)
SELECT lead_id, status_id, closing_reason,
       CASE WHEN won AND NOT ok THEN 'won without success reason' ELSE 'success reason without won status' END AS kind
FROM k WHERE won <> ok
"""


def orphan_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads whose visitor id is null or matches no visit exactly."""
    known = sessions.select("visitor_id").where(F.col("visitor_id").isNotNull()).distinct()
    lead_rows = distinct_leads(leads).select("lead_id", "visitor_id", "created_at")
    missing = lead_rows.join(known, "visitor_id", "left_anti")
    reason = F.when(F.col("visitor_id").isNull(), "null visitor").otherwise("unknown visitor")
    return missing.select("lead_id", "visitor_id", "created_at", reason.alias("reason"))


ORPHAN_LEADS_SQL = """
SELECT DISTINCT lead_id, visitor_id, created_at,
       CASE WHEN visitor_id IS NULL THEN 'null visitor' ELSE 'unknown visitor' END AS reason
FROM leads l
WHERE visitor_id IS NULL OR NOT EXISTS (SELECT 1 FROM sessions s WHERE s.visitor_id = l.visitor_id)
"""


def leads_before_first_visit(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads created before their visitor's first recorded visit, with the gap in hours."""
    first = _valid_visits(sessions).groupBy("visitor_id").agg(F.min("visit_date").alias("first_visit"))
    lead_rows = distinct_leads(leads).select("lead_id", "visitor_id", "created_at")
    return (lead_rows.join(first, "visitor_id").where(F.col("first_visit") > F.col("created_at"))
            .select("lead_id", "visitor_id", "created_at", "first_visit",
                    hours_between("created_at", "first_visit").alias("gap_hours")))


LEADS_BEFORE_FIRST_VISIT_SQL = """
WITH f AS (SELECT visitor_id, min(visit_date) AS first_visit FROM sessions
           WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1)
SELECT DISTINCT l.lead_id, l.visitor_id, l.created_at, f.first_visit,
       (epoch_us(f.first_visit) - epoch_us(l.created_at)) / 3600000000.0 AS gap_hours
FROM leads l JOIN f ON l.visitor_id = f.visitor_id WHERE f.first_visit > l.created_at
"""


def lead_update_conflicts(lead_updates: DataFrame) -> DataFrame:
    """Lead and instant pairs holding two or more different changes."""
    events = lead_updates.dropDuplicates(["update_id"])
    state = F.struct("status_id", "closing_reason", "amount")
    return (events.groupBy("lead_id", "updated_at")
            .agg(F.count_distinct("update_id").alias("events"), F.count_distinct(state).alias("states"))
            .where(F.col("states") >= 2))


LEAD_UPDATE_CONFLICTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM lead_updates)
SELECT lead_id, updated_at, count(DISTINCT update_id) AS events,
       count(DISTINCT (status_id, closing_reason, amount)) AS states
FROM e GROUP BY 1, 2 HAVING count(DISTINCT (status_id, closing_reason, amount)) >= 2
"""


# --------------------------------------------------------------------------
# Visits
# --------------------------------------------------------------------------

def visits_per_visitor_distribution(sessions: DataFrame) -> DataFrame:
    """How many visitors have each number of visits (rows, repeats included)."""
    per_visitor = sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(
        F.count(F.lit(1)).alias("visits"))
    return per_visitor.groupBy("visits").agg(F.count(F.lit(1)).alias("visitors"))


VISITS_PER_VISITOR_DISTRIBUTION_SQL = """
SELECT visits, count(*) AS visitors FROM (
  SELECT visitor_id, count(*) AS visits FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1) GROUP BY 1
"""

WEEKDAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def weekday_medium_pivot(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per medium on each weekday, one wide row per medium."""
    dow = F.weekday("visit_date")  # 0 = Monday
    seen = _valid_visits(sessions).select(F.col("medium").alias("utm_medium"), "visitor_id",
                                          dow.alias("_dow")).distinct()
    return seen.groupBy("utm_medium").agg(
        *[F.count(F.when(F.col("_dow") == i, 1)).alias(name) for i, name in enumerate(WEEKDAYS)],
        F.count_distinct("visitor_id").alias("all_days"))


WEEKDAY_MEDIUM_PIVOT_SQL = """
WITH d AS (SELECT DISTINCT medium, visitor_id, isodow(visit_date) AS dow FROM sessions
           WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL)
SELECT medium AS utm_medium,
       count(*) FILTER (WHERE dow = 1) AS mon, count(*) FILTER (WHERE dow = 2) AS tue,
       count(*) FILTER (WHERE dow = 3) AS wed, count(*) FILTER (WHERE dow = 4) AS thu,
       count(*) FILTER (WHERE dow = 5) AS fri, count(*) FILTER (WHERE dow = 6) AS sat,
       count(*) FILTER (WHERE dow = 7) AS sun, count(DISTINCT visitor_id) AS all_days
FROM d GROUP BY 1
"""


def new_vs_returning_visitors(sessions: DataFrame) -> DataFrame:
    """Per day: visitors seen for the first time and visitors who came back."""
    days = _valid_visits(sessions).select("visitor_id", F.to_date("visit_date").alias("visit_day")).distinct()
    first = days.groupBy("visitor_id").agg(F.min("visit_day").alias("_first"))
    return (days.join(first, "visitor_id")
            .groupBy("visit_day")
            .agg(F.count(F.when(F.col("visit_day") == F.col("_first"), 1)).alias("new_visitors"),
                 F.count(F.when(F.col("visit_day") > F.col("_first"), 1)).alias("returning_visitors")))


NEW_VS_RETURNING_VISITORS_SQL = """
WITH d AS (SELECT DISTINCT visitor_id, CAST(visit_date AS DATE) AS visit_day FROM sessions
           WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
f AS (SELECT visitor_id, min(visit_day) AS first FROM d GROUP BY 1)
SELECT visit_day, count(*) FILTER (WHERE visit_day = first) AS new_visitors,
       count(*) FILTER (WHERE visit_day > first) AS returning_visitors
FROM d JOIN f USING (visitor_id) GROUP BY 1
"""


def daily_visitors_change(sessions: DataFrame) -> DataFrame:
    """Distinct visitors per day and medium against the calendar day before."""
    daily = (_valid_visits(sessions)
             .groupBy(F.to_date("visit_date").alias("visit_day"), F.col("medium").alias("utm_medium"))
             .agg(F.count_distinct("visitor_id").alias("visitors")))
    prev = daily.select(F.date_add("visit_day", 1).alias("_day"), F.col("utm_medium").alias("_medium"),
                        F.col("visitors").alias("_prev"))
    cond = (daily["visit_day"] == prev["_day"]) & daily["utm_medium"].eqNullSafe(prev["_medium"])
    out = daily.join(prev, cond, "left").select(
        "visit_day", "utm_medium", "visitors", F.coalesce("_prev", F.lit(0)).alias("prev_visitors"))
    return out.withColumn("change_pct", rounded_ratio(F.col("visitors") - F.col("prev_visitors"),
                                                      "prev_visitors", factor=100))


DAILY_VISITORS_CHANGE_SQL = f"""
WITH d AS (SELECT CAST(visit_date AS DATE) AS visit_day, medium AS utm_medium, count(DISTINCT visitor_id) AS visitors
           FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2),
j AS (SELECT a.visit_day, a.utm_medium, a.visitors, coalesce(b.visitors, 0) AS prev_visitors
      FROM d a LEFT JOIN d b ON b.visit_day = a.visit_day - 1 AND b.utm_medium IS NOT DISTINCT FROM a.utm_medium)
SELECT *, {ratio_sql('visitors - prev_visitors', 'prev_visitors', factor=100)} AS change_pct FROM j
"""


def bot_visitors(sessions: DataFrame, min_share: float = 0.01,
                 media: Sequence[str] = PAID_MEDIA) -> DataFrame:
    """Visitor ids holding at least ``min_share`` of all visit rows, with activity and paid share."""
    total = sessions.select(F.count(F.lit(1)).alias("n"))
    per_visitor = (sessions.where(F.col("visitor_id").isNotNull()).groupBy("visitor_id")
                   .agg(F.count(F.lit(1)).alias("visits"),
                        F.count_distinct(F.to_date("visit_date")).alias("active_days"),
                        F.count(F.when(is_paid("medium", media), 1)).alias("_paid")))
    n = total.scalar()
    return (per_visitor.where(F.col("visits") >= n * F.lit(min_share))
            .select("visitor_id", "visits", (F.col("visits") / n).alias("share"), "active_days",
                    (F.col("_paid") / F.col("visits")).alias("paid_share")))


BOT_VISITORS_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM sessions),
v AS (SELECT visitor_id, count(*) AS visits, count(DISTINCT CAST(visit_date AS DATE)) AS active_days,
             count(*) FILTER (WHERE medium IN {PAID_LIST_SQL}) AS paid
      FROM sessions WHERE visitor_id IS NOT NULL GROUP BY 1)
SELECT visitor_id, visits, visits / n AS share, active_days, paid / visits AS paid_share
FROM v, t WHERE visits >= n * 0.01
"""


def null_tag_report(sessions: DataFrame) -> DataFrame:
    """Per visit day (null day its own row): visits lacking a visitor id, medium or campaign."""
    return (sessions.groupBy(F.to_date("visit_date").alias("visit_day"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 F.count(F.when(F.col("visitor_id").isNull(), 1)).alias("null_visitor"),
                 F.count(F.when(F.col("medium").isNull(), 1)).alias("null_medium"),
                 F.count(F.when(F.col("campaign").isNull(), 1)).alias("null_campaign")))


NULL_TAG_REPORT_SQL = """
SELECT CAST(visit_date AS DATE) AS visit_day, count(*) AS sessions,
       count(*) FILTER (WHERE visitor_id IS NULL) AS null_visitor,
       count(*) FILTER (WHERE medium IS NULL) AS null_medium,
       count(*) FILTER (WHERE campaign IS NULL) AS null_campaign
FROM sessions GROUP BY 1
"""

#: Strip leading and trailing white space, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def utm_tag_variants(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Tag spellings that differ only by case or surrounding white space, with row counts."""
    values = None
    for tag, session_col, ad_col in (("source", "source", "utm_source"), ("medium", "medium", "utm_medium"),
                                     ("campaign", "campaign", "utm_campaign")):
        for df, c in ((sessions, session_col), (vk_ads, ad_col), (ya_ads, ad_col)):
            part = df.select(F.lit(tag).alias("tag"), F.col(c).alias("raw_value"))
            values = part if values is None else values.unionByName(part)
    counted = (values.where(F.col("raw_value").isNotNull()).groupBy("tag", "raw_value")
               .agg(F.count(F.lit(1)).alias("rows"))
               .withColumn("normalized", F.lower(F.regexp_replace("raw_value", _EDGE_SPACE, ""))))
    spellings = counted.groupBy("tag", "normalized").agg(F.count(F.lit(1)).alias("_spellings"))
    return (counted.join(spellings, ["tag", "normalized"])
            .where((F.col("_spellings") >= 2) | (F.col("raw_value") != F.col("normalized")))
            .select("tag", "normalized", "raw_value", "rows"))


UTM_TAG_VARIANTS_SQL = r"""
WITH v AS (
  SELECT 'source' AS tag, source AS raw_value FROM sessions
  UNION ALL SELECT 'medium', medium FROM sessions UNION ALL SELECT 'campaign', campaign FROM sessions
  UNION ALL SELECT 'source', utm_source FROM vk_ads UNION ALL SELECT 'medium', utm_medium FROM vk_ads
  UNION ALL SELECT 'campaign', utm_campaign FROM vk_ads
  UNION ALL SELECT 'source', utm_source FROM ya_ads UNION ALL SELECT 'medium', utm_medium FROM ya_ads
  UNION ALL SELECT 'campaign', utm_campaign FROM ya_ads),
c AS (SELECT tag, raw_value, count(*) AS rows,
             lower(regexp_replace(raw_value, '^\s+|\s+$', '', 'g')) AS normalized
      FROM v WHERE raw_value IS NOT NULL GROUP BY 1, 2),
s AS (SELECT tag, normalized, count(*) AS n FROM c GROUP BY 1, 2)
SELECT c.tag, c.normalized, c.raw_value, c.rows FROM c JOIN s USING (tag, normalized)
WHERE s.n >= 2 OR c.raw_value <> c.normalized
"""


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls equal) and repeated rows."""
    out = None
    for name, df in tables.items():
        total = df.select(F.count(F.lit(1)).alias("total_rows"))
        distinct = df.distinct().select(F.count(F.lit(1)).alias("distinct_rows"))
        part = F.lit(name)
        row = total.select(part.alias("table_name"), "total_rows",
                           distinct.scalar().alias("distinct_rows"))
        out = row if out is None else out.unionByName(row)
    return out.withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows"))


DUPLICATE_ROWS_REPORT_SQL = """
SELECT 'sessions' AS table_name, (SELECT count(*) FROM sessions) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS distinct_rows,
       (SELECT count(*) FROM sessions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sessions)) AS repeated_rows
UNION ALL
SELECT 'leads', (SELECT count(*) FROM leads), (SELECT count(*) FROM (SELECT DISTINCT * FROM leads)),
       (SELECT count(*) FROM leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leads))
UNION ALL
SELECT 'lead_updates', (SELECT count(*) FROM lead_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_updates)),
       (SELECT count(*) FROM lead_updates) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lead_updates))
UNION ALL
SELECT 'vk_ads', (SELECT count(*) FROM vk_ads), (SELECT count(*) FROM (SELECT DISTINCT * FROM vk_ads)),
       (SELECT count(*) FROM vk_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vk_ads))
UNION ALL
SELECT 'ya_ads', (SELECT count(*) FROM ya_ads), (SELECT count(*) FROM (SELECT DISTINCT * FROM ya_ads)),
       (SELECT count(*) FROM ya_ads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ya_ads))
"""


# --------------------------------------------------------------------------
# Spend against visits
# --------------------------------------------------------------------------

def _per_table_daily(df: DataFrame) -> DataFrame:
    return df.groupBy("campaign_date", *UTM_KEY).agg(F.sum("daily_spent").alias("total_cost"))


def unmatched_spend(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend groups (network, day, UTM key) that no visit of that day and key matches."""
    visited = (sessions.where(F.col("visit_date").isNotNull())
               .select(F.to_date("visit_date").alias("campaign_date"), F.col("source").alias("utm_source"),
                       F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))
               .distinct())
    out = None
    for network, df in (("vk", vk_ads), ("yandex", ya_ads)):
        part = _per_table_daily(df).join(visited, ["campaign_date", *UTM_KEY], "left_anti").select(
            F.lit(network).alias("network"), "campaign_date", *UTM_KEY, "total_cost")
        out = part if out is None else out.unionByName(part)
    return out


UNMATCHED_SPEND_SQL = """
WITH g AS (
  SELECT 'vk' AS network, campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost
  FROM vk_ads GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT 'yandex', campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)
  FROM ya_ads GROUP BY 1, 2, 3, 4, 5)
SELECT network, campaign_date, utm_source, utm_medium, utm_campaign, CAST(total_cost AS BIGINT) AS total_cost
FROM g WHERE NOT EXISTS (
  SELECT 1 FROM sessions s WHERE CAST(s.visit_date AS DATE) = g.campaign_date AND s.source = g.utm_source
    AND s.medium = g.utm_medium AND s.campaign = g.utm_campaign)
"""


def paid_traffic_without_spend(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                               media: Sequence[str] = PAID_MEDIA) -> DataFrame:
    """Paid visits per day and UTM key that no spend row of either network covers."""
    covered = stacked_ads({"vk": vk_ads, "yandex": ya_ads}).select(
        F.col("campaign_date").alias("visit_day"), *UTM_KEY).distinct()
    paid = (sessions.where(F.col("visit_date").isNotNull() & is_paid("medium", media))
            .groupBy(F.to_date("visit_date").alias("visit_day"), F.col("source").alias("utm_source"),
                     F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("visitor_id").alias("visitors")))
    return paid.join(covered, ["visit_day", *UTM_KEY], "left_anti")


PAID_TRAFFIC_WITHOUT_SPEND_SQL = f"""
WITH p AS (
  SELECT CAST(visit_date AS DATE) AS visit_day, source AS utm_source, medium AS utm_medium,
         campaign AS utm_campaign, count(*) AS sessions, count(DISTINCT visitor_id) AS visitors
  FROM sessions WHERE visit_date IS NOT NULL AND medium IN {PAID_LIST_SQL} GROUP BY 1, 2, 3, 4),
a AS (SELECT campaign_date, utm_source, utm_medium, utm_campaign FROM vk_ads
      UNION SELECT campaign_date, utm_source, utm_medium, utm_campaign FROM ya_ads)
SELECT * FROM p WHERE NOT EXISTS (
  SELECT 1 FROM a WHERE a.campaign_date = p.visit_day AND a.utm_source = p.utm_source
    AND a.utm_medium = p.utm_medium AND a.utm_campaign = p.utm_campaign)
"""


def cross_network_key_collisions(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Days and UTM keys present in both spend tables, with each table's spend."""
    vk = _per_table_daily(vk_ads).withColumnRenamed("total_cost", "vk_cost")
    ya = _per_table_daily(ya_ads).withColumnRenamed("total_cost", "ya_cost")
    return vk.join(ya, ["campaign_date", *UTM_KEY])


CROSS_NETWORK_KEY_COLLISIONS_SQL = """
WITH v AS (SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS vk_cost
           FROM vk_ads GROUP BY 1, 2, 3, 4),
y AS (SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS ya_cost
      FROM ya_ads GROUP BY 1, 2, 3, 4)
SELECT v.campaign_date, v.utm_source, v.utm_medium, v.utm_campaign, CAST(vk_cost AS BIGINT) AS vk_cost,
       CAST(ya_cost AS BIGINT) AS ya_cost
FROM v JOIN y ON v.campaign_date = y.campaign_date AND v.utm_source = y.utm_source
  AND v.utm_medium = y.utm_medium AND v.utm_campaign = y.utm_campaign
"""
