"""Campaign analytics beyond the core reports: spend views, per-lead attribution,
cohorts, rolling and ranked views, and spend response."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.expressions import (PAID_MEDIA, SESSION_KEY, UTM_KEY, epoch_micros,
                                               reason_or_status, rounded_ratio, status_won, week_start,
                                               whole_days)
from clickcredit.operators.spend import daily_spend_by_network, stacked_ads
from clickcredit.operators.timeline import last_visit_before
from clickcredit.operators.touches import earliest_session, latest_paid_instant, paid_sessions
from clickcredit.plans import reports
from clickcredit.plans.sqlsnippets import PAID_LIST_SQL, day_text_sql, ratio_sql, whole_days_sql

_WEEK_MICROS = 7 * 86_400_000_000


def _ads(vk_ads: DataFrame, ya_ads: DataFrame) -> dict[str, DataFrame]:
    return {"vk": vk_ads, "yandex": ya_ads}


def distinct_leads(leads: DataFrame) -> DataFrame:
    """One row per lead id (rows sharing a lead id are copies)."""
    return leads.dropDuplicates(["lead_id"])


# --------------------------------------------------------------------------
# Spend views
# --------------------------------------------------------------------------

def daily_spend(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Daily spend per network and exact UTM key, both networks stacked (day as text)."""
    return daily_spend_by_network(_ads(vk_ads, ya_ads))


DAILY_SPEND_SQL = f"""
SELECT 'vk' AS network, {day_text_sql('campaign_date')} AS campaign_date, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) AS total_cost FROM vk_ads GROUP BY 1, 2, 3, 4, 5
UNION ALL
SELECT 'yandex', {day_text_sql('campaign_date')}, utm_source, utm_medium, utm_campaign,
       CAST(sum(daily_spent) AS BIGINT) FROM ya_ads GROUP BY 1, 2, 3, 4, 5
"""


def spend_rollup(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend with subtotals by source, source and medium, full UTM key, and a grand total.

    ``ads_count`` counts distinct (network, ad id) pairs in each group.
    """
    rows = stacked_ads(_ads(vk_ads, ya_ads))
    rolled = rows.rollup(*UTM_KEY).agg(F.sum("daily_spent").alias("total_cost"),
                                       F.count_distinct("network", "ad_id").alias("ads_count"),
                                       F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 7, "total").when(F.col("_gid") == 3, "source")
             .when(F.col("_gid") == 1, "medium").otherwise("campaign"))
    return rolled.select(level.alias("level"), *UTM_KEY, "total_cost", "ads_count")


SPEND_ROLLUP_SQL = """
WITH s AS (
  SELECT 'vk' AS t, ad_id, utm_source, utm_medium, utm_campaign, daily_spent FROM vk_ads
  UNION ALL
  SELECT 'yandex', ad_id, utm_source, utm_medium, utm_campaign, daily_spent FROM ya_ads)
SELECT CASE grouping(utm_source, utm_medium, utm_campaign) WHEN 7 THEN 'total' WHEN 3 THEN 'source'
            WHEN 1 THEN 'medium' ELSE 'campaign' END AS level,
       utm_source, utm_medium, utm_campaign, CAST(sum(daily_spent) AS BIGINT) AS total_cost,
       count(DISTINCT t || ':' || CAST(ad_id AS VARCHAR)) AS ads_count
FROM s GROUP BY ROLLUP (utm_source, utm_medium, utm_campaign)
"""


def campaign_spend_summary(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per network and campaign id: name, first and last day with spend, active days, ads, total spend.

    Exact repeated rows (reloads) count once.
    """
    rows = stacked_ads(_ads(vk_ads, ya_ads)).dropDuplicates()
    spent = F.col("daily_spent") > 0
    return (rows.groupBy("network", "campaign_id")
            .agg(F.min("campaign_name").alias("campaign_name"),
                 F.min(F.when(spent, F.col("campaign_date"))).alias("first_day"),
                 F.max(F.when(spent, F.col("campaign_date"))).alias("last_day"),
                 F.count_distinct(F.when(spent, F.col("campaign_date"))).alias("active_days"),
                 F.count_distinct("ad_id").alias("ads_count"),
                 F.sum("daily_spent").alias("total_cost")))


CAMPAIGN_SPEND_SUMMARY_SQL = """
WITH s AS (
  SELECT DISTINCT * FROM (
    SELECT 'vk' AS network, * FROM vk_ads UNION ALL SELECT 'yandex' AS network, * FROM ya_ads))
SELECT network, campaign_id, min(campaign_name) AS campaign_name,
       min(campaign_date) FILTER (WHERE daily_spent > 0) AS first_day,
       max(campaign_date) FILTER (WHERE daily_spent > 0) AS last_day,
       count(DISTINCT campaign_date) FILTER (WHERE daily_spent > 0) AS active_days,
       count(DISTINCT ad_id) AS ads_count, CAST(sum(daily_spent) AS BIGINT) AS total_cost
FROM s GROUP BY network, campaign_id
"""


def spend_anomalies(vk_ads: DataFrame, ya_ads: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Daily totals more than ``threshold`` population standard deviations from their key's mean."""
    daily = []
    for network, df in _ads(vk_ads, ya_ads).items():
        daily.append(df.where(F.col("daily_spent").isNotNull())
                     .groupBy("campaign_date", *UTM_KEY).agg(F.sum("daily_spent").alias("total_cost"))
                     .withColumn("network", F.lit(network)))
    totals = daily[0].unionByName(daily[1])
    stats = (totals.groupBy("network", *UTM_KEY)
             .agg(F.avg("total_cost").alias("mean_cost"), F.stddev_pop("total_cost").alias("_sd")))
    joined = totals.join(stats, ["network", *UTM_KEY])
    return (joined.where((F.col("_sd") > 0)
                         & (F.abs(F.col("total_cost") - F.col("mean_cost")) > F.lit(threshold) * F.col("_sd")))
            .select("network", "campaign_date", *UTM_KEY, "total_cost", "mean_cost",
                    ((F.col("total_cost") - F.col("mean_cost")) / F.col("_sd")).alias("z")))


SPEND_ANOMALIES_SQL = """
WITH d AS (
  SELECT 'vk' AS network, campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost
  FROM vk_ads WHERE daily_spent IS NOT NULL GROUP BY 1, 2, 3, 4, 5
  UNION ALL
  SELECT 'yandex', campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent)
  FROM ya_ads WHERE daily_spent IS NOT NULL GROUP BY 1, 2, 3, 4, 5),
s AS (SELECT network, utm_source, utm_medium, utm_campaign, avg(total_cost) AS mean_cost,
             stddev_pop(total_cost) AS sd FROM d GROUP BY 1, 2, 3, 4)
SELECT d.network, d.campaign_date, d.utm_source, d.utm_medium, d.utm_campaign,
       CAST(d.total_cost AS BIGINT) AS total_cost, s.mean_cost, (d.total_cost - s.mean_cost) / s.sd AS z
FROM d JOIN s USING (network, utm_source, utm_medium, utm_campaign)
WHERE s.sd > 0 AND abs(d.total_cost - s.mean_cost) > 3 * s.sd
"""


# --------------------------------------------------------------------------
# Visit views
# --------------------------------------------------------------------------

def latest_paid_visit(sessions: DataFrame, media: Sequence[str] = PAID_MEDIA) -> DataFrame:
    """Each visitor's latest paid instant (medium case ignored) with every visit logged then."""
    return latest_paid_instant(sessions, media).select(
        "visitor_id", "visit_date", F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))


FIRST_TOUCH_COLUMNS = ("visit_date", "source", "medium", "campaign", "content", "landing_page")


def first_touch_sessions(sessions: DataFrame) -> DataFrame:
    """One row per visitor id (nulls form one group): the earliest visit with its tags.

    A null time counts as latest; ties by source, medium, campaign, content,
    landing page, nulls last.
    """
    return earliest_session(sessions, ties=FIRST_TOUCH_COLUMNS[1:], payload=FIRST_TOUCH_COLUMNS)


FIRST_TOUCH_SESSIONS_SQL = """
SELECT visitor_id, visit_date, source, medium, campaign, content, landing_page FROM (
  SELECT *, row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date ASC NULLS LAST,
    source ASC NULLS LAST, medium ASC NULLS LAST, campaign ASC NULLS LAST, content ASC NULLS LAST,
    landing_page ASC NULLS LAST) AS rn FROM sessions) WHERE rn = 1
"""


def first_visits(sessions: DataFrame) -> DataFrame:
    """Per non-null visitor id, the earliest non-null visit (ties by source, medium, campaign)."""
    valid = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    return earliest_session(valid.select("visitor_id", "visit_date", *SESSION_KEY))


# --------------------------------------------------------------------------
# Attribution tables
# --------------------------------------------------------------------------

def last_paid_click_mart(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """The full last-paid-click table: one row per visitor id with a paid click."""
    return reports.last_paid_click_table(sessions, leads)


LOOKBACK_COLUMNS = ("lead_id", "visitor_id", "created_at", "visit_date", "utm_source", "utm_medium",
                    "utm_campaign", "amount", "status_id")


def lookback_last_paid_click(sessions: DataFrame, leads: DataFrame, days: int = 30,
                             media: Sequence[str] = PAID_MEDIA) -> DataFrame:
    """Per lead: the visitor's latest paid click within ``days`` days before it.

    Candidates are sessions of the same visitor with an exactly paid medium and
    ``created_at - days <= visit_date <= created_at``; the latest wins, ties by
    source, medium, campaign, nulls last.  Leads without one keep null visit
    columns.  The latest paid click before a lead is carried along the visitor's
    timeline, so clicks are never paired with every later lead.
    """
    lead_rows = distinct_leads(leads).select("lead_id", "visitor_id", "created_at", "amount", "status_id")
    paid = paid_sessions(sessions, media).select("visitor_id", "visit_date", *SESSION_KEY)
    picked = (last_visit_before(paid, lead_rows.select("visitor_id", "lead_id", "created_at"))
              .where(F.col("visit_date") >= F.col("created_at") - F.make_dt_interval(F.lit(days)))
              .select("lead_id", "visit_date", *SESSION_KEY))
    return (lead_rows.join(picked, "lead_id", "left")
            .select("lead_id", "visitor_id", "created_at", "visit_date", F.col("source").alias("utm_source"),
                    F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"),
                    "amount", "status_id"))


LOOKBACK_LAST_PAID_CLICK_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, visitor_id, created_at, amount, status_id FROM leads),
c AS (
  SELECT l.lead_id, s.visit_date, s.source, s.medium, s.campaign,
         row_number() OVER (PARTITION BY l.lead_id ORDER BY s.visit_date DESC, s.source ASC NULLS LAST,
           s.medium ASC NULLS LAST, s.campaign ASC NULLS LAST) AS rn
  FROM l JOIN sessions s ON s.visitor_id = l.visitor_id AND s.medium IN {PAID_LIST_SQL}
   AND s.visit_date <= l.created_at AND s.visit_date >= l.created_at - INTERVAL 30 DAY)
SELECT l.lead_id, l.visitor_id, l.created_at, c.visit_date, c.source AS utm_source, c.medium AS utm_medium,
       c.campaign AS utm_campaign, l.amount, l.status_id
FROM l LEFT JOIN c ON l.lead_id = c.lead_id AND c.rn = 1
"""


# --------------------------------------------------------------------------
# Campaign performance variants
# --------------------------------------------------------------------------

def weekly_campaign_performance(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame,
                                ya_ads: DataFrame) -> DataFrame:
    """Campaign performance per calendar week (Monday start) instead of per day.

    Spend rows of both networks whose day falls in the week and whose key is
    the group's are summed once each.
    """
    rows = reports.campaign_attribution_rows(sessions, leads)
    grouped = (rows.groupBy(week_start("visit_date").alias("week_start"),
                            F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                            F.col("campaign").alias("utm_campaign"))
               .agg(F.count_distinct("visitor_id").alias("visitors_count"),
                    F.count("lead_id").alias("leads_count"),
                    F.count(F.when(reason_or_status(), F.col("lead_id"))).alias("purchases_count"),
                    F.sum("amount").alias("revenue")))
    spend = (stacked_ads(_ads(vk_ads, ya_ads))
             .groupBy(week_start("campaign_date").alias("_w"),
                      *[F.col(k).alias(f"_{k}") for k in UTM_KEY])
             .agg(F.sum("daily_spent").alias("total_cost")))
    cond = grouped["week_start"] == spend["_w"]
    for k in UTM_KEY:
        cond = cond & (grouped[k] == spend[f"_{k}"])
    return grouped.join(spend, cond, "left").select(
        "week_start", *UTM_KEY, "visitors_count", "total_cost", "leads_count", "purchases_count", "revenue")


def spend_reconciliation(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame,
                         ya_ads: DataFrame) -> DataFrame:
    """Per day: total spend, spend that reaches campaign performance rows, and the rest."""
    groups = daily_spend_by_network(_ads(vk_ads, ya_ads))
    reached = (reports.campaign_totals(sessions, leads, vk_ads, ya_ads)
               .select(F.col("visit_date").alias("_d"), *[F.col(k).alias(f"_{k}") for k in UTM_KEY])
               .distinct())
    cond = groups["campaign_date"] == reached["_d"]
    for k in UTM_KEY:
        cond = cond & (groups[k] == reached[f"_{k}"])
    marked = groups.join(reached, cond, "left").withColumn("_hit", F.col("_d").isNotNull())
    cost = F.coalesce(F.col("total_cost"), F.lit(0))
    out = (marked.groupBy(F.to_date("campaign_date").alias("campaign_date"))
           .agg(F.sum(cost).alias("total_spend"), F.sum(F.when(F.col("_hit"), cost).otherwise(0)).alias("attributed_spend")))
    return out.withColumn("unattributed_spend", F.col("total_spend") - F.col("attributed_spend"))


def campaign_roi(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                 days: int = 30) -> DataFrame:
    """Whole-period spend, credited leads, purchases, revenue, cost per lead and ROI per UTM key.

    Leads are credited by :func:`lookback_last_paid_click`; all spend rows
    count, repeats included.
    """
    credit = (lookback_last_paid_click(sessions, leads, days).where(F.col("visit_date").isNotNull())
              .groupBy(*UTM_KEY)
              .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(status_won(), 1)).alias("purchases_count"),
                   F.sum(F.when(status_won(), F.col("amount"))).alias("revenue")))
    spend = (stacked_ads(_ads(vk_ads, ya_ads)).groupBy(*[F.col(k).alias(f"_{k}") for k in UTM_KEY])
             .agg(F.sum("daily_spent").alias("total_cost")))
    cond = None
    for k in UTM_KEY:
        c = credit[k].eqNullSafe(spend[f"_{k}"])
        cond = c if cond is None else cond & c
    joined = credit.join(spend, cond, "full_outer")
    out = joined.select(*[F.coalesce(F.col(k), F.col(f"_{k}")).alias(k) for k in UTM_KEY], "total_cost",
                        F.coalesce("leads_count", F.lit(0)).alias("leads_count"),
                        F.coalesce("purchases_count", F.lit(0)).alias("purchases_count"), "revenue")
    return out.withColumns({
        "cpl": rounded_ratio("total_cost", "leads_count"),
        "roi": rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", factor=100),
    })


CAMPAIGN_ROI_SQL = f"""
WITH c AS (
  SELECT utm_source, utm_medium, utm_campaign, count(*) AS leads_count,
         count(*) FILTER (WHERE status_id = 142) AS purchases_count,
         sum(CASE WHEN status_id = 142 THEN amount END) AS revenue
  FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) x WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT utm_source, utm_medium, utm_campaign, sum(daily_spent) AS total_cost
      FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1, 2, 3),
j AS (
  SELECT coalesce(c.utm_source, s.utm_source) AS utm_source, coalesce(c.utm_medium, s.utm_medium) AS utm_medium,
         coalesce(c.utm_campaign, s.utm_campaign) AS utm_campaign, s.total_cost,
         coalesce(c.leads_count, 0) AS leads_count, coalesce(c.purchases_count, 0) AS purchases_count, c.revenue
  FROM c FULL OUTER JOIN s ON c.utm_source IS NOT DISTINCT FROM s.utm_source
    AND c.utm_medium IS NOT DISTINCT FROM s.utm_medium AND c.utm_campaign IS NOT DISTINCT FROM s.utm_campaign)
SELECT utm_source, utm_medium, utm_campaign, CAST(total_cost AS BIGINT) AS total_cost, leads_count,
       purchases_count, CAST(revenue AS BIGINT) AS revenue, {ratio_sql('total_cost', 'leads_count')} AS cpl,
       {ratio_sql('revenue - total_cost', 'total_cost', factor=100)} AS roi
FROM j
"""


def _channel(c: str) -> F.Column:
    """A medium as one channel: trimmed and lower case, so ``CPC`` and `` cpc`` are ``cpc``."""
    return F.lower(F.trim(F.col(c)))


def channel_roi(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                days: int = 30) -> DataFrame:
    """Whole-period spend, credited leads, purchases, revenue, cost per lead and ROI per channel.

    The per-medium counterpart of :func:`campaign_roi`: leads are credited by
    :func:`lookback_last_paid_click`, every spend row of both networks counts
    once, and both sides are summed per medium before they meet, so neither
    cost nor revenue is repeated by the join (unlike the undated network join
    of ``channel_cost_revenue``).  Medium spellings that differ only by case
    or surrounding spaces form one channel; a null medium is its own row.
    """
    credit = (lookback_last_paid_click(sessions, leads, days).where(F.col("visit_date").isNotNull())
              .groupBy(_channel("utm_medium").alias("utm_medium"))
              .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(status_won(), 1)).alias("purchases_count"),
                   F.sum(F.when(status_won(), F.col("amount"))).alias("revenue")))
    spend = (stacked_ads(_ads(vk_ads, ya_ads)).groupBy(_channel("utm_medium").alias("_medium"))
             .agg(F.sum("daily_spent").alias("total_cost")))
    joined = credit.join(spend, credit["utm_medium"].eqNullSafe(spend["_medium"]), "full_outer")
    out = joined.select(F.coalesce("utm_medium", "_medium").alias("utm_medium"), "total_cost",
                        F.coalesce("leads_count", F.lit(0)).alias("leads_count"),
                        F.coalesce("purchases_count", F.lit(0)).alias("purchases_count"), "revenue")
    return out.withColumns({
        "cpl": rounded_ratio("total_cost", "leads_count"),
        "roi": rounded_ratio(F.col("revenue") - F.col("total_cost"), "total_cost", factor=100),
    })


CHANNEL_ROI_SQL = f"""
WITH c AS (
  SELECT lower(trim(utm_medium)) AS utm_medium, count(*) AS leads_count,
         count(*) FILTER (WHERE status_id = 142) AS purchases_count,
         sum(CASE WHEN status_id = 142 THEN amount END) AS revenue
  FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) x WHERE visit_date IS NOT NULL GROUP BY 1),
s AS (SELECT lower(trim(utm_medium)) AS utm_medium, sum(daily_spent) AS total_cost
      FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1),
j AS (
  SELECT coalesce(c.utm_medium, s.utm_medium) AS utm_medium, s.total_cost,
         coalesce(c.leads_count, 0) AS leads_count, coalesce(c.purchases_count, 0) AS purchases_count, c.revenue
  FROM c FULL OUTER JOIN s ON c.utm_medium IS NOT DISTINCT FROM s.utm_medium)
SELECT utm_medium, CAST(total_cost AS BIGINT) AS total_cost, leads_count, purchases_count,
       CAST(revenue AS BIGINT) AS revenue, {ratio_sql('total_cost', 'leads_count')} AS cpl,
       {ratio_sql('revenue - total_cost', 'total_cost', factor=100)} AS roi
FROM j
"""


def _trailing(df: DataFrame, day: str, value: str, window_days: int) -> DataFrame:
    """Spread each daily value to the ``window_days`` days whose trailing window holds it."""
    return (df.withColumn("day", F.explode(F.sequence(F.col(day), F.date_add(F.col(day), window_days - 1))))
            .groupBy("day", *UTM_KEY).agg(F.sum(value).alias(value)))


def rolling_cost_per_lead(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                          window_days: int = 7) -> DataFrame:
    """Trailing ``window_days`` spend, credited leads and cost per lead per spend key and day.

    Each daily value is spread to the days whose window covers it (an explode
    of ``window_days`` rows per value), so no window function has to order a
    key's whole history; the grid of keys and days is built per key from the
    period bounds, which are scalar subqueries.
    """
    spend_rows = stacked_ads(_ads(vk_ads, ya_ads))
    bounds = spend_rows.agg(F.min("campaign_date").alias("lo"), F.max("campaign_date").alias("hi"))
    keys = spend_rows.select(*UTM_KEY).distinct()
    grid = keys.withColumn("day", F.explode(F.sequence(bounds.select("lo").scalar(), bounds.select("hi").scalar())))
    daily_cost = spend_rows.groupBy("campaign_date", *UTM_KEY).agg(
        F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("cost_7d"))
    credited = (lookback_last_paid_click(sessions, leads).where(F.col("visit_date").isNotNull())
                .groupBy(F.to_date("created_at").alias("lead_day"), *UTM_KEY)
                .agg(F.count(F.lit(1)).alias("leads_7d")))
    cost = _trailing(daily_cost, "campaign_date", "cost_7d", window_days)
    lead_counts = _trailing(credited, "lead_day", "leads_7d", window_days)
    out = (grid.join(cost, ["day", *UTM_KEY], "left").join(lead_counts, ["day", *UTM_KEY], "left")
           .select("day", *UTM_KEY, F.coalesce("cost_7d", F.lit(0)).cast("long").alias("cost_7d"),
                   F.coalesce("leads_7d", F.lit(0)).cast("long").alias("leads_7d")))
    return out.withColumn("cpl_7d", rounded_ratio("cost_7d", "leads_7d"))


ROLLING_COST_PER_LEAD_SQL = f"""
WITH sp AS (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads),
keys AS (SELECT DISTINCT utm_source, utm_medium, utm_campaign FROM sp),
days AS (SELECT CAST(unnest(generate_series((SELECT min(campaign_date) FROM sp),
                                           (SELECT max(campaign_date) FROM sp), INTERVAL 1 DAY)) AS DATE) AS day),
grid AS (SELECT * FROM keys, days),
dc AS (SELECT campaign_date, utm_source, utm_medium, utm_campaign, coalesce(sum(daily_spent), 0) AS c
       FROM sp GROUP BY 1, 2, 3, 4),
cl AS (SELECT CAST(created_at AS DATE) AS d, utm_source, utm_medium, utm_campaign, count(*) AS n
       FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) x WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (
  SELECT g.day, g.utm_source, g.utm_medium, g.utm_campaign,
         (SELECT coalesce(sum(c), 0) FROM dc WHERE dc.utm_source = g.utm_source AND dc.utm_medium = g.utm_medium
            AND dc.utm_campaign = g.utm_campaign AND dc.campaign_date BETWEEN g.day - 6 AND g.day) AS cost_7d,
         (SELECT coalesce(sum(n), 0) FROM cl WHERE cl.utm_source = g.utm_source AND cl.utm_medium = g.utm_medium
            AND cl.utm_campaign = g.utm_campaign AND cl.d BETWEEN g.day - 6 AND g.day) AS leads_7d
  FROM grid g)
SELECT day, utm_source, utm_medium, utm_campaign, CAST(cost_7d AS BIGINT) AS cost_7d,
       CAST(leads_7d AS BIGINT) AS leads_7d, {ratio_sql('cost_7d', 'leads_7d')} AS cpl_7d
FROM r
"""


def spend_response_curve(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                         min_points: int = 5) -> DataFrame:
    """Per UTM key, the power law leads = a * spend^b fitted by least squares on logs.

    Points are days with positive spend (both networks) and credited leads
    (30-day last paid click, by lead day); keys need ``min_points`` points and
    two distinct spend values.
    """
    spend = (stacked_ads(_ads(vk_ads, ya_ads)).groupBy(F.col("campaign_date").alias("day"), *UTM_KEY)
             .agg(F.sum("daily_spent").alias("spend")))
    credited = (lookback_last_paid_click(sessions, leads).where(F.col("visit_date").isNotNull())
                .groupBy(F.to_date("created_at").alias("day"), *UTM_KEY).agg(F.count(F.lit(1)).alias("leads")))
    points = (spend.join(credited, ["day", *UTM_KEY]).where((F.col("spend") > 0) & (F.col("leads") > 0))
              .select(*UTM_KEY, F.log("spend").alias("x"), F.log("leads").alias("y"), "spend"))
    fit = (points.groupBy(*UTM_KEY)
           .agg(F.count(F.lit(1)).alias("points"), F.count_distinct("spend").alias("_spends"),
                F.regr_slope("y", "x").alias("b"), F.regr_intercept("y", "x").alias("_ln_a")))
    return (fit.where((F.col("points") >= min_points) & (F.col("_spends") >= 2))
            .select(*UTM_KEY, "points", F.exp("_ln_a").alias("a"), "b"))


SPEND_RESPONSE_CURVE_SQL = f"""
WITH sp AS (SELECT campaign_date AS day, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spend
            FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1, 2, 3, 4),
cl AS (SELECT CAST(created_at AS DATE) AS day, utm_source, utm_medium, utm_campaign, count(*) AS leads
       FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) x WHERE visit_date IS NOT NULL GROUP BY 1, 2, 3, 4),
p AS (SELECT sp.utm_source, sp.utm_medium, sp.utm_campaign, ln(spend) AS x, ln(leads) AS y, spend
      FROM sp JOIN cl USING (day, utm_source, utm_medium, utm_campaign) WHERE spend > 0 AND leads > 0)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS points, exp(regr_intercept(y, x)) AS a,
       regr_slope(y, x) AS b
FROM p GROUP BY 1, 2, 3 HAVING count(*) >= 5 AND count(DISTINCT spend) >= 2
"""


def mean_daily_spend(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per UTM key, its mean spend over both networks on the days it had any."""
    return (stacked_ads(_ads(vk_ads, ya_ads)).groupBy("campaign_date", *UTM_KEY)
            .agg(F.sum("daily_spent").alias("spend")).where(F.col("spend") > 0)
            .groupBy(*UTM_KEY).agg(F.avg("spend").alias("mean_daily_spend")))


def marginal_cost_per_lead(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame,
                           ya_ads: DataFrame) -> DataFrame:
    """What the next rouble buys per UTM key, from its fitted spend response curve.

    For each key of :func:`spend_response_curve` (leads = a * spend^b), at its
    mean daily spend over the days it had positive spend: predicted daily
    leads a * s^b, average cost per lead s / (a * s^b), and marginal cost per
    lead 1 / (a * b * s^(b - 1)), the spend one more lead takes there.  The
    marginal cost is null when b <= 0 (more spend buys no more leads).  Budget
    moves from keys with a high marginal cost to keys with a low one.
    """
    curves = spend_response_curve(sessions, leads, vk_ads, ya_ads)
    daily = mean_daily_spend(vk_ads, ya_ads)
    s, a, b = F.col("mean_daily_spend"), F.col("a"), F.col("b")
    predicted = a * F.pow(s, b)
    marginal = F.when(b > 0, F.lit(1.0) / (a * b * F.pow(s, b - F.lit(1.0))))
    return (curves.join(daily, list(UTM_KEY))
            .select(*UTM_KEY, "b", "mean_daily_spend", predicted.alias("predicted_daily_leads"),
                    (s / predicted).alias("average_cpl"), marginal.alias("marginal_cpl")))


MARGINAL_COST_PER_LEAD_SQL = f"""
WITH c AS ({SPEND_RESPONSE_CURVE_SQL}),
d AS (SELECT utm_source, utm_medium, utm_campaign, avg(spend) AS mean_daily_spend
      FROM (SELECT campaign_date, utm_source, utm_medium, utm_campaign, sum(daily_spent) AS spend
            FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY 1, 2, 3, 4)
      WHERE spend > 0 GROUP BY 1, 2, 3)
SELECT c.utm_source, c.utm_medium, c.utm_campaign, c.b, d.mean_daily_spend,
       c.a * pow(d.mean_daily_spend, c.b) AS predicted_daily_leads,
       d.mean_daily_spend / (c.a * pow(d.mean_daily_spend, c.b)) AS average_cpl,
       CASE WHEN c.b > 0 THEN 1.0 / (c.a * c.b * pow(d.mean_daily_spend, c.b - 1.0)) END AS marginal_cpl
FROM c JOIN d ON c.utm_source = d.utm_source AND c.utm_medium = d.utm_medium AND c.utm_campaign = d.utm_campaign
"""


# --------------------------------------------------------------------------
# Ranked and running views over the last-paid-click table
# --------------------------------------------------------------------------

def campaign_daily_rank(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """UTM keys ranked within each day by credited revenue (ties share a rank; nulls rank last)."""
    mart = last_paid_click_mart(sessions, leads).where(F.col("visit_date").isNotNull())
    grouped = (mart.groupBy(F.to_date("visit_date").alias("visit_day"), *UTM_KEY)
               .agg(F.count(F.lit(1)).alias("visitors"), F.sum("amount").alias("revenue")))
    w = Window.partitionBy("visit_day").orderBy(F.desc_nulls_last("revenue"))
    return grouped.select("visit_day", *UTM_KEY, "visitors", "revenue", F.rank().over(w).alias("revenue_rank"))


def cumulative_campaign_revenue(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per UTM key and lead day: credited revenue and its running total over the month."""
    mart = last_paid_click_mart(sessions, leads).where(F.col("created_at").isNotNull())
    daily = (mart.groupBy(F.to_date("created_at").alias("lead_day"), *UTM_KEY)
             .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0))).alias("revenue")))
    w = Window.partitionBy(*UTM_KEY).orderBy("lead_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w))


# --------------------------------------------------------------------------
# First-touch funnels
# --------------------------------------------------------------------------

def learning_format_funnel(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads, purchases (status 142), revenue and purchase rate per course format and first-touch medium."""
    first = first_visits(sessions).select("visitor_id", "medium")
    rows = distinct_leads(leads).join(first, "visitor_id", "left")
    won = status_won()
    out = (rows.groupBy("learning_format", "medium")
           .agg(F.count(F.lit(1)).alias("leads_count"), F.count(F.when(won, 1)).alias("purchases_count"),
                F.sum(F.when(won, F.col("amount"))).alias("revenue")))
    return out.withColumn("purchase_rate", rounded_ratio("purchases_count", "leads_count", factor=100))


FIRST_VISIT_SQL = """
SELECT visitor_id, visit_date, source, medium, campaign FROM (
  SELECT visitor_id, visit_date, source, medium, campaign,
         row_number() OVER (PARTITION BY visitor_id ORDER BY visit_date, source ASC NULLS LAST,
           medium ASC NULLS LAST, campaign ASC NULLS LAST) AS rn
  FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL) WHERE rn = 1
"""

LEARNING_FORMAT_FUNNEL_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM leads),
r AS (SELECT l.*, f.medium FROM l LEFT JOIN ({FIRST_VISIT_SQL}) f ON l.visitor_id = f.visitor_id)
SELECT learning_format, medium, count(*) AS leads_count, count(*) FILTER (WHERE status_id = 142) AS purchases_count,
       CAST(sum(CASE WHEN status_id = 142 THEN amount END) AS BIGINT) AS revenue,
       {ratio_sql("count(*) FILTER (WHERE status_id = 142)", "count(*)", factor=100)} AS purchase_rate
FROM r GROUP BY 1, 2
"""

HISTOGRAM_BUCKETS = ((0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 6, "3-6"), (7, 13, "7-13"), (14, 29, "14-29"))


def _bucket(days):
    expr = F.when(F.lit(False), F.lit(None))
    for lo, hi, label in HISTOGRAM_BUCKETS:
        expr = expr.when((days >= lo) & (days <= hi), F.lit(label))
    return expr.otherwise(F.lit("30+"))


def first_touch_leads(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct leads created at or after their visitor's first visit, with that visit's tags."""
    first = first_visits(sessions).withColumnRenamed("visit_date", "first_visit")
    lead_rows = distinct_leads(leads).select("lead_id", "visitor_id", "created_at")
    return (lead_rows.join(first, "visitor_id", "inner")
            .where(F.col("created_at") >= F.col("first_visit")))


def time_to_lead_histogram(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads per first-touch medium and bucket of whole days from the first visit."""
    rows = first_touch_leads(sessions, leads)
    return (rows.groupBy("medium", _bucket(whole_days("first_visit", "created_at")).alias("bucket"))
            .agg(F.count(F.lit(1)).alias("leads_count")))


TIME_TO_LEAD_HISTOGRAM_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, visitor_id, created_at FROM leads),
p AS (SELECT f.medium, {whole_days_sql('f.visit_date', 'l.created_at')} AS days
      FROM l JOIN ({FIRST_VISIT_SQL}) f ON l.visitor_id = f.visitor_id WHERE l.created_at >= f.visit_date)
SELECT medium, CASE WHEN days = 0 THEN '0' WHEN days = 1 THEN '1' WHEN days = 2 THEN '2'
                    WHEN days <= 6 THEN '3-6' WHEN days <= 13 THEN '7-13' WHEN days <= 29 THEN '14-29'
                    ELSE '30+' END AS bucket, count(*) AS leads_count
FROM p GROUP BY 1, 2
"""


def visitor_cohort_conversion(sessions: DataFrame, leads: DataFrame, weeks: int = 5) -> DataFrame:
    """Weekly first-visit cohorts with the cumulative share converted by each following week.

    A visitor converts in week w when a lead of theirs falls in
    ``[first, first + 7 (w + 1) days)``; only each visitor's earliest
    qualifying lead matters, so the join reduces to one row per visitor.
    """
    valid = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    first = valid.groupBy("visitor_id").agg(F.min("visit_date").alias("first"))
    lead_rows = leads.select(F.col("visitor_id").alias("_lv"), "created_at")
    cond = (first["visitor_id"] == lead_rows["_lv"]) & (lead_rows["created_at"] >= first["first"])
    earliest = (first.join(lead_rows, cond, "left")
                .groupBy("visitor_id", "first").agg(F.min("created_at").alias("_lead")))
    week_of = F.floor((epoch_micros("_lead") - epoch_micros("first")) / F.lit(_WEEK_MICROS))
    cohorts = (earliest.withColumn("_w", week_of)
               .groupBy(week_start("first").alias("cohort_week"))
               .agg(F.count(F.lit(1)).alias("cohort_size"),
                    *[F.count(F.when(F.col("_w") <= w, 1)).alias(f"_c{w}") for w in range(weeks)]))
    stacked = cohorts.select("cohort_week", "cohort_size", F.explode(F.array(*[
        F.struct(F.lit(w).alias("weeks_since"), F.col(f"_c{w}").alias("converted")) for w in range(weeks)])).alias("_x"))
    return stacked.select("cohort_week", "_x.weeks_since", "cohort_size", "_x.converted",
                          rounded_ratio("_x.converted", "cohort_size", factor=100).alias("conversion_rate"))


VISITOR_COHORT_CONVERSION_SQL = f"""
WITH f AS (SELECT visitor_id, min(visit_date) AS first FROM sessions
           WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1),
e AS (SELECT f.visitor_id, f.first, min(l.created_at) AS lead FROM f
      LEFT JOIN leads l ON l.visitor_id = f.visitor_id AND l.created_at >= f.first GROUP BY 1, 2),
w AS (SELECT CAST(date_trunc('week', first) AS DATE) AS cohort_week,
             (epoch_us(lead) - epoch_us(first)) // {_WEEK_MICROS} AS wk FROM e),
g AS (SELECT cohort_week, count(*) AS cohort_size FROM w GROUP BY 1),
ws AS (SELECT unnest(range(0, 5)) AS weeks_since)
SELECT g.cohort_week, CAST(ws.weeks_since AS INTEGER) AS weeks_since, g.cohort_size,
       (SELECT count(*) FROM w WHERE w.cohort_week = g.cohort_week AND w.wk <= ws.weeks_since) AS converted,
       {ratio_sql('(SELECT count(*) FROM w WHERE w.cohort_week = g.cohort_week AND w.wk <= ws.weeks_since)', 'g.cohort_size', factor=100)} AS conversion_rate
FROM g, ws
"""
