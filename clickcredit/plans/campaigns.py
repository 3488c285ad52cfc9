"""Decisions about running campaigns: bids, ad variants, payback, audiences and wasted spend."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.functions.expressions import SESSION_KEY, UTM_KEY, WON_STATUS, epoch_micros, first_by_order, rounded_ratio
from clickcredit.operators.spend import stacked_ads
from clickcredit.plans.analytics import LOOKBACK_LAST_PAID_CLICK_SQL, lookback_last_paid_click
from clickcredit.plans.crm import LEAD_STATUS_UPSERT_SQL, lead_status_upsert
from clickcredit.plans.outcomes import won_deals
from clickcredit.plans.quality import BOT_VISITORS_SQL, bot_visitors
from clickcredit.plans.sqlsnippets import ratio_sql

#: Pipeline status of a lost deal.
LOST_STATUS = 143


def _spend(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend rows of both networks; repeated rows count again."""
    return stacked_ads({"vk": vk_ads, "ya": ya_ads}).select("campaign_date", *UTM_KEY, "daily_spent")


# --------------------------------------------------------------------------
# Bid changes
# --------------------------------------------------------------------------

def bid_change_effects(sessions: DataFrame, leads: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame,
                       days: int = 7, growth: float = 1.5) -> DataFrame:
    """Spend, leads and cost per lead around each day on which a UTM key's spend jumped.

    Spend jumped when that of the ``days`` from a day on is at least ``growth`` times that of the
    ``days`` before it, and no day less than ``days`` away shows a greater growth, or an equal one
    earlier.  Leads count on the day of the paid click that is credited with them.

    Each day's figures are added to the days whose weeks they fall into, so keys need a row
    for each day at most, and no visits are compared with spend.
    """
    spend = _spend(vk_ads, ya_ads)
    first, last = spend.agg(F.min("campaign_date")), spend.agg(F.max("campaign_date"))
    credited = (lookback_last_paid_click(sessions, leads).where("visit_date is not null")
                .groupBy(F.to_date("visit_date").alias("day"), *UTM_KEY).agg(F.count(F.lit(1)).alias("leads")))
    none = F.lit(0).cast("long")
    daily = (spend.groupBy(F.col("campaign_date").alias("day"), *UTM_KEY).agg(F.coalesce(F.sum("daily_spent"), none).alias("spend"))
             .withColumn("leads", none).unionByName(credited.withColumn("spend", none)))

    def around(rows: DataFrame, keys: list[str], values: dict[str, str]) -> DataFrame:
        """Sums over the days before and from ``change_date`` on."""
        shifted = rows.withColumn("_shift", F.explode(F.sequence(F.lit(1 - days), F.lit(days))))
        after = F.col("_shift") <= 0
        return (shifted.groupBy(*keys, F.date_add("day", F.col("_shift")).alias("change_date"))
                .agg(*[F.sum(F.when(side, F.col(value)).otherwise(0)).alias(f"{name}_{when}")
                       for value, name in values.items() for when, side in (("before", ~after), ("after", after))]))

    per_key = (around(daily, list(UTM_KEY), {"spend": "spend", "leads": "leads"})
               .where((F.date_add("change_date", -days) >= first.scalar()) & (F.date_add("change_date", days - 1) <= last.scalar()))
               .where("spend_before > 0").withColumn("_growth", F.col("spend_after") / F.col("spend_before")))
    order = Window.partitionBy(*UTM_KEY).orderBy(F.unix_date("change_date"))
    best, earlier = (F.max("_growth").over(order.rangeBetween(1 - days, end)) for end in (days - 1, -1))
    jumps = (per_key.withColumns({"_best": best, "_earlier": earlier})
             .where((F.col("_growth") >= growth) & (F.col("_growth") == F.col("_best"))
                    & F.coalesce(F.col("_earlier") < F.col("_growth"), F.lit(True))))
    total = around(credited, [], {"leads": "all"})
    other = lambda when: (F.coalesce(f"all_{when}", none) - F.col(f"leads_{when}")).alias(f"other_leads_{when}")
    return jumps.join(total, "change_date", "left").select(
        *UTM_KEY, "change_date", "spend_before", "spend_after", "leads_before", "leads_after", other("before"), other("after"),
        rounded_ratio("spend_before", "leads_before").alias("cpl_before"), rounded_ratio("spend_after", "leads_after").alias("cpl_after"))


BID_CHANGE_EFFECTS_SQL = f"""
WITH a AS (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads),
b AS (SELECT min(campaign_date) AS lo, max(campaign_date) AS hi FROM a),
d AS (SELECT CAST(unnest(generate_series(lo + 7, hi - 6, INTERVAL 1 DAY)) AS DATE) AS d FROM b),
k AS (SELECT DISTINCT utm_source, utm_medium, utm_campaign FROM a),
c AS (SELECT utm_source, utm_medium, utm_campaign, CAST(visit_date AS DATE) AS day
      FROM ({LOOKBACK_LAST_PAID_CLICK_SQL}) x WHERE visit_date IS NOT NULL),
s AS (SELECT k.*, d.d, coalesce(sum(daily_spent) FILTER (WHERE campaign_date < d.d), 0) AS before,
             coalesce(sum(daily_spent) FILTER (WHERE campaign_date >= d.d), 0) AS after
      FROM k CROSS JOIN d JOIN a ON a.utm_source = k.utm_source AND a.utm_medium = k.utm_medium
       AND a.utm_campaign = k.utm_campaign AND campaign_date BETWEEN d.d - 7 AND d.d + 6 GROUP BY ALL),
g AS (SELECT *, after / before AS growth FROM s WHERE before > 0),
j AS (SELECT * FROM g WHERE growth >= 1.5 AND NOT EXISTS (
        SELECT 1 FROM g o WHERE o.utm_source = g.utm_source AND o.utm_medium = g.utm_medium AND o.utm_campaign = g.utm_campaign
           AND abs(o.d - g.d) BETWEEN 1 AND 6 AND (o.growth > g.growth OR (o.growth = g.growth AND o.d < g.d)))),
n AS (SELECT j.*,
        (SELECT count(*) FROM c WHERE c.day BETWEEN j.d - 7 AND j.d - 1) AS all_before,
        (SELECT count(*) FROM c WHERE c.day BETWEEN j.d AND j.d + 6) AS all_after,
        (SELECT count(*) FROM c WHERE c.day BETWEEN j.d - 7 AND j.d - 1 AND c.utm_source = j.utm_source
            AND c.utm_medium = j.utm_medium AND c.utm_campaign = j.utm_campaign) AS own_before,
        (SELECT count(*) FROM c WHERE c.day BETWEEN j.d AND j.d + 6 AND c.utm_source = j.utm_source
            AND c.utm_medium = j.utm_medium AND c.utm_campaign = j.utm_campaign) AS own_after FROM j)
SELECT utm_source, utm_medium, utm_campaign, d AS change_date, before AS spend_before, after AS spend_after,
       own_before AS leads_before, own_after AS leads_after, all_before - own_before AS other_leads_before,
       all_after - own_after AS other_leads_after, {ratio_sql("before", "own_before")} AS cpl_before,
       {ratio_sql("after", "own_after")} AS cpl_after
FROM n
"""


# --------------------------------------------------------------------------
# Ad variants
# --------------------------------------------------------------------------

def ad_variant_test(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Conversion of each ad variant, with its z-score against the campaign's other variants.

    A visitor belongs to the variant of their first visit in the campaign, and is converted by
    any lead from then on.
    """
    visits = sessions.where("visitor_id is not null and visit_date is not null and campaign is not null and content is not null")
    last_lead = leads.where("visitor_id is not null").groupBy("visitor_id").agg(F.max("created_at").alias("_lead"))
    firsts = (visits.groupBy("visitor_id", *SESSION_KEY).agg(F.min(F.struct("visit_date", "content")).alias("_first"))
              .join(last_lead, "visitor_id", "left"))
    converted = F.count(F.when(F.col("_lead") >= F.col("_first.visit_date"), 1))
    variants = (firsts.groupBy(*SESSION_KEY, F.col("_first.content").alias("utm_content"))
                .agg(F.count(F.lit(1)).alias("visitors_count"), converted.alias("converted_count")))
    campaign = Window.partitionBy(*SESSION_KEY)
    n1, x1, n, x = (F.col(c) for c in ("visitors_count", "converted_count", "_n", "_x"))
    n2, x2, share = n - n1, x - x1, x / n
    tested = (n2 > 0) & (x > 0) & (x < n)
    score = F.when(tested, (x1 / n1 - x2 / n2) / F.sqrt(share * (1 - share) * (1 / n1 + 1 / n2)))
    return (variants.withColumns({"_n": F.sum("visitors_count").over(campaign), "_x": F.sum("converted_count").over(campaign)})
            .select(*[F.col(c).alias(f"utm_{c}") for c in SESSION_KEY], "utm_content", "visitors_count", "converted_count",
                    rounded_ratio("converted_count", "visitors_count", factor=100).alias("lcr"), F.round(score, 4).alias("z_score")))


AD_VARIANT_TEST_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY visitor_id, source, medium, campaign ORDER BY visit_date, content) AS rn
  FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL AND campaign IS NOT NULL AND content IS NOT NULL),
v AS (SELECT source, medium, campaign, content, count(*) AS n,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM leads l WHERE l.visitor_id = f.visitor_id AND l.created_at >= f.visit_date)) AS x
      FROM f WHERE rn = 1 GROUP BY ALL),
o AS (SELECT v.*, coalesce(sum(w.n), 0) AS n2, coalesce(sum(w.x), 0) AS x2
      FROM v LEFT JOIN v w ON w.source = v.source AND w.medium IS NOT DISTINCT FROM v.medium AND w.campaign = v.campaign
       AND w.content <> v.content GROUP BY ALL),
p AS (SELECT *, (x + x2) / (n + n2) AS p FROM o)
SELECT source AS utm_source, medium AS utm_medium, campaign AS utm_campaign, content AS utm_content, n AS visitors_count,
       x AS converted_count, {ratio_sql("x", "n", 100)} AS lcr,
       CASE WHEN n2 > 0 AND p > 0 AND p < 1 THEN round((x / n - x2 / n2) / sqrt(p * (1 - p) * (1 / n + 1 / n2)), 4) END AS z_score
FROM p
"""


# --------------------------------------------------------------------------
# Payback
# --------------------------------------------------------------------------

def campaign_payback(sessions: DataFrame, leads: DataFrame, lead_updates: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """The day by which sales from a UTM key's clicks had covered its whole spend, if they have.

    A sale counts on the day on which the deal was first won, for its amount then.
    """
    cost = (_spend(vk_ads, ya_ads).groupBy(*UTM_KEY)
            .agg(F.min(F.when(F.col("daily_spent") > 0, F.col("campaign_date"))).alias("first_spend_date"),
                 F.sum("daily_spent").alias("total_cost")).where("total_cost > 0"))
    sold = won_deals(leads, lead_updates).select("lead_id", "won_at", "won_amount")
    clicks = lookback_last_paid_click(sessions, leads).where("visit_date is not null").select("lead_id", "visit_date", *UTM_KEY)
    sales = (clicks.join(sold, "lead_id").groupBy(*UTM_KEY, F.to_date("visit_date").alias("_clicked"), F.to_date("won_at").alias("_day"))
             .agg(F.sum("won_amount").alias("_amount")))
    daily = (cost.join(sales, list(UTM_KEY)).where("_clicked >= first_spend_date")
             .groupBy(*UTM_KEY, "total_cost", "_day").agg(F.sum("_amount").alias("_amount")))
    so_far = F.sum("_amount").over(Window.partitionBy(*UTM_KEY).orderBy("_day"))
    paid = (daily.withColumn("_so_far", so_far).groupBy(*UTM_KEY)
            .agg(F.sum("_amount").alias("revenue"), F.min(F.when(F.col("_so_far") >= F.col("total_cost"), F.col("_day"))).alias("payback_date")))
    return cost.join(paid, list(UTM_KEY), "left").select(
        *UTM_KEY, "first_spend_date", "total_cost", "revenue", "payback_date",
        F.date_diff("payback_date", "first_spend_date").alias("payback_days"))


_SOLD_SQL = """
SELECT l.lead_id, l.visitor_id, arg_min(u.updated_at, (u.updated_at, -u.update_id)) AS won_at,
       arg_min({'a': u.amount}, (u.updated_at, -u.update_id)).a AS won_amount
FROM (SELECT DISTINCT lead_id, visitor_id, created_at FROM leads) l
JOIN lead_updates u ON u.lead_id = l.lead_id AND u.status_id = 142 AND u.updated_at >= l.created_at GROUP BY 1, 2
"""

CAMPAIGN_PAYBACK_SQL = f"""
WITH a AS (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads),
c AS (SELECT utm_source, utm_medium, utm_campaign, min(campaign_date) FILTER (WHERE daily_spent > 0) AS first_spend_date,
             CAST(sum(daily_spent) AS BIGINT) AS total_cost FROM a GROUP BY 1, 2, 3 HAVING sum(daily_spent) > 0),
s AS (SELECT c.utm_source, c.utm_medium, c.utm_campaign, c.total_cost, CAST(w.won_at AS DATE) AS day, w.won_amount
      FROM c JOIN ({LOOKBACK_LAST_PAID_CLICK_SQL}) x ON x.utm_source = c.utm_source AND x.utm_medium = c.utm_medium
       AND x.utm_campaign = c.utm_campaign AND x.visit_date >= c.first_spend_date JOIN ({_SOLD_SQL}) w ON w.lead_id = x.lead_id),
r AS (SELECT *, sum(coalesce(won_amount, 0)) OVER (PARTITION BY utm_source, utm_medium, utm_campaign ORDER BY day) AS so_far FROM s),
p AS (SELECT utm_source, utm_medium, utm_campaign, sum(won_amount) AS revenue, min(day) FILTER (WHERE so_far >= total_cost) AS payback_date
      FROM r GROUP BY 1, 2, 3)
SELECT c.utm_source, c.utm_medium, c.utm_campaign, first_spend_date, total_cost, revenue, payback_date,
       payback_date - first_spend_date AS payback_days
FROM c LEFT JOIN p ON p.utm_source = c.utm_source AND p.utm_medium = c.utm_medium AND p.utm_campaign = c.utm_campaign
"""


# --------------------------------------------------------------------------
# Audiences
# --------------------------------------------------------------------------

def retargeting_audiences(sessions: DataFrame, leads: DataFrame, lead_updates: DataFrame) -> DataFrame:
    """Each visitor's audience by the latest state of their leads, with their last visit and its page.

    Customers have a won lead, ``open_lead`` one still being worked on, ``lost_lead`` only lost ones.
    """
    status = F.col("status_id")
    rank = F.when(status == WON_STATUS, 3).when(status != LOST_STATUS, 2).otherwise(1)
    states = (lead_status_upsert(leads, lead_updates).where("visitor_id is not null")
              .groupBy("visitor_id").agg(F.max(rank).alias("_state")))
    page = F.regexp_replace("landing_page", r"(?s)[?#].*", "")
    last = (sessions.where("visitor_id is not null and visit_date is not null")
            .select("visitor_id", F.col("visit_date").alias("last_visit"), page.alias("last_page"))
            .groupBy("visitor_id").agg(first_by_order([(epoch_micros("last_visit"), "desc", "last"), ("last_page", "asc", "last")],
                                                      ("last_visit", "last_page")).alias("_last")))
    audience = F.element_at(F.array(*map(F.lit, ("no_lead", "lost_lead", "open_lead", "customer"))), F.coalesce("_state", F.lit(0)) + 1)
    return last.join(states, "visitor_id", "left").select("visitor_id", audience.alias("audience"), "_last.*")


RETARGETING_AUDIENCES_SQL = f"""
WITH l AS (SELECT visitor_id, bool_or(status_id = 142) AS won, bool_or(status_id <> 143) AS open
           FROM ({LEAD_STATUS_UPSERT_SQL}) u GROUP BY 1),
s AS (SELECT visitor_id, visit_date, regexp_replace(landing_page, '[?#].*', '', 's') AS page,
             max(visit_date) OVER (PARTITION BY visitor_id) AS last_visit
      FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL),
v AS (SELECT visitor_id, last_visit, min(page) AS last_page FROM s WHERE visit_date = last_visit GROUP BY 1, 2)
SELECT v.visitor_id, CASE WHEN l.visitor_id IS NULL THEN 'no_lead' WHEN won THEN 'customer' WHEN open THEN 'open_lead'
                          ELSE 'lost_lead' END AS audience, last_visit, last_page
FROM v LEFT JOIN l ON l.visitor_id = v.visitor_id
"""


# --------------------------------------------------------------------------
# Spend on people already known
# --------------------------------------------------------------------------

def spend_on_known_leads(sessions: DataFrame, leads: DataFrame, lead_updates: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Per UTM key: visits and spend, and what of them went to people with an earlier lead or purchase.

    A day's spend is shared equally among the key's visits of that day.  Crawlers' visits are left out.
    """
    # A visitor here has a hundredth of all visits at least, so there are a hundred of them at most.
    crawlers = F.broadcast(bot_visitors(sessions).select("visitor_id"))
    visits = (sessions.where("visitor_id is not null and visit_date is not null").join(crawlers, "visitor_id", "left_anti").distinct())
    known = (leads.where("visitor_id is not null").groupBy("visitor_id").agg(F.min("created_at").alias("_lead"))
             .join(won_deals(leads, lead_updates).groupBy("visitor_id").agg(F.min("won_at").alias("_won")), "visitor_id", "left"))
    before = lambda moment: F.count(F.when(F.col(moment) < F.col("visit_date"), 1))
    daily = (visits.join(known, "visitor_id", "left")
             .groupBy(F.to_date("visit_date").alias("campaign_date"), *[F.col(c).alias(f"utm_{c}") for c in SESSION_KEY])
             .agg(F.count(F.lit(1)).alias("_visits"), before("_lead").alias("_known"), before("_won").alias("_customer")))
    spend = _spend(vk_ads, ya_ads).groupBy("campaign_date", *UTM_KEY).agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("_cost"))
    part = lambda count: F.sum(F.col("_cost") * F.col(count) / F.col("_visits"))
    return daily.join(spend, ["campaign_date", *UTM_KEY]).groupBy(*UTM_KEY).agg(
        F.sum("_visits").alias("visits_count"), F.sum("_cost").alias("total_cost"), F.sum("_known").alias("known_visits"),
        part("_known").alias("known_cost"), F.sum("_customer").alias("customer_visits"), part("_customer").alias("customer_cost"))


SPEND_ON_KNOWN_LEADS_SQL = f"""
WITH v AS (SELECT DISTINCT * FROM sessions WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
             AND visitor_id NOT IN (SELECT visitor_id FROM ({BOT_VISITORS_SQL}) b)),
a AS (SELECT campaign_date, utm_source, utm_medium, utm_campaign, coalesce(sum(daily_spent), 0) AS cost
      FROM (SELECT * FROM vk_ads UNION ALL SELECT * FROM ya_ads) GROUP BY ALL),
m AS (SELECT v.*, a.*, cost / count(*) OVER (PARTITION BY campaign_date, utm_source, utm_medium, utm_campaign) AS share,
             EXISTS (SELECT 1 FROM leads l WHERE l.visitor_id = v.visitor_id AND l.created_at < v.visit_date) AS known,
             EXISTS (SELECT 1 FROM ({_SOLD_SQL}) w WHERE w.visitor_id = v.visitor_id AND w.won_at < v.visit_date) AS customer
      FROM v JOIN a ON a.campaign_date = CAST(v.visit_date AS DATE) AND a.utm_source = v.source AND a.utm_medium = v.medium
       AND a.utm_campaign = v.campaign)
SELECT utm_source, utm_medium, utm_campaign, count(*) AS visits_count, CAST(round(sum(share)) AS BIGINT) AS total_cost,
       count(*) FILTER (WHERE known) AS known_visits, coalesce(sum(share) FILTER (WHERE known), 0) AS known_cost,
       count(*) FILTER (WHERE customer) AS customer_visits, coalesce(sum(share) FILTER (WHERE customer), 0) AS customer_cost
FROM m GROUP BY 1, 2, 3
"""
