"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

A job reads the tables it needs with their fixed schemas, runs one report or
operator, performs the report's required side effects (CSV export, table
publication) under the cluster's shared folder, and returns the result
DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from clickcredit.plans import analytics, approx, attribution, campaigns, crm, models, outcomes, quality, refresh, reports
from clickcredit.session import exists, run_dir, shared_dir
from clickcredit.sources import ingest
from clickcredit.sources import tables as t
from clickcredit.sources.publish import finish_publishing, publish, read_csv_report, write_csv_report
from clickcredit.streaming import crm as stream_crm
from clickcredit.streaming import runner, visits

#: Schema of the last-paid-click table, used to read its CSV export back.
LAST_PAID_CLICK_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()), T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("utm_source", T.StringType()), T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()), T.StructField("lead_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()), T.StructField("status_id", T.IntegerType()),
])

#: Conversions that one upload file holds at most.
UPLOAD_ROWS = 100_000


def _four(spark: SparkSession, folder: str):
    return (t.read_sessions(spark, folder), t.read_leads(spark, folder),
            t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def _small_result(df: DataFrame) -> DataFrame:
    """Materialise a bounded (top-k) result once in the shared checkpoint folder."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def last_paid_click(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 10 last-paid-click rows, also exported as CSV."""
    result = _small_result(reports.last_paid_click(t.read_sessions(spark, folder), t.read_leads(spark, folder)))
    write_csv_report(result, (out or run_dir(spark, "last_paid_click")) + "/csv")
    return result


def campaign_performance(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Top 15 campaign performance rows, also exported as CSV."""
    result = _small_result(reports.campaign_performance(*_four(spark, folder)))
    write_csv_report(result, (out or run_dir(spark, "campaign_performance")) + "/csv")
    return result


def daily_channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_channel_funnel(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def overall_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.overall_conversion(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def channel_cost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_cost_revenue(*_four(spark, folder))


def first_touch_ltv(spark: SparkSession, folder: str) -> DataFrame:
    return reports.first_touch_ltv(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def visit_lead_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reports.visit_lead_timeline(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def paid_source_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.paid_source_summary(*_four(spark, folder))


def unit_economics(spark: SparkSession, folder: str) -> DataFrame:
    return reports.unit_economics(*_four(spark, folder))


def lead_close_p90(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lead_close_p90(t.read_sessions(spark, folder), t.read_leads(spark, folder))


# --- analytics ----------------------------------------------------------------

def daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_spend(t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def spend_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_rollup(t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def campaign_spend_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.campaign_spend_summary(t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def spend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_anomalies(t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def latest_paid_visit(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.latest_paid_visit(t.read_sessions(spark, folder))


def first_touch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.first_touch_sessions(t.read_sessions(spark, folder))


def last_paid_click_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish the full last-paid-click table and return it as published."""
    target = (out or run_dir(spark, "last_paid_click_mart")) + "/table"
    publish(analytics.last_paid_click_mart(t.read_sessions(spark, folder), t.read_leads(spark, folder)), target)
    return spark.read.parquet(target)


def campaign_performance_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publish every campaign performance row (day and UTM key, no top-k) and return it as published."""
    target = (out or run_dir(spark, "campaign_performance_mart")) + "/table"
    publish(reports.campaign_totals(*_four(spark, folder)), target)
    return spark.read.parquet(target)


def report_csv_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Export the full last-paid-click table as CSV and return the files read back."""
    target = (out or run_dir(spark, "report_csv_export")) + "/csv"
    write_csv_report(analytics.last_paid_click_mart(t.read_sessions(spark, folder), t.read_leads(spark, folder)),
                     target)
    return read_csv_report(spark, target, LAST_PAID_CLICK_SCHEMA)


def lookback_last_paid_click(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.lookback_last_paid_click(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def weekly_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.weekly_campaign_performance(*_four(spark, folder))


def spend_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_reconciliation(*_four(spark, folder))


def campaign_roi(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.campaign_roi(*_four(spark, folder))


def channel_roi(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.channel_roi(*_four(spark, folder))


def rolling_cost_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_cost_per_lead(*_four(spark, folder))


def spend_response_curve(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.spend_response_curve(*_four(spark, folder))


def marginal_cost_per_lead(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.marginal_cost_per_lead(*_four(spark, folder))


def campaign_daily_rank(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.campaign_daily_rank(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def cumulative_campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.cumulative_campaign_revenue(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def learning_format_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.learning_format_funnel(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def time_to_lead_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.time_to_lead_histogram(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def visitor_cohort_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.visitor_cohort_conversion(t.read_sessions(spark, folder), t.read_leads(spark, folder))


# --- outcomes of leads ---------------------------------------------------------

def deal_close_p90(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.deal_close_p90(*_two(spark, folder), t.read_lead_updates(spark, folder))


def channel_funnel_by_period(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.channel_funnel_by_period(*_two(spark, folder))


def offline_conversion_upload(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Won deals with the click behind them, also written as CSV files of bounded size to upload to the ad networks."""
    target = (out or run_dir(spark, "offline_conversion_upload")) + "/conversions"
    publish(outcomes.offline_conversions(*_two(spark, folder), t.read_lead_updates(spark, folder)), target)
    result = spark.read.parquet(target)
    write_csv_report(result, target + "_csv", rows_per_file=UPLOAD_ROWS)
    return result


def _with_updates(spark: SparkSession, folder: str):
    return *_two(spark, folder), t.read_lead_updates(spark, folder)


def bid_change_effects(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.bid_change_effects(*_four(spark, folder))


def ad_variant_test(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.ad_variant_test(*_two(spark, folder))


def campaign_payback(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.campaign_payback(*_with_updates(spark, folder), t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def retargeting_audiences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each visitor's audience, also written as one upload list per audience: CSV files of bounded size in a folder of its name."""
    target = (out or run_dir(spark, "retargeting_audiences")) + "/audiences"
    publish(campaigns.retargeting_audiences(*_with_updates(spark, folder)), target)
    result = spark.read.parquet(target)
    write_csv_report(result.select("audience", "visitor_id"), target + "_csv", rows_per_file=UPLOAD_ROWS, partition_by=["audience"])
    return result


def spend_on_known_leads(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.spend_on_known_leads(*_with_updates(spark, folder), t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


def landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.landing_page_conversion(*_two(spark, folder))


def crm_channel_check(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.crm_channel_check(*_two(spark, folder), t.read_table(spark, folder, "lead_forms"))


def revenue_maturity(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.revenue_maturity(t.read_leads(spark, folder), t.read_lead_updates(spark, folder))


def ad_clicks_to_visits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ad delivery beside visits; stats rows without a spend row are set aside in ``unmatched_stats``."""
    delivered, unmatched = zip(*[outcomes.split_ad_stats(t.read_table(spark, folder, f"{n}_ads"), t.read_table(spark, folder, f"{n}_ad_stats"))
                                 for n in ("vk", "ya")])
    publish(unmatched[0].union(unmatched[1]), (out or run_dir(spark, "ad_clicks_to_visits")) + "/unmatched_stats")
    return outcomes.ad_clicks_to_visits(t.read_sessions(spark, folder), delivered[0].union(delivered[1]))


def budget_reallocation(spark: SparkSession, folder: str) -> DataFrame:
    shared_dir(spark)
    return outcomes.budget_reallocation(*_four(spark, folder))


# --- data quality -------------------------------------------------------------

def lead_purchase_flags(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lead_purchase_flags(t.read_leads(spark, folder))


def status_reason_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return quality.status_reason_mismatch(t.read_leads(spark, folder))


def orphan_leads(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_leads(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def leads_before_first_visit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.leads_before_first_visit(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def lead_update_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lead_update_conflicts(t.read_lead_updates(spark, folder))


def visits_per_visitor_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return quality.visits_per_visitor_distribution(t.read_sessions(spark, folder))


def weekday_medium_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return quality.weekday_medium_pivot(t.read_sessions(spark, folder))


def new_vs_returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.new_vs_returning_visitors(t.read_sessions(spark, folder))


def daily_visitors_change(spark: SparkSession, folder: str) -> DataFrame:
    return quality.daily_visitors_change(t.read_sessions(spark, folder))


def bot_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return quality.bot_visitors(t.read_sessions(spark, folder))


def null_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_tag_report(t.read_sessions(spark, folder))


def utm_tag_variants(spark: SparkSession, folder: str) -> DataFrame:
    return quality.utm_tag_variants(t.read_sessions(spark, folder), t.read_vk_ads(spark, folder),
                                    t.read_ya_ads(spark, folder))


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report({name: t.read_table(spark, folder, name) for name in t.SCHEMAS})


def unmatched_spend(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unmatched_spend(t.read_sessions(spark, folder), t.read_vk_ads(spark, folder),
                                   t.read_ya_ads(spark, folder))


def paid_traffic_without_spend(spark: SparkSession, folder: str) -> DataFrame:
    return quality.paid_traffic_without_spend(t.read_sessions(spark, folder), t.read_vk_ads(spark, folder),
                                              t.read_ya_ads(spark, folder))


def cross_network_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cross_network_key_collisions(t.read_vk_ads(spark, folder), t.read_ya_ads(spark, folder))


# --- multi-touch attribution ----------------------------------------------------

def _two(spark: SparkSession, folder: str):
    return t.read_sessions(spark, folder), t.read_leads(spark, folder)


def first_touch_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.first_touch_attribution(*_two(spark, folder))


def last_non_direct_click(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.last_non_direct_click(*_two(spark, folder))


def linear_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.linear_attribution(*_two(spark, folder))


def time_decay_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.time_decay_attribution(*_two(spark, folder))


def position_based_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.position_based_attribution(*_two(spark, folder))


def assisted_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.assisted_conversions(*_two(spark, folder))


def top_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.top_conversion_paths(*_two(spark, folder))


def attribution_model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.attribution_model_comparison(*_two(spark, folder))


def markov_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.markov_attribution(*_two(spark, folder))


def shapley_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return attribution.shapley_attribution(*_two(spark, folder))


# --- ingestion and the CRM feed ---------------------------------------------------

def ingest_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_sessions")
    return ingest.ingest_sessions(spark, t.table_path(folder, "sessions"), out + "/table", out + "/quarantine")


def ingest_leads(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_leads")
    return ingest.ingest_leads(spark, t.table_path(folder, "leads"), out + "/table", out + "/quarantine")


def ingest_ad_spend(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "ingest_ad_spend")
    return ingest.ingest_ad_spend(spark, t.table_path(folder, "vk_ads"), t.table_path(folder, "ya_ads"),
                                  out + "/table", out + "/quarantine")


def sessions_incremental_load(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "sessions_incremental_load")
    return ingest.sessions_incremental_load(spark, t.read_sessions(spark, folder), out + "/table",
                                            out + "/quarantine", out + "/ledger")


def lead_status_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merge the change feed into a stored leads table and return the merged table."""
    out = out or run_dir(spark, "lead_status_upsert")
    stored = ingest.ingest_leads(spark, t.table_path(folder, "leads"), out + "/leads", out + "/quarantine")
    merged, unknown = crm.apply_lead_updates(crm.as_stored(stored), t.read_lead_updates(spark, folder))
    publish(unknown, out + "/unknown_events")
    publish(merged, out + "/leads_current")
    return spark.read.parquet(out + "/leads_current").select(*crm.UPSERT_COLUMNS)


def lead_status_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Build the status history, or bring the one stored in ``out`` up to date with new events."""
    out = out or run_dir(spark, "lead_status_history")
    history, log = out + "/history", out + "/events"
    for table in (history, log):
        finish_publishing(spark, table)
    events = crm.distinct_events(t.read_lead_updates(spark, folder))
    if exists(spark, history) and exists(spark, log):
        # The log is published last: after a stop between the two, its missing events are applied again.
        known = spark.read.parquet(log)
        new = events.join(known, "update_id", "left_anti").select(*known.columns)
        publish(crm.extend_status_history(spark.read.parquet(history), known, new), history)
        publish(known.unionByName(new), log)
    else:
        publish(crm.lead_status_history(events), history)
        publish(events, log)
    return spark.read.parquet(history).select(*crm.HISTORY_COLUMNS)


def nightly_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    return refresh.nightly_refresh(spark, folder, out or run_dir(spark, "nightly_refresh"))


# --- streaming ------------------------------------------------------------------

def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return runner.read_stream(spark, t.stream_path(folder, name), t.SCHEMAS[name])


def streaming_sessions_dedup(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_sessions_dedup")
    visits.dedup_sessions_stream(_stream(spark, folder, "sessions"), out + "/table", out + "/quarantine",
                                 out + "/checkpoint")
    return ingest.read_clean_sessions(spark, out + "/table")


def streaming_daily_visitors(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_daily_visitors")
    visits.daily_visitors_stream(_stream(spark, folder, "sessions"), out + "/parts", out + "/result",
                                 out + "/checkpoint")
    return spark.read.parquet(out + "/result").select("visit_day", "utm_medium", "visits", "visitors")


def streaming_spend_totals(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_spend_totals")
    stream_crm.spend_totals_stream(_stream(spark, folder, "vk_ads"), _stream(spark, folder, "ya_ads"),
                                   out + "/parts", out + "/checkpoint")
    return stream_crm.spend_totals(spark, out + "/parts")


def streaming_lead_attribution(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_lead_attribution")
    stream_crm.lead_attribution_stream(_stream(spark, folder, "sessions"), _stream(spark, folder, "leads"),
                                       out + "/store", out + "/checkpoint")
    return stream_crm.lead_attribution(spark, out + "/store")


def streaming_lead_status_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_lead_status_upsert")
    table, changes = out + "/leads", out + "/changes"
    if not exists(spark, table):
        stream_crm.seed_leads_table(t.read_leads(spark, folder), table)
    stream_crm.lead_status_stream(_stream(spark, folder, "lead_updates"), table, changes, out + "/unknown",
                                  out + "/checkpoint")
    return stream_crm.read_leads_table(spark, table, changes)


def streaming_visit_sessions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_visit_sessions")
    visits.visit_sessions_stream(_stream(spark, folder, "sessions"), out + "/known", out + "/checkpoint")
    return visits.browsing_sessions(spark, out + "/known")


def streaming_bot_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_bot_alerts")
    visits.bot_alerts_stream(_stream(spark, folder, "sessions"), out + "/parts", out + "/alerts", out + "/checkpoint")
    return visits.bot_alert_totals(spark, out + "/parts")


def streaming_windowed_visits(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    out = out or run_dir(spark, "streaming_windowed_visits")
    visits.windowed_visits_stream(_stream(spark, folder, "sessions"), out + "/table", out + "/checkpoint")
    result = spark.read.parquet(out + "/table")
    publish(visits.visits_missed(t.read_sessions(spark, folder), result), out + "/missed")
    return result


# --- approximate views and sampling -------------------------------------------------

def approx_daily_visitors(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_daily_visitors(t.read_sessions(spark, folder))


def approx_time_to_lead_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_time_to_lead_quantiles(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def approx_top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_campaigns(t.read_sessions(spark, folder))


def visitor_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.visitor_sample(t.read_sessions(spark, folder))


# --- models ----------------------------------------------------------------------------

def lead_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.lead_propensity(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.purchase_propensity(t.read_sessions(spark, folder), t.read_leads(spark, folder),
                                      t.read_table(spark, folder, "lead_updates"))


def deal_amount_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.deal_amount_regression(t.read_sessions(spark, folder), t.read_leads(spark, folder),
                                         t.read_table(spark, folder, "lead_updates"))


def daily_leads_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.daily_leads_forecast(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def leads_forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return models.leads_forecast_backtest(t.read_sessions(spark, folder), t.read_leads(spark, folder))


def visitor_channel_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.visitor_channel_clusters(t.read_sessions(spark, folder))
