"""Nightly refresh: ingest the day's exports, merge the CRM feed, rebuild the reports in order.

Each step writes its output below the refresh folder and is recorded in a
ledger only after it finished, so a rerun of the same refresh folder skips
finished steps and redoes the one that failed.  Reports are built from the
clean tables (repeats collapsed, invalid rows quarantined).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.plans import analytics, crm, reports
from clickcredit.session import exists, new_id
from clickcredit.sources import ingest
from clickcredit.sources import tables as t
from clickcredit.sources.publish import publish, write_csv_report


def _done(spark: SparkSession, ledger: str) -> set[str]:
    if not exists(spark, ledger):
        return set()
    return {r["step"] for r in spark.read.parquet(ledger).select("step").distinct().collect()}


def nightly_refresh(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Run (or resume) the refresh of the exports in ``folder`` into ``out``; one row per step."""
    ledger = f"{out}/_ledger"
    tables = {
        "sessions": f"{out}/clean/sessions", "leads": f"{out}/clean/leads",
        "spend": f"{out}/clean/ad_spend", "leads_current": f"{out}/clean/leads_current",
    }

    def clean_sessions() -> DataFrame:
        return spark.read.parquet(tables["sessions"]).drop("visit_day")

    def current_leads() -> DataFrame:
        return spark.read.parquet(tables["leads_current"]).select(*ingest.LEAD_COLUMNS)

    def spend(network: str) -> DataFrame:
        return (spark.read.parquet(tables["spend"]).where(F.col("network") == network)
                .select(*ingest.AD_COLUMNS))

    def upsert() -> None:
        merged, unknown = crm.apply_lead_updates(crm.as_stored(spark.read.parquet(tables["leads"])),
                                                 t.read_lead_updates(spark, folder))
        publish(unknown, f"{out}/quarantine/unknown_lead_events")
        publish(merged, tables["leads_current"])

    def four():
        return clean_sessions(), current_leads(), spend("vk"), spend("yandex")

    def report(name: str, build: Callable[[], DataFrame]) -> tuple[str, Callable[[], object], str]:
        path = f"{out}/reports/{name}"
        return name, lambda: publish(build(), path), path

    steps: list[tuple[str, Callable[[], object], str]] = [
        ("ingest_sessions", lambda: ingest.ingest_sessions(spark, t.table_path(folder, "sessions"), tables["sessions"],
                                                           f"{out}/quarantine/sessions"), tables["sessions"]),
        ("ingest_leads", lambda: ingest.ingest_leads(spark, t.table_path(folder, "leads"), tables["leads"],
                                                     f"{out}/quarantine/leads"), tables["leads"]),
        ("ingest_ad_spend", lambda: ingest.ingest_ad_spend(spark, t.table_path(folder, "vk_ads"),
                                                           t.table_path(folder, "ya_ads"), tables["spend"],
                                                           f"{out}/quarantine/ad_spend"), tables["spend"]),
        ("lead_status_upsert", upsert, tables["leads_current"]),
        ("last_paid_click_mart", lambda: publish(analytics.last_paid_click_mart(clean_sessions(), current_leads()),
                                                 f"{out}/reports/last_paid_click_mart"),
         f"{out}/reports/last_paid_click_mart"),
        ("last_paid_click_csv", lambda: write_csv_report(reports.last_paid_click(clean_sessions(), current_leads()),
                                                         f"{out}/reports/last_paid_click_csv"),
         f"{out}/reports/last_paid_click_csv"),
        ("campaign_performance_csv", lambda: write_csv_report(reports.campaign_performance(*four()),
                                                              f"{out}/reports/campaign_performance_csv"),
         f"{out}/reports/campaign_performance_csv"),
        *[report(name, build) for name, build in (
            ("unit_economics", lambda: reports.unit_economics(*four())),
            ("daily_channel_funnel", lambda: reports.daily_channel_funnel(clean_sessions(), current_leads())),
            ("overall_conversion", lambda: reports.overall_conversion(clean_sessions(), current_leads())),
            ("channel_cost_revenue", lambda: reports.channel_cost_revenue(*four())),
            ("first_touch_ltv", lambda: reports.first_touch_ltv(clean_sessions(), current_leads())),
            ("visit_lead_timeline", lambda: reports.visit_lead_timeline(clean_sessions(), current_leads())),
            ("lead_close_p90", lambda: reports.lead_close_p90(clean_sessions(), current_leads())),
            ("paid_source_summary", lambda: reports.paid_source_summary(*four())))],
    ]
    done = _done(spark, ledger)
    status = []
    for name, run, path in steps:
        if name in done:
            status.append((name, "skipped", path))
            continue
        run()
        spark.createDataFrame([(name, new_id())], "step string, run string").write.mode("append").parquet(ledger)
        status.append((name, "done", path))
    return spark.createDataFrame(status, "step string, status string, output string")
