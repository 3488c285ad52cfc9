"""Ingestion of raw exports into clean tables, with quarantine of invalid rows.

Each ``split_*`` function returns ``(clean, quarantine)`` DataFrames; the
``ingest_*`` functions read with the fixed schemas (a type mismatch fails the
read), write both outputs, and publish the clean table in one step, so a run
that stops midway leaves the previous table in place and a rerun gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.session import exists, new_id
from clickcredit.sources import tables as t
from clickcredit.sources.publish import publish

SESSION_COLUMNS = [f.name for f in t.SESSIONS_SCHEMA.fields]
LEAD_COLUMNS = [f.name for f in t.LEADS_SCHEMA.fields]
AD_COLUMNS = [f.name for f in t.ADS_SCHEMA.fields]


def _reason(checks: list[tuple]) -> F.Column:
    """Comma-joined names of the failed checks, or null for a valid row."""
    parts = [F.when(bad, F.lit(label)) for bad, label in checks]
    joined = F.concat_ws(", ", *parts)
    return F.when(joined == "", F.lit(None)).otherwise(joined)


def split_sessions(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid visits (visitor id and time set), exact repeats collapsed, plus ``visit_day``; and the rest."""
    reason = _reason([(F.col("visitor_id").isNull(), "null visitor_id"),
                      (F.col("visit_date").isNull(), "null visit_date")])
    marked = raw.select(*SESSION_COLUMNS).withColumn("reason", reason)
    clean = (marked.where(F.col("reason").isNull()).drop("reason").distinct()
             .withColumn("visit_day", F.to_date("visit_date")))
    return clean, marked.where(F.col("reason").isNotNull())


def split_leads(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per valid lead id (lead id and creation time set), values as read; and the rest."""
    reason = _reason([(F.col("lead_id").isNull(), "null lead_id"),
                      (F.col("created_at").isNull(), "null created_at")])
    marked = raw.select(*LEAD_COLUMNS).withColumn("reason", reason)
    clean = marked.where(F.col("reason").isNull()).drop("reason").dropDuplicates(["lead_id"])
    return clean, marked.where(F.col("reason").isNotNull())


def split_ad_spend(vk_ads: DataFrame, ya_ads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both spend exports as one table with ``network``; one row per network, ad and day; and the rest.

    ``network`` comes from the export a row was read from, whatever its
    ``utm_source`` says.  Rows with a null or negative spend are quarantined.
    """
    rows = (vk_ads.select(F.lit("vk").alias("network"), *AD_COLUMNS)
            .unionByName(ya_ads.select(F.lit("yandex").alias("network"), *AD_COLUMNS)))
    reason = _reason([(F.col("daily_spent").isNull(), "null daily_spent"),
                      (F.col("daily_spent") < 0, "negative daily_spent")])
    marked = rows.withColumn("reason", reason)
    clean = (marked.where(F.col("reason").isNull()).drop("reason")
             .dropDuplicates(["network", "ad_id", "campaign_date"]))
    return clean, marked.where(F.col("reason").isNotNull())


def _write_pair(clean: DataFrame, bad: DataFrame, target: str, quarantine: str,
                partition_by: list[str] | None) -> str:
    publish(bad, quarantine)
    return publish(clean, target, partition_by=partition_by)


def ingest_sessions(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load raw visit files into the clean visits table, partitioned by ``visit_day``."""
    clean, bad = split_sessions(spark.read.schema(t.SESSIONS_SCHEMA).parquet(source))
    _write_pair(clean, bad, target, quarantine, ["visit_day"])
    return read_clean_sessions(spark, target)


def read_clean_sessions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(target).select(*SESSION_COLUMNS, "visit_day")


def ingest_leads(spark: SparkSession, source: str, target: str, quarantine: str) -> DataFrame:
    """Load the CRM lead export into the clean leads table (one row per lead id)."""
    clean, bad = split_leads(spark.read.schema(t.LEADS_SCHEMA).parquet(source))
    _write_pair(clean, bad, target, quarantine, None)
    return spark.read.parquet(target).select(*LEAD_COLUMNS)


def ingest_ad_spend(spark: SparkSession, vk_source: str, ya_source: str, target: str,
                    quarantine: str) -> DataFrame:
    """Load both networks' spend exports into one spend table partitioned by ``campaign_date``."""
    clean, bad = split_ad_spend(spark.read.schema(t.ADS_SCHEMA).parquet(vk_source),
                                spark.read.schema(t.ADS_SCHEMA).parquet(ya_source))
    _write_pair(clean, bad, target, quarantine, ["campaign_date"])
    return spark.read.parquet(target).select("network", *AD_COLUMNS)


# --------------------------------------------------------------------------
# Day-by-day loading of visits
# --------------------------------------------------------------------------

NULL_BATCH = "no-date"


def batch_key(day) -> str:
    return NULL_BATCH if day is None else day.isoformat()


def session_batches(raw: DataFrame) -> list[str]:
    """Names of the daily batches in ``raw``: one per calendar day, plus one for null times.

    Only the distinct days reach the driver.
    """
    days = raw.select(F.to_date("visit_date").alias("d")).distinct().collect()
    return sorted(batch_key(r["d"]) for r in days)


def loaded_batches(spark: SparkSession, ledger: str) -> set[str]:
    if not exists(spark, ledger):
        return set()
    return {r["batch"] for r in spark.read.parquet(ledger).select("batch").distinct().collect()}


def load_session_batch(spark: SparkSession, raw: DataFrame, batch: str, target: str, quarantine: str,
                       ledger: str) -> None:
    """Load one daily batch into the visits table, replacing whatever that batch wrote before.

    The day's partition is replaced by a dynamic partition overwrite, which
    Spark commits as a whole, so a half-loaded batch is rewritten on rerun and
    never duplicated.  Quarantined rows go to the batch's own folder.  The
    batch is recorded in the ledger only after both writes succeed.
    """
    rows = (raw.where(F.col("visit_date").isNull()) if batch == NULL_BATCH
            else raw.where(F.to_date("visit_date") == F.lit(batch).cast("date")))
    clean, bad = split_sessions(rows)
    (clean.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("visit_day").parquet(target))
    bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch}")
    (spark.createDataFrame([(batch, new_id())], "batch string, run string")
     .write.mode("append").parquet(ledger))


def sessions_incremental_load(spark: SparkSession, raw: DataFrame, target: str, quarantine: str,
                              ledger: str, batches: list[str] | None = None) -> DataFrame:
    """Load every batch not yet in the ledger (or the given ``batches``), one after another."""
    done = loaded_batches(spark, ledger)
    todo = batches if batches is not None else [b for b in session_batches(raw) if b not in done]
    for batch in todo:
        load_session_batch(spark, raw, batch, target, quarantine, ledger)
    return read_clean_sessions(spark, target)


INGEST_SESSIONS_SQL = """
SELECT DISTINCT *, CAST(visit_date AS DATE) AS visit_day FROM sessions
WHERE visitor_id IS NOT NULL AND visit_date IS NOT NULL
"""

INGEST_LEADS_SQL = "SELECT DISTINCT * FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL"

INGEST_AD_SPEND_SQL = """
SELECT DISTINCT 'vk' AS network, * FROM vk_ads WHERE daily_spent >= 0
UNION ALL
SELECT DISTINCT 'yandex' AS network, * FROM ya_ads WHERE daily_spent >= 0
"""
