"""Fixed schemas of the input tables and their readers.

Every reader applies an explicit schema, so a file whose column types differ
fails at read time instead of being silently coerced, and only the columns a
query touches are read from Parquet (Catalyst prunes the rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SESSIONS_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.StringType()),
    T.StructField("visit_date", T.TimestampNTZType()),
    T.StructField("landing_page", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("content", T.StringType()),
])

LEADS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("visitor_id", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("learning_format", T.StringType()),
])

LEAD_UPDATES_SCHEMA = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("lead_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("closing_reason", T.StringType()),
    T.StructField("amount", T.LongType()),
])

ADS_SCHEMA = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("campaign_name", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("campaign_date", T.DateType()),
    T.StructField("daily_spent", T.LongType()),
])

LEAD_FORMS_SCHEMA = T.StructType([
    T.StructField("lead_id", T.StringType()),
    T.StructField("form_id", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
])

AD_STATS_SCHEMA = T.StructType([
    T.StructField("ad_id", T.LongType()),
    T.StructField("campaign_date", T.DateType()),
    T.StructField("impressions", T.LongType()),
    T.StructField("clicks", T.LongType()),
])

#: Tables that only some installations deliver.
EXTRA_SCHEMAS = {"lead_forms": LEAD_FORMS_SCHEMA, "vk_ad_stats": AD_STATS_SCHEMA, "ya_ad_stats": AD_STATS_SCHEMA}

SCHEMAS = {
    "sessions": SESSIONS_SCHEMA,
    "leads": LEADS_SCHEMA,
    "lead_updates": LEAD_UPDATES_SCHEMA,
    "vk_ads": ADS_SCHEMA,
    "ya_ads": ADS_SCHEMA,
}

#: Ad tables and the network name each one stands for.
AD_NETWORKS = (("vk_ads", "vk"), ("ya_ads", "yandex"))


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` datasets."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its fixed schema."""
    return spark.read.schema((SCHEMAS | EXTRA_SCHEMAS)[name]).parquet(table_path(folder, name))


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sessions")


def read_leads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "leads")


def read_lead_updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lead_updates")


def read_vk_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vk_ads")


def read_ya_ads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ya_ads")


def stream_path(folder: str, name: str) -> str:
    """A glob that a file stream source can watch for table ``name``.

    File stream sources watch directories; the glob form also accepts a table
    stored as a single Parquet file, and picks up new files of the same name.
    """
    return f"{folder.rstrip('/')}/{name}.parque[t]"
