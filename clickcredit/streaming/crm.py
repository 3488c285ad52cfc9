"""Streaming jobs over spend exports, leads and the CRM change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickcredit.functions.expressions import SESSION_KEY, UTM_KEY, asc_last, day_key, epoch_micros, first_by_order
from clickcredit.operators.touches import paid_sessions
from clickcredit.plans import crm
from clickcredit.plans.analytics import distinct_leads
from clickcredit.sources import tables as t
from clickcredit.sources.publish import publish
from clickcredit.streaming.runner import read_parts, run_batches, write_batch_part

SPEND_PART = T.StructType([T.StructField("network", T.StringType()), T.StructField("campaign_date", T.StringType()),
                           T.StructField("utm_source", T.StringType()), T.StructField("utm_medium", T.StringType()),
                           T.StructField("utm_campaign", T.StringType()), T.StructField("total_cost", T.LongType())])


def spend_totals_stream(vk: DataFrame, ya: DataFrame, parts: str, checkpoint: str) -> None:
    """Running daily spend per network and exact UTM key as both exports stream in.

    The two streams are unioned with a network column; each micro-batch's
    sums are stored under its batch id, and the totals are their sums.
    """
    rows = (vk.select(F.lit("vk").alias("network"), *t.ADS_SCHEMA.fieldNames())
            .unionByName(ya.select(F.lit("yandex").alias("network"), *t.ADS_SCHEMA.fieldNames())))

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = (batch.groupBy("network", day_key("campaign_date").alias("campaign_date"), *UTM_KEY)
                .agg(F.sum("daily_spent").alias("total_cost")))
        write_batch_part(part, parts, batch_id)

    run_batches(rows, handle, checkpoint)


def spend_totals(spark: SparkSession, parts: str) -> DataFrame:
    """Current totals: the sum of every stored micro-batch sum (null when all were null)."""
    return (read_parts(spark, parts, SPEND_PART).groupBy("network", "campaign_date", *UTM_KEY)
            .agg(F.sum("total_cost").alias("total_cost")))


UPSERT_STORED = T.StructType([*t.LEADS_SCHEMA.fields, T.StructField("updated_at", T.TimestampNTZType()),
                              T.StructField("update_id", T.LongType())])


def seed_leads_table(leads: DataFrame, table: str) -> None:
    """Publish the starting leads table, which the stream never rewrites."""
    publish(crm.as_stored(leads), table)


def lead_status_stream(events: DataFrame, table: str, changes: str, unknown: str, checkpoint: str) -> None:
    """Store the latest event of each lead in a micro-batch of the change feed under the batch id.

    A batch writes as much as it holds, and a replayed batch replaces its own output.
    Events of leads that ``table`` lacks are also set aside in ``unknown``.
    """
    spark = events.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = spark.read.schema(UPSERT_STORED).parquet(table).select("lead_id")
        write_batch_part(batch.join(known, "lead_id", "left_anti"), unknown, batch_id)
        write_batch_part(crm.latest_events(batch), changes, batch_id)

    run_batches(events, handle, checkpoint)


def read_leads_table(spark: SparkSession, table: str, changes: str) -> DataFrame:
    """The starting leads with the latest of all stored events applied."""
    events = read_parts(spark, changes, t.LEAD_UPDATES_SCHEMA).select(*t.LEAD_UPDATES_SCHEMA.fieldNames())
    merged, _ = crm.apply_lead_updates(spark.read.schema(UPSERT_STORED).parquet(table), events)
    return merged.select(*crm.UPSERT_COLUMNS)


CREDITS = T.StructType([T.StructField("lead_id", T.StringType()), T.StructField("visit_date", T.TimestampNTZType()),
                        *[T.StructField(c, T.StringType()) for c in SESSION_KEY]])


def best_click(clicks: DataFrame) -> DataFrame:
    """Per lead its latest click; of several at one instant the one with the smallest tags, nulls last."""
    order = [(epoch_micros("visit_date"), "desc", "last"), *asc_last(*SESSION_KEY)]
    return clicks.groupBy("lead_id").agg(first_by_order(order, ("visit_date", *SESSION_KEY)).alias("_row")).select("lead_id", "_row.*")


def lead_attribution_stream(sessions: DataFrame, leads: DataFrame, store: str, checkpoint: str, days: int = 30) -> None:
    """Credit leads to the last paid click within ``days`` as visits and leads stream in.

    Both streams meet in Spark's join state, in any order and however late.  A micro-batch writes the
    best of its new clicks per lead, and :func:`lead_attribution` takes the best of all, so a
    credit is revised without rereading visits.  They meet by visitor and week: a lead is
    few rows of state, and the visits of a visitor with a large share of them are spread over the weeks.
    """
    week = lambda c: F.floor(F.unix_date(F.to_date(c)) / 7)
    since = F.col("created_at") - F.make_dt_interval(F.lit(days))
    clicks = (paid_sessions(sessions).where("visitor_id is not null and visit_date is not null")
              .select(F.col("visitor_id").alias("_visitor"), week("visit_date").alias("_visit_week"), "visit_date", *SESSION_KEY))
    waiting = (leads.where("visitor_id is not null and created_at is not null")
               .select("lead_id", "visitor_id", "created_at", F.explode(F.sequence(week(since), week("created_at"))).alias("_week")))
    met = waiting.join(clicks, (F.col("visitor_id") == F.col("_visitor")) & (F.col("_week") == F.col("_visit_week"))
                       & (F.col("visit_date") <= F.col("created_at")) & (F.col("visit_date") >= since))
    run_batches(leads, lambda batch, batch_id: write_batch_part(batch, f"{store}/leads", batch_id), f"{checkpoint}/leads")
    run_batches(met.select("lead_id", "visit_date", *SESSION_KEY),
                lambda batch, batch_id: write_batch_part(best_click(batch), f"{store}/credits", batch_id), f"{checkpoint}/credits")


def lead_attribution(spark: SparkSession, store: str) -> DataFrame:
    """All leads so far with the click that each is credited to, if any."""
    leads = distinct_leads(read_parts(spark, f"{store}/leads", t.LEADS_SCHEMA).select(*t.LEADS_SCHEMA.fieldNames()))
    credits = best_click(read_parts(spark, f"{store}/credits", CREDITS))
    return leads.join(credits, "lead_id", "left").select(
        "lead_id", "visitor_id", "created_at", "visit_date", *[F.col(c).alias(f"utm_{c}") for c in SESSION_KEY], "amount", "status_id")
