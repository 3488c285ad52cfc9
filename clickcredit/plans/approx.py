"""Approximate dashboard views and reproducible visitor sampling.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna sketches (``percentile_approx``); both are partial
aggregates merged across partitions, so they take one pass and fixed memory
per group however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.expressions import hours_between
from clickcredit.plans.analytics import first_touch_leads

#: Relative standard deviation of the per-day distinct-visitor sketch (0.25%, 2^18
#: registers).  Day-and-medium groups are few (days times media), so the larger
#: buffer is affordable, and at this precision a 5% miss is a 20-sigma event for
#: large groups while small groups stay within linear counting's exact range.
DAILY_RSD = 0.0025
#: Relative standard deviation of the per-UTM-key sketch (1%): keys are many, and
#: only the largest ones are reported.
DISTINCT_RSD = 0.01
#: Quantile sketch accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(sessions: DataFrame, rsd: float = DAILY_RSD) -> DataFrame:
    """Exact visits and estimated distinct visitors per day and medium."""
    valid = sessions.where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    return (valid.groupBy(F.to_date("visit_date").alias("visit_day"), F.col("medium").alias("utm_medium"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate")))


def approx_time_to_lead_quantiles(sessions: DataFrame, leads: DataFrame,
                                  accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile hours from first visit to lead per first-touch medium."""
    rows = first_touch_leads(sessions, leads).withColumn("hours", hours_between("first_visit", "created_at"))
    q = F.percentile_approx("hours", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("medium").agg(F.count(F.lit(1)).alias("leads_count"), q.alias("_q"))
            .select("medium", "leads_count", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"),
                    F.col("_q")[2].alias("p99_hours")))


def approx_top_campaigns(sessions: DataFrame, k: int = 10, rsd: float = DISTINCT_RSD) -> DataFrame:
    """The ``k`` UTM keys with the most (estimated) distinct visitors, in one aggregation pass."""
    return (sessions.where(F.col("visitor_id").isNotNull())
            .groupBy(F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                     F.col("campaign").alias("utm_campaign"))
            .agg(F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate"))
            .orderBy(F.desc("visitors_estimate"), F.asc_nulls_last("utm_source"), F.asc_nulls_last("utm_medium"),
                     F.asc_nulls_last("utm_campaign"))
            .limit(k))


#: Sample membership: a visitor is in when the hash of its id modulo this falls below the rate.
SAMPLE_MODULUS = 1_000_000


def in_sample(visitor_id: str | F.Column = "visitor_id", fraction: float = 0.01, seed: int = 0) -> F.Column:
    """Whether a visitor id belongs to the sample: a function of the id (and seed) alone."""
    v = F.col(visitor_id) if isinstance(visitor_id, str) else visitor_id
    h = F.pmod(F.xxhash64(v, F.lit(seed)), F.lit(SAMPLE_MODULUS))
    return v.isNotNull() & (h < F.lit(int(round(fraction * SAMPLE_MODULUS))))


def visitor_sample(sessions: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Every visit of a reproducible ``fraction`` of visitors, whole histories kept.

    Membership hashes the visitor id, so it is the same in every run, table
    and partition layout, and needs no shuffle.
    """
    return sessions.where(in_sample("visitor_id", fraction, seed))
