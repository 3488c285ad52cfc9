"""Ad-spend operators: daily sums per network and UTM key, stacking and attaching them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.functions.expressions import UTM_KEY, day_key


def daily_spend_by_network(ads: Mapping[str, DataFrame], day_as_text: bool = True) -> DataFrame:
    """Per network, day and exact UTM key: the sum of ``daily_spent``.

    ``ads`` maps a network name to its spend export.  Repeated rows count
    again, the sum is null when every value is null, and the networks stay
    apart, so a key present in two networks gives two rows.
    """
    parts = []
    for network, df in ads.items():
        day = day_key("campaign_date") if day_as_text else F.col("campaign_date")
        parts.append(df.groupBy(day.alias("campaign_date"), *UTM_KEY)
                     .agg(F.sum("daily_spent").alias("total_cost"))
                     .select(F.lit(network).alias("network"), "campaign_date", *UTM_KEY, "total_cost"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def attach_spend(facts: DataFrame, spend: DataFrame, day: str = "visit_date",
                 keys: tuple[str, str, str] = UTM_KEY) -> DataFrame:
    """Left-join daily spend sums on day and exact UTM key (nulls never match).

    The spend sums are small next to visits, but grow with the number of ads
    and days, so no broadcast is forced: adaptive execution switches to a
    broadcast join only when the measured size allows it.
    """
    s = spend.select(F.col("campaign_date").alias("_sd"), *[F.col(k).alias(f"_s{i}") for i, k in enumerate(UTM_KEY)],
                     "total_cost")
    cond = (facts[day] == s["_sd"])
    for i, k in enumerate(keys):
        cond = cond & (facts[k] == s[f"_s{i}"])
    return facts.join(s, cond, "left").drop("_sd", "_s0", "_s1", "_s2")


def spend_per_key(ads: DataFrame, prefix: str) -> DataFrame:
    """Per exact UTM key, regardless of date: spend sum and row count of one table."""
    return (ads.groupBy(*UTM_KEY)
            .agg(F.sum("daily_spent").alias(f"{prefix}_sum"), F.count(F.lit(1)).alias(f"{prefix}_n")))


def stacked_ads(ads: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of every spend export, with a ``network`` column."""
    out = None
    for network, df in ads.items():
        part = df.withColumn("network", F.lit(network))
        out = part if out is None else out.unionByName(part)
    return out
