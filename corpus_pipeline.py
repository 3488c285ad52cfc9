"""The corpus pipeline: from raw documents to balanced shards of a clean, mixed training corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickcredit.llm import jobs, mixing, sharding, simhash, tiling, toxicity
from clickcredit.llm.scratch import stored

SHARDS = 40

#: Column that carries the mixed order to the shards, since tables don't keep the order of their rows.
PLACE = "mix_position"


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from the table of labels, doesn't call toxic."""
    lexicon = toxicity.learn(docs, jobs.read(spark, sf_dir, "labels"))
    return toxicity.keep_harmless(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group within 2 bits of SimHash over 3-word shingles."""
    return simhash.keep_first(docs, width=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return tiling.without_benchmark(docs, jobs.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their place in an order that interleaves the sources in their target weights."""
    return mixing.mix(docs, mixing.softened_weights(docs), position=PLACE)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard and their slot in it; read by slot, each shard is mixed too."""
    return sharding.assign_in_order(docs, sharding.balanced_ring(docs.select("doc_id"), SHARDS), PLACE)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the table of documents; each stage's result is stored before the next reads it."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
