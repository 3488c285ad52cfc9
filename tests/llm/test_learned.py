"""Held-out accuracy of the learned operators, and the whole pipeline."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from clickcredit.llm import jobs, toxicity
from tests.conftest import data_root


def test_languages_of_unseen_documents(spark, sf001):
    docs = jobs.read(spark, sf001, "documents").select("doc_id", "lang")
    unseen = jobs.language_labels(spark, sf001).where("held_out").join(docs, "doc_id")
    assert unseen.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_toxicity_of_unseen_documents(spark):
    folder = os.path.join(data_root(), "sf0.1")
    unseen = jobs.toxicity_scores(spark, folder).where("held_out").join(jobs.read(spark, folder, "labels"), "doc_id")
    rates = {r["toxic"]: r["rate"] for r in unseen.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_lookalikes_and_harmless_phrases():
    """Invented sentences with disguised insults."""
    lexicon = toxicity.Lexicon({"idiot": 4.0, "trash": 4.0}, frozenset({"trash can"}))
    found = lambda text: [t for t, _ in toxicity.hits(toxicity.fold(text), lexicon.automaton(), lexicon)]
    assert found("You 1D10T, you іdіоt!") == ["idiot", "idiot"]
    assert found("The trash\ncan is full of idiotic trash") == ["trash"]


def test_pipeline_keeps_clean_documents_in_even_shards(spark, odd):
    result = corpus_pipeline.run(spark, odd)
    rows = result.select("doc_id", "shard").collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) > 700
    assert {r["shard"] for r in rows} == set(range(corpus_pipeline.SHARDS))
