"""Jobs ``(spark, folder)`` that apply the corpus operators to whole tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from clickcredit.llm import (chat, divergence, identifiers, language, merkle, mixing, negatives, packing, repeats, sharding, simhash, tiling,
                             toxicity)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold_of(folds: int) -> Column:
    """The part that a document falls into when ids are dealt to ``folds`` parts by CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint over 3-word shingles and its component within 2 bits."""
    return simhash.near_duplicates(read(spark, folder, "documents"), width=3, radius=2)


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document, from a network fitted on two thirds of the ids.

    ``held_out`` marks the documents that it didn't learn from.
    """
    docs = read(spark, folder, "documents")
    pieces = language.labelled_pieces(docs.where(fold_of(3) != 1))
    net = language.train([t for _, t in pieces], [name for name, _ in pieces]) if pieces else None
    return (language.identify(docs, net)
            .select("doc_id", (fold_of(3) == 1).alias("held_out"), "lang_pred", "score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, from a lexicon learned on four fifths of the labelled ids.

    ``held_out`` marks the documents whose labels it didn't see.
    """
    docs = read(spark, folder, "documents")
    lexicon = toxicity.learn(docs, read(spark, folder, "labels").where(fold_of(5) != 0))
    return (toxicity.score_toxicity(docs, lexicon)
            .select("doc_id", (fold_of(5) == 0).alias("held_out"), "score", "predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's position in a mix whose sources weigh the square root of their size."""
    docs = read(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.softened_weights(docs))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle fingerprints of all texts and of edited versions, with their likeness."""
    return merkle.compare_with_edits(read(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Identifiers in each text: counts of the well-formed ones by kind, a digest of them, and all spans."""
    found = identifiers.find_identifiers(read(spark, folder, "documents"))
    counts = [F.expr(f"size(filter(known, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}")
              for kind in identifiers.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(identifiers.listed("known"), 256).alias("base_sha256"),
                        identifiers.listed("spans").alias("spans"), F.size("spans").cast("long").alias("n_spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item's words in shared stretches."""
    return tiling.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each text without the 200-byte strings that occur more than once, as counts and a digest."""
    return (repeats.remove_repeats(read(spark, folder, "documents"), length=200)
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def balanced_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Each document's shard and slot; shards differ by at most one row."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    ids = docs.select("doc_id")
    return (sharding.with_slots(docs, sharding.balanced_ring(ids, shards))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long"),
                    F.lit(None).cast("int").alias("grown_shard")))


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations with their turns in a legal order, rendered for training."""
    return chat.format_chats(read(spark, folder, "conversations"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words are from those of the other sources of its language, and its most particular ones."""
    return divergence.audit_sources(read(spark, folder, "documents"), least_docs=30, top=50)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of other labels that score nearly as high as the positives of each hundredth row.

    A seventh of the rows get the next label first, which stands in for wrong labels.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector"))
    return negatives.mine_negatives(rows, anchors="id % 100 = 0", positives=5, negatives=5, least_percent=80)


def packed_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents in sequences of 1024 tokens, with a checksum of each piece's ids.

    ``tokenizers`` is a folder with the file ``byte_bpe_50k.json``; by default the environment variable TOKENIZER_DIR names it.
    """
    vocabulary = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")
    pieces = packing.pack_documents(read(spark, folder, "documents"), vocabulary, size=1024, end=0)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
