"""How far the sources of a language differ in the words that they use."""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from clickcredit.llm.scratch import stored

#: A term is a run of ASCII letters and bytes beyond ASCII: this puts A-Z in lower case and spaces in place of all else.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()

#: Counts in a block of documents, one for each different term of a document.
BLOCK_CHUNKS = 1 << 21

#: Probabilities that one task compares at a time.
CELLS = 1 << 21

#: Occurrences that every term has in addition, and the scale of probabilities.
SMOOTHING, SCALE = 5, 1_000_000_000


def block_counts(docs: DataFrame) -> DataFrame:
    """``(lang, term, uses)``: the terms of ``docs(lang, source, text)``, counted in blocks of documents.

    A row stands for a term in a block, and ``uses`` tells in how many of the block's documents each source has it and
    how often.  So a term that every document has costs a row for a block, not one for a document.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        groups: dict[tuple, int] = defaultdict()
        groups.default_factory = groups.__len__
        terms, counts, sizes, owners = array("q"), array("q"), [], []

        def emptied() -> pa.RecordBatch:
            names, sources = zip(*groups)
            langs, lang = np.unique(np.array(names, object), return_inverse=True)
            group = np.repeat(owners, sizes)
            word = lang[group] * len(numbers) + np.frombuffer(terms, np.int64)
            order = np.argsort(word * len(groups) + group, kind="stable")
            word, group = word[order], group[order]
            new_word = np.diff(word, prepend=-1) != 0
            uses = np.flatnonzero(new_word | (np.diff(group, prepend=-1) != 0))
            rows = np.flatnonzero(new_word)
            used = pa.StructArray.from_arrays(
                [pa.array(sources, pa.string()).take(pa.array(group[uses])), pa.array(np.diff(uses, append=len(word))),
                 pa.array(np.add.reduceat(np.frombuffer(counts, np.int64)[order], uses))], ["source", "docs", "times"])
            columns = [pa.array(langs, pa.string()).take(pa.array(word[rows] // len(numbers))),
                       pa.array(list(numbers), pa.binary()).take(pa.array(word[rows] % len(numbers))).cast(pa.string()),
                       pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(uses, rows), len(uses)), pa.int32()), used)]
            return pa.RecordBatch.from_arrays(columns, ["lang", "term", "uses"])

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                found = Counter(text.as_py().translate(LETTERS).split())
                if not found:
                    continue
                terms.extend(map(numbers.__getitem__, found))
                counts.extend(found.values())
                sizes.append(len(found))
                owners.append(groups[lang, source])
                if len(terms) > BLOCK_CHUNKS:
                    yield emptied()
                    numbers.clear()
                    groups.clear()
                    terms, counts, sizes, owners = array("q"), array("q"), [], []
        if sizes:
            yield emptied()

    return docs.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        counted, "lang string, term string, uses array<struct<source: string, docs: long, times: long>>")


def term_counts(docs: DataFrame, least_docs: int) -> DataFrame:
    """``(lang, source, term, occurrences, all)`` of ``docs(lang, source, text)``, for terms in at least ``least_docs`` documents of the language.

    ``all`` counts the term in the whole language.  A document has one source, so a term's documents add up over sources.
    """
    in_lang = Window.partitionBy("lang", "term")
    return (block_counts(docs).select("lang", "term", F.explode("uses").alias("use"))
            .groupBy("lang", "term", "use.source").agg(F.sum("use.times").alias("occurrences"), F.sum("use.docs").alias("docs"))
            .withColumn("all", F.sum("occurrences").over(in_lang)).withColumn("docs", F.sum("docs").over(in_lang))
            .where(F.col("docs") >= least_docs).select("lang", "source", "term", "occurrences", "all"))


def probability(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term, in billionths, in whole numbers of any size."""
    wide = lambda c: c.cast("decimal(20,0)")
    share = F.call_function("div", (wide(count) + SMOOTHING) * F.lit(SCALE), wide(total) + wide(terms) * SMOOTHING)
    return share.cast("long") + 1


def pair_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed differences of each two sources' shares over all terms of a language.

    ``shares`` holds ``(lang, source, term, p)`` for the terms that a source uses, ``groups`` holds ``(lang, source,
    unused, terms)`` with the share of the terms that it doesn't use.  A language's terms are dealt to tasks by
    their hash, few enough for a table of all its sources.
    """
    sizes = groups.groupBy("lang").agg(F.greatest(F.lit(1), F.ceil(F.max("terms") * F.count("*") / CELLS)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("term"), F.col("parts")).cast("int").alias("part")
    known = shares.join(sizes, "lang").select("lang", part, "source", "term", "p")
    every = groups.join(sizes, "lang").select("lang", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                                              "source", F.lit(None).cast("string").alias("term"), F.col("unused").alias("p"))

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        unused = rows[rows.term.isna()].sort_values("source")
        used = rows[rows.term.notna()]
        number, terms = pd.factorize(used.term)
        table = np.repeat(unused.p.to_numpy(np.int64)[:, None], len(terms), axis=1)
        table[pd.Index(unused.source).get_indexer(used.source), number] = used.p
        sources = unused.source.to_numpy()
        sums = [np.abs(table - row).sum(axis=1) for row in table]
        return pd.DataFrame({"lang": rows.lang.iloc[0], "source": np.repeat(sources, len(sources)), "item": np.tile(sources, len(sources)),
                             "value": np.concatenate(sums)}).query("source != item")

    return (known.union(every).groupBy("lang", "part").applyInPandas(compared, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def audit_sources(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets the sources of each language apart.

    Part ``pair`` ranks the other sources of the language by the sum of differences between the two sources'
    shares of all terms.  Part ``term`` holds the ``top`` terms whose share in the source exceeds that in
    the language the most.  A language's terms are those in at least ``least_docs`` of its documents.
    Shares are smoothed and in billionths; ties go by the item's bytes.

    ``docs`` has the columns ``text``, ``lang`` and ``source``, of which nulls are empty strings; others are
    ignored.  Every row is a document, repeated ones too.  Sources without any term are compared
    like others.  An empty table gives no rows.
    """
    read = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    kept = stored(term_counts(read, least_docs), "divergence-terms")

    langs = kept.groupBy("lang", "term").agg(F.first("all").alias("all")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("occurrences").alias("total"))
    none = F.lit(0).cast("long")
    groups = stored(
        read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        .select("lang", "source", *[F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total")]), "divergence-groups")
    unused = F.when(F.col("terms") > 0, probability(none, F.col("total"), F.col("terms"))).otherwise(none)

    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", probability(F.col("occurrences"), F.col("total"), F.col("terms")).alias("p"),
        probability(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q"))
    pairs = pair_distances(shares.select("lang", "source", "term", "p"), groups.select("lang", "source", unused.alias("unused"), "terms"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("rank", F.row_number().over(order)).select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", "rank")
    above = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    return ranked(pairs, "pair").union(ranked(above, "term").where(F.col("rank") <= top))
