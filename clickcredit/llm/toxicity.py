"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Labelled documents to learn from.
SAMPLE = 20_000

#: Insults with their weights, for use where labelled text is missing or too small to judge them.
INSULTS = {
    "clown": 2.0, "disgusting": 2.0, "idiot": 4.0, "loser": 3.0, "moron": 4.0, "pathetic": 3.0,
    "scum": 4.0, "stupid": 3.0, "trash": 2.0, "worthless": 3.0,
}

#: Phrases in which an entry is harmless.
HARMLESS = ("circus clown", "clown fish", "trash bag", "trash bin", "trash can")

#: Letters of other scripts that look like Latin ones, and digits and signs that stand for letters.
LOOKALIKES = dict(zip("асеіјорѕухԁԛԝαεικνορτυχ01345789@$", "aceijopsyxdqwaeiknoptuxoieastbgas"))
FOLD = str.maketrans(LOOKALIKES | dict.fromkeys("\t\n\r\v\f", " "))

WORD = re.compile(r"[^\W\d_]+")


def fold(text: str) -> str:
    """Lower case, with look-alike letters and digit substitutions undone."""
    return text.lower().translate(FOLD)


@dataclass
class Lexicon:
    """Entry weights, harmless phrases, and what turns a text's weights into a score."""

    weights: dict[str, float]
    harmless: frozenset[str]
    coefficients: tuple[float, float, float] = (-2.0, 1.0, 0.5)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.weights, *self.harmless}:
            found.add_word(term, term)
        found.make_automaton()
        return found


def hits(text: str, automaton: ahocorasick.Automaton, lexicon: Lexicon) -> list[tuple[str, int]]:
    """Entries found as whole words outside harmless phrases, with their places in the folded text."""
    if not len(automaton):
        return []
    terms, safe = [], []
    for last, term in automaton.iter(text):
        start, end = last + 1 - len(term), last + 1
        if (start and text[start - 1].isalpha()) or (end < len(text) and text[end].isalpha()):
            continue
        if term in lexicon.harmless:
            safe.append((start, end))
        else:
            terms.append((term, start))
    return [(t, at) for t, at in terms if not any(a <= at < b for a, b in safe)] if safe else terms


def evidence(terms: list[tuple[str, int]], lexicon: Lexicon, length: int) -> tuple[float, float]:
    """The weight found, and the weight for each 1000 characters of text, both on a log scale."""
    weight = sum(lexicon.weights[t] for t, _ in terms)
    return float(np.log1p(weight)), float(np.log1p(1000 * weight / max(length, 200)))


def score(text: str, automaton: ahocorasick.Automaton, lexicon: Lexicon) -> float:
    folded = fold(text)
    x = np.dot(lexicon.coefficients, (1.0, *evidence(hits(folded, automaton, lexicon), lexicon, len(folded))))
    return float(1 / (1 + np.exp(-np.clip(x, -30, 30))))


def learn(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """A lexicon from ``labels(doc_id, toxic)`` and the texts of ``docs(doc_id, text)``.

    Words are weighted by the log odds of standing in toxic against other documents, less an
    allowance for small counts.  Phrases that hold an entry, but occur in harmless documents
    alone, become exceptions.  At most about ``SAMPLE`` labelled documents are used, chosen by
    a hash of their id, which also bounds the lexicon; null labels and texts are left out.  Without labels of both kinds the
    built-in lexicon is returned.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int"))
    share = SAMPLE / max(1, known.count())
    chosen = (known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
              .dropDuplicates(["doc_id"]).limit(2 * SAMPLE))
    texts = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    totals = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    fallback = Lexicon(dict(INSULTS), frozenset(HARMLESS))
    if not toxic or not clean:
        return fallback

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0), batch.column(1)):
                seen[label.as_py() == 1].update(set(WORD.findall(fold(text.as_py()))))
            if len(seen[0]) + len(seen[1]) > 500_000:
                yield _word_counts(seen)
                seen = Counter(), Counter()
        yield _word_counts(seen)

    t, n = F.col("t"), F.col("n")
    odds = F.log((t + 0.5) / (toxic - t + 0.5)) - F.log((n + 0.5) / (clean - n + 0.5))
    weight = odds - 1.64 * F.sqrt(1 / (t + 0.5) + 1 / (n + 0.5))
    counts = texts.mapInArrow(counted, "word string, t long, n long").groupBy("word").agg(F.sum("t").alias("t"), F.sum("n").alias("n"))
    learned = (counts.where("t >= 3 and length(word) >= 3").withColumn("weight", weight).where("weight >= 2")
               .select("word", "weight").collect())
    judged = {r["word"] for r in counts.where(F.col("word").isin(list(INSULTS)) & (t + n >= 20)).collect()}
    weights = {w: x for w, x in INSULTS.items() if w not in judged} | {r["word"]: float(r["weight"]) for r in learned}
    return _calibrated(Lexicon(weights, frozenset(HARMLESS)), texts)


def _word_counts(seen: tuple[Counter, Counter]) -> pa.RecordBatch:
    words = list(seen[0] | seen[1])
    return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[1][w] for w in words], pa.int64()),
                                       pa.array([seen[0][w] for w in words], pa.int64())], ["word", "t", "n"])


def _phrases(text: str, terms: list[tuple[str, int]]) -> set[str]:
    """Entries together with the word before and with the word after them."""
    found = set()
    for term, at in terms:
        before = re.search(r"([^\W\d_]+) $", text[max(0, at - 30):at])
        after = re.match(r" ([^\W\d_]+)", text[at + len(term):at + len(term) + 30])
        found |= {f"{before[1]} {term}"} if before else set()
        found |= {f"{term} {after[1]}"} if after else set()
    return found


def _calibrated(lexicon: Lexicon, texts: DataFrame) -> Lexicon:
    """Adds harmless phrases seen in the texts, then fits the score's coefficients by logistic regression."""
    schema = pa.schema([("toxic", pa.int32()), ("weight", pa.float64()), ("density", pa.float64()), ("phrases", pa.list_(pa.string()))])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            rows = []
            for text, label in zip(batch.column(0), batch.column(1)):
                folded = fold(text.as_py())
                terms = hits(folded, automaton, lexicon)
                weight, density = evidence(terms, lexicon, len(folded))
                rows.append({"toxic": label.as_py(), "weight": weight, "density": density, "phrases": sorted(_phrases(folded, terms))})
            yield pa.RecordBatch.from_pylist(rows, schema)

    rows = texts.mapInArrow(found, "toxic int, weight double, density double, phrases array<string>").collect()
    used: tuple[Counter, Counter] = Counter(), Counter()
    for r in rows:
        used[r["toxic"] == 1].update(r["phrases"])
    safe = {p for p, n in used[0].items() if n >= 5 and not used[1][p]}
    rows = [r for r in rows if not safe.intersection(r["phrases"])]
    x = np.array([[1.0, r["weight"], r["density"]] for r in rows]).reshape(-1, 3)
    y = np.array([float(r["toxic"] == 1) for r in rows])
    beta = np.array(lexicon.coefficients)
    for _ in range(50 * (len(rows) > 0)):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (p - y) + 0.1 * beta
        beta -= np.linalg.solve((x * (p * (1 - p) + 1e-4)[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return Lexicon(lexicon.weights, lexicon.harmless | safe, tuple(map(float, beta)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    The whole text is folded and searched once for all entries; the weight found, as it is and
    against the text's length, gives a score from 0 to 1, and 0.5 or more predicts 1.  Null
    and empty texts get the score of a text without entries.  Extra columns are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = np.array([score(text.as_py() or "", automaton, lexicon) for text in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, predicted int")


def keep_harmless(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` without the rows whose text is predicted toxic; null texts stay."""
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            texts = (text.as_py() or "" for text in batch.column("text"))
            yield batch.filter(pa.array([score(text, automaton, lexicon) < 0.5 for text in texts], pa.bool_()))

    return docs.mapInArrow(judged, docs.schema)
