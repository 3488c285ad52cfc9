"""Distances between sources against plain counting over all documents."""

import random
import re
from collections import Counter

from clickcredit.llm import divergence


def audited(rows, least_docs, top):
    """The whole audit in plain Python, document by document."""
    cut = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups, documents = {}, {}
    for lang, source, text in rows:
        terms = Counter(cut.findall((text or "").translate(lower)))
        groups.setdefault((lang or "", source or ""), Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(terms.keys())
    result = set()
    for lang, seen in documents.items():
        kept = [t for t, n in seen.items() if n >= least_docs]
        counts = {s: c for (l, s), c in groups.items() if l == lang}
        shares = {}
        for name, c in [*counts.items(), (None, sum(counts.values(), Counter()))]:
            total = sum(c[t] for t in kept)
            shares[name] = {t: 1 + 10**9 * (c[t] + 5) // (total + 5 * len(kept)) for t in kept}
        for source, p in ((s, shares[s]) for s in counts):
            pair = [(other, sum(abs(p[t] - shares[other][t]) for t in kept)) for other in counts if other != source]
            term = [(t, p[t] - shares[None][t]) for t in kept if counts[source][t] and p[t] > shares[None][t]]
            for part, items, most in (("pair", pair, None), ("term", term, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                result |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(items[:most], 1)}
    return result


def test_distances_equal_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(divergence, "CELLS", 40)  # several tasks for each language
    rng = random.Random(1)
    # Invented words; those with signs are other chunks with the same terms.
    words = ["the", "The", "the,", "(the)", "ökonom", "Ökonom", "a-a-b", "日本　語", " x", "it's", "\x1cend", "42", "...", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["a", "b", "ä", None, "Z"]),
             rng.choice([" ", "\n", "\t "]).join(rng.choices(words, k=rng.randint(0, 12)))) for _ in range(400)]
    rows += [("en", "empty", None), ("en", "a", "the " * 50_000), ("lonely", "a", "rare words"), ("lonely", None, "12 34")] + [("en", "b", "a copied row")] * 6
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, block int").repartition(5)
    found = [tuple(r) for r in divergence.audit_sources(docs, least_docs=6, top=7).collect()]
    assert len(found) == len(set(found)) and set(found) == audited(rows, 6, 7)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_documents_are_told_apart_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_CHUNKS", 3)
    # "one" is in nine documents by two chunks each, "two" in five by one and in four by another.
    docs = spark.createDataFrame([("en", "a", "one One, two")] * 5 + [("en", "b", "one One, two,")] * 4, "lang string, source string, text string").coalesce(1)
    found = lambda least: {(r["source"], r["term"], r["occurrences"]) for r in divergence.term_counts(docs, least).collect()}
    assert found(9) == {("a", "one", 10), ("b", "one", 8), ("a", "two", 5), ("b", "two", 4)}
    assert found(10) == set()


def test_terms_are_counted_without_joining_the_words_of_all_documents(spark):
    docs = spark.createDataFrame([("en", "a", "one two's")] * 3, "lang string, source string, text string")
    counts = divergence.term_counts(docs, 3)
    assert "Join" not in counts._jdf.queryExecution().toString()
    assert {tuple(r) for r in counts.collect()} == {("en", "a", term, 3, 3) for term in ("one", "two", "s")}
