"""Every corpus operator on null, empty, long and repeated rows, extra columns and empty tables."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from clickcredit.llm import chat, identifiers, language, merkle, mixing, repeats, sharding, simhash, tiling, toxicity

SCHEMA = ("doc_id long, text string, lang string, source string, key string, bits string, spans string, shard string, "
          "position string, count string, tree string, known string")

#: Invented rows: the last three share an id and a text.
ROWS = [
    (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", None), (4, "one", None, "a"),
    (5, "long text with words. " * 20_000, "en", "a"), (-6, "é\U0001f600 ünï 12\n" * 30, "de", "b"),
    (None, "a row without an id", "en", "b"), (None, None, None, None),
    (7, "a stupid copy of the same text", "en", "b"), (7, "a stupid copy of the same text", "en", "b"), (7, "a stupid copy of the same text", "en", "b"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, *["x"] * 8) for row in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, None), (None, "an item without an id takes part"), (2, "short"), (3, "a stupid copy of the same text")],
                                 "item_id long, text string")


LABELS = "doc_id long, toxic int"

OPERATORS = {
    "mix": lambda d, i: mixing.mix(d, mixing.softened_weights(d)),
    "language": lambda d, i: language.identify(d, language.train(["the cat", "der Hund"], ["en", "de"], epochs=1)),
    "no language": lambda d, i: language.identify(d, None),
    "fingerprints": lambda d, i: merkle.compare_with_edits(d),
    "identifiers": lambda d, i: identifiers.find_identifiers(d),
    "near duplicates": lambda d, i: simhash.near_duplicates(d),
    "toxicity": lambda d, i: toxicity.score_toxicity(d, toxicity.learn(d, d.sparkSession.createDataFrame(
        [(7, 1), (2, 0), (3, None), (None, 1)], LABELS))),
    "repeats": lambda d, i: repeats.remove_repeats(d, 200),
    "slots": lambda d, i: sharding.with_slots(d, sharding.balanced_ring(d, 3)),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_is_returned_once(docs, items, name):
    result = OPERATORS[name](docs, items)
    key = F.coalesce("doc_id", F.lit(0))
    assert sorted(r[0] for r in result.select(key).collect()) == sorted(row[0] or 0 for row in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_an_empty_table_gives_an_empty_result(docs, items, name):
    assert OPERATORS[name](docs.limit(0), items).count() == 0


def test_filters_keep_rows_without_text_or_id(docs, items):
    ids = lambda df: sorted(str(r[0]) for r in df.select("doc_id").collect())
    clean = ["-6", "1", "2", "3", "4", "5", "None", "None"]
    lexicon = toxicity.learn(docs, docs.sparkSession.createDataFrame([], LABELS))
    assert ids(toxicity.keep_harmless(docs, lexicon)) == clean
    assert ids(tiling.without_benchmark(docs, items)) == clean
    assert {r[0] for r in tiling.contaminated(docs, items).select("doc_id").collect()} == {7}
    # Texts without words have one fingerprint, so one of them stands for all; of repeated rows one stays.
    assert ids(simhash.keep_first(docs)) == ["-6", "1", "4", "5", "7", "None"]
    assert simhash.keep_first(docs).columns == docs.columns


def test_chats_with_odd_turns(spark):
    turns = spark.createDataFrame([(1, None, None, None, "x"), (1, 1, "robot", "beep", "x"), (1, 1, "robot", "beep", "x"), (None, 3, "user", "hi", "x"),
                                   (2, 10**12, "assistant", "late", "x"), (2, -5, "system", "", "x")],
                                  "conv_id long, turn long, role string, text string, part string")
    found = chat.format_chats(turns)
    rows = {r["conv_id"]: r for r in found.where("conv_id is null or conv_id = 1").collect()}
    assert rows[1]["n_turns"] == 2 and rows[1]["text"].startswith("<|user|>\n")
    assert rows[None]["text"] == "<|user|>\nhi<|end|>\n<|assistant|>\n<|end|>\n"
    parts = found.where("conv_id = 2").orderBy("part").collect()
    # Giving the system's turn to the user costs less than adding a turn between the two.
    assert "".join(r["text"] for r in parts) == "<|user|>\n<|end|>\n<|assistant|>\nlate<|end|>\n"
    assert chat.format_chats(turns.limit(0)).count() == 0


def test_columns_named_like_inner_ones_come_through(spark):
    # Columns that documents bring along keep their values, whatever they are called.
    names = ["_key", "_row", "row", "doc", "_doc", "_name", "_id", "_stretch", "_shard", "_cell", "_rank", "_start", "_due", "bits"]
    docs = spark.createDataFrame([(i, f"text number {i} of some", "a", *names) for i in range(20)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    ring = sharding.balanced_ring(docs, 3)
    for result in (mixing.mix(docs, mixing.softened_weights(docs)), simhash.keep_first(docs, radius=0), sharding.with_slots(docs, ring),
                   sharding.assign_in_order(mixing.mix(docs, {"a": 1.0}), ring, "position")):
        assert {tuple(r) for r in result.select(*names).collect()} == {tuple(names)}


def test_every_language_is_learned_however_many_there_are(spark):
    # Invented languages, one of them with most documents.
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('some words of number ', id) as text", "concat('l', if(id < 3000, 0, id % 60)) as lang")
    pieces = language.labelled_pieces(docs)
    assert len({name for name, _ in pieces}) == 60 and len(pieces) <= 2 * language.SAMPLE


def test_fingerprints_with_ids_over_the_whole_range(spark):
    ids = [-2**63, -5, 0, 7, 2**63 - 1]
    docs = spark.createDataFrame([(i, f"{i}".rjust(30, "x")) for i in ids], "doc_id long, text string")
    found = {r["doc_id"]: r["edited_sha256"] for r in merkle.compare_with_edits(docs).collect()}
    texts = {i: f"{i}".rjust(30, "x") for i in ids}
    assert found == {i: hashlib.sha256((texts[i][:20] + texts[ids[n - 1]][:10]).encode()).hexdigest() for n, i in enumerate(ids)}


def test_texts_that_share_an_id(spark):
    shared = "".join(f"{i * i} " for i in range(60))
    docs = spark.createDataFrame([(1, shared + "a"), (1, "b" * 10), (2, "c" + shared), (None, "d" * 5), (None, "e" * 6)], "doc_id long, text string")
    found = {(r["n_bytes"], r["n_removed"], bytes(r["kept"])) for r in repeats.remove_repeats(docs, 100).collect()}
    size = len(shared)
    assert found == {(size + 1, size, b"a"), (10, 0, b"b" * 10), (size + 1, size, b"c"), (5, 0, b"d" * 5), (6, 0, b"e" * 6)}


def test_turns_without_numbers_are_cut_into_parts(spark):
    # Invented turns of one conversation without an id, all without a number.
    rows = [(None, None, ("user", "assistant")[i % 2], f"{i:04d}") for i in range(1000)]
    found = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert sum(r["n_turns"] for r in found) == 1000 and max(r["n_turns"] for r in found) == chat.PART_TURNS
    text = "".join(r["text"] for r in sorted(found, key=lambda r: r["part"]))
    assert re.findall(r"\d{4}", text) == [text for *_, text in sorted(rows, key=lambda r: r[2:])]


def test_short_benchmark_items_are_held_as_a_whole(spark):
    items = spark.createDataFrame([(1, "Forty-two, exactly!"), (2, "lonely")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "it was forty two exactly"), (2, "forty and two exactly"), (3, "lonely")], "doc_id long, text string")
    assert {tuple(r) for r in tiling.contaminated(docs, items).collect()} == {(1, 1, 1.0), (3, 2, 1.0)}


def test_many_identifiers_beside_others(spark):
    # Invented numbers beside addresses, more than are placed together.
    text = " ".join(f"KD-{i:07d}-x 10.0.{i % 256}.1" for i in range(1000))
    found = identifiers.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["spans"]
    assert [text[s["start"]:s["end"]] for s in found if s["kind"] == "ip"] == [w for w in text.split() if w.startswith("10.")]
