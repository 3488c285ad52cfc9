"""Chat repair and string tiling against all possibilities, and Merkle trees of edited texts.  All texts are invented."""

import hashlib
import itertools

import pytest

from clickcredit.llm import chat, merkle, tiling


def cheapest(roles: tuple, before: int = chat.START) -> int:
    """The least cost over all ways to take the turns."""
    if not roles:
        return chat.ending(before)[0]
    return min(price + cheapest(roles[1:], move[1]) for move, price in chat.MOVES[roles[0]] if move[0] == before)


@pytest.mark.parametrize("cut", [5, 2])
def test_repairs_are_the_cheapest(cut):
    for roles in itertools.product(("system", "user", "assistant", None), repeat=5):
        parts = [list(roles[i:i + cut]) for i in range(0, 5, cut)]
        states = chat.through([chat.costs(p) for p in parts])
        price = chat.ending(states[-1])[0]
        for part, first, last in zip(parts, states, states[1:]):
            price += sum(chat.cost(r, m) for r, m in zip(part, chat.repair(part, first, last)))
        assert price == cheapest(roles)


def test_chats_are_rendered_in_legal_order(spark, monkeypatch):
    turns = [(1, 0, "system", "S"), (1, 1, "user", "a"), (1, 2, "user", "b"), (1, 3, "assistant", "c"), (1, 4, "user", "d")]
    expected = "<|system|>\nS<|end|>\n<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n<|user|>\nd<|end|>\n<|assistant|>\n<|end|>\n"
    for size in (256, 2):
        monkeypatch.setattr(chat, "PART_TURNS", size)
        rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("part").collect()
        assert "".join(r["text"] for r in rows) == expected
        assert (sum(r["n_merged"] for r in rows), sum(r["n_inserted"] for r in rows), sum(r["cost"] for r in rows)) == (1, 1, 4)


def test_reordered_passages_are_caught():
    item = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen"
    words = item.split()
    block = tiling.Benchmark([(7, item), (8, "something else that shares no five words with it")])
    assert block.coverage(f"Before. {item.upper()}! After") == {7: 1.0}
    assert block.coverage(" ".join([*words[8:], "between", *words[:8]])) == {7: 1.0}
    assert block.coverage(" ".join([*words[:6], "changed", *words[7:]])) == {7: 14 / 15}
    assert block.coverage(" ".join(words[:5]) + " and " + " ".join(words[:5])) == {7: 5 / 15}
    assert block.coverage("nothing of the kind") == {}


def test_a_large_benchmark_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(tiling, "BLOCK_WORDS", 5)
    items = [(i, " ".join(f"w{i}x{j}" for j in range(8))) for i in range(4)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, f"text {text} text") for i, text in items] + [(9, "clean")], "doc_id long, text string")
    assert sorted(tuple(r) for r in tiling.contaminated(docs, benchmark).collect()) == [(i, i, 1.0) for i in range(4)]
    assert [r["doc_id"] for r in tiling.without_benchmark(docs, benchmark).collect()] == [9]


def test_benchmark_rows_with_shared_missing_and_repeated_ids(spark):
    texts = ["one two three four five six", "red green blue white black grey", "north south east west up down"]
    benchmark = spark.createDataFrame([(1, texts[0]), (1, texts[1]), (1, texts[1]), (None, texts[2]), (None, texts[2])], "item_id long, text string")
    docs = spark.createDataFrame([*enumerate(texts), (3, "red green blue white black"), (9, "clean text of more than five words")], "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], round(r["coverage"], 3)) for r in tiling.contaminated(docs, benchmark).collect()}
    assert found == {(0, 1, 1.0), (1, 1, 1.0), (2, None, 1.0), (3, 1, 0.833)}
    assert [r["doc_id"] for r in tiling.without_benchmark(docs, benchmark).collect()] == [9]


def test_fingerprints_locate_edits(spark):
    texts = {i: "\n".join(f"Line {i * j} has a sentence of its own. And one more." for j in range(30)) for i in range(5000, 0, -7)}
    rows = {r["doc_id"]: r for r in merkle.compare_with_edits(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1]):
        third = len(texts[i]) // 3
        edited = texts[i][:len(texts[i]) - third] + texts[following][:third]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert min(rows[i]["edited_lines"]) == edited[:len(texts[i]) - third].count("\n") + 1
        assert rows[i]["near_next"] < rows[i]["near_edited"] < 1 and rows[i]["fingerprint"] != rows[i]["edited_fingerprint"]
    same = merkle.compare_with_edits(spark.createDataFrame([(1, "Same."), (2, "Same.")], "doc_id long, text string")).collect()
    assert same[0]["fingerprint"] == same[1]["fingerprint"] and same[0]["near_next"] == 1


def test_short_texts_resemble_their_edits(spark):
    texts = ["A note of some forty characters, no more", "Quite another remark, as short as that one", "twenty-four letters here"]
    rows = merkle.compare_with_edits(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["near_next"] < r["near_edited"] < 1 for r in rows)
