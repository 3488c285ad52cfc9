"""Packed sequences hold every id once, in order, without padding, at even costs."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickcredit.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text(encoding="utf-8")


def test_texts_get_the_ids_of_the_plain_tokenizer(vocabulary):
    plain = Tokenizer.from_str(vocabulary)
    plain.encode_special_tokens = True
    encode, rng = packing.encoder(vocabulary), random.Random(3)
    signs = [" ", "  ", "\n", "\t", "a", "Word", "é", "12", "'s", "'", ".", " ", "　", "\x1c", "᠎", "\x85", "<|endoftext|>", "\U0001f600", "́"]
    for _ in range(5000):
        text = "".join(rng.choices(signs, k=rng.randint(0, 9)))
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_tasks_of_one_process_share_what_was_encoded(vocabulary):
    assert packing.encoder(vocabulary) is packing.encoder(vocabulary)


def test_every_document_comes_back_from_its_pieces(spark, vocabulary):
    # Invented rows: none, one and many words, a repeated row, a row without an id.
    texts = [(1, None), (2, ""), (3, "one"), (4, "long words and numbers 12345 " * 900), (5, "copy"), (5, "copy"), (None, "no id"), (6, "x" * 30_000)]
    texts += [(i, f"document number {i} " * (i % 90)) for i in range(10, 400)]
    docs = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, start string").repartition(3)
    rows = packing.pack_documents(docs, vocabulary, size=256, end=0).collect()
    tokenizer = Tokenizer.from_str(vocabulary)

    sequences = {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] > 0
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    lengths = []
    for pieces in sequences.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        lengths.append(sum(n for _, n in pieces))
    assert max(lengths) <= 256 and all(n & (n - 1) == 0 for n in lengths)

    found = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        found.setdefault(r["doc_id"], []).append(r)
    for doc, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [np.frombuffer(r["ids"], "<u4").tolist() for r in found[doc]]
        assert {r["doc_tokens"] for r in found[doc]} == {len(ids)}
        if doc == 5:
            assert pieces == [ids, ids]
        else:
            assert sum(pieces, []) == ids
            assert [r["start"] for r in found[doc]] == [sum(map(len, pieces[:i])) for i in range(len(pieces))]
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0


def test_costs_are_even_and_each_sequence_adds_a_cut_at_most():
    rng = random.Random(5)
    lengths = [min(1023, int(rng.lognormvariate(5, 1)) + 1) for _ in range(3000)]
    pieces = packing.pack(lengths, 1024)
    assert sum(n for _, _, n, _, _ in pieces) == sum(lengths)
    costs = {}
    for item, _, n, sequence, _ in pieces:
        costs[sequence] = costs.get(sequence, 0) + packing.cost(n)
    whole = [costs[s] for s in range(sum(lengths) // 1024)]
    in_order = [0.0] * (len(whole) + 1)
    filled = 0
    for n in lengths:
        in_order[min(filled // 1024, len(whole))] += packing.cost(n)
        filled += n
    assert np.std(whole) < np.std(in_order[:-1]) / 2
    assert sum(start > 0 for _, start, _, _, _ in pieces) <= len(costs)
