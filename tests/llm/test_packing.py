"""Packed sequences: exact token ids, every piece placed once, and few sequences."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from rackline.llm.packing import ByteLevelEncoder, cut_pieces, pack_documents, plan_sequences

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(TOKENIZER)
    found.encode_special_tokens = True
    return found


def test_ids_equal_the_tokenizers(tokenizer):
    with open(TOKENIZER, encoding="utf-8") as file:
        encoder = ByteLevelEncoder(file.read())
    rng = random.Random(3)
    parts = ["a", "Été", " ", "  ", "\n", "\t", "12", ".", "'s", "漢", "\U0001f389", "　",
             "\x00", "<|endoftext|>"]
    texts = ["", " " * 60_000 + "x", *["".join(rng.choices(parts, k=rng.randint(1, 12)))
                                       for _ in range(2000)]]
    for text in texts:
        assert encoder.encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_a_plan_uses_every_piece_once():
    rng = random.Random(5)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.choice([1, 2, 9, 10**9]) for _ in range(rng.randint(0, 12))}
        used = Counter()
        for lengths, number in plan_sequences(counts, 30):
            assert sum(lengths) <= 30 and number > 0
            for length in lengths:
                used[length] += number
        assert used == counts


@pytest.mark.parametrize("counts, sequences", [
    ({}, 0), ({10: 7}, 7), ({7: 5, 3: 5}, 5), ({6: 4, 2: 8}, 4), ({5: 2, 3: 2, 1: 4}, 2),
    ({5: 1_000_000}, 500_000), ({6: 3, 5: 1, 4: 1, 3: 2}, 4)])
def test_exact_fillings_are_found(counts, sequences):
    assert sum(number for _, number in plan_sequences(counts, 10)) == sequences


def test_only_the_first_of_several_pieces_is_short():
    assert cut_pieces(8, 8) == [(0, 8)]
    assert cut_pieces(17, 8) == [(0, 1), (1, 9), (9, 17)]


def test_packed_documents_give_the_ids_back(spark, tokenizer):
    rng = random.Random(9)
    texts = [None, "", "same text", *["same text"] * 300, "long " * 500,
             *["word " * rng.randint(1, 70) for _ in range(300)]]
    docs = spark.createDataFrame([(None if i == 5 else i, t, 1, 2) for i, t in enumerate(texts)],
                                 "doc_id long, text string, piece int, offset int")
    got = pack_documents(docs.repartition(7), TOKENIZER, end_id=0, size=64).collect()
    sequences, whole = {}, {}
    for r in got:
        assert r.length == len(r.ids) // 4 <= 64
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
    for placed in sequences.values():
        ends = 0
        for offset, length in sorted(placed):
            assert offset == ends
            ends += length
        assert ends <= 64
    for i, text in enumerate(texts):
        pieces = sorted(whole[None if i == 5 else i])
        ids = np.frombuffer(b"".join(p[2] for p in pieces), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert len(sequences) <= 1.02 * sum(r.length for r in got) / 64 + 1


def test_no_documents_need_no_sequence(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER,
                          end_id=0).collect() == []
