"""Corpus jobs against brute force, exact round trips and held-out labels, on small rows.

All texts, addresses and insults here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
import tempfile

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from rackline.llm import byte_bpe, fingerprints, personal, quality, similarity, toxicity
from rackline.llm.components import connected_components
from rackline.llm.decontamination import find_benchmark_text
from rackline.llm.dialogues import rotate_perspectives
from rackline.llm.licenses import scan_licenses
from rackline.llm.token_files import read_token_files, write_token_files

DOC = "doc_id long, text string, words string, start string"     # with clashing names
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


def documents(spark, texts):
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC)


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(7)
    parts = ["a", "B", "Été", " ", "  ", "\n", "\t", "1", "23", ".", ",", "'s", "|",
             "漢", "\U0001f389", "́", "İ", "Σ", "-", "\x1c", "\x00", "the", "!"]
    return [None, "", " ", "\n\n", "x" * 50_000,
            *["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(300)]]


def test_licence_phrases_are_found_everywhere(spark):
    texts = ["", None, "MIT License. The mit-license; mit\nlicense", "É CC-BY 4.0",
             "the gnu general public", "Licensed under the Apache License, Version 2.0",
             "permission is hereby granted, free of charge"]
    got = by_id(scan_licenses(documents(spark, texts)))
    assert [(got[i]["n_words"], got[i]["n_base"], got[i]["first_word"], got[i]["last_word"],
             got[i]["base_labels"], got[i]["labels"]) for i in range(len(texts))] == [
        (0, 0, None, None, "", ""), (0, 0, None, None, "", ""), (7, 3, 0, 5, "mit", "mit"),
        (5, 1, 1, 1, "cc-by", "cc-by"), (4, 0, None, None, "", ""),
        (8, 1, 3, 3, "apache", "apache"), (7, 0, None, None, "", "mit")]
    assert got[5]["score"] == pytest.approx(1.0) and got[0]["score"] == 0
    assert scan_licenses(documents(spark, []).limit(0)).count() == 0


def test_benchmark_windows_equal_brute_force(spark):
    rng = random.Random(3)
    vocabulary = ["red", "Green", "blue", "Été", "one"]

    def text(n):
        return " ".join(rng.choices(vocabulary, k=n))
    items = [text(rng.randint(0, 9)) for _ in range(30)] + [None, ""]
    texts = [text(rng.randint(0, 60)) for _ in range(80)] + [None, "", items[0] * 2]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = by_id(find_benchmark_text(documents(spark, texts), benchmark, size=4))
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, other in enumerate(map(words, items)):
            for k in range(max(len(other) - 3, 1) if other else 0):
                window = other[k:k + 4]
                for at in range(len(own) - len(window) + 1):
                    if own[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        found.add(str(item))
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"], got[i]["contaminated"]) == (
            len(own), len(hit), sorted(found), bool(hit))


def test_each_speaker_takes_the_assistants_place_once(spark):
    turns = spark.createDataFrame(
        [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"),
         (1, 2, "bob", "Hello"), (1, 3, None, None), (2, None, "system", "Only this")],
        "conv_id long, turn int, role string, text string")
    got = {r["speaker"]: r for r in rotate_perspectives(turns).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    assert got["bob"]["text"] == ("<|system|>\nBe kind.\n<|user|> ann\nHi\n<|assistant|>\n"
                                  "Hello\n<|user|> unknown\n\n")
    assert [got["bob"]["text"][m["start"]:m["end"]] for m in got["bob"]["mask"]] == ["Hello"]
    parts = rotate_perspectives(turns, turns_per_part=2)
    assert {(r["part"], r["speaker"]) for r in parts.collect()} == {
        (part, speaker) for part in (0, 1) for speaker in ("ann", "bob", "unknown")}


def test_a_long_dialogue_stays_whole(spark):
    """A made-up dialogue of 1,000 turns between three speakers."""
    turns = [("c", 0, "system", "be kind")] + [
        ("c", i, f"s{i % 3}", f"line {i}") for i in range(1, 1000)]
    got = {r.speaker: r for r in rotate_perspectives(spark.createDataFrame(
        turns, "conv_id string, turn long, role string, text string")).collect()}
    assert set(got) == {"s0", "s1", "s2"}
    for speaker, r in got.items():
        assert r.n_turns == 1000 and r.text.startswith("<|system|>\nbe kind\n")
        assert [r.text[m.start:m.end] for m in r.mask] == [
            t for _, i, s, t in turns if s == speaker]


def test_later_parts_keep_the_instruction_and_all_speakers(spark):
    turns = spark.createDataFrame(
        [(c, *t) for c in (None, 1) for t in (
            (0, "system", "Be kind."), (1, "ann", "Hi"), (2, "bob", "Hello"), (3, "bob", "Well"),
            (4, "system", "Be brief."), (5, "bob", "Bye"))],
        "conv_id long, turn int, role string, text string")
    got = {(r["conv_id"], r["part"], r["speaker"]): r
           for r in rotate_perspectives(turns, turns_per_part=2).collect()}
    assert set(got) == {(c, p, s) for c in (None, 1) for p in range(3) for s in ("ann", "bob")}
    assert got[1, 1, "ann"]["text"] == (
        "<|system|>\nBe kind.\n<|user|> bob\nHello\n<|user|> bob\nWell\n")
    assert got[1, 1, "ann"]["mask"] == [] and got[1, 1, "ann"]["n_turns"] == 3
    last = got[1, 2, "bob"]
    assert last["text"] == ("<|system|>\nBe kind.\n<|system|>\nBe brief.\n<|assistant|>\nBye\n")
    assert [last["text"][m["start"]:m["end"]] for m in last["mask"]] == ["Bye"]


def test_near_copies_equal_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "one two", "One  two", "two one"]
    for _ in range(12):
        base = [f"w{rng.randint(0, 300)}" for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"w{rng.randint(0, 300)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = (text or "").lower().split()
        sets.append({tuple(own[i:i + 5]) for i in range(max(len(own) - 4, 1))} if own else set())
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    got = by_id(similarity.link_similar_documents(documents(spark, texts)))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(texts))] == [
        (len(s), r) for s, r in zip(sets, root)]


def test_blocks_cut_into_parts_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 300)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(100)]
    got = by_id(similarity.link_similar_documents(documents(spark, texts)))
    assert {r["component_id"] for r in got.values()} == {0}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 98: 98, 99: 98}


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(2)
    parts = ["1", "23", "456", "@", "a.b", "x", "+4", ".", " ", "-", "(", "4111 1111 1111 1111",
             "é", "\n", "+49 30 ", "1.2.3.4"]
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+",
                r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == 2:
            total = sum(sum(divmod(int(d) * (1 + i % 2), 10))
                        for i, d in enumerate(reversed(digits)))
            return 14 <= len(digits) <= 19 and total % 10 == 0
        return (True, all(int(p) <= 255 for p in match.split(".")) if kind == 1 else True, True,
                10 <= len(digits) <= 15)[kind]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 25)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns)
                          for m in re.finditer(p, text) if valid(k, m[0]))
        assert [(m.start, m.kind, m.end) for m in personal.pattern_mentions(text)] == expected


def test_repeated_mentions_get_the_label_of_their_twin(spark):
    field = personal.fit_strengths([])
    text = "Mail ann.lee7@example.com or +1 (724) 555-7058. Later: ann.lee7, then 724 555-7058."
    found = [(k, text[s:e], b) for k, s, e, b in personal.personal_mentions(text, field)]
    assert found == [("email", "ann.lee7@example.com", True), ("phone", "+1 (724) 555-7058", True),
                     ("email", "ann.lee7", False), ("phone", "724 555-7058", False)]
    assert personal.personal_mentions("Later: ann.lee7, then 724 555-7058.", field) == []
    got = by_id(personal.find_personal_data(documents(spark, [None, "", text]), field))
    assert got[2]["redacted"] == "Mail <email> or <phone>. Later: <email>, then <phone>."
    assert got[0]["spans"] == [] and got[1]["redacted"] is None


@pytest.mark.parametrize("between", [" or ", " and so on" * 20])
def test_every_repeat_gets_the_label_of_its_twin(between):
    field = personal.fit_strengths([])
    text = between.join(["+1 (724) 555-7058", *["724 555-7058"] * 300])
    found = personal.personal_mentions(text, field)
    assert [(k, b) for k, _, _, b in found] == [("phone", True), *[("phone", False)] * 300]


def _labelled(rng, n):
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        own = rng.choices(plain, k=rng.randint(40, 200))
        if i % 3 == 0:
            for _ in range(len(own) // 12):
                own.insert(rng.randrange(len(own)), rng.choice(["zorgface", "blockwit", "dungpate"]))
        rows.append((" ".join(own), int(i % 3 == 0)))
    return rows


def test_toxic_wording_is_told_apart_on_unseen_texts(spark):
    rows = _labelled(random.Random(1), 900)
    model = toxicity.fit_toxicity([t for t, _ in rows[:600]], [y for _, y in rows[:600]])
    got = by_id(toxicity.score_toxicity(documents(spark, [t for t, _ in rows[600:]] + [None]),
                                        model))
    right = [(got[i]["score"] >= 0.3) == bool(y) for i, (_, y) in enumerate(rows[600:])]
    assert np.mean(right) > 0.95 and got[300]["score"] < 0.3


def test_toxic_words_quoted_in_ordinary_texts_still_count(spark):
    rows = _labelled(random.Random(1), 900)
    learn = [*rows[:600], *[(rows[3 * i][0], 0) for i in range(200, 210)]]    # wrongly labelled
    model = toxicity.fit_toxicity([t for t, _ in learn], [y for _, y in learn])
    got = by_id(toxicity.score_toxicity(documents(spark, [t for t, _ in rows[660:]]), model))
    right = [(got[i]["score"] >= 0.3) == bool(y) for i, (_, y) in enumerate(rows[660:])]
    assert np.mean(right) > 0.95


def test_grades_are_ordered_on_unseen_texts(spark):
    rng = random.Random(4)
    marks = ["", "*", "*#"]
    rows = [(" ".join(w + marks[2 - i % 3] for w in rng.choices(["lorem", "ipsum", "dolor"], k=30)),
             i % 3) for i in range(300)]
    model = quality.fit_grades([t for t, _ in rows[:200]], [g for _, g in rows[:200]])
    got = by_id(quality.grade_documents(documents(spark, [t for t, _ in rows[200:]] + [""]), model))
    right = [round(got[i]["expected_grade"]) == g for i, (_, g) in enumerate(rows[200:])]
    assert np.mean(right) > 0.95 and not got[100]["selected"]


def test_byte_tokens_equal_the_library_and_decode_to_the_text(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokens = byte_bpe.read_ranks(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
                                mergeable_ranks={t: i for i, t in enumerate(tokens)})
    texts = [t if t is None or len(t) < 9999 else t[:99] for t in odd_texts]
    got = by_id(byte_bpe.encode_documents(documents(spark, texts), path))
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == library.encode_ordinary(text or "")
        assert got[i]["decoded"] == (text or "")


def test_token_files_hold_what_the_tokenizer_gives(spark, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = tempfile.mkdtemp(prefix="token-files-")
    write_token_files(documents(spark, odd_texts), path, 2, folder)
    got, start = by_id(read_token_files(spark, folder)), 0
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(odd_texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[i]["start"], got[i]["ids"]) == (start, ids)
        start += len(ids)


def test_fingerprints_follow_edit_distance(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(200, 3000))) for _ in range(60)]
    texts += [None, "", "abc", texts[5]]
    got = by_id(fingerprints.fingerprint_with_neighbours(documents(spark, texts)))
    assert len(got) == len(texts) and got[5]["fingerprint"] == got[63]["fingerprint"]
    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        edited = fingerprints.exchange_end(own, after)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        if i < 59:
            assert got[i]["near_edited"] > 0.5 > 0.35 > got[i]["near_next"]


def test_near_texts_are_found_through_bands(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcdefgh ", k=rng.randint(500, 3000))) for _ in range(40)]
    texts += [t[:-20] + "x" + t[-20:] for t in texts[:20]] + [texts[30], "", ""]
    prints = fingerprints.fingerprint_with_neighbours(documents(spark, texts))
    got = {d: r["near_id"] for d, r in by_id(fingerprints.find_near_texts(prints)).items()}
    assert got == {**{40 + i: i for i in range(20)}, 60: 30, 62: 61}


@pytest.mark.parametrize("band_rows", [None, 8])
def test_near_texts_equal_brute_force(spark, monkeypatch, band_rows):
    if band_rows:
        monkeypatch.setattr(fingerprints, "SAMPLED", 1)
        monkeypatch.setattr(fingerprints, "BAND_ROWS", band_rows)
    rng = random.Random(12)
    texts = []
    for _ in range(12):         # each text is near the ones before it, but not near the first
        text = "".join(rng.choices("abcdefgh ", k=rng.randint(500, 3000)))
        for _ in range(12):
            at = rng.randrange(len(text) - 30)
            text = text[:at] + "".join(rng.choices("abcdefgh ", k=25)) + text[at + 30:]
            texts.append(text)
    texts += texts[::7]
    walk = fingerprints.Walk()
    own = walk.run(texts)
    expected = {}
    for i, a in enumerate(own):
        alike = [(j, fingerprints.likeness(a, b, walk)) for j, b in enumerate(own[:i])]
        expected |= {i: near for near in [next((x for x in alike if x[1] >= 0.8), None)] if near}
    prints = spark.createDataFrame(list(enumerate(own)), "doc_id long, fingerprint string")
    got = by_id(fingerprints.find_near_texts(prints))
    assert {i: r["near_id"] for i, r in got.items()} == {i: n for i, (n, _) in expected.items()}
    assert all(r["likeness"] == pytest.approx(expected[i][1]) for i, r in got.items())


def test_empty_tables(spark):
    empty = documents(spark, ["x"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_text(empty, benchmark).count() == 0
    assert similarity.link_similar_documents(empty).count() == 0
    prints = fingerprints.fingerprint_with_neighbours(empty)
    assert prints.count() == 0 and fingerprints.find_near_texts(prints).count() == 0
    folder = tempfile.mkdtemp(prefix="token-files-")
    write_token_files(empty, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2,
                      folder)
    assert read_token_files(spark, folder).count() == 0
    assert rotate_perspectives(spark.createDataFrame(
        [], "conv_id long, turn int, role string, text string")).count() == 0
