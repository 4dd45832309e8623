"""Each pipeline stage on rows without id, repeated rows, shared ids, extra columns and none.

All texts, addresses and insults are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from rackline.session import work_dir
from tests.conftest import rows

DOC = "doc_id long, text string, n_chars long, redacted string, text_id string, row string"
COPY = "one two three four five six seven eight nine ten eleven twelve"
ITEM = "alpha beta gamma delta epsilon zeta eta theta iota kappa"


INSULTS = ["zorgface", "blockwit", "dungpate"]


def documents(spark, items):
    return spark.createDataFrame(
        [(i, t, None if t is None else len(t), f"{n}", "x", "y") for n, (i, t) in enumerate(items)],
        DOC)


@pytest.fixture(scope="module")
def tables(spark):
    """Labels and a benchmark item, with texts to learn from that insult or don't."""
    folder = work_dir(spark, "test-pipeline")
    rng = random.Random(1)
    plain = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(400)]
    learnt = []
    for i in range(900):
        own = rng.choices(plain, k=rng.randint(40, 200))
        for _ in range(len(own) // 12 if i % 3 == 0 else 0):
            own.insert(rng.randrange(len(own)), rng.choice(INSULTS))
        learnt.append((i, " ".join(own)))
    spark.createDataFrame([(i, int(i % 3 == 0), 1) for i, _ in learnt],
                          "doc_id long, toxic long, quality long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    documents(spark, learnt).write.parquet(f"{folder}/documents.parquet")
    return folder


def left(frame):
    assert frame.schema.simpleString() == "struct<" + DOC.replace(", ", ",").replace(
        " long", ":bigint").replace(" string", ":string") + ">"
    return rows(frame, "doc_id", "text")


def test_toxic_rows_go_whatever_their_id(spark, tables):
    learnt = spark.read.parquet(f"{tables}/documents.parquet")
    clean = learnt.filter("doc_id = 1").first().text
    foul = " ".join(w + " " + INSULTS[i % 3] if i % 9 == 0 else w
                    for i, w in enumerate(clean.split()))
    docs = learnt.union(documents(spark, [
        (None, foul), (900, foul), (900, clean), (None, None), (901, "")]))
    got = left(corpus_pipeline.drop_toxic(spark, docs, tables))
    assert [r for r in got if r[0] is None or r[0] >= 900] == sorted(
        [(900, clean), (None, None), (901, "")], key=repr)


def test_one_near_copy_stays_with_or_without_id(spark, tables):
    docs = documents(spark, [
        (5, COPY), (5, COPY), (3, COPY), (None, COPY), (1, "something else"), (1, "yet another"),
        (None, "without id"), (None, "without id"), (7, None), (7, None), (8, " \n"), (9, "")])
    assert left(corpus_pipeline.drop_near_copies(spark, docs, tables)) == sorted([
        (3, COPY), (1, "something else"), (1, "yet another"), (None, "without id"), (7, None),
        (7, None), (8, " \n"), (9, "")], key=repr)


def test_benchmark_passages_go_and_other_texts_of_the_id_stay(spark, tables):
    docs = documents(spark, [(1, f"see {ITEM.upper()}!"), (1, "clean"), (None, ITEM), (None, None),
                             (2, "clean"), (2, "clean")])
    assert left(corpus_pipeline.drop_benchmark_text(spark, docs, tables)) == sorted(
        [(1, "clean"), (None, None), (2, "clean"), (2, "clean")], key=repr)


def test_no_row_keeps_personal_data(spark, tables):
    docs = documents(spark, [(None, "write to ann@example.org now"), (1, "call +49 170 1234567 now"),
                             (1, "write to bob@example.org"), (1, "clean"), (2, None),
                             (None, "write to ann@example.org now")])
    got = corpus_pipeline.redact_personal_data(spark, docs, tables)
    texts = [t for _, t in left(got)]
    assert len(texts) == 6 and {"clean", None} < set(texts)
    assert not any(t and ("@" in t or "1234567" in t) for t in texts)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in got.collect())
    assert sorted(r.redacted for r in got.collect()) == list("012345")


def test_ids_are_made_for_every_row(spark, tables):
    docs = documents(spark, [(None, "a b"), (1, "a b"), (1, "c"), (2, None)])
    got = corpus_pipeline.encode(spark, docs, tables).collect()
    assert sorted((r.doc_id or 0, r.n_bytes) for r in got) == [(0, 3), (1, 1), (1, 3), (2, 0)]


def test_empty_tables_pass_every_stage(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents(spark, [(1, "a")]).limit(0), tables).collect() == []


def test_all_stages_together(spark, tables):
    got = corpus_pipeline.run(spark, tables)
    assert 560 <= got.count() <= 640
