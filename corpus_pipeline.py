"""Prepare the documents table for training: filter, deduplicate, redact and encode.

``STAGES`` run in order, each on what the stage before it kept. A stage takes the session, the
documents so far and the folder of tables; all but the last return rows of documents.

What a stage decides about a text holds for every row with that text, whatever its doc_id. So rows
without doc_id, repeated rows and one doc_id with several texts are all treated by what they say.
Texts are told apart by a 64-bit hash; among a billion texts two are taken for one another with a
probability of about 3 %. Extra columns of any name pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.llm import queries
from rackline.llm.byte_bpe import encode_documents
from rackline.llm.decontamination import find_benchmark_text
from rackline.llm.personal import find_personal_data, learn_strengths
from rackline.llm.similarity import link_similar_documents
from rackline.llm.texts import read_table
from rackline.llm.toxicity import learn_toxicity, score_toxicity
from rackline.session import work_dir


def _texts(docs: DataFrame) -> DataFrame:
    """The documents with their text's hash in place of their id."""
    return docs.select(F.xxhash64("text").alias("doc_id"), "text")


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that no name can clash, with text_id and place.

    Documents are placed by doc_id, and those without one come last.
    """
    return docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_id"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose text is not among the ``rejected`` ones (doc_id from _texts)."""
    gone = rejected.select(F.col("doc_id").alias("text_id")).distinct()
    return _whole_rows(docs).join(gone, "text_id", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects. Empty and NULL texts stay."""
    labels = read_table(spark, tables_dir, "labels").filter(~queries.held_out())
    scores = score_toxicity(_texts(docs), learn_toxicity(docs, labels))
    return _without(docs, scores.filter(F.col("score") >= queries.TOXIC_FROM))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest doc_id.

    Rows without doc_id come last. Of repeated rows one stays. Texts without words are copies of
    nothing, so all of them stay.
    """
    # One row for each text, as a common one would fill the tasks that compare texts.
    folder = work_dir(spark, "distinct-texts")
    _texts(docs).dropDuplicates(["doc_id"]).write.parquet(folder)
    groups = (link_similar_documents(spark.read.parquet(folder)).filter("n_shingles > 0")
              .select(F.col("doc_id").alias("text_id"), "component_id"))
    rows = _whole_rows(docs)
    chosen = (rows.groupBy("text_id").agg(F.min("place").alias("place")).join(groups, "text_id")
              .groupBy("component_id").agg(F.min(F.struct("place", "text_id")).alias("first"))
              .select("first.*"))
    # Joined on both columns, the copies of a very common text spread over tasks.
    kept = rows.join(chosen, ["text_id", "place"]).dropDuplicates(["text_id", "place"])
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.select("row.*").union(docs.filter(wordless))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of a benchmark item."""
    found = find_benchmark_text(_texts(docs), read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind, and bring n_chars up to date."""
    found = (find_personal_data(_texts(docs), learn_strengths(docs))
             .filter("redacted IS NOT NULL").dropDuplicates(["doc_id"])
             .select(F.col("doc_id").alias("text_id"), "redacted"))
    text = F.coalesce("redacted", "row.text")
    return _whole_rows(docs).join(found, "text_id", "left").select(*[
        {"text": text.alias("text"),
         "n_chars": F.length(text).cast(f.dataType).alias("n_chars")}
        .get(f.name, F.col("row")[f.name].alias(f.name)) for f in docs.schema])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document; decoding them gives its text back."""
    return encode_documents(
        docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"),
        lambda ids, decoded: (ids, len(ids) // 4, len(decoded)),
        "ids binary, n_tokens long, n_bytes long")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", redact_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    folder = work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
