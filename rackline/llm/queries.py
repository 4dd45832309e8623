"""Entry points of (spark, tables_dir) for the corpus jobs.

Each runs one job over a whole table. Where the job's own result is long (texts, spans, lists
of ids), the entry point returns digests of it, so two runs can be compared cheaply. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rackline.llm.byte_bpe import encode_documents
from rackline.llm.decontamination import find_benchmark_text
from rackline.llm.dialogues import rotate_perspectives
from rackline.llm.fingerprints import find_near_texts, fingerprint_with_neighbours
from rackline.llm.licenses import scan_licenses
from rackline.llm.packing import pack_documents
from rackline.llm.personal import KINDS, find_personal_data, learn_strengths
from rackline.llm.quality import grade_documents, learn_grades
from rackline.llm.search import search_documents
from rackline.llm.similarity import link_similar_documents
from rackline.llm.texts import read_table
from rackline.llm.token_files import read_token_files, write_token_files
from rackline.llm.toxicity import learn_toxicity, score_toxicity
from rackline.session import work_dir

#: A document counts as toxic from this score on.
TOXIC_FROM = 0.3
#: Ends each document in the token files.
END_ID = 2
#: Ends each document in packed sequences.
SEPARATOR_ID = 0


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and labels in every document."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts, and spans as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents")
    found = find_personal_data(docs, learn_strengths(docs))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def speaker_rotation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dialogue rendered once from the perspective of each of its speakers."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed quarter of all documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic, learnt from three quarters of the labels."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    return score_toxicity(docs, learn_toxicity(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return link_similar_documents(read_table(spark, tables_dir, "documents"))


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as binary token files; where each stands in them, and a checksum."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"),
                      tokenizer_file("word_bpe_49k.json"), END_ID, folder)
    return read_token_files(spark, folder, lambda ids: (len(ids), zlib.crc32(ids.tobytes())),
                            "n_tokens long, ids_crc32 long")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, how alike they are, and the
    first document that is nearly the same, if any."""
    folder = work_dir(spark, "edit-fingerprints")
    fingerprint_with_neighbours(read_table(spark, tables_dir, "documents")).write.parquet(folder)
    prints = spark.read.parquet(folder)
    return prints.join(find_near_texts(prints).drop("likeness"), "doc_id", "left")


def quality_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document: 0 poor, 1 well written but toxic, 2 good."""
    docs = read_table(spark, tables_dir, "documents")
    graded = read_table(spark, tables_dir, "labels").filter(~held_out()).select(
        "doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    return grade_documents(docs, learn_grades(docs, graded))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document stand in benchmark items, and in which."""
    found = find_benchmark_text(read_table(spark, tables_dir, "documents"),
                                read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded as byte-level BPE and decoded again."""
    return encode_with_digests(read_table(spark, tables_dir, "documents"))


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"),
                            read_table(spark, tables_dir, "benchmark"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 token ids, with a checksum per piece."""
    return pack_documents(
        read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
        SEPARATOR_ID, digest=lambda ids: (zlib.crc32(ids),), fields="ids_crc32 long")


def encode_with_digests(docs: DataFrame) -> DataFrame:
    """Number of ids and digests of the ids and of the decoded text."""
    def digest(ids: bytes, decoded: bytes) -> tuple:
        return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(decoded).hexdigest())
    return encode_documents(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), digest,
                            "n_tokens long, ids_sha256 string, decoded_sha256 string")
