"""Write token ids as flat binary files with document offsets, and read them back.

Format: a folder of parts. Part files hold nothing but unsigned integers: ``<part>.ids`` the
token ids of its documents one after another (16 bits each where the vocabulary fits, else 32),
``<part>.offsets`` the 64-bit position of each document's first id in the part and, last, the
part's length, ``<part>.docs`` the 64-bit document ids. Parts follow each other in the order of
document ids. A manifest table lists the finished parts with the number of ids before each one,
so document i of a part starts at ``base + offsets[i]`` of the whole corpus.
"""

from __future__ import annotations

import functools
import unicodedata
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

#: Encoded words that a worker remembers at once.
REMEMBERED = 700_000
#: Stands for a missing document id in the files.
NO_ID = -(1 << 63)


class WordEncoder:
    """Encodes texts as the tokenizer would, for tokenizers that drop white space, lower-case
    and part letters from marks.

    Such a tokenizer never joins characters across a blank or line break, so each stretch
    between them is encoded once and remembered. Words of letters share their lower-case form,
    which needs no more than the tokenizer's merges.
    """

    _MARK = "|"

    def __init__(self, serialised: str):
        self._tokenizer = Tokenizer.from_str(serialised)
        self._merges = Tokenizer(self._tokenizer.model)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.width = "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        self._known: dict[str, bytes] = {"": b""}
        self._mark_ids = self._ids(self._tokenizer, self._MARK)

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        return np.array(tokenizer.encode_batch_fast(
            [text], add_special_tokens=False)[0].ids, self.width)

    def _learn(self, words: list[str], tokenizer: Tokenizer) -> None:
        # One call for all words, with a mark between them, spares the cost of a call for each.
        together = [w for w in words if self._MARK not in w] if len(self._mark_ids) == 1 else []
        if together:
            ids = self._ids(tokenizer, f" {self._MARK} ".join(together))
            ends = [*np.flatnonzero(ids == self._mark_ids[0]).tolist(), len(ids)]
            raw, size, start = ids.tobytes(), ids.itemsize, 0
            for word, end in zip(together, ends, strict=True):
                self._known[word] = raw[start * size:end * size]
                start = end + 1
        for word in set(words).difference(together):
            self._known[word] = self._ids(tokenizer, word).tobytes()

    def _learn_all(self, new: list[str]) -> None:
        """Encode new words; those of letters, with or without a mark behind, by their core."""
        cores, others = {}, []
        for word in new:
            core, mark = (word[:-1], word[-1]) if word[-1:] in (".", ",") else (word, "")
            lower = core.lower()
            # Capital sigma is the one letter whose lower case depends on its place.
            if lower.isalpha() and "\u03a3" not in core and (
                    core.isascii() or unicodedata.is_normalized("NFC", core)):
                cores[word] = lower, mark
            else:
                others.append(word)
        self._learn(others, self._tokenizer)
        self._learn(list({c for c, _ in cores.values()}.difference(self._known)), self._merges)
        for mark in {m for _, m in cores.values()}.difference(self._known):
            self._known[mark] = self._ids(self._tokenizer, mark).tobytes()
        for word, (core, mark) in cores.items():
            self._known[word] = self._known[core] + self._known[mark]

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        new = list(set(words).difference(self._known))
        if new:
            if len(self._known) > REMEMBERED:
                self._known = {"": b""}
                new = list(set(words))
            self._learn_all(new)
        return b"".join(map(self._known.__getitem__, words))


@functools.lru_cache(maxsize=2)
def word_encoder(serialised: str) -> WordEncoder:
    """The encoder of a tokenizer, kept by each Python worker."""
    return WordEncoder(serialised)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if urlparse(folder).scheme else \
        (fs.LocalFileSystem(), folder)


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str) -> str:
    """Encode ``docs`` (doc_id, text) into part files under ``folder``, a new shared folder.

    Every document ends with ``end_id``; NULL and empty texts have only that. Rows with the
    same doc_id follow each other in the order of their texts, and a NULL doc_id comes first.
    Returns the path of the manifest. A part counts only once its task's row is in the
    manifest, so files of lost or repeated tasks are never read.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        serialised = file.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(serialised)
        end = np.array([end_id], encoder.width).tobytes()
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        part, offsets, ids = uuid.uuid4().hex, [0], []
        with store.open_output_stream(f"{root}/{part}.ids") as out:
            for batch in batches:
                ids += [NO_ID if i is None else i for i in batch.column(0).to_pylist()]
                for text in batch.column(1):
                    raw = encoder.encode(text.as_py() or "") + end
                    out.write(raw)
                    offsets.append(offsets[-1] + len(raw) // len(end))
        for kind, values in (("offsets", offsets), ("docs", ids)):
            with store.open_output_stream(f"{root}/{part}.{kind}") as out:
                out.write(np.array(values, "<i8").tobytes())
        if ids:
            yield pa.RecordBatch.from_pydict({
                "part": [part], "width": [encoder.width], "first_id": [ids[0]],
                "n_docs": [len(ids)], "n_ids": [offsets[-1]]})

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    manifest = f"{folder}/manifest"
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, "part string, width string, first_id long, n_docs long, n_ids long")
     .write.parquet(manifest))
    return manifest


def read_token_files(spark: SparkSession, folder: str, digest=None,
                     fields: str = "ids array<long>") -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids of every document in ``folder``.

    ``digest`` may replace the ids by columns made of them; it gets them as unsigned 32-bit
    integers. Local parts are memory-mapped, others are read whole.
    """
    # One row per part, so the running sum is over a table bounded by the number of parts.
    before = Window.orderBy("first_id", "part").rowsBetween(Window.unboundedPreceding, -1)
    parts = spark.read.parquet(f"{folder}/manifest").select(
        "part", "width", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    finish = digest or (lambda ids: (ids.tolist(),))

    def load(store: fs.FileSystem, path: str, kind: str) -> np.ndarray:
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, dtype=kind, mode="r")
        with store.open_input_file(path) as file:
            return np.frombuffer(file.read(), kind)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{row['part']}"
                ids = load(store, f"{path}.ids", row["width"])
                offsets = load(store, f"{path}.offsets", "<i8")
                docs = load(store, f"{path}.docs", "<i8")
                for at in range(0, len(docs), 2000):
                    span = range(at, min(at + 2000, len(docs)))
                    made = [finish(np.asarray(ids[offsets[i]:offsets[i + 1]], "<u4"))
                            for i in span]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([None if docs[i] == NO_ID else int(docs[i]) for i in span],
                                 pa.int64()),
                        pa.array([int(row["base"] + offsets[i]) for i in span], pa.int64()),
                        *map(pa.array, zip(*made))], names=names)

    schema = f"doc_id long, start long, {fields}"
    names = [part.split()[0] for part in schema.split(", ")]
    return parts.repartition(spark.sparkContext.defaultParallelism, "part").mapInArrow(
        read, schema)
