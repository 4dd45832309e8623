"""Pack tokenised documents into training sequences of one size with hardly any padding.

Only how many pieces there are of each length decides how they are packed, so the plan is made
from a table with one count per length, however many documents there are. For each length, from
the longest down, the plan looks up which one, two or three other lengths fill the sequence
exactly, and forms as many such sequences as there are pieces left for. Pieces without an exact
partner go where they leave the smallest gap. Every piece then finds its place from its length
and its number among the pieces of that length.
"""

from __future__ import annotations

import functools
import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from rackline.session import work_dir

#: How byte-level tokenizers part texts before they merge anything.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")


class ByteLevelEncoder:
    """Encodes texts as a byte-level BPE tokenizer file says.

    The file's merges are run by tiktoken, which gives the same ids in a fifth of the time.
    """

    #: Longer runs of white space overflow the stack of tiktoken's pattern matcher.
    _LONG_BLANK = re.compile(r"\s{50000}")

    def __init__(self, serialised: str):
        given = json.loads(serialised)
        split = given["pre_tokenizer"] or {}
        if (given["normalizer"], split.get("type"), split.get("use_regex", True),
                split.get("add_prefix_space")) != (None, "ByteLevel", True, False):
            raise ValueError("not a plain byte-level BPE tokenizer")
        self._tokenizer = Tokenizer.from_str(serialised)
        self._tokenizer.encode_special_tokens = True
        # The file writes printable Latin-1 bytes as themselves and the others from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"] for t in given["added_tokens"]}
        self._merges = tiktoken.Encoding(
            "merges", pat_str=SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
                bytes(map(byte.__getitem__, token)): rank
                for token, rank in given["model"]["vocab"].items() if token not in special})

    def encode(self, text: str) -> list[int]:
        """Token ids; names of special tokens in a text are ordinary text."""
        if len(text) >= 50_000 and self._LONG_BLANK.search(text):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        return self._merges.encode_ordinary(text)


@functools.lru_cache(maxsize=2)
def byte_level_encoder(serialised: str) -> ByteLevelEncoder:
    """The encoder of a tokenizer, kept by each Python worker."""
    return ByteLevelEncoder(serialised)


class _Complements:
    """Which lengths fill a gap exactly, by the sums of one, two and three of them."""

    def __init__(self, left: np.ndarray):
        self.left = left
        self._index()

    def _index(self) -> None:
        """Bit s of ``pairs`` is set if two lengths add up to s, likewise for ``triples``."""
        lengths = np.flatnonzero(self.left).tolist()
        singles = sum(1 << n for n in lengths)
        self.pairs = functools.reduce(lambda found, n: found | singles << n, lengths, 0)
        self.triples = functools.reduce(lambda found, n: found | self.pairs << n, lengths, 0)

    def _pair(self, gap: int) -> tuple[int, ...]:
        """The two lengths with most pieces left that fill a gap, if any."""
        if gap < 2:
            return ()
        one = np.arange((gap + 1) // 2, gap)
        both = np.minimum(self.left[one], self.left[gap - one])
        both[one == gap - one] = self.left[gap // 2] // 2
        best = int(both.argmax())
        return (int(one[best]), int(gap - one[best])) if both[best] else ()

    def fill(self, gap: int, most: int) -> tuple[int, ...]:
        """Up to ``most`` lengths with pieces left that add up to ``gap``, as few as will do."""
        if most >= 1 and self.left[gap]:
            return (gap,)
        if most >= 2 and self.pairs >> gap & 1 and (pair := self._pair(gap)):
            return pair
        if most >= 3 and self.triples >> gap & 1:
            for one in range(gap - 2, 0, -1):
                if self.left[one] and self.pairs >> (gap - one) & 1:
                    self.left[one] -= 1
                    pair = self._pair(gap - one)
                    self.left[one] += 1
                    if pair:
                        return (one, *pair)
            # The sums were those of pieces that are used up by now.
            self._index()
        return ()


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[tuple[int, ...], int]]:
    """How to pack ``counts`` pieces of each length: lengths of a sequence, and how many such.

    Every piece is used once. The plan is as long as there are different sequences in it, which
    grows with ``size`` and not with the number of pieces. With few pieces, exact sequences can
    use up the short ones that others need, so fillings of fewer lengths are tried as well, and
    the plan with the fewest sequences is taken.
    """
    return min((_plan(counts, size, most) for most in (3, 2, 1, 0)),
               key=lambda plan: sum(number for _, number in plan))


def _plan(counts: dict[int, int], size: int, most: int) -> list[tuple[tuple[int, ...], int]]:
    """A plan that fills gaps exactly with up to ``most`` lengths, then as well as it can."""
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []
    complements = _Complements(left)
    for length in range(size - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            others = complements.fill(size - length, most)
            left[length] += 1
            if not others:
                break
            together = (length, *others)
            number = min(int(left[n]) // together.count(n) for n in together)
            for n in together:
                left[n] -= number
            plan.append((together, number))
    return plan + _best_fit(left, size)


def _best_fit(left: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest pieces first, each where it leaves the smallest gap."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    gaps = 0        # bit g is set if sequences with a gap of g are open
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            fitting = gaps >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                held, number = by_gap[gap].pop()
            else:
                gap, held, number = size, (), -(-count // (size // length))
            used = min(count, number)
            if number > used and held:
                by_gap[gap].append((held, number - used))
            by_gap[gap - length].append(((*held, length), used))
            gaps |= 1 << (gap - length)
            if not by_gap[gap]:
                gaps &= ~(1 << gap)
            count -= used
    return [entry for entries in by_gap.values() for entry in entries]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Runs of pieces of one length: where a run starts, its first sequence, and its offset.

    A run's start is its length and the number of its first piece in one integer, in order.
    """
    used: dict[int, int] = defaultdict(int)
    runs, sequence = [], 0
    for lengths, number in plan:
        offset = 0
        for length in lengths:
            runs.append(((length << 44) + used[length], sequence, offset))
            used[length] += number
            offset += length
        sequence += number
    return tuple(np.array(sorted(runs), np.int64).reshape(-1, 3).T)


def cut_pieces(n_ids: int, size: int) -> list[tuple[int, int]]:
    """Start and end of each piece; only the first of several may be shorter than ``size``."""
    first = (n_ids - 1) % size + 1
    return [(0, first), *((at, at + size) for at in range(first, n_ids, size))]


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048,
                   digest: Callable[[bytes], tuple] | None = None,
                   fields: str = "ids binary") -> DataFrame:
    """Encode ``docs`` (doc_id, text) and pack them into sequences of at most ``size`` ids.

    Returns a row per piece: doc_id, piece (from 0), start (ids of the document before it),
    length, ids (little-endian unsigned 32-bit integers, or what ``digest`` makes of them),
    sequence_id and offset (where the piece stands in that sequence). Documents end with
    ``end_id``; NULL and empty texts consist of it alone. Only documents of over ``size`` ids
    are cut. Repeated rows are packed each by itself, and other columns are left out.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        serialised = file.read()
    finish = digest or (lambda ids: (ids,))
    given = docs.select("doc_id", "text")
    made = T.StructType.fromDDL(fields)
    schema = T.StructType([
        given.schema["doc_id"],
        *T.StructType.fromDDL("piece int, start long, length int, part string, number long").fields,
        *made.fields])
    kinds = [to_arrow_type(f.dataType) for f in schema.fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(serialised)
        part, numbers = uuid.uuid4().hex, [0] * (size + 1)
        for whole in batches:
            for batch in (whole.slice(i, 1000) for i in range(0, whole.num_rows, 1000)):
                rows = []
                for doc_id, text in zip(batch.column(0), batch.column(1)):
                    ids = np.array([*encoder.encode(text.as_py() or ""), end_id], "<u4").tobytes()
                    for piece, (start, stop) in enumerate(cut_pieces(len(ids) // 4, size)):
                        length = stop - start
                        rows.append((doc_id.as_py(), piece, start, length, part, numbers[length],
                                     *finish(ids[4 * start:4 * stop])))
                        numbers[length] += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    # Written once: the numbers within a task hold only as long as its rows are not made anew.
    folder = work_dir(spark, "packing")
    given.mapInArrow(encode, schema).write.parquet(folder)
    pieces = spark.read.schema(schema).parquet(folder)

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("count"))
    before = counts.select("part", "length", F.coalesce(
        F.sum("count").over(earlier), F.lit(0)).alias("before"))
    totals = {r["length"]: r["total"] for r in
              counts.groupBy("length").agg(F.sum("count").alias("total")).collect()}
    starts, sequences, offsets = _places(plan_sequences(totals, size))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(n).to_numpy() for n in ("length", "number"))
            key = (length.astype(np.int64) << 44) + number
            run = np.searchsorted(starts, key, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequences[run] + key - starts[run]),
                 pa.array(offsets[run])], names=[*kept, "sequence_id", "offset"])

    kept = ["doc_id", "piece", "start", "length", *made.names]
    numbered = pieces.join(before, ["part", "length"]).select(
        *kept, (F.col("number") + F.col("before")).alias("number"))
    placed = T.StructType([*(numbered.schema[n] for n in kept),
                           *T.StructType.fromDDL("sequence_id long, offset long").fields])
    return numbered.mapInArrow(place, placed)
