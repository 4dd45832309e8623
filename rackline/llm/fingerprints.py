"""Fingerprint texts so that similar texts get similar fingerprints, by edit distance.

A walk passes over the characters of a text. At each step it writes the current character and
then moves on or stays, as a random bit for that step and character says. All texts share these
bits, so two texts walk in step while they are equal and fall into step again after an edit:
few edits leave few differing positions. The fingerprint keeps one bit of the written character
at a sample of steps: the first 64, and 64 in each doubling of the steps after those. Bands of
those bits find candidates, which are verified on the whole fingerprint.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.session import work_dir

SEED = 20_260_105
BLOCK = 64              # sampled steps per block
PERIOD = 1 << 12        # steps after which the random bits repeat
CHARACTERS_AT_ONCE = 4_000_000
NEAR = 0.8              # likeness from which two texts count as near
BAND_BITS = 20          # bits in a band at least; more when there are many texts
MISSED = 0.006          # how likely two texts that are just near may share no band
BAND_ROWS = 100_000     # fingerprints from which a band is split over tasks
SAMPLED = 64            # one fingerprint in so many is counted to find such bands
PAIRS_AT_ONCE = 1 << 16


class Walk:
    """The random bits that all texts share."""

    def __init__(self):
        rng = np.random.default_rng(SEED)
        self.moves = rng.integers(0, 2, (PERIOD, 256), np.int64)
        self.bits = rng.integers(0, 2, (PERIOD, 256), np.uint64)
        # Character 0 marks the end of a text: there the walk stays and writes nothing.
        self.moves[:, 0] = self.bits[:, 0] = 0
        self.sampled: list[np.ndarray] = [np.arange(BLOCK)]
        for power in range(6, 44):
            width = 1 << power
            inside = rng.choice(width, BLOCK, replace=False) if width < 1 << 20 else \
                np.unique(rng.integers(0, width, 2 * BLOCK))[:BLOCK]
            self.sampled.append(np.sort(inside) + width)

    def run(self, texts: list[str]) -> list[str]:
        """The fingerprints: the number of steps to the end of the text, then the blocks."""
        out: list[str] = [""] * len(texts)
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        at = 0
        while at < len(order):
            size = max(1, CHARACTERS_AT_ONCE // (len(texts[order[at]]) + 1))
            group = order[at:at + size]
            for i, made in zip(group, self._run_group([texts[i] for i in group])):
                out[i] = made
            at += size
        return out

    def _run_group(self, texts: list[str]) -> list[str]:
        """Fingerprints of texts in falling order of length."""
        lengths = np.array([len(t) for t in texts])
        starts = np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])
        points = np.frombuffer("\0".join([*(t.replace("\0", "\1") for t in texts), ""])
                               .encode("utf-32-le"), "<u4")
        codes = np.where(points == 0, 0,
                         (points * np.uint32(2_654_435_761) >> np.uint32(24)) % 255 + 1)
        codes = codes.astype(np.uint8)
        place, stop = starts.copy(), starts + lengths
        ended = np.zeros(len(texts), np.int64)
        blocks: list[np.ndarray] = []
        step, live = 0, int((lengths > 0).sum())
        while live or not blocks:
            sampled = self.sampled[len(blocks)]
            last = BLOCK if not blocks else int(2 * (1 << (len(blocks) + 5)))
            wanted = dict(zip(sampled.tolist(), range(len(sampled))))
            words = np.zeros(len(texts), np.uint64)
            here, running = place[:live], live
            while step < last:
                row = step % PERIOD
                current = codes[here]
                bit = wanted.get(step)
                if bit is not None:
                    words[:running] |= self.bits[row][current] << np.uint64(bit)
                here += self.moves[row][current]
                step += 1
                if step % 64 == 0:
                    # Where a walk ends is known to 64 steps, which is enough for weighing.
                    over = (here >= stop[:running]) & (ended[:running] == 0)
                    ended[:running][over] = step
                    while running and ended[running - 1]:
                        running -= 1
                    here = place[:running]
                    if not running:
                        step = last
            blocks.append(words)
            live = running
        used = [1 if e <= BLOCK else int(e - 1).bit_length() - 5 for e in ended.tolist()]
        return [f"{int(ended[i]):x}:" + "".join(f"{int(b[i]):016x}" for b in blocks[:used[i]])
                for i in range(len(texts))]


def likeness(a: str, b: str, walk: Walk) -> float:
    """The share of steps at which two texts agree, corrected for chance: 1 if equal, else
    below 1; about 0 for unrelated texts."""
    if a == b:
        return 1.0
    (end_a, bits_a), (end_b, bits_b) = a.split(":"), b.split(":")
    end = max(int(end_a, 16), int(end_b, 16), 1)
    total = agreed = 0.0
    for k in range(max(len(bits_a), len(bits_b)) // 16):
        first = 0 if k == 0 else 1 << (k + 5)
        steps = min(end, BLOCK if k == 0 else 2 * first) - first
        if steps <= 0:
            break
        valid = int(np.searchsorted(walk.sampled[k], first + steps))
        total += steps
        one, other = bits_a[16 * k:16 * k + 16], bits_b[16 * k:16 * k + 16]
        if valid and one and other:
            differ = ((int(one, 16) ^ int(other, 16)) & ((1 << valid) - 1)).bit_count()
            agreed += steps * (1 - 2 * differ / valid)
    return min(max(agreed / max(total, 1.0), 0.0), 1.0 - 1e-9)


def exchange_end(text: str, following: str) -> str:
    """The text with its last quarter replaced by the start of another text."""
    cut = len(text) // 4
    return text[:len(text) - cut] + following[:cut]


FIELDS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double, edge string, "
          "text string")


def _pairs_to_rows(walk: Walk, pairs: list[tuple]) -> pa.RecordBatch:
    """Result rows of (doc_id, text, next text)."""
    texts = [p[1] for p in pairs]
    edited = [exchange_end(p[1], p[2]) for p in pairs]
    own, changed, after = (walk.run(x) for x in (texts, edited, [p[2] for p in pairs[-1:]]))
    after = [*own[1:], *after] if _consecutive(pairs) else walk.run([p[2] for p in pairs])
    nothing = [None] * len(pairs)
    return _batch([
        [p[0] for p in pairs], [len(t) for t in texts],
        [hashlib.sha256(t.encode()).hexdigest() for t in edited], own, changed,
        [likeness(a, b, walk) for a, b in zip(own, changed)],
        [likeness(a, b, walk) for a, b in zip(own, after)], nothing, nothing])


def _consecutive(pairs: list[tuple]) -> bool:
    return all(a[2] is b[1] for a, b in zip(pairs, pairs[1:]))


def _batch(columns: list[list]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
             pa.float64(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                      names=[f.split()[0] for f in FIELDS.split(", ")])


def fingerprint_with_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprints of ``docs`` (doc_id, text), and how like they are to two other texts.

    Returns doc_id, n_chars, fingerprint, edited_sha256 and edited_fingerprint (of the text
    with its last quarter replaced by the start of the next document's), near_edited and
    near_next (likeness to the edited text and to the next document). The next document is
    the one with the next doc_id, and the first one after the last; equal ids are ordered by
    text. NULL texts count as empty, and other columns are left out. Equal texts have equal
    fingerprints.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk, held = Walk(), None
        for batch in batches:
            rows = [] if held is None else [held]
            first = held is None
            rows += [(i, t or "") for i, t in zip(batch.column(0).to_pylist(),
                                                  batch.column(1).to_pylist())]
            if first and rows:
                yield _edge(rows[0], "first")
            if len(rows) > 1:
                yield _pairs_to_rows(walk, [(*a, b[1]) for a, b in zip(rows, rows[1:])])
            held = rows[-1] if rows else held
        if held is not None:
            yield _edge(held, "last")

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(scan, FIELDS).write.parquet(f"{folder}/scanned"))
    scanned = spark.read.parquet(f"{folder}/scanned")

    # The last text of each partition meets the first of the next: two rows per partition.
    edges = scanned.filter("edge IS NOT NULL").select("doc_id", "edge", "text")
    order = Window.orderBy(F.col("doc_id").asc_nulls_first(), "edge", "text")
    start = edges.filter("edge = 'first'").orderBy(
        F.col("doc_id").asc_nulls_first(), "text").limit(1).select(F.col("text").alias("start"))
    joints = (edges.select("doc_id", "edge", "text", F.lead("text").over(order).alias("after"))
              .filter("edge = 'last'").join(F.broadcast(start), F.lit(True), "left")
              .select("doc_id", "text", F.coalesce("after", "start").alias("after")))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walk = Walk()
        for batch in batches:
            if batch.num_rows:
                yield _pairs_to_rows(walk, [tuple(r.values()) for r in batch.to_pylist()])

    return (scanned.filter("edge IS NULL").unionByName(joints.mapInArrow(close, FIELDS))
            .drop("edge", "text"))


def _edge(row: tuple, kind: str) -> pa.RecordBatch:
    return _batch([[row[0]], *[[None]] * 6, [kind], [row[1]]])


def band_shape(texts: int) -> tuple[int, int]:
    """How many bands a fingerprint gets, and how many bits each band has.

    The bits grow with the number of texts, so that unrelated texts seldom meet in a corpus of
    any size. More bits make near texts differ more often, which more bands make up for.
    """
    bits = max(BAND_BITS, texts.bit_length() + 4)
    equal = ((1 + NEAR) / 2) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - equal)), bits


class Bands:
    """Which bits of a fingerprint make up its bands, and how alike fingerprints in one are.

    Band b holds ``bits`` sampled bits from the first 2 ** (b / (2 * number)) steps, as evenly
    spread over these steps as the fingerprint is when it is weighed. A text is in the ``number``
    bands that reach over 71 to 100 % of its walk, so texts of similar length share most.
    """

    def __init__(self, number: int, bits: int):
        self.number, self.bits = number, bits
        self.sampled = Walk().sampled
        self.places: dict[int, list[tuple[int, int]]] = {}

    def _places(self, band: int) -> list[tuple[int, int]]:
        if band not in self.places:
            rng, reach = np.random.default_rng([SEED, band]), 2 ** (band / (2 * self.number))
            found: list[tuple[int, int]] = []
            while len(found) < self.bits:
                step = rng.random() * reach
                block = max(0, int(step).bit_length() - 6)
                inside = int(np.searchsorted(self.sampled[block], reach))
                if inside and (place := (block, int(rng.integers(inside)))) not in found:
                    found.append(place)
            self.places[band] = found
        return self.places[band]

    def of(self, ends: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and bands of all rows, the band's number and bits in one integer."""
        last = np.floor(2 * self.number * np.log2(np.maximum(ends, BLOCK)) + 1e-9).astype(np.int64)
        rows, keys = [], []
        for band in range(int(last.min()) - self.number + 1, int(last.max()) + 1):
            here = np.flatnonzero((last >= band) & (last < band + self.number))
            if len(here):
                key = np.full(len(here), band, np.int64)
                for block, bit in self._places(band):
                    key = key << 1 | (words[here, block] >> np.uint64(bit) & np.uint64(1)
                                      ).astype(np.int64)
                rows.append(here)
                keys.append(key)
        return np.concatenate(rows), np.concatenate(keys)

    def first_alike(self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                    words: np.ndarray, least: float) -> tuple[np.ndarray, ...]:
        """Rows, the first row of the same band that is alike, and the likeness.

        Rows are ordered by band and id, and ``starts`` has the first row of each one's band.
        """
        first = np.array([0, *(1 << (k + 5) for k in range(1, words.shape[1]))])
        steps = np.clip(np.minimum(np.maximum(ends, 1)[:, None], np.maximum(2 * first, BLOCK))
                        - first, 0, None)
        valid = np.stack([np.searchsorted(self.sampled[k], first[k] + steps[:, k])
                          for k in range(len(first))], axis=1) * (steps > 0)
        mask = np.where(valid > 0, ~np.uint64(0) >> (64 - np.maximum(valid, 1)).astype(np.uint64),
                        np.uint64(0))
        each, total = steps / np.maximum(valid, 1), np.maximum(steps.sum(axis=1), 1)
        open_rows, at = np.flatnonzero(starts < np.arange(len(ids))), 0
        done = np.zeros(len(ids), bool)
        found: list[tuple[np.ndarray, ...]] = []
        while len(open_rows):
            width = max(1, PAIRS_AT_ONCE // len(open_rows))
            width = min(width, int((open_rows - starts[open_rows]).max()) - at)
            for some in np.array_split(open_rows, -(-len(open_rows) // PAIRS_AT_ONCE)):
                row, other = np.broadcast_arrays(
                    some[:, None], starts[some][:, None] + np.arange(at, at + width))
                other = np.minimum(other, row)
                longer = np.where(ends[row] >= ends[other], row, other)
                shorter = row + other - longer
                differ = np.bitwise_count((words[row] ^ words[other]) & mask[longer])
                both = (valid[longer] > 0) & (steps[shorter] > 0)
                agreed = (both * (steps[longer] - 2 * differ * each[longer])).sum(axis=2)
                alike = np.clip(agreed / total[longer], 0, 1 - 1e-9)
                hits = (alike >= least) & (ids[other] < ids[row])
                hit, where = np.flatnonzero(hits.any(axis=1)), hits.argmax(axis=1)
                found.append((some[hit], other[hit, where[hit]], alike[hit, where[hit]]))
                done[some[hit]] = True
            at += width
            open_rows = open_rows[~done[open_rows] & (starts[open_rows] + at < open_rows)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _matrix(packed: pa.Array) -> np.ndarray:
    """The blocks of packed fingerprints, one row each, filled up with zeros."""
    rows = packed.to_pylist()
    sizes = np.array([len(r) // 8 for r in rows])
    out = np.zeros((len(rows), int(sizes.max())), np.uint64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(rows), ">u8")
    return out


def _spread(prints: DataFrame, shape: tuple[int, int], large: dict[int, int]) -> DataFrame:
    """The bands (band, pair, doc_id) of each of ``prints`` (doc_id, fingerprint).

    The rows of a large band are dealt into as many parts as ``large`` says, and go to every
    pair of parts that holds theirs, so that any two of them still meet.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, split = Bands(*shape), np.array(sorted(large), np.int64)
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                parsed = [p.split(":") for p in batch.column(1).to_pylist()]
                ends = np.array([int(p[0], 16) for p in parsed])
                packed = pa.array([bytes.fromhex(p[1]) for p in parsed], pa.binary())
                rows, keys = bands.of(ends, _matrix(packed))
                pairs = np.zeros(len(rows), np.int64)
                extra = []
                for i in np.flatnonzero(np.isin(keys, split)):
                    parts = large[int(keys[i])]
                    own = zlib.crc32(packed[int(rows[i])].as_py()) % parts
                    extra += [(rows[i], keys[i], min(own, p) * parts + max(own, p))
                              for p in range(parts)]
                if extra:
                    kept = ~np.isin(keys, split)
                    more = np.array(extra, np.int64).T
                    rows, keys, pairs = (np.concatenate([a[kept], b]) for a, b in
                                         zip((rows, keys, pairs), more))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(pairs), batch.column(0).take(pa.array(rows))],
                    names=["band", "pair", "doc_id"])

    return prints.mapInArrow(run, "band long, pair long, doc_id long")


def _shared(bands: DataFrame) -> DataFrame:
    """The rows of ``bands`` (band, pair, doc_id) that don't stand alone in their band."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, met = None, False     # the last row so far, and whether its band had another
        for batch in _with_end(b for b in batches if b.num_rows):
            rows = [] if held is None else [held]
            table = pa.Table.from_batches(rows + ([] if batch is None else [batch]), schema)
            if not table.num_rows:
                continue
            cells = np.stack([table.column(i).to_numpy() for i in (0, 1)])
            same = (cells[:, 1:] == cells[:, :-1]).all(axis=0)
            kept = np.concatenate([[met], same]) | np.concatenate([same, [False]])
            if batch is not None:
                held, met = batch.slice(batch.num_rows - 1), bool(kept[-1])
                kept = kept[:-1]
            yield from table.slice(0, len(kept)).filter(pa.array(kept)).to_batches()

    schema = pa.schema([(n, pa.int64()) for n in bands.columns])
    return (bands.repartition("band", "pair").sortWithinPartitions("band", "pair")
            .mapInArrow(run, bands.schema))


def find_near_texts(prints: DataFrame, least: float = NEAR) -> DataFrame:
    """doc_id, near_id and likeness from ``prints`` (doc_id, fingerprint).

    near_id is the smallest doc_id below the own one whose fingerprint is at least ``least``
    alike. Equal fingerprints are grouped first. Different ones are compared on the whole
    fingerprint with all others in their bands; two that are just 0.8 alike share none with a
    probability of about 0.6 %, and more similar ones far more rarely. Only texts that share a
    band with another have their fingerprints sent along. Documents without such
    a twin, or without a doc_id, give no row.
    """
    spark = prints.sparkSession
    known = prints.select(F.col("doc_id").cast("long"), "fingerprint").filter("doc_id IS NOT NULL")
    folder = work_dir(spark, "near-texts")
    known.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies")).select(
        "doc_id", "fingerprint", "copies").write.parquet(f"{folder}/distinct")
    groups = spark.read.parquet(f"{folder}/distinct")
    distinct = groups.select("doc_id", "fingerprint")

    # A sample tells which bands are large. It only decides how the work is dealt out.
    shape = band_shape(groups.count())
    sample = distinct.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(SAMPLED)) == 0)
    large = {r["band"]: -(-r["count"] * SAMPLED // BAND_ROWS) for r in
             _spread(sample, shape, {}).groupBy("band").count()
             .filter(F.col("count") * SAMPLED > BAND_ROWS).collect()}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, held = Bands(*shape), []
        for batch in _with_end(b for b in batches if b.num_rows):
            if batch is not None:
                held.append(batch)
                if _cell(held[0], 0) == _cell(batch, batch.num_rows - 1):
                    continue        # one band so far
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            cells = np.stack([table.column(i).to_numpy() for i in (0, 1)])
            new = np.concatenate([[True], (cells[:, 1:] != cells[:, :-1]).any(axis=0)])
            upto = len(new) if batch is None else int(np.flatnonzero(new)[-1])
            held = table.slice(upto).to_batches()
            new = new[:upto]
            alone = new & np.concatenate([new[1:], [True]])
            if alone.all():
                continue
            table = table.slice(0, upto).filter(pa.array(~alone)).combine_chunks()
            new = new[~alone]
            starts = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            ids = table.column(2).to_numpy()
            row, other, alike = bands.first_alike(
                ids, starts, table.column(3).to_numpy(), _matrix(table.column(4)), least)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(ids[other]), pa.array(alike)],
                names=["first", "near_id", "likeness"])

    words = distinct.select(
        "doc_id", F.conv(F.substring_index("fingerprint", ":", 1), 16, 10).cast("long").alias("ends"),
        F.unhex(F.substring_index("fingerprint", ":", -1)).alias("words"))
    near = (_shared(_spread(distinct, shape, large)).join(words, "doc_id")
            .select("band", "pair", "doc_id", "ends", "words").repartition("band", "pair")
            .sortWithinPartitions("band", "pair", "doc_id")
            .mapInArrow(search, "first long, near_id long, likeness double")
            .groupBy("first").agg(F.min("near_id").alias("near_id"),
                                  F.min_by("likeness", "near_id").alias("likeness")))
    (groups.withColumnRenamed("doc_id", "first").join(near, "first", "left")
     .filter("near_id IS NOT NULL OR copies > 1").drop("copies").write.parquet(f"{folder}/near"))
    found = known.join(spark.read.parquet(f"{folder}/near"), "fingerprint")
    copy = F.col("near_id").isNull() & (F.col("first") < F.col("doc_id"))
    return (found.select("doc_id", F.when(copy, F.col("first")).otherwise(F.col("near_id"))
                         .alias("near_id"), F.when(copy, 1.0).otherwise(F.col("likeness"))
                         .alias("likeness"))
            .filter("near_id IS NOT NULL").groupBy("doc_id")
            .agg(F.min("near_id").alias("near_id"),
                 F.min_by("likeness", "near_id").alias("likeness")))


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _cell(batch: pa.RecordBatch, row: int) -> tuple:
    return batch.column(0)[row].as_py(), batch.column(1)[row].as_py()
