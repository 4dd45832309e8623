"""Group documents whose sets of word shingles are similar: an exact join in two steps.

Equal sets are one set from the start. First, sets are put into blocks so that similar sets
meet: the smallest shingles under random orders, four at a time, are keys, and sets that share
a key are in one block, directly or through others. At the threshold a pair misses all 32 keys
with a probability of 5e-8. Second, each block is searched by T-occurrence: a set of n shingles
needs at least 0.8 n of them in common with a partner, so of its inverted lists the short ones
are merged with a heap, the long ones are only probed for what the merge found, and what
reaches the needed overlap is compared exactly. Sets already grouped leave the lists, so large
groups of near copies cost little more than reading them.
"""

from __future__ import annotations

import heapq
import math
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.llm.components import connected_components
from rackline.llm.texts import per_text
from rackline.session import work_dir

SHINGLE_WORDS = 5
PERCENT = 80
KEYS, ORDERS_PER_KEY = 32, 4
#: Shingles that one task searches at a time. A larger block is cut into parts, and each pair
#: of parts is searched.
BLOCK_SHINGLES = 4_000_000
#: Lists with more entries than this are merged by sorting them together, not by the heap.
HEAP_ENTRIES = 2_000
#: Up to this many blocked documents are sent to all tasks; more are joined by a shuffle.
SMALL_TABLE = 1_000_000

_rng = np.random.default_rng(5)
_FACTORS = _rng.integers(0, 1 << 31, KEYS * ORDERS_PER_KEY, np.uint32) * np.uint32(2) + 1
_SHIFTS = _rng.integers(0, 1 << 32, KEYS * ORDERS_PER_KEY, np.uint32)


def shingles(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words stand between ASCII white space, with A-Z in lower case. A text of fewer words than
    a shingle is one shingle as a whole; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh64_intdigest(b" ".join(words), 1)], np.uint64)
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    ends = len(words) - SHINGLE_WORDS + 1
    mixed = hashed[:ends].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) \
            + hashed[k:k + ends]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def _profile(text: str) -> tuple[int, int, list[int]]:
    """Number of shingles, hash of the set, and the set's block keys."""
    found = shingles(text)
    if not len(found):
        return 0, 0, []
    least = np.full(len(_FACTORS), np.iinfo(np.uint32).max, np.uint32)
    low = (found >> np.uint64(17)).astype(np.uint32)
    for at in range(0, len(low), 2048):
        least = np.minimum(least, (low[at:at + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    keys = [xxhash.xxh64_intdigest(row.tobytes(), i) - (1 << 63)
            for i, row in enumerate(least.reshape(KEYS, ORDERS_PER_KEY))]
    return len(found), xxhash.xxh64_intdigest(found.tobytes()) - (1 << 63), keys


class _Lists:
    """Inverted lists of the sets that are not in a group yet."""

    def __init__(self, sets: list[np.ndarray], alive: np.ndarray):
        members = np.flatnonzero(alive)
        self.size = len(members)
        tokens = np.concatenate([sets[i] for i in members]) if self.size else \
            np.empty(0, np.uint64)
        owners = np.repeat(members, [len(sets[i]) for i in members])
        order = np.argsort(tokens, kind="stable")
        self.owners = owners[order]
        self.tokens, self.starts, self.lengths = np.unique(
            tokens[order], return_index=True, return_counts=True)

    def of(self, tokens: np.ndarray) -> list[np.ndarray]:
        """The lists of a set's shingles, shortest first."""
        if not len(self.tokens):
            return []
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        at = at[self.tokens[at] == tokens]
        at = at[np.argsort(self.lengths[at], kind="stable")]
        return [self.owners[s:s + n] for s, n in zip(self.starts[at], self.lengths[at])]


def _merge(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The members of sorted lists, and in how many lists each stands."""
    if sum(map(len, lists)) > HEAP_ENTRIES:
        return np.unique(np.concatenate(lists), return_counts=True)
    runs = [(member, sum(1 for _ in run))
            for member, run in groupby(heapq.merge(*[x.tolist() for x in lists]))]
    return (np.array([m for m, _ in runs], np.int64), np.array([n for _, n in runs], np.int64))


def _partners(i: int, sets: list[np.ndarray], lists: _Lists, alive: np.ndarray) -> list[int]:
    """Ungrouped sets that are similar enough to set i."""
    size = len(sets[i])
    needed = -(-PERCENT * size // 100)
    own = lists.of(sets[i])
    if len(own) < needed:
        return []
    longest = max(len(own[-1]), 2)
    long = min(needed - 1, int(needed / (0.01 * math.log2(longest) + 1)))
    short, probed = own[:len(own) - long], own[len(own) - long:]
    others, overlap = _merge(short)
    kept = alive[others] & (others != i) & (overlap >= needed - long)
    others, overlap = others[kept], overlap[kept]
    for k, owners in enumerate(probed):
        if k % 16 == 0:
            kept = overlap + len(probed) - k >= needed
            others, overlap = others[kept], overlap[kept]
            if not len(others):
                return []
        at = np.minimum(owners.searchsorted(others), len(owners) - 1)
        overlap += owners[at] == others
    sizes = np.array([len(sets[j]) for j in others.tolist()], np.int64)
    return others[100 * overlap >= PERCENT * (size + sizes - overlap)].tolist()


def group_sets(sets: list[np.ndarray]) -> list[int]:
    """For each set the first set of its group; groups are what links connect."""
    root = list(range(len(sets)))
    # Sets with too few shingles that another set shares can have no partner.
    alive = np.ones(len(sets), bool)
    lists = _Lists(sets, alive)
    shared = lists.tokens[lists.lengths > 1]
    for i, own in enumerate(sets):
        at = np.minimum(np.searchsorted(shared, own), max(len(shared) - 1, 0))
        alive[i] = len(shared) and 100 * int((shared[at] == own).sum()) >= PERCENT * len(own)
    lists = _Lists(sets, alive)
    left = int(alive.sum())
    for seed in np.flatnonzero(alive).tolist():
        if not alive[seed]:
            continue
        alive[seed], left, waiting = False, left - 1, [seed]
        while waiting:
            for other in _partners(waiting.pop(), sets, lists, alive):
                root[other] = seed
                alive[other], left = False, left - 1
                waiting.append(other)
            if left < lists.size // 2:
                lists = _Lists(sets, alive)
    return root


def _group_block(block: pa.Table) -> pa.Table:
    """Links (a, b) of document ids from the texts of one block."""
    ids = block.column("doc_id").to_pylist()
    root = group_sets([shingles(t.as_py() or "") for t in block.column("text")])
    linked = [(ids[i], ids[r]) for i, r in enumerate(root) if r != i]
    return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()),
                     "b": pa.array([b for _, b in linked], pa.int64())})


def link_similar_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    Two documents link when they share at least 80 % of all their distinct shingles together,
    and component_id is the smallest doc_id that links reach. Documents without words (NULL,
    empty or blank texts) link with nothing. Rows with a NULL doc_id keep a NULL component_id
    unless another row has the same shingles. Other columns are left out.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "similar")
    per_text(docs.withColumn("doc_id", F.col("doc_id").cast("long")), lambda: _profile,
             "n_shingles long, set_id long, keys array<long>").write.parquet(folder)
    profiles = spark.read.parquet(folder)
    filled = profiles.filter("n_shingles > 0")
    sets = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_doc"),
                                        F.first("n_shingles").alias("size"))

    postings = filled.select("set_id", F.explode("keys").alias("key"))
    shared = (postings.groupBy("key").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z"))
              .filter("a <> z").select("key", "a"))
    blocks = connected_components(
        postings.join(shared, "key").select("a", F.col("set_id").alias("b")).distinct())
    members = (blocks.join(sets, F.col("node") == F.col("set_id"))
               .filter("first_doc IS NOT NULL")
               .select("first_doc", "size", F.col("root").alias("block")))
    parts = members.groupBy("block").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts"))
    own_part = F.pmod(F.xxhash64("first_doc"), F.col("parts")).cast("int")
    members = members.join(parts, "block").select(
        "first_doc", "block", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("parts") - 1),
            lambda p: F.struct(F.least(p, own_part), F.greatest(p, own_part)))).alias("pair")
    ).checkpoint()
    small = members.count() <= SMALL_TABLE
    links = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(members) if small else members,
              F.col("doc_id") == F.col("first_doc"))
        .groupBy("block", "pair").applyInArrow(_group_block, "a long, b long"))
    groups = connected_components(links)

    # Few documents differ from their own component, so the last joins carry ids only.
    component = (sets.join(groups, F.col("first_doc") == F.col("node"), "left")
                 .select("set_id", F.coalesce("root", "first_doc").alias("component")))
    return profiles.join(component, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component"))
        .otherwise(F.col("doc_id")).alias("component_id"))
