"""The trie of conversation beginnings: which conversations share their first turns.

Conversations are sorted by their turns and cut into shards at sampled splitters. All
conversations of a trie node stand next to each other in that order, so a node lies in one shard
unless it is on the path of a splitter. The trie of these paths, the skeleton, is sent to all
tasks. Each shard finishes its other nodes alone, and adds up what it knows of skeleton nodes;
those partial figures are combined afterwards.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterator
from operator import eq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.session import checkpoint_root, work_dir

#: Characters of a turn's digest.
WIDTH = 32
#: Conversations sampled for each shard to find the splitters.
SAMPLED = 16
#: Conversation ids that a shard hands on in one row.
IDS_AT_ONCE = 50_000

FIELDS = ("conv_id long, depth long, parent_conv_id long, parent_node long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, node long, "
          "ends string")
NAMES = [f.split()[0] for f in FIELDS.split(", ")]
KINDS = [pa.string() if f.endswith("string") else pa.int64() for f in FIELDS.split(", ")]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """conv_id, path (the digests of its turns in order) and words (of each turn)."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(
        F.col("turn").isNotNull().alias("known"), "turn",
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
    paths = turns.filter("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")).select(
        "conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words"))
    if conversations is None:
        return paths
    named = conversations.select(F.col("conv_id").cast("long")).filter("conv_id IS NOT NULL")
    return named.distinct().join(paths, "conv_id", "full").select(
        "conv_id", F.coalesce("path", F.lit("")).alias("path"),
        F.coalesce("words", F.array().cast("array<int>")).alias("words"))


def _turns(path: str) -> list[str]:
    return [path[i:i + WIDTH] for i in range(0, len(path), WIDTH)]


def _shared_length(one: list[str], other: list[str]) -> int:
    """How many first turns two conversations have in common."""
    return next((i for i, same in enumerate(map(eq, one, other)) if not same),
                min(len(one), len(other)))


def choose_splitters(sample: list[tuple[str, int]], shards: int) -> list[tuple[str, float]]:
    """Where to cut the sorted conversations, as (path, conv_id), from sampled ones.

    A splitter is as short as tells it from the sampled conversation before it. Only equal
    conversations are parted by their ids.
    """
    sample = sorted(set(sample))
    found = []
    for i in range(1, shards):
        at = i * len(sample) // shards
        if at == 0 or at == (i - 1) * len(sample) // shards:
            continue
        (before, _), (path, conv_id) = sample[at - 1], sample[at]
        if before == path:
            found.append((path, conv_id))
        else:
            depth = _shared_length(_turns(before), _turns(path)) + 1
            found.append((path[:depth * WIDTH], -math.inf))
    return found


class Skeleton:
    """The trie of all splitter paths. Nodes are numbered; 0 is the root."""

    def __init__(self, splitters: list[tuple[str, float]]):
        self.below: list[dict[str, int]] = [{}]
        self.parents: list[int | None] = [None]
        for path, _ in splitters:
            node = 0
            for digest in _turns(path):
                if digest not in self.below[node]:
                    self.below[node][digest] = len(self.below)
                    self.below.append({})
                    self.parents.append(node)
                node = self.below[node][digest]


class _Open:
    """A node whose conversations are being read."""

    __slots__ = ("digest", "words", "node", "onward", "least", "members", "children", "leaves",
                 "saved", "ends", "hashed", "rows")

    def __init__(self, digest: str, words: int, node: int | None, onward: bool):
        self.digest, self.words = digest, words
        self.node = node            # its number in the skeleton, if it is there
        self.onward = onward        # whether the next shard goes on with it
        self.least: int | None = None
        self.members = self.children = self.leaves = self.saved = 0
        self.ends: list[str] = []
        self.hashed = None
        self.rows: list[list] = []  # finished children that wait for this node's smallest id


class ShardScan:
    """Builds the part of the trie that lies in one shard from its sorted conversations."""

    def __init__(self, skeleton: Skeleton, following: list[str] | None):
        self.skeleton, self.following = skeleton, following
        self.open = [_Open("", 0, 0, following is not None)]
        self.done: list[list] = []

    def add(self, conv_id: int, path: list[str], words: list[int]) -> None:
        kept = next((i for i, (node, digest) in enumerate(zip(self.open[1:], path))
                     if node.digest != digest), min(len(self.open) - 1, len(path)))
        self._close(kept + 1)
        for depth in range(kept, len(path)):
            above, digest = self.open[-1], path[depth]
            node = None if above.node is None else self.skeleton.below[above.node].get(digest)
            onward = above.onward and self.following[depth:depth + 1] == [digest]
            self.open.append(_Open(digest, words[depth], node, onward))
        last = self.open[-1]
        last.members += 1
        last.least = conv_id if last.least is None else min(last.least, conv_id)
        last.ends.append(str(conv_id))
        if len(last.ends) >= IDS_AT_ONCE:
            self._pass_on(last)

    def finish(self) -> list[list]:
        self._close(0)
        return self.take()

    def take(self) -> list[list]:
        done, self.done = self.done, []
        return done

    def _pass_on(self, node: _Open) -> None:
        """Hash the ids read so far, or hand them on if other shards have more of them."""
        text = ",".join(node.ends)
        if node.node is not None:
            self.done.append([int(node.ends[0]), *[None] * 8, node.node, text])
        else:
            if node.hashed is None:
                node.hashed = hashlib.sha256()
            elif text:
                node.hashed.update(b",")
            node.hashed.update(text.encode())
        node.ends = []

    def _close(self, upto: int) -> None:
        while len(self.open) > upto:
            node = self.open.pop()
            if node.ends or node.node is None and node.hashed is None:
                self._pass_on(node)
            # What a node counts once is counted where its last conversation stands.
            last = not node.onward
            node.saved += (node.members - last) * node.words
            node.leaves += last and not node.children
            row = [node.least, len(self.open), None, None, node.members, node.children,
                   node.leaves, node.saved, node.hashed and node.hashed.hexdigest(), node.node,
                   None]
            for child in node.rows:
                child[2] = node.least
            self.done += node.rows
            above = self.open[-1] if self.open else None
            if above is not None:
                above.least = node.least if above.least is None else min(above.least, node.least)
                above.members += node.members
                above.children += last
                above.leaves += node.leaves
                above.saved += node.saved
            if node.node is None and above.node is None:
                above.rows.append(row)
            else:
                row[3] = above and above.node
                self.done.append(row)


def _batch(rows: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows), KINDS)], names=NAMES)


def _hash_shared_ends(parts: DataFrame) -> DataFrame:
    """node and ends_sha256 from the lists of ids (node, conv_id, ends) of all shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            for number, ends in zip(batch.column(0).to_pylist(), batch.column(1)):
                if number != node:
                    if node is not None:
                        yield made(node, hashed)
                    node, hashed = number, hashlib.sha256()
                else:
                    hashed.update(b",")
                hashed.update(ends.as_py().encode())
        if node is not None:
            yield made(node, hashed)

    def made(node: int, hashed) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [hashed.hexdigest()]})

    return (parts.repartition("node").sortWithinPartitions("node", "conv_id")
            .select("node", "ends").mapInArrow(run, "node long, ends_sha256 string"))


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct conversation beginnings of ``turns`` (conv_id, turn, role, text).

    ``conversations`` (conv_id) may name conversations without any turn. Returns one row per
    node: conv_id (the smallest that starts with it), depth (number of turns; the root has 0),
    parent_conv_id (conv_id of the node one turn shorter), n_convs (how many start with it),
    n_children, n_leaves (nodes without children in its subtree, itself included), saved_tokens
    (words that its subtree need not repeat when every node is stored once) and ends_sha256
    (SHA-256 of the ids, in ascending order with commas, of conversations that end there). The
    last turn of a node is turn number ``depth`` of conversation ``conv_id``.

    Turns are ordered by ``turn``, NULL first; equal ones by a digest of their content. NULL
    roles and texts count as empty. Rows without conv_id belong to no conversation and are left
    out, as are other columns. Without conversations there are no nodes. A conversation is held
    in memory as digests, about 100 bytes a turn.
    """
    spark = turns.sparkSession
    checkpoint_root(spark)
    paths = conversation_paths(turns, conversations).checkpoint()
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = SAMPLED * shards / max(paths.count(), 1)
    chosen: Column = F.pmod(F.xxhash64("conv_id"), F.lit(1 << 30)) < math.ceil(share * (1 << 30))
    splitters = choose_splitters(
        [tuple(r) for r in paths.filter(chosen).select("path", "conv_id").collect()], shards)
    skeleton = Skeleton(splitters)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column(1).to_pylist(), batch.column(0).to_pylist())
            yield batch.append_column("shard", pa.array(
                [bisect.bisect_right(splitters, key) for key in keys], pa.int32()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, part = None, None
        for whole in batches:
            for batch in (whole.slice(i, 2000) for i in range(0, whole.num_rows, 2000)):
                for conv_id, path, words, number in zip(*(c.to_pylist() for c in batch.columns)):
                    if number != shard:
                        if part is not None:
                            yield _batch(part.finish())
                        shard, part = number, ShardScan(skeleton, _turns(splitters[number][0])
                                                        if number < len(splitters) else None)
                    part.add(conv_id, _turns(path), words)
                if rows := part.take():
                    yield _batch(rows)
        if part is not None:
            yield _batch(part.finish())

    folder = work_dir(spark, "prefix-trie")
    (paths.mapInArrow(deal, "conv_id long, path string, words array<int>, shard int")
     .repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "path", "conv_id")
     .mapInArrow(scan, FIELDS).write.parquet(folder))
    rows = spark.read.schema(FIELDS).parquet(folder)

    # The skeleton has at most as many nodes as the splitters have turns.
    above = spark.createDataFrame(list(enumerate(skeleton.parents)), "node long, parent_node long")
    shared = (
        rows.filter("node IS NOT NULL AND ends IS NULL").groupBy("node").agg(
            F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(F.broadcast(above), "node")
        .join(_hash_shared_ends(rows.filter("ends IS NOT NULL")), "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .checkpoint())
    parents = F.broadcast(shared.select(F.col("node").alias("parent_node"),
                                        F.col("conv_id").alias("shared_parent")))
    kept = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    nodes = rows.filter("node IS NULL").select("parent_conv_id", "parent_node", *kept).unionByName(
        shared.select(F.lit(None).cast("long").alias("parent_conv_id"), "parent_node", *kept))
    return nodes.join(parents, "parent_node", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"),
        *kept[2:])
