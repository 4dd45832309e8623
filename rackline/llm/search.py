"""Rank documents for search items by their words.

Every task turns its documents into inverted lists of the words that are searched for, stored in
compressed blocks that each know their highest possible score. An item's lists are read from the
most to the least valuable one. Once the lists left could not lift a new document among the best
any more, only documents already found are looked up in them, and a block is unpacked only if
its highest score could still make a difference. The best of all tasks are then merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rackline.llm.texts import ascii_lower, cased_words

#: Items that are searched for in one pass over the documents.
ITEMS_AT_ONCE = 2_000
#: Documents that a task indexes together, after a first few that set the mark for the rest.
DOCS_AT_ONCE, FIRST_DOCS = 1 << 14, 1 << 10
#: Postings in a block.
BLOCK = 128
#: Scores are made of an occurrence's part, in millionths, and its word's weight, in thousandths.
ONE = 1_000_000_000

#: ASCII upper case to lower case, and everything in ASCII but letters and digits to a blank.
_TO_WORDS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32
                  for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text in UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


class InvertedLists:
    """Compressed inverted lists over some documents.

    A posting is the distance from its block's first document and the word's occurrences there.
    """

    def __init__(self, terms: np.ndarray, docs: np.ndarray, counts: np.ndarray,
                 damping: np.ndarray, n_terms: int):
        """Postings in ascending order of documents, and 8 m of every document."""
        order = np.argsort(terms, kind="stable")
        terms, docs, counts = terms[order], docs[order], counts[order]
        self._damping = damping
        starts = np.searchsorted(terms, np.arange(n_terms + 1))
        n_blocks = -(-np.diff(starts) // BLOCK)
        #: The blocks of term t are first_block[t] to first_block[t + 1].
        self.first_block = np.concatenate([[0], np.cumsum(n_blocks)])
        within = np.arange(self.first_block[-1]) - np.repeat(self.first_block[:-1], n_blocks)
        self._start = np.repeat(starts[:-1], n_blocks) + within * BLOCK
        self._end = np.minimum(self._start + BLOCK, np.repeat(starts[1:], n_blocks))
        self.first_doc = docs[self._start]
        self._gaps = (docs - np.repeat(self.first_doc, self._end - self._start)).astype(
            np.min_scalar_type(len(damping)))
        self._counts = counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
        parts = self._parts(docs, counts)
        self.highest = np.maximum.reduceat(parts, self._start) if len(parts) else parts
        self.highest_of_term = np.zeros(n_terms, np.int64)
        full = np.flatnonzero(n_blocks)
        if len(full):
            self.highest_of_term[full] = np.maximum.reduceat(self.highest, self.first_block[full])

    def _parts(self, docs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        counts = counts.astype(np.int64)
        return ONE * counts // (1000 * counts + self._damping[docs])

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and score parts of the postings in some blocks, in order."""
        sizes = self._end[blocks] - self._start[blocks]
        before = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self._start[blocks] - before, sizes)
        docs = np.repeat(self.first_doc[blocks], sizes) + self._gaps[at]
        return docs, self._parts(docs, self._counts[at])

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int,
               mark: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may be among the ``k`` best, and their scores.

        ``mark`` is a score that k documents are known to reach. Those that reach the mark
        found in the end are all returned, so equal scores can be settled later.
        """
        highest = weights * self.highest_of_term[terms]
        order = np.argsort(-highest, kind="stable")
        order = order[highest[order] > 0]
        terms, weights, highest = terms[order], weights[order], highest[order]
        #: What all lists from this one on can add together.
        rest = np.append(np.cumsum(highest[::-1])[::-1], 0)
        scores = np.zeros(len(self._damping), np.int64)
        at = 0
        while at < len(terms) and rest[at] >= mark:
            docs, parts = self.unpack(np.arange(*self.first_block[terms[at]:terms[at] + 2]))
            scores[docs] += weights[at] * parts
            at += 1
            if len(scores) > k:
                mark = max(mark, int(np.partition(scores, -k)[-k]))
        found = np.flatnonzero((scores > 0) & (scores + rest[at] >= mark))
        for i in range(at, len(terms)):
            if not len(found):
                break
            first, last = self.first_block[terms[i]:terms[i] + 2]
            block = first + np.maximum(
                np.searchsorted(self.first_doc[first:last], found, side="right") - 1, 0)
            hopeful = scores[found] + weights[i] * self.highest[block] + rest[i + 1] >= mark
            found, block = found[hopeful], block[hopeful]
            docs, parts = self.unpack(np.unique(block))
            place = np.minimum(np.searchsorted(docs, found), max(len(docs) - 1, 0))
            if len(docs):
                scores[found] += np.where(docs[place] == found, weights[i] * parts[place], 0)
        found = found[scores[found] >= max(mark, 1)]
        return found, scores[found]


def _count_words(docs: DataFrame, wanted: dict[bytes, int]) -> dict[int, int]:
    """How many documents hold each wanted word; at -1 how many have words, at -2 all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                words = words_of(text.as_py())
                held.update(map(wanted.__getitem__, wanted.keys() & words))
                held[-1] += bool(words)
                held[-2] += len(words)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(held), pa.int32()), pa.array(list(held.values()), pa.int64())],
            names=["term", "number"])

    counted = docs.select("text").mapInArrow(run, "term int, number long")
    return {r["term"]: r["number"] for r in
            counted.groupBy("term").agg(F.sum("number").alias("number")).collect()}


def _search(docs: DataFrame, items: dict, k: int) -> DataFrame:
    """Every task's best documents (item, doc_id, score) for ``items`` (words by position)."""
    wanted = {word: i for i, word in enumerate({w for words in items.values() for w in words})}
    held = _count_words(docs, wanted)
    n_docs, n_words = held.get(-1, 0), held.get(-2, 0)
    weight = {i: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1)))
              for i in wanted.values()}
    queries = []
    for item, words in items.items():
        terms = np.array([wanted[w] for w in words], np.int64)
        queries.append((item, terms, np.array([weight[t] for t in terms.tolist()], np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.empty(0, np.int64), [], 0) for item, _, _ in queries}
        ids, postings, damping = [], [], []

        def search() -> None:
            terms, places, counts = np.array(postings, np.int64).reshape(-1, 3).T
            lists = InvertedLists(terms, places, counts, np.array(damping, np.int64), len(wanted))
            for item, terms, weights in queries:
                scores, names, mark = best[item]
                found, more = lists.search(terms, weights, k, mark)
                if len(found):
                    scores = np.concatenate([scores, more])
                    names = names + [ids[i] for i in found.tolist()]
                    first = sorted(range(len(names)), key=lambda i: (
                        -scores[i], names[i] is not None, names[i]))[:k]
                    scores, names = scores[first], [names[i] for i in first]
                    best[item] = scores, names, int(scores[-1]) if len(names) == k else 0

        upto = FIRST_DOCS
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                if words:
                    counts = Counter(words)
                    postings += [(wanted[w], len(ids), counts[w]) for w in wanted.keys() & counts]
                    damping.append(8 * (10 + 90 * len(words) * n_docs // n_words))
                    ids.append(doc_id)
                if len(ids) == upto:
                    search()
                    ids, postings, damping, upto = [], [], [], DOCS_AT_ONCE
        if ids:
            search()
        for item, (scores, names, _) in best.items():
            if len(names):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(names), pa.int32()), pa.array(names, pa.int64()),
                     pa.array(scores)], names=["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "item int, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``docs`` (doc_id, text) for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score. A word weighs the more the fewer documents
    hold it, and counts for more the more often it occurs in a document, with less for each
    further time and in long documents. Equal scores are ranked by ascending doc_id, NULL first.

    Texts that are NULL or without words are found by no item and find nothing. Rows with the
    same item_id are one item with the words of all of them, a NULL item_id included. Repeated
    document rows are ranked each by itself. Other columns are left out.
    """
    spark = docs.sparkSession
    searched = items.select("item_id", F.explode(F.array_distinct(
        cased_words(ascii_lower(F.col("text"))))).alias("word")).groupBy("item_id").agg(
        F.collect_set("word").alias("words"))
    passes = -(-searched.count() // ITEMS_AT_ONCE)
    found = None
    for number in range(passes):
        rows = searched.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        best = _search(docs, {i: [w.encode() for w in r["words"]] for i, r in enumerate(rows)}, k)
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        named = best.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")
        found = named if found is None else found.union(named)
    if found is None:
        found = searched.select("item_id", F.lit(0).cast("long").alias("doc_id"),
                                F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_first())
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
