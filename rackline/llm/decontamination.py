"""Find benchmark passages in documents with a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. As a whole window must be
contained, one necessary word per window is enough as its prefix: the one that the fewest
documents hold. Documents meet a window only where that word occurs, the word's offset fixes
where the window would start and end, and the window is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.llm.texts import ascii_lower, cased_words, rough_words
from rackline.session import checkpoint_root

#: Word lists up to this length are tested before the join, and the index is then broadcast;
#: longer ones go through a shuffled join, with the same result.
SMALL_LIST = 50_000


def _member_test(words: DataFrame) -> Callable[[Column], Column] | None:
    """A test for the lower-cased words of a table, or None if there are too many."""
    listed = [r[0] for r in words.select(F.lower("word")).distinct()
              .limit(SMALL_LIST + 1).collect()]
    if len(listed) > SMALL_LIST:
        return None
    return lambda w: w.isin(listed) if listed else F.lit(False)


def benchmark_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of ``size`` words with the items that hold them; shorter items whole."""
    words = F.col("words")
    return (
        benchmark.select("item_id", cased_words(ascii_lower(F.col("text"))).alias("words"))
        .filter(F.size("words") > 0)
        .select("item_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))),
            lambda i: F.slice(words, i, size))).alias("window"))
        .groupBy("window").agg(F.collect_set("item_id").alias("items"))
    )


def rarest_word_index(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each window with its word that the fewest documents hold, and that word's offset."""
    listed = _member_test(windows.select(F.explode("window").alias("word")))
    words = rough_words(F.col("text"))
    frequency = (
        docs.select(F.explode_outer(F.array_distinct(
            words if listed is None else F.filter(words, listed))).alias("common"))
        .groupBy("common").agg(F.count(F.lit(1)).alias("documents")))
    return (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(frequency, F.lower("word") == F.col("common"), "left")
        .groupBy("window").agg(
            F.first("items").alias("items"),
            F.min(F.struct(F.coalesce("documents", F.lit(0)), "word", "offset")).alias("rarest"))
        .select("window", "items", "rarest.word", "rarest.offset")
    )


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """How much of each document stands in ``benchmark`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside any occurrence of a window), items (sorted
    item ids as strings) and contaminated. Rows equal in doc_id and text are one document.
    NULL or empty texts have no words and no hits, and empty items match nothing. Other
    columns of either table are ignored.
    """
    checkpoint_root(docs.sparkSession)
    tokens = docs.select("doc_id", F.xxhash64("text").alias("version"),
                         cased_words(F.col("text")).alias("words"))
    index = rarest_word_index(docs, benchmark_windows(benchmark, size)).checkpoint()
    listed = _member_test(index)

    words = F.col("words")
    places = F.array_compact(F.transform(
        words, lambda w, i: F.when(F.lit(True) if listed is None else listed(F.lower(w)), i)))
    context = F.transform(places, lambda i: F.struct(
        ascii_lower(F.get(words, i)).alias("word"), i.alias("place"),
        F.transform(F.slice(words, F.greatest(i - size + 2, F.lit(1)), 2 * size - 1),
                    ascii_lower).alias("near")))
    # One more row without a word keeps every document and carries its length.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("word"),
                             F.size(words).alias("place"),
                             F.array().cast("array<string>").alias("near")))
    # The outer form spares Spark a second evaluation of the arrays to drop empty ones early.
    met = tokens.select("doc_id", "version", F.explode_outer(F.concat(whole, context)).alias("at")) \
        .select("doc_id", "version", "at.*")
    index = index.withColumnRenamed("word", "rare_word")
    start = F.col("place") - F.col("offset")
    in_near = start - F.greatest(F.col("place") - size + 1, F.lit(0)) + 1
    contained = (F.col("word") == F.col("rare_word")) & (start >= 0) & (
        F.slice("near", F.greatest(in_near, F.lit(1)), F.size("window")) == F.col("window"))
    found = (
        met.join(index if listed is None else F.broadcast(index), contained, "left")
        .filter(F.col("word").isNull() | F.col("window").isNotNull())
        .groupBy("doc_id", "version").agg(
            F.max(F.when(F.col("word").isNull(), F.col("place"))).cast("long").alias("n_words"),
            F.array_sort(F.collect_set(F.when(F.col("window").isNotNull(), F.struct(
                start.alias("start"), (start + F.size("window")).alias("end")))))
            .alias("spans"),
            F.collect_set("items").alias("items"))
    )
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0)))
            .alias("n"),
            F.greatest(done["upto"], s["end"]).alias("upto")),
        lambda done: done["n"].cast("long"))
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten("items")).cast("array<string>")).alias("items"),
        (F.size("spans") > 0).alias("contaminated"))
