"""Find licence notices in documents through a positional index of rare licence words.

Every template is a notice with one mandatory key phrase. The corpus decides which word of
each key phrase is rarest; that word is the phrase's entry in the index, together with its
position in the phrase. A document looks its words up in the index, which aligns a template
with the text, and an alignment counts only where the whole key phrase stands. All of it is
row-local, so no text is shuffled, and a phrase is found however often it occurs.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rackline.llm.texts import cased_words, python_words, rough_words


class Template(NamedTuple):
    label: str
    phrase: str     # must stand word by word
    notice: str     # the usual wording around the phrase; raises the score


#: Plain mentions of the most common licences.
MENTIONS = (
    Template("gpl", "gnu general public license",
             "under the terms of the gnu general public license as published by the free "
             "software foundation"),
    Template("apache", "apache license", "licensed under the apache license version 2 0"),
    Template("cc-by", "cc by", "this work is licensed under cc by 4 0"),
    Template("mit", "mit license", "released under the mit license"),
)

#: Phrases from the licences' own texts, which often stand without the licence's name.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification "
             "are permitted"),
    Template("lgpl", "gnu lesser general public license",
             "under the terms of the gnu lesser general public license as published by the "
             "free software foundation"),
    Template("mpl", "mozilla public license",
             "subject to the terms of the mozilla public license v 2 0"),
    Template("epl", "eclipse public license",
             "made available under the terms of the eclipse public license"),
    Template("cc-by", "creative commons attribution",
             "licensed under a creative commons attribution 4 0 international license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)


def word_rarity(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of a fixed, short vocabulary over all documents."""
    listed = F.array(*[F.lit(w) for w in vocabulary])
    found = docs.select(F.explode_outer(F.concat(
        F.array_intersect(F.coalesce(rough_words(F.col("text")), F.array()), listed), F.array(F.lit("")))).alias("word"))
    counts = {r["word"]: r["count"] for r in found.groupBy("word").count().collect()}
    total = counts.get("", 0)       # every document adds one empty word
    return {w: math.log((total + 1) / (counts.get(w, 0) + 1)) + 1e-6 for w in vocabulary}


def _strings(words: list[str]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def scan_licenses(docs: DataFrame, mentions: tuple[Template, ...] = MENTIONS,
                  notices: tuple[Template, ...] = NOTICES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), whatever other columns it has.

    n_words; n_base, first_word and last_word: places of the ``mentions`` phrases, counted in
    words from 0; base_labels: labels of those; labels: labels of all templates found;
    score: the largest share of a notice, weighted by rarity, that stands around its phrase.
    A NULL or empty text has no words, no labels and score 0. Repeated rows stay repeated.
    """
    templates = [*mentions, *notices]
    phrases = [python_words(t.phrase) for t in templates]
    notice_words = [python_words(t.notice) for t in templates]
    vocabulary = sorted({w for words in phrases + notice_words for w in words})
    idf = word_rarity(docs, vocabulary)

    postings: dict[str, list[Column]] = {}
    weights, leads = [], []
    for i, (phrase, notice) in enumerate(zip(phrases, notice_words)):
        offset = max(range(len(phrase)), key=lambda k: (idf[phrase[k]], -k))
        postings.setdefault(phrase[offset], []).append(
            F.struct(F.lit(i).alias("template"), F.lit(offset).alias("offset")))
        leads.append(next(k for k in range(len(notice))
                          if notice[k:k + len(phrase)] == phrase))
        total = sum(idf[w] for w in notice)
        weights.append([idf[w] / total for w in notice])
    index = F.create_map(*[c for word, entries in postings.items()
                           for c in (F.lit(word), F.array(*entries))])
    phrase_of = F.array(*[_strings(p) for p in phrases])
    notice_of = F.array(*[F.array(*[
        F.struct(F.lit(w).alias("word"), F.lit(k - lead).alias("at"), F.lit(x).alias("weight"))
        for k, (w, x) in enumerate(zip(notice, weight))])
        for notice, weight, lead in zip(notice_words, weights, leads)])
    label_of = _strings([t.label for t in templates])

    # F.lower maps one letter beyond ASCII, the Kelvin sign, to an ASCII one.
    lowered = F.lower(F.replace("text", F.lit("\u212a"), F.lit("\u03ba")))
    words = F.col("words")
    scanned = (
        docs.select("doc_id", cased_words(lowered).alias("words"))
        .withColumn("rare", F.array_compact(F.transform(
            words, lambda w, i: F.when(w.isin(list(postings)), i))))
        .withColumn("aligned", F.flatten(F.transform("rare", lambda i: F.transform(
            index[F.get(words, i)],
            lambda e: F.struct(e["template"].alias("template"),
                               (i - e["offset"]).alias("start"))))))
        .withColumn("found", F.filter("aligned", lambda a: (a["start"] >= 0) & (
            F.slice(words, F.greatest(a["start"] + 1, F.lit(1)),
                    F.size(F.get(phrase_of, a["template"])))
            == F.get(phrase_of, a["template"]))))
        .withColumn("base", F.filter("found", lambda a: a["template"] < len(mentions)))
        .withColumn("shares", F.transform("found", lambda a: F.aggregate(
            F.get(notice_of, a["template"]), F.lit(0.0),
            lambda total, n: total + F.when(
                F.get(words, a["start"] + n["at"]) == n["word"], n["weight"]).otherwise(0.0))))
    )

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(
            places, lambda a: F.get(label_of, a["template"])))), ",")

    starts = F.transform("base", lambda a: a["start"].cast("long"))
    return scanned.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.least(F.coalesce(F.array_max("shares"), F.lit(0.0)), F.lit(1.0)).alias("score"))
