"""Heading outlines (tables of contents) of Markdown documents.

Rules: lines containing ``## Table of Contents`` are dropped and the rest
trimmed; a line starting with three backticks opens or closes a fenced
block; outside fences a line starting with ``#`` is a heading. Entries are
indented two spaces per level after the first (capped at level 5) and link
to an anchor made from the heading text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOC_MARKER = "## Table of Contents"
FENCE = "```"


def anchor(line) -> F.Column:
    """Link anchor of a heading line.

    The first link target ``](...)`` (greedy) is removed; only ASCII letters,
    digits, spaces, ``_`` and ``-`` are kept; the first space is removed and
    the others become ``-``; the result is lower-cased and runs of ``-``
    are squeezed. Repeated anchors are not made unique.
    """
    unlinked = F.when(line.rlike(r"\[.*\]\(.*\)"),
                      F.regexp_replace(line, r"\]\((.*)\)", "]")).otherwise(line)
    kept = F.regexp_replace(unlinked, r"[^A-Za-z0-9 _-]", "")
    no_first_space = F.regexp_replace(kept, r"\A([^ ]*) ", "$1")
    dashed = F.lower(F.replace(no_first_space, F.lit(" "), F.lit("-")))
    return F.regexp_replace(dashed, "-+", "-")


def document_outlines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per heading: (doc_id, line_no, level, title, anchor, entry).

    Only heading and fence lines leave the per-document explode; fence
    parity is a running count over those few lines of each document.
    """
    lines = documents.select("doc_id", F.posexplode(F.split(F.col(text_col), r"\r?\n"))
                             .alias("_i", "_raw"))
    line = F.regexp_replace(F.col("_raw"), r"\A[ \t]+|[ \t]+\z", "")
    marks = (lines.filter(~F.col("_raw").contains(TOC_MARKER))
             .select("doc_id", (F.col("_i") + 1).cast("int").alias("line_no"), line.alias("line"))
             .filter(F.col("line").startswith("#") | F.col("line").startswith(FENCE)))
    w = (Window.partitionBy("doc_id").orderBy("line_no")
         .rowsBetween(Window.unboundedPreceding, -1))
    fences_before = F.coalesce(F.sum(F.when(F.col("line").startswith(FENCE), 1).otherwise(0))
                               .over(w), F.lit(0))
    headings = (marks.withColumn("_open", fences_before % 2 == 1)
                .filter(~F.col("_open") & ~F.col("line").startswith(FENCE)))
    level = F.length(F.regexp_extract("line", r"\A(#+)", 1))
    title = F.when(F.instr("line", " ") > 0,
                   F.col("line").substr(F.instr("line", " ") + 1, F.length("line"))) \
        .otherwise(F.col("line"))
    out = headings.select("doc_id", "line_no", level.cast("int").alias("level"),
                          title.alias("title"), anchor(F.col("line")).alias("anchor"))
    indent = F.repeat(F.lit(" "), (F.least(F.col("level"), F.lit(5)) - 1) * 2)
    return out.withColumn("entry", F.concat(indent, F.lit("- ["), F.col("title"), F.lit("](#"),
                                            F.col("anchor"), F.lit(")")))
