"""Heading outlines equal a line-by-line Python reading of the same small documents."""

from __future__ import annotations

import re

from rackline.operators.outlines import FENCE, TOC_MARKER, document_outlines
from tests.conftest import rows

DOCS = [
    (1, "# Title\ntext\n## Table of Contents\n## Part [one](http://x/y)\n```\n# not a heading\n```\n"
        "### Deep  spaces\n###### Six"),
    (2, "  \t# Indented title\r\n```python\n# still code\n"),  # fence never closed
    (3, ""),
    (4, None),
    (5, "no headings here\nat all"),
    (6, "#\n#NoSpace\n## a-b_c d!e\n## a-b_c d!e"),  # bare hash, no space, repeated anchors
]


def _anchor(line: str) -> str:
    if re.search(r"\[.*\]\(.*\)", line):
        line = re.sub(r"\]\((.*)\)", "]", line)
    kept = re.sub(r"[^A-Za-z0-9 _-]", "", line)
    kept = kept.replace(" ", "", 1)
    return re.sub(r"-+", "-", kept.replace(" ", "-").lower())


def _outline(doc_id, text):
    out, fenced = [], False
    for i, raw in enumerate(re.split(r"\r?\n", text), start=1):
        if TOC_MARKER in raw:
            continue
        line = raw.strip(" \t")
        if line.startswith(FENCE):
            fenced = not fenced
            continue
        if fenced or not line.startswith("#"):
            continue
        level = len(line) - len(line.lstrip("#"))
        title = line.split(" ", 1)[1] if " " in line else line
        anchor = _anchor(line)
        entry = " " * ((min(level, 5) - 1) * 2) + f"- [{title}](#{anchor})"
        out.append((doc_id, i, level, title, anchor, entry))
    return out


def test_outlines_match_line_reading(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    got = document_outlines(docs)
    assert got.columns == ["doc_id", "line_no", "level", "title", "anchor", "entry"]
    want = sorted((r for d, t in DOCS if t is not None for r in _outline(d, t)), key=repr)
    assert rows(got) == want
    assert any(r[1] == 4 and r[4] == "part-one" for r in want)
    assert not any(r[0] == 2 and r[1] > 1 for r in want)
