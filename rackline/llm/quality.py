"""Grade texts with an ordinal regression on hashed character sequences.

Every three bytes in a row are hashed to one of a few thousand weights. A text's grade is above
a threshold with a probability that depends on its weighted sum minus that threshold; all
thresholds share the weights and are ordered, so probabilities fall with the grade.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.llm.texts import per_text

BUCKETS = 4096
#: Graded texts to learn from, at most, picked by hashed id.
LEARN_DOCUMENTS = 10_000
STEPS = 200
#: Documents are selected that reach the lowest good grade with this probability.
SELECT_AT = 0.5


class GradeModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def hashed_sequences(text: str) -> np.ndarray:
    """Square roots of the shares of each hashed three-byte sequence; length 1 in all."""
    raw = np.frombuffer(text.encode() + b"\0\0\0", np.uint8).astype(np.uint32)
    key = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    counts = np.bincount(key * np.uint32(2_654_435_761) >> np.uint32(20), minlength=BUCKETS)
    return np.sqrt(counts / len(key)).astype(np.float32)


def fit_grades(texts: list[str], grades: list[int]) -> GradeModel:
    """Fit weights and ordered thresholds by gradient descent on the likelihood."""
    top = max([1, *grades])
    if not texts:
        return GradeModel(np.zeros(BUCKETS, np.float32), np.zeros(top))
    x = np.stack([hashed_sequences(t) for t in texts])
    above = np.array(grades)[:, None] > np.arange(top)[None, :]
    weights = np.zeros(BUCKETS, np.float32)
    thresholds = np.linspace(-0.5, 0.5, top)
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in (weights, thresholds)]
    for step in range(1, STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip((x @ weights)[:, None] - thresholds, -30, 30)))
        miss = (p - above) / len(x)
        slopes = (miss.sum(axis=1).astype(np.float32) @ x + 1e-5 * weights, -miss.sum(axis=0))
        for value, slope, (mean, spread) in zip((weights, thresholds), slopes, moments):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope ** 2 - spread)
            value -= 0.2 * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        thresholds.sort()
    return GradeModel(weights, thresholds)


def learn_grades(docs: DataFrame, graded: DataFrame) -> GradeModel:
    """Fit on at most LEARN_DOCUMENTS texts with a grade from 0 up in ``graded``."""
    picked = (graded.select("doc_id", "grade").dropna()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCUMENTS))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .filter(F.col("text").isNotNull()).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return fit_grades([r["text"] for r in rows], [r["grade"] for r in rows])


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """doc_id, expected_grade, tail (probability of grade 1 or better) and selected.

    Every row of ``docs`` (doc_id, text) is graded over its whole text. NULL and empty texts
    are never selected and get grade 0. Other columns are left out.
    """
    def start():
        def grade(text: str) -> tuple:
            if not text:
                return 0.0, 0.0, False
            total = float(hashed_sequences(text) @ model.weights)
            p = 1 / (1 + np.exp(-np.clip(total - model.thresholds, -30, 30)))
            return float(p.sum()), float(p[0]), bool(p[0] >= SELECT_AT)
        return grade

    return per_text(docs, start, "expected_grade double, tail double, selected boolean")
