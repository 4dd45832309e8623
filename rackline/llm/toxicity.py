"""Score texts for toxicity by how well two zstandard dictionaries compress them.

One dictionary is trained on ordinary text. The other is trained on the words that toxic texts hold
clearly more often than ordinary ones, and stands on top of the first. A window of text that the
toxic dictionary makes shorter than the ordinary one holds toxic wording. The gains of all windows
of a text are turned into a probability by a logistic curve fitted on held-back labels.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.llm.texts import per_text

#: Labelled texts to learn from, at most: toxic ones, ordinary ones.
LEARN_TOXIC, LEARN_ORDINARY = 3000, 9000
#: Bytes of text compressed at a time, and bytes of each dictionary.
WINDOW, ORDINARY_BYTES, TOXIC_BYTES = 128, 8192, 2048
#: Windows of ordinary text to train its dictionary on, picked evenly from whole texts.
DICTIONARY_WINDOWS = 80_000
#: A word is typical of toxic text if toxic texts hold it this many times as often as ordinary ones.
TYPICAL_RATIO = 4

_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def _windows(text: str) -> list[bytes]:
    raw = text.lower().encode()
    return [raw[i:i + WINDOW] for i in range(0, max(1, len(raw)), WINDOW)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    search = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=15, hash_log=14,
        chain_log=14, search_log=4, write_content_size=0, write_dict_id=0, write_checksum=0)
    trained = zstandard.ZstdCompressionDict(dictionary,
                                            dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    trained.precompute_compress(compression_params=search)
    return zstandard.ZstdCompressor(compression_params=search, dict_data=trained)


def _gain_features(model_ordinary: bytes, model_toxic: bytes):
    """A function of a text: the shape of its windows' gains."""
    ordinary = _compressor(model_ordinary).compress
    toxic = _compressor(model_toxic + model_ordinary).compress

    def features(text: str) -> np.ndarray:
        gains = np.array([len(ordinary(w)) - len(toxic(w)) for w in _windows(text)], float)
        high = np.maximum(gains - 2, 0)
        return np.array([1.0, gains.mean(), min(gains.max(), 12.0), (gains >= 3).mean(),
                         np.log1p(high.sum()), high.mean()])
    return features


def _train_dictionary(size: int, samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, samples, k=32, d=8).as_bytes()
    except zstandard.ZstdError:
        return b" ".join(samples)[-size:]


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Train dictionaries on three quarters of the texts and the curve on the last quarter."""
    if not texts:
        return ToxicityModel(b"", b"", (-20.0, 0, 0, 0, 0, 0))
    learn = [(t, y) for i, (t, y) in enumerate(zip(texts, toxic)) if i % 4]
    fit = [(t, y) for i, (t, y) in enumerate(zip(texts, toxic)) if i % 4 == 0]
    plain = [t for t, y in learn if not y]
    foul = list(dict.fromkeys(t for t, y in learn if y))
    ordinary_texts = Counter(w for t in plain for w in set(_WORD.findall(t.lower())))
    # Words of texts that are merely copied keep the same neighbours, so these are counted.
    before: dict[str, set[str]] = defaultdict(set)
    texts_words = [_WORD.findall(t.lower()) for t in foul]
    toxic_texts = Counter(w for words in texts_words for w in set(words))
    for words in texts_words:
        for previous, word in zip(["", *words], words):
            if len(word) > 3:
                before[word].add(previous)
    typical = set()
    for word, others in before.items():
        held = min(toxic_texts[word], len(others))
        chance = len(foul) * (ordinary_texts[word] + 1) / (len(plain) + 1)
        # The last bound leaves less than one word in the whole vocabulary to chance.
        if held >= TYPICAL_RATIO * chance and (
                held * np.log(held / chance) - held + chance > np.log(len(before))):
            typical.add(word)
    samples = [" ".join(w for w in dict.fromkeys(words) if w in typical).encode()
               for words in texts_words]
    windows = [w for t in plain for w in _windows(t)]
    every = -(-len(windows) // DICTIONARY_WINDOWS) or 1
    ordinary = _train_dictionary(ORDINARY_BYTES, [
        w for i, w in enumerate(windows) if every == 1 or zlib.crc32(b"%d" % i) % every == 0])
    dictionary = _train_dictionary(TOXIC_BYTES, [t for t in samples if len(t) > 8])

    features = _gain_features(ordinary, dictionary)
    x = np.array([features(t) for t, _ in fit])
    y = np.array([float(bool(v)) for _, v in fit])
    weights = np.zeros(x.shape[1])
    for _ in range(30):         # Newton steps of a lightly damped logistic regression
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x
                                   + 0.1 * np.eye(len(weights)), slope)
    return ToxicityModel(ordinary, dictionary, tuple(weights))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on at most LEARN_TOXIC and LEARN_ORDINARY labelled texts, picked by hashed id.

    ``labels`` (doc_id, toxic) lists the rows that may be learnt from; rows without a label or
    a text are left out.
    """
    known = labels.select("doc_id", "toxic").dropna()
    order = F.xxhash64("doc_id")
    picked = (known.filter("toxic = 1").orderBy(order, "doc_id").limit(LEARN_TOXIC)
              .union(known.filter("toxic = 0").orderBy(order, "doc_id").limit(LEARN_ORDINARY)))
    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .filter(F.col("text").isNotNull()).collect())
    rows.sort(key=lambda r: (str(r["doc_id"])[::-1], r["text"]))
    return fit_toxicity([r["text"] for r in rows], [r["toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score, the probability from 0 to 1 that the text is toxic.

    Every row of ``docs`` (doc_id, text) is scored over its whole text; NULL and empty texts
    get the score of a text without any toxic wording. Other columns are left out.
    """
    weights = np.array(model.weights)

    def start():
        features = _gain_features(model.ordinary, model.toxic)
        return lambda text: (float(1 / (1 + np.exp(-np.clip(features(text) @ weights,
                                                            -30, 30)))),)
    return per_text(docs, start, "score double")
