"""Byte-level BPE: encode texts to token ids with a rank file, and decode them again.

The rank file lists byte strings with their merge ranks. It is turned into a sentencepiece BPE
model in memory: each byte becomes a character of its own, each token a piece with
its negative rank as score, and normalisation is the identity. Merging the best-scored pair
first is then the same as merging the lowest rank first. Texts are cut by the split pattern
before the model sees them, and ids are turned back into bytes by looking their tokens up.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Callable

import numpy as np
import regex
import sentencepiece
from pyspark.sql import DataFrame

from rackline.llm.texts import per_text

#: How the published rank files expect texts to be split before merging.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

#: Encoded stretches that a worker remembers at once.
REMEMBERED = 250_000


def read_ranks(path: str) -> tuple[bytes, ...]:
    """The tokens of a rank file in rank order."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token)
                  for token, rank in (line.split() for line in lines if line.strip())}
    return tuple(ranked[i] for i in range(len(ranked)))


def _characters(token: bytes) -> str:
    """One character per byte; sentencepiece takes none with the number 0."""
    return token.decode("latin-1").replace("\x00", "\u0100")


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: bytes, a small unsigned integer or a 32-bit float."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + np.float32(value).tobytes()
    return varint(number << 3) + varint(value)


def sentencepiece_model(tokens: tuple[bytes, ...]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    pieces = [_field(1, _field(1, _characters(token).encode()) + _field(2, float(-rank)))
              for rank, token in enumerate(tokens)]
    unknown = _field(1, _field(1, "\u0101".encode()) + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(tokens) + 1) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*pieces, unknown, _field(2, trainer), _field(3, identity)])


class BytePairCodec:
    """Encodes to and decodes from token ids as little-endian unsigned 32-bit integers."""

    _IRREGULAR = re.compile(r"\s\s|^\s|\s$")
    _INNER_BLANK = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, tokens: tuple[bytes, ...]):
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens)}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._model = sentencepiece.SentencePieceProcessor(
            model_proto=sentencepiece_model(tokens))
        self._after_blank: dict[str, bytes] = {}

    def _pieces(self, stretch: str) -> list[str]:
        # Words of letters, with or without one mark behind them, make up most stretches.
        if stretch[1:].isalpha():
            return [stretch] if stretch[0] == " " or stretch[0].isalpha() \
                else self._split(stretch)
        if stretch[-1:] in (".", ",") and stretch[:1] == " " and stretch[1:-1].isalpha():
            return [stretch[:-1], stretch[-1]]
        return self._split(stretch)

    def _encode_all(self, stretches: list[str]) -> list[bytes]:
        pieces = [[p.encode() for p in self._pieces(s)] for s in stretches]
        unmerged = list({p for group in pieces for p in group if p not in self._ranks})
        merged = dict(zip(unmerged, self._model.encode(
            [_characters(p) for p in unmerged], num_threads=1))) if unmerged else {}
        ids = {p: struct.pack(f"<{len(i)}I", *i) for p, i in merged.items()}
        return [b"".join([ids[p] if p in ids else struct.pack("<I", self._ranks[p])
                          for p in group]) for group in pieces]

    def encode(self, text: str) -> bytes:
        # A single blank between two other characters always starts a new piece, so the text
        # can be cut there and repeated stretches looked up.
        cut = self._INNER_BLANK.split if self._IRREGULAR.search(text) else \
            functools.partial(str.split, sep=" ")
        first, *rest = cut(text)
        known = self._after_blank
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set(rest).difference(known))
        known.update(zip(new, self._encode_all([" " + s for s in new])))
        return b"".join([*self._encode_all([first]), *map(known.__getitem__, rest)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@functools.lru_cache(maxsize=2)
def codec(tokens: tuple[bytes, ...]) -> BytePairCodec:
    """The codec of a vocabulary, kept by each Python worker."""
    return BytePairCodec(tokens)


def encode_documents(docs: DataFrame, ranks_path: str,
                     digest: Callable[[bytes, bytes], tuple] | None = None,
                     fields: str = "ids binary, decoded string") -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, ids (little-endian unsigned 32-bit integers) and decoded (the text made
    from them), or what ``digest`` makes of ids and decoded bytes. NULL and empty texts have
    no ids; rows stay as many as they are, and other columns are left out.
    """
    tokens = read_ranks(ranks_path)
    finish = digest or (lambda ids, decoded: (ids, decoded.decode()))

    def start():
        own = codec(tokens)

        def both_ways(text: str) -> tuple:
            ids = own.encode(text)
            return finish(ids, own.decode(ids))
        return both_ways

    return per_text(docs, start, fields)
