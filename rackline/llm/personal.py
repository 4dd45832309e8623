"""Find personal data in texts: fixed patterns, made consistent by a skip-chain random field.

Patterns find e-mail and IP addresses, card and phone numbers. Looser patterns find other mentions
that may stand for the same thing, such as a phone number repeated without its prefix. All mentions
of a document form a random field: each has a label, neighbours in the text are linked in a chain,
and mentions of the same core (the last digits of a number, the name of a mailbox) are linked
however far apart they stand: each to the one before it, and to the nearest one that a pattern
finds. Messages passed along all links until they settle carry a pattern's certainty to the
mentions that no pattern matches by itself. What the patterns find always stays.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rackline.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone")
#: Documents whose mentions set the strength of the links, picked by hashed id.
LEARN_DOCUMENTS = 2000
#: Two mentions this close, in characters, are neighbours in the chain.
CHAIN_REACH = 80
SETTLED = 1e-4          # change of a message, in log odds, that no longer counts
CERTAIN = 8.0           # log odds of a label that a pattern gives

_MAILBOX = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOOSE = re.compile(r"[0-9](?:[ ().-]{0,2}[0-9]){6,}+|[A-Za-z0-9]++(?:[._+-][A-Za-z0-9]++)+")


class Mention(NamedTuple):
    kind: int           # index in KINDS, or -1 for a loose mention
    start: int
    end: int
    core: str           # mentions of the same core are linked; "" for none


class FieldStrengths(NamedTuple):
    """Log odds: of a loose mention being personal, and of linked mentions agreeing."""
    loose: float
    chain: float
    skip: float


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _number_core(text: str) -> str:
    digits = _digits(text)
    return digits[-7:] if len(digits) >= 7 else ""


def _mailbox_core(name: str) -> str:
    # Plain words can be mailbox names too, so only composed names count as the same core.
    composed = any(c in "._+-0123456789" for c in name.strip("._+-"))
    return name.lower() if composed and len(name) >= 6 else ""


def pattern_mentions(text: str) -> list[Mention]:
    """What the patterns find, by start, then kind; matches of one kind never overlap."""
    found, upto = [], 0
    if "@" in text:
        for match in _DOMAIN.finditer(text):
            start = match.start()
            while start > upto and text[start - 1] in _MAILBOX:
                start -= 1
            if start < match.start():
                upto = match.end()
                found.append(Mention(0, start, upto, _mailbox_core(text[start:match.start()])))
    for match in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in match[0].split(".")):
            found.append(Mention(1, *match.span(), match[0]))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = _digits(match[0])
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append(Mention(2, *match.span(), digits[-7:]))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 10 <= len(_digits(match[0])) <= 15:
                found.append(Mention(3, *match.span(), _number_core(match[0])))
    return sorted(found, key=lambda m: (m.start, m.kind))


def _loose_mentions(text: str, known: list[Mention]) -> list[Mention]:
    """Other mentions outside the known ones."""
    out, at = [], 0
    for match in _LOOSE.finditer(text):
        while at < len(known) and known[at].end <= match.start():
            at += 1
        if at < len(known) and known[at].start < match.end():
            continue
        core = _number_core(match[0]) or _mailbox_core(match[0])
        if core:
            out.append(Mention(-1, *match.span(), core))
    return out


def _links(mentions: list[Mention]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Chain links between neighbours, and skip links between mentions of the same core.

    These lead to the previous mention and, from a loose one, to the nearest pattern's.
    """
    chain = [(i, i + 1) for i in range(len(mentions) - 1)
             if mentions[i + 1].start - mentions[i].end <= CHAIN_REACH]
    skip, last = [], {}
    for i, mention in enumerate(mentions):
        if mention.core:
            if mention.core in last:
                skip.append((last[mention.core], i))
            last[mention.core] = i
    nearest: dict[int, tuple[int, int]] = {}       # loose mention: distance and pattern's mention
    for order in (range(len(mentions)), range(len(mentions) - 1, -1, -1)):
        certain: dict[str, int] = {}
        for i in order:
            mention = mentions[i]
            if mention.core and mention.kind >= 0:
                certain[mention.core] = i
            elif mention.core in certain:
                twin = certain[mention.core]
                found = (abs(mentions[twin].start - mention.start), twin)
                nearest[i] = min(nearest.get(i, found), found)
    linked = set(skip)
    skip += [link for i, (_, twin) in nearest.items()
             if (link := (min(i, twin), max(i, twin))) not in linked]
    return chain, skip


def fit_strengths(texts: list[str]) -> FieldStrengths:
    """Set the field's strengths from mentions that the patterns label on both sides."""
    patterns = loose = 0
    # Before any evidence, neighbours agree as often as not, and equal cores 49 times in 50.
    agree, total = np.array([1.0, 49.0]), np.array([2.0, 50.0])
    for text in texts:
        known = pattern_mentions(text)
        patterns, loose = patterns + len(known), loose + len(_loose_mentions(text, known))
        for k, links in enumerate(_links(known)):
            total[k] += len(links)
            agree[k] += sum(known[a].kind == known[b].kind for a, b in links)
    odds = np.log(agree / np.maximum(total - agree, 1e-9))
    return FieldStrengths(
        float(np.clip(np.log((patterns + 1) / (loose + 1)), -3, -1)),
        float(np.clip(odds[0], 0, 0.5)), float(np.clip(odds[1], 2, 6)))


def _consistent_labels(mentions: list[Mention], field: FieldStrengths) -> np.ndarray:
    """The likeliest label of each mention, 0 for none, by loopy message passing."""
    states = len(KINDS) + 1
    own = np.zeros((len(mentions), states))
    for i, mention in enumerate(mentions):
        if mention.kind >= 0:
            own[i, mention.kind + 1] = CERTAIN
        else:
            own[i, 1:] = field.loose - np.log(len(KINDS))
    chain, skip = _links(mentions)
    ends = np.array([*chain, *skip], int).reshape(-1, 2)
    weight = np.array([field.chain] * len(chain) + [field.skip] * len(skip))
    source, target = np.concatenate([ends, ends[:, ::-1]]).T
    # Linked mentions favour the same kind; being no personal data is not contagious.
    same = np.eye(states)
    same[0, 0] = 0
    pull = np.exp(np.concatenate([weight, weight])[:, None, None] * same)
    messages = np.zeros((len(source), states))
    back = np.concatenate([np.arange(len(ends)) + len(ends), np.arange(len(ends))])
    change, rounds = np.inf, 0
    while change > SETTLED:
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(axis=1, keepdims=True))
        made = np.log(np.einsum("es,est->et", sent, pull))
        made -= made.max(axis=1, keepdims=True)
        # Once word could have gone round all mentions, ever smaller steps end any swinging.
        rounds += 1
        step = (made - messages) * min(1.0, len(mentions) / rounds)
        messages = messages + step
        change = np.abs(step).max(initial=0.0)
    belief = own.copy()
    np.add.at(belief, target, messages)
    return belief.argmax(axis=1)


def personal_mentions(text: str, field: FieldStrengths) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, found by a pattern) of all personal data in a text, in order."""
    known = pattern_mentions(text)
    out = [(m.start, m.kind, m.end, True) for m in known]
    if known:
        cores = {m.core for m in known}
        loose = [m for m in _loose_mentions(text, known) if m.core in cores]
        if loose:
            mentions = sorted([*known, *loose], key=lambda m: (m.start, m.kind))
            for mention, label in zip(mentions, _consistent_labels(mentions, field)):
                if mention.kind < 0 and label:
                    out.append((mention.start, int(label) - 1, mention.end, False))
    return [(KINDS[kind], start, end, base) for start, kind, end, base in sorted(out)]


def learn_strengths(docs: DataFrame) -> FieldStrengths:
    """Strengths from at most LEARN_DOCUMENTS documents that hold an @ or a +."""
    marked = docs.select("doc_id", "text").filter("text LIKE '%@%' OR text LIKE '%+%'")
    # Picking ids first keeps every task's texts from travelling with its candidates.
    picked = (marked.select("doc_id").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(LEARN_DOCUMENTS))
    rows = marked.join(F.broadcast(picked), "doc_id").collect()
    return fit_strengths([r["text"] for r in rows])


def find_personal_data(docs: DataFrame, field: FieldStrengths) -> DataFrame:
    """doc_id, spans (kind, start, end in characters, whether a pattern found it) and redacted.

    ``redacted`` is the text with each span, or stretch of overlapping spans, replaced by its
    kind in angle brackets, or NULL where nothing was found. Rows of ``docs`` (doc_id, text)
    stay as many as they are; a NULL text has no spans, and other columns are left out.
    """
    def start():
        def find(text: str) -> tuple:
            spans = personal_mentions(text, field)
            pieces, upto = [], 0
            for kind, begin, end, _ in spans:
                if begin >= upto:
                    pieces += [text[upto:begin], f"<{kind}>"]
                upto = max(upto, end)
            return ([{"kind": k, "start": s, "end": e, "base": b} for k, s, e, b in spans],
                    "".join([*pieces, text[upto:]]) if spans else None)
        return find

    return per_text(
        docs, start,
        "spans array<struct<kind:string,start:int,end:int,base:boolean>>, redacted string")
