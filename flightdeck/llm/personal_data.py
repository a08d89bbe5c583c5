"""Personal data: exact patterns, extended by a skip-chain conditional random field.

Tokens with a digit or an @ are nodes; all other tokens can only be ordinary
text. A node's own potential comes from its shape, neighbouring nodes share a
chain potential, and repeats of the same digits or letters share a skip
potential with the recognised mention wherever they stand. Loopy message passing settles the labels of a
document together, so a number recognised once is also found where it is
written without its usual form. Spans of the patterns are fixed evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.texts import hash_sample, in_small_batches, per_text, read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SIGN = re.compile(r"[0-9@]")
NODE = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*")
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def is_card(digits: str) -> bool:
    return 13 <= len(digits) <= 19 and luhn(digits)


def is_phone(digits: str) -> bool:
    return 9 <= len(digits) <= 15


def is_ip(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in address.split("."))


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each pattern that pass its check, by kind and then start."""
    if not SIGN.search(text):
        return []
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:  # from each @ outwards, so that long runs of letters cost one pass
        before = text[free:at]
        size = len(before) - len(before.rstrip(LOCAL))
        match = DOMAIN.match(text, at + 1) if size else None
        if match:
            found.append(("email", at - size, match.end()))
        free = match.end() if match else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if is_ip(m[0]):
            found.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if is_card(m[0].replace(" ", "").replace("-", "")):
            found.append(("card", *m.span()))
    for m in PHONE.finditer(text):
        if is_phone(re.sub(r"[^0-9]", "", m[0])):
            found.append(("phone", *m.span()))
    return found


def shape(token: str) -> str:
    """A token's form, its number of digits, and the kinds whose check it passes.

    The form has runs of digits with their length, runs of letters as one, and
    other characters as they are; only its start counts if it is very long.
    """
    token = token.strip(".,;:!?\"'")
    form = re.sub(r"[0-9]+", lambda m: f"9{len(m[0])}", re.sub(r"[^\W\d_]+", "a", token))
    digits, address = re.sub(r"[^0-9]", "", token), IP.search(token)
    passed = [address is not None and is_ip(address[0]), is_card(digits), is_phone(digits)]
    return " ".join([form[:60], str(len(digits)), *[kind for kind, good in zip(KINDS[1:], passed) if good]])


def content(token: str) -> str | None:
    """What repeats of an entity share: the last seven digits, or an address in lower case; None if too little."""
    if "@" in token:
        return token.lower().strip(".,;:!?\"'()<>")
    digits = re.sub(r"[^0-9]", "", token)
    return digits[-7:] if len(digits) >= 7 else None


def nodes(text: str, spans: list[Span]) -> list[tuple[int, int, str, int]]:
    """(start, end, token, label) of each node; label 0 if no pattern covers it. A pattern's tokens are one node."""
    out, covered = [], sorted((s, e, KINDS.index(k) + 1) for k, s, e in spans)
    end = 0
    for s, e, label in covered:
        if s >= end:
            out.append((s, e, text[s:e], label))
            end = e
    held, i = [(s, e) for s, e, _, _ in out], 0
    for m in NODE.finditer(text):
        while i < len(held) and held[i][1] <= m.start():
            i += 1
        if i == len(held) or held[i][0] >= m.end():
            out.append((*m.span(), m[0], 0))
    return sorted(out)


def recognised(found: list[tuple[int, int, str, int]]) -> dict[str, dict[int, int]]:
    """By content and label, the first node that a pattern covers."""
    out: dict[str, dict[int, int]] = defaultdict(dict)
    for i, (_, _, token, label) in enumerate(found):
        key = content(token) if label else None
        if key is not None:
            out[key].setdefault(label, i)
    return dict(out)


class SkipChain:
    """Log potentials: by shape and label, between neighbours, and between repeats."""

    def __init__(self, counts: dict[tuple[str, str, int], int]):
        size = len(KINDS) + 1
        self.shapes: dict[str, np.ndarray] = defaultdict(lambda: np.ones(size) * 0.1 + np.eye(size)[0])
        chain = np.ones((size, size))
        for (what, key, label), n in counts.items():
            if what == "shape":
                self.shapes[key] = self.shapes[key] + n * np.eye(size)[label]
            else:
                chain[int(key), label] += n
        self.shapes = {k: np.log(v / v.sum()) for k, v in self.shapes.items()}
        self.other = np.log(np.array([0.8] + [0.2 / len(KINDS)] * len(KINDS)))
        joint = chain / chain.sum()
        self.chain = 0.5 * np.log(joint / np.outer(joint.sum(1), joint.sum(0)))  # association only; shapes hold the rates
        self.skip = np.where(np.eye(size, dtype=bool), math.log(1e7), 0.0)  # unrelated numbers share seven digits once in ten million

    def label(self, found: list[tuple[int, int, str, int]], rounds: int = 10) -> np.ndarray:
        """The likeliest label of each node by sum-product messages along chain and skip links."""
        own = np.array([self.shapes.get(shape(token), self.other) for _, _, token, _ in found])
        fixed = np.array([label for *_, label in found])
        own[fixed > 0] = -30.0
        own[fixed > 0, fixed[fixed > 0]] = 0.0
        links, last, known = [(i, i + 1, 0) for i in range(len(found) - 1)], {}, recognised(found)
        for i, (_, _, token, label) in enumerate(found):
            key = content(token)
            if label or key is None:
                continue
            if key in known:
                links += [(mention, i, 1) for mention in known[key].values()]
            elif key in last:
                links.append((last[key], i, 1))
            last[key] = i
        if not links:
            return own.argmax(1)
        a, b, kind = np.array(links).T
        both = np.stack([self.chain, self.skip])
        source, target = np.concatenate([a, b]), np.concatenate([b, a])
        force = np.concatenate([both[kind], both[kind].transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        sent = np.zeros((len(source), own.shape[1]))
        for _ in range(rounds):
            belief = own.copy()
            np.add.at(belief, target, sent)
            known = belief[source] - sent[back]
            new = np.logaddexp.reduce(known[:, :, None] + force, axis=1)
            new -= np.logaddexp.reduce(new, axis=1, keepdims=True)
            new[fixed[target] > 0] = 0.0  # recognised mentions stay as they are, however many repeats they have
            done = np.abs(new - sent).max() < 1e-4
            sent = new
            if done:
                break
        belief = own.copy()
        np.add.at(belief, target, sent)
        return belief.argmax(1)


def fit_skip_chain(docs: DataFrame, examples: int = 2000) -> SkipChain:
    """Counts shapes and neighbours in at most ``examples`` documents, labelled by the patterns.

    Documents equal in id and text are counted once. Repeats of a recognised mention that no pattern covers are not counted: they are not ordinary text.
    """
    def count(texts: list[str]) -> list[tuple]:
        out = []
        for text in texts:
            found, seen = nodes(text, pattern_spans(text)), Counter()
            known, before = recognised(found), None
            for _, _, token, label in found:
                if not label and content(token) in known:
                    before = None
                    continue
                seen["shape", shape(token), label] += 1
                if before is not None:
                    seen["chain", str(before), label] += 1
                before = label
            out.append(([{"what": what, "key": key, "label": label, "n": n} for (what, key, label), n in seen.items()],))
        return out
    # Rows are chosen by the hash of their id and text alone; whole texts move only for the chosen ones.
    numbered = docs.where(F.col("text").rlike("[0-9@]")).select(F.xxhash64("doc_id", "text").alias("_hash"), "doc_id", "text")
    chosen = hash_sample(numbered.select("_hash"), ["_hash"], examples).distinct()
    some = numbered.join(F.broadcast(chosen), "_hash").dropDuplicates(["_hash"])
    seen = per_text(some, count, "seen array<struct<what:string,key:string,label:int,n:long>>", ["seen"])
    rows = seen.select(F.explode("seen").alias("x")).groupBy("x.what", "x.key", "x.label").agg(F.sum("x.n").alias("n")).collect()
    return SkipChain({(r["what"], r["key"], r["label"]): r["n"] for r in rows})


def all_spans(text: str, model: SkipChain) -> tuple[list[Span], list[Span]]:
    """Spans of the patterns, and those with the ones the model adds, both by kind and start."""
    base = pattern_spans(text)
    if not SIGN.search(text):
        return base, base
    found = nodes(text, base)
    labels = model.label(found)
    more = [(KINDS[k - 1], s, e) for (s, e, _, fixed), k in zip(found, labels.tolist()) if k and not fixed]
    return base, sorted(base + more, key=lambda x: (KINDS.index(x[0]), *x[1:]))


def find_personal_data(docs: DataFrame, model: SkipChain) -> DataFrame:
    """doc_id, ``base`` (spans of the patterns) and ``spans`` (with the model's), as ``kind:start:end`` texts.

    One row for each input row; a null text is empty and holds nothing.
    """
    def measure(texts: list[str]) -> list[tuple]:
        return [tuple([f"{k}:{s}:{e}" for k, s, e in spans] for spans in all_spans(text, model)) for text in texts]
    return per_text(docs, measure, "base array<string>, spans array<string>")


def redact(docs: DataFrame, model: SkipChain) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; null texts stay null."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        def one(text: str | None) -> str | None:
            if text is None or not SIGN.search(text):
                return text
            out, end = [], 0
            for kind, s, e in sorted(all_spans(text, model)[1], key=lambda x: x[1:]):
                if s >= end:
                    out += [text[end:s], f"<{kind.upper()}>"]
                end = max(end, e)
            return "".join(out) + text[end:]
        return texts.map(one)
    return in_small_batches(docs).withColumn("text", cleaned("text"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, fit_skip_chain(docs))
    kinds = F.transform("base", lambda s: F.substring_index(s, ":", 1))
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.concat_ws(",", "base"), 256).alias("base_sha256"), F.concat_ws(",", "spans").alias("spans"))
