"""Token counts by merging many pre-tokens at once.

Pre-tokens lie one after another in a numpy array of symbols. Each round finds
every sequence's lowest-ranked pair, merges all its occurrences and drops the
sequences that have no pair left; the symbols that remain are the tokens.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.bpe_codec import SPLIT
from flightdeck.llm.texts import per_text, read_table

NO_PAIR = np.iinfo(np.int64).max


def byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeCounter:
    """Counts the tokens of texts by a byte-level BPE definition (a tokenizer's JSON text)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.result = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.symbols = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.symbols[byte] = vocab[letter]
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.split = regex.compile(SPLIT)
        self.known: dict[str, int] = {}

    def merge(self, pieces: list[bytes]) -> np.ndarray:
        """The number of tokens of each (non-empty) piece."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        counts = sizes.copy()
        symbols = self.symbols[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), sizes)
        while len(symbols) > 1:
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], NO_PAIR)
            rank = np.append(rank, NO_PAIR)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            counts[owner[starts]] = lengths
            hit = (rank == np.repeat(lowest, lengths)) & (rank != NO_PAIR)
            place = np.flatnonzero(hit)
            if not len(place):
                break
            # Of touching occurrences, as in "aaa", every second one from the left merges.
            first = np.append(True, np.diff(place) > 1)
            run = np.maximum.accumulate(np.where(first, np.arange(len(place)), 0))
            place = place[(np.arange(len(place)) - run) % 2 == 0]
            symbols[place] = self.result[rank[place]]
            keep = np.repeat(lowest != NO_PAIR, lengths)
            keep[place + 1] = False
            symbols, owner = symbols[keep], owner[keep]
            if len(owner):
                left = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                counts[owner[left]] = np.diff(np.append(left, len(owner)))
        return counts

    def count_all(self, texts: list[str]) -> list[int]:
        """Tokens of each text; special strings inside it count as one token each."""
        split, out, cut = [], [], []
        for text in texts:
            parts = self.special.split(text) if self.special and self.special.search(text) else [text]
            pieces = self.split.findall(parts[0])
            for part in parts[1:]:
                pieces += self.split.findall(part)
            split.append(pieces)
            cut.append(len(parts) - 1)
        known = self.known
        if len(known) > 400_000:
            known.clear()
        new = list({p for pieces in split for p in pieces if p not in known})
        if new:
            known.update(zip(new, self.merge([p.encode() for p in new]).tolist()))
        for pieces, specials in zip(split, cut):
            out.append(sum(map(known.__getitem__, pieces)) + specials)
        return out


@lru_cache(maxsize=2)
def counter_of(definition: str) -> MergeCounter:
    """The counter of a definition, kept while a worker process lives."""
    return MergeCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    One row for each input row. A null text is an empty one: no bytes, no tokens.
    """
    def measure(texts: list[str]) -> list[tuple]:
        counts = counter_of(definition).count_all(texts)
        return [(len(text.encode()), n, n > limit) for text, n in zip(texts, counts)]
    return per_text(docs, measure, "n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of all documents against a context of 1,024 tokens."""
    definition = Path(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    return count_tokens(read_table(spark, folder, "documents"), definition, 1024)
