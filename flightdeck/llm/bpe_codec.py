"""Byte-level BPE encoding and decoding by dynamic programming over byte prefixes.

For every prefix of a piece there is exactly one token that can end its
encoding. Storing it makes the encoding of any prefix available by walking
backwards, so bytes can be appended exactly and an edit re-encodes only what
follows it. A token may follow another if merging the bytes of both gives
just these two tokens.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from pathlib import Path

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from flightdeck.llm.texts import BoundedCache, per_text, read_table, sha256_hex

# The public split pattern of the rank files; white space as Unicode defines it.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

NEVER = 1 << 40


@lru_cache(maxsize=2)
def codec_of(ranks: bytes) -> Codec:
    """The codec of a rank file's content, kept while a worker process lives."""
    return Codec({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())})


def read_ranks(path: str) -> bytes:
    """A vocabulary file of base64 tokens and ranks (its size is fixed, whatever the corpus)."""
    return Path(path).read_bytes()


class Codec:
    """Encodes and decodes with a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        self.matches = ahocorasick.Automaton()  # finds all tokens that end at each byte
        for token, rank in ranks.items():
            self.matches.add_word(token.decode("latin-1"), rank)
        self.matches.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.parts: dict[int, tuple[bytes, bytes] | None] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.pieces = BoundedCache(self._packed)
        self.split = regex.compile(SPLIT)

    def halves(self, token: int) -> tuple[bytes, bytes] | None:
        """The two parts that merge last into a token; None for single bytes and tokens no merge reaches."""
        if token not in self.parts:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            while len(parts) > 2:
                rank, at = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.parts[token] = tuple(parts) if len(parts) == 2 else None
        return self.parts[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """What stands at a token's left (0) or right (1) edge while it is built, and the rank that absorbs it."""
        if (token, side) not in self.edges:
            found, absorbed, now = [], NEVER, token
            while True:
                found.append((self.tokens[now], absorbed))
                halves = self.halves(now)
                if halves is None:
                    break
                absorbed, now = now, self.ranks[halves[side]]
            self.edges[token, side] = found
        return self.edges[token, side]

    def may_start(self, token: int) -> bool:
        return len(self.tokens[token]) == 1 or self.halves(token) is not None

    def may_follow(self, left: int, right: int) -> bool:
        """True if no merge would ever cross the border between the two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) > 1_000_000:
                self.pairs.clear()
            known = self.may_start(right)
            for a, until_a in self.edge(left, 1) if known else ():
                for b, until_b in self.edge(right, 0):
                    rank = self.ranks.get(a + b, NEVER)
                    # At equal rank the merge further left comes first.
                    if rank < until_a and rank <= until_b and rank != NEVER:
                        known = False
            self.pairs[left, right] = known
        return known

    def _packed(self, piece: str) -> np.ndarray:
        data = piece.encode()
        known = self.ranks.get(data)
        ids = [known] if known is not None else Prefixes(self, data).ids()
        return np.array(ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class Prefixes:
    """The last token of every prefix of one piece, open to appends and edits."""

    def __init__(self, codec: Codec, data: bytes = b""):
        self.codec, self.data, self.last = codec, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        codec, last, start = self.codec, self.last, len(self.data)
        self.data += more
        skipped = max(0, start - codec.longest)
        pairs, sizes = codec.pairs, codec.sizes
        for end, token in codec.matches.iter(self.data[skipped:].decode("latin-1")):
            end += skipped + 1
            if end != len(last):  # its token is known
                continue
            at = end - sizes[token]
            if at:
                left = last[at]
                valid = pairs.get((left, token))
                if valid is None:
                    valid = codec.may_follow(left, token)
            else:
                valid = codec.may_start(token)
            if valid:
                last.append(token)

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of bytes start to end; what stands before is kept as encoded."""
        tail = self.data[end:]
        self.data, self.last = self.data[:start], self.last[:start + 1]
        self.append(new + tail)

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end])
            end -= len(self.codec.tokens[self.last[end]])
        return out[::-1]


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Each document's token ids (binary, 32-bit little-endian) and the text they decode to.

    One row for each input row. A null text is an empty one and has no tokens.
    """
    def measure(texts: list[str]) -> list[tuple]:
        codec = codec_of(ranks)
        ids = [codec.encode(text) for text in texts]
        return [(len(x) // 4, x, codec.decode(x).decode()) for x in ids]
    return per_text(docs, measure, "n_tokens long, ids binary, decoded string")


def encoding_digests(docs: DataFrame, ranks: bytes) -> DataFrame:
    """As ``encode_documents``, with SHA-256 digests in place of the ids and the text."""
    def measure(texts: list[str]) -> list[tuple]:
        codec = codec_of(ranks)
        ids = [codec.encode(text) for text in texts]
        return [(len(x) // 4, sha256_hex(x), sha256_hex(codec.decode(x))) for x in ids]
    return per_text(docs, measure, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document and report digests of both."""
    ranks = read_ranks(f"{tokenizers or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    return encoding_digests(read_table(spark, folder, "documents"), ranks)
