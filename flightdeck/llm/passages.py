"""Removes passages that already stand in a document with a smaller id.

Every string of ``span`` bytes counts. Moving a suffix for every byte of a
corpus would multiply it, so text travels in stretches: each string has an
anchor (the run of bytes in it with the smallest hash), equal strings have
equal anchors, and a stretch is a run of strings with one anchor. Stretches
whose anchor occurs in one document are settled, and so are stretches that
occur as a whole in a smaller document. The others are dealt out by anchor and
cut into suffixes, which each task sorts and compares. Anchors that very many
stretches share are split further: their suffixes are dealt into ranges of
leading bytes by sampled splitters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.llm.texts import read_table
from flightdeck.session import stage

GRAM = 16  # bytes of an anchor
LONGEST = 1_000  # starts in a stretch; only text that repeats itself comes near
BLOCK = 200_000  # stretches or suffixes that a task handles at a time
BUSY = 5_000  # stretches with one anchor from which their suffixes are dealt out by leading bytes


def stretches(data: bytes, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first start and number of starts of each run of ``span``-byte strings with one anchor."""
    if len(data) < span:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    value = np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)
    width = 1
    while width < GRAM:  # hashes of 2, 4, 8 and 16 bytes
        value = (value[:-width] * np.uint64(0x9E3779B97F4A7C15) + value[width:]) * np.uint64(0xD6E8FEB86659FD93)
        value ^= value >> np.uint64(32)
        width *= 2
    window, width = span - GRAM + 1, 1
    while width * 2 <= window:
        value = np.minimum(value[:-width], value[width:])
        width *= 2
    if width < window:
        value = np.minimum(value[:width - window], value[window - width:])
    new = np.append(True, value[1:] != value[:-1])
    new[::LONGEST] = True
    start = np.flatnonzero(new)
    return value[start].view(np.int64), start, np.diff(np.append(start, len(value)))


def listed(docs: DataFrame, span: int) -> DataFrame:
    """One row for each stretch of each document: place, anchor and content hash.

    A stretch that occurs in a smaller document of the same block is marked as
    repeated. It needs no partner, so its anchor is a mere hash of its place:
    copies of one text don't gather under one key.
    """
    def block(parts: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(dict(zip(["doc_id", "key", "start", "count", "anchor", "content"], map(np.concatenate, zip(*parts)))))
        order = np.lexsort((out["doc_id"], out["content"]))
        content, doc = out["content"].to_numpy()[order], out["doc_id"].to_numpy()[order]
        new = np.append(True, content[1:] != content[:-1])
        repeated = np.empty(len(out), bool)
        repeated[order] = doc > doc[np.flatnonzero(new)[np.cumsum(new) - 1]]
        spread = out["content"] ^ (out["doc_id"] * 0x9E3779B97F4A7C1 + out["start"])
        return out.assign(anchor=out["anchor"].where(~repeated, spread), repeated=repeated)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh64_intdigest
        parts, size = [], 0
        for batch in batches:
            for doc, key, text in batch.itertuples(index=False):
                data = text.encode()
                anchor, start, count = stretches(data, span)
                if not len(start):
                    continue
                ends = (start + count + span - 1).tolist()
                content = np.array([digest(data[a:b]) for a, b in zip(start.tolist(), ends)], np.uint64).view(np.int64)
                parts.append((np.full(len(start), doc), np.full(len(start), key), start, count, anchor, content))
                size += len(start)
                if size > BLOCK:
                    yield block(parts)
                    parts, size = [], 0
        if parts:
            yield block(parts)
    return docs.mapInPandas(run, "doc_id long, key int, start int, count int, anchor long, content long, repeated boolean")


def shared(rows: DataFrame) -> DataFrame:
    """Stretches that may hold repeated strings; ``whole`` ones are repeated from end to end."""
    same = Window.partitionBy("anchor")
    ranked = rows.select(
        "*", F.min("doc_id").over(same).alias("low"), F.max("doc_id").over(same).alias("high"),
        (F.min("content").over(same) < F.max("content").over(same)).alias("mixed"), (F.count("*").over(same) > BUSY).alias("busy"),
        F.min("doc_id").over(Window.partitionBy("anchor", "content")).alias("first"))
    whole = F.col("repeated") | (F.col("doc_id") > F.col("first"))
    return (ranked.where(whole | (F.col("mixed") & (F.col("low") < F.col("high"))))
            .select("doc_id", "key", "start", "count", "anchor", "busy", whole.alias("whole")))


def pieces(docs: DataFrame, places: DataFrame, span: int) -> DataFrame:
    """The bytes of the given stretches."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, key, text, found in batch.itertuples(index=False):
                data = text.encode()
                for p in found:
                    out.append((doc, key, p["start"], p["anchor"], data[p["start"]:p["start"] + p["count"] + span - 1]))
                if len(out) > BLOCK:
                    yield pd.DataFrame(out)
                    out = []
            if out:
                yield pd.DataFrame(out)
    grouped = places.groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "count", "anchor")).alias("found"))
    return docs.join(grouped, ["doc_id", "key"]).select("doc_id", "key", "text", "found").mapInPandas(
        run, "doc_id long, key int, start int, anchor long, piece binary")


def cut(batch: pd.DataFrame, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ``span``-byte strings of the pieces, with the row and the start of each."""
    sizes = batch["piece"].str.len().to_numpy()
    data = np.frombuffer(b"".join(batch["piece"]), np.uint8)
    counts = sizes - span + 1
    row = np.repeat(np.arange(len(batch)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(sizes) - sizes)[row] + inside
    strings = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, span)[at]).view(f"V{span}").ravel()
    return strings, row, batch["start"].to_numpy()[row] + inside


def compared(found: DataFrame, span: int) -> DataFrame:
    """Starts of strings that also start in a smaller document, from pieces dealt out by anchor."""
    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        strings, row, start = cut(batch, span)
        doc = batch["doc_id"].to_numpy()[row]
        order = np.argsort(strings, kind="stable")
        ordered = strings[order]
        new = np.append(True, ordered[1:] != ordered[:-1])
        first = np.minimum.reduceat(doc[order], np.flatnonzero(new))
        gone = np.sort(order[doc[order] > first[np.cumsum(new) - 1]])
        head = np.flatnonzero(np.append(True, (np.diff(gone) != 1) | (np.diff(row[gone]) != 0))) if len(gone) else gone
        own = batch.iloc[row[gone[head]]]
        return pd.DataFrame({"doc_id": own["doc_id"].to_numpy(), "key": own["key"].to_numpy(), "start": start[gone[head]],
                             "count": np.diff(np.append(head, len(gone)))})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        left = None
        for batch in batches:
            left = batch if left is None else pd.concat([left, batch], ignore_index=True)
            whole = int(np.searchsorted(left["anchor"].to_numpy(), left["anchor"].iloc[-1]))  # the last anchor may go on
            if whole >= BUSY:
                yield compare(left.iloc[:whole])
                left = left.iloc[whole:]
        if left is not None and len(left):
            yield compare(left)
    return (found.repartitionByRange("anchor").sortWithinPartitions("anchor")
            .mapInPandas(run, "doc_id long, key int, start int, count int"))


def suffixes(found: DataFrame, span: int) -> DataFrame:
    """The strings that start in the given pieces, with document and start."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), BUSY):
                own = batch.iloc[at:at + BUSY]
                strings, row, start = cut(own, span)
                yield pd.DataFrame({"doc_id": own["doc_id"].to_numpy()[row], "key": own["key"].to_numpy()[row], "start": start,
                                    "suffix": [s.tobytes() for s in strings]})
    return found.mapInPandas(run, "doc_id long, key int, start int, suffix binary")


def repeated(suffix_rows: DataFrame) -> DataFrame:
    """Starts of the strings that also start in a smaller document.

    Splitters sampled from the suffixes give ranges of similar size, and equal
    suffixes share a range. Spark sorts each range, spilling if it must; the
    first of equal neighbours then has the smallest document.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first = None, 0
        for batch in batches:
            keep = []
            for doc, suffix in zip(batch["doc_id"], batch["suffix"]):
                if suffix != last:
                    last, first = suffix, doc
                keep.append(doc > first)
            yield batch.loc[keep, ["doc_id", "key", "start"]].assign(count=1)
    return (suffix_rows.repartitionByRange("suffix").sortWithinPartitions("suffix", "doc_id")
            .mapInPandas(run, "doc_id long, key int, start int, count int"))


def stage_and_release(df: DataFrame, purpose: str) -> DataFrame:
    """``stage``, and let Spark delete the shuffle files behind the rows once they are written."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, None)
    conf.set(name, "true")
    try:
        return stage(df, purpose)
    finally:
        conf.unset(name) if before is None else conf.set(name, before)


def remove_repeats(docs: DataFrame, span: int = 50) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the kept bytes of every document.

    One row for each input row; a null text is empty. Rows with the same id
    count as one document, so they don't remove each other's text; rows
    without an id keep theirs and remove nothing.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("key"),
                        F.coalesce("text", F.lit("")).alias("text"))
    named = texts.where("doc_id is not null")
    found = stage_and_release(shared(listed(named, span)), "shared-stretches")
    mixed = found.where("not whole")
    partial = (compared(pieces(named, mixed.where("not busy"), span), span)
               .unionByName(repeated(suffixes(pieces(named, mixed.where("busy"), span), span))))
    gone = (found.where("whole").select("doc_id", "key", "start", "count").unionByName(partial)
            .groupBy("doc_id", "key").agg(F.collect_list(F.struct("start", "count")).alias("gone")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc, text, places in zip(batch["doc_id"].astype("Int64"), batch["text"], batch["gone"]):
                data = text.encode()
                edge = np.zeros(len(data) + 1, np.int64)
                for p in places if places is not None else ():
                    edge[p["start"]] += 1
                    edge[p["start"] + p["count"] + span - 1] -= 1
                lost = np.cumsum(edge)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~lost].tobytes()
                spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
                out.append((doc, len(data), int(lost.sum()), spans, kept))
            yield pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"doc_id": "Int64"})
    return texts.join(gone, ["doc_id", "key"], "left").select("doc_id", "text", "gone").mapInPandas(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Removes repeated 50-byte strings from all documents and reports what stays as a digest."""
    return remove_repeats(read_table(spark, folder, "documents"), 50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
