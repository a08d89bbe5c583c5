"""Hard negatives: rows that score nearly as high with an anchor as its positives do, but have another label.

Scores are inner products. Candidates are dealt into pieces, each held in a
cover tree. One more component gives all candidates of a tree the same
length, so they lie on a sphere: how far a node reaches from its centre then
bounds the angle, and with it the inner product, of all its members. A search
opens the most promising node first, leaves out nodes whose bounds lie
outside the scores asked for, and computes exact scores at the leaves.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.session import stage

PIECE = 4096  # candidates in a tree
BLOCK = 4096  # anchors that meet a tree at once
FAN, LEAF = 8, 256  # children of a node, members of a leaf


class CoverTree:
    """Vectors of whole numbers by cover: each node's members lie within its radius of its centre."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        own = vectors.astype(float)
        squares = (own ** 2).sum(axis=1)
        self.norm = float(np.sqrt(squares.max()))
        points = np.column_stack([own, np.sqrt(np.maximum(self.norm ** 2 - squares, 0))])
        self.children: list[range] = []
        self.members: list[tuple[int, int]] = []  # of a leaf, as places in the order below
        centres, radii, order = [0], [float(away(points, points[0]).max())], []
        open_nodes, at = [np.arange(len(ids))], 0
        while open_nodes:  # level by level, so that the children of a node stand together
            below = []
            for members in open_nodes:
                parts = [] if len(members) <= LEAF or radii[at] == 0 else list(cover(points, members, centres[at]))
                self.children.append(range(len(centres), len(centres) + len(parts)))
                self.members.append((len(order), len(order) + (0 if parts else len(members))))
                if not parts:
                    order.extend(members.tolist())
                for centre, part in parts:
                    centres.append(centre)
                    radii.append(float(away(points[part], points[centre]).max()))
                    below.append(part)
                at += 1
            open_nodes = below
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats = own[order]  # products of small whole numbers are exact, and faster, in floats
        self.centres = points[centres]
        self.reach = 2 * np.arcsin(np.minimum(1, np.array(radii) / max(2 * self.norm, 1e-300)))

    def bounds(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``wanted`` and each node, the least and greatest inner product its members can have."""
        top = np.sqrt((wanted ** 2).sum(axis=1, keepdims=True)) * self.norm
        angle = np.arccos(np.clip(wanted @ self.centres[:, :-1].T / np.maximum(top, 1e-300), -1, 1))
        slack = 1 + 1e-6 * top  # more than rounding can take away
        return top * np.cos(np.minimum(np.pi, angle + self.reach)) - slack, top * np.cos(np.maximum(0, angle - self.reach)) + slack

    def scores(self, start: int, end: int, vector: np.ndarray) -> np.ndarray:
        if self.largest * int(np.abs(vector).max(initial=0)) * max(len(vector), 1) < 2 ** 53:
            return (self.floats[start:end] @ vector.astype(float)).astype(np.int64)
        return self.vectors[start:end] @ vector

    def best(self, anchor: int, label: int, same: bool, vector: np.ndarray, bounds: tuple[np.ndarray, np.ndarray],
             windows: list[tuple[float, float]], k: int) -> list[list[tuple[int, int]]]:
        """For each window (least, greatest score), the ``k`` highest scores in it as (score, id); ties by smaller id.

        Only other rows count, with the anchor's label if ``same``, else with another.
        """
        found: list[list[tuple[int, int]]] = [[] for _ in windows]
        floors, tops = [w[0] for w in windows], [w[1] for w in windows]
        least, greatest = bounds[0].tolist(), bounds[1].tolist()
        waiting = [(-greatest[0], 0)]
        while waiting:
            high, node = heapq.heappop(waiting)
            if -high < min(floors):
                break  # nor can any node after it hold more
            start, end = self.members[node]
            if start == end:
                low, top = min(floors), max(tops)
                for child in self.children[node]:
                    if greatest[child] >= low and least[child] <= top:
                        heapq.heappush(waiting, (-greatest[child], child))
                continue
            scores = self.scores(start, end, vector)
            good = ((self.labels[start:end] == label) == same) & (scores >= min(floors)) & (scores <= max(tops)) & (self.ids[start:end] != anchor)
            places = np.flatnonzero(good)
            if not len(places):
                continue
            scores, ids = scores[places], self.ids[start:end][places]
            order = np.lexsort((ids, -scores))
            scores, ids = scores[order], ids[order]
            for w in range(len(windows)):
                # From the highest score in the window on; more than k from one leaf can't count.
                first = int(np.searchsorted(-scores, -tops[w])) if tops[w] < np.inf else 0
                fresh = [(s, i) for s, i in zip(scores[first:first + k].tolist(), ids[first:first + k].tolist()) if s >= floors[w]]
                if fresh:
                    found[w] = sorted(found[w] + fresh, key=lambda x: (-x[0], x[1]))[:k]
                    if len(found[w]) == k:
                        floors[w] = found[w][-1][0]
        return found


def away(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Distances of ``points`` from ``centre``."""
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def cover(points: np.ndarray, members: np.ndarray, first: int) -> Iterator[tuple[int, np.ndarray]]:
    """Up to ``FAN`` centres, the old one and then always the farthest member, with the members nearest to each."""
    own = points[members]
    centres, near = [first], away(own, points[first])
    owner = np.zeros(len(members), int)
    while len(centres) < FAN and near.max() > 0:
        centres.append(int(members[near.argmax()]))
        far = away(own, points[centres[-1]])
        owner[far < near] = len(centres) - 1
        near = np.minimum(near, far)
    for k, centre in enumerate(centres):
        if (owner == k).any():
            yield centre, members[owner == k]


def trees(rows: pd.DataFrame) -> dict[int, CoverTree]:
    """A tree for each length of vectors; only vectors of equal length have an inner product."""
    out = {}
    sizes = rows["vector"].map(len)
    for size, own in rows.groupby(sizes):
        own = own.sort_values("vec_id")
        out[size] = CoverTree(own["vec_id"].to_numpy(), own["label"].to_numpy(), np.array(own["vector"].tolist(), np.int64).reshape(len(own), size))
    return out


def searched(candidates: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
    """(anchor_id, positive_id, positive_score, vec_id, score): the best rows of every piece for each of an anchor's windows.

    ``anchors`` has windows: (positive_id, positive_score, least, greatest).
    Every anchor meets every piece, in blocks, whatever the labels; how many
    there are of both follows from the tables' sizes.
    """
    pieces = max(1, -(-candidates.count() // PIECE))
    blocks = max(1, -(-anchors.count() // BLOCK))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, times: int) -> DataFrame:
        return rows.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(parts)), other: F.explode(F.sequence(F.lit(0), F.lit(times - 1)).cast("array<long>"))})

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        held, out = trees(rows) if len(wanted) else {}, []
        for size, asked in wanted.groupby(wanted["vector"].map(len)):
            for at in range(0, len(asked) if size in held else 0, 256):
                some, tree = asked.iloc[at:at + 256], held[size]
                vectors = np.array(some["vector"].tolist(), np.int64).reshape(len(some), size)
                least, greatest = tree.bounds(vectors.astype(float))
                for i, (anchor, label, windows) in enumerate(some[["vec_id", "label", "windows"]].itertuples(index=False)):
                    spans = [(w["least"], w["greatest"]) for w in windows]
                    for w, best in zip(windows, tree.best(anchor, label, same, vectors[i], (least[i], greatest[i]), spans, k)):
                        out += [(anchor, w["positive_id"], w["positive_score"], j, score) for score, j in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score", "vec_id", "score"]).astype("Int64")

    left = dealt(candidates, "piece", pieces, "block", blocks).groupBy("piece", "block")
    right = dealt(anchors, "block", blocks, "piece", pieces).groupBy("piece", "block")
    return left.cogroup(right).applyInPandas(search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all pieces for each anchor and positive, with their rank."""
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, scale: int = 256, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both inputs have vec_id, label and embedding. Components are multiplied by
    ``scale`` and rounded down, so scores are whole numbers. An anchor's
    positives are the ``positives`` best-scoring other rows of its label; for
    each, the best ``negatives`` rows of other labels are returned whose score
    is at most the positive's and at least ``least_percent`` of it. Higher
    scores come first, ties by smaller id. Rows with a null id, label or
    vector, or a null or non-finite component, take no part, and vectors of
    different lengths never meet. Scores must fit in 63 bits.
    """
    def clean(frame: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (frame.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))

    candidates, asked = stage(clean(rows), "candidates"), stage(clean(anchors), "anchors")
    window = "array<struct<positive_id: long, positive_score: long, least: double, greatest: double>>"
    every = F.array(F.struct(F.lit(None), F.lit(None), F.lit(float("-inf")), F.lit(float("inf")))).cast(window)
    first = ranked(searched(candidates, asked.withColumn("windows", every), True, positives), positives)
    # No score lies between a negative positive score and a part of it.
    least = F.ceil(F.col("score") * least_percent / F.lit(100))
    spans = first.where("score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(
        F.col("vec_id"), F.col("score"), least.cast("double"), F.col("score").cast("double"))).cast(window).alias("windows"))
    found = ranked(searched(candidates, stage(asked.join(spans, "vec_id"), "anchor-windows"), False, negatives), negatives)
    return found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                        F.col("score").alias("negative_score"))
