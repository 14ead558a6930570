"""Mine hard negatives: rows of other labels that score nearly as high for an anchor as its positives.

The anchors that meet a block of rows are joined by a minimum spanning tree.
A row's score for an anchor differs from its score for the anchor above it in
the tree by at most the length of their edge times the row's own length.  Only
rows whose score may lie in a wanted window by this bound are scored.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablerank.session import checkpoint_dir
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])

#: Components are scaled by this and rounded down, so that scores are integers.
SCALE = 256
#: Rows in a block are this many times the square root of all rows: neither the blocks that an
#: anchor is sent to nor the blocks themselves grow as fast as the table.
BLOCK_GROWTH = 64
LARGEST_BLOCK = 1 << 18
#: Anchors that meet a block of rows in one task.
LARGEST_GROUP = 1 << 18
#: Anchors in a tree, and rows scored at once.
TREE_SIZE = 256
TILE_ROWS = 4096
_SLACK = 1 + 1e-9

FOUND = "anchor_id long, id long, score long"


def spanning_tree(vectors: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """An order in which every vector follows its parent, the parents (-1 for the first) and the lengths of the edges."""
    size = len(vectors)
    squares = np.einsum("ij,ij->i", vectors, vectors)
    gaps, parents = np.full(size, np.inf), np.full(size, -1)
    outside, order, node = np.ones(size, dtype=bool), [], 0
    for _ in range(size):
        order.append(node)
        outside[node] = False
        gap = squares + squares[node] - 2 * (vectors @ vectors[node])
        nearer = outside & (gap < gaps)
        gaps[nearer], parents[nearer] = gap[nearer], node
        node = int(np.argmin(np.where(outside, gaps, np.inf)))
    return order, parents, np.linalg.norm(vectors - vectors[np.maximum(parents, 0)], axis=1)


class Best:
    """The first ``keep`` scores between ``low`` and ``high``; equal ones by their ids."""

    def __init__(self, low: int, high: int, keep: int):
        self.low, self.high, self.keep = low, high, keep
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        inside = (scores >= self.low) & (scores <= self.high)
        if not inside.any():
            return
        scores, ids = np.append(self.scores, scores[inside]), np.append(self.ids, ids[inside])
        order = np.lexsort((ids, -scores))[: self.keep]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.keep:
            self.low = int(self.scores[-1])


def scan(rows: pa.Table, anchors: pa.Table, keep: int, same_label: bool) -> tuple[pa.Table, int]:
    """For every window of every anchor, the first rows in it of the same label or of others.

    Also returns how many scores were computed.
    """
    vectors, centres = _matrix(rows), _matrix(anchors)
    norms = np.linalg.norm(vectors.astype(np.float64), axis=1) * _SLACK
    reach = norms.max() * np.linalg.norm(centres.astype(np.float64), axis=1).max()
    # The type that holds every sum of products exactly.
    kind = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    vectors, exact = vectors.astype(kind), centres.astype(kind)
    ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
    own_ids, own_labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    best = [[Best(w["low"], w["high"], keep) for w in windows] for windows in anchors.column("windows").to_pylist()]
    computed = 0
    near = np.argsort(own_labels, kind="stable")  # anchors of one label are often alike
    for tree in (near[i : i + TREE_SIZE] for i in range(0, len(near), TREE_SIZE)):
        order, parents, lengths = spanning_tree(centres[tree].astype(np.float64))
        for first in range(0, len(ids), TILE_ROWS):
            tile = slice(first, first + TILE_ROWS)
            part, norm, label, number = vectors[tile], norms[tile], labels[tile], ids[tile]
            low = np.empty((len(tree), len(part)))
            high = np.empty_like(low)
            for node in order:
                anchor = tree[node]
                wanted = ((label == own_labels[anchor]) == same_label) & (number != own_ids[anchor])
                if parents[node] >= 0:
                    margin = lengths[node] * norm * _SLACK
                    low[node], high[node] = low[parents[node]] - margin, high[parents[node]] + margin
                    least = min((b.low for b in best[anchor]), default=math.inf)
                    most = max((b.high for b in best[anchor]), default=-math.inf)
                    wanted &= (high[node] >= least) & (low[node] <= most)
                at = np.flatnonzero(wanted)
                if parents[node] < 0 or 2 * len(at) > len(part):  # cheaper than picking the rows out
                    scores = part @ exact[anchor]
                    low[node] = high[node] = scores
                    computed += len(part)
                    scores = scores[at]
                else:
                    scores = part[at] @ exact[anchor]
                    low[node, at] = high[node, at] = scores
                    computed += len(at)
                for window in best[anchor]:
                    window.add(scores.astype(np.int64), number[at])
    found = [np.unique([np.concatenate([b.ids for b in w]), np.concatenate([b.scores for b in w])], axis=1) for w in best if w]
    counts = [f.shape[1] for f in found]
    joined = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    named = np.repeat(own_ids[[bool(w) for w in best]], counts)
    return pa.table([pa.array(named), pa.array(joined[0]), pa.array(joined[1])], ["anchor_id", "id", "score"]), computed


def _matrix(rows: pa.Table) -> np.ndarray:
    flat = rows.column("vector").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(rows.num_rows, -1) if len(flat) else np.zeros((rows.num_rows, 1), np.int64)


def best_in_windows(rows: DataFrame, anchors: DataFrame, total: int, groups: int, keep: int, same_label: bool) -> DataFrame:
    """``anchor_id``, ``id`` and ``score``: the first ``keep`` rows in each window of each anchor, and some more.

    ``rows`` are cut into blocks and ``anchors`` into groups, and every two of them meet in one task.
    """
    block_rows = min(LARGEST_BLOCK, math.ceil(BLOCK_GROWTH * math.sqrt(total)))
    blocks = math.ceil(total / block_rows) if total else 1

    def deal(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "id", "score")})
        return scan(left, right, keep, same_label)[0]

    meeting = ["size", "block", "group"]
    left = deal(rows, "block", blocks, "group", groups)
    right = deal(anchors, "group", groups, "block", blocks)
    return left.groupBy(*meeting).cogroup(right.groupBy(*meeting)).applyInArrow(compare, FOUND)


def hard_negatives(
    rows: DataFrame, anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90
) -> DataFrame:
    """Negatives for the rows of ``rows`` (``vec_id``, ``embedding``, ``label``) that ``anchor`` is true for.

    Scores are inner products of the embeddings, whose components are scaled by
    ``SCALE`` and rounded down first; higher ones come first, equal ones by id.
    The positives of an anchor are its first ``positives`` other rows of the
    same label.  For each positive, the first ``negatives`` rows of other
    labels are returned whose score is from ``least`` to ``most`` percent of
    the positive's: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Fewer are returned where there
    are fewer.

    Rows take no part that have a null id, label or vector, a null or
    non-finite component, or a vector so long that a score could pass 64 bits.
    Of rows that share an id, the first by label and vector counts.  Vectors
    are compared with those of the same length only.
    """
    checkpoint_dir(rows.sparkSession)
    scaled = F.transform("embedding", lambda x: x.cast("double") * SCALE)
    length = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    sound = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(length < 2.0**61, F.lit(False))
    kept = (
        rows.select("vec_id", "label", F.coalesce(anchor, F.lit(False)).alias("anchor"), scaled.alias("scaled"))
        .filter(sound)
        .withColumn("vector", F.transform("scaled", lambda x: F.floor(x).cast("int")))
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.min(F.struct("label", "vector", "anchor")).alias("one"))
        .select("id", F.xxhash64("one.label").alias("label"), "one.vector", "one.anchor", F.size("one.vector").alias("size"))
        .checkpoint()
    )
    total, chosen = kept.agg(F.count("*"), F.count_if("anchor")).first()
    groups = 1 + chosen // LARGEST_GROUP
    plain = kept.select("id", "label", "vector", "size")
    # New column instances, as both sides of a meeting come from one table.
    anchors = kept.filter("anchor").select(*(F.col(c).alias(c) for c in ("id", "label", "vector", "size")))

    everything = F.array(F.struct(F.lit(-(2**62)).alias("low"), F.lit(2**62).alias("high")))
    alike = best_in_windows(plain, anchors.withColumn("windows", everything), total, groups, positives, same_label=True)
    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    nearest = (
        alike.withColumn("place", F.row_number().over(first))
        .filter(F.col("place") <= positives)
        .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        .withColumn("low", F.expr(f"CAST(ceil(CAST(positive_score AS DECIMAL(19, 0)) * {least} / 100) AS LONG)"))
        .withColumn("high", F.expr(f"CAST(floor(CAST(positive_score AS DECIMAL(19, 0)) * {most} / 100) AS LONG)"))
        .checkpoint()
    )
    windows = nearest.filter("low <= high").groupBy(F.col("anchor_id").alias("id"))
    wanted = anchors.join(windows.agg(F.collect_set(F.struct("low", "high")).alias("windows")), "id")
    other = best_in_windows(plain, wanted, total, groups, negatives, same_label=False)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "id")
    return (
        nearest.join(other, "anchor_id")
        .filter(F.col("score").between(F.col("low"), F.col("high")))
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= negatives)
        .select(
            "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"),
        )
    )
