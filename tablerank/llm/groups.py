"""Compare rows within groups of any size, and join linked rows into components."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.session import checkpoint_dir
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])

LINKS = "id long, root long, weight long"


def compare_in_blocks(
    rows: DataFrame,
    key: str,
    block_rows: int,
    compare: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | None]],
) -> DataFrame:
    """Compare all rows that share ``key`` and return what links them.

    Groups are cut into blocks of about ``block_rows`` by a hash of ``id``, and
    every two blocks of a group meet in one task, so no task holds a whole
    large group and no pair becomes a row.  ``compare`` gets the rows of one
    such meeting and the side (0 or 1) of each; rows of different sides are to
    be compared, or all rows if there is one side.  It returns positions of
    linked pairs and, or None, the weight that either link adds to its rows.

    Returns one row for each row with a link in a meeting: ``id``, ``root``
    (the smallest id that links reach within the meeting) and ``weight``.
    """
    return link_meetings(deal_meetings(rows, key, block_rows), compare)


def deal_meetings(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Each row once for every meeting of its block, with ``meeting`` and ``side`` in place of ``key``."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("members")).filter("members > 1")
    blocks = F.ceil(F.col("members") / block_rows)
    return (
        rows.join(sizes, key)
        .withColumn("blocks", blocks)
        .withColumn("own", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumn("meeting", F.xxhash64(key, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
        .drop("members", "blocks", "own", "other", key)
    )


def link_meetings(
    dealt: DataFrame, compare: Callable[[pa.Table, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray | None]]
) -> DataFrame:
    """The links that ``compare`` finds in each meeting, as :func:`compare_in_blocks` returns them."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for table in meetings(batches):
            if table.num_rows < 2:
                continue
            ids = table.column("id").to_numpy()
            side = table.column("side").to_numpy()
            left, right, weights = compare(table, side)
            if len(left):
                found.append(_stars(ids, left, right, weights))
            if sum(len(f[0]) for f in found) > 10_000:
                yield _links(found)
                found = []
        if found:
            yield _links(found)

    return dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(links, LINKS)


def _links(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["id", "root", "weight"])


def _stars(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    root = ids.copy()
    while True:  # each round hands the smallest known id on along every link
        before = root.copy()
        np.minimum.at(root, left, before[right])
        np.minimum.at(root, right, before[left])
        if (root == before).all():
            break
    gained = np.zeros(len(ids), dtype=np.int64)
    if weights is not None:
        np.add.at(gained, left, weights[right])
        np.add.at(gained, right, weights[left])
    linked = np.unique(np.concatenate([left, right]))
    return ids[linked], root[linked], gained[linked]


def meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Runs of rows with the same ``meeting``, which follow each other in the input."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column("meeting").to_numpy()
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if waiting and len(keys) and waiting[-1].column("meeting")[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(waiting)
            waiting = []
        for first, last in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
            if first and waiting:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(first, last - first))
    if waiting:
        yield pa.Table.from_batches(waiting)


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every row in ``links`` (``id``, ``root``).

    Alternates two steps until nothing changes: each row hands its smallest
    neighbour to its larger neighbours, then to its smaller ones.  The number
    of rounds grows with the logarithm of the longest chain.  Every round is
    written to the shared checkpoint folder, which cuts the lineage.
    """
    checkpoint_dir(links.sparkSession)
    edges = links.select("id", "root").filter("id != root").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.min("root").alias("least"))
        larger = (
            both.join(least, "id")
            .filter("root > id")
            .select(F.col("root").alias("id"), F.least("id", "least").alias("root"))
            .distinct()
        )
        lowest = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = (
            larger.join(lowest, "id")
            .select(F.explode(F.array("root", "id")).alias("id"), F.col("least").alias("root"))
            .filter("id != root")
            .distinct()
        )
        edges = smaller.checkpoint()
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "root"))).first()
        if state == before:
            break
        before = state
    return edges.select("id", F.col("root").alias("component")).union(
        edges.select(F.col("root").alias("id"), F.col("root").alias("component")).distinct()
    )
