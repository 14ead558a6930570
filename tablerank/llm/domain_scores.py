"""Score texts by how much better a target model predicts them than a background model.

Two bigram models with the same vocabulary, smoothing and order are counted,
one on the texts of a target domain and one on all texts.  The difference of
their losses, token by token, tells whether a text reads like the target
domain rather than like text in general.

Every word and bigram counts, however rare.  The texts are dealt into groups;
each group sends its own counts to the tasks that add them up by entry, and
gets back what the other groups add to them.  No task and
no driver holds a whole model.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.llm import texts
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], texts):
    ship_by_value(_module)

#: Text in a group, and text whose counts are added up in one task, on average.
GROUP_BYTES = 4 << 20
COUNT_BYTES = 16 << 20
#: Weight of the bigram frequency against the word frequency.
BIGRAM_WEIGHT = 0.7
_ADDED = 0.5
#: Stands for the start of a text among the hashes of words.
_START = np.uint64(0x5851F42D4C957F2D)
_NAMES = ["range", "part", "size", "entries", "counts"]
_TYPES = [pa.int64()] * 3 + [pa.binary()] * 2


def pack(values: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second ones and so on, compressed."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unpack(data: bytes, size: int) -> np.ndarray:
    """The ``size`` integers of :func:`pack`."""
    planes = np.frombuffer(pa.decompress(data, size * 8, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, size).T).view(np.int64).ravel()


class Entries:
    """The words and bigrams of a group of texts: hashes in ascending order and a row of counts for each.

    The counts are those of the entry in the target domain and in all texts,
    and how often a word has another one after it in either.
    """

    def __init__(self, rows: pa.Table):
        marks = rows.column("chosen")
        chosen = pc.unique(rows.filter(marks).column("doc_id"))
        self.rows = rows.filter(pc.invert(marks))
        found = texts.Words(self.rows.column("text").cast(pa.large_binary()).to_pylist())
        self.bounds, hashes = found.bounds, found.hashes
        self.words, place = np.unique(np.append(hashes, _START), return_inverse=True)
        self.word, start = place[:-1], place[-1]
        self.before = np.append(start, self.word)[:-1]
        self.before[self.bounds[:-1][np.diff(self.bounds) > 0]] = start
        self.pairs, self.pair = np.unique(
            texts.mix(self.words[self.before] * np.uint64(31) + hashes), return_inverse=True
        )
        in_target = pc.is_in(self.rows.column("doc_id"), value_set=chosen).to_numpy().astype(np.float64)
        weights = np.repeat(in_target, np.diff(self.bounds))

        def count(places: np.ndarray, size: int) -> list[np.ndarray]:
            return [np.bincount(places, w, size).astype(np.int64) for w in (weights, None)]

        words, pairs = len(self.words), len(self.pairs)
        self.word_counts = np.stack(count(self.word, words) + count(self.before, words), axis=1)
        self.pair_counts = np.stack(count(self.pair, pairs) + [np.zeros(pairs, np.int64)] * 2, axis=1)

    @property
    def order(self) -> np.ndarray:
        """Places of all entries, words before bigrams, in the order of their hashes."""
        return np.argsort(np.concatenate([self.words, self.pairs]), kind="stable")

    def add(self, others: np.ndarray) -> None:
        """Add the counts of other groups, given in ascending order of the entries' hashes."""
        counts = np.empty_like(others)
        counts[self.order] = others
        self.word_counts += counts[: len(self.words)]
        self.pair_counts += counts[len(self.words) :]

    def losses(self, tokens: np.ndarray, size: int) -> np.ndarray:
        """Losses in nats of every word in both models, which hold ``tokens`` words and ``size`` entries for words."""
        frequency = (self.word_counts[:, :2] + _ADDED) / (tokens + _ADDED * size)
        following = self.pair_counts[self.pair, :2] / np.maximum(self.word_counts[self.before, 2:], 1)
        return -np.log(BIGRAM_WEIGHT * following + (1 - BIGRAM_WEIGHT) * frequency[self.word])


def model_size(docs: DataFrame, ids: DataFrame) -> tuple[np.ndarray, int]:
    """The number of words in the target domain and in all texts, and the number of different words."""

    def words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            found = np.unique(texts.Words(texts.utf8(batch)).hashes)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["word"])

    def lengths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            counts = np.diff(texts.Words(texts.utf8(batch)).bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n"])

    different = docs.select("text").mapInArrow(words, "word long").distinct().count()
    # The ids have no size bound, so they are never broadcast.
    counted = docs.select("doc_id", "text").mapInArrow(lengths, "doc_id long, n long")
    marked = counted.join(ids.withColumn("chosen", F.lit(True)).hint("merge"), "doc_id", "left")
    sums = marked.agg(F.sum(F.when(F.col("chosen"), F.col("n"))), F.sum("n")).first()
    return np.array([n or 0 for n in sums], dtype=np.float64), different


def domain_scores(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Mean losses of every row of ``docs`` and their ``difference``: negative for texts like the target domain.

    The target domain is the rows whose ``doc_id`` is in ``target``.  Null texts
    and texts without words have ``n_tokens`` 0 and null losses.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    ids = target.select(F.col("doc_id").cast("long")).filter("doc_id IS NOT NULL").distinct()
    tokens, different = model_size(docs, ids)
    size = different + 2  # the start of a text and unseen words have entries too
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # A row with an id goes where the id's mark goes.
    group = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(1 + total_bytes // GROUP_BYTES))
    rows = docs.withColumn("chosen", F.lit(False)).unionByName(
        ids.select("doc_id", F.lit(None).cast("string").alias("text"), F.lit(True).alias("chosen"))
    )
    rows = rows.withColumn("part", group)

    ranges = 1 + total_bytes // COUNT_BYTES
    limits = np.array([(i << 64) // ranges for i in range(1, ranges)], dtype=np.uint64)

    def count(table: pa.Table) -> pa.Table:
        """The entries of a group and their counts, a row for each range of hashes."""
        entries = Entries(table)
        order = entries.order
        keys = np.concatenate([entries.words, entries.pairs])[order]
        counts = np.concatenate([entries.word_counts, entries.pair_counts])[order]
        bounds = np.concatenate([[0], np.searchsorted(keys, limits), [len(keys)]])
        part = table.column("part")[0].as_py()
        found = [(i, a, b) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) if b > a]
        rows = [(i, part, b - a, pack(keys[a:b]), pack(counts[a:b].T)) for i, a, b in found]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)

    def add_up(table: pa.Table) -> pa.Table:
        """For each group, what the other groups add to the counts of its entries."""
        sizes = table.column("size").to_pylist()
        keys = [unpack(k, n) for k, n in zip(table.column("entries").to_pylist(), sizes, strict=True)]
        packed = table.column("counts").to_pylist()
        own = np.concatenate([unpack(c, 4 * n).reshape(4, n) for c, n in zip(packed, sizes, strict=True)], axis=1)
        different, place = np.unique(np.concatenate(keys), return_inverse=True)
        for counts in own:
            sums = np.zeros(len(different), dtype=np.int64)
            np.add.at(sums, place, counts)
            counts[:] = sums[place] - counts
        others = [pack(c) for c in np.split(own, np.cumsum(sizes)[:-1], axis=1)]
        return table.select(["range", "part", "size"]).append_column("counts", pa.array(others, pa.binary()))

    def score(table: pa.Table, totals: pa.Table) -> pa.Table:
        entries = Entries(table)
        totals = totals.sort_by("range")
        packed = zip(totals.column("counts").to_pylist(), totals.column("size").to_pylist(), strict=True)
        entries.add(np.concatenate([unpack(c, 4 * n).reshape(4, n) for c, n in packed], axis=1).T)
        bounds = entries.bounds
        counts = np.diff(bounds)
        sums = np.concatenate([np.zeros((1, 2)), np.cumsum(entries.losses(tokens, size), axis=0)])
        means = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(counts, 1)[:, None]
        columns = [means[:, 0], means[:, 1], means[:, 0] - means[:, 1]]
        arrays = [entries.rows.column("doc_id"), pa.array(counts, pa.int64())]
        arrays += [pa.array(c, mask=counts == 0) for c in columns]
        return pa.table(arrays, ["doc_id", "n_tokens", "target_loss", "background_loss", "difference"])

    totals = (
        rows.groupBy("part")
        .applyInArrow(count, "range long, part long, size long, entries binary, counts binary")
        .groupBy("range")
        .applyInArrow(add_up, "range long, part long, size long, counts binary")
    )
    return (
        rows.groupBy("part")
        .cogroup(totals.groupBy("part"))
        .applyInArrow(
            score, "doc_id long, n_tokens long, target_loss double, background_loss double, difference double"
        )
    )
