"""Find near-duplicate texts by min-max hashing of their word shingles.

Each hash function gives two values of a text's signature, the smallest and
the largest over its shingles, so half as many functions are evaluated.  Texts
that agree in a band of the signature are candidates; their signatures
estimate the similarity with a low variance, and whatever is plausible is
decided on the full shingle sets.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.llm import groups, texts
from tablerank.session import checkpoint_dir
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], texts, groups):
    ship_by_value(_module)

#: Two signature values per hash function; a band misses a similarity of 0.8
#: with probability 0.67, all bands together with less than 0.001.
HASHES = 50
BANDS = 20
#: Signature agreement lies within this distance of the similarity but for
#: about one pair in 100,000.
SLACK = 0.16
BLOCK_ROWS = 512

_FACTORS = np.random.default_rng(11).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MASKS = np.random.default_rng(13).integers(1, 2**63, HASHES, dtype=np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest and the largest value of every hash function over distinct shingles."""
    low = np.full(HASHES, 2**64 - 1, dtype=np.uint64)
    high = np.zeros(HASHES, dtype=np.uint64)
    for first in range(0, len(shingles), 4096):
        values = (shingles[None, first : first + 4096] ^ _MASKS[:, None]) * _FACTORS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return texts.mix(np.concatenate([low, high]))


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band; a band mixes smallest and largest values of different functions."""
    rows = values.reshape(2 * HASHES // BANDS, BANDS)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in rows:
        key = texts.mix(key * np.uint64(31) + row)
    return key


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            hashes, bounds = texts.shingles(texts.Words(texts.utf8(batch)), words)
            sizes, prints, keys, values = [], [], [], []
            for first, last in zip(bounds[:-1], bounds[1:], strict=True):
                own = np.unique(hashes[first:last])
                sizes.append(len(own))
                if len(own):
                    signed = signature(own)
                    prints.append((own.sum(), texts.mix(own).sum()))
                    keys.append(band_keys(signed).view(np.int64).tolist())
                    values.append(signed.astype(np.uint16).tobytes())
                else:
                    prints.append((np.uint64(0), np.uint64(0)))
                    keys.append([])
                    values.append(b"")
            both = np.array(prints, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            arrays = [
                batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(both[:, 0]), pa.array(both[:, 1]),
                pa.array(keys, pa.list_(pa.int64())), pa.array(values, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "print_a", "print_b", "keys", "signature"])

    schema = "doc_id long, n_shingles long, print_a long, print_b long, keys array<long>, signature binary"
    return docs.select("doc_id", "text").mapInArrow(sign, schema)


def _shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            hashes, bounds = texts.shingles(texts.Words(texts.utf8(batch)), words)
            own = [np.unique(hashes[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            columns = [batch.column("id"), batch.column("candidate"), pa.array(own, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "candidate", "shingles"])

    return docs.mapInArrow(sets, "id long, candidate long, shingles binary")


def _pairs(linked: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of true cells above the diagonal, between the two sides if there are two."""
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    return np.nonzero(np.triu(linked, 1))


def near_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) whose texts are nearly the same.

    Texts are linked when ``100 * |A & B| >= percent * |A | B|`` for their sets
    of shingles of ``words`` words (A-Z in lower case, split at ASCII white
    space).  A text with fewer words is one shingle; texts without words and
    null texts have no shingles and no links.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether that is the row's own id), a row per row of ``docs``.

    Equal sets are joined first and stand for one text from then on.  Rows
    without an id are returned as kept and link with nothing.
    """
    checkpoint_dir(docs.sparkSession)
    signed = _signatures(docs, words).checkpoint()
    alike = ["n_shingles", "print_a", "print_b"]
    classes = (
        signed.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy(*alike)
        .agg(F.min(F.struct("doc_id", "keys", "signature")).alias("one"))
        .select(*alike, F.col("one.doc_id").alias("id"), "one.keys", "one.signature")
        .checkpoint()
    )

    # Buckets of the bands with two or more members; those with the same members count once.
    members = classes.select("id", F.explode("keys").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("a"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("b"))
        .filter("n > 1")
        .groupBy("n", "a", "b")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket")
    )
    agreement = percent / 100 - SLACK

    def plausible(table: pa.Table, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, None]:
        sizes = table.column("n_shingles").to_numpy()
        values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(len(sizes), -1)
        equal = np.zeros((len(sizes), len(sizes)), dtype=np.uint8)
        for column in values.T:
            equal += column[:, None] == column[None, :]
        likely = equal >= agreement * values.shape[1]
        likely &= 100 * np.minimum.outer(sizes, sizes) >= percent * np.maximum.outer(sizes, sizes)
        return *_pairs(likely, side), None

    payload = classes.select("id", "n_shingles", "signature")
    candidates = groups.components(
        groups.compare_in_blocks(members.join(buckets, "bucket").join(payload, "id"), "bucket", BLOCK_ROWS, plausible)
    ).select(F.col("id"), F.col("component").alias("candidate"))

    def linked(table: pa.Table, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, None]:
        return *_pairs(similar(table.column("shingles").to_pylist(), percent), side), None

    sets = _shingle_sets(docs.select(F.col("doc_id").alias("id"), "text").join(candidates, "id"), words)
    joined = groups.components(groups.compare_in_blocks(sets, "candidate", BLOCK_ROWS, linked))

    final = classes.join(joined, "id", "left").select(*alike, F.coalesce("component", "id").alias("component_id"))
    own = F.coalesce("component_id", "doc_id")
    return signed.join(final, alike, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), own).alias("component_id"),
        F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def similar(sets: list[bytes], percent: int) -> np.ndarray:
    """Which of the shingle sets (sorted 64-bit hashes) are similar enough, as a matrix."""
    arrays = [np.frombuffer(s, np.uint64) for s in sets]
    sizes = np.array([len(a) for a in arrays])
    owner = np.repeat(np.arange(len(arrays)), sizes)
    _, codes, counts = np.unique(np.concatenate(arrays), return_inverse=True, return_counts=True)
    shared = counts[codes] > 1  # others are in no intersection
    owner, codes = owner[shared], np.unique(codes[shared], return_inverse=True)[1]
    common = np.zeros((len(arrays), len(arrays)), dtype=np.float32)
    order = np.argsort(codes, kind="stable")
    owner, codes = owner[order], codes[order]
    for first in range(0, int(codes[-1]) + 1 if len(codes) else 0, 4096):
        a, b = np.searchsorted(codes, [first, first + 4096])
        holds = np.zeros((len(arrays), 4096), dtype=np.float32)
        holds[owner[a:b], codes[a:b] - first] = 1
        common += holds @ holds.T
    common = np.rint(common).astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs``, with all their columns, without those that a kept near-duplicate stands for.

    Rows that share an id are one document: they stay or go together.  Rows
    without an id stay.
    """
    removed = near_texts(docs, words, percent).filter("NOT kept").select("doc_id").distinct()
    return docs.join(removed, "doc_id", "left_anti")
