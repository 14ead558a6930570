"""Link vectors of the same label by cosine, with binary codes as a first estimate.

Vectors are turned by several random rotations.  The signs after the rotations
are a vector's binary code.  One half of the code, scaled by a stored factor
that corrects for what the signs lose, gives an unbiased image of the vector,
and the other half an independent one.  The product of one vector's first image
and another's second is therefore an unbiased estimate of their inner product,
with a known error.  Only codes and factors go to the buckets, which the signs
also name; full vectors follow for rows with a pair whose upper bound reaches
the threshold, and only such pairs are computed exactly.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.llm import groups
from tablerank.session import checkpoint_dir
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], groups):
    ship_by_value(_module)

#: Rows of a label in a bucket, on average, and in a block of a larger bucket.
BLOCK_ROWS = 1_024
#: Chance that a pair at the threshold shares no bucket.
MISSED = 0.0001
#: Signs in a code, at least.
MIN_SIGNS = 256
#: Width of the confidence bound, in standard deviations of the estimate.
DEVIATIONS = 5.0


def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng([seed, size]).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def units(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1 in double precision."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)  # so that squares can't overflow
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def table_count(bits: int, threshold: float) -> int:
    """Tables needed so that a pair at ``threshold`` agrees in all ``bits`` signs of one, but for :data:`MISSED`."""
    agree = (1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi) ** bits
    return 1 if agree >= 1 else int(np.ceil(np.log(MISSED) / np.log1p(-agree)))


def rotations(size: int, known: dict[tuple[int, int], np.ndarray], signs: int = 0) -> np.ndarray:
    """Rotations side by side: at least two, and enough for ``signs``.  ``known`` keeps them for a task."""
    count = max(2, -(-max(signs, MIN_SIGNS) // size))
    if (size, count) not in known:
        known[size, count] = np.hstack([rotation(size, seed) for seed in range(count)])
    return known[size, count]


def _half(turns: np.ndarray) -> int:
    """Signs in the first half of a code, which holds whole rotations."""
    size, signs = turns.shape
    return signs // size // 2 * size


def encode(unit: np.ndarray, turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of each vector after the rotations, and the factor of either half."""
    turned, half = unit @ turns, _half(turns)
    lengths = np.stack([np.abs(turned[:, :half]).sum(axis=1), np.abs(turned[:, half:]).sum(axis=1)], axis=1)
    return turned > 0, (1 / lengths).astype(np.float32)


def estimates(signs: np.ndarray, factors: np.ndarray, turns: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of all pairs, and error bounds for pairs with this ``cosine`` or a larger one."""
    half = _half(turns)
    codes, turns = np.where(signs, np.float32(1), np.float32(-1)), turns.astype(np.float32)
    first = codes[:, :half] @ turns[:, :half].T * factors[:, :1]
    second = codes[:, half:] @ turns[:, half:].T * factors[:, 1:]
    product = first @ second.T
    # An image is the vector plus noise at a right angle to it.
    noise = np.maximum(np.maximum((first**2).sum(axis=1), (second**2).sum(axis=1)) - 1, 0)
    variance = (1 - cosine**2) * np.add.outer(noise, noise) + np.multiply.outer(noise, noise)
    return (product + product.T) / 2, DEVIATIONS * np.sqrt(variance / max(len(turns) - 1, 1))


def plausible_pairs(
    table: pa.Table, side: np.ndarray, threshold: float, known: dict[tuple[int, int], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a meeting whose cosine can reach ``threshold`` and that met in no earlier table."""
    size, bits, slot = (table.column(c)[0].as_py() for c in ("size", "bits", "slot"))
    tables = table_count(bits, threshold)
    turns = rotations(size, known, bits * tables)
    packed = np.frombuffer(b"".join(table.column("code").to_pylist()), np.uint8).reshape(table.num_rows, -1)
    signs = np.unpackbits(packed, axis=1, count=turns.shape[1]).astype(bool)
    factors = np.stack([table.column(c).to_numpy() for c in ("factor_a", "factor_b")], axis=1)
    guess, bound = estimates(signs, factors, turns, threshold)
    maybe = guess + bound + 1e-5 >= threshold
    if side.any() and not side.all():
        maybe &= side[:, None] != side[None, :]
    left, right = np.nonzero(np.triu(maybe, 1))
    keys = table_keys(signs, bits, tables)
    new = np.ones(len(left), dtype=bool)
    for earlier in range(slot):
        new &= keys[left, earlier] != keys[right, earlier]
    return left[new], right[new]


def table_keys(signs: np.ndarray, bits: int, tables: int) -> np.ndarray:
    """The bucket of each vector in every table, named by ``bits`` of its signs."""
    named = signs[:, : tables * bits].reshape(len(signs), tables, bits)
    return named @ (1 << np.arange(bits, dtype=np.int64))


def stored_vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Lists of ``size`` numbers as the rows of a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in chunks]).reshape(-1, size)


def near_vectors(rows: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Link the rows of ``rows`` (``vec_id``, ``embedding``, ``label``) that point the same way.

    Rows with equal labels are linked when their cosine, in double precision,
    is at least ``threshold``.  Returns, a row per row, ``vec_id``, ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id that
    links reach) and ``kept`` (whether that is its own).

    Rows with a null label, and vectors that are null, empty, zero or hold a
    null or a non-finite number, link with nothing; neither do vectors of
    different lengths.  Equal vectors count as one until the end.  The buckets
    find a pair at the threshold with a probability of 0.9999.  A label's
    number of rows decides how many signs name a bucket, so buckets keep their
    size when labels grow.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    vector = F.col("embedding")
    usable = F.coalesce(
        F.col("label").isNotNull()
        & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0),
        F.lit(False),
    )
    alike = ["label", "print_a", "print_b"]
    marked = rows.select(
        "vec_id",
        "embedding",
        F.when(usable, F.col("label")).alias("label"),
        F.xxhash64("embedding").alias("print_a"),
        F.xxhash64(F.lit(1), "embedding").alias("print_b"),
    )
    classes = (
        marked.filter("label IS NOT NULL")
        .groupBy(*alike)
        .agg(F.min(F.struct("vec_id", "embedding")).alias("one"), F.count("*").alias("copies"))
        .select(*alike, "copies", F.col("one.vec_id").alias("id"), F.col("one.embedding").alias("embedding"))
        .checkpoint()
    )

    def code(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            kinds = np.stack([pc.list_value_length(batch.column("embedding")), batch.column("bits")], axis=1)
            for size, bits in np.unique(kinds, axis=0).tolist():
                part = batch.filter(pa.array((kinds == (size, bits)).all(axis=1)))
                unit = units(stored_vectors(part.column("embedding"), size))
                tables = table_count(bits, threshold)
                signs, factors = encode(unit, rotations(size, known, bits * tables))
                columns = {
                    "id": part.column("id"),
                    "copies": part.column("copies"),
                    "label": part.column("label"),
                    "size": pa.array(np.full(len(unit), size, np.int32)),
                    "bits": part.column("bits"),
                    "code": pa.array([c.tobytes() for c in np.packbits(signs, axis=1)], pa.binary()),
                    "factor_a": pa.array(factors[:, 0]),
                    "factor_b": pa.array(factors[:, 1]),
                    "keys": pa.array(list(table_keys(signs, bits, tables)), pa.list_(pa.int64())),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    def shortlist(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[tuple[int, int], np.ndarray] = {}
        for table in groups.meetings(batches):
            if table.num_rows > 1:
                pairs = plausible_pairs(table, table.column("side").to_numpy(), threshold, known)
                yield from table.take(np.unique(np.concatenate(pairs))).to_batches()

    known: dict[tuple[int, int], np.ndarray] = {}

    def compare(table: pa.Table, side: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        left, right = plausible_pairs(table, side, threshold, known)
        unit = units(stored_vectors(table.column("embedding"), table.column("size")[0].as_py()))
        linked = np.zeros(len(left), dtype=bool)
        for first in range(0, len(left), 65_536):
            part = slice(first, first + 65_536)
            linked[part] = np.einsum("ij,ij->i", unit[left[part]], unit[right[part]]) >= threshold
        return left[linked], right[linked], table.column("copies").to_numpy()

    label = classes.schema["label"].dataType.simpleString()
    bits = F.greatest(F.ceil(F.log2(F.count("*") / BLOCK_ROWS)), F.lit(0)).cast("int")
    coded = (
        classes.join(classes.groupBy("label").agg(bits.alias("bits")), "label")
        .select("id", "copies", "label", "bits", "embedding")
        .mapInArrow(
            code,
            f"id long, copies long, label {label}, size int, bits int, code binary, factor_a float, factor_b float, keys array<long>",
        )
        .checkpoint()
    )
    bucketed = coded.select("*", F.posexplode("keys").alias("slot", "place")).withColumn(
        "bucket", F.xxhash64("label", "size", "slot", "place")
    )
    dealt = groups.deal_meetings(bucketed.drop("label", "keys", "place"), "bucket", BLOCK_ROWS)
    near = dealt.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(shortlist, dealt.schema)
    whole = near.join(classes.select("id", "embedding"), "id")
    links = groups.link_meetings(whole, compare).checkpoint()
    counts = links.groupBy("id").agg(F.sum("weight").alias("others"))
    final = (
        classes.join(counts, "id", "left")
        .join(groups.components(links), "id", "left")
        .select(
            *alike,
            (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    return marked.drop("embedding").join(final, alike, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )
