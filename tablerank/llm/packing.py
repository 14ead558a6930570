"""Pack documents into training sequences of a fixed length.

Documents go, longest first, into the sequence that they fill best.  Open
sequences are kept in order of the room they have left; each carries a bitmap
of its documents' sources and one of their groups of duplicates.  The search
starts at the tightest fit and moves on to the next larger room until neither
bitmap has the document's bit, so a sequence never holds two documents of one
source or two copies of the same text.
"""

from __future__ import annotations

import hashlib
import math
import sys
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablerank.llm import texts, tokens
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], texts, tokens):
    ship_by_value(_module)

CAPACITY = 2_048
#: Pieces packed together in one task; rows are dealt to groups by hash.
GROUP_PIECES = 4_096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[int]:
    """The bin of each item, placed in the given order.

    ``sources`` and ``clusters`` are small numbers used as bits; a negative one
    conflicts with nothing.
    """
    rooms: list[tuple[int, int]] = []  # (room left, bin), ascending
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters, strict=True):
        source_bit = 1 << source if source >= 0 else 0
        cluster_bit = 1 << cluster if cluster >= 0 else 0
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and (source_bits[rooms[at][1]] & source_bit or cluster_bits[rooms[at][1]] & cluster_bit):
            at += 1
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room, chosen = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[chosen] |= source_bit
        cluster_bits[chosen] |= cluster_bit
        if room > size:
            insort(rooms, (room - size, chosen))
        placed.append(chosen)
    return placed


def _bits(values: pd.Series) -> list[int]:
    """A small number for each distinct value that occurs twice or more, else -1."""
    codes, distinct = pd.factorize(values)
    counts = np.bincount(codes[codes >= 0], minlength=len(distinct))
    number = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)
    return np.where(codes >= 0, number[codes] if len(number) else -1, -1).tolist()


def pack(
    rows: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES, expected_rows: int | None = None
) -> DataFrame:
    """Assign every document to sequences of ``capacity`` tokens.

    ``rows`` has ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` (equal for
    copies of a text).  A document longer than a sequence is cut into pieces:
    full ones have a sequence to themselves, the rest is packed like a short
    document.  Returns ``bin_id``, ``doc_id``, ``piece``, ``first_token``,
    ``n_tokens`` and ``bin_tokens``, one row per piece.

    Rows are packed in groups of about ``group_pieces``, dealt by a hash of the
    row, so a frequent source or text is spread over all groups; what the last
    sequences of a group leave empty is small against the group.  A null
    source or cluster conflicts with nothing.  Null lengths and lengths below
    1 count as no tokens and still get a place.  Repeated rows are each packed.
    ``expected_rows`` saves a count of ``rows`` where their number is known.
    """
    length = F.greatest(F.coalesce(F.col("n_tokens"), F.lit(0)), F.lit(0))
    pieces = rows.select(
        "doc_id", "source", "cluster", length.alias("length"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(length / capacity) - 1, F.lit(0)))).alias("piece"),
    )
    groups = max(1, math.ceil((rows.count() if expected_rows is None else expected_rows) / group_pieces))
    dealt = pieces.select(
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).alias("part"),
        "doc_id", "piece", "source", "cluster",
        (F.col("piece") * capacity).alias("first_token"),
        F.least(F.lit(capacity), F.col("length") - F.col("piece") * capacity).alias("n_tokens"),
    )

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["n_tokens", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        bins = best_fit(group.n_tokens.tolist(), _bits(group.source), _bits(group.cluster), capacity)
        group = group.assign(bin_id=group.part * 2**32 + np.array(bins, dtype="int64"))
        group["bin_tokens"] = group.groupby("bin_id").n_tokens.transform("sum")
        return group[["bin_id", "doc_id", "piece", "first_token", "n_tokens", "bin_tokens"]]

    schema = "bin_id long, doc_id long, piece long, first_token long, n_tokens long, bin_tokens long"
    return dealt.groupBy("part").applyInPandas(place, schema)


def measure(docs: DataFrame, definition: str, end_tokens: int = 1) -> DataFrame:
    """Token count and text fingerprint of every row: the input of :func:`pack`.

    ``n_tokens`` includes ``end_tokens`` for the end of the document.
    ``cluster`` is equal for texts with the same words but for white space and
    the case of A-Z, and null for texts without words.
    """
    shipped = tokens.ship(docs.sparkSession, definition)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.shared_encoder(shipped)
        for batch in texts.pieces(batches, size=tokens.PIECE_BYTES):
            values = texts.utf8(batch)
            lengths = [len(ids) // 4 + end_tokens for ids in encoder.encode(values)]
            words = [b" ".join((v or b"").lower().split()) for v in values]
            prints = [int.from_bytes(hashlib.blake2b(w, digest_size=8).digest(), "little", signed=True) if w else None for w in words]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(lengths, pa.int64()), pa.array(prints, pa.int64())],
                ["doc_id", "source", "n_tokens", "cluster"],
            )

    return docs.select("doc_id", "source", "text").mapInArrow(
        count, "doc_id long, source string, n_tokens long, cluster long"
    )
