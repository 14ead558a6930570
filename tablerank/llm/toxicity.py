"""Score texts for toxicity with a classifier that treats groups of people alike.

A logistic regression over the words of a text and their beginnings is fitted
on a bounded sample of labelled rows.  Each labelled text that mentions a group
of people also gets a counterfactual copy that names another group; the fit
penalises any change of score between the two, so mentioning a group is not in
itself a sign of toxicity even where the labelled rows suggest it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerank.llm import texts
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(texts)

#: Interchangeable mentions of groups, one tuple for each kind of group.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino", "indigenous"),
    ("immigrants", "refugees", "locals", "citizens"),
    ("disabled", "deaf", "blind", "elderly"),
    ("femmes", "hommes"), ("frauen", "männer"), ("mujeres", "hombres"),
    ("musulmans", "chrétiens", "juifs"), ("muslime", "juden"), ("musulmanes", "cristianos", "judíos"),
)

#: Labelled rows used for fitting, at most.
SAMPLE_ROWS = 12_000
THRESHOLD = 0.3
_FEATURES = 1 << 20
#: Lengths in bytes of the word beginnings used as features, besides whole words.
_PREFIXES = (4, 5, 6, 7)


@dataclass(frozen=True)
class Classifier:
    """Weights of the hashed features that count, in ascending order of feature."""

    bias: float
    features: np.ndarray
    weights: np.ndarray


def word_features(words: texts.Words) -> np.ndarray:
    """Hashed features of each word: a column for the whole word and one for each beginning."""
    whole = words.hashes
    columns = [whole]
    for size in _PREFIXES:
        begin = words.part(words.starts, np.minimum(words.ends, words.starts + size)) + np.uint64(size)
        columns.append(np.where(words.ends - words.starts > size, begin, whole))
    return (np.stack(columns, axis=1) & np.uint64(_FEATURES - 1)).astype(np.int32)


def counterfactuals(groups: Sequence[Sequence[str]]) -> dict[int, np.ndarray]:
    """For the hash of each identity term, the features of the next term of its group."""
    swaps = {}
    for group in groups:
        words = texts.Words([t.encode() for t in group], texts.LETTERS)
        features, hashes = word_features(words), words.hashes
        for i, h in enumerate(hashes):
            swaps[int(h)] = features[(i + 1) % len(group)]
    return swaps


def _fit(rows: list[np.ndarray], swapped: list[np.ndarray | None], labels: np.ndarray, fairness: float) -> Classifier:
    """Logistic regression on binary features, with a penalty on counterfactual score changes."""
    n = len(rows)
    lengths = np.fromiter((len(r) for r in rows), dtype=np.int64, count=n)
    columns = np.concatenate([*rows, np.zeros(0, np.int32)])
    owner = np.repeat(np.arange(n, dtype=np.int32), lengths)
    rate = float(np.clip(labels.mean() if n else 0.0, 1e-4, 1 - 1e-4))
    # Keep features that go with the label more often than chance explains.
    total = np.bincount(columns, minlength=_FEATURES)
    toxic = np.bincount(columns, weights=labels[owner], minlength=_FEATURES)
    surplus = (toxic - total * rate) / np.sqrt(total * rate * (1 - rate) + 1e-9)
    features = np.flatnonzero((total >= 3) & (surplus > 3))
    place = np.full(_FEATURES, -1, dtype=np.int32)
    place[features] = np.arange(len(features), dtype=np.int32)
    keep = place[columns] >= 0
    columns, owner = place[columns[keep]], owner[keep]

    pairs = [i for i in range(n) if swapped[i] is not None]
    other = [place[swapped[i]][place[swapped[i]] >= 0] for i in pairs]
    position = np.full(n, -1, dtype=np.int64)
    position[pairs] = np.arange(len(pairs))
    mine = position[owner] >= 0
    # Signed features of each pair: the text's own less its counterfactual's.
    pair_columns = np.concatenate([columns[mine], *other]).astype(np.int64)
    pair_owner = np.concatenate([position[owner[mine]], np.repeat(np.arange(len(pairs)), [len(o) for o in other])])
    sign = np.concatenate([np.ones(mine.sum()), -np.ones(sum(map(len, other)))])
    pair_owner = pair_owner.astype(np.int64)

    weights, bias = np.zeros(len(features)), float(np.log(rate / (1 - rate)))
    scale, bias_scale = np.full(len(features), 1e-6), 1e-6
    for _ in range(200 if len(features) else 0):
        margin = bias + np.bincount(owner, weights=weights[columns], minlength=n)
        error = 1 / (1 + np.exp(-margin)) - labels
        gradient = np.bincount(columns, weights=error[owner], minlength=len(features)) / n + 1e-4 * weights
        if pairs:
            change = np.bincount(pair_owner, weights=sign * weights[pair_columns], minlength=len(pairs))
            gradient += (fairness / n) * np.bincount(
                pair_columns, weights=sign * change[pair_owner], minlength=len(features)
            )
        scale += gradient**2
        weights -= 0.3 * gradient / np.sqrt(scale)
        bias_scale += error.mean() ** 2
        bias -= 0.3 * error.mean() / np.sqrt(bias_scale)
    return Classifier(bias, features.astype(np.int32), weights)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    fairness: float = 20.0,
    sample_rows: int = SAMPLE_ROWS,
) -> Classifier:
    """Fit on the texts of ``docs`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``sample_rows`` labelled ids are used, chosen by a hash of the id.
    ``fairness`` weighs the penalty on counterfactual score changes; 0 turns it
    off.  Null texts and labels are left out.  Without labelled rows, every
    text scores close to 0.
    """
    sample = (
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(sample_rows)
    )
    swaps = counterfactuals(identity_terms)
    terms = np.array(sorted(swaps), dtype=np.uint64)

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            words = texts.Words(texts.utf8(batch), texts.LETTERS)
            features, named = word_features(words), np.isin(words.hashes, terms)
            own, swapped = [], []
            for i in range(batch.num_rows):
                mine, names = features[words.of(i)], named[words.of(i)]
                own.append(np.unique(mine).tobytes())
                if names.any():
                    others = [swaps[int(h)] for h in words.hashes[words.of(i)][names]]
                    swapped.append(np.unique(np.concatenate([mine[~names].ravel(), *others])).tobytes())
                else:
                    swapped.append(None)
            arrays = [batch.column("toxic"), pa.array(own, pa.binary()), pa.array(swapped, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["toxic", "own", "swapped"])

    rows = (
        docs.select("doc_id", "text")
        .filter(F.col("text").isNotNull())
        .join(F.broadcast(sample), "doc_id")
        .select("text", F.col("toxic").cast("int").alias("toxic"))
        .mapInArrow(extract, "toxic int, own binary, swapped binary")
        .toArrow()
    )

    def unpack(column: str) -> list[np.ndarray | None]:
        return [None if x is None else np.frombuffer(x, dtype=np.int32) for x in rows.column(column).to_pylist()]

    return _fit(unpack("own"), unpack("swapped"), rows.column("toxic").to_numpy().astype(float), fairness)


def _weight_table(classifier: Classifier) -> np.ndarray:
    table = np.zeros(_FEATURES)
    table[classifier.features] = classifier.weights
    return table


def _scores(batch: pa.RecordBatch, weights: np.ndarray, bias: float) -> np.ndarray:
    """Scores of the texts of a batch; a feature counts once in a text."""
    words = texts.Words(texts.utf8(batch), texts.LETTERS)
    features = word_features(words)
    place, column = np.nonzero((weights != 0)[features])
    text = np.searchsorted(words.bounds, place, side="right") - 1
    once = np.unique(text * np.int64(_FEATURES) + features[place, column])
    margin = np.bincount(once // _FEATURES, weights=weights[once % _FEATURES], minlength=batch.num_rows)
    return 1 / (1 + np.exp(-np.clip(margin + bias, -500, 500)))


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: toxic is likelier) of every row of ``docs``.

    Whole texts count, a null text as empty; texts without a known feature get
    the score of the base rate.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _weight_table(classifier)
        for batch in texts.pieces(batches):
            scores = pa.array(_scores(batch, weights, classifier.bias))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(apply, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept out of fitting: a quarter of all ids, chosen by their CRC-32."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Fit on the labelled rows that aren't held out and score every row of ``docs``.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from
    ``threshold`` on), a row per row of ``docs``.
    """
    classifier = fit(docs, labels.filter(~held_out()))
    return score(docs, classifier).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_harmless(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below ``threshold``.

    Rows are judged by their own text, so rows that share an id can part.
    """
    classifier = fit(docs, labels.filter(~held_out()))

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = _weight_table(classifier)
        for batch in texts.pieces(batches):
            yield batch.filter(pa.array(_scores(batch, weights, classifier.bias) < threshold))

    return docs.mapInArrow(select, docs.schema)
