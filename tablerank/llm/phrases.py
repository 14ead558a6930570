"""Find phrases whose words occur together far more often than their parts alone would suggest.

The first pass over the texts deals the hashes of all word sequences into
ranges and keeps a Misra-Gries summary of each range.  A summary holds more
entries than the range has occurrences divided by the threshold, so no frequent
sequence can drop out of it, though some rare ones stay.  The second pass
counts what is left exactly.
"""

from __future__ import annotations

import sys
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablerank.llm import domain_scores, texts
from tablerank.session import checkpoint_dir
from tablerank.sources.worker import ship_by_value

for _module in (sys.modules[__name__], domain_scores, texts):
    ship_by_value(_module)

SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_SEPARATOR = texts.byte_class(SEPARATORS)
_WORD = ~texts.byte_class(SEPARATORS + b" \t")

#: Text handled at once in a task; longer texts are cut between pieces.
LOT_BYTES = 2 << 20
#: Occurrences that a task sorts before it sends them on.
RUN_SIZE = 4_000_000
#: Different word sequences that a task counts before it sends them on.
TALLY_SIZE = 500_000
#: Text whose word sequences share a range of hashes, on average.
RANGE_BYTES = 32 << 20
#: The first pass tells word sequences apart by this many bits of their hashes.
CODE_BITS = 44
#: Size of the filter that hands the survivors of the first pass to the second one.  The second pass counts
#: exactly, so a fuller filter lets more rare sequences through but changes no result.
FILTER_BITS = 1 << 27
_PROBES = 3


class Lot:
    """Words of several texts, of which only those of one piece of text form sequences."""

    def __init__(self, found: list[bytes], seeds: np.ndarray):
        self.data = b"\n".join(found)
        words = texts.Words([self.data], _WORD)
        self.starts, self.ends, self.words = words.starts, words.ends, words.hashes
        self.piece = np.cumsum(_SEPARATOR[np.frombuffer(self.data, np.uint8)], dtype=np.int32)[self.starts]
        self.text = np.searchsorted(np.cumsum([len(t) + 1 for t in found]), self.starts, side="right")
        self.seeds = seeds

    def sequences(
        self, longest: int, known: Callable[[np.ndarray], np.ndarray] | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length, the first words and the hashes of all sequences.

        With ``known``, only the sequences that it accepts are returned and made longer.
        """
        at = np.arange(len(self.words))
        codes = texts.mix(self.seeds[self.text] * np.uint64(31) + self.words)
        for size in range(1, longest + 1):
            if size > 1:
                inside = at < len(self.words) - size + 1
                inside[inside] = self.piece[at[inside]] == self.piece[at[inside] + size - 1]
                at, codes = at[inside], codes[inside]
                codes = texts.mix(codes * np.uint64(31) + self.words[at + size - 1] + np.uint64(size))
            if known is not None:
                accepted = known(codes)
                at, codes = at[accepted], codes[accepted]
            yield size, at, codes

    def phrases(self, at: np.ndarray, size: int) -> list[bytes]:
        """The ``size`` words from each place on, in lower case, with single spaces."""
        data = self.data.lower().replace(b"\t", b" ")
        spans = zip(self.starts[at].tolist(), self.ends[at + size - 1].tolist(), strict=True)
        found = (data[start:end] for start, end in spans)
        return [b" ".join(p.split()) if b"  " in p else p for p in found]


def lots(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Lot, list[str]]]:
    """The texts of the batches (``text``, ``lang``, ``seed``) in lots, with the language of each text."""
    for batch in texts.pieces(batches, size=LOT_BYTES):
        found = texts.utf8(batch)
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        langs = batch.column("lang").to_pylist()
        if len(found) > 1:
            yield Lot([t or b"" for t in found], seeds), langs
            continue
        for part in _cut(found[0] or b""):
            yield Lot([part], seeds), langs


def _cut(text: bytes) -> Iterator[bytes]:
    """Parts of about ``LOT_BYTES`` that begin after a separator, so that no sequence is cut."""
    start = 0
    while len(text) - start > LOT_BYTES:
        cut = max(text.rfind(s, start, start + LOT_BYTES) for s in _each(SEPARATORS))
        if cut < 0:
            later = [at for at in (text.find(s, start + LOT_BYTES) for s in _each(SEPARATORS)) if at >= 0]
            if not later:
                break
            cut = min(later)
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def _each(values: bytes) -> list[bytes]:
    return [bytes([v]) for v in values]


def add_up(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different codes in ascending order and the sums of their counts."""
    order = np.argsort(codes, kind="stable")
    codes = codes[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
    return codes[first], np.add.reduceat(counts[order], first) if len(first) else counts


class Summary:
    """A Misra-Gries summary: at most ``capacity`` codes with counts that are at most ``missed`` too low.

    ``missed`` stays below the added occurrences divided by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.codes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def merge(self, codes: np.ndarray, counts: np.ndarray, missed: int = 0) -> None:
        """Add the codes and counts of another summary, or of counted occurrences."""
        codes, counts = add_up(np.concatenate([self.codes, codes]), np.concatenate([self.counts, counts]))
        self.missed += missed
        surplus = len(codes) - self.capacity
        if surplus > 0:
            cut = np.partition(counts, surplus - 1)[surplus - 1]
            codes, counts = codes[counts > cut], counts[counts > cut] - cut
            self.missed += int(cut)
        self.codes, self.counts = codes, counts

    def reaching(self, threshold: int) -> np.ndarray:
        """All codes that may occur ``threshold`` times."""
        return self.codes[self.counts + self.missed >= threshold]


class Filter:
    """A Bloom filter in one slice for each range of codes."""

    def __init__(self, ranges: int):
        self.ranges = ranges
        self.slice_bits = 8 * max(1, FILTER_BITS // 8 // ranges)
        self.bits = np.zeros(0, np.uint8)

    def range_of(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(self.ranges)) >> np.uint64(CODE_BITS)

    def places(self, codes: np.ndarray, probe: int) -> np.ndarray:
        """The bits of the codes within their slices."""
        return texts.mix(codes + (np.uint64(probe + 1) << np.uint64(CODE_BITS))) % np.uint64(self.slice_bits)

    def slice(self, codes: np.ndarray) -> bytes:
        """The slice of a range with the given codes, compressed."""
        bits = np.zeros(self.slice_bits, np.uint8)
        for probe in range(_PROBES):
            bits[self.places(codes, probe)] = 1
        return zlib.compress(np.packbits(bits, bitorder="little").tobytes(), 1)

    def load(self, slices: dict[int, bytes]) -> None:
        empty = bytes(self.slice_bits // 8)
        found = [zlib.decompress(slices[i]) if i in slices else empty for i in range(self.ranges)]
        self.bits = np.frombuffer(b"".join(found), np.uint8)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Whether the sequences with these hashes may be among the survivors."""
        codes = hashes >> np.uint64(64 - CODE_BITS)
        accepted = np.arange(len(codes))
        for probe in range(_PROBES):
            part = codes[accepted]
            bit = self.range_of(part) * np.uint64(self.slice_bits) + self.places(part, probe)
            accepted = accepted[(self.bits[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0]
        return accepted


class Tally:
    """Counts of word sequences over several lots, with a text for each."""

    def __init__(self) -> None:
        self.words: Counter[str] = Counter()
        self.seeds: dict[str, int] = {}
        self.codes, self.counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.sizes, self.phrases, self.langs = np.zeros(0, np.int32), np.zeros(0, object), np.zeros(0, object)

    def add(self, lot: Lot, langs: np.ndarray, longest: int, sieve: Filter) -> None:
        self.seeds.update(zip(langs.tolist(), lot.seeds.tolist(), strict=True))
        for lang, words in zip(langs.tolist(), np.bincount(lot.text, minlength=len(langs)).tolist(), strict=True):
            self.words[lang] += words
        for size, at, codes in lot.sequences(longest, sieve):
            codes, first, counts = np.unique(codes, return_index=True, return_counts=True)
            place = np.searchsorted(self.codes, codes)
            old = np.append(self.codes, np.uint64(0))[place] == codes
            old &= place < len(self.codes)
            self.counts[place[old]] += counts[old]
            place, at = place[~old], at[first[~old]]
            self.codes = np.insert(self.codes, place, codes[~old])
            self.counts = np.insert(self.counts, place, counts[~old])
            self.sizes = np.insert(self.sizes, place, size)
            phrases = np.empty(len(at), dtype=object)
            phrases[:] = lot.phrases(at, size)
            self.phrases = np.insert(self.phrases, place, phrases)
            self.langs = np.insert(self.langs, place, langs[lot.text[at]])

    def rows(self, sieve: Filter) -> Iterator[pa.RecordBatch]:
        """Lists of all sequences, a row for each range of hashes.

        A sequence of 0 words stands for each language and holds its number of words.
        """
        langs = list(self.words)
        codes = np.append(np.array([self.seeds[lang] for lang in langs], np.uint64), self.codes)
        order = np.argsort(codes, kind="stable")
        columns = {
            "codes": pa.array(codes.view(np.int64)),
            "langs": pa.array([*langs, *self.langs], pa.string()),
            "words": pa.array(np.append(np.zeros(len(langs), np.int32), self.sizes)),
            "phrases": pa.array([*[b""] * len(langs), *self.phrases], pa.string()),
            "counts": pa.array(np.append(np.array([self.words[lang] for lang in langs], np.int64), self.counts)),
        }
        columns = {name: column.take(pa.array(order)) for name, column in columns.items()}
        own = sieve.range_of(codes[order] >> np.uint64(64 - CODE_BITS))
        for a, b in _runs_of(own):
            lists = [pa.ListArray.from_arrays(pa.array([0, b - a], pa.int32()), c[a:b]) for c in columns.values()]
            yield pa.RecordBatch.from_arrays([pa.array([int(own[a])]), *lists], ["range", *columns])


def _runs_of(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Where each run of equal values starts and ends."""
    if len(values):
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        yield from zip(cuts[:-1], cuts[1:], strict=True)


def survivors(docs: DataFrame, ranges: int, threshold: int, longest: int) -> dict[int, bytes]:
    """Slices of the filter that accepts all word sequences occurring ``threshold`` times or more."""
    sieve = Filter(ranges)

    def runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for lot, _ in lots(batches):
            for _, _, codes in lot.sequences(longest):
                waiting.append(codes >> np.uint64(64 - CODE_BITS))
                size += len(codes)
            if size >= RUN_SIZE:
                yield from _run(waiting, sieve)
                waiting, size = [], 0
        if size:
            yield from _run(waiting, sieve)

    def summarise(rows: pa.Table) -> pa.Table:
        mass = sum(rows.column("mass").to_pylist())
        summary = Summary(mass // threshold + 1)
        for size, codes, counts in zip(*(rows.column(c).to_pylist() for c in ("size", "codes", "counts")), strict=True):
            steps = domain_scores.unpack(codes, size).view(np.uint64)
            summary.merge(np.cumsum(steps, dtype=np.uint64), domain_scores.unpack(counts, size))
        found = sieve.slice(summary.reaching(threshold))
        return pa.table([rows.column("range")[:1], pa.array([found])], ["range", "bits"])

    dealt = docs.mapInArrow(runs, "range long, mass long, size long, codes binary, counts binary")
    found = dealt.repartition(ranges, "range").groupBy("range").applyInArrow(summarise, "range long, bits binary")
    return {r["range"]: bytes(r["bits"]) for r in found.collect()}


def _run(waiting: list[np.ndarray], sieve: Filter) -> Iterator[pa.RecordBatch]:
    """The counted codes of some lots, a row for each range."""
    codes = np.concatenate(waiting)
    waiting.clear()
    codes.sort()
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
    counts = np.diff(np.append(first, len(codes)))
    codes = codes[first]
    own = sieve.range_of(codes)
    for a, b in _runs_of(own):
        steps = np.diff(codes[a:b], prepend=np.uint64(0))
        row = [int(own[a]), int(counts[a:b].sum()), b - a, domain_scores.pack(steps), domain_scores.pack(counts[a:b])]
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["range", "mass", "size", "codes", "counts"])


def phrase_counts(docs: DataFrame, threshold: int, longest: int) -> DataFrame:
    """``lang``, ``words``, ``phrase`` and exact count ``f`` of every word sequence that occurs ``threshold`` times.

    A row with 0 words holds the number of words of its language.
    """
    docs = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    docs = docs.filter("text IS NOT NULL").withColumn("seed", F.xxhash64("lang"))
    ranges = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES
    slices = docs.sparkSession.sparkContext.broadcast(survivors(docs, ranges, threshold, longest))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sieve = Filter(ranges)
        sieve.load(slices.value)
        tally = Tally()
        for lot, langs in lots(batches):
            tally.add(lot, np.array(langs, dtype=object), longest, sieve)
            if len(tally.codes) >= TALLY_SIZE:
                yield from tally.rows(sieve)
                tally = Tally()
        yield from tally.rows(sieve)

    def add_lists(rows: pa.Table) -> pa.Table:
        """The sums over all lists of a range, of sequences that are frequent."""
        flat = {name: pa.chunked_array([c.flatten() for c in rows.column(name).chunks]) for name in rows.column_names[1:]}
        _, first, place = np.unique(flat["codes"].to_numpy(), return_index=True, return_inverse=True)
        sums = np.zeros(len(first), np.int64)
        np.add.at(sums, place, flat["counts"].to_numpy())
        kept = (sums >= threshold) | (flat["words"].to_numpy()[first] == 0)
        found = [flat[name].take(pa.array(first[kept])) for name in ("langs", "words", "phrases")]
        return pa.table([*found, pa.array(sums[kept])], ["lang", "words", "phrase", "f"])

    lists = "langs array<string>, words array<int>, phrases array<string>, counts array<long>"
    found = docs.mapInArrow(count, f"range long, codes array<long>, {lists}")
    return (
        found.repartition(ranges, "range")
        .groupBy("range")
        .applyInArrow(add_lists, "lang string, words int, phrase string, f long")
    )


def collocations(docs: DataFrame, threshold: int = 100, longest: int = 5, first: int = 2000) -> DataFrame:
    """The ``first`` phrases of each language in ``docs`` (``text``, ``lang``) whose words attract each other most.

    Texts are split at punctuation and line breaks into pieces, and those at
    spaces and tabs into words; A-Z count as lower case.  Phrases have 2 to
    ``longest`` words and occur ``a >= threshold`` times, overlaps included.
    Cut into parts that occur ``l`` and ``r`` times among the ``n`` words of
    the language, a phrase scores ``1000 * a * n / (l * r)``, rounded down; the
    cut with the lowest score counts, the earliest if several have it.  A
    phrase that always occurs inside a longer one of at most ``longest`` words
    is left out.

    Returns ``lang``, ``rank`` (by score, then ``a``, then phrase), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``.  A null language is ``und``; null
    and empty texts add nothing, repeated rows count each time, and a table
    without frequent phrases gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    return rank_phrases(phrase_counts(docs, threshold, longest).checkpoint(), first)


def rank_phrases(counted: DataFrame, first: int) -> DataFrame:
    """Score the phrases of :func:`phrase_counts` and keep the ``first`` ones of each language."""
    totals = counted.filter("words = 0").select("lang", F.col("f").alias("n"))
    known = counted.filter("words > 0").select("lang", "words", "phrase", "f")
    phrases = known.filter("words > 1").withColumnRenamed("f", "a")

    inside = F.expr(
        "flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),"
        " start -> array_join(slice(split(phrase, ' '), start, size), ' '))))"
    )
    covered = (
        phrases.filter("words > 2")
        .select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
        .groupBy("lang", "phrase")
        .agg(F.max("longer").alias("longer"))
    )
    own = phrases.join(covered, ["lang", "phrase"], "left").filter("longer IS NULL OR longer < a").drop("longer")

    cuts = own.withColumn("cut", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", "phrase", "a", "cut",
        F.expr("substring_index(phrase, ' ', cut)").alias("left"),
        F.expr("substring_index(phrase, ' ', cut - words)").alias("right"),
    )
    parts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
    parts = parts.join(known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
    whole = {c: f"CAST({c} AS DECIMAL(18, 0))" for c in "alnr"}
    score = F.expr(f"(1000 * {whole['a']} * {whole['n']}) DIV ({whole['l']} * {whole['r']})")
    scored = (
        parts.join(totals, "lang")
        .withColumn("score", score)
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # A language may hold most phrases, so only the first ones of each part of it meet.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = scored.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order)))
    ranked = near.filter(F.col("place") <= first).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    )
    return ranked.filter(F.col("rank") <= first).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
