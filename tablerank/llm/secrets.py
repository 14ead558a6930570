"""Find secrets in texts: known credential patterns, and strings that look random.

Three fixed patterns find assigned secrets, access key ids and long
hexadecimal runs.  A sliding window over every other long token adds
stretches whose Shannon entropy is high for their character class; known
harmless strings on an allow-list are left out of those.
"""

from __future__ import annotations

import hashlib
import math
import re
import sys
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tablerank.llm import texts
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(texts)

#: Kinds of finding, in the order in which findings at the same place are listed.
KINDS = ("assign", "access", "hex", "entropy")

# The keyword's letters in either case; ASCII only, so that no other letter folds to them.
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
ASSIGN_MIN = 12

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
#: Entropy in bits per character from which a window counts as random.  The
#: largest values for a window of 20 are 4.0 (hexadecimal digits) and 4.32.
MIN_ENTROPY = {"hex": 3.0, "letters": 3.6, "alphanumeric": 3.6, "symbols": 3.8}
#: Words and numbers that a random window breaks into, at least.  Paths and
#: identifiers have as much entropy, but consist of fewer and longer pieces.
MIN_PIECES = {"one case": 6, "two cases": 7}
PIECE = re.compile(r"[A-Z][a-z]*|[a-z]+|[0-9]+(?:-[0-9]+)*")  # a date is one piece

#: Harmless strings that look random: UUIDs, and digests named as such.
ALLOW = (
    r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}",
    r"(?:md5|sha1|sha256|sha384|sha512)[-_=][A-Za-z0-9+/=]+",
)

_TERMS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 2)]


def character_class(token: str) -> str | None:
    """The class whose threshold applies, or None for plain numbers and for letters of one case only."""
    digits = any(c.isdigit() for c in token)
    if token.isdigit() or not digits and (token == token.lower() or token == token.upper()):
        return None
    if re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", token):
        return "hex"
    if token.isalpha():
        return "letters"
    return "alphanumeric" if token.isalnum() else "symbols"


def random_stretches(token: str, least: float) -> Iterator[tuple[int, int]]:
    """Joined windows of ``token`` with at least ``least`` bits per character and enough pieces.

    The counts of a window follow from those of the one before it by one
    character in and one out, so the work is linear in the token's length.
    """
    one_case = token == token.upper() or token == token.lower()
    least_pieces = MIN_PIECES["one case" if one_case else "two cases"]
    begins = bytearray(len(token))
    for m in PIECE.finditer(token.lower() if one_case else token):
        begins[m.start()] = 1
    counts: dict[str, int] = {}
    total, pieces, begin, end = 0.0, 0, -1, -1
    for i, char in enumerate(token):
        c = counts.get(char, 0)
        counts[char] = c + 1
        total += _TERMS[c + 1] - _TERMS[c]
        pieces += begins[i]
        if i + 1 > WINDOW:
            gone = token[i - WINDOW]
            c = counts[gone]
            counts[gone] = c - 1
            total += _TERMS[c - 1] - _TERMS[c]
            pieces -= begins[i - WINDOW]
        if i + 1 >= WINDOW and pieces >= least_pieces and math.log2(WINDOW) - total / WINDOW >= least:
            if i + 1 - WINDOW > end:
                if begin >= 0:
                    yield begin, end
                begin = i + 1 - WINDOW
            end = i + 1
    if begin >= 0:
        yield begin, end


def free_parts(taken: bytearray, start: int, end: int) -> Iterator[tuple[int, int]]:
    """The parts of ``start`` to ``end`` that hold no 1 in ``taken``."""
    while start < end:
        stop = taken.find(1, start, end)
        if stop < 0:
            stop = end
        if stop > start:
            yield start, stop
        start = taken.find(0, stop, end)
        if start < 0:
            return


def find_secrets(text: str | None, allow: re.Pattern[str]) -> list[tuple[int, int, int]]:
    """Findings ``(start, kind, end)`` in order; ``kind`` is a position in :data:`KINDS`."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= ASSIGN_MIN]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    taken = bytearray(len(text))  # a 1 for every place inside a pattern's finding
    for start, _, end in found:
        taken[start:end] = b"\x01" * (end - start)
    for m in CANDIDATE.finditer(text):
        if allow.fullmatch(m[0]):
            continue
        for begin, stop in free_parts(taken, m.start(), m.end()):
            part = text[begin:stop]
            kind = character_class(part) if len(part) >= WINDOW else None
            if kind and not allow.fullmatch(part):
                found += [(begin + a, 3, begin + b) for a, b in random_stretches(part, MIN_ENTROPY[kind])]
    return sorted(found)


SCHEMA = (
    "doc_id long, n_assign long, n_access long, n_hex long, n_entropy long, base_sha256 string, spans string"
)


def scan_secrets(docs: DataFrame, allow: Sequence[str] = ALLOW) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its secrets.

    ``spans`` lists ``kind:start:end`` (code points, end exclusive) by start
    and kind, comma-joined; ``base_sha256`` is the SHA-256 of the same list
    without the ``entropy`` findings.  Entropy findings never overlap those of
    a pattern.  ``allow`` holds patterns of whole tokens that aren't secrets.

    A null text counts as empty and has no findings.  Repeated rows and null
    ids give a row each, an empty table none; other columns are ignored.
    """
    allowed = "|".join(f"(?:{p})" for p in allow) or r"(?!)"

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        suppress = re.compile(allowed)
        for batch in batches:
            rows = []
            for value in batch.column(1):
                found = find_secrets(value.as_py(), suppress)
                named = [f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found]
                base = ",".join(x for x, (_, kind, _) in zip(named, found, strict=True) if kind < 3)
                counts = [sum(kind == k for _, kind, _ in found) for k in range(4)]
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), ",".join(named)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            arrays = [pa.array(c, pa.int64()) for c in columns[:4]] + [pa.array(c, pa.string()) for c in columns[4:]]
            names = ["doc_id", "n_assign", "n_access", "n_hex", "n_entropy", "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names)

    return docs.select("doc_id", "text").mapInArrow(scan, SCHEMA)
