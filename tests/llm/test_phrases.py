import random
import re
from collections import Counter

import numpy as np
import pytest

from rows import ODD
from tablerank.llm import phrases


def plain(rows, threshold, longest, first):
    """The same result from a plain count of all word sequences."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i : i + size])] += 1
    frequent = {k: f for k, f in counts.items() if f >= threshold and len(k[1]) > 1}
    covered = set()
    for (lang, words), f in frequent.items():
        for size in range(2, len(words)):
            for i in range(len(words) - size + 1):
                if f >= counts[lang, words[i : i + size]]:
                    covered.add((lang, words[i : i + size]))
    result = {}
    for (lang, words), a in frequent.items():
        if (lang, words) in covered:
            continue
        n, cuts = totals[lang], []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000 * a * n // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        result.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right, n))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, n, -s)
        for lang, found in result.items()
        for rank, (s, a, p, left, right, n) in enumerate(sorted(found)[:first], 1)
    )


def table(spark, rows):
    clashing = [(text, lang, i, "x", i) for i, (lang, text) in enumerate(rows)]
    return spark.createDataFrame(clashing, "text string, lang string, words int, phrase string, n int").repartition(3)


@pytest.mark.parametrize("first", [3, 2000])
def test_phrases_equal_a_plain_count(spark, monkeypatch, first):
    monkeypatch.setattr(phrases, "RANGE_BYTES", 10_000)
    monkeypatch.setattr(phrases, "RUN_SIZE", 5_000)
    monkeypatch.setattr(phrases, "TALLY_SIZE", 100)
    rng = random.Random(3)
    words = ["New", "york", "ÉTÉ", "été", "is", "a", "big", "city", "the", "\x00", "san", "josé"]
    texts = []
    for _ in range(600):
        text = ""
        for word in rng.choices(words, range(1, 13), k=rng.randint(0, 60)):
            text += word + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", "\x0b"])
            if rng.random() < 0.05:
                text += "once upon a time there was one "
        texts.append((rng.choice(["en", "en", "en", None, "und", "fr", ""]), text))
    rows = texts + [("en", t) for t in ODD] + texts[:50]
    found = phrases.collocations(table(spark, rows), threshold=9, first=first)
    assert sorted(map(tuple, found.collect())) == plain(rows, 9, 5, first)


def test_long_text_is_cut_between_pieces_only(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LOT_BYTES", 200)
    rows = [("en", "one two three, four five " * 60), ("en", "six seven eight " * 60)]
    found = phrases.collocations(table(spark, rows), threshold=20)
    assert sorted(map(tuple, found.collect())) == plain(rows, 20, 5, 2000)


def test_empty_table(spark):
    assert phrases.collocations(table(spark, [("en", "a b")]).limit(0)).count() == 0


def test_summaries_keep_what_is_frequent():
    rng = np.random.default_rng(5)
    codes = np.minimum(rng.zipf(1.3, 50_000), 10_000).astype(np.uint64)
    summary = phrases.Summary(len(codes) // 100 + 1)
    for part in np.array_split(codes, 40):
        summary.merge(part, np.ones(len(part), np.int64))
    different, counts = np.unique(codes, return_counts=True)
    assert set(different[counts >= 100]) <= set(summary.reaching(100))
    assert summary.missed < 100 and len(summary.codes) <= summary.capacity < len(different)


def test_scores_are_exact_beyond_64_bits(spark):
    big = 3_000_000_019
    counted = [("en", 0, "", 7 * 10**12), ("en", 1, "a", big), ("en", 1, "b", big + 2), ("en", 2, "a b", big - 2)]
    rows = spark.createDataFrame(counted, "lang string, words int, phrase string, f long")
    (found,) = phrases.rank_phrases(rows, 10).collect()
    assert found["score"] == 1000 * (big - 2) * 7 * 10**12 // (big * (big + 2))
