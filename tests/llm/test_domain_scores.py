import math
import random
from collections import Counter

import pytest
from rows import ODD, by_id, documents
from tablerank.llm import domain_scores


def test_scores_match_plain_counts(spark):
    rng = random.Random(2)
    check_scores(spark, [" ".join(rng.choices("a b c d e f".split(), weights=[9, 5, 3, 2, 1, 1], k=rng.randint(1, 40))) for _ in range(60)])


def test_rare_words_count_in_a_large_corpus(spark, monkeypatch):
    monkeypatch.setattr(domain_scores, "GROUP_BYTES", 100_000)
    monkeypatch.setattr(domain_scores, "COUNT_BYTES", 300_000)
    common = "a b c d " * 2000
    check_scores(spark, [f"{common} rare{i % 40} word{i % 7} {common if i % 2 else ''}" for i in range(60)])


def check_scores(spark, texts):
    chosen = set(range(0, 60, 3))
    docs = documents(spark, texts)
    target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    result = by_id(domain_scores.domain_scores(docs, target))

    vocabulary = sorted({w for t in texts for w in t.split()})
    size = len(vocabulary) + 2

    def model(rows):
        words, pairs, contexts = Counter(), Counter(), Counter()
        for text in rows:
            before = "<start>"
            for w in text.split():
                words[w] += 1
                pairs[before, w] += 1
                contexts[before] += 1
                before = w
        total = sum(words.values())
        return lambda b, w: -math.log(0.7 * pairs[b, w] / max(contexts[b], 1) + 0.3 * (words[w] + 0.5) / (total + 0.5 * size))

    models = [model([t for i, t in enumerate(texts) if 59 - i in chosen]), model(texts)]
    for i, text in enumerate(texts):
        words = text.split()
        losses = [sum(m(b, w) for b, w in zip(["<start>", *words], words, strict=False)) / len(words) for m in models]
        assert result[59 - i] == (len(words), *map(pytest.approx, losses), pytest.approx(losses[0] - losses[1]))


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([(None,)], "doc_id long")
    result = by_id(domain_scores.domain_scores(docs, none))
    assert [result[i] for i in (4, 5, 6)] == [(0, None, None, None)] * 3
    assert domain_scores.domain_scores(docs.limit(0), none).count() == 0
