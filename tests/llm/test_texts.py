import random

import numpy as np

from tablerank.llm import texts


def test_words_and_shingles_equal_exactly_where_the_words_do():
    rng = random.Random(3)
    alphabet = ["a", "B", "b", "é", " ", "\n", "\x1c", "\x85", "Σ"]
    rows = ["".join(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(400)] + ["", "a", "a b", "A  b"]
    for size in (1, 3, 5):
        hashes, bounds = texts.shingles(texts.Words([t.encode() for t in rows]), size)
        seen: dict[tuple, int] = {}
        for i, text in enumerate(rows):
            words = text.encode().lower().split()
            if len(words) >= size:
                expected = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
            else:
                expected = [tuple(words)] if words else []
            own = hashes[bounds[i] : bounds[i + 1]].tolist()
            assert len(own) == len(expected)
            for shingle, value in zip(expected, own, strict=True):
                assert seen.setdefault(shingle, value) == value
        assert len(set(seen.values())) == len(seen)


def test_few_words_in_all_give_one_shingle_or_more():
    for size in (3, 5):
        for count in range(6):
            hashes, bounds = texts.shingles(texts.Words([b" ".join([b"a", b"b", b"c", b"d", b"e"][:count])]), size)
            assert len(hashes) == bounds[1] == min(count, max(1, count - size + 1))


def test_null_texts_have_no_words():
    words = texts.Words([None, b"one", None])
    assert [len(words.hashes[words.of(i)]) for i in range(3)] == [0, 1, 0]
    assert words.hashes.dtype == np.uint64
