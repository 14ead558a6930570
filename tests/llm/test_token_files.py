import io
import json
import os
import random
import zlib

import numpy as np
import pytest
from rows import ODD, documents, sentence
from tablerank.llm import token_files, tokens


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokens.definition())


def test_words_encode_as_whole_texts_do(tokenizer):
    rng = random.Random(7)
    alphabet = list("aAbsStT'.,!  \né1_-中") + ["́", "Σ", "<|endoftext|>", "<|ENDOFTEXT|>", " "]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(3000)]
    encoded = tokens.Encoder(tokens.definition()).encode([t.encode() for t in texts])
    expected = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoded == expected


def test_tokenizers_that_keep_white_space():
    encoder = tokens.Encoder(tokens.definition(name="byte_bpe_50k.json"))
    a, b = encoder.encode([b"two words", b"twowords"])
    assert a != b


def test_tokenizers_that_keep_case():
    from tokenizers import Tokenizer

    definition = json.loads(tokens.definition())
    definition["normalizer"] = None
    definition["pre_tokenizer"]["pretokenizers"][0]["pattern"] = {"Regex": r"[^\s]+"}
    definition = json.dumps(definition)
    text = "Two words. TWO WORDS"
    expected = np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert tokens.Encoder(definition).encode([text.encode()]) == [expected]


def test_known_words_and_signs_are_not_encoded_again(monkeypatch):
    encoder = tokens.Encoder(tokens.definition())
    first, second = encoder.encode([b"one!? two", b"one"])
    monkeypatch.setattr(encoder, "_tokenizer", None)
    monkeypatch.setattr(encoder, "_model", None)
    signs = first[len(second) : len(second) + 4]
    assert encoder.encode([b"Two!? one"]) == [first[len(second) + len(signs) :] + signs + second]


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 4)
    encoder = tokens.Encoder(tokens.definition())
    texts = [b"one, two. three", b"four one! two", b"", b"three; one, five"]
    assert [encoder.encode([t])[0] for t in texts] == tokens.Encoder(tokens.definition()).encode(texts)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    rng = np.random.default_rng(2)
    parts = [rng.integers(0, high, n).astype(np.uint32) for high, n in ((50_000, 70_000), (2**32 - 1, 999), (9, 0), (9, 66_000))]
    out = io.BytesIO()
    writer = token_files.Writer(out, bits)
    for i, part in zip([None, 3, 5, 9], parts, strict=True):
        writer.add(i, part)
    assert writer.close() == sum(map(len, parts))
    reader = token_files.Reader(out, len(out.getvalue()))
    whole = np.concatenate(parts)
    assert reader.doc_ids == [None, 3, 5, 9] and reader.lengths.tolist() == [len(p) for p in parts]
    for first, last in ((0, len(whole)), (65_530, 65_540), (70_000, 70_000), (131_000, 136_000)):
        got = list(reader.read(first, last))
        assert np.array_equal(np.concatenate([np.zeros(0, np.uint32), *got]), whole[first:last])


def test_corpus_comes_back_in_order(spark, scratch_dir, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "FILE_DOCUMENTS", 20)
    rng = random.Random(1)
    texts = [*ODD, *(sentence(rng, rng.randint(0, 300)) for _ in range(90))]
    folder = os.path.join(scratch_dir, "tokens")
    files = token_files.write_token_files(documents(spark, texts), folder, tokens.definition(), end_id=1)
    assert files.count() > 2
    rows = token_files.read_documents(files).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, reversed(texts), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch_dir):
    files = token_files.write_token_files(documents(spark, ["x"]).limit(0), os.path.join(scratch_dir, "t"), tokens.definition())
    assert token_files.read_documents(files).count() == 0
