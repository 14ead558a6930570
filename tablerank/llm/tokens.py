"""Token ids of whole texts, from any tokenizer definition of the tokenizers library."""

from __future__ import annotations

import os
import string
import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Text to encode at once: frequent words are looked up once in it.
PIECE_BYTES = 8 << 20
#: Words whose ids a task remembers before it forgets those that its latest texts don't hold.
CACHED_WORDS = 1_200_000
#: New words encoded at once; the tokenizer takes longer for a word of a long text.
_JOINED_WORDS = 64


def _is_letters(word: bytes) -> bool:
    """Whether a word with characters beyond ASCII is made of letters in lower case."""
    text = word.decode()
    return text.isalpha() and text == text.lower()


def _parts(words: list[bytes]) -> Iterator[list[bytes]]:
    return (words[i : i + _JOINED_WORDS] for i in range(0, len(words), _JOINED_WORDS))


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    Tokenizers that drop white space and case and encode each word by itself need
    to see each distinct word only once; others encode every text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._by_word = self._ids("Alpha. \n beta ") == self._ids("alpha.") + self._ids("beta")
        #: Signs that are tokens of their own after a letter.
        self._signs = "".join(s for s in string.punctuation if self._ids("a" + s) == self._ids("a") + self._ids(s)).encode()
        self._markers = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._cache: dict[bytes, bytes] = {b"": b""}
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        if suffix:
            self._ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self._ends_words = bool(self._ends_word.any())
        letters = string.ascii_lowercase
        #: Whether the model alone gives the ids of a word of ASCII letters.
        self._bare = self._ends_words and self._model_ids(letters) == self._ids(letters)

    def _ids(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _model_ids(self, word: str) -> bytes:
        ids = [t.id for t in self._model.tokenize(word)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Ids of UTF-8 texts; none for null and empty ones."""
        import pyarrow.compute as pc

        texts = [t or b"" for t in texts]
        if not self._by_word:
            return [self._ids(t.decode()) if t else b"" for t in texts]
        lowered = pc.ascii_lower(pa.array(texts, pa.large_string()))
        # A text with an added token's string is encoded whole, as its case matters.
        whole = np.zeros(len(texts), dtype=bool)
        for marker in self._markers:
            whole |= pc.match_substring(lowered, marker).to_numpy(zero_copy_only=False)
        words = pc.ascii_split_whitespace(pc.if_else(pa.array(whole), "", lowered))
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(self._ids_of_words(distinct), pa.large_binary()).take(coded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(words.offsets, ids), pa.scalar(b"", pa.large_binary())).to_pylist()
        for i in np.flatnonzero(whole):
            joined[i] = self._ids(texts[i].decode())
        return joined

    def _ids_of_words(self, words: list[bytes]) -> list[bytes]:
        """Ids of distinct words; those not seen before are encoded and remembered."""
        ids = list(map(self._cache.get, words))
        new = [w for w, i in zip(words, ids, strict=True) if i is None]
        if not new:
            return ids
        if len(self._cache) + len(new) > CACHED_WORDS:
            self._cache = {w: i for w, i in zip(words, ids, strict=True) if i is not None}
        self._learn(new)
        return list(map(self._cache.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        """Remember the ids of words; signs at the end of a word are encoded by themselves."""
        needed, stems = set(), {}
        for w in words:
            stem = w.rstrip(self._signs)
            if 0 < len(stem) < len(w) and 0x61 <= stem[-1] <= 0x7A:
                stems[w] = stem
                needed.update((stem, w[len(stem) :]))
            else:
                needed.add(w)
        # A run of lower-case letters is a single piece, whose last id says so.
        plain, mixed = [], []
        for w in needed:
            if w in self._cache:
                continue
            if self._bare and w.isalpha():
                self._cache[w] = self._model_ids(w.decode())
            else:
                (plain if self._ends_words and (w.isalpha() or _is_letters(w)) else mixed).append(w)
        for part in _parts(plain):
            ids = self._tokenizer.encode_batch_fast([b" ".join(part).decode()], add_special_tokens=False)[0].ids
            self._remember(part, ids, np.concatenate([[0], np.flatnonzero(self._ends_word[ids]) + 1]))
        for part in _parts(mixed):
            encoding = self._tokenizer.encode(b" ".join(part).decode(), add_special_tokens=False)
            starts = np.cumsum([0] + [len(w.decode()) + 1 for w in part])
            begins = np.fromiter((o[0] for o in encoding.offsets), dtype=np.int64, count=len(encoding.ids))
            self._remember(part, encoding.ids, np.searchsorted(begins, starts))
        for word, stem in stems.items():
            self._cache[word] = self._cache[stem] + self._cache[word[len(stem) :]]

    def _remember(self, words: list[bytes], ids: list[int], bounds: np.ndarray) -> None:
        data = np.array(ids, dtype="<u4").tobytes()
        places = (bounds * 4).tolist()
        for word, a, b in zip(words, places[:-1], places[1:], strict=True):
            self._cache[word] = data[a:b]


def ship(spark: SparkSession, definition: str) -> Broadcast:
    """Send a definition to the tasks, for :func:`shared_encoder`."""
    return spark.sparkContext.broadcast({"definition": definition})


def shared_encoder(shipped: Broadcast) -> Encoder:
    """The encoder of this worker process.

    A process keeps a broadcast value as long as its tasks use it, so the encoder
    is stored there and the next task finds the words of those before it.
    """
    held = shipped.value
    if "encoder" not in held:
        held["encoder"] = Encoder(held["definition"])
    return held["encoder"]


def definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The text of a tokenizer file; by default file ``name`` of the folder in ``TOKENIZER_DIR``.

    It is read once where the job starts and sent along with the tasks.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
