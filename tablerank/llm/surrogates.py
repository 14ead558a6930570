"""Replace personal data in texts by keyed surrogates of the same kind.

Every entity goes through a keyed permutation of all strings of its own format
(same length, character classes and punctuation; same script and gender for
names).  A permutation gives different entities different surrogates and the
same entity the same one in every text, without a table of the entities seen.
Where two permutations could meet, as for names inside and outside the name
lists, the result is checked and permuted again until it is free.
"""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tablerank.llm import texts
from tablerank.sources.worker import ship_by_value

ship_by_value(sys.modules[__name__])
ship_by_value(texts)

#: Common given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    ("latin", "f"): (
        "Alice Amanda Amy Ana Andrea Angela Anna Anne Barbara Camille Carmen Carol Catherine Chiara Christina Clara Claire "
        "Deborah Diana Elena Elizabeth Emily Emma Eva Fatima Francesca Giulia Hannah Helen Ingrid Isabel Jennifer Jessica "
        "Julia Karen Katharina Kimberly Laura Linda Lisa Lucia Margaret Maria María Marie Marta Mary Michelle Monika Nancy "
        "Natalie Nicole Olivia Pamela Patricia Paula Rachel Rebecca Sandra Sarah Sofia Sophie Stephanie Susan Ursula"
    ).split(),
    ("latin", "m"): (
        "Adam Ahmed Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Diego Donald "
        "Edward Eric Fernando Francisco François George Giovanni Hans Henry Jacob James Jason Jean Jeffrey John José Joseph "
        "Joshua Juan Kenneth Kevin Klaus Lars Luca Lucas Luis Marco Martin Matthew Michael Miguel Mohammed Nicholas Pablo "
        "Patrick Paul Peter Philip Pierre Richard Robert Ronald Ryan Stefan Stephen Steven Thomas Timothy William Wolfgang"
    ).split(),
    ("cyrillic", "f"): "Анастасия Анна Виктория Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "m"): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Юрий".split(),
    ("greek", "f"): "Άννα Βασιλική Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("greek", "m"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
}

#: Letters that replace one another, by script: vowels, consonants and accented ones.
_LETTER_CLASSES = (
    "aeiou", "bcdfghjklmnpqrstvwxyz", "áàâäãåæéèêëíìîïóòôöõøúùûüý", "çćčďđłñńňřśšťźžż",
    "аеёиоуыэюяіїє", "бвгґджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ",
)
_NAME_CLASS = {c: letters for letters in _LETTER_CLASSES for c in letters}
_TEXT_CLASS = {c: letters for letters in ("abcdefghijklmnopqrstuvwxyz", "0123456789") for c in letters}

_UPPER = "A-ZÀ-ÖØ-ÞΆ-ΏΑ-ΩЀ-ЯҐ" + "".join(c for c in map(chr, range(0x100, 0x180)) if c.isupper())
_NAME = rf"[{_UPPER}][^\W\d_]+"
_TITLES = r"Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Sr|Sra|Don|Doña|г-н|г-жа|κ|κα"
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}"),
    "phone": re.compile(
        r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}(?!\w)|\(\d{3}\) ?\d{3}[ .-]?\d{4}(?!\w)"
        r"|(?<![\w.+-])(?<!\d )(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}(?![\w-]|[ .]\d)"
    ),
    "ip": re.compile(r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"),
    "ssn": re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"),
    "card": re.compile(r"(?<![\w-])[2-6](?:[ -]?\d){12,18}(?![\w-])"),
    "name": re.compile(rf"(?:\b(?:{_TITLES})\.? )?\b{_NAME}(?:[ -]{_NAME})*"),
}
# Calling codes of one and two digits; all others have three.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_PREFIX = re.compile(rf"{_COUNTRY}[ .-]?(?:\(0\))?|1(?=[ .-])|")
_WORD = re.compile(rf"\b{_NAME}\b")
_TITLED = re.compile(rf"(?:{_TITLES})\.? ")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of ``range(size)`` that leaves no value in its place (for sizes over 1).

    A Feistel network ``shuffle`` of the next power of two, walked until the
    value is in range, orders the range at random; the result is the next
    value in that order.
    """
    if size < 2:
        return value
    low = size.bit_length() // 2
    high = size.bit_length() - low
    masks = ((1 << high) - 1, (1 << low) - 1)

    def step(side: int, turn: int) -> int:
        data = hashlib.shake_256(key + f"|{tweak}|{size}|{turn}|{side}".encode()).digest(high // 8 + 1)
        return int.from_bytes(data, "little") & masks[turn % 2]

    def walk(x: int, turns: Sequence[int]) -> int:
        while True:
            a, b = x >> low, x & masks[1]
            for turn in turns:
                if turn % 2:
                    b ^= step(a, turn)
                else:
                    a ^= step(b, turn)
            x = a << low | b
            if x < size:
                return x

    rank = walk(value, range(6))
    return walk((rank + 1) % size, range(5, -1, -1))


def permute_text(text: str, classes: dict[str, str], key: bytes, tweak: str) -> str:
    """Permute all texts with the same classes and case at each place; other characters stay."""
    low = [c.lower() if len(c.lower()) == 1 else c for c in text]
    alphabets = [classes.get(c, "") for c in low]
    value, size = 0, 1
    for c, letters in zip(low, alphabets, strict=True):
        if letters:
            value, size = value * len(letters) + letters.index(c), size * len(letters)
    # The places of other characters and the letters' classes name the format.
    shape = "".join(letters[0] if letters else c for c, letters in zip(low, alphabets, strict=True))
    value = permute(value, size, key, f"{tweak}|{shape}")
    out = []
    for old, letters in zip(reversed(text), reversed(alphabets), strict=True):
        if letters:
            value, i = divmod(value, len(letters))
            new = letters[i]
            out.append(new.upper() if old.isupper() else new)
        else:
            out.append(old)
    return "".join(reversed(out))


def _email(text: str, key: bytes) -> str:
    local, domain = text.rsplit("@", 1)
    site, top = domain.rsplit(".", 1)
    return f"{permute_text(local, _TEXT_CLASS, key, 'mailbox')}@{permute_text(site, _TEXT_CLASS, key, 'site')}.{top}"


def _digits(text: str, new: str) -> str:
    """``text`` with its digits replaced in order by ``new``."""
    left = iter(new)
    return "".join(next(left) if c.isdigit() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """The country code stays; the same number written differently gets the same digits."""
    code = _PREFIX.match(text)[0]
    rest = text[len(code) :]
    digits = re.sub(r"\D", "", rest)
    return code + _digits(rest, permute_text(digits, _TEXT_CLASS, key, "phone"))


def _ip(text: str, key: bytes) -> str:
    """Octets keep their number of digits."""
    value, size, ranges = 0, 1, []
    for part in text.split("."):
        first, count = {1: (0, 10), 2: (10, 90), 3: (100, 156)}[len(part)]
        ranges.append((first, count))
        value, size = value * count + int(part) - first, size * count
    value = permute(value, size, key, f"ip|{ranges}")
    parts = []
    for first, count in reversed(ranges):
        value, i = divmod(value, count)
        parts.append(str(first + i))
    return ".".join(reversed(parts))


def _check_digit(body: str) -> int:
    """The last digit that makes a card number valid."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(body))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _is_card(text: str) -> bool:
    """Whether the last digit is the check digit; other long numbers, such as times and ISBNs, are no cards."""
    digits = re.sub(r"\D", "", text)
    return int(digits[-1]) == _check_digit(digits[:-1])


def _card(text: str, key: bytes) -> str:
    """Another valid number; the first digit stays, as it names the network."""
    digits = re.sub(r"\D", "", text)
    body = digits[0] + permute_text(digits[1:-1], _TEXT_CLASS, key, f"card|{digits[0]}")
    return _digits(text, body + str(_check_digit(body)))


NameLists = Mapping[tuple[str, str], Sequence[str]]


class Names:
    """Finds and replaces names of people with the help of lists of given names by script and gender."""

    def __init__(self, lists: NameLists):
        self.lists = {group: list(dict.fromkeys(names)) for group, names in lists.items()}
        self.group = {name: group for group, names in self.lists.items() for name in names}
        if len(self.group) < sum(map(len, self.lists.values())):
            raise ValueError("a given name is in two lists")

    def find(self, text: str) -> set[str]:
        """Words that the text shows to be names: after a title, or a listed given name with a surname."""
        found: set[str] = set()
        for m in PATTERNS["name"].finditer(text):
            if " " in m[0] or "-" in m[0]:
                titled = _TITLED.match(m[0])
                words = re.split("[ -]", m[0][titled.end() :] if titled else m[0])
                start = 0 if titled else next((i for i, w in enumerate(words[:-1]) if w in self.group), None)
                if start is not None:
                    found.update(words[start:])
        return found

    def replace(self, word: str, key: bytes) -> str:
        """Another given name of the same list, or for other names letters of the same script."""
        group = self.group.get(word)
        if group:
            names = self.lists[group]
            return names[permute(names.index(word), len(names), key, f"given|{group}")]
        new = permute_text(word, _NAME_CLASS, key, "name")
        while new in self.group:  # taken by the lists
            new = permute_text(new, _NAME_CLASS, key, "name")
        return new


COMMON_NAMES = Names(GIVEN_NAMES)

SURROGATES: dict[str, Callable[[str, bytes], str]] = {
    "email": _email,
    "phone": _phone,
    "ip": _ip,
    "ssn": lambda text, key: permute_text(text, _TEXT_CLASS, key, "ssn"),
    "card": _card,
}


def replace_entities(text: str | None, key: bytes, people: Names = COMMON_NAMES) -> tuple[str | None, dict[str, int]]:
    """The text with surrogates in place of personal data, and the number replaced by kind."""
    counts: dict[str, int] = {}
    if not text:
        return text, counts
    hints = {"email": "@", "phone": "(+-. ", "ip": ".", "ssn": "-", "card": ""}
    found: list[tuple[int, int, str]] = []
    taken = bytearray(len(text))  # a 1 for every place inside an entity

    def add(m: re.Match[str], kind: str) -> None:
        if taken.find(1, m.start(), m.end()) < 0:
            taken[m.start() : m.end()] = b"\x01" * len(m[0])
            found.append((m.start(), m.end(), kind))

    if any(c in text for c in "0123456789@"):
        for kind in SURROGATES:
            if not hints[kind] or any(c in text for c in hints[kind]):
                for m in PATTERNS[kind].finditer(text):
                    if kind != "card" or _is_card(m[0]):
                        add(m, kind)
    if names := people.find(text):
        # Later mentions by one part of the name follow the same surrogate.
        for m in _WORD.finditer(text):
            if m[0] in names:
                add(m, "name")
    parts, last = [], 0
    for start, end, kind in sorted(found):
        parts += [text[last:start], SURROGATES.get(kind, people.replace)(text[start:end], key)]
        last = end
        counts[kind] = counts.get(kind, 0) + 1
    return "".join([*parts, text[last:]]), counts


def with_surrogates(
    docs: DataFrame, key: str, counts: str | None = None, given_names: NameLists = GIVEN_NAMES
) -> DataFrame:
    """``docs`` with personal data in its ``text`` column replaced; all other columns stay.

    Emails, phone numbers, IP addresses, social security and card numbers and
    names of people are replaced.  ``key`` selects the permutations: equal
    entities get equal surrogates in every row and run with the same key.
    ``counts`` names an added column, a map from kind to number replaced.

    A name is known by a title before it or by a given name of ``given_names``
    with a surname.  The default lists hold common names only; pass fuller ones,
    by script and gender, where texts need them.

    Null and empty texts stay as they are; repeated rows stay repeated.
    """
    if not key:
        raise ValueError("surrogates need a key")
    secret = key.encode()
    people = Names(given_names)
    schema = T.StructType(docs.schema.fields)
    if counts:
        schema = T.StructType([*schema.fields, T.StructField(counts, T.MapType(T.StringType(), T.LongType()))])

    def replace(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.pieces(batches):
            results = [replace_entities(t, secret, people) for t in batch.column("text").to_pylist()]
            columns = list(batch.columns)
            place = batch.schema.get_field_index("text")
            columns[place] = pa.array([t for t, _ in results], batch.schema.field(place).type)
            names = list(batch.schema.names)
            if counts:
                names.append(counts)
                columns.append(pa.array([list(c.items()) for _, c in results], pa.map_(pa.string(), pa.int64())))
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.mapInArrow(replace, schema)
