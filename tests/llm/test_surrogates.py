import re
import time

import pytest
from rows import ODD, documents
from tablerank.llm import surrogates as s

# All personal data here is made up for the tests.
KEY = b"test key"


def test_permutation_moves_every_value_to_a_place_of_its_own():
    for size in (1, 2, 3, 10, 97, 1000):
        images = [s.permute(i, size, KEY, "t") for i in range(size)]
        assert sorted(images) == list(range(size))
        assert size == 1 or all(i != image for i, image in enumerate(images))


def test_surrogates_keep_the_format():
    text = "Mail Jo.Doe7@shop.example.com or ring +1 (275) 555-5927; host 10.250.3.99, card 4111 1111 1111 1111, no 078-05-1120."
    new, counts = s.replace_entities(text, KEY)
    shape = lambda t: re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", t)))
    assert counts == {"email": 1, "phone": 1, "ip": 1, "card": 1, "ssn": 1}
    assert shape(new) == shape(text) and new != text
    digits = re.sub(r"\D", "", re.search(r"card ([\d ]+)", new)[1])
    assert s._check_digit(digits[:-1]) == int(digits[-1])
    assert all(int(x) < 256 for x in re.search(r"host ([\d.]+\d)", new)[1].split("."))


def test_same_entities_agree_and_different_ones_stay_apart():
    one = s.replace_entities("a@b.example A@B.example +1 275 555 5927 / +1 (275) 555-5927", KEY)[0]
    first, second, numbers = one.split(" ", 2)
    assert first.lower() == second.lower()
    left, right = numbers.split(" / ")
    assert re.sub(r"\D", "", left) == re.sub(r"\D", "", right)
    mails = [f"user{i}@mail{i % 3}.example.com" for i in range(3000)]
    assert len({s.replace_entities(m, KEY)[0] for m in mails}) == len(mails)
    assert s.replace_entities(mails[0], KEY) != s.replace_entities(mails[0], b"other")


def test_names_keep_gender_and_script_and_stay_the_same_in_a_text():
    new = s.replace_entities("Mrs. Anna Lindgren met Peter Jones. Lindgren thanked Peter.", KEY)[0]
    m = re.fullmatch(r"Mrs\. (\w+) (\w+) met (\w+) (\w+)\. (\w+) thanked (\w+)\.", new)
    assert m[1] in s.GIVEN_NAMES["latin", "f"] and m[3] in s.GIVEN_NAMES["latin", "m"]
    assert m[2] == m[5] != "Lindgren" and m[3] == m[6] != "Peter"
    new = s.replace_entities("Иван Петров", KEY)[0].split()
    assert new[0] in s.GIVEN_NAMES["cyrillic", "m"] and re.fullmatch("[А-Я][а-я]+", new[1]) and new[1] != "Петров"


def test_all_parts_of_a_name_are_replaced():
    new, counts = s.replace_entities("Dr. Ana María García López called. López left.", KEY)
    assert counts == {"name": 5} and not re.search("Ana|María|García|López", new)


def test_phone_numbers_without_a_plus_sign_or_brackets():
    numbers = ["555-123-4567", "555.123.4567", "555 123 4567", "1-555-123-4567", "(555) 123-4567"]
    found = [s.replace_entities(f"Call {n}.", KEY) for n in numbers]
    assert all(counts == {"phone": 1} for _, counts in found)
    assert len({re.sub(r"\D", "", new)[-10:] for new, _ in found}) == 1 and "555" not in found[0][0][:8]
    assert s.replace_entities("4111 1111 1111 1111", KEY)[1] == {"card": 1}


def test_one_phone_number_written_in_several_ways():
    ways = ["+442071234567", "+44 2071234567", "+44 20 7123 4567", "+44 (0)20 7123 4567"]
    found = [s.replace_entities(n, KEY)[0] for n in ways]
    assert all(n.startswith("+44") for n in found)
    assert len({re.sub(r"\(0\)|\D", "", n) for n in found}) == 1 and found[0] != ways[0]


def test_other_long_numbers_are_no_cards():
    text = "ISBN 978-3-16-148410-0 or 9783161484100, at 1700000000000 ms, order 4111 1111 1111 1112"
    assert s.replace_entities(text, KEY) == (text, {})
    cards = [f"4{i:014}" for i in range(500)]
    new = {s.replace_entities(c + str(s._check_digit(c)), KEY)[0] for c in cards}
    assert len(new) == 500 and all(int(n[-1]) == s._check_digit(n[:-1]) for n in new)


def test_names_without_titles_and_with_accents():
    new = s.replace_entities("Mary Smith and Kevin Miller met Mrs. Mary Lindgren and Dr. Éé and José Núñez.", KEY)[0]
    m = re.fullmatch(r"(\w+) (\w+) and (\w+) (\w+) met Mrs\. (\w+) (\w+) and Dr\. (\w+) and (\w+) (\w+)\.", new)
    assert {m[1], m[5]} <= set(s.GIVEN_NAMES["latin", "f"]) and m[1] == m[5] != "Mary"
    assert {m[3], m[8]} <= set(s.GIVEN_NAMES["latin", "m"]) and m[3] != "Kevin"
    assert not re.search("Smith|Miller|Lindgren|Éé|Núñez", new)


def test_callers_can_bring_fuller_lists_of_names(spark):
    docs = documents(spark, ["Zelda Fitzroy wrote."])
    lists = {("latin", "f"): ["Zelda", "Ottilie"]}
    (row,) = s.with_surrogates(docs, "k", given_names=lists).collect()
    assert row["text"].startswith("Ottilie ") and "Fitzroy" not in row["text"]
    assert s.with_surrogates(docs, "k").first()["text"] == "Zelda Fitzroy wrote."
    with pytest.raises(ValueError):
        s.Names({("latin", "f"): ["Kim"], ("latin", "m"): ["Kim"]})


def test_long_texts_with_many_entities_take_linear_time():
    text = " ".join(f"Mr. Karo{'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]} wrote to u{i}@mail.example.com." for i in range(20_000))
    start = time.process_time()
    new, counts = s.replace_entities(text, KEY)
    assert counts == {"email": 20_000, "name": 20_000} and len(new) == len(text)
    assert time.process_time() - start < 30


def test_clean_texts_and_columns_stay(spark):
    clean = [*ODD, "Version 2.0, section 1.2. The End. 12,345.67 units; token = 'f3ef4d6b2755a36d7d9c25bd72c4d5'"]
    docs = documents(spark, clean)
    assert sorted(s.with_surrogates(docs, "k").collect(), key=str) == sorted(docs.collect(), key=str)
    assert s.with_surrogates(docs.limit(0), "k", "n").columns == [*docs.columns, "n"]
    with pytest.raises(ValueError):
        s.with_surrogates(docs, "")


def test_key_is_that_of_the_session_or_random(spark):
    from tablerank.llm.queries import SURROGATE_KEY, surrogate_key

    assert surrogate_key(spark) != surrogate_key(spark)
    spark.conf.set(SURROGATE_KEY, "made up for this test")
    try:
        assert surrogate_key(spark) == "made up for this test"
    finally:
        spark.conf.unset(SURROGATE_KEY)
