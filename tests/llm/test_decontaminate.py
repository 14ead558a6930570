import random

from rows import ODD, documents, sentence
from tablerank.llm import decontaminate
from tablerank.llm.decontaminate import benchmark_leaks, drop_leaks

QUESTION = "A train leaves at noon and Alice rides 30 km on it, then 12.5 km by bus, and Alice pays 7 euros. How far was it in all?"
CHANGED = "A train leaves at noon and Robert rides 48 km on it, then 3.5 km by bus, and Robert pays 9 euros. How far was it in all?"
MIXED = "A train leaves at noon and Robert rides 48 km on it, then 3.5 km by bus, and Clara pays 9 euros. How far was it in all?"


def test_exact_and_changed_questions_are_found(spark):
    rng = random.Random(3)
    filler = lambda: sentence(rng, 60)
    items = spark.createDataFrame(
        [(1, QUESTION), (2, sentence(rng, 25)), (3, "two words"), (4, None), (5, ""), (1, QUESTION)], "item_id long, text string"
    )
    second = items.filter("item_id = 2").first().text
    texts = [
        f"{filler()}. {QUESTION} {filler()}",
        f"{filler()}\n{CHANGED.upper().lower().replace('robert', 'Robert')}",
        f"{filler()}. {MIXED}",
        f"{filler()} {second.upper()} {filler()}",
        filler(),
        "two words",
        *ODD,
    ]
    found = {(len(texts) - 1 - r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, texts), items).collect()}
    assert found == {(0, 1), (1, 1), (3, 2), (5, 3)}
    kept = drop_leaks(documents(spark, texts), items)
    assert {len(texts) - 1 - r.doc_id for r in kept.collect()} == set(range(len(texts))) - {0, 1, 3, 5}


def found_in(spark, texts, question=QUESTION):
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    return sorted(len(texts) - 1 - r.doc_id for r in benchmark_leaks(documents(spark, texts), items).collect())


def test_new_values_may_coincide(spark):
    equal = QUESTION.replace("12.5", "30")
    assert found_in(spark, [QUESTION.replace("30", "7")]) == [0]
    assert found_in(spark, [equal.replace("30", "48", 1)], equal) == [0]


def test_inserted_words_and_names_in_other_forms(spark):
    texts = [QUESTION.replace("then", "and then"), QUESTION.replace("Alice", "Mary Ann"), QUESTION.lower(), QUESTION.upper()]
    assert found_in(spark, texts) == [0, 1, 2, 3]


def test_names_at_the_start_of_sentences(spark):
    question = "Alice has 12 apples and 3 pears. Bob has 4 apples. Alice gives Bob 2 pears. How many apples and pears do they have?"
    changed = question.replace("Alice", "Clara").replace("Bob", "Peter").replace("12", "31").replace("4", "8")
    assert found_in(spark, [changed, "Clara has a garden. Peter has none."], question) == [0]


def test_short_items_match_with_their_own_values_only(spark):
    texts = ["It was 7 degrees in town", "It was 42 degrees in town", "He ate 9 apples", "He ate 5 apples", "1 2 3 4 5 6 7 8 9"]
    assert found_in(spark, texts, "42") == [1]
    assert found_in(spark, texts, "5 apples") == [3]
    assert found_in(spark, texts, "9 8 7 6 5 4 3 2 1") == []
    assert found_in(spark, texts, "1 2 3 4 5 6 7 8 9") == [4]


def test_copies_equal_those_of_a_plain_search_in_several_passes(spark, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_WINDOWS", 40)
    monkeypatch.setattr(decontaminate, "BROADCAST_IDS", 2)
    rng = random.Random(11)
    questions = [sentence(rng, rng.randint(3, 30)) for _ in range(12)]
    texts = [" ".join(rng.choice([sentence(rng, 20), rng.choice(questions)]) for _ in range(3)) for _ in range(40)]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    found = {(len(texts) - 1 - r.doc_id, r.item_id) for r in benchmark_leaks(documents(spark, texts), items).collect()}
    assert found == {(i, j) for i, t in enumerate(texts) for j, q in enumerate(questions) if f" {q} " in f" {t} "}


def test_empty_tables(spark):
    docs = documents(spark, ["some text"])
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert benchmark_leaks(docs, items.limit(0)).count() == 0
    assert benchmark_leaks(docs.limit(0), items).count() == 0
    assert drop_leaks(docs, items.limit(0)).count() == 1
