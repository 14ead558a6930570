import random

from rows import ODD, by_id, documents, sentence
from tablerank.llm import groups, near_texts


def expected(texts: list[str | None], words: int, percent: int) -> dict[int, tuple[int, int, bool]]:
    """Compare all pairs of shingle sets and follow the links."""
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} - {()})
    ids = [len(texts) - 1 - i for i in range(len(texts))]
    root = dict(zip(ids, ids, strict=True))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(ids[i]), find(ids[j])
                root[max(x, y)] = min(x, y)
    return {i: (len(s), find(i), find(i) == i) for i, s in zip(ids, sets, strict=True)}


def near_copies(seed: int) -> list[str | None]:
    """Texts with copies that differ in a few to many words, including chains of small changes."""
    rng = random.Random(seed)
    texts: list[str | None] = list(ODD)
    for _ in range(25):
        text = sentence(rng, rng.choice([2, 6, 40, 120])).split()
        for _ in range(rng.randint(1, 9)):
            texts.append(" ".join(text))
            if rng.random() < 0.7:
                for _ in range(rng.randint(1, 3)):
                    text[rng.randrange(len(text))] = sentence(rng, 1)
    rng.shuffle(texts)
    return texts


def test_groups_match_a_comparison_of_all_pairs(spark, monkeypatch):
    for words, percent, block in ((3, 85, 512), (5, 80, 4)):
        monkeypatch.setattr(near_texts, "BLOCK_ROWS", block)  # small blocks make groups meet in parts
        texts = near_copies(words)
        assert by_id(near_texts.near_texts(documents(spark, texts), words, percent)) == expected(texts, words, percent)


def test_stage_keeps_one_of_each_group(spark):
    texts = near_copies(9)
    docs = documents(spark, texts)
    kept = near_texts.drop_near_copies(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i, (_, _, k) in expected(texts, 5, 80).items() if k}
    assert near_texts.near_texts(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_stay_or_go_together(spark):
    text = sentence(random.Random(4), 30)
    rows = [(2, text), (2, text), (1, text), (1, text), (None, text), (3, None), (3, None)]
    kept = near_texts.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 1, 3, 3]


def test_components_follow_long_chains(spark):
    order = list(range(200))
    random.Random(2).shuffle(order)
    links = [(a, b) for a, b in zip(order[:150], order[1:150], strict=False)] + [(order[160], order[161])]
    found = by_id(groups.components(spark.createDataFrame(links, "id long, root long")))
    low, pair = min(order[:150]), min(order[160:162])
    assert found == {**{i: (low,) for i in order[:150]}, **{i: (pair,) for i in order[160:162]}}
