import numpy as np
from rows import by_id
from tablerank.llm import near_vectors


def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        center = rng.standard_normal(24)
        for _ in range(rng.integers(1, 8)):
            rows.append((center + rng.standard_normal(24) * rng.choice([0.0, 0.1, 0.3, 0.5])).astype(np.float32).tolist())
    labels = [int(x) for x in rng.integers(0, 2, len(rows))]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, rows[0], rows[0][:5]]
    rows += odd
    labels += [0] * 6 + [None, 0]
    ids = [int(i) for i in rng.permutation(len(rows))]
    table = spark.createDataFrame(list(zip(ids, rows, labels, strict=True)), "vec_id long, embedding array<float>, label int")

    n = len(rows)
    usable = [i for i in range(n - len(odd))]
    unit = np.array([rows[i] for i in usable], dtype=np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    same = np.equal.outer(np.array(labels[: len(usable)]), np.array(labels[: len(usable)]))
    links = (unit @ unit.T >= 0.93) & same & ~np.eye(len(usable), dtype=bool)
    component = dict(zip(ids, ids, strict=True))
    changed = True
    while changed:
        changed = False
        for i, j in np.argwhere(links):
            low = min(component[ids[i]], component[ids[j]])
            if component[ids[i]] != low or component[ids[j]] != low:
                component[ids[i]] = component[ids[j]] = low
                changed = True
    counts = {ids[i]: int(links[i].sum()) for i in usable}
    expected = {i: (counts.get(i, 0), component[i], component[i] == i) for i in ids}
    assert by_id(near_vectors.near_vectors(table)) == expected
    assert near_vectors.near_vectors(table.limit(0)).count() == 0


def test_estimates_are_unbiased_and_within_their_bounds():
    rng = np.random.default_rng(6)
    for size in (24, 64, 400):
        unit = near_vectors.units(rng.standard_normal((400, size)))
        turns = near_vectors.rotations(size, {})
        guess, bound = near_vectors.estimates(*near_vectors.encode(unit, turns), turns, 0.0)
        error = guess - unit @ unit.T
        off = ~np.eye(len(unit), dtype=bool)
        assert abs(error[off].mean()) < 0.002
        assert (np.abs(error) <= bound + 1e-5)[off].mean() > 0.9999


def test_codes_keep_near_pairs_and_spare_most_others():
    rng = np.random.default_rng(7)
    base = near_vectors.units(rng.standard_normal((1000, 64)))
    aside = rng.standard_normal(base.shape)
    aside = near_vectors.units(aside - (aside * base).sum(axis=1, keepdims=True) * base)
    unit = np.concatenate([base, 0.93 * base + np.sqrt(1 - 0.93**2) * aside])  # pairs at a cosine of 0.93
    turns = near_vectors.rotations(64, {})
    guess, bound = near_vectors.estimates(*near_vectors.encode(unit, turns), turns, 0.93)
    maybe = guess + bound >= 0.93
    assert maybe[np.arange(1000), np.arange(1000, 2000)].all()
    assert np.triu(maybe, 1).sum() < 1100


def test_clashing_columns_are_ignored(spark):
    rows = [(i, [1.0, 0.1 * i], 0, "x", "y", 5) for i in range(3)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, id string, code string, copies int")
    assert by_id(near_vectors.near_vectors(table)) == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False)}
