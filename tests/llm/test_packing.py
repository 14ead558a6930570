import random
from collections import defaultdict

from rows import ODD, documents
from tablerank.llm import packing, tokens


def slow_best_fit(items, capacity):
    """Look at every bin for the tightest one without a conflict."""
    bins, placed = [], []
    for size, source, cluster in items:
        fits = [
            (room, i) for i, (room, sources, clusters) in enumerate(bins)
            if room >= size and room > 0 and source not in sources and cluster not in clusters
        ]
        if fits:
            i = min(fits)[1]
        else:
            i = len(bins)
            bins.append([capacity, set(), set()])
        bins[i][0] -= size
        bins[i][1] |= {source} - {-1}
        bins[i][2] |= {cluster} - {-1}
        placed.append(i)
    return placed


def test_items_go_where_a_full_search_puts_them():
    rng = random.Random(4)
    for _ in range(30):
        items = [(rng.randint(1, 60), rng.randint(-1, 5), rng.randint(-1, 9)) for _ in range(rng.randint(0, 120))]
        columns = [list(c) for c in zip(*items, strict=True)] or [[], [], []]
        assert packing.best_fit(*columns, 100) == slow_best_fit(items, 100)


def test_every_token_is_packed_once_without_conflicts(spark):
    rng = random.Random(6)
    lengths = {i: (rng.choice([None, 0, 5, 60, 100, 101, 950]), rng.choice([None, "a", "b", "c", "d"]), rng.choice([None, 1, 2, i])) for i in range(700)}
    rows = spark.createDataFrame([(i, n, s, c, 7) for i, (n, s, c) in lengths.items()], "doc_id long, n_tokens long, source string, cluster long, piece int")
    packed = packing.pack(rows, capacity=100, group_pieces=300).collect()
    bins, covered = defaultdict(list), defaultdict(list)
    for r in packed:
        bins[r.bin_id].append(r)
        covered[r.doc_id].append((r.first_token, r.n_tokens))
    for members in bins.values():
        assert sum(r.n_tokens for r in members) == members[0].bin_tokens <= 100
        for column in (1, 2):
            known = [lengths[r.doc_id][column] for r in members if lengths[r.doc_id][column] is not None]
            assert len(known) == len(set(known))
    for i, (n, _, _) in lengths.items():
        at = 0
        for first, count in sorted(covered[i]):
            assert first == at
            at += count
        assert at == (n or 0)


def test_measures_and_odd_rows(spark):
    docs = documents(spark, [*ODD, "SAME \n"])
    rows = {r.doc_id: r for r in packing.measure(docs, tokens.definition()).collect()}
    assert [rows[i].n_tokens for i in (5, 6, 7)] == [1, 1, 1]
    assert rows[7].cluster is None and rows[0].cluster == rows[1].cluster == rows[2].cluster is not None
    assert packing.pack(packing.measure(docs.limit(0), tokens.definition())).count() == 0
