"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import pytest

from ledgerline.llm import near_duplicates as nd


def brute_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    parent = {i: i for i in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_corpus(seed):
    """Random texts, then copies of them with growing numbers of changed words, and odd rows."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [[rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 120, 300]))] for _ in range(40)]
    for base in texts[:25]:
        for _ in range(rng.choice([1, 3, 9])):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(copy) // 25))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(copy)
    rows = [" ".join(t) for t in texts]
    rows += [None, "", " \t\n", "one", "One", "two words", "TWO\x0bwords", "É é", "é É", rows[3], rows[3].upper()]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("width,percent,cells", [(3, 90, 3), (5, 80, 2)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, cells):
    monkeypatch.setattr(nd, "COMPARE_ROWS", 4)
    rows = made_up_corpus(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = nd.near_duplicate_groups(docs, width=width, percent=percent, cells=cells).collect()
    want = brute_force(rows, width, percent)
    assert len(got) == len(rows) and {r[0]: (r[1], r[2]) for r in got} == want
    assert len({c for _, c in want.values()}) < len(want) - 10


def test_keeps_one_of_each_group_and_every_column(spark):
    rows = [("b", "x y z", 1, None), ("a", "X y z", 2, "k"), ("c", None, 3, "k"), ("d", "", 4, "k"),
            (None, "x y z", 5, "k")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, node int, signature string")
    kept = nd.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r["node"] for r in kept.collect()} == {2, 3, 4, 5}
    assert nd.keep_one_per_group(docs.where("false")).count() == 0


def test_sketches_never_overrate_a_difference():
    import numpy as np
    rng = np.random.default_rng(5)
    for n in (1, 30, 700):
        a = rng.integers(-2**63, 2**63, n)
        b = np.concatenate([a[n // 10:], rng.integers(-2**63, 2**63, n // 4)])
        x, y = nd._folded([nd.sketch(a), nd.sketch(b)])
        assert np.bitwise_count(x ^ y).sum() <= len(set(a) ^ set(b))


def test_copy_without_id_does_not_hide_later_copies(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " more")], "doc_id long, text string").coalesce(1)
    got = {r["doc_id"]: r["component_id"] for r in nd.near_duplicate_groups(docs).collect()}
    assert got[1] == got[2] == 1
