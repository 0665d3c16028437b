"""Holder linking and connected components against a direct union-find."""

import random

import pytest

from ledgerline.operators import components
from ledgerline.operators.graph import holder_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, s in pairs:
        parent[find(("a", a))] = find(("s", s))
    return find


def test_components_match_union_find(spark):
    # Made-up account numbers and tax ids for the test; a chain, a star, padding variants.
    rows = [(" 42", "900-00-0001"), ("000000000042", "900-00-0002"), ("7", "900-00-0002"),
            ("8", "900-00-0003"), ("9", "900-00-0003"), ("10", "900-00-0004"), ("10", "900-00-0005"),
            ("11", "900-00-0005"), ("12", "900-00-0006"), ("abc", "900-00-0006"), ("13", "bad"),
            (None, "900-00-0007"), ("1234567890123", "900-00-0008"), ("14", " 900-00-0009 ")]
    lines = [(f"TX{i}", a, s) for i, (a, s) in enumerate(rows)]
    df = spark.createDataFrame(lines, "trans_id string, acct_num string, ssn string")
    got = {r["acct_key"]: (r["holder_key"], r["n_ssn"]) for r in holder_components(df).collect()}

    def canon(a):
        t = (a or "").strip(" ")
        return t.zfill(12) if t.isdigit() and 1 <= len(t) <= 12 else None

    pairs = [(canon(a), s.strip(" ")) for a, s in rows
             if canon(a) and s and len(s.strip(" ")) == 11 and s.strip(" ")[3] == "-"]
    find = _union_find(pairs)
    comps = {}
    for a, s in pairs:
        comps.setdefault(find(("a", a)), (set(), set()))
        comps[find(("a", a))][0].add(a)
        comps[find(("a", a))][1].add(s)
    want = {a: (min(accts), len(ssns)) for accts, ssns in comps.values() for a in accts}
    assert got == want
    assert got["000000000042"] == ("000000000007", 2)


def test_long_chain_converges_to_least_account(spark):
    # A made-up chain a0 - s0 - a1 - s1 - ... of 40 accounts.
    n = 40
    rows = []
    for i in range(n - 1):
        rows.append((f"{i + 1:03d}", f"900-00-{i:04d}"))
        rows.append((f"{i + 2:03d}", f"900-00-{i:04d}"))
    df = spark.createDataFrame([(f"TX{i}", a, s) for i, (a, s) in enumerate(rows)],
                               "trans_id string, acct_num string, ssn string")
    got = {r["acct_key"]: (r["holder_key"], r["n_ssn"]) for r in holder_components(df).collect()}
    assert len(got) == n
    assert set(got.values()) == {("000000000001", n - 1)}


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_long_chain_takes_few_rounds(spark, monkeypatch, order):
    n = 4000
    nodes = list(range(n, 0, -1))
    if order == "shuffled":
        random.Random(3).shuffle(nodes)
    rounds = []
    once = components._star_round
    monkeypatch.setattr(components, "_star_round", lambda pairs: rounds.append(1) or once(pairs))
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a int, b int")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == dict.fromkeys(range(1, n + 1), 1)
    assert len(rounds) <= 16


def test_components_of_odd_edges(spark):
    rows = [("b", "a"), ("a", "b"), ("c", "c"), (None, "a"), ("e", "d"), ("f", "e")]
    edges = spark.createDataFrame(rows, "a string, b string")
    got = {r["node"]: r["component"] for r in components.connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "d": "d", "e": "d", "f": "d"}
    assert components.connected_components(edges.where("false")).count() == 0
