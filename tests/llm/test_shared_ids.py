"""Rows that share an id, repeated rows and columns named as the operators' own."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm import decontamination, language_id, line_dedup, near_duplicates, pseudonyms, quality_rules, toxicity

ITEM = " ".join(f"q{i}" for i in range(12))


def test_each_row_with_a_shared_id_keeps_its_own_words(spark):
    clean = " ".join(f"w{i}" for i in range(14))
    rows = [(1, clean, 1), (1, f"a {ITEM} b", 2), (None, f"{ITEM} c", 3), (None, clean, 4), (2, f"{ITEM} d", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans int")
    items = spark.createDataFrame([("x", ITEM)], "item_id string, text string")
    left = {r["spans"]: r["text"] for r in decontamination.remove_benchmark_passages(docs, items).collect()}
    assert left == {1: clean, 2: "a b", 3: "c", 4: clean, 5: "d"}


def test_one_of_several_near_duplicates_stays_also_with_one_id(spark):
    text, other = (" ".join(f"{c}{i}" for i in range(40)) for c in "ab")
    rows = [(1, text), (2, text), (2, other), (3, text + " more"), (4, "z " + other), (4, "z " + other), (None, text), (None, text), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(r) for r in near_duplicates.keep_one_per_group(docs).collect()]
    assert sorted(map(str, left)) == sorted(map(str, [(1, text), (2, other), (None, text), (None, text), (5, None), (5, None)]))


@pytest.mark.parametrize("seed", [1, 2])
def test_benchmark_hits_match_a_search_of_all_windows(spark, seed):
    """Random texts in several scripts, among them words whose lower case depends on what follows."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice(["ΟΔΟΣ", "οδος", "A", "a", "é", "7", "İ"]) + rng.choice([" ", ".", "-\n"]) for _ in range(n))
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t))
    items = [(f"i{k}", text(rng.choice([3, 6, 9]))) for k in range(12)]
    docs = []
    for i in range(80):
        item = rng.choice(items)[1]
        docs.append((i, text(rng.randrange(12)) + rng.choice(["", item, item.replace(" ", "."), item.replace(".", " ")]) + text(rng.randrange(9))))
    expected = {}
    for i, t in docs:
        w, hit, names = words(t), set(), set()
        for name, item in items:
            v = words(item)
            n = min(5, len(v))
            windows = {tuple(v[k : k + n]) for k in range(len(v) - n + 1)}
            places = [k for k in range(len(w) - n + 1) if tuple(w[k : k + n]) in windows]
            hit |= {k + j for k in places for j in range(n)}
            names |= {name} if places else set()
        if hit:
            expected[i] = (sorted(names), hit)
    found = decontamination.benchmark_hits(spark.createDataFrame(docs, "doc_id int, text string"),
                                           spark.createDataFrame(items, "item_id string, text string"), width=5)
    got = {r["doc_id"]: (r["items"], {k for s in r["spans"] for k in range(s["first"] - 1, s["last"])}) for r in found.collect()}
    assert got == expected and expected


def test_columns_named_as_the_operators_own_are_kept(spark):
    names = ["_row", "_features", "_judged", "_spans", "removed", "doc", "judged", "row", "id"]
    docs = spark.createDataFrame([(1, "some words on a line\nother words", *range(9))],
                                 "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    labelled = spark.createDataFrame([(f"w{i % 2} x y", i % 2) for i in range(40)], "text string, label int")
    for made in (line_dedup.remove_repeated_lines(docs), toxicity.score_toxicity(docs, labelled),
                 language_id.predict_language(docs, {}), near_duplicates.keep_one_per_group(docs),
                 quality_rules.judge_quality(docs.withColumn("measures", docs["text"]))):
        assert made.select(docs.columns).collect() == docs.collect()


@pytest.mark.parametrize("address", ["иван@example.com", "李雷@example.com", "νίκος.Π@example.com", "jörg@пример.example"])
def test_addresses_in_every_script_are_replaced(address):
    """Made-up addresses."""
    new = pseudonyms.pseudonym(address, "email", b"key")
    assert new != address and pseudonyms.pseudonym(new, "email", b"key", back=True) == address
    assert pseudonyms.pseudonymised(f"an {address}, b", b"key") == (f"an {new}, b", ["email"])
