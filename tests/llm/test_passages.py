"""Repeated passages against a direct search of all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ledgerline.llm.passages import remove_repeated_passages


def words_left(rows: list[tuple], width: int) -> list[list[str]]:
    """Each text's words outside windows that start in several places; rows without an id stay whole."""
    words = [(text or "").encode().split() for _, text in rows]
    windows = lambda w: [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
    seen = Counter(x for (id_, _), w in zip(rows, words) if id_ is not None for x in windows(w))
    left = []
    for (id_, _), w in zip(rows, words):
        hit = {i + k for i, x in enumerate(windows(w)) if id_ is not None and seen[x] > 1 for k in range(width)}
        left.append([x.decode() for i, x in enumerate(w) if i not in hit])
    return left


def random_texts(seed: int) -> list[str]:
    """Texts of few words with passages copied, cut and changed between them."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["a", "b", "A", "é", "Σ", "."])
    texts = []
    for _ in range(60):
        w = [word() for _ in range(rng.randrange(0, 60))]
        for _ in range(rng.randrange(3)):
            if texts and (source := rng.choice(texts).split()):
                at = rng.randrange(len(source))
                w[rng.randrange(len(w) + 1) : 0] = source[at : at + rng.randrange(40)]
        texts.append("".join(x + rng.choice([" ", "\n", "\t ", "  "]) for x in w))
    return texts


@pytest.mark.parametrize("seed,width", [(1, 8), (2, 12), (3, 1), (4, 2), (5, 35)])
def test_removes_exactly_the_repeated_windows(spark, seed, width):
    rows = list(enumerate(random_texts(seed)))
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), width=width).collect()
    by_id = {r["doc_id"]: r for r in found}
    for (id_, text), left in zip(rows, words_left(rows, width)):
        assert [x.decode() for x in by_id[id_]["text"].encode().split()] == left
        assert by_id[id_]["n_removed"] == len(text.encode().split()) - len(left)


def test_odd_rows(spark):
    """Shared and null ids, repeated rows, texts without words and columns named as ours."""
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(1, passage, 7), (1, f"x {passage} y", 8), (2, None, 9), (3, "", 1), (4, " \n", 2), (None, passage, 3),
            (5, "one two", 4), (6, "z " * 11, 5), (8, "only once " + " ".join("abcdefghij"), 6)]
    df = spark.createDataFrame(rows, "id long, text string, _row long").withColumnsRenamed({"_row": "row"})
    df = df.selectExpr("id as doc_id", "text", "row", "row as spans", "row as _row", "'x' as id", "0 as n_removed")
    got = {r["row"]: (r["text"], r["n_removed"]) for r in remove_repeated_passages(df, width=10).collect()}
    assert got == {7: ("", 12), 8: ("x y", 12), 9: (None, 0), 1: ("", 0), 2: (" \n", 0), 3: (passage, 0),
                   4: ("one two", 0), 5: ("", 11), 6: (rows[-1][1], 0)}
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_many_copies_of_one_passage(spark):
    """A passage in thousands of texts, each with its own words around it, goes from all of them."""
    passage = " ".join(f"w{i}" for i in range(20))
    df = spark.range(3000).selectExpr("id as doc_id", f"concat('a', id, ' {passage} b', id) as text")
    rows = remove_repeated_passages(df, width=20).selectExpr("text = concat('a', doc_id, ' b', doc_id) as ok", "n_removed")
    assert rows.where("ok and n_removed = 20").count() == 3000
