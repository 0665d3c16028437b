"""Spelling groups against a comparison of all words."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.spelling import group_spellings, letter_runs, lower_ascii


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def grouped_directly(words: list[str], least_length: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= 5}
    near = {w: [x for x in n if one_edit_apart(w, x)] for w in n}
    best = {w: min(near[w], key=lambda x: (-n[x], x), default=None) for w in n}
    form = {w: x if x and n[x] >= 5 * n[w] else None for w, x in best.items()}
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


@pytest.mark.parametrize("seed,letters,longest,least_length", [(1, "ab", 9, 6), (2, "aé\U0001F600", 7, 2), (3, "abcdefgh", 6, 3)])
def test_same_groups_as_all_pairs(spark, seed, letters, longest, least_length):
    """Words of few letters, many of them one edit apart, with counts that form chains."""
    rng = random.Random(seed)
    words = sorted({"".join(rng.choices(letters, k=rng.randint(1, longest))) for _ in range(200)})
    occurrences = [w for w in words for _ in range(rng.choice([1, 4, 5, 5, 25, 130, 700]))]
    rng.shuffle(occurrences)
    df = spark.createDataFrame([(w,) for w in [*occurrences, None, ""]], "word string")
    expected = grouped_directly(occurrences, least_length)
    assert letters == "abcdefgh" or any(form and root != form for _, form, root, *_ in expected)
    assert {tuple(r) for r in group_spellings(df, least_length=least_length).collect()} == expected


def test_nothing_to_group(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0


def test_runs_of_letters(spark):
    df = spark.createDataFrame([("Ab-Çd1eĀF\nÉÿ",), ("",), (None,)], "t string")
    runs = [r[0] for r in df.select(F.transform(letter_runs(F.col("t")), lower_ascii)).collect()]
    assert runs == [["ab", "Çd", "e", "f", "Éÿ"], [], []]
