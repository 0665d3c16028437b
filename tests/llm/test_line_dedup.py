"""Later matches of lines against a comparison of all pairs."""

import random
import re

import pytest

import corpus_pipeline
from ledgerline.llm import line_dedup


def brute_force(rows, percent):
    lines = []
    for i, text in sorted((r for r in rows if r[0] is not None and r[1] is not None), key=lambda r: r[0]):
        for k, line in enumerate(text.split("\n")):
            found = set(re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)))
            if found:
                lines.append(((i, k), found))
    return {at for n, (at, x) in enumerate(lines)
            if any(100 * len(x & y) >= percent * len(x | y) for _, y in lines[:n])}


@pytest.mark.parametrize("compare_rows", [6, 4000])
def test_later_matches_equal_brute_force(spark, monkeypatch, compare_rows):
    monkeypatch.setattr(line_dedup, "COMPARE_ROWS", compare_rows)
    rng = random.Random(compare_rows)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(300)]
    pool = [[rng.choice(vocabulary) for _ in range(rng.choice([1, 2, 3, 4, 5, 6, 12, 40, 90]))] for _ in range(60)]
    rows = []
    for i in range(70):
        text = []
        for _ in range(rng.randint(0, 5)):
            line = list(rng.choice(pool))
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                line[rng.randrange(len(line))] = f"new{rng.randrange(500)}"
            text.append(" ".join(line))
        rows.append((i * 7 % 71, "\n".join(text)))
    rows += [(100, None), (None, rows[3][1]), (101, ""), (102, "\n\n"), (103, rows[4][1].upper()), (104, "É a b c d e"), (105, "é a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    want = brute_force(rows, 80)
    assert {tuple(r) for r in line_dedup.later_matches(docs).collect()} == want and len(want) > 30

    texts = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    for i, text in rows:
        removed = {k for j, k in want if j == i}
        left = text and "\n".join(x for k, x in enumerate(text.split("\n")) if k not in removed)
        assert texts[i] == (left, len(removed))


def test_other_columns_and_empty_tables(spark):
    line = "one two three four five six"
    docs = spark.createDataFrame([("b", line, 1, "x"), ("a", line, 2, None)], "doc_id string, text string, line int, token string")
    got = line_dedup.remove_repeated_lines(docs)
    assert got.columns == [*docs.columns, "n_removed"]
    assert {tuple(r) for r in got.collect()} == {("b", "", 1, "x", 1), ("a", line, 2, None, 0)}
    assert line_dedup.remove_repeated_lines(docs.where("false")).count() == 0


def test_short_lines_are_removed_too(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nHome\na b c d"), (2, "Home\n\nall rights reserved.\na b c\na b c d e")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: ("All rights reserved.\n\nHome\na b c d", 0), 2: ("\na b c", 3)}


def test_rows_that_share_an_id_keep_one_copy_of_each_line(spark):
    twice, other = "one two three four five six\nHome", "one two three four five seven eight\nHome\nnothing like it"
    rows = [(1, twice), (1, twice), (2, twice), (3, other), (3, "Home\nnothing like it"), (4, "alone here"), (None, twice), (None, twice)]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in rows], "doc_id long, text string, n_chars int").repartition(5)
    for part in (docs, docs.coalesce(1)):
        got = line_dedup.remove_repeated_lines(part).collect()
        of = lambda i: sorted((r["text"], r["n_removed"]) for r in got if r["doc_id"] == i)
        assert of(1) == [("", 2), (twice, 0)] and of(2) == [("", 2)] and of(4) == [("alone here", 0)]
        assert of(None) == [(twice, 0)] * 2
        # "Home" is gone from both rows, and one of them keeps the line they share.
        assert sorted(x for text, _ in of(3) for x in text.split("\n") if x) == ["nothing like it", other.split("\n")[0]]
    left = corpus_pipeline.remove_repeated_lines(spark, docs.where("doc_id = 1"), "").collect()
    assert [tuple(r) for r in left] == [(1, twice, len(twice))]
