"""Mined negatives against scores of all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerline.llm import hard_negatives
from ledgerline.llm.hard_negatives import bit_planes, mine_hard_negatives, scores, subset_sums

SCHEMA = "vec_id long, embedding array<float>, label int"


def mined_directly(rows: list[tuple], positives: int = 5, negatives: int = 3) -> set[tuple]:
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for a, v, label in (r for r in usable if r[0] % 50 == 0):
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, w, other in usable if i != a)
        for score, p, _ in [x for x in ranked if x[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in ranked if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found |= {(a, p, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:negatives], 1)}
    return found


def random_rows(n: int, dims: int, seed: int) -> list[tuple]:
    """Vectors with many equal scores, one frequent label, and rows that take no part."""
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.integers(-4, 5, dims) / 8], int(rng.choice([0, 0, 0, 1, 2]))) for i in range(n)]
    for i, x in ((3, None), (51, float("nan")), (60, float("inf")), (100, -float("inf"))):
        rows[i][1][dims // 2] = x
    rows[7], rows[150] = (7, None, 1), (150, rows[150][1], None)
    return rows


@pytest.mark.parametrize("n,dims,seed,size", [(400, 8, 1, 8192), (300, 13, 2, 16), (200, 1, 3, 50)])
def test_same_rows_as_all_pairs(spark, monkeypatch, n, dims, seed, size):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", size)
    rows = random_rows(n, dims, seed)
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), lambda i: i % 50 == 0)
    expected = mined_directly(rows)
    assert expected and sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_look_ups_equal_inner_products():
    rng = np.random.default_rng(5)
    a, b = rng.integers(-300, 300, (7, 21)), rng.integers(-1, 1, (40, 21))
    assert (scores(subset_sums(a), bit_planes(b, 1)) == b @ a.T).all()
    b = rng.integers(-70000, 70000, (40, 21))
    assert (scores(subset_sums(a), bit_planes(b, 18)) == b @ a.T).all()


def test_shared_ids_and_other_lengths(spark):
    """Of rows with one id the least counts; short vectors are filled up; no rows give no result."""
    rows = [(0, [1.0, 1.0], 1), (0, [1.0, 1.0], 1), (0, [9.0], 2), (1, [1.0], 1), (2, [0.75, 0.0, 5.0], 2), (3, [0.5], 2), (None, [1.0], 2)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = [tuple(r) for r in mine_hard_negatives(df, lambda i: i % 50 == 0).sort("rank").collect()]
    assert found == [(0, 1, 1, 2, 65536, 49152), (0, 1, 2, 3, 65536, 32768)]
    assert mine_hard_negatives(df.limit(0), lambda i: i % 50 == 0).count() == 0
