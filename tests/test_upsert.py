"""Keyed upserts: replacement, replay of a batch, new columns, bucket-local rewrites."""

import os
import shutil

import pytest

from ledgerline.streaming.upsert import (
    BUCKET,
    committed_versions,
    keep_highest,
    obsolete_versions,
    read_target,
    upsert_batch,
)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_replaces_inserts_and_replays(spark, scratch):
    root = f"{scratch}/t"
    b0 = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "k long, v string")
    upsert_batch(b0, 0, root, ["k"], buckets=4)
    b1 = spark.createDataFrame([(2, "B", "x"), (3, "c", None)], "k long, v string, extra string")
    upsert_batch(b1, 1, root, ["k"], buckets=4)
    want = [(1, "a", None), (2, "B", "x"), (3, "c", None)]
    assert _rows(read_target(spark, root).select("k", "v", "extra")) == want
    upsert_batch(b1, 1, root, ["k"], buckets=4)
    assert _rows(read_target(spark, root).select("k", "v", "extra")) == want
    assert committed_versions(spark, root) == [0, 1]
    assert _rows(read_target(spark, root, before=1)) == [(1, "a"), (2, "b")]


def _buckets(path):
    return [d for d in os.listdir(path) if d.startswith(BUCKET)] if os.path.isdir(path) else []


def test_updates_rewrite_one_bucket_and_inserts_append(spark, scratch):
    root = f"{scratch}/t"
    many = spark.range(0, 200).selectExpr("id AS k", "'v' AS v")
    upsert_batch(many, 0, root, ["k"], buckets=16)
    one = spark.createDataFrame([(5, "w")], "k long, v string")
    path = upsert_batch(one, 1, root, ["k"], buckets=16)
    assert len(_buckets(f"{path}/full")) == 1 and _buckets(f"{path}/inserts") == []
    new = spark.createDataFrame([(500, "n"), (501, "n")], "k long, v string")
    path = upsert_batch(new, 2, root, ["k"], buckets=16)
    assert _buckets(f"{path}/full") == [] and 1 <= len(_buckets(f"{path}/inserts")) <= 2
    current = read_target(spark, root)
    assert current.count() == 202
    assert current.where("k = 5").collect()[0]["v"] == "w"
    again = spark.createDataFrame([(500, "m")], "k long, v string")
    upsert_batch(again, 3, root, ["k"], buckets=16)
    assert read_target(spark, root).where("k = 500").collect()[0]["v"] == "m"
    assert read_target(spark, root).count() == 202
    assert obsolete_versions(spark, root) == []


def test_keep_highest_resolver(spark, scratch):
    root = f"{scratch}/t"
    first = spark.createDataFrame([("t1", 3, 30), ("t2", 1, 10)], "tenant string, version int, id int")
    upsert_batch(first, 0, root, ["tenant"], keep_highest(["tenant"], "version"), buckets=4)
    second = spark.createDataFrame([("t1", 2, 20), ("t2", 5, 50)], "tenant string, version int, id int")
    upsert_batch(second, 1, root, ["tenant"], keep_highest(["tenant"], "version"), buckets=4)
    assert _rows(read_target(spark, root).select("tenant", "version", "id")) == [("t1", 3, 30), ("t2", 5, 50)]


def test_compact_folds_inserts_without_changing_rows(spark, scratch):
    from ledgerline.streaming.upsert import bucket_paths, compact
    root = f"{scratch}/t"
    for i in range(3):
        batch = spark.range(i * 10, i * 10 + 10).selectExpr("id AS k", f"'v{i}' AS v")
        upsert_batch(batch, i, root, ["k"], buckets=4)
    before = _rows(read_target(spark, root))
    assert any(len(ps) > 1 for ps in bucket_paths(spark, root).values())
    compact(spark, root)
    assert all(len(ps) == 1 for ps in bucket_paths(spark, root).values())
    assert _rows(read_target(spark, root)) == before
    assert obsolete_versions(spark, root) == [0, 1, 2]
    upsert_batch(spark.createDataFrame([(5, "w")], "k long, v string"), 10, root, ["k"], buckets=4)
    assert read_target(spark, root).where("k = 5").first()["v"] == "w"
    assert read_target(spark, root).count() == 30


def test_batches_go_on_after_a_compaction_and_its_clean_up(spark, scratch):
    from ledgerline.streaming.upsert import compact
    root = f"{scratch}/t"
    batch = lambda i: spark.range(i * 10, i * 10 + 10).selectExpr("id AS k", f"'v{i}' AS v")
    for i in range(3):
        upsert_batch(batch(i), i, root, ["k"], buckets=4)
    compact(spark, root)
    for version in obsolete_versions(spark, root):
        shutil.rmtree(f"{root}/version={version:012d}")
    upsert_batch(batch(2), 2, root, ["k"], buckets=4)  # replayed after a restart
    upsert_batch(batch(3), 3, root, ["k"], buckets=4)
    assert sorted(r["k"] for r in read_target(spark, root).collect()) == list(range(40))
    with pytest.raises(ValueError):
        upsert_batch(batch(0), 0, root, ["k"], buckets=4)
