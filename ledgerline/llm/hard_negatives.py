"""Hard-negative mining with exact integer scores from table look-ups (the method of four Russians).

Components become integers.  For every eight dimensions of an anchor a table holds the sums of all 256
subsets of its components.  A candidate's components are stored as bit planes, so one byte names
the dimensions of a group whose bit is set: looking the bytes up, plane by plane, and adding the
sums shifted by the plane's weight gives the full inner product.

Anchors and candidates are packed into blocks of bounded size, each block of one label, and every
block of anchors meets every block of candidates in some task.  From each such meeting only the
best few rows of an anchor come back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import prepare_tasks, sliced
from ledgerline.session import stored

# Rows of a block; a block of candidates with 64 dimensions takes some 600 kB.
CANDIDATES, ANCHORS = 8192, 64
# Partitions over which blocks of candidates are dealt at most.
MOST_PARTITIONS = 10_000

_NONE = np.iinfo(np.int64).min
_BLOCK = "kind string, label string, ids array<long>, dims int, planes int, data binary"
_PAIR = "anchor_id long, other_id long, score long"


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Two's complement bits of integers (rows, dimensions) as bytes: [plane, group of eight, row]."""
    padded = np.zeros((len(values), -(-values.shape[1] // 8) * 8), np.int64)
    padded[:, : values.shape[1]] = values
    bits = (padded[None] >> np.arange(planes)[:, None, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").transpose(0, 2, 1).copy()


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """[group of eight, subset, anchor]: the sum of an anchor's components over each subset of a group."""
    groups = -(-anchors.shape[1] // 8)
    padded = np.zeros((len(anchors), groups * 8), np.int64)
    padded[:, : anchors.shape[1]] = anchors
    tables = np.zeros((groups, 256, len(anchors)), np.int64)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + padded[:, bit::8].T[:, None]
    return tables


def scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products [candidate, anchor]; the last plane is the sign's and counts negative."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for plane in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, byte in zip(tables, planes[plane]):
            total += table.take(byte, axis=0)
        if plane == len(planes) - 1:
            np.negative(total, out=total)
    return total


def _pack(scale: int, most: dict[str, int]):
    """Task: rows of (kind, label, id, vector), sorted by kind and label, as blocks of integer vectors.

    Anchors are kept as numbers, candidates as bit planes.
    """
    def block(kind: str, label: str, ids: list[int], vectors: list[np.ndarray]) -> pa.RecordBatch:
        order = np.argsort(ids, kind="stable")
        dims = max(map(len, vectors))
        values = np.zeros((len(ids), dims), np.int64)
        for row, i in enumerate(order):
            values[row, : len(vectors[i])] = np.floor(vectors[i] * scale)
        planes = int(max(values.max(initial=0), ~values.min(initial=0))).bit_length() + 1
        data = values if kind == "anchor" else bit_planes(values, planes)
        return pa.RecordBatch.from_arrays(
            [pa.array([kind]), pa.array([label]), pa.array([np.array(ids)[order]], pa.list_(pa.int64())),
             pa.array([dims], pa.int32()), pa.array([planes], pa.int32()), pa.array([data.tobytes()], pa.binary())],
            ["kind", "label", "ids", "dims", "planes", "data"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, ids, vectors = None, [], []
        for batch in sliced(batches):
            for kind, label, id_, vector in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                if ids and ((kind, label) != now or len(ids) == most[now[0]]):
                    yield block(*now, ids, vectors)
                    ids, vectors = [], []
                now = (kind, label)
                ids.append(id_)
                vectors.append(vector.values.to_numpy(zero_copy_only=False).astype(float))
        if ids:
            yield block(*now, ids, vectors)
    return run


def _best(found: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor, candidate, score) of each column's best rows, the earlier of equal ones first; changes ``found``."""
    columns = np.arange(found.shape[1])
    for _ in range(min(most, len(found))):
        rows = found.argmax(axis=0)
        best = found[rows, columns]
        hit = best != _NONE
        if not hit.any():
            return
        yield columns[hit], rows[hit], best[hit]
        found[rows, columns] = _NONE


def _meetings(candidates: DataFrame, anchors: DataFrame, same_label: bool) -> DataFrame:
    """Every block of anchors with every block of candidates of the same or of another label.

    Without a key to meet by, Spark broadcasts the anchors while they are small, and else deals
    pairs of partitions to tasks.
    """
    ours = anchors.select(*[F.col(c).alias(f"a_{c}") for c in anchors.columns])
    # Concatenation keeps the comparison from being a join key, by which a frequent label would gather in one task.
    same = F.concat("label", "a_label") == F.concat("a_label", "a_label")
    return ours.join(candidates, same if same_label else ~same)


def _score(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of a meeting's anchors and candidates, and their scores [candidate, anchor]."""
    row = {name: batch.column(name)[i] for name in ("a_ids", "a_dims", "a_data", "ids", "dims", "planes", "data")}
    a_ids, ids = (row[k].values.to_numpy() for k in ("a_ids", "ids"))
    vectors = np.frombuffer(row["a_data"].as_py(), np.int64).reshape(len(a_ids), row["a_dims"].as_py())
    planes = np.frombuffer(row["data"].as_py(), np.uint8).reshape(row["planes"].as_py(), -1, len(ids))
    return a_ids, ids, scores(subset_sums(vectors), planes)


def _rows(parts: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros(0, np.int64)] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)


def _find_positives(most: int):
    """Task: of every meeting within a label, each anchor's best other rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a_ids, ids, found = _score(batch, i)
                found[ids[:, None] == a_ids] = _NONE
                yield _rows([(a_ids[a], ids[c], s) for a, c, s in _best(found, most)], ["anchor_id", "other_id", "score"])
    return run


def _find_negatives(most: int, low: int, high: int):
    """Task: of every meeting of two labels, the best rows in the range that each positive's score sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                a_ids, ids, found = _score(batch, i)
                levels = [x.values.to_numpy() for x in batch.column("a_levels")[i].values]
                for turn in range(max(map(len, levels), default=0)):
                    has = np.array([len(x) > turn for x in levels])
                    level = np.array([x[turn] if len(x) > turn else 0 for x in levels])
                    fits = has & (100 * found >= low * level) & (100 * found <= high * level)
                    limits = np.where(fits, found, _NONE)
                    yield _rows([(a_ids[a], level[a], ids[c], s) for a, c, s in _best(limits, most)],
                                ["anchor_id", "level", "other_id", "score"])
    return run


def _ranked(found: DataFrame, keys: list[str], most: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable, id_col: str = "vec_id", vector_col: str = "embedding",
                        label_col: str = "label", *, scale: int = 256, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A component ``x`` counts as ``floor(scale * x)`` and a score is the inner product of these
    integers.  Higher scores come first, and the smaller id of equal ones.  Anchors are the rows for whose id ``is_anchor``
    holds.  An anchor's positives are its best ``positives`` other rows of the same label; each comes
    with the best ``negatives`` rows of other labels that score from ``low`` to ``high`` percent of it.
    Positives without any such row, as all with a negative score, are absent.

    Rows with a null id, label or vector, or with a null, infinite or NaN component take no part.  A
    shorter vector counts as filled up with zeros.  An id names one vector: of rows that share
    one, that with the least label and vector counts.  Scores are 64-bit integers, enough for
    components below 2**27 after scaling in 64 dimensions.
    """
    prepare_tasks(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
                  .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("v")).select("id", "v.label", "v.vector"))
    kinds = F.when(is_anchor(F.col("id")), F.array(F.lit("anchor"), F.lit("candidate"))).otherwise(F.array(F.lit("candidate")))
    # Sorting deals a frequent label over several partitions.
    blocks = stored(usable.select(F.explode(kinds).alias("kind"), "label", "id", "vector").sort("kind", "label", "id")
                          .mapInArrow(_pack(scale, {"anchor": ANCHORS, "candidate": CANDIDATES}), _BLOCK), "blocks")
    anchors, candidates = blocks.where("kind = 'anchor'").drop("kind", "planes"), blocks.where("kind = 'candidate'")
    candidates = candidates.repartition(max(1, min(candidates.count(), MOST_PARTITIONS)))

    near = _meetings(candidates, anchors, same_label=True).mapInArrow(_find_positives(positives), _PAIR)
    best = stored(_ranked(near, ["anchor_id"], positives), "positives")
    # Each anchor's distinct scores to beat, in the order of its block's ids.
    levels = best.groupBy("anchor_id").agg(F.sort_array(F.collect_set("score")).alias("levels"))
    of_block = (anchors.select("label", F.posexplode("ids").alias("at", "id"), F.col("ids")[0].alias("block"))
                       .join(levels, F.col("id") == F.col("anchor_id"), "left").groupBy("label", "block")
                       .agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("levels", F.array().cast("array<long>"))
                                                                 .alias("levels")))).alias("l"))
                       .select("label", "block", F.col("l.levels").alias("levels")))
    levelled = stored(anchors.withColumn("block", F.col("ids")[0]).join(of_block, ["label", "block"]).drop("block"), "anchors")
    far = _meetings(candidates, levelled, same_label=False).mapInArrow(
        _find_negatives(negatives, low, high), "anchor_id long, level long, other_id long, score long")
    hard = _ranked(far, ["anchor_id", "level"], negatives).select(
        "anchor_id", "level", "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = best.select("anchor_id", F.col("other_id").alias("positive_id"), F.col("score").alias("level"))
    return pairs.join(hard, ["anchor_id", "level"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("level").alias("positive_score"), "negative_score")
