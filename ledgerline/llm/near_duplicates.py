"""Near-duplicate documents: an exact Jaccard join of word-shingle sets by partition enumeration.

Two sets of similar size whose Jaccard similarity reaches the threshold differ in at most ``k``
shingles, where ``k`` follows from the size band.  The shingle domain is dealt by hash into
``k // 2 + 1`` parts, so one part holds at most one difference, and each part into a few cells, so
all cells but one agree.  Every subset that leaves out one cell of a part is a signature: sets that
link share at least one, and others rarely do.  Nothing is sampled or capped.

Sharing a signature only makes a candidate.  Instead of all pairs within a signature, each member
is checked against the group's least document; only where that leaves several components does a
second pass compare the rest, inside tasks and in blocks, by parity sketches that never
underrate a pair.  Every link used is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerline.llm import text as words
from ledgerline.llm.frames import number_rows, packed, prepare_tasks, restricted_to, sliced, small, unpacked, whole_groups
from ledgerline.operators.components import connected_components
from ledgerline.session import stored

# Members of one signature that a task compares at a time in the second pass.
COMPARE_ROWS = 2000

_SALT = np.uint64(0x9E3779B97F4A7C15)


def size_bands(percent: int, largest: int) -> np.ndarray:
    """Upper ends of size bands such that sets that link lie in one band or in neighbouring ones."""
    ends, low = [], 1
    while low <= largest:
        ends.append(low * 100 // percent)
        low = ends[-1] + 1
    return np.array([*ends, low * 100 // percent])


def most_differences(total: np.ndarray | int, percent: int):
    """The most differing elements that sets of ``total`` elements together may have and still link."""
    return total * (100 - percent) // (100 + percent)


def signatures(shingles: np.ndarray, bands: np.ndarray, percent: int, cells: int) -> np.ndarray:
    """Signatures of one set, for its own size band and the next."""
    own = int(np.searchsorted(bands, len(shingles)))
    found = []
    for band in (own, own + 1):
        k = int(most_differences(2 * int(bands[band]), percent))
        parts, each = (k // 2 + 1, cells) if k else (1, 1)
        sums = np.zeros(parts * each, np.uint64)
        np.add.at(sums, ((shingles >> np.uint64(20)) % np.uint64(parts * each)).astype(np.int64),
                  words.mix(shingles))
        sums = sums.reshape(parts, each)
        left_out = sums.sum(axis=1, dtype=np.uint64)[:, None] - sums if k else sums
        place = np.arange(parts * each, dtype=np.uint64).reshape(parts, each)
        found.append(words.mix(left_out + (place + np.uint64((band + 1) << 32)) * _SALT).ravel())
    return np.concatenate(found)


def _describe(width: int, percent: int, cells: int):
    """Task: per document its set's size and 128-bit key, with signatures where the key is new here.

    Rows with a null id link with nothing, so they neither get signatures nor make a key known.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()
        bands = size_bands(percent, 1 << 24)
        for batch in sliced(batches):
            sizes, keys_a, keys_b, found = [], [], [], []
            has_id = batch.column(0).is_valid().to_pylist()
            for named, shingles in zip(has_id, words.shingle_sets(batch.column(1).to_pylist(), width)):
                if len(shingles) > bands[-2]:
                    bands = size_bands(percent, 2 * len(shingles))
                sizes.append(len(shingles))
                if not len(shingles):
                    keys_a.append(None), keys_b.append(None), found.append(None)
                    continue
                key = (int(shingles.sum(dtype=np.uint64).view(np.int64)),
                       int(np.bitwise_xor.reduce(words.mix(shingles + _SALT)).view(np.int64)))
                keys_a.append(key[0]), keys_b.append(key[1])
                fresh = named and key not in seen
                found.append(signatures(shingles, bands, percent, cells).view(np.int64) if fresh else None)
                if named:
                    seen.add(key)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys_a, pa.int64()),
                 pa.array(keys_b, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["id", "n_shingles", "key_a", "key_b", "signatures"])
    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: of rows sorted by signature, those whose signature another row shares."""
    held, held_matches = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held is not None else rows
        values = rows.column("signature").to_numpy()
        same = values[1:] == values[:-1]
        before = np.concatenate([[held_matches], same])
        keep = before[:-1] | same
        yield from rows.slice(0, rows.num_rows - 1).filter(pa.array(keep)).to_batches()
        held, held_matches = rows.slice(rows.num_rows - 1), bool(before[-1])
    if held_matches:
        yield from held.to_batches()


def _sets(width: int):
    """Task: each document's distinct shingles."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [x.view(np.int64) for x in words.shingle_sets(batch.column(1).to_pylist(), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])
    return run


def sketch(shingles: np.ndarray) -> bytes:
    """Parity of the shingles in each of 2**j hash cells, at least two cells a shingle.

    Each differing shingle flips one bit, so two sketches never differ in more bits than their sets
    in shingles.  Halves of a sketch combine by XOR to the next smaller size.
    """
    cells = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles.view(np.uint64) >> np.uint64(8)).astype(np.int64) & (cells - 1), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketches(width: int):
    """Task: each document's set size and sketch, a few bits for every shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sizes, sketches = [], []
            for shingles in words.shingle_sets(batch.column(1).to_pylist(), width):
                sizes.append(len(shingles))
                sketches.append(sketch(shingles))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(sketches, pa.binary())],
                                             ["id", "size", "sketch"])
    return run


def _folded(sketches: list[bytes]) -> np.ndarray:
    """Sketches of one group as rows of words, all folded to the smallest size among them."""
    rows = [np.frombuffer(x, np.uint64) for x in sketches]
    least = min(map(len, rows))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, least), axis=0) for x in rows])


def _plausible(percent: int):
    """Task: pairs of a group in different components that the sketches do not rule out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, starts in whole_groups(batches, ["signature", "block"]):
            sizes = group.column("size").to_numpy()
            parts = group.column("component").to_numpy()
            sketches = group.column("sketch").to_pylist()
            lefts, rights = [], []
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if (parts[a:b] == parts[a]).all():
                    continue
                bits = _folded(sketches[a:b])
                for i in range(b - a - 1):
                    others = np.flatnonzero(parts[a + i + 1 : b] != parts[a + i]) + i + 1
                    apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
                    close = others[apart <= most_differences(sizes[a + others] + sizes[a + i], percent)]
                    lefts.extend([a + i] * len(close))
                    rights.extend((a + close).tolist())
            ids = group.column("id").combine_chunks()
            if lefts:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(lefts)), ids.take(pa.array(rights))], ["a", "b"])
    return run


def _possible(percent: int):
    """Task: pairs (a, b) whose sketches do not rule the link out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            a, b, size_a, size_b, of_a, of_b = batch.columns
            most = most_differences(size_a.to_numpy() + size_b.to_numpy(), percent)
            keep = [int(np.bitwise_count(np.bitwise_xor(*_folded([x.as_py(), y.as_py()]))).sum()) <= n
                    for x, y, n in zip(of_a, of_b, most)]
            yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs whose full sets have a Jaccard similarity of ``percent`` or more.

    Only the texts of these pairs are turned into sets, which take as much room as the texts.
    """
    ids = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "ids")
    schema = StructType([texts.schema["id"], StructField("shingles", ArrayType(LongType()))])
    sets = stored(restricted_to(texts, ids, "id").mapInArrow(_sets(width), schema), "shingles")
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(left, "a").join(right, "b")
                 .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
                 .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                          width: int = 5, percent: int = 80, cells: int = 3) -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``.

    Documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more
    are linked; ``component_id`` is the least id reachable by links, itself included.  A text of
    fewer words is one shingle; a null text or one without words has none and links with nothing.
    Ids should be unique; a row with a null id keeps its counts and gets a null component.
    ``cells`` says into how many cells each part of the domain is dealt: more make signatures that
    fewer unlike documents share, but more of them.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_field = StructField("id", texts.schema["id"].dataType)

    def schema(**more) -> StructType:
        return StructType([id_field, *(StructField(k, v) for k, v in more.items())])

    described = stored(texts.mapInArrow(_describe(width, percent, cells), schema(
        n_shingles=LongType(), key_a=LongType(), key_b=LongType(), signatures=ArrayType(LongType()))), "sets")
    least = F.min("id").alias("least")
    copies = described.where("key_a is not null").groupBy("key_a", "key_b").agg(least, F.count(F.lit(1)).alias("n"))
    # Equal sets are one node, known by its least id.
    nodes = stored(described.join(copies.where("n > 1").drop("n"), ["key_a", "key_b"], "left")
                            .select("id", "n_shingles", F.coalesce("least", "id").alias("node")), "nodes")
    signed = described.where("id is not null").select("id", F.explode("signatures").alias("signature"))
    shared = signed.repartition("signature").sortWithinPartitions("signature").mapInArrow(_repeated, signed.schema)
    members = stored(stored(shared, "shared").join(nodes.select("id", "node"), "id")
                     .select("signature", F.col("node").alias("id")).distinct(), "members")

    sketches = stored(restricted_to(texts, stored(members.select("id").distinct(), "ids"), "id")
                      .mapInArrow(_sketches(width), schema(size=LongType(), sketch=BinaryType())), "sketches")
    pivots = members.groupBy("signature").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stars = members.join(pivots, "signature").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    of = lambda end: sketches.select(*[F.col(c).alias(f"{c}_{end}") for c in sketches.columns])
    pair = StructType([StructField("a", id_field.dataType), StructField("b", id_field.dataType)])
    sketched = (stars.join(of("a"), F.col("a") == F.col("id_a")).join(of("b"), F.col("b") == F.col("id_b"))
                     .select("a", "b", "size_a", "size_b", "sketch_a", "sketch_b"))
    possible = stored(sketched.mapInArrow(_possible(percent), pair), "possible")
    links = stored(_verified(possible, texts, width, percent), "links")

    # What the least members left apart: groups of several components with pairs not yet compared.
    labels = connected_components(links)
    placed = (members.join(labels, members["id"] == labels["node"], "left")
                     .select("signature", "id", F.coalesce("component", "id").alias("component")))
    split = (placed.groupBy("signature").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("x"),
                                             F.max("component").alias("y"))
                   .where("n > 2 and x <> y")
                   .select("signature", F.ceil(F.col("n") / COMPARE_ROWS).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Block pair (i, j) is numbered i * blocks + j with i <= j; a row of block k joins all of its pairs.
    pairs_of = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda j: (F.least(j, own) * F.col("blocks") + F.greatest(j, own)).cast("bigint"))
    groups = (placed.join(split, "signature").join(sketches, "id")
                    .select("signature", F.explode(pairs_of).alias("block"), "id", F.xxhash64("component").alias("component"), "size", "sketch")
                    .repartition("signature", "block").sortWithinPartitions("signature", "block"))
    rest = stored(groups.mapInArrow(_plausible(percent), pair).distinct(), "rest")
    more = stored(_verified(rest, texts, width, percent), "links")
    if not more.isEmpty():
        labels = connected_components(links.union(more))
    return (nodes.join(labels, nodes["node"] == labels["node"], "left")
                 .select(F.col("id").alias(id_col), "n_shingles",
                         F.coalesce("component", nodes["node"]).alias("component_id")))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without those that have a near duplicate of a smaller id in their group.

    Rows that share an id are separate documents, so of equal rows one stays.  Rows with a null id stay.
    """
    numbered = number_rows(packed(docs, id_col, text_col), "id")
    shared = not numbered.where("_row > 0").isEmpty()
    key = F.when(F.col("id").isNotNull(), F.struct("id", "_row")) if shared else F.col("id")
    keyed = numbered.select(key.alias("key"), "text", "doc")
    groups = near_duplicate_groups(keyed, "key", "text", **options)
    removed = stored(groups.where("key <> component_id").select("key"), "removed")
    return unpacked(keyed.join(small(removed, removed.count()), "key", "left_anti"))
