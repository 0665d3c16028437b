"""Repeated passages: a relative Lempel-Ziv parse of every text against the texts of the whole corpus.

The parse asks where a text goes on as some other place of the corpus does.  Each window of
``width`` words chooses its least word gram by hash as its anchor; the neighbouring windows with one
anchor form a piece.  Equal passages are cut into equal pieces wherever they stand, so the corpus
can be indexed by piece, and that index is dealt over all tasks in blocks by hash.

A text's factors are read off greedily: a factor goes on for as long as the next piece is in the index from
another place.  Inside a factor every window is repeated.  At its ends, pieces with a known anchor
may hold repeated windows beside new words, so there each window is looked up by itself.  The
words of all these windows are the repeated passages.

No step compares texts in pairs, and frequent pieces are counted before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ledgerline.llm import text as words
from ledgerline.llm.frames import join_counted, number_rows, packed, prepare_tasks, sliced, small, unpacked
from ledgerline.session import stored

# A window's anchor: the high half of a gram's hash decides, and the leftmost of equal ones.
_PLACE = np.uint64(0xFFFFFFFF)
SPANS = "array<struct<first:int,last:int>>"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[: len(values) - size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cut_into_pieces(width: int):
    """Task: every text's pieces as (id, row, anchor, piece, first and last window)."""
    gram = max(1, width // 3)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for first, held in words.blocks(batch.column(2).to_pylist()):
                hashes, offsets = words.word_hashes(held, cased=True)
                if len(hashes) < width:
                    continue
                runs, at = words.Runs(hashes), np.arange(len(hashes) - gram + 1)
                grams = runs.hashes(at, at + gram)
                anchors = (sliding_least(grams & ~_PLACE | at.astype(np.uint64), width - gram + 1) & _PLACE).astype(np.int64)
                owner = np.repeat(np.arange(len(held)), np.diff(offsets))[: len(anchors)]
                windows = np.flatnonzero(np.arange(len(anchors)) + width <= offsets[owner + 1])
                if not len(windows):
                    continue
                changes = np.flatnonzero(np.diff(anchors[windows])) + 1
                low, high = windows[np.append(0, changes)], windows[np.append(changes - 1, len(windows) - 1)]
                of = owner[low]
                texts = pa.array(first + of)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(texts), batch.column(1).take(texts), words.signed(grams[anchors[low]]),
                     words.signed(runs.hashes(low, high + width)), pa.array(low - offsets[of], pa.int32()),
                     pa.array(high - offsets[of], pa.int32())], ["id", "row", "anchor", "piece", "low", "high"])
    return run


def _look_up_windows(width: int):
    """Task: each window of the given pieces of a text as (id, row, anchor, window, place, is new)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 100):
            for i, text in enumerate(batch.column(2)):
                hashes, _ = words.word_hashes([text.as_py().encode("utf-8", "surrogatepass")], cased=True)
                pieces = batch.column(3).slice(i, 1).flatten()
                anchor, low, high, new = (x.to_numpy(zero_copy_only=False) for x in pieces.flatten())
                sizes = high - low + 1
                at = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
                owner = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.repeat(anchor, sizes)),
                     words.signed(words.Runs(hashes).hashes(at, at + width)), pa.array(at, pa.int32()),
                     pa.array(np.repeat(new, sizes))], ["id", "row", "anchor", "window", "low", "new"])
    return run


def _join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: each text's spans in order, those that touch or overlap as one."""
    for batch in batches:
        joined = []
        for spans in batch.column(2):
            first, last = (x.to_numpy() for x in spans.values.flatten())
            order = np.argsort(first, kind="stable")
            first, last = first[order], np.maximum.accumulate(last[order])
            starts = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
            joined.append([{"first": a, "last": b} for a, b in
                           zip(first[starts].tolist(), last[np.append(starts[1:], len(last)) - 1].tolist())])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(joined, kind)], ["id", "row", "spans"])


def _repeated_spans(texts: DataFrame, width: int) -> DataFrame:
    """(id, row, spans) of the texts (id, row, text) with repeated windows, stored."""
    key = [texts.schema["id"], texts.schema["row"]]
    schema = lambda ddl: StructType([*key, *StructType.fromDDL(ddl).fields])
    pieces = stored(texts.mapInArrow(_cut_into_pieces(width), schema("anchor long, piece long, low int, high int")), "pieces")
    anchors = stored(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    known = stored(join_counted(pieces, anchors, ["anchor"]).drop("n"), "known-pieces")
    index = stored(known.groupBy("anchor", "piece").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "row", "low", "high")).alias("at")), "index")
    factors = join_counted(known, index.where("n > 1").select("anchor", "piece", "n"), ["anchor", "piece"])

    # Ends of factors: different pieces around one anchor, of which each stands for its equals.
    ends = stored(index.groupBy("anchor").agg(F.count(F.lit(1)).alias("n_pieces")).where("n_pieces > 1"), "ends")
    piece = F.struct("anchor", "at.low", "at.high", (F.col("n") == 1).alias("new"))
    by_text = (join_counted(index, ends, ["anchor"], "n_pieces")
               .groupBy("at.id", "at.row").agg(F.collect_list(piece).alias("pieces")))
    windows = stored(texts.join(by_text, ["id", "row"]).select("id", "row", "text", "pieces").mapInArrow(
        _look_up_windows(width), schema("anchor long, window long, low int, new boolean")), "windows")
    repeated = stored(windows.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated")
    found = join_counted(windows.where("new"), repeated, ["anchor", "window"])

    span = lambda last: F.struct(F.col("low").alias("first"), (F.col(last) + (width - 1)).alias("last"))
    spans = factors.select("id", "row", span("high").alias("span")).unionByName(found.select("id", "row", span("low").alias("span")))
    by_text = spans.groupBy("id", "row").agg(F.collect_list("span").alias("spans"))
    return stored(by_text.mapInArrow(_join_spans, schema(f"spans {SPANS}")), "spans")


def _without_spans(text: str, spans: list[dict]) -> str:
    data = text.encode("utf-8", "surrogatepass")
    starts = [*words.word_starts(data).tolist(), len(data)]
    left, done = [], 0
    for span in spans:
        left.append(data[done : starts[span["first"]]])
        done = starts[span["last"] + 1]
    return b"".join([*left, data[done:]]).decode("utf-8", "surrogatepass")


@F.udf(StringType(), useArrow=True)
def _cut(text, spans):
    return _without_spans(text, spans) if spans is not None else None


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                             width: int = 50) -> DataFrame:
    """``docs`` without the words of windows that start in two or more places, and ``n_removed``.

    A window is ``width`` consecutive words of one text, as they are written; the places may lie in
    one text and overlap.  All copies go, the first included.  A removed word takes the white space
    behind it along.  Texts of fewer words, empty and null ones stay as they are, and so do
    rows with a null id, which don't count as a place.  Rows that share an id are separate texts.
    A column ``n_removed`` of the input is replaced.
    """
    spark = docs.sparkSession
    prepare_tasks(spark)
    numbered = number_rows(packed(docs, id_col, text_col, without=("n_removed",)), "id").withColumnRenamed("_row", "row")
    texts = numbered.where("id is not null and text is not null").select("id", "row", "text")
    spans = _repeated_spans(texts, width)
    n_spans = spans.agg(F.sum(F.size("spans"))).first()[0] or 0
    joined = numbered.join(small(spans, n_spans), ["id", "row"], "left")
    removed = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    # Only texts with spans go through Python.
    whole = F.col("spans").isNull()
    text = F.when(whole, F.col("text")).otherwise(_cut(F.when(~whole, F.col("text")), "spans"))
    return unpacked(joined, F.coalesce(removed, F.lit(0)).cast("bigint").alias("n_removed"), text_col=text_col, text=text)
