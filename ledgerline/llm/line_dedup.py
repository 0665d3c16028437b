"""Line deduplication: an exact set-similarity join of all lines, which removes later matches.

A line is the set of its words.  Words are ordered by rarity, and two sets that reach the Jaccard
threshold must share one of their few rarest words (the prefix).  Lines that share a prefix word
are compared inside tasks by length, by the word's position in both and by a parity sketch (a differing word flips one bit); what
these filters leave is verified on the full sets.

The order only has to be the same everywhere, so rarity comes from a table of fixed size that counts
words by hash over all texts.

Rows that share an id are told apart by a row number, which takes the upper half of their lines'
numbers, so (id, line) names one line and orders all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerline.llm import text as words
from ledgerline.llm.frames import bound, number_rows, packed, prepare_tasks, restricted_to, sliced, small, unpacked
from ledgerline.session import stored

# Cells of the table of word counts, and how many of them come to the driver in a row at most.
RARITY_CELLS = 1 << 22
ROW_CELLS = 1 << 16
# Lines sharing a prefix word that one task compares; larger groups are split into pairs of blocks.
COMPARE_ROWS = 4000
# Earlier lines that the first pass verifies for each line and prefix word: those with the nearest sketches.
PARTNERS = 4
# Repeated line sets to broadcast at most.
BROADCAST_LINES = 1_000_000
# Bits of a line's number below its row's.
LINE_BITS = 32


def _row_and_number(line: str) -> tuple[Column, Column]:
    """The row number in a line's number, and the line's place in that row's text."""
    return F.shiftright(line, LINE_BITS), F.col(line).bitwiseAND(F.lit((1 << LINE_BITS) - 1)).cast("int")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_CELLS, np.int64)
    for batch in sliced(batches):
        for _, held in words.blocks(batch.column(0).to_pylist()):
            hashes, _ = words.word_hashes(held)
            cells, n = np.unique((hashes % np.uint64(RARITY_CELLS)).astype(np.int64), return_counts=True)
            counts[cells] += n
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})


def word_rarity(texts: DataFrame) -> np.ndarray:
    """How common the words of each hash cell are in all texts (one column), in steps from 0 to 255.

    A step is a factor of about 1.2, which orders words as well as full counts do for this purpose; so the
    table that every task gets takes one byte a cell.
    """
    counted = texts.mapInArrow(_count_words, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    step = F.least(F.lit(255), F.ceil(4 * F.log2(F.col("n") + 1)))
    in_steps = counted.groupBy(step.cast("int").alias("step"), F.floor(F.col("cell") / ROW_CELLS).alias("part")).agg(
        F.collect_list((F.col("cell") % ROW_CELLS).cast("int")).alias("cells"))
    table = np.zeros(RARITY_CELLS, np.uint8)
    for batch in in_steps.toArrow().to_batches():  # RARITY_CELLS numbers at most
        for step, part, cells in zip(*batch.columns):
            table[part.as_py() * ROW_CELLS + cells.values.to_numpy()] = step.as_py()
    return table


def line_sets(lines: list[bytes], rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each line, rarest first, and where each line's words start."""
    hashes, offsets = words.word_hashes(lines)
    line = np.repeat(np.arange(len(lines)), np.diff(offsets))
    order = np.lexsort((hashes, (line << 8) | rarity[(hashes % np.uint64(RARITY_CELLS)).astype(np.int64)]))
    hashes, line = hashes[order], line[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    return hashes[new], np.searchsorted(line[new], np.arange(len(lines) + 1))


def _blocks_of_lines(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[bytes]]]:
    """Lines of a block of texts, each with its text's index and its number there."""
    for first, held in words.blocks(texts):
        split = [t.split(b"\n") for t in held]
        sizes = [len(x) for x in split]
        yield (np.repeat(np.arange(first, first + len(held)), sizes),
               np.concatenate([np.arange(n) for n in sizes]), [line for x in split for line in x])


def _describe(rarity: np.ndarray, percent: int, least_words: int):
    """Task: every line of enough words with its set's size, key, sketch and prefix.

    A line without a prefix is compared with equal sets only: one that repeats a set within its own
    text, or one so short that a single differing word takes it below the threshold.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            for owner, number, lines in _blocks_of_lines(batch.column(1).to_pylist()):
                tokens, offsets = line_sets(lines, rarity)
                sizes = np.diff(offsets)
                number = number + (batch.column(2).to_numpy()[owner] << LINE_BITS)
                kept = np.flatnonzero(sizes >= least_words)
                if not len(kept):
                    continue
                starts = offsets[:-1][sizes > 0]
                spread = words.mix(tokens + np.uint64(0x9E3779B97F4A7C15))
                reduced = lambda f, x: f.reduceat(x, starts)[np.cumsum(sizes > 0)[kept] - 1]
                key_a, key_b = reduced(np.add, tokens), reduced(np.add, spread)
                bit, upper = np.uint64(1) << (spread >> np.uint64(58)), spread & np.uint64(1) == 1
                odd_a, odd_b = (reduced(np.bitwise_xor, np.where(half, bit, np.uint64(0))) for half in (~upper, upper))
                order = np.lexsort((key_b, key_a, owner[kept]))
                keys = np.stack([owner[kept].astype(np.uint64), key_a, key_b])[:, order]
                fresh = np.zeros(len(kept), bool)
                fresh[order[np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])]] = True
                size = sizes[kept]
                prefix = np.where(fresh & (100 * size >= percent * (size + 1)), size - (size * percent + 99) // 100 + 1, 0)
                ends = np.concatenate([[0], np.cumsum(prefix)])
                at = np.repeat(offsets[:-1][kept] - ends[:-1], prefix) + np.arange(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(owner[kept])), pa.array(number[kept], pa.int64()),
                     pa.array(size, pa.int32()), words.signed(key_a), words.signed(key_b), words.signed(odd_a),
                     words.signed(odd_b), pa.array(fresh),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), words.signed(tokens[at]))],
                    ["id", "line", "size", "key_a", "key_b", "odd_a", "odd_b", "fresh", "prefix"])
    return run


def _groups(batches: Iterator[pa.RecordBatch], most: int | None) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by (token, block) as tables of whole groups; those of over ``most`` rows, in pieces, as False."""
    held, key, large = [], None, False
    keys = lambda table, i: (table.column("token")[i].as_py(), table.column("block")[i].as_py())

    def close():
        if held:
            yield pa.concat_tables(held), not large

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        token, block = table.column("token").to_numpy(), table.column("block").to_numpy()
        changes = np.flatnonzero((token[1:] != token[:-1]) | (block[1:] != block[:-1])) + 1
        starts = [0, *changes.tolist()] if key != keys(table, 0) else changes.tolist()
        lead = starts[0] if starts else table.num_rows
        if lead:
            held.append(table.slice(0, lead))
        if starts:
            yield from close()
            held, large = [], False
            sizes = np.diff([*starts, table.num_rows])
            big = [i for i in range(len(sizes) - 1) if most and sizes[i] > most]
            done = starts[0]
            for i in big:
                if starts[i] > done:
                    yield table.slice(done, starts[i] - done), True
                yield table.slice(starts[i], int(sizes[i])), False
                done = starts[i + 1]
            if starts[-1] > done:
                yield table.slice(done, starts[-1] - done), True
            held, key = [table.slice(starts[-1])], keys(table, starts[-1])
        if most and (large or sum(t.num_rows for t in held) > most):
            large = True
            yield from close()
            held = []
    yield from close()


def _candidates(percent: int, most: int | None, every: bool):
    """Task: (later line, earlier line) pairs with a common prefix word that may reach the threshold.

    Each later line comes with the ``PARTNERS`` earlier ones whose sketches are nearest, and is ``open`` if there
    were more; or if ``every``, each later line that is ``open`` comes with all of them.  Members of groups with over ``most`` lines come back as
    they are, without a partner.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, whole in _groups(batches, most):
            table = table.combine_chunks()
            if not whole:
                nothing = {"other": pa.nulls(table.num_rows, table.schema.field("id").type),
                           "other_line": pa.nulls(table.num_rows, pa.int64())}
                for name, column in nothing.items():
                    table = table.append_column(name, column)
                yield from table.to_batches()
                continue
            order = np.lexsort([table.column(c).to_numpy() for c in ("size", "block", "token")])
            table = table.take(pa.array(order)).combine_chunks()
            token, block, size, place, odd_a, odd_b, is_open = (
                table.column(c).to_numpy() for c in ("token", "block", "size", "place", "odd_a", "odd_b", "open"))
            size, place = size.astype(np.int64), place.astype(np.int64)
            odd_a, odd_b = odd_a.view(np.uint64), odd_b.view(np.uint64)
            rank = np.empty(table.num_rows, np.int64)
            rank[pc.sort_indices(table, [("id", "ascending"), ("line", "ascending")]).to_numpy()] = np.arange(table.num_rows)
            nearest, partner = np.full((PARTNERS, table.num_rows), 129, np.int64), np.full((PARTNERS, table.num_rows), -1)
            more = np.zeros(table.num_rows, bool)
            # Sizes rise within a group, so the lines that are not too long for one follow it directly: this many.
            group = np.cumsum(np.concatenate([[False], (token[1:] != token[:-1]) | (block[1:] != block[:-1])])) << 32
            longest = np.minimum(100 * size // percent, (1 << 32) - 1)
            reach = np.searchsorted(group + size, group + longest, "right") - 1 - np.arange(table.num_rows)
            found, a, step = [], np.flatnonzero(reach), 0
            while len(a):
                step += 1
                a = a[reach[a] >= step]
                total = size[a] + size[a + step]
                apart = (np.bitwise_count(odd_a[a] ^ odd_a[a + step]) + np.bitwise_count(odd_b[a] ^ odd_b[a + step])).astype(np.int64)
                # The sketches rule out nearly all pairs; only the others' places are looked at.
                close = np.flatnonzero((100 + percent) * apart <= (100 - percent) * total)
                if not len(close):
                    continue
                x, y, apart = a[close], a[close] + step, apart[close]
                shared = np.minimum(place[x], place[y]) + np.minimum(size[x] - place[x], size[y] - place[y])
                fits = (100 + percent) * shared >= percent * total[close]
                for x, y in ((x[fits], y[fits]), (y[fits], x[fits])):
                    near = apart[fits][rank[x] > rank[y]]
                    x, y = x[rank[x] > rank[y]], y[rank[x] > rank[y]]
                    if every:
                        found.append((x[is_open[x]], y[is_open[x]]))
                    else:
                        for best, held in zip(nearest, partner):  # What a nearer one replaces moves on to the next place.
                            better = near < best[x]
                            near, best[x] = np.where(better, best[x], near), np.where(better, near, best[x])
                            y, held[x] = np.where(better, held[x], y), np.where(better, y, held[x])
                        more[x[y >= 0]] = True
            if not every:
                found = [(np.flatnonzero(held >= 0), held[held >= 0]) for held in partner]
                at = table.schema.get_field_index("open")
                table = table.set_column(at, table.schema.field(at), pa.array(more))
            if not found or not sum(len(x) for x, _ in found):
                continue
            later, earlier = (table.take(pa.array(np.concatenate(x))) for x in zip(*found))
            later = later.append_column("other", earlier.column("id")).append_column("other_line", earlier.column("line"))
            yield from later.to_batches()
    return run


def _matches(rows: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct candidate pairs (id, line, other, other_line) among prefix rows, later lines first, with ``open``."""
    kind = rows.schema["id"].dataType
    schema = StructType([*rows.schema.fields, StructField("block", LongType()), StructField("other", kind),
                         StructField("other_line", LongType())])

    def compared(df: DataFrame, most: int | None) -> DataFrame:
        dealt = df.repartition("token", "block") if most is None else df.repartition("token")
        # Tasks order each group by size themselves, as Spark sorts by one number faster than by several columns.
        return dealt.sortWithinPartitions("token", *(["block"] if most is None else [])).mapInArrow(_candidates(percent, most, every), schema)

    first = stored(compared(rows.withColumn("block", F.lit(0).cast("bigint")), COMPARE_ROWS), "pairs")
    pair = ["id", "line", "other", "other_line", "open"]
    pairs = first.where("other_line is not null").select(pair)
    large = first.where("other_line is null").drop("other", "other_line", "block")
    blocks = stored(large.groupBy("token").agg(F.ceil(2 * F.count(F.lit(1)) / COMPARE_ROWS).cast("int").alias("blocks")), "large")
    if not blocks.isEmpty():
        own = F.pmod(F.xxhash64("id", "line"), F.col("blocks")).cast("int")
        block_pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda j: (
            F.least(j, own).cast("bigint") * F.col("blocks") + F.greatest(j, own)))
        split = large.join(blocks, "token").select(*large.columns, F.explode(block_pairs).alias("block"))
        pairs = pairs.union(compared(split, None).select(pair))
    return stored(pairs.distinct(), "pairs")


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Later lines (id, line) of pairs whose full word sets reach the threshold."""
    both = pairs.select("id", "line").union(pairs.select("other", "other_line")).distinct()
    row, number = _row_and_number("line")
    lines = stored(both.groupBy("id", row.alias("row")).agg(F.collect_set(number).alias("lines")), "lines")
    held = texts.join(small(lines, lines.count()), ["id", "row"]).select("id", "text", "lines", "row")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(RARITY_CELLS, np.uint8)
        for batch in batches:
            for i, (text, wanted, row) in enumerate(zip(*batch.columns[1:])):
                wanted = wanted.as_py()
                split = text.as_py().encode("utf-8", "surrogatepass").split(b"\n")
                tokens, offsets = line_sets([split[k] for k in wanted], nothing)
                numbers = [(row.as_py() << LINE_BITS) + k for k in wanted]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([i] * len(wanted))), pa.array(numbers, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.signed(tokens))], ["id", "line", "words"])

    tokens = stored(held.mapInArrow(sets, StructType([held.schema["id"], StructField("line", LongType()),
                                                      StructField("words", ArrayType(LongType()))])), "words")
    other = tokens.select(F.col("id").alias("other"), F.col("line").alias("other_line"), F.col("words").alias("of_other"))
    shared = F.size(F.array_intersect("words", "of_other"))
    return (pairs.select("id", "line", "other", "other_line").distinct().join(tokens, ["id", "line"]).join(other, ["other", "other_line"])
                 .where((100 + percent) * shared >= percent * (F.size("words") + F.size("of_other")))
                 .select("id", "line").distinct())


def later_matches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, percent: int = 80,
                  least_words: int = 1, row_col: str | None = None) -> DataFrame:
    """(id, line) of every line with a similar line before it, lines numbered from 0.

    "Before" means in a document of a smaller id, or higher up in the same one.  Lines are similar
    if their sets of words have a Jaccard similarity of ``percent`` or more.  Lines with fewer than
    ``least_words`` distinct words are left out, by default only those without words; rows with a
    null id or text have no lines.

    Rows that share an id come in the order of ``row_col``, by default as ``number_rows`` has them,
    and the lines of row ``n`` are numbered from ``n << LINE_BITS``.
    """
    prepare_tasks(docs.sparkSession)
    if row_col is None:
        docs, row_col = number_rows(docs.select(id_col, text_col), id_col), "_row"
    texts = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(row_col).alias("row"))
                 .where("id is not null and text is not null"))
    rarity = word_rarity(texts.select("text"))
    schema = StructType([texts.schema["id"], *StructType.fromDDL(
        "line long, size int, key_a long, key_b long, odd_a long, odd_b long, fresh boolean, prefix array<long>").fields])
    lines = stored(texts.mapInArrow(_describe(rarity, percent, least_words), schema), "lines")
    first = F.min(F.struct("id", "line")).alias("first")
    repeated = stored(lines.where("fresh").groupBy("key_a", "key_b").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
                           .select("key_a", "key_b", F.col("first.id").alias("first"), F.col("first.line").alias("first_line")), "repeated")
    marked = lines.join(small(repeated, repeated.count(), BROADCAST_LINES), ["key_a", "key_b"], "left")
    is_first = F.col("fresh") & F.coalesce((F.col("id") == F.col("first")) & (F.col("line") == F.col("first_line")), F.lit(True))
    copies = marked.where(~is_first).select("id", "line")
    prefixes = marked.where(is_first).select(F.posexplode("prefix").alias("place", "token"), "id", "line", "size", "odd_a", "odd_b")

    pairs = _matches(prefixes.withColumn("open", F.lit(True)), percent, every=False)
    near = stored(_verified(pairs, texts, percent), "near")
    # Lines whose nearest partners all fell short may still match another one, if they had more.
    undecided = stored(pairs.where("open").select("id", "line").distinct().join(near, ["id", "line"], "left_anti")
                            .withColumn("open", F.lit(True)), "undecided")
    n = undecided.count()
    if n:
        reopened = prefixes.join(small(undecided, n), ["id", "line"], "left").withColumn("open", F.coalesce("open", F.lit(False)))
        tokens = stored(reopened.where("open").select("token").distinct(), "tokens")
        rest = _matches(restricted_to(reopened, tokens, "token").select(*prefixes.columns, "open"), percent, every=True)
        near = near.union(_verified(rest, texts, percent))
    return copies.union(near).distinct()


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without later matches in their texts, and ``n_removed``, the lines taken out of each.

    Of equal rows with one id, one keeps its lines.
    """
    numbered = number_rows(packed(docs, id_col, text_col, without=("n_removed",)), "id")
    row, number = _row_and_number("line")
    removed = stored(later_matches(numbered, "id", "text", row_col="_row", **options)
                     .groupBy("id", row.alias("_row")).agg(F.collect_list(number).alias("removed")), "removed")
    lines = F.split("text", "\n")
    kept = lambda found: F.array_except(F.sequence(F.lit(0), F.size(found) - 1), F.col("removed"))
    text = bound(lines, lambda found: F.array_join(F.transform(kept(found), lambda i: F.get(found, i)), "\n"))
    joined = numbered.join(small(removed, removed.count(), BROADCAST_LINES), ["id", "_row"], "left")
    return unpacked(joined, F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), text_col=text_col,
                    text=F.when(F.col("removed").isNull(), F.col("text")).otherwise(text))
