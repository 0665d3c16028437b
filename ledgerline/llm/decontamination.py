"""Benchmark decontamination: find and cut passages of test items from training documents.

Every test item becomes its windows of consecutive normalised words.  The windows, a small table of
checked size, are broadcast as a hash set keyed by their words, so a document's windows are looked
up where they are read and a hit is verified by comparing the words themselves.  Documents are cut
into overlapping runs of words first, so memory does not follow the longest text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import bound, number_rows, packed, restricted_to, small, unpacked
from ledgerline.session import stored

# What separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Words of a document whose windows are held at once.
RUN_WORDS = 1024
# Most benchmark windows to broadcast (some 100 bytes each); with more, both sides are shuffled.
BROADCAST_WINDOWS = 1_000_000


def normalised_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased; an empty array for null."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")
    # The comparison spares the slower translation for the many words without a capital.
    return F.transform(words, lambda w: F.when(F.lower(w) == w, w).otherwise(F.translate(w, UPPER, LOWER)))


def _windows(words: Column, length: Column) -> Column:
    """(start, words joined) of every window of ``length`` words; none when there are fewer."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - length + 1),
        lambda i: F.struct(i.alias("start"), F.array_join(F.slice(words, i, length), " ").alias("window"))))


def item_windows(items: DataFrame, id_col: str, text_col: str, width: int) -> DataFrame:
    """(item, length, window): an item's ``width``-word windows, or its whole text when shorter."""
    words = items.select(F.col(id_col).cast("string").alias("item"), normalised_words(F.col(text_col)).alias("words"))
    length = F.least(F.lit(width), F.size("words"))
    return (words.where(F.size("words") > 0).select("item", length.alias("length"), "words")
                 .select("item", "length", F.explode(_windows(F.col("words"), F.col("length"))).alias("w"))
                 .select("item", "length", "w.window").distinct())


def _suspects(texts: DataFrame, items: DataFrame, shortest: int) -> DataFrame:
    """Ids of documents with an aligned block of words that occurs in an item, stored.

    ``shortest`` is the least window length.  Both sides are lower-cased in full, which can only
    add suspects once the two small sigmas, between which the following letter decides, are one.
    """
    block = (shortest + 1) // 2
    lowered = lambda text: F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("ς"), F.lit("σ"))
    words = lambda text: F.array_remove(F.split(lowered(text), SEPARATORS), "")
    blocks = lambda w, step: F.transform(F.sequence(F.lit(1), F.greatest(F.size(w), F.lit(1)), F.lit(step)),
                                         lambda i: F.array_join(F.slice(w, i, block), " "))
    known = stored(items.select(words(F.col("text")).alias("w")).select(F.explode(blocks(F.col("w"), 1)).alias("block"))
                        .distinct(), "blocks")
    seen = texts.select("id", words(F.col("text")).alias("w")).select("id", F.explode(blocks(F.col("w"), block)).alias("block"))
    return stored(seen.join(small(known, known.count(), BROADCAST_WINDOWS), "block", "left_semi")
                      .select("id").distinct(), "suspects")


def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                   item_id: str = "item_id", item_text: str = "text", width: int = 10) -> DataFrame:
    """Documents with a window of a test item: their id, ``items`` (sorted) and ``spans``.

    ``spans`` lists the hit runs of words as (first, last), one-based, in order and disjoint.  An
    item with fewer than ``width`` words counts as one shorter window; one without words or a null
    text has none.  An item with a null id is found but not listed.
    """
    windows = stored(item_windows(items, item_id, item_text, width), "windows")
    sizes = sorted(r[0] for r in windows.select("length").distinct().collect())  # at most ``width`` rows
    by_window = windows.groupBy("window").agg(F.first("length").alias("length"), F.collect_set("item").alias("items"))
    known = stored(by_window, "window-items")
    longest = max(sizes, default=1)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if sizes:
        texts = restricted_to(texts, _suspects(texts, items.select(F.col(item_text).alias("text")), sizes[0]), "id")
    words = texts.select("id", normalised_words(F.col("text")).alias("words"))
    # Runs overlap by one word less than a window, so every window lies whole in the run it starts in.
    runs = F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(RUN_WORDS)),
                       lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, RUN_WORDS + longest - 1).alias("run")))
    parts = words.select("id", F.explode(runs).alias("r")).select("id", "r.at", "r.run")
    found = None
    for length in sizes:
        starts = F.slice(_windows(F.col("run"), F.lit(length)), 1, RUN_WORDS)
        scanned = (parts.select("id", "at", F.explode(starts).alias("w"))
                        .select("id", (F.col("at") + F.col("w.start")).alias("first"), "w.window")
                        .join(small(known.where(F.col("length") == length), known.count(), BROADCAST_WINDOWS), "window")
                        .select("id", "first", (F.col("first") + F.lit(length - 1)).alias("last"), "items"))
        found = scanned if found is None else found.union(scanned)
    if found is None:
        found = (words.where("false").select("id", F.lit(0).alias("first"), F.lit(0).alias("last"),
                                             F.array(F.lit("")).alias("items")))
    joined = F.aggregate(
        F.array_sort("places"), F.array().cast("array<struct<first:int,last:int>>"),
        lambda spans, p: F.when(
            (F.size(spans) > 0) & (p["first"] <= F.try_element_at(spans, F.lit(-1))["last"] + 1),
            F.concat(F.slice(spans, 1, F.size(spans) - 1), F.array(F.struct(
                F.try_element_at(spans, F.lit(-1))["first"].alias("first"),
                F.greatest(F.try_element_at(spans, F.lit(-1))["last"], p["last"]).alias("last")))))
        .otherwise(F.concat(spans, F.array(p))))
    return (found.groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("places"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
                 .select(F.col("id").alias(id_col), "items", joined.alias("spans")))


def count_words(text: Column) -> Column:
    """How many normalised words a text has; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")).cast("bigint")


def _without_spans(text: Column, spans: Column) -> Column:
    """``text`` without the words in ``spans`` and what follows each up to the next; null if no word is left."""
    word, gap = SEPARATORS.replace("[", "[^", 1), SEPARATORS.replace("]+", "]*")
    hit = F.flatten(F.transform(spans, lambda s: F.sequence(s["first"], s["last"])))
    left = lambda found: F.array_except(F.sequence(F.lit(1), F.size(found)), hit)
    start = F.regexp_extract(text, f"^{gap}", 0)
    return bound(F.regexp_extract_all(text, F.lit(f"{word}{gap}"), F.lit(0)), lambda w: F.when(
        F.size(left(w)) > 0, F.concat(start, F.array_join(F.transform(left(w), lambda i: F.get(w, i - 1)), ""))))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                              **options) -> DataFrame:
    """``docs`` with all passages of test items cut out, as :func:`benchmark_hits` finds them.

    Documents of which no word is left go; others keep every other column.  Rows that share an id, or
    have none, are separate documents.
    """
    numbered = number_rows(packed(docs, id_col, text_col), "id").select(F.struct("id", "_row").alias("key"), "text", "doc")
    spans = stored(benchmark_hits(numbered, items, "key", "text", **options).select("key", "spans"), "spans")
    cut = numbered.join(small(spans, spans.count()), "key", "left").withColumn(
        "text", F.when(F.col("spans").isNull(), F.col("text")).otherwise(_without_spans(F.col("text"), F.col("spans"))))
    return unpacked(cut.where("spans is null or text is not null"), text_col=text_col)
