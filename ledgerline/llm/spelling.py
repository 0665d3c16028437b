"""Spelling variants: group words that differ by one edit, found with asymmetric q-chunks.

Of two words one edit apart, the shorter (or either of equal ones) is cut into two disjoint chunks, of which an
edit spares at least one.  The other word offers its grams in the same places and, if it is longer, one place further
on.  A chunk alone is often a common beginning or ending, shared by far too many words.  So the chunk
that holds the edit is cut in two again, again one part survives, and words meet only where both
surviving parts agree: all but a quarter of their letters.  Pairs that meet are verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import stored

# Runs of Latin letters with their accented forms.
LETTERS = r"[A-Za-zÀ-ÿ]+"


def letter_runs(text: Column) -> Column:
    """Every maximal run of Latin letters of a text, in order; an empty array for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z lower-cased."""
    lowered = F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # The comparison spares the slower translation for the many words without a capital.
    return F.when(F.lower(word) == word, word).otherwise(lowered)


def _meeting_keys(word: Column, length: Column) -> Column:
    """The keys under which a word meets those that have its chunks, for chunks cut from ``length`` letters.

    Each key leaves one quarter out: it holds what stands before it, counted from the word's start,
    and what follows it, counted from the word's end.
    """
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*[F.concat_ws("\u0000", length.cast("string"), F.lit(str(i)), F.substring(word, F.lit(1), start.cast("int")),
                                 F.substring(word, (F.length(word) - (length - end) + 1).cast("int"), F.length(word)))
                     for i, (start, end) in enumerate(zip(cuts[:-1], cuts[1:]))])


def neighbouring_words(words: DataFrame) -> DataFrame:
    """(word, other) for every two of the distinct ``words`` that are one inserted, deleted or replaced letter apart."""
    length = F.length("word")
    chunks = words.select(F.explode(_meeting_keys(F.col("word"), length)).alias("key"), F.col("word").alias("a"))
    grams = words.select(F.explode(F.concat(_meeting_keys(F.col("word"), length), _meeting_keys(F.col("word"), length - 1)))
                         .alias("key"), F.col("word").alias("b"))
    # Equally long words meet in both roles, so one order of them is enough.
    ordered = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    pairs = chunks.join(grams, "key").where(ordered & (F.levenshtein("a", "b", 1) == 1)).select("a", "b").distinct()
    both = F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                             F.struct(F.col("b").alias("word"), F.col("a").alias("other"))))
    return pairs.select(both.alias("p")).select("p.word", "p.other")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where each (word, form) chain ends.  Every round halves the ways that are left."""
    ways = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(ways.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "roots")
        ways = longer.drop("moved")
        if longer.where("moved").isEmpty():
            return ways


def group_spellings(words: DataFrame, word_col: str = "word", *, least_length: int = 6, least_count: int = 5,
                    times: int = 5) -> DataFrame:
    """One row per frequent word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` has one row per occurrence.  Words of fewer than ``least_length`` letters or
    ``least_count`` occurrences (``n``) are left out, and so are nulls.  Two words are near if one inserted,
    deleted or replaced letter turns one into the other; ``n_near`` counts a word's near ones.  Its
    ``form`` is the most frequent of them (the first in code-point order of equally frequent ones) if that
    occurs at least ``times`` as often, else null.  ``root`` is where a word's forms lead, the word
    itself if it has none.  Words are compared as they are; see :func:`lower_ascii`.
    """
    if least_length < 2 or times < 2:
        raise ValueError("least_length and times must be 2 or more")
    word = F.col(word_col)
    counted = stored(words.select(word.alias("word")).where(F.length("word") >= least_length)
                          .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_count), "words")
    others = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = neighbouring_words(counted.select("word")).join(others, "other")
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"),
                                    F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best"))
    has_form = -F.col("best.less") >= times * F.col("n")
    joined = stored(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.other")).alias("form"),
        F.when(has_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(joined.where("form is not null"))
    return (joined.join(roots, "word", "left")
                  .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
