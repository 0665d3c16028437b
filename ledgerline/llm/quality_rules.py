"""Quality rules: a table of thresholds compiled into one projection over whole texts.

All measures are Spark expressions, so the rules run where the text is read, without user
functions and without a shuffle.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import bound

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the of and to in a is that for it was on are with by be this from as at "
              "der die und das den von zu mit sich des auf ist im nicht ein eine dem "
              "de la le et les des en un du une que est pour qui dans par sur au pas "
              "el los las del se y por con no para al su lo es").split()


class Rule(NamedTuple):
    """A document passes if ``least <= measure <= most``; a missing bound always holds."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("short_or_long_words", "mean_word_chars", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("few_stop_words", "distinct_stop_words", least=2),
    Rule("repeated_lines", "dup_line_ratio", most=0.3),
    Rule("shouting", "capital_ratio", most=0.5),
)


def repeated_window_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, first ones included.

    Each window becomes one bigint, its hash above and its position below; sorted, equal windows
    are neighbours, and their words are compared.
    """
    def of(w: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.length(F.bin(F.size(w))))
        return bound(size - 1, lambda low: covered(w, low))

    def covered(w: Column, low: Column) -> Column:
        keys = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(
            x, F.get(w, i + 1), F.get(w, i + 2)).bitwiseAND(F.lit(2**63 - 1) - low).bitwiseOR(i.cast("bigint")))
        place = lambda key: key.bitwiseAND(low).cast("int")
        window = lambda at: F.slice(w, at + 1, 3)

        def repeated(s: Column) -> Column:
            alike = F.array_remove(F.transform(
                s, lambda x, j: F.when(x.bitwiseXOR(F.get(s, j + 1)) <= low, j).otherwise(-1)), -1)
            pairs = F.transform(alike, lambda j: F.array(place(F.get(s, j)), place(F.get(s, j + 1))))
            return F.flatten(F.filter(pairs, lambda p: window(F.get(p, F.lit(0))) == window(F.get(p, F.lit(1)))))

        places = F.sort_array(F.array_distinct(bound(F.sort_array(keys), repeated)))
        steps = bound(places, lambda p: F.transform(
            p, lambda x, j: F.least(F.lit(3), F.coalesce(F.get(p, j + 1) - x, F.lit(3)))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return F.when(F.size(words) > 3, bound(words, of)).otherwise(F.lit(0)).cast("bigint")


def text_measures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct ``measures`` (and without ``failed``); a null text has no words and all its counts are 0.

    Words are runs of characters other than ASCII white space.  ``n_dup_lines`` counts lines with a
    word that equal an earlier line.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = r"[^\x20\x09-\x0D]"
    parts = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("measures", "failed")], F.struct(
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(has_word)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.length(F.regexp_replace(text, "[^A-Z]+", "")).alias("capitals")).alias("measures"))
    m = F.col("measures")
    counted = parts.withColumn("measures", F.struct(
        F.size(m["words"]).cast("bigint").alias("n_words"),
        F.length(F.array_join(m["words"], "")).cast("bigint").alias("word_chars"),
        m["n_symbols"].cast("bigint").alias("n_symbols"),
        F.size(m["lines"]).cast("bigint").alias("n_lines"),
        (F.size(m["lines"]) - F.size(F.array_distinct(m["lines"]))).cast("bigint").alias("n_dup_lines"),
        repeated_window_words(m["words"]).alias("n_repeat_words"),
        F.size(F.array_intersect(m["words"], F.array(*map(F.lit, STOP_WORDS)))).alias("distinct_stop_words"),
        m["capitals"].alias("capitals")))
    words = F.greatest(m["n_words"], F.lit(1))
    return counted.withColumn("measures", m.withField("mean_word_chars", m["word_chars"] / words)
                              .withField("symbols_per_word", m["n_symbols"] / words)
                              .withField("dup_line_ratio", m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)))
                              .withField("capital_ratio", m["capitals"] / F.greatest(m["word_chars"], F.lit(1))))


def failed_rules(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a document breaks, in the table's order."""
    def broken(rule: Rule) -> Column:
        value = measures[rule.measure]
        bounds = ([value < rule.least] if rule.least is not None else []) + (
            [value > rule.most] if rule.most is not None else [])
        return F.when(reduce(lambda a, b: a | b, bounds, F.lit(False)), F.lit(rule.name))

    return F.array_compact(F.array(*map(broken, rules)))


def judge_quality(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``measures`` and ``failed``, the names of the rules that each text breaks.

    Columns of these names in the input are replaced.
    """
    return text_measures(docs, text_col).withColumn("failed", failed_rules(F.col("measures"), rules))
