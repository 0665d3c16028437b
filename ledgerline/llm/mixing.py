"""Mix sources to target weights: tempered shares, realised as permutations of each source.

A source's share of tokens is raised to a power below one, which lifts small sources; the power is
found by bisection so that the mixture meets a target entropy or a limit on repetition.  A source
due ``k`` and a fraction passes appears whole ``k`` times, each time in another random order, and
then up to its budget in a further order.  Only per-source and per-block sums are gathered; texts
are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import small
from ledgerline.session import stored

# Parts into which a source's order is cut to find where its last pass ends.
PARTS = 4096
# Sources at most; their shares are held by the driver.
MOST_SOURCES = 1_000_000
BLOCK_TOKENS = 1 << 24


def tempered(tokens: dict[str, int], power: float) -> dict[str, float]:
    """Normalised weights: shares of tokens to ``power``; sources without tokens weigh nothing."""
    total = sum(tokens.values())
    raw = {s: (n / total) ** power if n else 0.0 for s, n in tokens.items()}
    scale = sum(raw.values()) or 1.0
    return {s: x / scale for s, x in raw.items()}


def entropy(weights: dict[str, float]) -> float:
    """Bits of a distribution."""
    return -sum(w * math.log2(w) for w in weights.values() if w > 0)


def passes(tokens: dict[str, int], weights: dict[str, float], budget: float | None) -> dict[str, float]:
    """How often each source is read; without a budget, such that the least read source is read once."""
    rates = {s: weights[s] / n for s, n in tokens.items() if n}
    scale = budget if budget is not None else 1 / min(rates.values(), default=1)
    return {s: rates[s] * scale if n else 1.0 for s, n in tokens.items()}


def _least_power(holds: Callable[[float], bool]) -> float:
    """The least power in 0 to 1 from which ``holds`` is true; 1 if it never is."""
    if holds(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def mixture_weights(tokens: dict[str, int], *, most_passes: float | None = None, bits: float | None = None,
                    budget: float | None = None) -> dict[str, float]:
    """The flattest tempered weights that repeat no source over ``most_passes`` times, or have at most ``bits``."""
    if (most_passes is None) == (bits is None):
        raise ValueError("give either most_passes or bits")
    if bits is not None:
        return tempered(tokens, _least_power(lambda p: entropy(tempered(tokens, p)) <= bits))
    return tempered(tokens, _least_power(
        lambda p: max(passes(tokens, tempered(tokens, p), budget).values(), default=0) <= most_passes + 1e-9))


def _place(number: Column, seed: int) -> Column:
    """The row's place in 0 to 1 in the order of one pass."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), number, "_mark"), 11) / F.lit(float(1 << 53))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", *,
                most_passes: float | None = 2.0, bits: float | None = None, budget: float | None = None,
                block_tokens: int = BLOCK_TOKENS, seed: int = 0) -> DataFrame:
    """``docs`` repeated to the mixture's weights, with ``mix_pass``, ``mix_place`` and ``mix_block``.

    Sorted by ``mix_place`` (0 to 1), every stretch of the result holds the sources in their target
    proportions; ``mix_block`` numbers stretches of about ``block_tokens``.  Tokens are words between
    ASCII white space.  Without a ``budget`` every document appears at least once.  A null source
    counts as a source of its own; documents without words follow their source, and sources without
    any word are read once.  More than ``MOST_SOURCES`` sources raise ``ValueError``.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c not in ("mix_pass", "mix_place", "mix_block")]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(text_col).alias("_text"),
        F.xxhash64(id_col, text_col).alias("_mark"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("")).alias("_source"))
    # Each row's source, mark and size: all that planning needs, so texts are read once for it and once for the result.
    n = F.coalesce(F.regexp_count("_text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sized = stored(rows.select("_source", "_mark", n.alias("n")), "sizes")
    counted = stored(sized.groupBy("_source").agg(F.sum("n").alias("n")), "sources")
    if counted.count() > MOST_SOURCES:
        raise ValueError(f"more than {MOST_SOURCES} sources; group them first")
    tokens = {r["_source"]: r["n"] for r in counted.collect()}
    weights = mixture_weights(tokens, most_passes=most_passes if bits is None else None, bits=bits, budget=budget)
    times = passes(tokens, weights, budget)
    total = sum(times[s] * n for s, n in tokens.items())
    plan = spark.createDataFrame(
        [(s, t, int(t + 1e-9), max(0.0, t - int(t + 1e-9)) * tokens[s]) for s, t in times.items()],
        "_source string, times double, whole int, rest double")
    planned = lambda df: df.join(small(plan, len(times), MOST_SOURCES), "_source")

    # Where the last, partial pass of a source ends: first the part of its order, then the row in it.
    last = planned(sized).where("rest > 0 and n > 0").withColumn("u", _place(F.col("whole"), seed)).select(
        "_source", "u", "n", "rest", F.floor(F.col("u") * PARTS).alias("part"))
    parts = stored(last.groupBy("_source", "rest", "part").agg(F.sum("n").alias("n")), "parts")
    ordered = "partition by _source order by part rows between unbounded preceding and current row"
    ends = stored(parts.withColumn("after", F.expr(f"sum(n) over ({ordered})")).where("after > rest").groupBy("_source").agg(
        F.min(F.struct("part", (F.col("rest") - F.col("after") + F.col("n")).alias("left"))).alias("end"))
        .select("_source", "end.part", "end.left"), "ends")
    within = last.join(small(ends, len(times), MOST_SOURCES), ["_source", "part"]).select("_source", "u", "n", "left")
    cut = stored(within.withColumn("after", F.expr("sum(n) over (partition by _source order by u, n)")).where("after > left")
                       .groupBy("_source").agg(F.min("u").alias("cut")), "cuts")
    plan = stored(plan.join(cut, "_source", "left").withColumn(
        "cut", F.when(F.col("rest") > 0, F.coalesce("cut", F.lit(1.0))).otherwise(0.0)), "plan")

    numbers = F.filter(F.sequence(F.lit(0), F.col("whole")),
                       lambda k: (k < F.col("whole")) | (_place(k, seed) < F.col("cut")))
    read = (planned(rows).select("_row", "_mark", "times", F.explode(numbers).alias("mix_pass"))
            .withColumn("mix_place", (F.col("mix_pass") + _place(F.col("mix_pass"), seed)) / F.col("times")))
    blocks = max(1, math.ceil(total / block_tokens))
    return read.select("_row.*", "mix_pass", F.least("mix_place", F.lit(1.0)).alias("mix_place"),
                       F.least(F.floor(F.col("mix_place") * blocks), F.lit(blocks - 1)).cast("int").alias("mix_block"))
