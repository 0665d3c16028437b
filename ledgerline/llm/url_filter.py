"""URL filter: an ordered rule list first, then gradient-boosted trees on lexical features.

The URLs that rules decide are the labelled examples from which the trees learn to judge the rest.
Features are Spark expressions and the trees are Spark ML's, so no Python runs in tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.frames import bound, small
from ledgerline.session import stored

# Labelled URLs used for fitting at most; of more, a share of about this size is taken by hash.
TRAINING_ROWS = 50_000
# Host suffixes with statistics to broadcast at most.
BROADCAST_SUFFIXES = 100_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

FEATURES = ("chars", "depth", "digit_ratio", "entropy", "parameters", "hyphens", "labels", "suffix_blocked", "suffix_rows")


class Rule(NamedTuple):
    """Decides URLs whose host is ``host`` or below it and whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path


def url_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of a URL; both empty for null or without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, parts, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """Text and verdict of the longest rule that fits, both null if none does."""
    text = verdict = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        text, verdict = F.when(fits, F.lit(rule.text)).otherwise(text), F.when(fits, F.lit(rule.verdict)).otherwise(verdict)
    return text, verdict


def _share(url: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(url, pattern, "")) / F.greatest(F.length(url), F.lit(1))


def _entropy(url: Column) -> Column:
    """Shannon entropy of the URL's characters in bits."""
    def of(chars: Column) -> Column:
        # In sorted order each run of one character ends where the next one differs.
        ends = F.filter(F.transform(chars, lambda c, i: F.when(
            F.coalesce(F.get(chars, i + 1) != c, F.lit(True)), i + 1).otherwise(0)), lambda i: i > 0)
        runs = bound(ends, lambda e: F.transform(
            e, lambda end, i: (end - F.coalesce(F.get(e, i - 1), F.lit(0))) / F.size(chars)))
        return F.aggregate(runs, F.lit(0.0), lambda total, p: total - p * F.log2(p))

    return F.coalesce(bound(F.array_sort(F.split(url, "")), of), F.lit(0.0))


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with _url, _host and _path) with the features that need no other rows, and _suffix."""
    url = F.coalesce(F.col("_url"), F.lit(""))
    return urls.withColumns({
        "chars": F.length(url).cast("double"), "depth": F.length(F.regexp_replace("_path", "[^/]+", "")).cast("double"),
        "digit_ratio": _share(url, "[^0-9]+"), "entropy": _entropy(url),
        "parameters": F.regexp_count(url, F.lit(r"[?&][^=&#]+=")).cast("double"),
        "hyphens": _share(url, "[^-_]+"), "labels": F.size(F.split("_host", r"\.")).cast("double"),
        "_suffix": F.substring_index("_host", ".", -1)})


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...], url_col: str = "url", *, rows: int = TRAINING_ROWS) -> DataFrame:
    """``pages`` with host, path, rule (null if none fits) and verdict (``allow`` or ``block``).

    Without labelled URLs of both kinds, what no rule decides is allowed.
    """
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"), F.col(url_col).alias("_url"))
    host, path = url_parts(F.col("_url"))
    parts = packed.withColumns({"_host": host, "_path": path})
    rule, verdict = matching_rule(F.col("_host"), F.col("_path"), rules)
    judged = lexical_features(parts.withColumns({"_rule": rule, "_verdict": verdict}))

    labelled = judged.where("_verdict is not null").withColumn("_label", (F.col("_verdict") == "block").cast("double"))
    suffixes = stored(labelled.groupBy("_suffix").agg(
        ((F.sum("_label") + 1) / (F.count(F.lit(1)) + 2)).alias("suffix_blocked"),
        F.log1p(F.count(F.lit(1))).alias("suffix_rows"), F.sum("_label").alias("blocked"), F.count(F.lit(1)).alias("n")), "suffixes")
    total, blocked, n_suffixes = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.sum("blocked"), F.count(F.lit(1))).first()
    own = [F.col("_row." + f"`{c}`") for c in kept]
    result = lambda df, other: df.select(*own, F.col("_host").alias("host"), F.col("_path").alias("path"),
                                         F.col("_rule").alias("rule"), F.coalesce("_verdict", other).alias("verdict"))
    if not total or blocked in (0, total):
        return result(judged, F.lit("allow"))

    statistics = small(suffixes.select("_suffix", "suffix_blocked", "suffix_rows"), n_suffixes, BROADCAST_SUFFIXES)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="_features")

    def vectors(df: DataFrame) -> DataFrame:
        return assembler.transform(df.join(statistics, "_suffix", "left").fillna({"suffix_blocked": 0.5, "suffix_rows": 0.0}))

    sample = labelled.where(F.pmod(F.xxhash64("_url"), F.lit(1_000_003)) < 1_000_003 * min(1.0, rows / total))
    sample = stored(vectors(sample).select("_features", "_label"), "labelled").coalesce(8)
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=10, maxDepth=4, seed=1)
    model = trees.setRawPredictionCol("_raw").setProbabilityCol("_p").setPredictionCol("_class").fit(sample)
    return result(model.transform(vectors(judged)), F.when(F.col("_class") == 1, "block").otherwise("allow"))
