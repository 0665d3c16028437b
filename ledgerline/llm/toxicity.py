"""Toxicity scores: gradient-boosted trees over dense text features, calibrated by isotonic regression.

Insults are learned from labelled texts, as words and as word stems, so no word list has to be kept
for each language.  The features are densities and rates; the trees never see words themselves.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ledgerline.llm.frames import prepare_tasks, unpacked
from ledgerline.session import stored

# Labelled rows that the trees and their calibration use at most; of more, a share of about this size is taken by hash.
TRAINING_ROWS = 20_000
# Words and stems in the lexicon at most, the strongest first; every task holds them.
LEXICON_TERMS = 5_000
# Least log-likelihood ratio of a term: about one chance in a hundred thousand for an unrelated one.
LEAST_EVIDENCE = 12.0
STEM = 5
NEAR = 5

WORD = re.compile(r"[^\W\d_]+")
# Letters broken up by digits or signs, as in disguised insults.
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$*!|][^\W\d_]+)+")
PLAIN = str.maketrans("013457@$!|", "oieastasil", "*")

SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())

FEATURES = ("lexicon_density", "lexicon_hits", "distinct_terms", "near_second_person", "capitals",
            "exclamations", "punctuation", "disguised", "length")


def text_features(text: str | None, words: frozenset[str], stems: frozenset[str]) -> list[float]:
    """The dense features of one text; all zero for null or a text without letters."""
    text = text or ""
    lowered = text.lower()
    tokens = WORD.findall(lowered)
    disguised = [m.translate(PLAIN) for m in DISGUISED.findall(lowered)]
    n = len(tokens)
    if not n:
        return [0.0] * len(FEATURES)
    hits = [i for i, w in enumerate(tokens) if w in words or w[:STEM] in stems]
    hidden = sum(w in words or w[:STEM] in stems for w in disguised)
    near = sum(not SECOND_PERSON.isdisjoint(tokens[max(0, i - NEAR) : i + NEAR + 1]) for i in hits)
    letters = sum(map(len, tokens))
    capitals = sum(map(str.isupper, text)) if not text.islower() else 0
    marks = sum(map(text.count, ".,;:?\"'()"))
    return [(len(hits) + hidden) / n, math.log1p(len(hits) + hidden), float(len({tokens[i] for i in hits})),
            near / n, capitals / letters, text.count("!") / n, marks / n, len(disguised) / n, math.log1p(n)]


def _terms(text: Column) -> Column:
    """Distinct lower-cased words of a text and, marked with a star, their stems."""
    found = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"), ""))
    stems = F.transform(F.filter(found, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    return F.array_union(found, stems)


def learn_lexicon(labelled: DataFrame, toxic: int, clean: int) -> tuple[frozenset[str], frozenset[str]]:
    """Words and stems that mark toxic texts, from rows (text, label).

    A term counts once a text.  It is kept if it is commoner in toxic texts and the log-likelihood
    ratio of its counts reaches ``LEAST_EVIDENCE``; at most ``LEXICON_TERMS`` are kept.
    """
    share = toxic / (toxic + clean)
    counts = (labelled.select(F.explode(_terms(F.col("text"))).alias("term"), "label").groupBy("term")
                      .agg(F.sum("label").alias("t"), F.count(F.lit(1)).alias("n")).where(f"t >= 3 and t > n * {share}"))
    part = lambda k, p: F.when(k > 0, k * F.log(k / F.col("n") / p)).otherwise(0.0)
    evidence = part(F.col("t"), share) + part(F.col("n") - F.col("t"), 1 - share)
    best = (counts.where(F.col("t") > 0.5 * F.col("n")).withColumn("evidence", evidence)
                  .where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS))
    terms = [r["term"] for r in best.collect()]
    return (frozenset(t for t in terms if not t.endswith("*")), frozenset(t[:-1] for t in terms if t.endswith("*")))


def with_features(docs: DataFrame, lexicon: tuple[frozenset[str], frozenset[str]], text_col: str = "text") -> DataFrame:
    """``docs`` with the vector column ``_features``."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([text_features(t.as_py(), *lexicon) for t in texts], pa.list_(pa.float64()))

    featured = F.arrow_udf(run, ArrayType(DoubleType()), F.ArrowUDFType.SCALAR_ITER)
    return docs.withColumn("_features", array_to_vector(featured(F.col(text_col))))


def score_toxicity(docs: DataFrame, labelled: DataFrame, text_col: str = "text", *,
                   rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``toxicity``, a calibrated probability from 0 to 1.

    ``labelled`` has columns ``text`` and ``label`` (1 toxic, 0 not; null labels are ignored).  All of it
    counts for the lexicon.  The trees learn from about ``rows`` of it at most, chosen by a hash of the text; a
    fifth of these calibrates what the rest has fitted.  With labels of one kind only, every text gets
    their mean; without labels, 0.
    """
    prepare_tasks(docs.sparkSession)
    labelled = labelled.where("label is not null").select("text", F.col("label").cast("int").alias("label"))
    toxic, seen = labelled.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count(F.lit(1))).first()
    if toxic in (0, seen):
        return docs.withColumn("toxicity", F.lit(float(bool(toxic))))
    lexicon = learn_lexicon(labelled, toxic, seen - toxic)
    if seen > rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < 1_000_003 * rows / seen)
    sample = stored(labelled, "labelled")
    fitted = stored(with_features(sample, lexicon)
                    .select("_features", "label", (F.pmod(F.xxhash64("text", F.lit(1)), F.lit(5)) == 0).alias("calibrates")),
                    "features").coalesce(8)
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=20, maxDepth=4, stepSize=0.3, seed=1)
    trees = trees.setRawPredictionCol("_raw").setProbabilityCol("_p").setPredictionCol("_class")
    model = trees.fit(fitted.where("not calibrates"))
    held = model.transform(fitted.where("calibrates"))
    if held.isEmpty():
        held = model.transform(fitted)
    curve = IsotonicRegression(featuresCol="_p", featureIndex=1, labelCol="label", predictionCol="toxicity").fit(held)
    rows = docs.select(F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "toxicity"]).alias("doc"))
    scored = curve.transform(model.transform(with_features(rows, lexicon)))
    return unpacked(scored, F.least(F.greatest("toxicity", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))
