"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the product of its
letters' vectors, each shifted by its place; a document is the sum of its trigrams, and a language
prototype the sum of its documents.  A text gets the language whose prototype has the greatest
cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from ledgerline.llm.frames import prepare_tasks, release_memory, text_runs, unpacked

DIMENSIONS = 1024
UNKNOWN = "und"

# Largest table of possible trigrams that is kept dense; larger alphabets are sorted instead.
_DENSE = 1 << 22


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter and a space if not."""
    return np.fromiter((i if chr(i).isalpha() else 32 for i in range(0x110000)), np.uint32, 0x110000)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The letter's random signs; a space, which marks where words begin and end, has its own."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, dtype=np.int8) * 2 - 1


def document_vectors(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of some texts, and how many letter trigrams each has (0: a vector of zeros).

    A trigram lies in one word with the spaces around it.  Its count enters by the square root, so
    one repeated word does not drown the rest.
    """
    coded = [_letters()[np.frombuffer(f" {(t or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
             for t in texts]
    points = np.concatenate(coded)
    owner = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
    alphabet, small = np.unique(points, return_inverse=True)
    k = len(alphabet)
    middle = np.flatnonzero(points[1:-1] != 32) + 1
    codes = (small[middle - 1] * k + small[middle]) * k + small[middle + 1]
    if k**3 <= _DENSE:
        present = np.zeros(k**3, bool)
        present[codes] = True
        known = np.flatnonzero(present)
        place = (np.cumsum(present) - 1)[codes]
    else:
        known, place = np.unique(codes, return_inverse=True)
    counts = np.bincount(owner[middle] * len(known) + place, minlength=len(texts) * len(known))
    counts = counts.reshape(len(texts), len(known)).astype(np.float32)
    signs = np.stack([letter_vector(int(c)) for c in alphabet])
    first, second = np.roll(signs, 2, axis=1), np.roll(signs, 1, axis=1)
    trigrams = first[known // (k * k)] * second[known // k % k] * signs[known % k]
    vectors = np.sqrt(counts) @ trigrams.astype(np.float32)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(lengths, 1e-9), counts.sum(axis=1)


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task: the sum of document vectors per language."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column(0).to_pylist(), object)
        for at, texts in text_runs(batch.column(1)):
            vectors, _ = document_vectors(texts)
            here = languages[at : at + len(texts)]
            for language in set(here.tolist()):
                sums[language] = sums.get(language, 0) + vectors[here == language].sum(axis=0, dtype=np.float64)
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()),
                                      pa.array([x.tolist() for x in sums.values()], pa.list_(pa.float64()))],
                                     ["lang", "vector"])
    release_memory()


def fit_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Each language's unit prototype, from all rows with a language.

    What all languages have in common is taken out.  The result has one vector a language.
    """
    prepare_tasks(labelled.sparkSession)
    schema = StructType([StructField("lang", StringType()), StructField("vector", ArrayType(DoubleType()))])
    rows = labelled.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    summed = (rows.mapInArrow(_bundle, schema).select("lang", F.posexplode("vector").alias("i", "x"))
                  .groupBy("lang", "i").agg(F.sum("x").alias("x"))
                  .groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("i", "x"))).alias("vector")))
    found = {r["lang"]: np.array([x["x"] for x in r["vector"]]) for r in summed.collect()}
    units = {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(found.items())}
    common = np.mean(list(units.values()), axis=0) if len(units) > 1 else 0.0
    return {k: (v - common) / max(np.linalg.norm(v - common), 1e-9) for k, v in units.items()}


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``lang_score``, the cosine with its prototype cut to 0 to 1.

    A text that is null or has no letter is ``und`` with score 0, as is every text when there are
    no prototypes.  Of equal cosines the first language by name wins.
    """
    prepare_tasks(docs.sparkSession)
    names = np.array(sorted(prototypes), object)
    matrix = np.stack([prototypes[n] for n in names]).astype(np.float32).T if len(names) else None

    def judge(batches: Iterator[tuple]) -> Iterator[pa.Array]:
        for texts_column in batches:
            languages, scores = [], []
            for _, texts in text_runs(texts_column):
                vectors, letters = document_vectors(texts)
                if matrix is None:
                    letters = letters * 0
                    cosines = np.zeros((len(texts), 1))
                else:
                    cosines = vectors @ matrix
                best = cosines.argmax(axis=1)
                languages += [names[b] if n else UNKNOWN for b, n in zip(best, letters)]
                scores += np.where(letters > 0, np.clip(cosines.max(axis=1), 0, 1), 0).tolist()
            yield pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang_pred", "lang_score"])
        release_memory()

    # Spark would copy a deterministic function into every filter on its result and run it again there,
    # in a second Python process.
    judged = F.arrow_udf(judge, "lang_pred string, lang_score double", F.ArrowUDFType.SCALAR_ITER).asNondeterministic()
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "lang_score")]).alias("doc"),
                       judged(F.col(text_col)).alias("judged"))
    return unpacked(rows, "judged.*")
