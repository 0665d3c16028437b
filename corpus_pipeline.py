"""Prepare a web corpus for training: five stages from raw documents to a mixed training set.

Each stage takes the documents its predecessor kept and writes its own result to the shared folder,
from where the next one reads, so a failed run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, language_id, line_dedup, mixing, near_duplicates
from ledgerline.llm.frames import table
from ledgerline.session import stored


# A language's cosine from which a text's own language counts more than its label.
SURE_OF_LANGUAGE = 0.15
# Texts of so many characters whose best cosine stays below the second number are in no learned language.
LONG_ENOUGH, NO_LANGUAGE = 200, 0.06


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Correct and fill in languages; drop texts in no language.

    Those are null, without letters, or long and unlike all learned languages, as encoded data is.
    """
    judged = language_id.predict_language(docs, language_id.fit_prototypes(docs))
    in_none = (F.length("text") >= LONG_ENOUGH) & (F.col("lang_score") < NO_LANGUAGE)
    lang = F.when((F.col("lang_score") >= SURE_OF_LANGUAGE) | F.col("lang").isNull(), F.col("lang_pred")).otherwise(F.col("lang"))
    return judged.where((F.col("lang_pred") != language_id.UNKNOWN) & ~in_none).withColumn("lang", lang).select(docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that resemble an earlier one; documents of which nothing is left go."""
    left = line_dedup.remove_repeated_lines(docs)
    return (left.where((F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
                .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8."""
    return near_duplicates.keep_one_per_group(docs, width=5, percent=80, cells=2).select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of benchmark items out of the documents."""
    return (decontamination.remove_benchmark_passages(docs, table(spark, tables_dir, "benchmark"))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat small sources up to twice, in an order that mixes all sources evenly."""
    return mixing.mix_sources(docs, most_passes=2.0)


STAGES = [
    ("identify languages", identify_languages),
    ("remove repeated lines", remove_repeated_lines),
    ("remove near duplicates", remove_near_duplicates),
    ("remove benchmark passages", remove_benchmark_passages),
    ("mix sources", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the training set."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
