"""Corpus jobs over a folder of tables: each takes a session and the folder and returns one result."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_duplicates,
    passages,
    pseudonyms,
    quality_rules,
    toxicity,
    url_filter,
    warc,
)
from ledgerline.llm.frames import held_out, small, table
from ledgerline.llm.url_filter import Rule
from ledgerline.session import work_dir

# Which sections of known sites are wanted.
URL_RULES = (Rule("allow", "org"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"),
             Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training order, small sources repeated up to four times."""
    return mixing.mix_sources(table(spark, tables_dir, "documents"), most_passes=4.0)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble an earlier line of the corpus."""
    return line_dedup.remove_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Every document with personal numbers, dates and addresses replaced by pseudonyms.

    Without a ``key`` a new random one is used and forgotten, so the values can't be restored.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key or secrets.token_bytes(32))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back and list what they hold."""
    archives = warc.write_archives(table(spark, tables_dir, "pages"), work_dir(spark, "warc"))
    page = lambda c: F.expr(f"cast(substring({c}, {len(warc.RECORD_ID) + 1}) as bigint)")
    return warc.read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"), "intact")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page, its URL's host and path, the rule that fits and whether it is wanted."""
    return url_filter.judge_urls(table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled ones outside the held-out fifth."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    is_out = held_out(F.col("doc_id"), 5, 0)
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    # Labels are a few bytes each; unless there are millions, they go to the texts and no text is shuffled.
    labelled = docs.where(~is_out).join(small(labels, labels.count()), "doc_id")
    scored = toxicity.score_toxicity(docs, labelled.select("text", "label"))
    return scored.select("doc_id", is_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    m = F.col("measures")
    failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    judged = quality_rules.judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select(
        "doc_id", m["n_words"].alias("n_words"), m["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
        m["n_dup_lines"].alias("n_dup_lines"), m["n_repeat_words"].alias("n_repeat_words"),
        failed.alias("base_failed"), (~failed & (F.size("failed") == 0)).alias("kept"), F.col("failed").alias("failed_rules"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: three-word shingles, Jaccard similarity 0.9."""
    return near_duplicates.near_duplicate_groups(table(spark, tables_dir, "documents"), width=3, percent=90)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how many of its words lie in passages of benchmark items, and of which."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0), lambda n, s: n + s["last"] - s["first"] + 1)
    digest = lambda items: F.sha2(F.array_join(items, ","), 256)
    counted = docs.select("doc_id", decontamination.count_words(F.col("text")).alias("n_words"))
    found = hits.select("doc_id", n_hit.cast("bigint").alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        digest(F.col("items")).alias("items_sha256"))
    return (counted.join(found, "doc_id", "left")
                   .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                           F.coalesce("n_items", F.lit(0)).alias("n_items"),
                           F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
                           F.col("n_hit").isNotNull().alias("contaminated")))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from documents outside the held-out third."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    is_out = held_out(F.col("doc_id"), 3, 1)
    judged = language_id.predict_language(docs.select("doc_id", "text"), language_id.fit_prototypes(docs.where(~is_out)))
    return judged.select("doc_id", is_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its words, those in passages of 35 words that occur elsewhere too, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    n_kept = F.when(F.col("kept") != "", F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1).otherwise(0)
    return (passages.remove_repeated_passages(docs, width=35).select("doc_id", "n_removed", kept.alias("kept"))
                    .select("doc_id", (n_kept + F.col("n_removed")).alias("n_words"), "n_removed",
                            F.sha2("kept", 256).alias("kept_sha256")))
