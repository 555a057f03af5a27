"""Queries that apply each corpus operator to a full table in a directory of Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    exact_dedup,
    licenses,
    line_dedup,
    main_text,
    packing,
    periodic_runs,
    quality,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from larder.sources.scratch import new_scratch_path
from larder.sources.tables import read_table

EOS_TOKEN_ID = 2


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents and return line counts and a hash of each result."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages)


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each document contains a benchmark passage."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate passages and return word counts and a hash of each document's remaining words."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return substring_dedup.drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", _digest_of_words().alias("kept_sha256")
    )


def quality_assessments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality counts and whether it passes its language and source rules."""
    return quality.assess_quality(read_table(spark, sf_dir, "documents"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document declares and the terms of its governing license."""
    return licenses.scan_licenses(read_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels ``held_out`` from training."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, labels.filter(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, sf_dir, "documents"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 2,048 token ids, keeping near-duplicates apart."""
    return packing.pack_sequences(read_table(spark, sf_dir, "documents"), EOS_TOKEN_ID)


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, then read them back to report offsets and checksums."""
    path = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        read_table(spark, sf_dir, "documents"), path, EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, path, as_bytes=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's case-insensitive duplicate group, marking the largest id as kept."""
    groups = exact_dedup.exact_duplicate_groups(
        read_table(spark, sf_dir, "documents"), "largest"
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2("normalised", 256).alias("text_sha256"),
    )


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its run with the most repetitions, and hashes.

    Ties go to the first run. The run's columns are null if the document has no runs.
    """

    def max_by_exponent(best: Column, run: Column) -> Column:
        repeats_more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(repeats_more, run).otherwise(best)

    def format_run(run: Column) -> Column:
        return F.format_string("%d,%d,%d\n", run["start"], run["length"], run["period"])

    collapsed = periodic_runs.collapse_periodic_runs(docs.select("doc_id", "text"))
    return collapsed.withColumn(
        "best", F.reduce("runs", F.get("runs", 0), max_by_exponent)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", format_run), ""), 256).alias(
            "runs_sha256"
        ),
        _digest_of_words().alias("collapsed_sha256"),
    )


def _digest_of_words() -> Column:
    """Return the SHA-256 of the words in ``text``, joined by single spaces."""
    return F.sha2(F.trim(F.regexp_replace("text", r"\s{2,}|[\t-\r]", " ")), 256)
