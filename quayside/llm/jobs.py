"""Corpus jobs: each takes a Spark session and the folder of landed tables.

Tables read: ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.article_text import extract_articles
from quayside.llm.benchmark_leaks import find_leaks
from quayside.llm.license_scan import scan_licenses
from quayside.llm.line_spread import remove_widespread_lines
from quayside.llm.phrase_mining import mine_phrases
from quayside.llm.quality_trees import score_quality
from quayside.llm.quality_votes import judge_quality
from quayside.llm.repeated_passages import remove_repeated_passages
from quayside.llm.shingle_join import similar_documents
from quayside.llm.simhash_groups import near_duplicate_groups
from quayside.llm.source_divergence import audit_sources
from quayside.llm.source_mix import mix_sources
from quayside.llm.web_archive import read_archives, write_archives
from quayside.sources.store import shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def license_job(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in each document."""
    return scan_licenses(read_table(spark, root, "documents"))


def line_spread_job(spark: SparkSession, root: str) -> DataFrame:
    """Document texts without lines that recur on many sites."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return remove_widespread_lines(docs).select("doc_id", "n_lines_removed", "text")


def quality_votes_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict on each document from weak rules."""
    return judge_quality(read_table(spark, root, "documents"))


def repeated_passages_job(spark: SparkSession, root: str) -> DataFrame:
    """Words removed from each document because an earlier one has the passage, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words the training mix takes from each document."""
    return mix_sources(read_table(spark, root, "documents"))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def quality_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document from a model fitted on the labels."""
    return score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def benchmark_leaks_job(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def article_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return extract_articles(read_table(spark, root, "pages"))


def web_archive_job(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in a new folder, then list the records as read back."""
    path = f"{shared_dir(spark)}/archive-{uuid.uuid4().hex}"
    write_archives(read_table(spark, root, "pages"), path)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def phrases_job(spark: SparkSession, root: str) -> DataFrame:
    """Phrases of each language whose words mostly occur together."""
    return mine_phrases(read_table(spark, root, "documents"))


def similar_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their word shingles."""
    return similar_documents(read_table(spark, root, "documents"))


def source_divergence_job(spark: SparkSession, root: str) -> DataFrame:
    """How far the vocabularies of sources lie apart, and the terms each source overuses."""
    return audit_sources(read_table(spark, root, "documents"))
