"""Training-corpus pipeline: from landed documents to a deduplicated, balanced mix.

Each stage takes ``(spark, docs, root)`` and returns the documents that go on.
Its result is written as Parquet before the next stage reads it, so a failed
run can resume from the last finished stage.

Every row is judged by its own text, so rows that share a ``doc_id`` don't
remove each other. Rows without a ``doc_id`` pass the stages that compare
documents; null texts count as empty. All columns of the input stay, whatever
their names. An empty table gives an empty result with the same columns.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.benchmark_leaks import without_leaks
from quayside.llm.jobs import read_table
from quayside.llm.line_spread import remove_widespread_lines
from quayside.llm.quality_trees import accepted
from quayside.llm.simhash_groups import one_per_group
from quayside.llm.source_mix import mixed_documents
from quayside.sources.store import shared_dir


def drop_poor_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return accepted(docs, read_table(spark, root, "labels"))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines that recur on many sites."""
    return remove_widespread_lines(docs, counted_as=None).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark item in them."""
    return without_leaks(docs, read_table(spark, root, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents in the mix, with the words taken from each (``taken``, repeats counted)."""
    return mixed_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_site_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs = read_table(spark, root, "documents")
    folder = f"{shared_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
