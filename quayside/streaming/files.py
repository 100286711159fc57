"""Following a folder of Parquet files as a resumable stream."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, source: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def follow_batches(
    spark: SparkSession,
    source: str,
    schema: str,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Call ``handle(batch, batch_id)`` for every batch of new files under ``source``, then stop.

    Running again resumes from ``checkpoint``. A batch that was stopped midway
    comes again with the same rows and the same id, so ``handle`` must write
    over what it wrote before. Batch ids count up from zero without gaps.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = _fs_path(spark, source)
    if fs.isDirectory(path):
        stream = reader.parquet(source)
    else:
        # A table stored as one file: watch its folder for that file name only.
        stream = reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def follow_files(
    spark: SparkSession,
    source: str,
    schema: str,
    out_dir: str,
    step: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply ``step`` to every batch of new files under ``source``, then stop.

    Each result is written to ``out_dir/updates`` in a folder named by the
    batch id, replacing it on replay. Running again resumes from the
    checkpoint in ``out_dir`` and only processes new files.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        step(batch).write.mode("overwrite").parquet(f"{out_dir}/updates/batch={batch_id:012d}")

    follow_batches(spark, source, schema, f"{out_dir}/checkpoint", write_batch, max_files_per_trigger)
