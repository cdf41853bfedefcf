"""Streaming reads of ledger tables from folders where new Parquet files land."""

from pyspark.sql import DataFrame, SparkSession

from stopledger.schema import TABLE_SCHEMAS


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name`` from ``folder`` with its declared schema.

    ``folder`` is where the table's files land; ``file_pattern`` narrows it to matching file
    names when several tables share a folder.  Files are taken oldest first, at most
    ``max_files_per_trigger`` per micro-batch.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
