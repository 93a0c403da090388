"""Streaming source for Parquet landing directories. For CSV files, see ``Extract.read_stream``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.layouts import Layout


def read_file_stream(
    spark: SparkSession, path: str, layout: Layout, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from a directory or glob, using ``layout`` as the schema."""
    reader = spark.readStream.schema(
        ", ".join(f"{name} {data_type}" for name, data_type in layout.items())
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
