"""Staging: append deliveries as received to the raw tables in the data directory, which checks and reports read."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.files import FileSystem
from kerbside.operators.columns import union_all
from kerbside.sources.extracts import Extract
from kerbside.sources.layouts import STAGED_FEEDS, Layout
from kerbside.sources.tables import table_path

log = logging.getLogger(__name__)


def read_delivery(spark: SparkSession, feed: str, extract: Extract) -> DataFrame:
    """Read an extract and conform it to the raw table schema. ``received_at`` defaults to file modification time."""
    df = union_all(
        map(_with_received_at, extract.read_scans(spark, STAGED_FEEDS[feed]))
    )
    unnamed_columns = [f"_c{position}" for position in range(len(df.columns))]
    return _conform_to_schema(df.drop(*unnamed_columns), STAGED_FEEDS[feed])


def stage_extract(
    spark: SparkSession, feed: str, extract: Extract, data_dir: str
) -> None:
    """Append an extract's records to its feed's raw table."""
    delivery_df = read_delivery(spark, feed, extract)
    undeclared_columns = [
        name for name in delivery_df.columns if name not in STAGED_FEEDS[feed]
    ]
    if undeclared_columns:
        log.warning(
            "to see the undeclared columns %s in reports, set spark.sql.parquet.mergeSchema",
            undeclared_columns,
        )
    delivery_df.write.mode("append").parquet(table_path(data_dir, feed))
    log.info("added %s to the raw table %s", extract.path, feed)


def stage_uploads(spark: SparkSession, feed: str, path: str, data_dir: str) -> None:
    """Append unparsed files to the raw uploads table.

    ``file_id`` is a hash of the feed, path and modification time, so files that are already staged are skipped.
    """
    output_path = table_path(data_dir, "extract_files")
    uploads_df = spark.read.load(path, format="binaryFile").select(
        F.xxhash64(F.lit(feed), "path", "modificationTime").alias("file_id"),
        F.lit(feed).alias("feed"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
        _to_local_time(F.col("modificationTime")).alias("received_at"),
    )
    if FileSystem(spark, output_path).exists(output_path):
        uploads_df = uploads_df.join(
            spark.read.schema("file_id bigint").parquet(output_path),
            "file_id",
            "left_anti",
        )
    uploads_df.write.mode("append").parquet(output_path)
    log.info("added the new files in %s to the uploads of %s", path, feed)


def _with_received_at(scan: DataFrame) -> DataFrame:
    if "received_at" in scan.columns:
        return scan
    return scan.withColumn(
        "received_at",
        _to_local_time(scan.metadataColumn("_metadata")["file_modification_time"]),
    )


def _conform_to_schema(df: DataFrame, layout: Layout) -> DataFrame:
    """Cast declared columns and add missing ones as null, so they are consistent across a raw table's files."""
    return df.withColumns(
        {
            name: (F.col(name) if name in df.columns else F.lit(None)).cast(data_type)
            for name, data_type in layout.items()
        }
    )


def _to_local_time(timestamp: Column) -> Column:
    """Truncate a timestamp to seconds and convert it to ``timestamp_ntz`` in the session time zone."""
    return F.date_trunc("second", timestamp).cast("timestamp_ntz")
