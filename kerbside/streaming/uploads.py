"""A registry of uploaded files, deduplicated by content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.streaming.batches import start_foreach_batch_stream
from kerbside.targets import FolderTarget, MergedTable

# Content is identified by its length and SHA-256 digest, so the text itself is never shuffled or stored.
_CONTENT_KEYS = ("digest", "content_bytes", "feed")


def _aggregate_by_content(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy(*_CONTENT_KEYS).agg(
        F.expr("min_by(file_id, struct(received_at, file_id)) AS file_id"),
        F.min("received_at").alias("received_at"),
        F.sum("upload_count").alias("upload_count"),
    )


UPLOAD_REGISTRY = MergedTable("UPLOAD_REGISTER", _aggregate_by_content)


def start_upload_register(
    files: DataFrame, target: FolderTarget, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that records the earliest upload and the upload count per feed and content."""
    uploads = files.selectExpr(
        "sha2(content, 256) AS digest",
        "bigint(octet_length(content)) AS content_bytes",
        "feed",
        "file_id",
        "received_at",
        "1L AS upload_count",
    )
    return start_foreach_batch_stream(
        uploads, target, "upload-register", UPLOAD_REGISTRY.merge, interval
    )


def upload_register(target: FolderTarget) -> DataFrame:
    """Return the current state of the upload registry."""
    return UPLOAD_REGISTRY.read(target).select(
        "file_id", "feed", "received_at", "upload_count", "content_bytes"
    )
