"""Helpers for running NumPy code in Spark tasks on size-limited Arrow batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import kerbside
from kerbside.files import FileSystem
from kerbside.llm.arrays import find_run_starts
from kerbside.workspace import make_scratch_path

Batches = Iterator[pa.RecordBatch]

# With Spark's default limit, a batch of long texts can leave too little memory to process it.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, and set an Arrow batch size limit if none is set."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if spark.sparkContext not in _contexts_with_package:
        path = f"{make_scratch_path(spark, 'package')}/kerbside-{uuid.uuid4().hex}.zip"
        FileSystem(spark, path).publish_bytes(path, _zip_package())
        spark.sparkContext.addPyFile(path)
        _contexts_with_package.add(spark.sparkContext)


def _zip_package() -> bytes:
    package_dir = Path(kerbside.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Batches:
    """Split batches into slices with at most ``max_bytes`` in ``column``, not counting each slice's last value."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = find_run_starts((np.cumsum(lengths) - lengths) // max_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Batches:
    """Rebatch input sorted by ``key`` into batches of about ``rows`` rows, never splitting a key across batches.

    Batch boundaries depend only on the keys, so they are deterministic across task retries.
    """
    pending, rows_emitted = None, 0
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        group_starts = find_run_starts(pending[key].to_numpy())
        boundaries = group_starts[
            find_run_starts((rows_emitted + group_starts) // rows)
        ].tolist() or [0]
        for start, end in zip(boundaries, boundaries[1:]):
            yield pending.slice(start, end - start)
        pending = pending.slice(boundaries[-1])
        rows_emitted = rows_emitted + boundaries[-1]
    if pending is not None and pending.num_rows:
        yield pending
