"""Access to the data directory, which holds one raw Parquet table per extract for all checks and reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the raw table ``name``, which is a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, such as column names, using Arrow to avoid Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names=schema.names), schema
    )
