"""Jobs that write a transformed copy of a single raw table."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.files import FileSystem
from kerbside.functions.times import (
    OBSERVATION_TIME,
    as_timestamp,
    is_quarter,
    month_label,
    parse_timestamp,
)
from kerbside.operators.families import get_metric_family, find_sparse_metrics
from kerbside.operators.observations import with_start_seconds
from kerbside.operators.profiling import profile_completeness
from kerbside.operators.versions import get_latest_records
from kerbside.sources.tables import read_table, create_small_dataframe
from kerbside.targets import Target, scratch_target
from kerbside.workspace import make_scratch_path

log = logging.getLogger(__name__)

PRUNED_PATIENTS = "PATIENT_PRUNED"
STATUS_HISTORY = "PATIENT_STATUS_HISTORY"

UNKNOWN_MONTH = "unknown"

_STATUS_COLUMNS = ("activestatus", "smokingstatus")


def export_observation_folders(
    spark: SparkSession, data_dir: str, export_path: str | None = None
) -> DataFrame:
    """Export all observations as plain Parquet partitioned by start month, and return statistics for each month.

    The rebalance hint evens out file sizes by coalescing small partitions and splitting large ones.
    """
    path = (export_path or make_scratch_path(spark, "observation-export")).rstrip("/")
    start_month = F.coalesce(
        month_label(parse_timestamp("start_time", OBSERVATION_TIME)),
        F.lit(UNKNOWN_MONTH),
    )
    observations_df = read_table(spark, data_dir, "observations").withColumn(
        "start_month", start_month
    )
    _replace_export(
        observations_df.hint("rebalance", "start_month"), path, "start_month"
    )
    return (
        with_start_seconds(spark.read.schema(observations_df.schema).parquet(path))
        .groupBy("start_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("id_count"),
            as_timestamp(F.min("start_at")).alias("first_start"),
            as_timestamp(F.max("start_at")).alias("last_start"),
        )
    )


def _replace_export(df: DataFrame, path: str, partition_col: str) -> None:
    """Stage the export, then swap it in and keep the old one as a backup. A failed write leaves ``path`` intact."""
    fs = FileSystem(df.sparkSession, path)
    run_id = uuid.uuid4().hex
    if set(fs.glob(f"{path}/[^_.]*")) - set(fs.glob(f"{path}/{partition_col}=*")):
        raise FileExistsError(f"{path} holds something other than an earlier export")
    df.write.parquet(f"{path}.draft-{run_id}", partitionBy=partition_col)
    if fs.exists(path):
        fs.publish(path, f"{path}.replaced-{run_id}")
        log.info("the earlier export is kept as %s.replaced-%s", path, run_id)
    fs.publish(f"{path}.draft-{run_id}", path)


def read_month(spark: SparkSession, export_path: str, month: str) -> DataFrame:
    """Read the exported observations for one month, such as ``2024-02``. Partition pruning skips other months."""
    return spark.read.parquet(export_path).filter(F.col("start_month") == month)


def prune_sparse_columns(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Write the patient table without its sparse metric columns, and return a report covering every column."""
    target = target or scratch_target(spark, "pruned-patients")
    patients_df = read_table(spark, data_dir, "patients")
    non_null_counts = dict(
        profile_completeness(patients_df).select("column_name", "non_null").collect()
    )
    sparse_cols = find_sparse_metrics(non_null_counts)
    for column in sparse_cols:
        log.info("dropping %s, which has %d values", column, non_null_counts[column])
    target.overwrite(PRUNED_PATIENTS, patients_df.drop(*sparse_cols))
    report_rows = [
        (name, count, get_metric_family(name) is not None, name not in sparse_cols)
        for name, count in non_null_counts.items()
    ]
    return create_small_dataframe(
        spark,
        report_rows,
        "column_name string, non_null bigint, is_metric boolean, kept boolean",
    )


def build_status_history(patients_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each patient's active and smoking status across their recorded quarters.

    Records are first deduplicated by patient and quarter, so the number of quarters bounds each window partition.
    """
    valid_df = patients_df.filter("patientlinkid IS NOT NULL").filter(
        is_quarter("quartername")
    )
    precedence = ["patientid", "received_at", *_STATUS_COLUMNS]
    keys = ["patientlinkid", "quartername"]
    snapshots_df = get_latest_records(
        valid_df.select(*keys, *precedence), keys, precedence
    )

    patient_window = Window.partitionBy("patientlinkid").orderBy("quartername")
    full_window = patient_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    status = F.struct(*_STATUS_COLUMNS)
    changes_df = snapshots_df.withColumns(
        {
            "changed": ~status.eqNullSafe(F.lag(status).over(patient_window)),
            "position": F.row_number().over(patient_window),
            "beyond_last": F.count("*").over(full_window) + 1,
        }
    ).filter("changed")
    next_position = F.coalesce(F.lead("position").over(patient_window), "beyond_last")
    return changes_df.select(
        "patientlinkid",
        F.col("quartername").alias("valid_from"),
        F.lead("quartername").over(patient_window).alias("valid_to"),
        *_STATUS_COLUMNS,
        (next_position - F.col("position")).alias("quarter_count"),
    )


def patient_status_history(
    spark: SparkSession, data_dir: str, target: Target | None = None
) -> DataFrame:
    """Build and write the status history from quarterly snapshots. Each period is valid until the next one begins."""
    target = target or scratch_target(spark, "status-history")
    target.overwrite(
        STATUS_HISTORY, build_status_history(read_table(spark, data_dir, "patients"))
    )
    return target.read(STATUS_HISTORY)
