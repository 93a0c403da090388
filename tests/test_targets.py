"""Tests for folder and database targets and the shared checkpoint directory. The database is embedded in the test JVM."""

import uuid
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from kerbside import workspace
from kerbside.plans.loads import write_table
from kerbside.targets import MergedTable
from tests.support import collect_sorted_rows


@pytest.fixture(params=["target", "database"])
def either(request):
    return request.getfixturevalue(request.param)


def make_failing_df(spark):
    return spark.range(8, numPartitions=4).selectExpr(
        "if(id = 7, raise_error('task failed'), id) AS id"
    )


def test_failed_overwrite_preserves_existing_folder_table(spark, target):
    target.overwrite("T", spark.range(1))
    with pytest.raises(Exception, match="task failed"):
        target.overwrite("T", make_failing_df(spark))
    assert collect_sorted_rows(target.read("T")) == [(0,)]


def test_folder_table_supports_self_overwrite(spark, target):
    target.overwrite("T", spark.range(1))
    for _ in range(5):
        target.overwrite("T", target.read("T").selectExpr("id + 1 AS id"))
    assert (
        collect_sorted_rows(target.read("T"))
        == collect_sorted_rows(spark.read.parquet(*target.paths("T")))
        == [(5,)]
    )


def test_append_raises_on_schema_mismatch(spark, target):
    target.append("T", spark.range(1))
    with pytest.raises(ValueError, match="struct<id:bigint>"):
        target.append("T", spark.range(1).selectExpr("string(id) AS id"))


def test_batch_append_is_idempotent_and_detects_checkpoint_loss(spark, target):
    for batch_id in (0, 0, 1, 1):
        target.append("T", spark.range(1), batch_id)
    assert target.count("T") == 2
    with pytest.raises(RuntimeError, match="lost its saved progress"):
        target.append("T", spark.range(1), 0)


def test_merge_writes_only_incoming_batch_until_compaction(spark, target):
    table = MergedTable("T", lambda df: df.groupBy("id").agg(F.sum("n").alias("n")))
    table.merge(target, spark.range(1000).selectExpr("id", "1L AS n"))
    files_before = set(target.read("T").inputFiles())
    table.merge(target, spark.range(30).selectExpr("id % 3 * 500 AS id", "1L AS n"))
    files_after = set(target.read("T").inputFiles())
    assert (
        files_before < files_after
        and spark.read.parquet(target.paths("T")[-1]).count() == 3
    )
    assert target.superseded_files("T") == []

    merged_rows = collect_sorted_rows(table.read(target))
    assert [row for row in merged_rows if row[1] > 1] == [
        (0, 11),
        (500, 11),
        (1000, 10),
    ]
    table.compact(target)
    assert collect_sorted_rows(target.read("T")) == merged_rows and len(
        target.superseded_files("T")
    ) == len(files_after)


@pytest.mark.parametrize("sort_by", [[], ["id"]])
def test_compaction_preserves_rows_and_last_batch_id(spark, target, sort_by):
    for batch_id in range(3):
        target.append("T", spark.range(2, numPartitions=2), batch_id)
    target.compact("T", sort_by)
    target.append("T", spark.range(2), batch=2)
    assert collect_sorted_rows(target.read("T")) == [(0,)] * 3 + [(1,)] * 3
    assert len(target.read("T").inputFiles()) == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
