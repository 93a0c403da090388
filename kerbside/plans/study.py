"""The time-and-motion study, from two CSV extracts to its stored reports."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.actions import run_concurrently
from kerbside.operators.observations import DEFAULT_TASK_TYPES, TaskTypes
from kerbside.plans.loads import get_report_table_name
from kerbside.plans.staging import stage_extract
from kerbside.reports import coverage, observations
from kerbside.sources.extracts import Extract
from kerbside.sources.tables import read_table
from kerbside.targets import Target
from kerbside.workspace import make_scratch_path

log = logging.getLogger(__name__)

REPORTS = (
    observations.talk_by_role,
    observations.topic_cooccurrence,
    observations.topic_transitions,
    observations.topics_within_activities,
    observations.parallel_activity_time,
    observations.conversation_episodes,
    coverage.conversation_depth_by_staffing,
)

_MAX_TYPES_IN_WARNING = 20


def run_study(
    records: Extract,
    shift_reports: Extract,
    target: Target,
    types: TaskTypes = DEFAULT_TASK_TYPES,
) -> DataFrame:
    """Store each of ``REPORTS`` as ``REPORT_<NAME>``, and return the talk of each role. The files are parsed once."""
    spark = target.spark
    data_dir = make_scratch_path(spark, "study")
    extracts = {"observations": records, "shift_reports": shift_reports}
    run_concurrently(
        spark,
        [
            partial(stage_extract, spark, feed, extract, data_dir)
            for feed, extract in extracts.items()
        ],
    )
    warn_on_missing_task_types(read_table(spark, data_dir, "observations"), types)

    def store(report) -> None:
        target.overwrite(
            get_report_table_name(report.__name__), report(spark, data_dir, types=types)
        )

    run_concurrently(spark, [partial(store, report) for report in REPORTS])
    return target.read(get_report_table_name(observations.talk_by_role.__name__))


def warn_on_missing_task_types(records: DataFrame, types: TaskTypes) -> None:
    """Say so if no record has one of the named task types, which would leave reports empty."""
    for name in (types.topic, types.activity):
        if records.filter(F.col("task_type") == name).isEmpty():
            counts = (
                records.groupBy("task_type")
                .count()
                .dropna()
                .orderBy(F.desc("count"), "task_type")
            )
            found = [row.task_type for row in counts.take(_MAX_TYPES_IN_WARNING)]
            log.warning(
                "no observation has the task type %r; the most common ones are %s",
                name,
                found,
            )
