"""Reports on time-and-motion observations: time spent by task and location, and conversation patterns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_match_key
from kerbside.functions.numbers import clean_duration
from kerbside.functions.tasks import primary_task, secondary_task, split_task_path
from kerbside.functions.times import MINUTE, as_timestamp
from kerbside.operators.intervals import concurrency, label_runs, overlap_totals
from kerbside.operators.joins import with_share
from kerbside.operators.observations import (
    IS_DELETED,
    IS_ACTIVITY,
    IS_TOPIC,
    DEFAULT_TASK_TYPES,
    TaskTypes,
    filter_live_observations,
    read_observations,
    filter_valid_times,
    forward_fill_location,
    with_start_seconds,
)
from kerbside.operators.ordered import with_next_row
from kerbside.operators.pairs import count_cooccurrences, count_cross_pairs


def _build_duration_aggregates(duration_col: Column | str) -> list[Column]:
    return [
        F.sum(duration_col).alias("total_sec"),
        F.avg(duration_col).alias("mean_sec"),
        F.max(duration_col).alias("max_sec"),
    ]


def _get_tagged_intervals(observations: DataFrame, topic_col: Column) -> DataFrame:
    """Return each observer's distinct conversation intervals with a sorted ``topics`` array.

    The array size is bounded by the number of distinct topics.
    """
    topic_records = filter_live_observations(
        observations.filter(f"{IS_TOPIC} AND task IS NOT NULL")
    )
    return topic_records.groupBy("observer", "start_at", "end_at").agg(
        F.sort_array(F.collect_set(topic_col)).alias("topics")
    )


def explode_task_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each task path into one row per level, including levels that have no column in the task table."""
    levels = F.posexplode_outer(split_task_path("task")).alias(
        "task_level", "task_name"
    )
    return read_observations(spark, data_dir).select("id", levels)


def observed_role_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of an observed role to its most frequent variant, ignoring case and whitespace.

    Roles are entered as free text, so without this mapping one role shows up as several in a chart.
    """
    spellings = (
        read_observations(spark, data_dir)
        .filter("observed IS NOT NULL")
        .groupBy("observed")
        .agg(F.count("*").alias("row_count"))
        .withColumn("role_key", normalize_match_key("observed"))
    )
    standard_spellings = spellings.groupBy("role_key").agg(
        F.expr("min_by(observed, struct(-row_count, observed)) AS standard_spelling")
    )
    return spellings.join(standard_spellings, "role_key").select(
        "observed", "row_count", "role_key", "standard_spelling"
    )


def task_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate durations by primary task, secondary task and deletion flag.

    An interval is counted under each of its topics.
    """
    return (
        read_observations(spark, data_dir)
        .groupBy(
            primary_task("task").alias("primary_task"),
            secondary_task("task").alias("secondary_task"),
            F.expr(IS_DELETED).alias("deleted"),
        )
        .agg(
            F.count("*").alias("row_count"),
            *_build_duration_aggregates(clean_duration("duration_sec")),
        )
    )


def interaction_time_by_place_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate durations by location and start hour. An interval with multiple tags is counted once."""
    intervals = (
        filter_valid_times(read_observations(spark, data_dir))
        .groupBy("start_at", "end_at", "observer")
        .agg(
            F.max(clean_duration("duration_sec")).alias("seconds"),
            F.min("location").alias("location"),
        )
        .filter("seconds IS NOT NULL")
    )
    return intervals.groupBy(
        "location", F.hour(as_timestamp("start_at")).alias("start_hour")
    ).agg(F.count("*").alias("interval_count"), *_build_duration_aggregates("seconds"))


def fill_observation_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing locations from the same observer's records in the previous six hours.

    Many observers record the site only once, in a memo. ``location_source`` distinguishes recorded locations from
    filled ones. A filled value is never used to fill later rows.
    """
    observations = with_start_seconds(read_observations(spark, data_dir)).select(
        "id", "observer", "start_at", "location"
    )
    started_at = as_timestamp("start_at").alias("started_at")
    return forward_fill_location(observations).select(
        "id", "observer", started_at, "location", "location_source"
    )


def conversation_episodes(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Merge each observer's overlapping or adjacent records into episodes, with duration, record and topic counts.

    An episode may span midnight and multiple sites. Deleted records and those without a positive duration are excluded.
    """
    records = (
        filter_live_observations(read_observations(spark, data_dir, types))
        .filter("end_at > start_at")
        .selectExpr(
            "observer",
            "start_at",
            "end_at",
            "id",
            f"if({IS_TOPIC}, task, null) AS topic",
        )
    )
    episodes = (
        label_runs(records, "observer")
        .groupBy("observer", "run_start")
        .agg(
            F.max("end_at").alias("run_end"),
            F.count_distinct("id").alias("record_count"),
            F.count_distinct("topic").alias("topic_count"),
        )
    )
    return episodes.select(
        "observer",
        as_timestamp("run_start").alias("episode_start"),
        as_timestamp("run_end").alias("episode_end"),
        F.expr("run_end - run_start AS length_sec"),
        "record_count",
        "topic_count",
    )


def topic_cooccurrence(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Count topic pairs tagged on the same conversation interval and compute their Jaccard similarity.

    An interval is keyed by observer, start and end. A topic is the full task path.
    """
    intervals = _get_tagged_intervals(
        read_observations(spark, data_dir, types), F.col("task")
    )
    return count_cooccurrences(intervals, "topics").selectExpr(
        "a AS topic_a",
        "b AS topic_b",
        "pair_count AS shared_intervals",
        "pair_count / (a_count + b_count - pair_count) AS jaccard",
    )


def topic_transitions(
    spark: SparkSession,
    data_dir: str,
    max_pause: int = 5 * MINUTE,
    types: TaskTypes = DEFAULT_TASK_TYPES,
) -> DataFrame:
    """Count primary topic transitions between an observer's consecutive intervals at most ``max_pause`` seconds apart.

    Each topic in an interval is paired with each topic in the next, including self-transitions. ``share`` is the
    fraction of all transitions with the same ``from_topic``.
    """
    intervals = _get_tagged_intervals(
        read_observations(spark, data_dir, types), primary_task("task")
    )
    transitions = (
        with_next_row(intervals, "observer", ["start_at", "end_at"])
        .filter(F.col("successor.start_at") <= F.col("end_at") + max_pause)
        .selectExpr("topics AS from_topic", "successor.topics AS to_topic")
    )
    counts = count_cross_pairs(transitions, "from_topic", "to_topic").withColumnRenamed(
        "pair_count", "transition_count"
    )
    return with_share(counts, "transition_count", ["from_topic"])


def topics_within_activities(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Compute the number of overlaps and total overlap seconds for each timed activity and primary topic.

    Activities can be nested, so one conversation interval can count under several. Overlaps are matched per observer.
    """
    observations = read_observations(spark, data_dir, types)
    records = filter_live_observations(
        observations.filter(f"({IS_ACTIVITY} OR {IS_TOPIC}) AND task IS NOT NULL")
    )
    is_activity = F.expr(IS_ACTIVITY)
    subject = F.when(is_activity, F.col("task")).otherwise(primary_task("task"))
    intervals = records.filter("end_at > start_at").select(
        "observer",
        "start_at",
        "end_at",
        is_activity.alias("is_activity"),
        subject.alias("subject"),
    )
    overlaps = overlap_totals(
        intervals.distinct(), "observer", "is_activity", "subject"
    )
    return overlaps.withColumnsRenamed(
        {"left_label": "activity", "right_label": "topic"}
    )


def parallel_activity_time(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Compute each observer's active time, time spent on concurrent activities and peak concurrency."""
    activity_records = filter_live_observations(
        read_observations(spark, data_dir, types).filter(IS_ACTIVITY)
    ).filter("end_at > start_at")
    activities = activity_records.select(
        "observer", "start_at", "end_at", "task"
    ).distinct()
    return concurrency(activities, "observer").withColumnRenamed(
        "interval_count", "activity_count"
    )


def talk_by_role(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Sum each role's seconds of conversation inside and outside timed activities, and of activity alone.

    Time covered by overlapping records is counted once per observer and role. Role spellings are normalised.
    """
    records = filter_live_observations(
        read_observations(spark, data_dir, types).filter(f"{IS_TOPIC} OR {IS_ACTIVITY}")
    )
    kind = F.explode(
        F.array(F.expr(f"if({IS_TOPIC}, 'talk', 'activity')"), F.lit("either"))
    )
    keyed_intervals = (
        records.filter("end_at > start_at")
        .select(
            "observer",
            normalize_match_key("observed").alias("role"),
            kind.alias("kind"),
            "start_at",
            "end_at",
        )
        .select(
            F.struct("observer", "role", "kind").alias("track"), "start_at", "end_at"
        )
    )
    talk_sec, activity_sec, either_sec = (
        f"sum(if(kind = '{name}', busy_sec, 0))"
        for name in ("talk", "activity", "either")
    )
    return (
        concurrency(keyed_intervals, "track")
        .select("track.*", "busy_sec")
        .groupBy("role")
        .agg(
            F.expr("count_if(kind = 'either') AS observer_count"),
            F.expr(f"{talk_sec} + {activity_sec} - {either_sec} AS structured_sec"),
            F.expr(f"{either_sec} - {activity_sec} AS unstructured_sec"),
            F.expr(f"{either_sec} - {talk_sec} AS activity_only_sec"),
        )
    )
