"""Value scoring for observed conversations.

The service wants more conversations without reducing their value, but most conversations are never rated. The score
is a weighted mean of five components in [0, 1], scaled to 100. The default weights are heuristic; where ratings are
available, :mod:`kerbside.models.gauge_weights` fits weights to them.

depth        duration; three minutes scores 0.5
breadth      number of topics; two topics score 0.5
specificity  rarity of the rarest primary topic relative to the most common one
tone         sentiment, based on positive and negative word counts in the notes
setting      mean rating of the shifts that ran at the same site in the same hour

Null components, such as tone when there are no notes, are excluded from the mean rather than treated as zero.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.names import normalize_label
from kerbside.functions.tasks import primary_task
from kerbside.functions.times import HOUR, MINUTE, as_timestamp, period_start
from kerbside.operators.intervals import with_periods
from kerbside.operators.joins import lookup_join, salted_join
from kerbside.operators.observations import (
    IS_TOPIC,
    DEFAULT_TASK_TYPES,
    TaskTypes,
    get_current_observations,
    read_observations,
    filter_valid_times,
    forward_fill_location,
)
from kerbside.operators.shifts import get_latest_forms, filter_valid_shifts
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize

WEIGHTS = {
    "depth": 0.35,
    "breadth": 0.15,
    "specificity": 0.25,
    "tone": 0.1,
    "setting": 0.15,
}

# Sentiment keywords that observers use to note whether a conversation went well or badly.
POSITIVE_WORDS = (
    "better calm done glad good grateful happy helped ok relieved thanks".split()
)
NEGATIVE_WORDS = (
    "angry distressed interrupted late refused rushed tense upset urgent worse".split()
)

_DEPTH_HALF_SATURATION = 3 * MINUTE
_BREADTH_HALF_SATURATION = 2


def topic_tags(observations: DataFrame) -> DataFrame:
    """Return the current topic records with ``site``, ``topic``, ``theme`` and sentiment word counts from the notes."""
    records = filter_valid_times(
        get_current_observations(observations, ["location", "task_type", "notes"])
    ).select(
        "observer",
        "start_at",
        "end_at",
        normalize_label("location").alias("location"),
        F.when(F.expr(IS_TOPIC), normalize_label("task")).alias("topic"),
        _count_mentions(POSITIVE_WORDS).alias("hopeful"),
        _count_mentions(NEGATIVE_WORDS).alias("troubled"),
    )
    return (
        forward_fill_location(materialize(records, "current-observations"))
        .filter("topic IS NOT NULL AND observer IS NOT NULL AND end_at >= start_at")
        .withColumn("theme", normalize_label(primary_task("topic")))
        .withColumnRenamed("location", "site")
    )


def conversations(tags: DataFrame) -> DataFrame:
    """Aggregate tags by observer, site and time interval to compute ``topic_count``, ``specificity`` and ``tone``."""
    theme_counts = tags.filter("theme IS NOT NULL").groupBy("theme").count()
    rarity = theme_counts.select(
        "theme",
        (1 - F.col("count") / theme_counts.agg(F.max("count")).scalar()).alias(
            "rarity"
        ),
    )
    rarity = materialize(rarity, "theme-rarity")
    return (
        lookup_join(tags, rarity, ["theme"], "left")
        .groupBy("observer", "site", "start_at", "end_at")
        .agg(
            F.count_distinct("topic").alias("topic_count"),
            F.max("rarity").alias("specificity"),
            F.expr("(sum(hopeful) + 1) / (sum(hopeful) + sum(troubled) + 2) AS tone"),
        )
    )


def compute_hourly_ratings(reports: DataFrame) -> DataFrame:
    """Compute the mean ``shift_rating`` per ``site`` and ``hour``, using the latest version of each form."""
    shifts = filter_valid_shifts(get_latest_forms(reports.drop("comments"))).filter(
        "shift_rating BETWEEN 1 AND 5"
    )
    shift_hours = with_periods(
        shifts.withColumn("site", normalize_label("site")), HOUR, "hour"
    )
    return shift_hours.groupBy("site", "hour").agg(
        F.avg("shift_rating").alias("shift_rating")
    )


def conversation_value_gauge(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = WEIGHTS,
    types: TaskTypes = DEFAULT_TASK_TYPES,
) -> DataFrame:
    """Score each observed conversation from 0 to 100 and return the score with its components."""
    tags = materialize(
        topic_tags(read_observations(spark, data_dir, types)), "topic-tags"
    )
    hour = period_start("start_at", HOUR).alias("hour")
    with_shift_ratings = salted_join(
        conversations(tags).select("*", hour),
        compute_hourly_ratings(read_table(spark, data_dir, "shift_reports")),
        ["site", "hour"],
        "left",
        work=tags.select("site", hour, F.lit(1).alias("weight")),
    )
    components = with_shift_ratings.withColumn(
        "started_at", as_timestamp("start_at")
    ).selectExpr(
        "observer",
        "site",
        "started_at",
        "end_at - start_at AS length_sec",
        "topic_count",
        f"(end_at - start_at) / (end_at - start_at + {_DEPTH_HALF_SATURATION}) AS depth",
        f"topic_count / (topic_count + {_BREADTH_HALF_SATURATION}) AS breadth",
        "specificity",
        "tone",
        "(shift_rating - 1) / 4 AS setting",
    )
    return components.withColumn("value_score", value_score(weights))


def value_score(weights: Mapping[str, float]) -> Column:
    """Return the weighted mean of the non-null components on a scale of 0 to 100."""
    weighted_sum = " + ".join(
        f"coalesce({component}, 0) * {weight}D" for component, weight in weights.items()
    )
    total_weight = " + ".join(
        f"if({component} IS NULL, 0, {weight}D)"
        for component, weight in weights.items()
    )
    return F.expr(f"100 * try_divide({weighted_sum}, {total_weight})")


def _count_mentions(words: Sequence[str]) -> Column:
    return F.regexp_count("notes", F.lit(rf"(?i)\b(?:{'|'.join(words)})\b"))
