"""Fit the conversation gauge weights to staff and patient ratings."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import as_timestamp
from kerbside.operators.observations import (
    DEFAULT_TASK_TYPES,
    TaskTypes,
    filter_valid_times,
)
from kerbside.operators.versions import get_latest_records
from kerbside.reports.gauge import WEIGHTS, conversation_value_gauge, value_score
from kerbside.sources.tables import read_table, create_small_dataframe
from kerbside.workspace import materialize

_CONVERSATION_KEYS = ["observer", "started_at", "length_sec"]
_REPORT_SCHEMA = """part string, stated_weight double, fitted_weight double,
    held_out_count bigint, stated_correlation double, fitted_correlation double"""


def compute_mean_ratings(ratings: DataFrame) -> DataFrame:
    """Return the mean ``rating`` per conversation, using each rating's latest version and excluding placeholders."""
    latest_ratings = get_latest_records(
        ratings.filter("rating_id IS NOT NULL"), ["rating_id"], ["received_at"]
    )
    return (
        filter_valid_times(latest_ratings.filter("rating BETWEEN 1 AND 5"))
        .groupBy(
            "observer",
            as_timestamp("start_at").alias("started_at"),
            F.expr("end_at - start_at AS length_sec"),
        )
        .agg(F.avg("rating").alias("rating"))
    )


def fit_weights(rated_df: DataFrame) -> Mapping[str, float]:
    """Regress ``rating`` on the gauge components by least squares, and return the coefficients normalized to sum to 1.

    Covariances are computed in a single aggregation over pairwise-complete rows. Negative coefficients are clipped to
    zero. If no coefficient is positive, the default ``WEIGHTS`` are returned.
    """
    covariances = [
        F.covar_pop(component, other)
        for component in WEIGHTS
        for other in [*WEIGHTS, "rating"]
    ]
    cov_matrix = np.array(
        [value or 0.0 for value in rated_df.agg(*covariances).first()]
    ).reshape(len(WEIGHTS), -1)
    coefficients = np.linalg.lstsq(cov_matrix[:, :-1], cov_matrix[:, -1])[0].clip(0)
    return (
        dict(zip(WEIGHTS, (coefficients / coefficients.sum()).tolist()))
        if coefficients.any()
        else WEIGHTS
    )


def gauge_weights_from_ratings(
    spark: SparkSession, data_dir: str, types: TaskTypes = DEFAULT_TASK_TYPES
) -> DataFrame:
    """Return each gauge component's default and fitted weight, and each resulting score's correlation with the ratings.

    The weights are fitted on 80% of the rated conversations. The correlations are computed on the held-out 20%.
    """
    ratings = compute_mean_ratings(read_table(spark, data_dir, "conversation_ratings"))
    rated_df = materialize(
        conversation_value_gauge(spark, data_dir, types=types).join(
            ratings, _CONVERSATION_KEYS
        ),
        "rated",
    )
    is_held_out = F.pmod(F.xxhash64(*_CONVERSATION_KEYS), F.lit(5)) == 0
    fitted_weights = fit_weights(rated_df.filter(~is_held_out))
    correlations = [
        F.try_divide(
            F.covar_pop(score, "rating"), F.stddev_pop(score) * F.stddev_pop("rating")
        )
        for score in (value_score(WEIGHTS), value_score(fitted_weights))
    ]
    metrics = rated_df.filter(is_held_out).agg(F.count("*"), *correlations).first()
    return create_small_dataframe(
        spark,
        [(name, WEIGHTS[name], fitted_weights[name], *metrics) for name in WEIGHTS],
        _REPORT_SCHEMA,
    )
