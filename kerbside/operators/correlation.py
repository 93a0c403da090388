"""Measures of association: Pearson and Spearman correlation, Cramer's V, and area under the ROC curve."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.names import quoted, text_literal
from kerbside.functions.numbers import finite
from kerbside.operators.columns import compute_once, unpivot_columns
from kerbside.operators.joins import with_totals
from kerbside.operators.ordered import with_running_totals
from kerbside.sources.tables import create_small_dataframe
from kerbside.workspace import materialize


def pearson_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson ``correlation`` and ``pair_count`` for each pair ``column_x < column_y``.

    Only rows where both values are finite are included. All coefficients are computed in one scan, and each task
    shuffles only one set of moments per pair. The correlation is null if either column is constant, which is detected
    from its minimum and maximum rather than a computed variance.
    """
    names = sorted(columns)
    value_pairs = (
        compute_once(df, {"_values": F.array(*map(finite, names))})
        .selectExpr("_values", "posexplode(_values) AS (first, x)")
        .filter("x IS NOT NULL")
        .selectExpr(
            "first",
            "x",
            f"posexplode(slice(_values, first + 2, {len(names)})) AS (skipped, y)",
        )
        .filter("y IS NOT NULL")
    )
    moments = value_pairs.groupBy("first", "skipped").agg(
        F.count("*").alias("pair_count"),
        F.expr("min(x) < max(x) AND min(y) < max(y) AS varies"),
        F.expr("try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS ratio"),
    )
    pairs = [
        (i, j - i - 1, x, y) for (i, x), (j, y) in combinations(enumerate(names), 2)
    ]
    pairs_df = create_small_dataframe(
        df.sparkSession,
        pairs,
        "first int, skipped int, column_x string, column_y string",
    )
    return pairs_df.join(moments, ["first", "skipped"], "left").selectExpr(
        "column_x",
        "column_y",
        "coalesce(pair_count, 0) AS pair_count",
        "if(varies, ratio, null) AS correlation",
    )


def spearman(df: DataFrame, measures: Sequence[str], outcome: str) -> DataFrame:
    """Compute the Spearman ``correlation`` of each ``measure`` with ``outcome``, and its non-null ``pair_count``.

    Instead of ranking individual rows, this counts rows per pair of values and derives each value's average rank
    from the cumulative counts.
    """
    value_pairs = unpivot_columns(
        df.withColumn("y", F.col(outcome)), ["y"], measures, "measure", "x"
    )
    joint_counts = materialize(
        value_pairs.dropna().groupBy("measure", "x", "y").count(), "joint-counts"
    )
    ranks = _centred_ranks(joint_counts)
    ranked = joint_counts
    for axis in ("x", "y"):
        axis_ranks = ranks.filter(F.col("axis") == axis).selectExpr(
            "measure", f"value AS {axis}", f"rank AS {axis}_rank"
        )
        ranked = ranked.join(axis_ranks, ["measure", axis])
    denominator = "sqrt(sum(count * x_rank * x_rank) * sum(count * y_rank * y_rank))"
    coefficients = ranked.groupBy("measure").agg(
        F.sum("count").alias("pair_count"),
        F.expr(
            f"try_divide(sum(count * x_rank * y_rank), {denominator}) AS correlation"
        ),
    )
    measures_df = create_small_dataframe(
        df.sparkSession, [(measure,) for measure in measures], "measure string"
    )
    return measures_df.join(coefficients, "measure", "left").fillna({"pair_count": 0})


def _centred_ranks(joint_counts: DataFrame) -> DataFrame:
    """Compute the mean-centred ``rank`` of each ``value`` per ``axis``. It is exactly zero for a constant column."""
    marginal_counts = (
        unpivot_columns(joint_counts, ["measure", "count"], ["x", "y"], "axis", "value")
        .groupBy("measure", "axis", "value")
        .agg(F.sum("count").alias("n"))
    )
    return with_running_totals(
        marginal_counts, ["measure", "axis"], ["value"], ["n"]
    ).selectExpr(
        "measure", "axis", "value", "(2 * n_so_far - n - n_overall) / 2 AS rank"
    )


def association_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``cramers_v`` and the non-null ``pair_count`` for each pair of string columns ``column_x < column_y``.

    V ranges from 0 (independent) to 1 (one column determines the other), and is null if either column is constant.
    """
    pair_keys = ["column_x", "column_y"]
    stack_args = [
        f"{text_literal(x)}, {text_literal(y)}, {quoted(x)}, {quoted(y)}"
        for x, y in combinations(sorted(columns), 2)
    ]
    joint_counts = (
        df.groupBy(*map(quoted, columns))
        .agg(F.count("*").alias("_rows"))
        .selectExpr(
            "_rows",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_x, column_y, x, y)",
        )
        .dropna()
        .groupBy(*pair_keys, "x", "y")
        .agg(F.sum("_rows").alias("n"))
    )
    # Chi-squared divided by the row count, in a form that only needs the observed value combinations.
    phi_squared = "greatest(sum(n / with_x * n / with_y) - 1, 0)"
    min_dof = "least(count(DISTINCT x), count(DISTINCT y)) - 1"
    return (
        with_totals(
            joint_counts,
            "n",
            {"with_x": [*pair_keys, "x"], "with_y": [*pair_keys, "y"]},
        )
        .groupBy(*pair_keys)
        .agg(
            F.sum("n").alias("pair_count"),
            F.expr(f"sqrt(try_divide({phi_squared}, {min_dof})) AS cramers_v"),
        )
    )


def area_under_roc(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``area_under_roc`` per key from ``probability``, ``positives`` and ``negatives``.

    Tied pairs count as 0.5. The result is null for a key that is missing either class.
    """
    counts = scores.groupBy(*keys, "probability").agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    u_statistic = "sum(positives * (negatives_so_far - negatives / 2))"
    return (
        with_running_totals(counts, keys, ["probability"], ["negatives"])
        .groupBy(*keys)
        .agg(
            F.expr(
                f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS area_under_roc"
            )
        )
    )
