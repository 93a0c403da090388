"""Predict the risk that a shift turns people away, based on its site, timing and staffing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.times import DAY, HOUR, as_date
from kerbside.models.classifier import (
    probability,
    report_area_under_roc,
    train_classifier,
    with_log_odds,
)
from kerbside.operators.joins import lookup_join
from kerbside.operators.shifts import with_shift_seconds
from kerbside.sources.layouts import STAFFING
from kerbside.sources.tables import read_table
from kerbside.workspace import make_scratch_path

FORECAST_FROM = date(2024, 7, 1)

_PENALTY = 0.01

# Prior precision (inverse variance) of the site offsets. Shrinks the offsets of sites with few shifts towards zero.
_SITE_SHRINKAGE = 1.0

_SEASON_ANGLE_EXPR = "2 * pi() * dayofyear(report_day) / 365.25"
_FEATURES = {
    "staff": "log1p(if(staff_count BETWEEN 0 AND 50, staff_count, null)) - 1",
    "volunteers": "log1p(if(volunteer_count BETWEEN 0 AND 50, volunteer_count, null)) - 1",
    "hours": f"log1p(pmod(end_at - start_at, {DAY}) / {HOUR}) - 1.5",
    "season_sine": f"sin({_SEASON_ANGLE_EXPR})",
    "season_cosine": f"cos({_SEASON_ANGLE_EXPR})",
}


@dataclass(frozen=True)
class RiskModel:
    """A logistic regression on timing and staffing features, with a log-odds offset per site.

    The number of sites grows with the data, so the offsets are stored in a table rather than a coefficient vector.
    """

    general: PipelineModel
    site_offsets: DataFrame

    @classmethod
    def train(cls, shifts: DataFrame, path: str) -> RiskModel:
        """Train on labelled rows from :func:`prepare_model_inputs` and save the model to the new directory ``path``."""
        general_model = train_classifier(shifts, _FEATURES, _PENALTY, f"{path}/general")
        predictions = with_log_odds(
            general_model, shifts.filter("site_key IS NOT NULL")
        )
        offset_expr = f"sum(label - probability) / (sum(probability * (1 - probability)) + {_SITE_SHRINKAGE}D)"
        by_site = predictions.select(
            "site_key", "label", probability("log_odds")
        ).groupBy("site_key")
        by_site.agg(F.expr(offset_expr).alias("site_offset")).write.parquet(
            f"{path}/site_offsets"
        )
        return cls(
            general_model, shifts.sparkSession.read.parquet(f"{path}/site_offsets")
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model saved by :meth:`train`."""
        return cls(
            PipelineModel.load(f"{path}/general"),
            spark.read.parquet(f"{path}/site_offsets"),
        )

    def score(self, shifts: DataFrame) -> DataFrame:
        """Add ``probability`` to rows from :func:`prepare_model_inputs`. Unseen sites get an offset of zero."""
        predictions = with_log_odds(self.general, shifts)
        with_offsets = lookup_join(predictions, self.site_offsets, ["site_key"], "left")
        return with_offsets.select(
            *shifts.columns, probability("log_odds + coalesce(site_offset, 0)")
        )


def prepare_model_inputs(reports: DataFrame) -> DataFrame:
    """Select the model inputs from shift reports, with a ``label`` indicating whether anyone was turned away."""
    return with_shift_seconds(reports).select(
        "shift_report_id",
        "site",
        F.expr("trim(site) AS site_key"),
        *STAFFING,
        "start_at",
        "end_at",
        as_date("report_at").alias("report_day"),
        F.expr("int(turned_away > 0) AS label"),
    )


def turned_away_risk(
    spark: SparkSession,
    data_dir: str,
    model_path: str | None = None,
    since: date = FORECAST_FROM,
) -> DataFrame:
    """Train on shifts reported before ``since``, save the model to ``model_path``, and score the later shifts."""
    model_path = model_path or make_scratch_path(spark, "turned-away-risk")
    shifts = prepare_model_inputs(read_table(spark, data_dir, "shift_reports")).filter(
        "label IS NOT NULL"
    )
    is_holdout = F.expr(f"report_day >= date'{since.isoformat()}'")
    scores = RiskModel.train(shifts.filter(~is_holdout), model_path).score(
        shifts.filter(is_holdout)
    )
    report_area_under_roc(scores, "later shifts")
    return scores.select("shift_report_id", "site", "label", "probability")
