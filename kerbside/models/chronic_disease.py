"""Chronic disease models: an explanatory model on four diagnosis flags, and a classifier for scoring patients."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.models.classifier import (
    probability,
    report_area_under_roc,
    train_classifier,
    with_log_odds,
)
from kerbside.operators.correlation import area_under_roc
from kerbside.operators.joins import join_null_safe
from kerbside.sources.layouts import (
    CHRONIC_DISEASE,
    COMPARED_DIAGNOSIS_COLUMNS,
    PATIENT_CATEGORIES,
    PATIENT_COUNTS,
)
from kerbside.sources.tables import read_table
from kerbside.workspace import materialize, make_scratch_path

log = logging.getLogger(__name__)

FLAGS = ("mental_health", "depression", "anxiety", "drug_abuse")

# L2 regularization strength. The flag model minimizes mean log loss + RIDGE_PENALTY * sum of squared weights.
RIDGE_PENALTY = 0.0005

# Log odds that are equal to this many decimal places count as ties; smaller differences are optimizer noise.
_TIE_DECIMAL_PLACES = 9

# One in this many patients is held out of training, along with all of their records.
_HOLDOUT_MODULUS = 5
_CLASSIFIER_PENALTY = 0.02

_VALID_AGE_EXPR = "if(age BETWEEN 0 AND 120, age, null)"
_CLASSIFIER_INPUTS = (
    "age",
    "medicalcard",
    *PATIENT_CATEGORIES,
    *PATIENT_COUNTS,
    *COMPARED_DIAGNOSIS_COLUMNS,
)
_CLASSIFIER_FEATURES = {
    "age": f"({_VALID_AGE_EXPR} - 45) / 10",
    "age_group": f"string({_VALID_AGE_EXPR} DIV 20)",
    **{name: f"trim({name})" for name in ("medicalcard", *PATIENT_CATEGORIES)},
    **{name: f"log1p(greatest({name}, 0))" for name in PATIENT_COUNTS},
    **{name: f"int({name} <> 0)" for name in COMPARED_DIAGNOSIS_COLUMNS},
}


def flag_counts(patients: DataFrame) -> DataFrame:
    """Aggregate complete records into ``row_count`` and ``positive_rows`` per quarter and flag combination.

    These are sufficient statistics for the flag model, so the patient table is scanned once rather than per iteration.
    """
    flags = [
        F.expr(f"int({column} <> 0) AS {flag}")
        for column, flag in zip(COMPARED_DIAGNOSIS_COLUMNS, FLAGS, strict=True)
    ]
    return (
        patients.dropna(subset=[CHRONIC_DISEASE, *COMPARED_DIAGNOSIS_COLUMNS])
        .groupBy("quartername", *flags)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"count_if({CHRONIC_DISEASE} <> 0) AS positive_rows"),
        )
    )


def fit_flag_model(counts: DataFrame) -> PipelineModel | None:
    """Fit the flag model on the output of :func:`flag_counts`. Returns None unless both classes are present."""
    examples = counts.selectExpr(
        *FLAGS,
        "stack(2, 1, positive_rows, 0, row_count - positive_rows) AS (label, weight)",
    )
    examples = examples.filter("weight > 0")
    if not examples.selectExpr("min(label) < max(label)").first()[0]:
        return None
    regression = LogisticRegression(
        weightCol="weight",
        regParam=2 * RIDGE_PENALTY,
        standardization=False,
        maxIter=500,
        tol=1e-12,
        probabilityCol="",
        predictionCol="",
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FLAGS), outputCol="features"),
            regression,
        ]
    ).fit(examples)


def _fit_and_score_counts(
    spark: SparkSession, data_dir: str
) -> tuple[PipelineModel | None, DataFrame]:
    counts = materialize(
        flag_counts(read_table(spark, data_dir, "patients")), "flag-counts"
    )
    model = fit_flag_model(counts)
    if model is None:
        return None, counts.filter("false").withColumn("log_odds", F.lit(0.0))
    regression = model.stages[-1]
    terms = [
        f"{flag} * {weight!r}D"
        for flag, weight in zip(FLAGS, regression.coefficients.tolist(), strict=True)
    ]
    log_odds = " + ".join([f"{regression.intercept!r}D", *terms])
    log.info("log odds of chronic disease: %s", log_odds)
    return model, counts.withColumn("log_odds", F.expr(log_odds))


def chronic_disease_fit(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Fit the flag model and return its predicted probability for each flag combination.

    The model is saved to ``model_path``, which must not already exist.
    """
    model, counts = _fit_and_score_counts(spark, data_dir)
    if model:
        model.save(model_path or make_scratch_path(spark, "chronic-disease-fit"))
    return (
        counts.groupBy(*FLAGS, "log_odds")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("positive_rows").alias("positive_rows"),
        )
        .select(*FLAGS, "row_count", "positive_rows", probability("log_odds"))
    )


def chronic_disease_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag model's log loss and ROC AUC on its training data, per quarter."""
    _, counts = _fit_and_score_counts(spark, data_dir)
    scores = counts.selectExpr(
        "*", "positive_rows AS positives", "row_count - positive_rows AS negatives"
    )
    loss_expr = "positives * log1p(exp(-log_odds)) + negatives * log1p(exp(log_odds))"
    loss_df = scores.groupBy("quartername").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("positives").alias("positive_rows"),
        F.expr(f"sum({loss_expr}) / sum(row_count) AS log_loss"),
    )
    auc_df = area_under_roc(
        scores.select("*", probability(f"bround(log_odds, {_TIE_DECIMAL_PLACES})")),
        ["quartername"],
    )
    return join_null_safe(loss_df, auc_df, ["quartername"])


def chronic_disease_scores(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train and evaluate a classifier on an 80/20 split by patient, and score every patient record.

    The pipeline, including preprocessing, is saved to ``model_path``, which must not already exist. Scoring uses the
    saved copy.
    """
    model_path = model_path or make_scratch_path(spark, "chronic-disease-classifier")
    records = read_table(spark, data_dir, "patients").selectExpr(
        "patientid",
        "patientlinkid",
        f"int({CHRONIC_DISEASE} <> 0) AS label",
        f"patientlinkid % {_HOLDOUT_MODULUS} <=> 0 AS held_out",
        *_CLASSIFIER_INPUTS,
    )
    train_df = records.filter("label IS NOT NULL AND NOT held_out")
    scored = with_log_odds(
        train_classifier(
            train_df, _CLASSIFIER_FEATURES, _CLASSIFIER_PENALTY, model_path
        ),
        records,
    )
    scores = scored.select(
        "patientid", "patientlinkid", "label", "held_out", probability("log_odds")
    )
    report_area_under_roc(scores.filter("held_out"), "held-out people")
    return scores
