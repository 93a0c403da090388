"""Train and evaluate logistic regression pipelines that include their feature preprocessing."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.correlation import area_under_roc
from kerbside.sources.tables import create_small_dataframe

log = logging.getLogger(__name__)

_NUM_HASH_FEATURES = 2**12
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def train_classifier(
    train_df: DataFrame, features: Mapping[str, str], reg_param: float, path: str
) -> PipelineModel:
    """Fit an L2-regularized logistic regression of ``label`` on features defined as SQL expressions.

    String features are treated as categorical and hashed, so nulls and unseen values need no special handling. One
    example per class with all-null inputs is added as a prior, which keeps the fit defined when a class has no rows.

    The model is saved to ``path``, which must not already exist, and the reloaded copy is returned. Unlike a freshly
    fitted model, it has no training summary to be serialized to the executors.
    """
    prior = create_small_dataframe(train_df.sparkSession, [(0,), (1,)], "label int")
    feature_sql = ", ".join(
        f"{expression} AS feature_{name}" for name, expression in features.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
        FeatureHasher(
            numFeatures=_NUM_HASH_FEATURES,
            inputCols=[f"feature_{name}" for name in features],
            outputCol="features",
        ),
        LogisticRegression(
            regParam=reg_param,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            probabilityCol="",
            predictionCol="",
        ),
    ]
    Pipeline(stages=stages).fit(
        train_df.unionByName(prior, allowMissingColumns=True)
    ).save(path)
    return PipelineModel.load(path)


def with_log_odds(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``log_odds`` column with a saved classifier's predicted log odds of label 1."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("rawPrediction"))[1].alias("log_odds")
    )


def probability(log_odds: str) -> Column:
    """Convert a log-odds SQL expression to a ``probability`` column."""
    return F.expr(f"1 / (1 + exp(-({log_odds})))").alias("probability")


def report_area_under_roc(scores: DataFrame, dataset_name: str) -> float | None:
    """Log and return the ROC AUC of ``probability`` against ``label``, or None if either class is missing."""
    counts = scores.filter("label IS NOT NULL").select(
        F.lit(dataset_name).alias("subject"),
        "probability",
        F.expr("label AS positives"),
        F.expr("1 - label AS negatives"),
    )
    auc = dict(area_under_roc(counts, ["subject"]).collect()).get(dataset_name)
    log.info("area under the ROC curve on %s: %s", dataset_name, auc)
    return auc
