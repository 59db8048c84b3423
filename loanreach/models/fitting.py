"""Fit, save and apply regularized linear models on named feature columns.

Features are doubles of roughly unit scale, or categorical strings. Null features are ignored.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from loanreach.operators.frames import union_by_name

# Number of feature hashing buckets. Hashing needs no pass over the data and handles categories
# unseen in training.
HASHED_FEATURES = 1024

RIDGE_PENALTY = 1e-3
TOLERANCE = 1e-4

# Estimates are rounded because their last digits depend on task completion order.
DECIMALS = 6


def fit_classifier(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], path: str
) -> PipelineModel:
    """Fit a logistic regression to a boolean label, save it to ``path`` and return the reloaded model."""
    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY, tol=TOLERANCE, weightCol="weight"
    )
    return _fit(estimator, train_df, label_col, feature_cols, path)


def fit_regression(
    train_df: DataFrame, label_col: str, feature_cols: Sequence[str], path: str
) -> PipelineModel:
    """Fit a linear regression, save it to ``path`` and return the reloaded model."""
    estimator = LinearRegression(
        regParam=RIDGE_PENALTY, solver="normal", weightCol="weight"
    )
    return _fit(estimator, train_df, label_col, feature_cols, path)


def with_probability(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add a classifier's positive-class probability as ``output_col``."""
    probability = F.round(vector_to_array("probability")[1], DECIMALS)
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def with_prediction(df: DataFrame, model: PipelineModel, output_col: str) -> DataFrame:
    """Add a regression model's prediction as ``output_col``."""
    return model.transform(df).select(
        *df.columns, F.round("prediction", DECIMALS).alias(output_col)
    )


def _fit(
    estimator: Estimator,
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    path: str,
) -> PipelineModel:
    labelled = train_df.select(
        *feature_cols,
        col(label_col).cast("double").alias("label"),
        lit(1.0).alias("weight")
    )
    # A prior with negligible weight keeps the fit well defined when the training data lacks one or both classes.
    classes = train_df.sparkSession.range(0, 2, numPartitions=1)
    prior = classes.select(
        col("id").cast("double").alias("label"), lit(2**-10).alias("weight")
    )
    hasher = FeatureHasher(
        inputCols=list(feature_cols), outputCol="features", numFeatures=HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(union_by_name([labelled, prior])).save(
        path
    )
    return PipelineModel.load(path)
