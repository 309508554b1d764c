"""Logistic regression on numeric and categorical features, trained with MLlib."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from scorevigil.functions.sql import quoted
from scorevigil.session import run_concurrently
from scorevigil.storage import new_temp_path

_NUM_HASH_FEATURES = 2**13

Predictor = Callable[[DataFrame, str], DataFrame]


def train_classifier(
    train_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    l2_penalty: float = 4.0,
) -> Predictor:
    """Fit a ridge logistic regression and return a function that adds the predicted probability as a named column.

    String columns are treated as categorical, and numeric columns should have roughly unit scale. Feature hashing
    maps categories to a fixed number of buckets, so nulls and unseen values are safe and no vocabulary is
    stored. If the training data lacks either class, every row gets the smoothed positive rate.
    """
    count, positives = train_df.selectExpr(
        "count(*)", f"count_if({quoted(label_col)} = 1)"
    ).first()
    if positives in (0, count):
        return lambda df, output_col: df.withColumn(
            output_col, lit((positives + 1) / (count + 2))
        )

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="_features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    fitted_model = LogisticRegression(
        featuresCol="_features",
        labelCol=label_col,
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        regParam=l2_penalty / count,
        standardization=False,
        maxIter=50,
        tol=1e-4,
    ).fit(hasher.transform(train_df))
    model = _strip_training_summary(train_df.sparkSession, fitted_model)

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        scored_df = model.transform(hasher.transform(df))
        return scored_df.withColumn(
            output_col, vector_to_array(col("_chances"))[1]
        ).drop("_features", "_chances")

    return predict


def cross_fit(
    df: DataFrame,
    id_col: str,
    label_col: str,
    feature_cols: Sequence[str],
    output_col: str,
    num_folds: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add out-of-fold predicted probabilities as ``output_col``. Materialise ``df`` with ``snapshot`` first."""
    fold_expr = f"pmod(xxhash64({int(seed)}L, {quoted(id_col)}), {num_folds})"

    def predict_fold(fold_index: int) -> DataFrame:
        predict = train_classifier(
            df.filter(f"{fold_expr} != {fold_index}"), label_col, feature_cols
        )
        return predict(df.filter(f"{fold_expr} = {fold_index}"), output_col)

    return reduce(
        DataFrame.union,
        run_concurrently(df.sparkSession, predict_fold, range(num_folds)),
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the session and would be serialised with every prediction task. A session cannot be
    serialised once it has checked for observed metrics.
    """
    path = new_temp_path(spark, "classifier")
    model.write().session(spark).save(path)
    return LogisticRegressionModel.read().session(spark).load(path)
