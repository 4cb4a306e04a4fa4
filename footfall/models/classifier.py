"""Train, save, apply and evaluate a logistic regression model over a ``features`` array."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scores are rounded to hide floating-point noise from nondeterministic summation order.
SCORE_DECIMALS = 6


def fit_classifier(
    examples: DataFrame, label_col: str, feature_count: int, path: str
) -> None:
    """Train a model to predict the boolean ``label_col`` from ``features`` and save it at ``path``."""
    observed = examples.select(
        "features",
        F.col(label_col).cast("double").alias("label"),
        F.lit(1.0).alias("weight"),
    )
    # Add one low-weight example per class as a weak prior, so the model predicts 0.5 if there is no training data.
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), feature_count),
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    train_df = observed.union(prior).withColumn("features", array_to_vector("features"))
    estimator = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-5)
    estimator.fit(train_df).write().overwrite().save(path)


def with_score(df: DataFrame, score_col: str, path: str) -> DataFrame:
    """Replace ``features`` with ``score_col``, the positive-class probability from the model saved at ``path``."""
    predictions = LogisticRegressionModel.load(path).transform(
        df.withColumn("features", array_to_vector("features"))
    )
    score = F.round(vector_to_array("probability")[1], SCORE_DECIMALS)
    return predictions.select(*df.drop("features").columns, score.alias(score_col))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing."""
    if df.select(label_col).distinct().count() < 2:
        return None
    scores_and_labels = df.select(
        F.col(score_col).cast("double"), F.col(label_col).cast("double")
    )
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(scores_and_labels)
