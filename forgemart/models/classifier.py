"""Logistic regression training and scoring."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit

REGULARIZATION = 0.01


def with_predicted_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Sequence[Column],
    label_col: str,
) -> DataFrame:
    """Fit a logistic regression on ``train_df`` and add a ``probability`` column to ``scoring_df``.

    ``probability`` is the probability that the boolean ``label_col`` is true. Null features are
    imputed as 0. If ``train_df`` is empty, every row gets 0.5. The coefficients are applied as a
    native column expression, so scoring stays within whole-stage codegen.
    """
    if train_df.isEmpty():
        return scoring_df.withColumn("probability", lit(0.5))
    values = [coalesce(feature.cast("double"), lit(0.0)) for feature in features]
    examples = train_df.select(
        array_to_vector(array(*values)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        family="binomial", regParam=REGULARIZATION, tol=1e-4
    ).fit(examples)
    terms = (
        value * float(weight)
        for value, weight in zip(values, model.coefficients.toArray())
    )
    log_odds = sum(terms, lit(model.intercept))
    return scoring_df.withColumn("probability", 1 / (1 + exp(-log_odds)))
