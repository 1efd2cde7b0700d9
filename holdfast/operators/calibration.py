"""Probability calibration of churn scores against observed churn rates."""

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.functions.totals import named_columns
from holdfast.sources.scratch import materialize


def calibrate(users: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add ``calibrated_prob`` to users with a ``churn_prob``; null if ``labelled`` is empty.

    Fits an isotonic regression of ``churned`` on the labelled users' scores: the best-fitting
    non-decreasing curve, linear between labelled scores and constant outside them. Each score range
    is pooled in a separate task, and only the breakpoints of the pooled ranges are collected.
    """
    churn_by_score = labelled.groupBy("churn_prob")
    churn_by_score = churn_by_score.agg(
        *named_columns({"label": "avg(churned)", "weight": "double(count(*))"})
    )
    churn_by_score = materialize(churn_by_score, "churn-per-score")
    if churn_by_score.isEmpty():
        return users.withColumn("calibrated_prob", F.lit(None).cast("double"))
    model = IsotonicRegression(
        featuresCol="churn_prob", weightCol="weight", predictionCol="calibrated_prob"
    ).fit(churn_by_score)
    clipped_prob = F.expr("least(greatest(calibrated_prob, 0D), 1D)")
    return model.transform(users).withColumn("calibrated_prob", clipped_prob)
