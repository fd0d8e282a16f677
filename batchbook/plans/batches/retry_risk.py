"""Predict which submissions are likely to need a retry, so they can be checked before queueing.

The model is logistic with random effects. Each feature value shifts the baseline log-odds
according to its observed minus expected retries. The effect is shrunk according to the feature's
variance beyond sampling noise, so uninformative features and rare values contribute little or
nothing. Training is a single aggregation pass.
"""

from datetime import date
from math import log

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    dayofmonth,
    exp,
    greatest,
    lit,
    to_date,
    when,
)

from batchbook.functions.amounts import zero_if_null
from batchbook.model import COMPLETED, FAILED
from batchbook.operators.joins import lookup
from batchbook.plans.batches.attempts import count_attempts
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables


def _extract_features(batches: DataFrame, id_col: str) -> DataFrame:
    """Unpivot each job into one (feature, value) row per non-null feature."""
    hour = F.hour("submitted_at")
    day = dayofmonth("submitted_at")
    features = [
        concat_ws("/", "import_type", "journal_type").alias("kind"),
        col("company"),
        col("customer"),
        col("submitted_by"),
        when(hour < 8, "early")
        .when(hour < 17, "by day")
        .otherwise("late")
        .alias("time_of_day"),
        when(day.between(2, 27), "within")
        .otherwise("at the turn")
        .alias("time_of_month"),
    ]
    return batches.unpivot(id_col, features, "feature", "value").dropna(subset="value")


def _estimate_feature_effects(train_df: DataFrame, base_rate: float) -> DataFrame:
    """Estimate the log-odds ``shift`` of each feature value in the training data."""
    value_stats = materialize(
        _extract_features(train_df, "needed_retry")
        .groupBy("feature", "value")
        .agg(
            (count_if("needed_retry") - count("*") * base_rate).alias("excess"),
            (count("*") * base_rate * (1 - base_rate)).alias("by_chance"),
        )
    )
    residual = col("excess")
    sampling_variance = col("by_chance")
    variance = col("variance")
    effect_variance = F.sum(residual * residual - sampling_variance) / F.sum(
        sampling_variance * sampling_variance
    )
    feature_variances = value_stats.groupBy("feature").agg(
        greatest(effect_variance, lit(0.0)).alias("variance")
    )
    effect = residual * variance / (1 + sampling_variance * variance)
    return lookup(value_stats, feature_variances, ["feature"]).select(
        "feature", "value", effect.alias("shift")
    )


def score_retry_risk(train_df: DataFrame, batches: DataFrame) -> DataFrame:
    """Train on the ``needed_retry`` label and add each batch's retry probability as ``risk``."""
    n_jobs, n_retried = train_df.agg(count("*"), count_if("needed_retry")).first()
    base_rate = (n_retried + 1) / (n_jobs + 2)
    log_odds = zero_if_null(F.sum("shift")) + log(base_rate / (1 - base_rate))
    risk_scores = (
        lookup(
            _extract_features(batches, "batch_id"),
            _estimate_feature_effects(train_df, base_rate),
            ["feature", "value"],
        )
        .groupBy("batch_id")
        .agg(F.round(1 / (1 + exp(-log_odds)), 6).alias("risk"))
    )
    return batches.join(risk_scores, "batch_id")


def batch_retry_risk(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 7, 1)
) -> DataFrame:
    """Train on completed jobs submitted before ``train_before``, and score the later ones."""
    completed = (
        Tables(spark, data_dir)
        .import_batches.where(col("status") == COMPLETED)
        .withColumn("needed_retry", count_attempts(FAILED) > 0)
    )
    is_train = to_date("submitted_at") < train_before
    scored = score_retry_risk(completed.where(is_train), completed.where(~is_train))
    return scored.select("batch_id", "needed_retry", "risk")
