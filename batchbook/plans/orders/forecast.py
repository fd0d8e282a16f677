"""Forecast a customer's next order quantity per product, to prefill and sanity-check sheets.

The model applies exponential smoothing to log quantities. The decay factor is selected by
backtesting: each series' last known point is forecast from the points before it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    expm1,
    inline,
    lit,
    log1p,
    row_number,
    when,
)

from batchbook.operators.joins import not_null
from batchbook.sources.scratch import materialize
from batchbook.sources.tables import Tables

SERIES_KEY = ("customer", "item_code")
MIN_POINTS = 4

# Candidate decay factors. A point's weight is multiplied by the factor once per later point.
DECAY_FACTORS = (0.3, 0.5, 0.7, 0.8, 0.9, 0.95, 1.0)


def _build_time_series(orders: DataFrame) -> DataFrame:
    """Sum quantities per series and delivery date; ``steps_back`` is 0 for the latest date."""
    daily = (
        not_null(orders, "delivery_date")
        .select("customer", "delivery_date", inline("items"))
        .where(col("item_code").isNotNull() & (col("qty") > 0))
        .groupBy(*SERIES_KEY, "delivery_date")
        .agg(F.sum("qty").alias("qty"))
    )
    # The aggregation above limits each window partition to one row per calendar day.
    latest_first = Window.partitionBy(*SERIES_KEY).orderBy(desc("delivery_date"))
    return daily.withColumn("steps_back", row_number().over(latest_first) - 1)


def _quantity_at_lag(lag: int) -> Column:
    return F.max(when(col("steps_back") == lag, col("qty")))


def _smoothed_level(decay: float, before: int) -> Column:
    """Aggregate the points more than ``before`` steps back into a smoothed log quantity."""
    age = col("steps_back") - before - 1
    weight = when(age >= 0, F.pow(lit(decay), age))
    return F.sum(weight * log1p("qty")) / F.sum(weight)


def order_quantity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' latest quantity from its history and return it with the actual value."""
    backtest_errors = [
        F.abs(_smoothed_level(decay, before=1) - log1p(_quantity_at_lag(1)))
        for decay in DECAY_FACTORS
    ]
    series = materialize(
        _build_time_series(Tables(spark, data_dir).sales_orders)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("delivery_date").alias("delivery_date"),
            (count("*") - 1).alias("n_history"),
            _quantity_at_lag(1).alias("previous_qty"),
            _quantity_at_lag(0).alias("actual_qty"),
            array(*[_smoothed_level(decay, before=0) for decay in DECAY_FACTORS]).alias(
                "levels"
            ),
            array(*backtest_errors).alias("trial_errors"),
        )
        .where(col("n_history") >= MIN_POINTS - 1)
    )
    decay_indices = range(len(DECAY_FACTORS))
    mean_errors = series.agg(
        *[avg(col("trial_errors")[index]) for index in decay_indices]
    ).first()
    best_index = min(decay_indices, key=lambda index: round(mean_errors[index] or 0, 9))
    predicted_qty = F.round(expm1(col("levels")[best_index]), 6)
    return series.withColumn("predicted_qty", predicted_qty).drop(
        "levels", "trial_errors"
    )
