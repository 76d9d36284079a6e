"""Forecast each video's view gain over the next week.

Gains span many orders of magnitude, so they are modeled on a log scale. The initial estimate is a video's mean growth
rate ("pace") over the last week, or over its lifetime if it has only one snapshot. A ridge regression then predicts the
residual. Its features include the pace over the last 1, 3, 7 and 21 days, which smooths out weekday effects and spikes,
and the video's age, since gains decay over time.

Every snapshot followed by another within a week is a training example. The gain up to the last snapshot in that week is
scaled to seven days, and longer intervals get a higher weight. The same model therefore fits short and long histories.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.measures import age_days
from reeltally.operators.days import latest_day
from reeltally.operators.series import series_window, with_deltas
from reeltally.schemas import DAY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
PACE_SPANS = (3, 7, 21)
FEATURES = [
    "pace",
    *(f"pace_{span}" for span in PACE_SPANS),
    "slowest_pace",
    "lifetime_pace",
    "log_age",
    "youth",
    "is_orphan",
]

# Fallback age for computing the lifetime pace when a video's publication date is unknown.
_DEFAULT_AGE_DAYS = 365

# Upper bound on the log gain, since a gain cannot exceed the range of a 64-bit counter.
_MAX_LOG_GAIN = 44.0

# Snapshots compress so well that sizing partitions by shuffle bytes would leave each with millions of rows to sort.
_SNAPSHOTS_PER_TASK = 250_000


def build_examples(facts: DataFrame, statics: DataFrame) -> DataFrame:
    """Return each snapshot with its point-in-time `FEATURES`, `baseline_gain` and initial log gain estimate (`guess`).

    `label` is the residual (actual log gain minus `guess`) where known, and `weight` is the sample weight.
    """
    publish_dates = statics.groupBy("video_id").agg(
        F.min("created_on").alias("created_on")
    )
    num_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(facts.count() / _SNAPSHOTS_PER_TASK),
    )
    series = facts.repartition(num_partitions, "video_id").join(
        publish_dates.repartition(num_partitions, "video_id"), "video_id", "left"
    )
    deltas = with_deltas(series, ["video_id"], ["view_count"])
    window = series_window("video_id")
    views = F.col("view_count")
    pace = F.col("pace")
    is_first = F.isnull("days_delta")
    is_orphan = F.isnull("created_on")
    age = F.when(is_orphan, _DEFAULT_AGE_DAYS).otherwise(
        F.greatest(age_days(), F.lit(0))
    )
    next_week = window.rangeBetween(1, HORIZON_DAYS)
    future_gain = F.last(views).over(next_week) - views
    days_ahead = F.datediff(F.last(DAY).over(next_week), DAY)
    target_columns = {
        "log_gain": F.when(
            future_gain >= 0, F.log1p(_scale_to_horizon(future_gain, days_ahead))
        ),
        "weight": (days_ahead / HORIZON_DAYS) ** 2,
    }
    feature_columns = {
        **{
            f"pace_{span}": F.avg(pace).over(window.rangeBetween(1 - span, 0))
            for span in PACE_SPANS
        },
        "slowest_pace": F.min(pace).over(window.rangeBetween(1 - HORIZON_DAYS, 0)),
        "is_first": is_first,
        "lifetime_pace": F.when(is_first, F.log1p(_scale_to_horizon(views, age + 1))),
        "log_age": F.log1p(age),
        "youth": 1 / (age + 1),
        "is_orphan": is_orphan.cast("double"),
    }
    return (
        deltas.withColumn(
            "baseline_gain", _scale_to_horizon(F.col("view_delta"), F.col("days_delta"))
        )
        .withColumn("pace", F.when(~is_first, F.log1p("baseline_gain")))
        .withColumns(feature_columns | target_columns)
        .fillna(0.0, FEATURES)
        .withColumn(
            "guess",
            F.when(is_first, F.col("lifetime_pace")).otherwise(
                F.col(f"pace_{HORIZON_DAYS}")
            ),
        )
        .withColumn("label", F.col("log_gain") - F.col("guess"))
        .select(
            "video_id",
            DAY,
            "view_count",
            "baseline_gain",
            "is_first",
            "guess",
            "label",
            "weight",
            *FEATURES,
        )
    )


def forecast(facts: DataFrame, statics: DataFrame, cutoff: Column) -> DataFrame:
    """Return the next week's `predicted_gain` for each video with a snapshot on `cutoff`, ignoring later data.

    `baseline_gain` extrapolates the video's latest delta. First snapshots have no pace, so they use a separate
    regression model.
    """
    examples = materialize(build_examples(facts.filter(F.col(DAY) <= cutoff), statics))
    train_df = examples.filter(F.isnotnull("label"))
    is_first = F.col("is_first")
    residual = F.when(
        is_first, _fit_residual_model(train_df.filter(is_first))
    ).otherwise(_fit_residual_model(train_df.filter(~is_first)))
    predicted_gain = F.expm1(
        F.least(F.greatest(F.col("guess") + residual, F.lit(0.0)), F.lit(_MAX_LOG_GAIN))
    )
    cutoff_df = examples.filter(F.col(DAY) == cutoff)
    return cutoff_df.select(
        "video_id",
        "view_count",
        predicted_gain.alias("predicted_gain"),
        "baseline_gain",
    )


def backtest(facts: DataFrame, statics: DataFrame) -> DataFrame:
    """Forecast the last week using only earlier data, and add `actual_gain` where available."""
    last_day = latest_day(facts)
    actuals = facts.filter(F.col(DAY) == last_day).select(
        "video_id", F.col("view_count").alias("final_count")
    )
    actual_gain = (F.col("final_count") - F.col("view_count")).alias("actual_gain")
    backtest_df = forecast(facts, statics, F.date_sub(last_day, HORIZON_DAYS)).join(
        actuals, "video_id", "left"
    )
    return backtest_df.select(
        "video_id", "predicted_gain", actual_gain, "baseline_gain"
    )


def compute_forecast_errors(backtest_df: DataFrame) -> DataFrame:
    """Return one row with the model and baseline MAE of ln(1 + gain), over videos with a non-negative actual gain."""
    errors = (
        F.avg(F.abs(F.log1p(gain_column) - F.log1p("actual_gain"))).alias(name)
        for name, gain_column in (
            ("model_error", "predicted_gain"),
            ("baseline_error", "baseline_gain"),
        )
    )
    return backtest_df.filter(F.col("actual_gain") >= 0).agg(
        F.count("*").alias("videos"), *errors
    )


def _fit_residual_model(train_df: DataFrame) -> Column:
    """Fit a ridge regression and return its prediction as a column expression. More data means less regularization."""
    row_count = train_df.count()
    if not row_count:
        return F.lit(0.0)
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(
        solver="normal", weightCol="weight", regParam=1e-4 + len(FEATURES) / row_count
    ).fit(assembled_df)
    return model.intercept + sum(
        F.col(name) * float(coef) for name, coef in zip(FEATURES, model.coefficients)
    )


def _scale_to_horizon(gain: Column, days: Column) -> Column:
    return F.greatest(float(HORIZON_DAYS) * gain / days, F.lit(0.0))


def video_view_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's predicted, actual and baseline view gain for the last week, and log the error metrics."""
    tables = Tables(spark, folder)
    backtest_df = backtest(tables.video_variables, tables.video_statics)
    log.info(
        "mean absolute log errors on the last week: %s",
        compute_forecast_errors(backtest_df).first().asDict(),
    )
    return backtest_df


def video_view_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model and baseline errors for the last week, for monitoring the model across runs."""
    tables = Tables(spark, folder)
    return compute_forecast_errors(
        backtest(tables.video_variables, tables.video_statics)
    )
