"""Model daily view gains as the product of channel, video age and calendar day effects.

Iterative proportional fitting finds the effects whose fitted gains match the observed marginal totals for every
channel, age band and day. Given the age and day effects, each channel's effect can be computed from its own row.
Only the *shared* effects, one per band and one per day, are therefore held on the driver, and each iteration is
one scan of the channels with a small aggregation.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from reeltally.functions.literals import array_literal
from reeltally.operators.reshape import union_by_name
from reeltally.operators.series import daily_view_gains
from reeltally.plans.marts.videos import VIDEO_SERIES_KEY, build_video_history
from reeltally.schemas import DAY
from reeltally.sources.scratch import materialize
from reeltally.sources.tables import Tables

log = logging.getLogger(__name__)

# Inclusive lower bound of each age band, in days.
AGE_BANDS = {"0-1": 0, "2-7": 2, "8-30": 8, "31-365": 31, "366+": 366}

MAX_ITERATIONS = 2_000
_ANDERSON_HISTORY_SIZE = 8
_SWEEPS_PER_ITERATION = 50


class _ObservationCells:
    """Observations for all channels, by age band and day. Matrices have one row per band and one column per day."""

    def __init__(self, channels: DataFrame) -> None:
        self.channels = channels
        totals = self._sum_per_cell(channels, "observations", "view_gain")
        self.first_day = min((row.day for row in totals), default=0)
        self.day_count = (
            max((row.day for row in totals), default=0) - self.first_day + 1
        )
        self.observations = self._matrix(totals, "observations", np.int64)
        self.gains = self._matrix(totals, "view_gain", np.int64)

    def day_names(self) -> list[str]:
        return (
            (self.first_day + np.arange(self.day_count))
            .astype("datetime64[D]")
            .astype(str)
            .tolist()
        )

    def with_channel_effects(
        self, age_effects: np.ndarray, day_effects: np.ndarray
    ) -> DataFrame:
        """Add the `effect` that matches each channel's fitted and observed totals, given the age and day effects."""
        age_array = array_literal(age_effects.tolist(), "double")
        day_array = array_literal(day_effects.tolist(), "double")

        def add_cell(acc: Column, cell: Column) -> Column:
            return (
                acc
                + cell.observations
                * age_array[cell.band]
                * day_array[cell.day - self.first_day]
            )

        return self.channels.withColumn(
            "effect", F.col("view_gain") / F.aggregate("cells", F.lit(0.0), add_cell)
        )

    def exposure(
        self, age_effects: np.ndarray, day_effects: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Refit the channel effects, and return their observation-weighted sum per cell and their log-likelihood term."""
        totals = self._sum_per_cell(
            self.with_channel_effects(age_effects, day_effects),
            "effect * observations AS exposure",
            "ln(effect) * view_gain AS likelihood",
        )
        return self._matrix(totals, "exposure", np.float64), sum(
            row.likelihood for row in totals
        )

    @staticmethod
    def _sum_per_cell(channels: DataFrame, *exprs: str) -> list[Row]:
        cells_df = channels.drop("observations", "view_gain").select(
            "*", F.inline("cells")
        )
        values_df = cells_df.selectExpr("band", "day", *exprs)
        return (
            values_df.groupBy("band", "day")
            .agg(*(F.sum(name).alias(name) for name in values_df.columns[2:]))
            .collect()
        )

    def _matrix(self, totals: list[Row], value_col: str, dtype: type) -> np.ndarray:
        matrix = np.zeros((len(AGE_BANDS), self.day_count), dtype)
        for row in totals:
            matrix[row.band, row.day - self.first_day] = row[value_col]
        return matrix


def fit_effects(history_df: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """Fit channel, age band and day effects until fitted and observed totals agree within `tolerance`.

    Age and day effects are each normalized to a mean of 1, so channel effects are in views per video per day.
    """
    cells = _ObservationCells(materialize(_aggregate_channel_cells(history_df)))
    spark = history_df.sparkSession
    age_effects, day_effects = _fit_age_day_effects(cells, tolerance)
    channel_effects_df = cells.with_channel_effects(age_effects, day_effects).select(
        F.lit("channel").alias("factor"),
        F.col("channel_id").alias("member"),
        "observations",
        "view_gain",
        "effect",
    )
    age_effects_df = _build_factor_levels(
        spark, "age", list(AGE_BANDS), cells.observations, cells.gains, age_effects
    )
    day_effects_df = _build_factor_levels(
        spark,
        "day",
        cells.day_names(),
        cells.observations.T,
        cells.gains.T,
        day_effects,
    )
    return union_by_name([channel_effects_df, age_effects_df, day_effects_df])


def _aggregate_channel_cells(history_df: DataFrame) -> DataFrame:
    """Aggregate to one row per channel, with its totals and at most one cell per age band and day."""
    age = F.col("video_age")
    band_index = (
        sum((age >= lower_bound).cast("int") for lower_bound in AGE_BANDS.values()) - 1
    )
    return (
        daily_view_gains(history_df, VIDEO_SERIES_KEY)
        .filter((F.col("view_gain") > 0) & (age >= 0))
        .groupBy("channel_id", band_index.alias("band"), F.unix_date(DAY).alias("day"))
        .agg(F.count("*").alias("observations"), F.sum("view_gain").alias("view_gain"))
        .groupBy("channel_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("band", "day", "observations", "view_gain"))
            ).alias("cells"),
            F.sum("observations").alias("observations"),
            F.sum("view_gain").alias("view_gain"),
        )
    )


def _fit_age_day_effects(
    cells: _ObservationCells, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the age and day effects.

    Alternating updates converge slowly when channel and age are correlated. Each step is therefore extrapolated from
    recent iterates (Anderson acceleration), and reverted if that lowers the Poisson likelihood.
    """
    band_gains = cells.gains.sum(axis=1)
    day_gains = cells.gains.sum(axis=0)
    observed_gains = np.concatenate([band_gains, day_gains]).astype(float)
    num_bands = len(band_gains)
    is_observed = observed_gains > 0
    log_effects = base_iterate = np.zeros(len(observed_gains))
    best_likelihood = -np.inf
    iterates = []
    residuals = []
    for iteration in range(1, MAX_ITERATIONS + 1):
        age_effects, day_effects = np.split(np.exp(log_effects), [num_bands])
        exposure, channel_likelihood = cells.exposure(age_effects, day_effects)
        fitted_gains = np.concatenate(
            [
                age_effects * (exposure @ day_effects),
                day_effects * (age_effects @ exposure),
            ]
        )
        if np.allclose(fitted_gains, observed_gains, rtol=tolerance, atol=0):
            log.info("the effects converged after %d passes", iteration)
            return _normalize_to_unit_mean(
                age_effects, is_observed[:num_bands]
            ), _normalize_to_unit_mean(day_effects, is_observed[num_bands:])

        likelihood = channel_likelihood + observed_gains @ log_effects
        if likelihood < best_likelihood and len(iterates) > 1:
            log_effects = base_iterate
            iterates = iterates[-1:]
            residuals = residuals[-1:]
            continue
        best_likelihood = likelihood - 1e-13 * abs(likelihood)
        for _ in range(_SWEEPS_PER_ITERATION):
            age_effects = np.divide(
                band_gains,
                exposure @ day_effects,
                out=np.ones_like(age_effects),
                where=is_observed[:num_bands],
            )
            day_effects = np.divide(
                day_gains,
                age_effects @ exposure,
                out=np.ones_like(day_effects),
                where=is_observed[num_bands:],
            )
        base_iterate = np.log(
            np.concatenate(
                [
                    _normalize_to_unit_mean(age_effects, is_observed[:num_bands]),
                    _normalize_to_unit_mean(day_effects, is_observed[num_bands:]),
                ]
            )
        )
        iterates = [*iterates, base_iterate][-_ANDERSON_HISTORY_SIZE:]
        residuals = [*residuals, base_iterate - log_effects][-_ANDERSON_HISTORY_SIZE:]
        log_effects = _extrapolate(
            np.array(iterates), np.array(residuals) * np.sqrt(observed_gains)
        )
    raise RuntimeError(f"the effects did not converge in {MAX_ITERATIONS} passes")


def _extrapolate(iterates: np.ndarray, residuals: np.ndarray) -> np.ndarray:
    """Combine recent iterates to minimize the least-squares residual, capping the correction to avoid overflow."""
    coefficients = np.linalg.lstsq(
        np.diff(residuals, axis=0).T, residuals[-1], rcond=None
    )[0]
    correction = coefficients @ np.diff(iterates, axis=0)
    return iterates[-1] - correction / max(1.0, np.abs(correction).max() / 2)


def _normalize_to_unit_mean(effects: np.ndarray, is_observed: np.ndarray) -> np.ndarray:
    return (
        np.where(is_observed, effects / effects[is_observed].mean(), 1.0)
        if is_observed.any()
        else effects
    )


def _build_factor_levels(
    spark: SparkSession,
    factor: str,
    level_names: list[str],
    observations: np.ndarray,
    gains: np.ndarray,
    effects: np.ndarray,
) -> DataFrame:
    """Return the observed levels of a factor, given matrices with one row per entry in `level_names`."""
    levels = F.arrays_zip(
        array_literal(level_names, "string").alias("member"),
        array_literal(observations.sum(axis=1).tolist(), "bigint").alias(
            "observations"
        ),
        array_literal(gains.sum(axis=1).tolist(), "bigint").alias("view_gain"),
        array_literal(effects.tolist(), "double").alias("effect"),
    )
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(F.lit(factor).alias("factor"), F.inline(levels)).filter(
        F.col("observations") > 0
    )


def channel_age_day_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose daily view gains into channel, video age and day effects, making old and new catalogues comparable."""
    tables = Tables(spark, folder)
    return fit_effects(
        build_video_history(
            tables.video_variables, tables.video_statics, keep_orphans=False
        )
    )
