"""Test model invariants and accuracy on held-out data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.plain_sql import load_sql
from reeltally.plans.models.effects import channel_age_day_effects
from reeltally.plans.models.forecast import (
    backtest,
    compute_forecast_errors,
    video_view_forecast,
    video_view_forecast_errors,
)
from reeltally.plans.models.segments import channel_segments, segment_channels
from reeltally.plans.models.topics import description_topics, topic_mix
from reeltally.schemas import (
    CHANNEL_EVOLUTION,
    DAY,
    STOP_WORDS,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from reeltally.sources.tables import Tables
from tests.helpers import (
    assert_same_table,
    day,
    make_dataframe,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def check_effects(spark, folder):
    observations = run_sql(
        folder,
        f"""
        SELECT channel_id AS channel, extraction_day::TEXT AS day, view_gain, extraction_day - created_on AS days,
               CASE WHEN days <= 1 THEN '0-1' WHEN days <= 7 THEN '2-7' WHEN days <= 30 THEN '8-30'
                    WHEN days <= 365 THEN '31-365' ELSE '366+' END AS age
        FROM ({load_sql("daily_view_gains")}) JOIN video_statics USING (video_id)
        WHERE view_gain > 0 AND days >= 0
        """,
    ).to_pylist()
    effects = {
        (row.factor, row.member): row
        for row in channel_age_day_effects(spark, folder).collect()
    }
    totals = defaultdict(lambda: np.zeros(3))
    for observation in observations:
        levels = [(factor, observation[factor]) for factor in ("channel", "age", "day")]
        fitted = np.prod([effects[level].effect for level in levels])
        for level in levels:
            totals[level] += (1, observation["view_gain"], fitted)
    assert effects.keys() == totals.keys()
    for level, (count, gain, fitted) in totals.items():
        assert (effects[level].observations, effects[level].view_gain) == (count, gain)
        assert effects[level].effect > 0
        assert fitted == pytest.approx(gain, rel=1e-4)
    for factor in ("age", "day") if effects else ():
        assert np.mean(
            [row.effect for row in effects.values() if row.factor == factor]
        ) == pytest.approx(1)


def test_fitted_gains_match_observed_totals_per_factor_level(spark, folder):
    check_effects(spark, folder)


def test_effects_converge_with_correlated_factors(spark, tmp_path):
    # Each large channel has its own age band and days, so the factors are nearly confounded: only one tiny channel links them.
    statics, facts = [], []
    for i, age in enumerate((0, 3, 10, 100, 1000)):
        start_day = 3 * i
        for channel_id, growth_rate in ((f"large {i}", 10 ** (9 - i)), ("tiny", 3 + i)):
            video_id = f"{channel_id} at {age}"
            statics.append((channel_id, video_id, day(start_day - age), "", "", 1))
            facts += [
                (video_id, day(start_day + n), growth_rate * n * (n + 1), 0, 0)
                for n in range(6 if channel_id == "tiny" else 3)
            ]
    check_effects(
        spark, write_tables(tmp_path, {VIDEO_STATICS: statics, VIDEO_VARIABLES: facts})
    )


def test_forecast_covers_all_videos_on_cutoff_day(spark, folder):
    expected = run_sql(
        folder,
        """
        SELECT video_id, max(view_count) OVER (series RANGE BETWEEN INTERVAL 7 DAYS FOLLOWING AND UNBOUNDED FOLLOWING)
                         - view_count AS actual_gain,
               greatest(7 * (view_count - lag(view_count) OVER series)
                          / (extraction_day - lag(extraction_day) OVER series), 0) AS baseline_gain
        FROM video_variables
        WINDOW series AS (PARTITION BY video_id ORDER BY extraction_day)
        QUALIFY extraction_day = max(extraction_day) OVER () - 7
        """,
    )
    actual = video_view_forecast(spark, folder).toArrow()
    assert_same_table(actual.drop_columns("predicted_gain"), expected)
    assert all(0 <= gain < np.inf for gain in actual["predicted_gain"].to_pylist())


def test_forecast_beats_baseline_without_holdout_leakage(spark, sample_folder):
    tables = Tables(spark, sample_folder)
    facts_df = tables.video_variables
    statics_df = tables.video_statics
    backtest_df = backtest(facts_df, statics_df)
    errors = video_view_forecast_errors(spark, sample_folder).first()
    assert errors.videos >= 100
    assert errors.model_error <= 0.9 * errors.baseline_error

    in_last_week = F.col(DAY) > F.date_sub(
        F.lit(facts_df.agg(F.max(DAY)).first()[0]), 7
    )
    masked_df = facts_df.withColumn(
        "view_count", F.when(in_last_week, 0).otherwise(F.col("view_count"))
    )
    assert_same_table(
        backtest(masked_df, statics_df).drop("actual_gain").toArrow(),
        backtest_df.drop("actual_gain").toArrow(),
    )


@pytest.mark.parametrize("days", [12, 14])
def test_forecast_beats_baseline_on_short_history(spark, sample_folder, days):
    tables = Tables(spark, sample_folder)
    facts_df = tables.video_variables
    recent_df = facts_df.filter(
        F.col(DAY) > F.date_sub(F.lit(facts_df.agg(F.max(DAY)).first()[0]), days)
    )
    errors = compute_forecast_errors(backtest(recent_df, tables.video_statics)).first()
    assert errors.videos >= 100
    assert errors.model_error <= 0.9 * errors.baseline_error


def test_forecast_extrapolates_linearly_without_training_data(spark):
    facts_df = make_dataframe(
        spark, VIDEO_VARIABLES, [("v", day(n), 10 * n, 0, 0) for n in (1, 3, 10)]
    )
    assert collect_sorted_rows(
        backtest(facts_df, make_dataframe(spark, VIDEO_STATICS, []))
    ) == [("v", pytest.approx(70, rel=1e-12), 70, 70.0)]


def test_forecast_is_zero_for_constant_view_counts(spark):
    facts_df = make_dataframe(
        spark,
        VIDEO_VARIABLES,
        [(video_id, day(n), 0, 0, 0) for video_id in "abc" for n in range(30)],
    )
    assert (
        collect_sorted_rows(
            backtest(facts_df, make_dataframe(spark, VIDEO_STATICS, [])),
            "predicted_gain",
        )
        == [(0.0,)] * 3
    )


def check_segments(rows):
    features = np.log1p(np.array([row[1:4] for row in rows], dtype=float).clip(min=0))
    points = (features - features.mean(axis=0)) / np.where(
        np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf
    )
    segments = np.array([row[4] for row in rows])
    num_segments = min(5, len(np.unique(points, axis=0)))
    assert set(segments) == set(range(num_segments))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(num_segments)]
    )
    assert (np.diff(centroids[:, 1]) >= -1e-9).all()
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segments]
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert assigned_sq_distances.sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("tables", ["sample_folder", "awkward_folder"])
def test_segments_are_compact_and_independent_of_row_order(request, spark, tables):
    folder = request.getfixturevalue(tables)
    rows = collect_sorted_rows(channel_segments(spark, folder))
    latest_metrics_sql = """
        SELECT DISTINCT ON (channel_id) * EXCLUDE (extraction_day) FROM channel_evolution ORDER BY extraction_day DESC
    """
    assert [row[:4] for row in rows] == sorted(
        tuple(row.values()) for row in run_sql(folder, latest_metrics_sql).to_pylist()
    )
    check_segments(rows)
    assert (
        collect_sorted_rows(
            segment_channels(Tables(spark, folder).channel_evolution.repartition(5))
        )
        == rows
    )


@pytest.mark.parametrize("different", [1, 2, 5, 6])
def test_segmentation_handles_few_distinct_points(spark, different):
    views = [10**n for n in range(different)] + [1] * 200
    evolution_df = make_dataframe(
        spark,
        CHANNEL_EVOLUTION,
        [(str(n), day(1), value, 7, -n) for n, value in enumerate(views)],
    )
    check_segments(collect_sorted_rows(segment_channels(evolution_df)))


def test_recovers_synthetic_topics_regardless_of_row_order(spark):
    rng = random.Random(0)
    vocab_by_topic = {
        topic: [f"{topic}{letter}" for letter in "abcdefghij"]
        for topic in ("cocina", "viaje", "motor")
    }
    videos = [
        (topic, str(n), day(0), "de LINK 2023", " ".join(rng.choices(words, k=20)), 1)
        for topic, words in vocab_by_topic.items()
        for n in range(40)
    ]
    statics_df = make_dataframe(
        spark, VIDEO_STATICS, [*videos, ("silent", "v", day(0), "de", "", 1)]
    )
    stop_words_df = make_dataframe(spark, STOP_WORDS, [("de", "es")])
    topic_mix_df = topic_mix(statics_df, stop_words_df, topics=3)
    top_terms_by_channel = {
        row.channel_id: row.top_terms.split()
        for row in topic_mix_df.filter("share > 0.9").collect()
    }
    assert top_terms_by_channel.keys() == vocab_by_topic.keys()
    assert all(
        set(terms) <= set(vocab_by_topic[channel_id])
        for channel_id, terms in top_terms_by_channel.items()
    )
    assert (
        collect_sorted_rows(
            topic_mix_df.filter("channel_id = 'silent'"), "videos", "share"
        )
        == [(0, None)] * 3
    )
    assert_same_table(
        topic_mix(statics_df.repartition(5), stop_words_df, topics=3).toArrow(),
        topic_mix_df.toArrow(),
    )


def test_recovers_rare_term_topic_in_large_vocabulary(spark):
    # The 10,200 common terms each appear in four videos; the rare topic's terms appear in only three.
    common_rows = [
        (
            "common",
            str(n),
            day(0),
            "",
            " ".join(f"w{n % 3}x{k}" for k in range(3400)),
            1,
        )
        for n in range(12)
    ]
    rare_rows = [
        (
            "rare",
            str(n),
            day(0),
            "",
            " ".join(f"rare{k}" for k in list(range(10)) * 60),
            1,
        )
        for n in range(3)
    ]
    topic_mix_df = topic_mix(
        make_dataframe(spark, VIDEO_STATICS, common_rows + rare_rows),
        make_dataframe(spark, STOP_WORDS, []),
        topics=4,
    )
    [(top_terms,)] = collect_sorted_rows(
        topic_mix_df.filter("channel_id = 'rare' AND share > 0.9"), "top_terms"
    )
    assert all(term.startswith("rare") for term in top_terms.split())


def test_topic_shares_sum_to_one_per_channel(spark, awkward_folder):
    totals = (
        description_topics(spark, awkward_folder)
        .groupBy("channel_id", "videos")
        .sum("share")
        .collect()
    )
    assert (
        len(totals)
        == Tables(spark, awkward_folder)
        .video_statics.select("channel_id")
        .distinct()
        .count()
    )
    assert all(
        total == (pytest.approx(1) if video_count else None)
        for _, video_count, total in totals
    )


@pytest.mark.parametrize("model", [channel_segments, description_topics])
def test_models_return_no_rows_for_empty_input(spark, empty_folder, model):
    assert model(spark, empty_folder).isEmpty()
