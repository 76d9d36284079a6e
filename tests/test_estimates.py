"""Compare sketches and samples with exact results, including on inputs large enough to cause approximation error."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from reeltally.plain_sql import load_sql
from reeltally.plans.analytics.estimates import (
    approx_distinct_titles,
    approx_top_words,
    approx_view_gain_quantiles,
    estimate_distinct_counts,
    stratified_sample,
    video_scatter_sample,
)
from reeltally.schemas import BUNDLE_VIDEOS, VIDEO_STATICS, VIDEO_VARIABLES
from reeltally.sources.tables import Tables
from tests.helpers import (
    day,
    collect_sorted_rows,
    run_sql,
    make_video_row,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_folder(tmp_path_factory):
    rng, size = np.random.default_rng(0), 60_000
    gains = rng.zipf(1.5, size).clip(max=10**9).tolist()
    word_ids = rng.zipf(1.2, size).tolist()
    tables = {
        VIDEO_STATICS: [
            ("c", f"v{n}", day(0), f"title {n // 2}", "", 1) for n in range(size)
        ],
        VIDEO_VARIABLES: [
            (f"v{n}", day(d), n + d * gains[n], 0, 0)
            for n in range(size)
            for d in (1, 2)
        ],
        BUNDLE_VIDEOS: [
            make_video_row(n, "v", 1, title=f"only{n} word{word_ids[n]}")
            for n in range(size)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def query_exact_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        """
        SELECT grain, start, count(*), count(DISTINCT video_id), count(DISTINCT title)
        FROM (SELECT *, unnest(['day', 'week', 'total']) AS grain,
                     unnest([extraction_day, date_trunc('week', extraction_day)::DATE]) AS start
              FROM video_variables JOIN video_statics USING (video_id))
        GROUP BY ALL ORDER BY ALL
        """,
    )
    for actual, expected in zip(
        collect_sorted_rows(approx_distinct_titles(spark, folder)),
        exact_rows,
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_quantiles_are_within_rank_error(spark, folder):
    gains_by_day = defaultdict(list)
    for _, gain_day, gain in query_exact_rows(folder, load_sql("daily_view_gains")):
        gains_by_day[gain_day].append(gain)
    actual = collect_sorted_rows(approx_view_gain_quantiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(
        (gain_day, len(values)) for gain_day, values in gains_by_day.items()
    )
    for gain_day, count, *estimates in actual:
        values = np.array(gains_by_day[gain_day])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1


def test_top_words_include_all_frequent_words_and_exclude_rare_words(spark, folder):
    exact_rows = query_exact_rows(
        folder,
        r"""
        SELECT snapshot_day, word, count(*), sum(count(*)) OVER (PARTITION BY snapshot_day)::BIGINT
        FROM (SELECT snapshot_day, unnest(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}')) AS word
              FROM (SELECT DISTINCT snapshot_day, title FROM bundle_videos))
        ANTI JOIN stop_words USING (word)
        GROUP BY snapshot_day, word
        """,
    )
    actual = {
        row[:2]: row[2:] for row in collect_sorted_rows(approx_top_words(spark, folder))
    }
    assert actual.keys() <= {row[:2] for row in exact_rows if row[2] >= 0.001 * row[3]}
    assert actual.keys() >= {row[:2] for row in exact_rows if row[2] >= 0.002 * row[3]}
    for snapshot_day, word, count, total in exact_rows:
        if (snapshot_day, word) in actual:
            assert actual[snapshot_day, word] == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )


def test_sample_is_unbiased_and_weights_sum_to_stratum_size(spark, folder):
    strata = defaultdict(set)
    for fact in query_exact_rows(
        folder, "SELECT extraction_day, * EXCLUDE (extraction_day) FROM video_variables"
    ):
        strata[fact[0], len(str(fact[2])) if fact[2] > 0 else 0].add(fact)
    sampled_rows = collect_sorted_rows(video_scatter_sample(spark, folder))
    assert len(set(sampled_rows)) == len(sampled_rows)
    assert Counter((row[0], row[5]) for row in sampled_rows) == {
        key: min(len(facts), 50) for key, facts in strata.items()
    }

    views = {
        key: np.array([fact[2] for fact in facts])
        for key, facts in strata.items()
        if len(facts) > 50
    }
    medians = {key: np.median(values) for key, values in views.items()}
    prob_below_median = {
        key: (values < medians[key]).mean() for key, values in views.items()
    }
    deviation = variance = 0.0
    for row in sampled_rows:
        key = (row[0], row[5])
        assert row[:5] in strata[key]
        assert row[6] == pytest.approx(max(len(strata[key]) / 50, 1))
        if key in views:
            deviation += (row[2] < medians[key]) - prob_below_median[key]
            variance += prob_below_median[key] * (1 - prob_below_median[key])
    assert abs(deviation) <= 4 * variance**0.5


def test_sample_and_distinct_counts_are_independent_of_row_order(spark, crowded_folder):
    tables = Tables(spark, crowded_folder)
    facts_df = tables.video_variables
    statics_df = tables.video_statics
    shuffled_df = facts_df.repartition(7).sortWithinPartitions(F.desc("view_count"))
    assert collect_sorted_rows(stratified_sample(facts_df)) == collect_sorted_rows(
        stratified_sample(shuffled_df)
    )
    assert collect_sorted_rows(stratified_sample(facts_df)) != collect_sorted_rows(
        stratified_sample(facts_df, seed=1)
    )
    assert collect_sorted_rows(
        estimate_distinct_counts(facts_df, statics_df)
    ) == collect_sorted_rows(estimate_distinct_counts(shuffled_df, statics_df))
