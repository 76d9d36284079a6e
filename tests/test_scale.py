"""Tests for physical plan properties that query results on small tables would not reveal."""

import re
from collections import Counter
from unittest import mock
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from reeltally.operators.joins import join_skewed
from reeltally.operators.picks import first_by
from reeltally.plans.analytics.estimates import video_scatter_sample
from reeltally.plans.analytics.keywords import channel_keywords
from reeltally.plans.analytics.video_growth import top_videos_per_channel
from reeltally.plans.dashboard.word_clouds import top_words
from reeltally.plans.inspection.lookups import video_point_lookup
from reeltally.plans.loading.bundle_checks import profile
from reeltally.plans.loading.rules import get_first_versions
from reeltally.plans.marts.videos import video_mart, compute_video_deltas
from reeltally.plans.models import forecast
from reeltally.schemas import (
    BUNDLE_VIDEOS,
    VIDEO_MART,
    VIDEO_RESPONSES,
    VIDEO_STATICS,
    VIDEO_VARIABLES,
)
from reeltally.session import run_concurrently
from reeltally.sources.bundles import split_lines
from reeltally.sources.marts import DayPartitionedRows
from reeltally.sources.tables import Tables
from tests.helpers import (
    day,
    get_final_plan,
    make_dataframe,
    collect_sorted_rows,
    settings,
    make_video_row,
)

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.maxMetadataStringLength": "1000",
}


def get_plan_at_scale(spark, build_df):
    with settings(spark, LARGE_SCALE_CONF):
        return build_df()._jdf.queryExecution().executedPlan().toString()


def collect_stage_metrics(spark, action):
    """Run an action and return the stage metrics of its Spark jobs."""
    sc, job_group = spark.sparkContext, uuid4().hex
    run_concurrently(spark, [lambda: (sc.setJobGroup(job_group, job_group), action())])
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Skipped stages may be missing because Spark evicts them from the status store first.
    return [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, action):
    """Run an action and return the number of shuffle records its Spark jobs write."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every DataFrame written as Parquet."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(spark):
    skewed_df = spark.range(200_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, -1, id % 997)")
    )
    with settings(
        spark,
        LARGE_SCALE_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"},
    ):
        joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
        )


def test_video_mart_shuffles_each_table_once_and_prunes_text_columns(
    spark, sample_folder
):
    tables = Tables(spark, sample_folder)
    plan = get_plan_at_scale(
        spark,
        lambda: video_mart(
            compute_video_deltas(tables.video_variables, tables.video_statics)
        ),
    )
    assert plan.count("Exchange") == 2
    assert "descr" not in plan


@pytest.mark.parametrize(
    "query", [top_videos_per_channel, channel_keywords, top_words, video_scatter_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, sample_folder, query):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_plan_at_scale(spark, lambda: query(spark, sample_folder)),
    )


def test_point_lookup_filter_is_pushed_down_to_scan(spark, sample_folder):
    assert "EqualTo(video_id,v)" in get_plan_at_scale(
        spark, lambda: video_point_lookup(spark, sample_folder, "v")
    )


def test_day_partitioned_mart_is_published_without_sorting(spark, sandbox):
    rows = [
        ("c", day(n), video_id, "viewCount", "Actuals", 1.0)
        for n in (1, 2, 3)
        for video_id in ("v", "two\nlines")
    ]
    mart_df = make_dataframe(spark, VIDEO_MART, rows).coalesce(1)
    stages = collect_stage_metrics(
        spark, lambda: sandbox.marts.publish({VIDEO_MART: DayPartitionedRows(mart_df)})
    )
    assert stages and not any(stage.peakExecutionMemory() for stage in stages)
    assert collect_sorted_rows(sandbox.marts.read(VIDEO_MART)) == collect_sorted_rows(
        mart_df
    )


def test_publishes_all_rows_when_day_partitions_exceed_open_file_limit(spark, sandbox):
    rows = [
        (None, day(n % 70), ("v", None)[n // 70 % 2], "viewCount", "Actuals", 1.0)
        for n in range(210)
    ]
    mart_df = make_dataframe(spark, VIDEO_MART, rows).coalesce(1)
    assert (
        len(
            sandbox.marts.publish({VIDEO_MART: DayPartitionedRows(mart_df)}).days(
                VIDEO_MART
            )
        )
        == 70
    )
    assert collect_sorted_rows(sandbox.marts.read(VIDEO_MART)) == collect_sorted_rows(
        mart_df
    )


def test_bundles_spanning_many_days_are_written_without_shuffle(spark, sandbox):
    bundle_df = make_dataframe(
        spark,
        BUNDLE_VIDEOS,
        [make_video_row(row_id, "v", row_id % 70) for row_id in range(210)],
    ).coalesce(1)
    dfs_by_table = split_lines(bundle_df, [VIDEO_STATICS])
    original_conf = spark.conf.getAll
    assert count_shuffled_rows(spark, lambda: sandbox.bundles.write(dfs_by_table)) == 0
    assert collect_sorted_rows(
        sandbox.bundles[VIDEO_STATICS].read()
    ) == collect_sorted_rows(dfs_by_table[VIDEO_STATICS])
    assert spark.conf.getAll == original_conf


def test_profile_distinguishes_rows_with_same_concatenated_text(spark):
    texts = [
        ("ab", "c"),
        ("a", "bc"),
        ("abc", ""),
        ("abc", None),
        (None, "abc"),
        ("-", "abc"),
        (None, "abc"),
    ]
    rows = [
        make_video_row(row_id, "v", 1, title=title, descr=descr)
        for row_id, (title, descr) in enumerate(texts)
    ]
    assert collect_sorted_rows(
        profile({VIDEO_STATICS: make_dataframe(spark, BUNDLE_VIDEOS, rows)})
    ) == [("video_statics", day(1), 7, 6, 3)]


def test_get_first_versions_sorts_only_earliest_rows_per_video(spark):
    daily_rows = [
        make_video_row(100 * n + video_index, str(video_index), n, title=f"day {n}")
        for n in range(2, 42)
        for video_index in range(50)
    ]
    edge_case_rows = [
        make_video_row(1, "0", 1, title=None),
        make_video_row(2, "1", 9, title="undated", snapshot_day=None),
    ]
    with mock.patch(
        "reeltally.plans.loading.rules.first_by", wraps=first_by
    ) as first_by_spy:
        first_versions_df = get_first_versions(
            make_dataframe(spark, BUNDLE_VIDEOS, daily_rows + edge_case_rows),
            VIDEO_STATICS,
        )
    assert first_by_spy.call_args.args[0].count() < len(daily_rows) / 10
    assert collect_sorted_rows(first_versions_df, "title") == [("day 2",)] * 49 + [
        ("undated",)
    ]


def test_forecast_examples_have_bounded_partition_sizes(spark, monkeypatch):
    monkeypatch.setattr(forecast, "_SNAPSHOTS_PER_TASK", 200)
    facts_df = make_dataframe(
        spark,
        VIDEO_VARIABLES,
        [
            (str(video_index), day(n), n, 0, 0)
            for video_index in range(2000)
            for n in (1, 2)
        ],
    )
    examples_df = forecast.build_examples(
        facts_df, make_dataframe(spark, VIDEO_STATICS, [("c", "0", day(0), "", "", 1)])
    )
    partition_sizes = Counter(
        row.task
        for row in examples_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 4000 and max(partition_sizes.values()) < 300


def test_forecast_errors_do_not_depend_on_partition_count(spark, monkeypatch):
    rows = [
        (str(video_index), day(n), video_index * n * (60 - n) + n % 3, 0, 0)
        for video_index in range(100)
        for n in range(1, 21)
    ]
    tables = make_dataframe(spark, VIDEO_VARIABLES, rows), make_dataframe(
        spark, VIDEO_STATICS, [("c", "0", day(0), "", "", 1)]
    )
    baseline_errors = forecast.compute_forecast_errors(
        forecast.backtest(*tables)
    ).first()
    monkeypatch.setattr(forecast, "_SNAPSHOTS_PER_TASK", 100)
    repartitioned_errors = forecast.compute_forecast_errors(
        forecast.backtest(*tables)
    ).first()
    assert tuple(repartitioned_errors) == pytest.approx(
        tuple(baseline_errors), rel=1e-6
    )
    assert baseline_errors.videos == 100
