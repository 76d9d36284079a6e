"""Test that all writes to a bucketed warehouse preserve bucketing, so history queries need no shuffle."""

import pytest
from reeltally.plans.marts.videos import video_mart, compute_video_deltas
from reeltally.schemas import VIDEO_STATICS, VIDEO_VARIABLES, WAREHOUSE_TABLES
from reeltally.sources.warehouse import Warehouse
from tests.helpers import (
    day,
    populate_warehouse,
    get_final_plan,
    make_dataframe,
    collect_sorted_rows,
    settings,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def bucketed(spark, tmp_path):
    return Warehouse(spark, tmp_path.name, str(tmp_path)).create(buckets=3)


def test_partition_rewrites_preserve_bucketing_across_catalogs(spark, bucketed):
    video_ids = [f"video {i}" for i in range(12)]
    statics = [("c", video_id, day(0), "", "", 1) for video_id in video_ids]
    populate_warehouse(
        bucketed,
        {
            VIDEO_STATICS: statics,
            VIDEO_VARIABLES: [
                (v, day(n), n, 0, 0) for v in video_ids for n in (1, 2, 3)
            ],
        },
    )
    fact_table = bucketed[VIDEO_VARIABLES]
    fact_table.replace_days(
        make_dataframe(
            spark,
            VIDEO_VARIABLES,
            [(video_id, day(3), 8, 0, 0) for video_id in video_ids],
        )
    )
    fact_table.remove(fact_table.read([day(2)]), [day(2)])
    bucketed[VIDEO_STATICS].remove(make_dataframe(spark, VIDEO_STATICS, statics[:1]))

    tables = Warehouse(spark, f"{bucketed.name}_again", bucketed.path).open().read()
    with settings(spark, NO_BROADCAST_CONF):
        mart_df = video_mart(
            compute_video_deltas(tables[VIDEO_VARIABLES], tables[VIDEO_STATICS])
        )
        assert "Exchange" not in get_final_plan(mart_df)
        gains_df = mart_df.filter(
            "attribute = 'viewCount' AND analysis_type = 'Evolution'"
        )
        assert collect_sorted_rows(gains_df, "video_id", "metric_value") == sorted(
            (video_id, 7) for video_id in video_ids[1:]
        )
    assert len(spark.catalog.listTables(bucketed.name)) == 4


def test_rejects_changing_bucket_count_of_existing_warehouse(bucketed, warehouse):
    bucketed.create(buckets=3)
    for existing in (bucketed, warehouse):
        with pytest.raises(ValueError, match="new warehouse"):
            existing.create(buckets=5)
