"""Test write leases with concurrent, blocked, stalled and crashed writers."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from reeltally.schemas import BUNDLE_VIDEOS, VIDEO_STATICS, VIDEO_VARIABLES
from reeltally.session import run_concurrently
from reeltally.sources import leases
from reeltally.sources.leases import TERM_SETTING, WAIT_SETTING, LeaseError, lease
from reeltally.sources.stored import StoredTable
from tests.helpers import (
    get_data_file_mtimes,
    day,
    make_dataframe,
    collect_sorted_rows,
    settings,
)


def enter(spark, folder):
    with lease(spark, str(folder)):
        return True


def run_as_another_writer(action, *args):
    with ThreadPoolExecutor(1) as pool:
        return pool.submit(action, *args).result()


def test_lease_serializes_writers_and_cleans_up_lease_files(spark, tmp_path):
    active_writers, active_counts = [], []

    def write(writer_id):
        with lease(spark, str(tmp_path)):
            active_writers.append(writer_id)
            time.sleep(0.02)
            active_counts.append(len(active_writers))
            active_writers.remove(writer_id)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(write, range(10)))
    assert active_counts == [1] * 10 and not list(tmp_path.iterdir())


def test_lease_is_renewed_and_inherited_by_concurrent_actions(spark, tmp_path):
    with settings(spark, {TERM_SETTING: "3", WAIT_SETTING: "0"}), lease(
        spark, str(tmp_path)
    ):
        time.sleep(3.5)
        assert run_concurrently(spark, [lambda: enter(spark, tmp_path)]) == [True]
        with pytest.raises(LeaseError, match="another writer holds"):
            run_as_another_writer(enter, spark, tmp_path)


def test_orphaned_lease_blocks_writers_until_it_expires(spark, tmp_path):
    orphaned_lease_file = tmp_path / "claim"
    orphaned_lease_file.touch()
    with settings(spark, {WAIT_SETTING: "0"}):
        with pytest.raises(LeaseError):
            enter(spark, tmp_path)
        os.utime(orphaned_lease_file, (0, time.time() - leases.DEFAULT_TERM - 5))
        assert enter(spark, tmp_path) and orphaned_lease_file.exists()


def test_writer_with_expired_lease_fails_before_writing(spark, tmp_path):
    fact_table = StoredTable(spark, str(tmp_path), VIDEO_VARIABLES)
    with settings(spark, {TERM_SETTING: "0.2"}), mock.patch.object(
        leases._Lease, "_renew"
    ):
        with pytest.raises(LeaseError, match="not renewed"), fact_table.lease():
            time.sleep(0.3)
            fact_table.append(
                make_dataframe(spark, VIDEO_VARIABLES, [("v", day(1), 1, 0, 0)])
            )
    assert not get_data_file_mtimes(fact_table.path)
