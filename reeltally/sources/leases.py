"""File-based leases that limit a store to one writer at a time, across processes and machines.

A writer atomically creates its own lock file and then lists all lock files. If no other is live, it holds the lease;
otherwise it removes its file and retries. Of two competing writers, at least one sees the other, so this only requires
list-after-write consistency, which object stores also provide. The holder renews its lock file while it works. A lock
file left by a crashed process is never deleted, but is ignored once its TTL expires.
"""

from __future__ import annotations

import logging
import random
import threading
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession

from reeltally.sources import files

log = logging.getLogger(__name__)

# The lease TTL, measured from the last renewal, and the timeout for acquiring a lease.
TERM_SETTING = "spark.reeltally.lease.seconds"
DEFAULT_TERM = 300
WAIT_SETTING = "spark.reeltally.lease.waitSeconds"
DEFAULT_WAIT = 3600

_RENEWALS_PER_TTL = 5
_MAX_BACKOFF_SECONDS = 10.0

_held_leases: ContextVar[Mapping[str, _Lease]] = ContextVar("held", default={})


class LeaseError(RuntimeError):
    """Raised when acquiring a lease times out, or a lease expires while held."""


@contextmanager
def lease(spark: SparkSession, folder: str) -> Iterator[None]:
    """Acquire the lease whose lock files are in `folder`, waiting if necessary, and hold it while the block runs.

    The lease is reentrant for the holder and the actions it runs concurrently. Each re-entry checks for expiry, so
    a writer that stalled for a full TTL fails before its next write.
    """
    folder = files.get_qualified_path(spark, folder)
    if folder in _held_leases.get():
        _held_leases.get()[folder].check()
        yield
        return
    with _acquire_lease(spark, folder) as acquired_lease, acquired_lease.kept_alive():
        token = _held_leases.set({**_held_leases.get(), folder: acquired_lease})
        try:
            yield
            acquired_lease.check()
        finally:
            _held_leases.reset(token)


@contextmanager
def _acquire_lease(spark: SparkSession, folder: str) -> Iterator[_Lease]:
    ttl = float(spark.conf.get(TERM_SETTING, str(DEFAULT_TERM)))
    deadline = time.monotonic() + float(spark.conf.get(WAIT_SETTING, str(DEFAULT_WAIT)))
    backoff = 0.1
    while True:
        requested_at = time.monotonic()
        with files.marker_until_done(spark, folder) as lock_name:
            mtimes = files.get_modification_times(spark, folder)
            # Measure lock file age with the file system's clock to avoid clock skew between writers.
            now = mtimes.pop(lock_name)
            if all(now - mtime > ttl for mtime in mtimes.values()):
                yield _Lease(spark, f"{folder}/{lock_name}", ttl, requested_at)
                return
        if time.monotonic() >= deadline:
            raise LeaseError(f"another writer holds {folder}")
        log.info("waiting for another writer to give up %s", folder)
        time.sleep(random.uniform(0, backoff))
        backoff = min(2 * backoff, _MAX_BACKOFF_SECONDS)


class _Lease:
    def __init__(
        self, spark: SparkSession, path: str, ttl: float, created_at: float
    ) -> None:
        self._spark = spark
        self._path = path
        self._term = ttl
        self._ends_at = created_at + ttl

    def check(self) -> None:
        if time.monotonic() >= self._ends_at:
            raise LeaseError(
                f"{self._path} was not renewed in time, so another writer may have taken over"
            )

    @contextmanager
    def kept_alive(self) -> Iterator[None]:
        stop_event = threading.Event()

        def run_heartbeat() -> None:
            while (
                not stop_event.wait(self._term / _RENEWALS_PER_TTL)
                and time.monotonic() < self._ends_at
            ):
                self._renew()

        heartbeat_thread = threading.Thread(target=run_heartbeat, daemon=True)
        heartbeat_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            heartbeat_thread.join()

    def _renew(self) -> None:
        started_at = time.monotonic()
        try:
            files.write_text(self._spark, self._path, "")
        except Py4JError:
            log.warning("could not renew %s; trying again", self._path, exc_info=True)
        else:
            if time.monotonic() < self._ends_at:
                self._ends_at = started_at + self._term
