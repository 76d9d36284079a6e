"""An isolated environment for running write jobs against copies of real tables."""

from __future__ import annotations

import atexit
from collections.abc import Iterable
from functools import partial
from uuid import uuid4

from pyspark.sql import SparkSession

from reeltally.schemas import WAREHOUSE_TABLES, Table
from reeltally.session import run_concurrently
from reeltally.sources.bundles import BundleFolder
from reeltally.sources.marts import MartStore
from reeltally.sources.quarantine import Quarantine
from reeltally.sources.scratch import make_scratch_folder
from reeltally.sources.tables import read_table
from reeltally.sources.warehouse import Warehouse


class Sandbox:
    """Empty stores in a new scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = make_scratch_folder(spark, "sandbox")
        self.bundles = BundleFolder(spark, f"{self.path}/bundles")
        self.quarantine = Quarantine(spark, f"{self.path}/quarantine")
        self.marts = MartStore(spark, f"{self.path}/marts")

    def copy_warehouse(
        self, source_folder: str, tables: Iterable[Table] = WAREHOUSE_TABLES
    ) -> Warehouse:
        """Create a warehouse and populate `tables` from the tables with the same names in `source_folder`."""
        warehouse = Warehouse(
            self.spark, f"reeltally_sandbox_{uuid4().hex}", f"{self.path}/warehouse"
        ).create()
        if self.spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(self._unregister, warehouse)
        copy_actions = (
            partial(
                warehouse[table].append, read_table(self.spark, source_folder, table)
            )
            for table in tables
        )
        run_concurrently(self.spark, copy_actions)
        return warehouse

    def _unregister(self, sandbox_warehouse: Warehouse) -> None:
        """Drop the sandbox database so that a persistent catalog does not point to deleted scratch files."""
        if SparkSession.getActiveSession() is not None:
            self.spark.sql(f"DROP DATABASE IF EXISTS {sandbox_warehouse.name} CASCADE")
