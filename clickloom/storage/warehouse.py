"""A directory of tables, with namespaces that isolate development runs from production."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom.storage.files import Folder
from clickloom.storage.scratch import scratch_folder
from clickloom.storage.tables import Layout, Table

PRODUCTION_ENVIRONMENTS = ("prod", "production")


@dataclass(frozen=True)
class Warehouse:
    """The tables in one namespace, each stored at ``<folder>/<namespace>/<table>``."""

    spark: SparkSession
    folder: str
    namespace: str = "default"

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str | None = None, environment: str = "dev"
    ) -> Warehouse:
        """Open the ``staging`` namespace in production, else ``default``. ``folder`` defaults to a new scratch path."""
        namespace = "staging" if environment in PRODUCTION_ENVIRONMENTS else "default"
        return cls(spark, folder or scratch_folder(spark, "warehouse"), namespace)

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.namespace}/{name}"

    def table(self, name: str, layout: Layout | None = None) -> Table:
        return Table(self.spark, self.path(name), layout)

    def table_names(self) -> list[str]:
        """List the tables that have a committed version."""
        names = Folder(self.spark, self.folder).names(self.namespace)
        return sorted(name for name in names if self.table(name).exists)

    def store(
        self, name: str, df: DataFrame, layout: Layout | None = None
    ) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        return self.table(name, layout).overwrite(df).read()

    def create_views(self) -> None:
        """Register each table's current snapshot as a temporary view with the same name."""
        for name in self.table_names():
            self.table(name).read().createOrReplaceTempView(name)

    def register(self, name: str) -> None:
        """Compact a table and register it in the Spark catalog as the external table ``<namespace>.<name>``.

        Other applications and engines can then read it. The switch from the previous version is atomic.
        """
        table = self.table(name)
        location = table.plain_folder()
        qualified_name = f"`{self.namespace}`.`{name}`"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.namespace}` LOCATION {{home}}",
            home=self.path("_managed"),
        )
        if not self.spark.catalog.tableExists(qualified_name):
            schema = table.read().schema
            self.spark.catalog.createTable(
                qualified_name, location, "parquet", schema, recursiveFileLookup="true"
            )
        elif self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{qualified_name} is in the catalog already, but not as an external table"
            )
        elif self.spark.table(qualified_name).dtypes != table.read().dtypes:
            raise ValueError(
                f"{qualified_name} is in the catalog with other columns; drop it there first"
            )
        else:
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {{folder}}", folder=location
            )
