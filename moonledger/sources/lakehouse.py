"""Storage for the publishing jobs: Parquet tables under a root folder, registered and tagged in the Spark catalog."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moonledger.functions.expressions import identifier, literal
from moonledger.operators.expectations import (
    Expectation,
    ExpectationError,
    count_failures,
)
from moonledger.sources.storage import Folder, VersionedTable, find_versioned_tables

CATALOG = "spark_catalog"

log = logging.getLogger(__name__)


class Lakehouse:
    """Tables stored under ``<root>/<layer>/<name>`` and registered in the catalog as ``<prefix><layer>.<name>``.

    Replacing a table writes a new version alongside the old one and then points the catalog at it. Readers see the
    last committed version while a refresh runs or after it fails. Old versions can be listed but are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path
        self.prefix = prefix

    @classmethod
    def temporary(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty lakehouse in the checkpoint directory. Its files are deleted when the application exits."""
        return cls(
            spark,
            Folder.scratch(spark, "lakehouse").path,
            f"run_{uuid.uuid4().hex[:12]}_",
        )

    def schema(self, layer: str) -> str:
        """The ``catalog.schema`` that holds a layer."""
        return f"{CATALOG}.{self.prefix}{layer}"

    def table_name(self, layer: str, name: str) -> str:
        """Return the quoted, fully qualified name of a table."""
        return identifier(CATALOG, self.prefix + layer, name)

    def replace(self, layer: str, name: str, df: DataFrame, comment: str) -> DataFrame:
        """Publish a DataFrame as the new version of a table and return the table."""
        location = self._versions(layer, name).replace(df)
        self.register(layer, name, location, df.schema, comment)
        return self.spark.table(self.table_name(layer, name))

    def has(self, layer: str, name: str) -> bool:
        """Return whether any version of a table has been published."""
        return bool(self._versions(layer, name).current())

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the latest committed version of a table, even if it is not registered in this session's catalog."""
        return self.spark.read.parquet(self.location(layer, name))

    def superseded(self) -> list[str]:
        """List the folders of superseded table versions and abandoned writes, for the storage retention job."""
        tables = find_versioned_tables(
            self._folder, "{bronze/*,silver/*,gold/*,quarantine/*,live/*/*}"
        )
        return [
            path
            for table in tables
            for path in VersionedTable(self.spark, f"{self.root}/{table}").superseded()
        ]

    def attach(self, layer: str) -> None:
        """Re-register a layer's stored tables in the catalog, for sessions without a persistent metastore."""
        for path in find_versioned_tables(self._folder, f"{layer}/*"):
            name = path.removeprefix(f"{layer}/")
            if not self.spark.catalog.tableExists(self.table_name(layer, name)):
                location = self.location(layer, name)
                table_schema = self.read(layer, name).schema
                self.register(
                    layer, name, location, table_schema, f"Attached from {self.root}."
                )

    def register(
        self,
        layer: str,
        name: str,
        location: str,
        table_schema: StructType,
        comment: str,
    ) -> None:
        """Register existing Parquet files as an external table in a layer. The catalog never owns the files."""
        table = self.table_name(layer, name)
        location_sql = f"LOCATION {literal(location)}"
        if not self.spark.catalog.tableExists(table):
            self._create_schema(layer)
        elif self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"The name {table} is taken by a view or a managed table; choose another prefix"
            )
        elif (
            self.spark.table(table).schema.simpleString() == table_schema.simpleString()
        ):
            self.spark.sql(f"ALTER TABLE {table} SET {location_sql}")
            return
        else:
            self.spark.sql(f"DROP TABLE {table}")
        ddl = f"({table_schema.toNullable().toDDL()}) USING parquet {location_sql} {_table_metadata_sql(layer, comment)}"
        self.spark.sql(f"CREATE TABLE {table} {ddl}")

    def register_view(self, layer: str, name: str, query: str, comment: str) -> None:
        """Create or replace a view in a layer from a query over registered tables."""
        self._create_schema(layer)
        view = self.table_name(layer, name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} {_table_metadata_sql(layer, comment)} AS {query}"
        )

    def quality(self, layer: str, name: str) -> str:
        """Return the ``quality`` table property, which tags a table with its layer."""
        return self.spark.sql(
            f"SHOW TBLPROPERTIES {self.table_name(layer, name)} ('quality')"
        ).first()["value"]

    def quarantine(
        self,
        name: str,
        df: DataFrame,
        expectations: Sequence[Expectation],
        strict: bool,
    ) -> dict[str, int]:
        """Write suspect rows to ``quarantine.<name>`` and return the failure count for each violated expectation.

        Raises:
            ExpectationError: In strict mode, if a row violates an expectation. The rows are still written.
        """
        rule_names = ", ".join(rule.name for rule in expectations)
        quarantined_df = self.replace(
            "quarantine", name, df, f"Rows singled out while checking {rule_names}."
        )
        failures = count_failures(quarantined_df, expectations)
        if failures and strict:
            raise ExpectationError(failures)
        if failures:
            log.warning(
                "Broken expectations %s; see %s.%s",
                failures,
                self.schema("quarantine"),
                name,
            )
        return failures

    def location(self, layer: str, name: str) -> str:
        """Return the path of a table's latest committed version."""
        versions = self._versions(layer, name).current()
        if not versions:
            raise LookupError(
                f"{layer}.{name} has not been published under {self.root}"
            )
        return versions[max(versions)]

    def _versions(self, layer: str, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/{layer}/{name}")

    def _create_schema(self, layer: str) -> None:
        schema_name = identifier(CATALOG, self.prefix + layer)
        location = literal(f"{self.root}/{layer}")
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name} LOCATION {location}")


def _table_metadata_sql(layer: str, comment: str) -> str:
    return f"COMMENT {literal(comment)} TBLPROPERTIES ('quality' = {literal(layer)})"
