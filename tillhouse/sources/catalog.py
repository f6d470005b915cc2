"""Publish raw data and marts as Spark catalog tables, and the models between them as views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import repartition_for_write
from tillhouse.sources.feeds import Feed
from tillhouse.sources.filesystem import Location
from tillhouse.workspace import create_temp_folder


def resolve_warehouse_root(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a temporary folder to use as the warehouse root.

    A persistent catalog requires `output_dir`, since its tables would outlive a temporary folder.
    """
    if output_dir:
        return output_dir
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        raise ValueError("Tables in a lasting catalog need an output folder")
    return create_temp_folder(spark, "warehouse")


def schema_name(custom_name: str | None, default_name: str) -> str:
    """Return the trimmed custom schema name with no prefix added, or the default if it is blank."""
    return (custom_name or "").strip() or default_name


@dataclass(frozen=True)
class Description:
    """A view's comment and its column comments, in column order."""

    summary: str
    columns: Mapping[str, str]


@dataclass(frozen=True)
class Namespace:
    """A catalog schema whose table data is stored under `root`."""

    spark: SparkSession
    name: str
    root: str

    def qualify(self, relation: str) -> str:
        return f"{_quote_identifier(self.name)}.{_quote_identifier(relation)}"

    def create(self) -> Namespace:
        """Create the schema if it does not exist."""
        location = _quote_literal(Location(self.spark, f"{self.root}/{self.name}").path)
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(self.name)} LOCATION {location}"
        )
        return self

    def read(self, relation: str) -> DataFrame:
        return self.spark.table(self.qualify(relation))

    def publish_view(
        self, name: str, query: str, description: Description | None = None
    ) -> None:
        view_spec = self.qualify(name)
        if description is not None:
            column_specs = (
                f"{_quote_identifier(column)} COMMENT {_quote_literal(comment)}"
                for column, comment in description.columns.items()
            )
            view_spec += f" ({', '.join(column_specs)}) COMMENT {_quote_literal(description.summary)}"
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_spec} AS {query}")

    def publish_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Create or replace a Parquet table. Set `gathered` if `df` is already repartitioned."""
        location = Location(self.spark, f"{self.root}/{self.name}/{name}")
        self._forget(name)
        if partition_by and not gathered:
            df = repartition_for_write(df, *partition_by)
        df.write.saveAsTable(
            self.qualify(name),
            "parquet",
            "overwrite",
            list(partition_by) or None,
            path=location.claim(),
            partitionOverwriteMode="static",
        )

    def attach_table(
        self, name: str, path: str, schema: StructType, nested: bool = False
    ) -> None:
        """Register existing Parquet files as an external table, without copying them.

        Set `nested` to read subfolders recursively, which disables partition discovery.
        """
        self._forget(name)
        absolute_path = Location(self.spark, path).path
        self.spark.catalog.createTable(
            self.qualify(name),
            absolute_path,
            "parquet",
            schema,
            recursiveFileLookup=str(nested),
        )

    def _forget(self, name: str) -> None:
        """Drop an external table if it exists. Raise for a managed one, whose data would be lost."""
        qualified_name = self.qualify(name)
        if self.spark.catalog.tableExists(qualified_name):
            if self.spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} holds data of its own and will not be replaced"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")


class Warehouse:
    """The raw, staging and mart schemas. A layer with no schema name uses the current schema."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw: str | None = "raw",
        staging: str | None = "staging",
        marts: str | None = "marts",
    ) -> None:
        default_schema = spark.catalog.currentDatabase()
        self.spark = spark
        self.raw = Namespace(spark, schema_name(raw, default_schema), root)
        self.staging = Namespace(spark, schema_name(staging, default_schema), root)
        self.marts = Namespace(spark, schema_name(marts, default_schema), root)

    def source_table(self, feed: Feed) -> DataFrame:
        """Read the raw table of a declared feed."""
        return self.raw.read(feed.table)

    def publish_model(
        self, name: str, query: str, description: Description | None = None
    ) -> None:
        """Create or replace a staging or intermediate model as a view in the staging schema."""
        self.staging.create().publish_view(name, query, description)

    def publish_mart(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        gathered: bool = False,
    ) -> None:
        """Create or replace a mart as a table in the marts schema."""
        self.marts.create().publish_table(name, df, partition_by, gathered)


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
