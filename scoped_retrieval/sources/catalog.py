"""Helpers for managing catalog tables by qualified name.

The tables are external, so dropping or replacing one never deletes files that a reader is using.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DATA_VERSION_PROPERTY = "scoped_retrieval.edition"


def build_qualified_name(*parts: str) -> str:
    """Quote and join name parts into an identifier that is safe to use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_schema(spark: SparkSession, name: str, location: str) -> None:
    """Create a schema if it does not exist."""
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
        {"name": name, "folder": location},
    )


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def overwrite_table(
    df: DataFrame, name: str, location: str, file_format: str = "parquet"
) -> None:
    """Create or replace a table, writing its files to ``location``, which must not exist yet."""
    df.write.format(file_format).save(location)
    spark = df.sparkSession
    drop_table(spark, name)
    spark.catalog.createTable(name, location, file_format, df.schema)


def append_table(df: DataFrame, name: str, file_format: str = "parquet") -> None:
    """Append rows to a table, matching columns by name. Does not check for duplicate keys."""
    df.write.format(file_format).mode("append").saveAsTable(name)


def create_partitioned_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_column: str,
    location: str,
    file_format: str,
) -> None:
    """Create an empty table with ``schema`` plus a BIGINT partition column."""
    spark.sql(
        f"""CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}, {build_qualified_name(partition_column)} BIGINT)
        USING {build_qualified_name(file_format)} PARTITIONED BY ({build_qualified_name(partition_column)}) LOCATION :folder""",
        {"name": name, "folder": location},
    )


def add_partitions(
    spark: SparkSession, name: str, partition_column: str, locations: Mapping[int, str]
) -> None:
    """Add partitions to a table in a single statement, skipping any that already exist."""
    if locations:
        partition_specs = " ".join(
            f"PARTITION ({build_qualified_name(partition_column)} = {n}) LOCATION :p{n}"
            for n in locations
        )
        location_params = {
            f"p{partition_id}": location for partition_id, location in locations.items()
        }
        statement = f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {partition_specs}"
        spark.sql(statement, {"name": name, **location_params})


def set_partition_location(
    spark: SparkSession,
    name: str,
    partition_column: str,
    partition_id: int,
    location: str | None,
) -> None:
    """Atomically set a partition's location, or drop the partition if ``location`` is None."""
    partition_spec = (
        f"PARTITION ({build_qualified_name(partition_column)} = {partition_id})"
    )
    action = (
        f"{partition_spec} SET LOCATION :folder"
        if location
        else f"DROP IF EXISTS {partition_spec}"
    )
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:name) {action}",
        {"name": name, "folder": location or ""},
    )


def get_data_version(spark: SparkSession, name: str) -> str:
    """Return the version from :func:`set_data_version`, or "" if unset or the table is missing."""
    if not spark.catalog.tableExists(name):
        return ""
    properties = spark.sql("SHOW TBLPROPERTIES IDENTIFIER(:name)", {"name": name})
    return dict(properties.collect()).get(_DATA_VERSION_PROPERTY, "")


def set_data_version(spark: SparkSession, name: str, data_version: str) -> None:
    """Record the data version that the catalog points to as a table property."""
    statement = f"ALTER TABLE IDENTIFIER(:name) SET TBLPROPERTIES ('{_DATA_VERSION_PROPERTY}' = :edition)"
    spark.sql(statement, {"name": name, "edition": data_version})
