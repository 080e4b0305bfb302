"""SQL access to partitioned Parquet folders through the application's own catalog.

Folders are registered as external tables, so queries benefit from partition pruning and file columns are resolved
by name. Each folder records its table names under ``_names`` so that writers can add new partitions to the catalog.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import SparkSession

from skytally.sources import folders


def register(
    spark: SparkSession,
    name: str,
    folder: str,
    schema_ddl: str,
    partition_columns: Sequence[str],
) -> None:
    """Create an external table over `folder` with no partitions yet, replacing any external table of that name."""
    drop_external_table(spark, name)
    spark.sql(
        f"CREATE TABLE IDENTIFIER(:name) ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_columns)}) LOCATION {_quote_sql_string(folders.get_qualified_uri(spark, folder))}",
        args={"name": name},
    )
    folders.touch(spark, f"{folder}/_names/{name}")


def drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists, keeping its files. Reject managed tables and views to avoid data loss."""
    if not spark.catalog.tableExists(name):
        return
    if _describe_table(spark, name).get("Type") != "EXTERNAL":
        raise ValueError(f"{name} is not an external table; choose another name.")
    spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def find_tables_by_location(spark: SparkSession, folder: str) -> list[str]:
    """Return the table names under which `folder` is registered in this catalog."""
    existing_tables = filter(
        spark.catalog.tableExists, folders.names(spark, f"{folder}/_names")
    )
    locations = (
        (name, location)
        for name in existing_tables
        if (location := _describe_table(spark, name).get("Location"))
    )
    return [
        name
        for name, location in locations
        if folders.get_qualified_uri(spark, location)
        == folders.get_qualified_uri(spark, folder)
    ]


def partitions(spark: SparkSession, name: str) -> list[str]:
    """List a table's partitions as relative paths such as ``day=2022-10-29/hour=14``."""
    return [
        row[0]
        for row in spark.sql(
            "SHOW PARTITIONS IDENTIFIER(:name)", args={"name": name}
        ).collect()
    ]


def add_partitions(
    spark: SparkSession, name: str, partition_paths: Collection[str]
) -> None:
    if partition_paths:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS {' '.join(map(_format_partition_spec, partition_paths))}",
            args={"name": name},
        )


def drop_partitions(
    spark: SparkSession, name: str, partition_paths: Collection[str]
) -> None:
    """Drop partitions from the catalog. The table is external, so their files are kept."""
    if partition_paths:
        spark.sql(
            f"ALTER TABLE IDENTIFIER(:name) DROP IF EXISTS {', '.join(map(_format_partition_spec, partition_paths))}",
            args={"name": name},
        )


def _describe_table(spark: SparkSession, name: str) -> dict[str, str]:
    return {
        row[0]: row[1]
        for row in spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", args={"name": name}
        ).collect()
    }


def _format_partition_spec(partition: str) -> str:
    column_values = (part.split("=", 1) for part in partition.split("/"))
    return f"PARTITION ({', '.join(f'`{column}` = {_quote_sql_string(value)}' for column, value in column_values)})"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
