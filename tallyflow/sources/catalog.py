"""Catalog tables: list databases, create a table if missing, append, read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_databases(spark: SparkSession) -> list[str]:
    """Names of the catalog's databases."""
    return [d.name for d in spark.catalog.listDatabases()]


def create_table_if_missing(spark: SparkSession, database: str, table: str, ddl: str, location: str | None = None,
                            fmt: str = "parquet") -> None:
    """Create the database and an external ``fmt`` table at ``location`` unless they exist."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({ddl}) USING {fmt}{where}")


def append_table(df: DataFrame, name: str) -> None:
    """Append rows to a catalog table by column name; the table is created if it is missing."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        target = spark.table(name).columns
        df.select(*target).write.mode("append").insertInto(name)
    else:
        df.write.mode("append").saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name."""
    return spark.table(name)
