"""File sources and sinks: text, CSV, JSON and Parquet, plus SQL views over stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, fmt: str = "text", column: str | None = None) -> DataFrame:
    """One row ``value`` per line.

    ``fmt="text"`` reads text files; a table format (``parquet``, ``json``)
    reads the stored ``column`` of text, one line per row.
    """
    if fmt == "text":
        return spark.read.text(path)
    return spark.read.format(fmt).load(path).select(F.col(column or "value").alias("value"))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",",
             header: bool = False, infer: bool = False, **options: str) -> DataFrame:
    """CSV with a declared schema (DDL or StructType) or with inferred types.

    Inferred integer columns are widened to 64 bits, so the type does not
    depend on whether a sample happens to hold large values.

    With a header and a schema, columns are bound by header name
    (``enforceSchema`` off), so a file whose header lacks a declared column
    fails instead of silently shifting columns.  Missing trailing fields are NULL.
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower())
    if schema is not None:
        reader = reader.schema(schema)
        if header:
            reader = reader.option("enforceSchema", "false")
    elif infer:
        reader = reader.option("inferSchema", "true")
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.csv(path)
    if schema is None and infer:
        df = df.select(*[F.col(f.name).cast("long").alias(f.name) if isinstance(f.dataType, T.IntegerType) else F.col(f.name)
                         for f in df.schema.fields])
    return df


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet files."""
    return spark.read.parquet(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON-lines files, with an optional declared schema."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def register_file_view(spark: SparkSession, name: str, fmt: str, path: str, **options: str) -> None:
    """A temporary SQL view over stored files (Parquet, JSON or CSV)."""
    opts = ", ".join([f"path '{path}'"] + [f"{k} '{v}'" for k, v in options.items()])
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING {fmt} OPTIONS ({opts})")


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", legacy: bool = False) -> None:
    """Parquet files; ``legacy`` writes the Hive-compatible decimal and list layout."""
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.parquet.writeLegacyFormat")
    spark.conf.set("spark.sql.parquet.writeLegacyFormat", str(legacy).lower())
    try:
        df.write.mode(mode).parquet(path)
    finally:
        spark.conf.set("spark.sql.parquet.writeLegacyFormat", before)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; NULL fields are written explicitly so they read back as NULL."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


# A NULL marker for CSV copies, so that NULL and the empty string stay distinct.
CSV_NULL = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", header: bool = False, sep: str = ",",
              null_value: str = CSV_NULL) -> None:
    """CSV files; NULL is written as ``null_value`` and empty strings as quoted empties."""
    (df.write.mode(mode).option("header", str(header).lower()).option("sep", sep)
       .option("nullValue", null_value).option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def read_csv_copy(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False, sep: str = ",",
                  null_value: str = CSV_NULL) -> DataFrame:
    """Read back a copy written by :func:`write_csv` with its declared schema."""
    return (spark.read.schema(schema).option("header", str(header).lower()).option("sep", sep)
            .option("nullValue", null_value).option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .csv(path))
