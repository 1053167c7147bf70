"""Named functions for SQL text.

The built-in ones are SQL functions (``CREATE TEMPORARY FUNCTION … RETURN``),
so Catalyst inlines them and they stay inside generated code.  A caller's
own Python function can be registered as a vectorized pandas UDF.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SQL_FUNCTIONS = {
    "name_length": "CREATE OR REPLACE TEMPORARY FUNCTION name_length(s STRING) RETURNS INT RETURN char_length(s)",
    "ip_number": (
        "CREATE OR REPLACE TEMPORARY FUNCTION ip_number(ip STRING) RETURNS BIGINT RETURN "
        "CASE WHEN ip RLIKE '\\\\A([0-9]{1,3})\\\\.([0-9]{1,3})\\\\.([0-9]{1,3})\\\\.([0-9]{1,3})\\\\z' "
        "AND try_cast(split(ip, '[.]')[0] AS BIGINT) <= 255 AND try_cast(split(ip, '[.]')[1] AS BIGINT) <= 255 "
        "AND try_cast(split(ip, '[.]')[2] AS BIGINT) <= 255 AND try_cast(split(ip, '[.]')[3] AS BIGINT) <= 255 "
        "THEN try_cast(split(ip, '[.]')[0] AS BIGINT) * 16777216 + try_cast(split(ip, '[.]')[1] AS BIGINT) * 65536 "
        "+ try_cast(split(ip, '[.]')[2] AS BIGINT) * 256 + try_cast(split(ip, '[.]')[3] AS BIGINT) END"
    ),
    "log_hour": (
        "CREATE OR REPLACE TEMPORARY FUNCTION log_hour(t STRING) RETURNS STRING RETURN "
        "date_format(try_to_timestamp(regexp_replace(t, '^\\\\[', ''), 'dd/MMM/yyyy:HH:mm:ss'), 'yyyy-MM-dd HH')"
    ),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Register name_length, ip_number and log_hour for SQL text; returns their names."""
    for ddl in SQL_FUNCTIONS.values():
        spark.sql(ddl)
    return list(SQL_FUNCTIONS)


def register_python_function(spark: SparkSession, name: str, fn: Callable, return_type: T.DataType | str):
    """Register a caller's element-wise function as a pandas UDF usable in SQL and in columns.

    ``fn`` receives and returns pandas Series, so rows cross to Python in
    Arrow batches rather than one at a time.
    """
    udf = F.pandas_udf(fn, return_type)
    spark.udf.register(name, udf)
    return udf
