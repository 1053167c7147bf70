"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb


def normalise(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((normalise(k), normalise(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)):
        return tuple(normalise(x) for x in v)
    return v


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for f in os.listdir(data_dir):
        if f.endswith(".parquet"):
            con.sql(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{data_dir}/{f}'")
    return [tuple(normalise(x) for x in r) for r in con.sql(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(normalise(x) for x in r) for r in df.collect()]


def same_rows(spark_result, duck_result) -> tuple[bool, str]:
    a, b = Counter(spark_result), Counter(duck_result)
    if a == b:
        return True, ""
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return False, f"spark={len(spark_result)} duckdb={len(duck_result)} only spark {only_s} only duckdb {only_d}"
