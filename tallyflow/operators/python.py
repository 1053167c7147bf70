"""A caller's own Python code as Arrow-batched column functions and record mappers.

These are the slow path and are meant for logic that no built-in expression
covers; rows reach Python in Arrow batches, never one at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _ship_library() -> None:
    """Serialize this library's helpers by value, so executors need no installed copy of it."""
    import tallyflow

    cloudpickle.register_pickle_by_value(tallyflow)


def column_function(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str):
    """A vectorized column function usable in ``select`` and ``where``."""
    _ship_library()
    return F.pandas_udf(fn, return_type)


def map_rows(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: T.StructType | str) -> DataFrame:
    """Apply a record-batch transform to every partition (one pandas frame per Arrow batch)."""
    _ship_library()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)
    return df.mapInPandas(run, schema)


def code_points(s: pd.Series) -> pd.Series:
    """Number of Unicode code points of each string; NULL stays NULL."""
    return s.str.len().astype("Int32")
