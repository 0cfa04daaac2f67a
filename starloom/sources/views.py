"""Run parameterized SQL queries over named DataFrames."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query with ``tables`` exposed by name and ``parameters`` bound to ``:name`` markers.

    Parameters are bound as values, never interpolated into SQL. Table names are scoped to this
    query, so they neither replace session views nor collide with a query in another thread.
    """
    for name in tables:
        if not re.fullmatch(r"\w+", name):
            raise ValueError(f"{name!r} is not a plain table name")
    sql = query.strip().removesuffix(";")
    if tables:
        ctes = ", ".join(f"`{name}` AS (TABLE {{table_{name}}})" for name in tables)
        sql = f"WITH {ctes} (\n{sql.replace('{', '{{').replace('}', '}}')}\n)"
    dataframes = {f"table_{name}": df for name, df in tables.items()}
    return spark.sql(sql, args=dict(parameters or {}), **dataframes)
