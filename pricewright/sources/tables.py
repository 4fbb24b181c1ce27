"""Typed readers of the project's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewright.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` with its explicit schema; a column that the
    files lack is an error, as it would read as NULL throughout."""
    s = schema if schema is not None else TABLE_SCHEMAS[name]
    path = table_path(root, name)
    missing = set(s.fieldNames()) - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} has no column {', '.join(sorted(missing))}")
    return spark.read.schema(s).parquet(path)
