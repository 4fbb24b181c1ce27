"""Streaming readers of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricewright.schemas import TABLE_SCHEMAS


def _glob_of(path: str) -> str:
    """A glob matching exactly ``path``, so a single landed file can be a stream
    source as well as a folder of files."""
    head, _, last = path.rstrip("/").rpartition("/")
    return f"{head}/{{{last}}}"


def stream_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed table ``name`` under ``root`` with its explicit schema.

    New files landing in the table's folder are picked up as they arrive;
    ``max_files_per_trigger`` bounds the size of each micro-batch.
    """
    reader = spark.readStream.schema(schema or TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_glob_of(f"{root.rstrip('/')}/{name}.parquet"))
