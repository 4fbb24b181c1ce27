"""Database extracts and loads over JDBC.

Reads push the eligibility filter and the column list down to the database
and split the scan over ranges of a numeric key; loads truncate the target and
insert in fixed-size batches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(spark: SparkSession, url: str, table: str, columns: Sequence[str] | None = None,
              where: Column | None = None, partition_column: str | None = None, num_partitions: int = 8,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with the projection and filter run at the source.

    With ``partition_column`` (numeric), its bounds are read first by one
    pushed-down aggregate and the scan is split into ``num_partitions`` ranges.
    """
    opts = {"url": url, "dbtable": table, **(properties or {})}
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column is not None:
        bounds = reader.load().agg(F.min(partition_column), F.max(partition_column)).first()
        if bounds[0] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", int(bounds[0])).option("upperBound", int(bounds[1]) + 1)
                      .option("numPartitions", num_partitions))
    df = reader.load()
    if where is not None:
        df = df.filter(where)
    return df.select(*columns) if columns else df


def write_jdbc(df: DataFrame, url: str, table: str, batch_size: int = 5000,
               properties: dict[str, str] | None = None) -> None:
    """Replace the rows of ``table``: truncate it (keeping its definition) and
    insert ``df`` in batches of ``batch_size`` rows."""
    (df.write.format("jdbc").mode("overwrite")
     .options(url=url, dbtable=table, truncate="true", batchsize=str(batch_size), **(properties or {}))
     .save())
