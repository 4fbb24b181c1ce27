"""Incremental bronze: eligible source rows appended as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.plans.bronze import extract_eligible
from pricewright.schemas import BRONZE_SCHEMA
from pricewright.session import lake_root, new_version
from pricewright.streaming.sources import stream_table


def start_bronze_append(contracts: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Append eligible rows (16 bronze columns, repeats kept) of a contract stream
    to the Parquet table in ``folder``/data. The file sink and the checkpoint in
    ``folder``/_checkpoint make each row land exactly once across restarts."""
    writer = (extract_eligible(contracts).writeStream.format("parquet")
              .option("path", f"{folder}/data").option("checkpointLocation", f"{folder}/_checkpoint")
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_bronze_append(spark: SparkSession, folder: str) -> DataFrame:
    """The rows committed by the stream so far."""
    return spark.read.schema(BRONZE_SCHEMA).parquet(f"{folder}/data")


def bronze_stream_append(spark: SparkSession, root: str, lake: str | None = None,
                         name: str | None = None) -> DataFrame:
    """Consume every landed contract row and return the appended bronze rows."""
    folder = f"{lake or lake_root(spark)}/stream/bronze_append/{name or new_version()}"
    q = start_bronze_append(stream_table(spark, root, "contract_records"), folder)
    q.awaitTermination()
    return read_bronze_append(spark, folder)
