"""One history table in place of daily versions of the gold mart.

A row of the history stands for one content of the mart's columns over an unbroken run
of versions that hold it equally often: ``copies`` times, from ``valid_from`` until the
day before ``valid_to``. The version of a day is every row valid on it, taken ``copies`` times.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.schemas import MART_COLUMNS, MART_SCHEMA
from pricewright.session import lake_root
from pricewright.sources.publish import publish, read_current
from pricewright.sources.tables import read_table

HISTORY_SCHEMA = T.StructType([*MART_SCHEMA.fields, T.StructField("copies", T.LongType()),
                               T.StructField("valid_from", T.DateType()), T.StructField("valid_to", T.DateType())])
LAYER, TABLE = "gold", "contract_pricing_history"


def build_history(versions: DataFrame) -> DataFrame:
    """The history of whole versions, told apart by ``published_on``."""
    # One row per version, so the window without groups holds little.
    days = versions.select("published_on").distinct()
    order = Window.orderBy("published_on")
    days = days.select("published_on", F.row_number().over(order).alias("at"), F.lead("published_on").over(order).alias("next"))
    runs = (versions.groupBy(*MART_COLUMNS, "published_on").agg(F.count(F.lit(1)).alias("copies"))
            .join(F.broadcast(days), "published_on")
            .groupBy(*MART_COLUMNS, "copies").agg(F.sort_array(F.collect_list(F.struct("at", "published_on", "next"))).alias("held")))

    def edges(step: int):
        """Versions whose neighbour before (-1) or after (1) doesn't hold the content equally often."""
        return F.filter("held", lambda v, i: ~F.coalesce(
            F.when(i + step >= 0, F.get("held", i + step)["at"]) == v["at"] + step, F.lit(False)))

    return (runs.select(*MART_COLUMNS, "copies", F.inline(F.arrays_zip(edges(-1).alias("first"), edges(1).alias("last"))))
            .select(*MART_COLUMNS, "copies", F.col("first.published_on").alias("valid_from"), F.col("last.next").alias("valid_to")))


def with_version(history: DataFrame, version: DataFrame, day: dt.date) -> DataFrame:
    """``history`` after one more version, published on ``day``, later than all before.

    Only rows that are still valid are compared with it."""
    held = history.filter("valid_to IS NULL").select(*MART_COLUMNS, "copies", "valid_from", F.lit(False).alias("newer"))
    rows = (version.groupBy(*MART_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .select("*", F.lit(day).alias("valid_from"), F.lit(True).alias("newer")))
    current = (held.unionByName(rows).groupBy(*MART_COLUMNS, "copies")
               .agg(F.min("valid_from").alias("valid_from"), F.when(~F.bool_or("newer"), F.lit(day)).alias("valid_to")))
    return history.filter("valid_to IS NOT NULL").unionByName(current)


def version_of(history: DataFrame, day: dt.date) -> DataFrame:
    """The version that was current on ``day``, repeated rows included."""
    valid = (F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day)))
    return (history.filter(valid).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*MART_COLUMNS))


def add_version(spark: SparkSession, version: DataFrame, day: dt.date, lake: str | None = None) -> DataFrame:
    """Publish the stored history with one more version; the older versions aren't read."""
    lake = lake or lake_root(spark)
    history = read_current(spark, lake, LAYER, TABLE, HISTORY_SCHEMA)
    if history is None:
        return publish(spark, build_history(version.select(*MART_COLUMNS, F.lit(day).alias("published_on"))), lake, LAYER, TABLE)
    latest = history.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
    if latest is not None and day <= latest:
        raise ValueError(f"the history already holds a version of {latest}; {day} is not later")
    return publish(spark, with_version(history, version, day), lake, LAYER, TABLE)


def mart_history(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build the history of all archived versions and publish it."""
    return publish(spark, build_history(read_table(spark, root, "mart_versions")), lake or lake_root(spark), LAYER, TABLE)
