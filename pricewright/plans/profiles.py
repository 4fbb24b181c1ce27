"""Approximate profiles of the source contracts, built on mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.eligibility import eligible
from pricewright.operators.sketches import distinct_estimate, quantiles, top_items
from pricewright.sources.tables import read_table


def approx_top_stamps(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """About the ``k`` most frequent normalised stamps per normalised brand."""
    c = read_table(spark, root, "contract_records").filter(F.col("year_stamp_holo_dc").isNotNull())
    top = (c.groupBy(F.upper(F.trim("brand")).alias("brand"))
           .agg(top_items(F.upper(F.trim("year_stamp_holo_dc")), k).alias("top")))
    return top.select("brand", F.inline("top")).select("brand", F.col("item").alias("stamp"),
                                                       F.col("count").cast("bigint").alias("rows"))


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of approved price per normalised brand, eligible contracts."""
    c = read_table(spark, root, "contract_records").transform(eligible)
    q = (c.groupBy(F.upper(F.trim("brand")).alias("brand"))
         .agg(F.count(F.lit(1)).alias("rows"), quantiles(F.col("actual_price"), [0.25, 0.5, 0.75]).alias("q")))
    return q.select("brand", "rows", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75"))


def approx_distinct_models(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct (model, sub_model) pairs per normalised brand."""
    c = read_table(spark, root, "contract_records")
    return (c.groupBy(F.upper(F.trim("brand")).alias("brand"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 distinct_estimate([F.col("model"), F.col("sub_model")]).alias("models")))
