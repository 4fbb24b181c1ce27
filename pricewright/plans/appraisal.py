"""Appraisal of reported contracts by the gold prices of comparable items."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.stats import quantiles_of_counts
from pricewright.plans.feed import dedupe_batch, mapped_batch, merged
from pricewright.plans.pricing import mart
from pricewright.sources.tables import read_table


def appraise(contracts: DataFrame, gold: DataFrame) -> DataFrame:
    """Each contract's approved amount against the median price of gold rows with its
    brand and model, or with its brand if there are none.

    Names are compared in upper case without surrounding spaces; NULL matches nothing."""
    brand, model = (F.upper(F.trim(c)) for c in ("brand", "model"))
    prices = (gold.groupBy(brand.alias("_b"), model.alias("_m"), "estimate_amount").agg(F.count(F.lit(1)).alias("n"))
              .filter("_b IS NOT NULL"))
    median = F.col("quantiles")[0]
    by_model = (quantiles_of_counts(prices.filter("_m IS NOT NULL"), ["_b", "_m"], "estimate_amount", [0.5])
                .select("_b", "_m", F.col("rows").alias("_model_rows"), median.alias("_model_price")))
    by_brand = (quantiles_of_counts(prices.groupBy("_b", "estimate_amount").agg(F.sum("n").alias("n")), ["_b"],
                                    "estimate_amount", [0.5])
                .select("_b", F.col("rows").alias("_brand_rows"), median.alias("_brand_price")))
    basis = (F.when(F.col("_model_rows").isNotNull(), "model").when(F.col("_brand_rows").isNotNull(), "brand")
             .otherwise("none"))
    return (contracts.select("contract_no", "brand", "model", "approved_amount", brand.alias("_b"), model.alias("_m"))
            .join(by_model, ["_b", "_m"], "left").join(by_brand, "_b", "left")
            .select("contract_no", "brand", "model", "approved_amount", basis.alias("basis"),
                    F.coalesce("_model_rows", "_brand_rows", F.lit(0)).alias("comparables"),
                    F.coalesce("_model_price", "_brand_price").alias("typical_price"))
            .withColumn("ratio", F.col("approved_amount") / F.col("typical_price")))


def feed_appraisal(spark: SparkSession, root: str) -> DataFrame:
    """Appraise every contract of the report target, all landed responses applied."""
    batch = dedupe_batch(mapped_batch(read_table(spark, root, "feed_responses")))
    target = merged(read_table(spark, root, "feed_target"), batch, dt.datetime.now(dt.timezone.utc))
    return appraise(target, mart(spark, root))
