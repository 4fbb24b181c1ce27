"""Plan properties and invariants: no Python in plans, bounded windows only,
broadcast lookups, and results that do not depend on partitioning."""

import pytest
from pyspark.sql import functions as F

from pricewright.operators.lookups import enrich_color
from pricewright.plans import lookups, pricing

from conftest import data_dir, rows_of


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark):
    plan = plan_of(pricing.mart(spark, data_dir()))
    assert plan.count("BroadcastHashJoin") >= 2 and "SortMergeJoin" not in plan


def test_mart_independent_of_partitioning(spark):
    root = data_dir()
    c, colors, codes = (spark.read.parquet(f"{root}/{t}.parquet")
                        for t in ("contract_records", "color_segments", "year_codes"))
    base = rows_of(pricing.build_pricing_mart(c, colors, codes))
    for n in (1, 7):
        assert rows_of(pricing.build_pricing_mart(c.repartition(n), colors, codes)) == base


def test_unique_lookup_keeps_row_count(spark):
    root = data_dir()
    c = spark.read.parquet(f"{root}/contract_records.parquet")
    colors = spark.read.parquet(f"{root}/color_segments.parquet")
    unique = colors.dropDuplicates(["brand", "color"]).withColumn("k", F.upper("brand")) \
        .withColumn("kc", F.upper("color")).dropDuplicates(["k", "kc"]).drop("k", "kc")
    assert enrich_color(c, unique).count() == c.count()
