"""How prices move: a monthly index per brand, and what comparable items fetched before each contract."""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.operators.stats import quantiles_of_counts
from pricewright.plans.pricing import mart
from pricewright.session import shared_dir

AMOUNT = "estimate_amount"


def monthly_index(gold: DataFrame) -> DataFrame:
    """Price index per brand and month, 100 in the brand's first month.

    It follows the median prices of models traded both in a month and in the brand's month
    before, so that it doesn't move when only the mix of models does. Months of a brand
    without such models leave it where it was."""
    names = {c: F.upper(F.trim(c)) for c in ("brand", "model")}
    counts = (gold.filter("transaction_date IS NOT NULL AND brand IS NOT NULL AND model IS NOT NULL")
              .groupBy(*(c.alias(n) for n, c in names.items()), F.trunc("transaction_date", "month").alias("month"), AMOUNT)
              .agg(F.count(F.lit(1)).alias("n")))
    prices = (quantiles_of_counts(counts, ["brand", "model", "month"], AMOUNT, [0.5])
              .select("brand", "model", "month", F.col("quantiles")[0].alias("price")))
    by_month = Window.partitionBy("brand").orderBy("month")  # one row per month
    months = prices.select("brand", "month").distinct().withColumn("before", F.lag("month").over(by_month))
    earlier = prices.select("brand", "model", F.col("month").alias("before"), F.col("price").alias("old_price"))
    changes = (prices.join(months, ["brand", "month"]).join(earlier, ["brand", "model", "before"])
               .groupBy("brand", "month").agg(F.count(F.lit(1)).alias("shared_models"), F.avg(F.ln(F.col("price") / F.col("old_price"))).alias("step")))
    so_far = F.coalesce(F.sum("step").over(by_month), F.lit(0.0))
    return (months.join(changes, ["brand", "month"], "left")
            .select("brand", "month", F.coalesce("shared_models", F.lit(0)).alias("shared_models"), F.exp("step").alias("change"),
                    (100 * F.exp(so_far)).alias("index")))


def price_index(spark: SparkSession, root: str) -> DataFrame:
    """Monthly price index of the gold mart."""
    return monthly_index(mart(spark, root))


def _medians_before(key: tuple[pa.Scalar, ...], table: pa.Table, days: int) -> pa.Table:
    """For every day of the group's period, number and median of the amounts of the ``days`` days before it.

    The group has that period and the one before it; counts of amounts are kept up from day to day."""
    day, amount, n = (table.column(c).to_numpy() for c in ("_day", "_amount", "n"))
    order = np.argsort(day, kind="stable")
    day, n = day[order], n[order]
    amounts, place = np.unique(amount[order], return_inverse=True)
    asked = np.unique(day[day >= key[-1].as_py() * days])
    held, found = np.zeros(len(amounts), np.int64), []
    gone = come = 0
    for old, new in zip(np.searchsorted(day, asked - days), np.searchsorted(day, asked)):
        np.add.at(held, place[come:new], n[come:new])
        np.subtract.at(held, place[gone:old], n[gone:old])
        gone, come = old, new
        upto = np.cumsum(held)
        rows = int(upto[-1])
        middle = np.searchsorted(upto, [(rows - 1) // 2, rows // 2], "right") if rows else None
        found.append((rows, float(amounts[middle].astype(float).mean()) if rows else None))
    return pa.table([*(pa.array([k.as_py()] * len(asked), pa.string()) for k in key[:-1]), pa.array(asked, pa.int32()),
                     pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.float64())],
                    [*(f"k{i}" for i in range(len(key) - 1)), "_day", "rows", "median"])


def earlier_prices(gold: DataFrame, days: int = 90) -> DataFrame:
    """For every row, the number and median price of comparable rows of the ``days`` days before it.

    Comparable are rows of the same brand, and of the same brand and model. Rows of the same day never
    count. Equal prices of a day are counted first. Each count goes to two periods of ``days`` days: its own
    and the next one, which together hold all that a day of the latter looks back on. One task handles a
    period of a brand or model at a time, which needs memory for the different prices of each of its days."""
    shared_dir(gold.sparkSession)
    names = {"_brand": F.upper(F.trim("brand")), "_model": F.upper(F.trim("model")), "_day": F.unix_date("transaction_date")}
    rows = gold.select("form_id", "transaction_date", "brand", "model", AMOUNT, *(c.alias(n) for n, c in names.items()))
    amount = F.coalesce(F.col(AMOUNT), F.lit(0)).cast("long").alias("_amount")  # without an amount, a row counts 0 times
    counts = (rows.dropna(subset=["_brand", "_day"]).groupBy("_brand", "_model", "_day", amount)
              .agg(F.count(AMOUNT).alias("n")).checkpoint())
    found = counts.select("_brand", "_model", "_day").distinct()
    for name, keys in (("brand", ["_brand"]), ("model", ["_brand", "_model"])):
        period = F.floor(F.col("_day") / days)
        daily = counts.dropna(subset=keys).groupBy(*keys, "_day", "_amount").agg(F.sum("n").alias("n"))
        medians = (daily.withColumn("_period", F.explode(F.array(period, period + 1))).groupBy(*keys, "_period")
                   .applyInArrow(lambda key, table: _medians_before(key, table, days),
                                 ", ".join(f"k{i} string" for i in range(len(keys))) + ", _day int, rows long, median double")
                   .withColumnsRenamed({f"k{i}": k for i, k in enumerate(keys)} | {"rows": f"{name}_rows", "median": f"{name}_median"}))
        found = found.join(medians, [*keys, "_day"], "left")
    # A model may be missing, so that missing ones must meet too.
    found = found.withColumnsRenamed({c: f"of{c}" for c in names})
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"of{c}")) for c in names))
    return rows.join(found, same, "left").select(
        "form_id", "transaction_date", "brand", "model", AMOUNT, F.coalesce("brand_rows", F.lit(0)).alias("brand_rows"),
        "brand_median", F.coalesce("model_rows", F.lit(0)).alias("model_rows"), "model_median")


def price_history_features(spark: SparkSession, root: str, days: int = 90) -> DataFrame:
    """Price features of every gold row, for model training."""
    return earlier_prices(mart(spark, root), days)
