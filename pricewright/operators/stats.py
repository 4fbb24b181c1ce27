"""Aggregations: exact medians and percentiles, profiles and audits.

Exact percentiles use Spark's ``percentile`` aggregate, whose buffer is a
frequency map of distinct values, merged partially on the map side. Its size
grows with the number of distinct values of a group, so they are for scores, which have
few. Quantiles of prices are found by counting them in ever narrower ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.session import shared_dir


def exact_median(c: Column) -> Column:
    """Interpolated median of non-NULL values (mean of the two middle values)."""
    return F.percentile(c.cast("double"), F.lit(0.5))


def exact_percentile(c: Column, p: float) -> Column:
    """Linear-interpolation percentile at position p * (n - 1) of the sorted values."""
    return F.percentile(c.cast("double"), F.lit(p))


def _place(histogram: Column, rank: Column) -> Column:
    """The bucket in which the value of that rank lies, and its rank there."""
    start = F.struct(rank.cast("long").alias("at"), F.lit(None).cast("long").alias("low"), F.lit(None).cast("long").alias("high"))

    def step(found: Column, bucket: Column) -> Column:
        def state(at: Column, of: Column) -> Column:
            return F.struct(at.alias("at"), of["low"].alias("low"), of["high"].alias("high"))
        return (F.when(found["low"].isNotNull(), found).when(found["at"] < bucket["n"], state(found["at"], bucket))
                .otherwise(state(found["at"] - bucket["n"], found)))

    return F.aggregate(histogram, start, step)


def quantiles_of_counts(counts: DataFrame, keys: Sequence[str], value: str, points: Sequence[float],
                        buckets: int = 1024) -> DataFrame:
    """Exact interpolated quantiles per group of ``keys``, from a table that holds each
    ``value`` (a whole number) of a group once, with its number of rows in ``n``.

    Returns the keys, ``rows``, ``total``, ``least``, ``most`` and the array ``quantiles``.
    Values are counted in ranges, of which only the one that holds a wanted rank is
    divided further. So the values of a group are never sorted or held together, and
    three passes settle a billion different ones. NULL values do not count."""
    shared_dir(counts.sparkSession)
    counts = counts.filter(F.col(value).isNotNull()).select(*keys, value, "n").checkpoint()  # read in every pass
    v = F.col(value).cast("long")

    def histograms(rows: DataFrame, group: Sequence[str], low: Column, high: Column) -> DataFrame:
        bucket = F.floor((v - low) / (F.floor((high - low) / buckets) + 1)).alias("bucket")
        return (rows.groupBy(*group, bucket).agg(F.sum("n").alias("n"), F.min(v).alias("low"), F.max(v).alias("high"),
                                                 F.sum(v * F.col("n")).alias("sum"))
                .groupBy(*group).agg(F.sort_array(F.collect_list(F.struct("bucket", "n", "low", "high"))).alias("histogram"),
                                     F.sum("n").alias("rows"), F.sum("sum").alias("total"), F.min("low").alias("least"),
                                     F.max("high").alias("most")))

    least, most = counts.agg(F.min(v), F.max(v)).first()
    of_group = ["rows", "total", "least", "most"]
    spots = [((F.col("rows") - 1) * F.lit(float(p))) for p in points]
    ranks = F.array(*(F.struct(F.lit(i).alias("rank"), _place(F.col("histogram"), near(spot)).alias("found"))
                      for i, (spot, near) in enumerate((s, f) for s in spots for f in (F.floor, F.ceil))))
    found = (histograms(counts, keys, F.lit(least).cast("long"), F.lit(most).cast("long"))
             .select(*keys, *of_group, F.inline(ranks)).select(*keys, *of_group, "rank", "found.*").checkpoint())
    settled = found.filter("low = high")
    while not (wide := found.filter("low < high")).isEmpty():
        named = wide.withColumnsRenamed({k: f"_{k}" for k in keys})
        inside = v.between(F.col("low"), F.col("high"))
        for k in keys:
            inside &= F.col(k).eqNullSafe(F.col(f"_{k}"))
        columns = [*of_group, "rank", "at", "low", "high"]
        parts = counts.join(named, inside).select(*keys, F.struct(*columns).alias("of"), value, "n")
        found = (histograms(parts, [*keys, "of"], F.col("of.low"), F.col("of.high"))
                 .select(*keys, *(f"of.{c}" for c in [*of_group, "rank"]), _place(F.col("histogram"), F.col("of.at")).alias("found"))
                 .select(*keys, *of_group, "rank", "found.*").checkpoint())
        settled = settled.unionByName(found.filter("low = high"))

    def quantile(i: int) -> Column:
        low, high = (F.max(F.when(F.col("rank") == 2 * i + k, F.col("low"))).cast("double") for k in (0, 1))
        spot = (F.max("rows") - 1) * F.lit(float(points[i]))
        share = spot - F.floor(spot)
        return F.when(low == high, low).otherwise((1 - share) * low + share * high)

    return settled.groupBy(*keys).agg(*(F.max(c).alias(c) for c in of_group),
                                      F.array(*map(quantile, range(len(points)))).alias("quantiles"))


def running_totals(df: DataFrame, order: str, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their running totals over the whole table in ``order``.

    The rows are dealt out in ranges of ``order``. Each range is summed up for itself
    and starts from the totals of the ranges before it; only those totals, one row per
    range, pass through the driver. Values of ``order`` should be unique."""
    shared_dir(df.sparkSession)
    ranges = df.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = ranges.groupBy("_range").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("_range").collect()
    starts, so_far = [], [0] * len(columns)
    for row in sums:
        starts.append((row["_range"], *so_far))
        so_far = [a + (row[c] or 0) for a, c in zip(so_far, columns)]
    earlier = df.sparkSession.createDataFrame(starts, "_range int" + "".join(f", _before_{c} long" for c in columns))
    upto = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranges.join(F.broadcast(earlier), "_range")
            .withColumns({c: F.col(f"_before_{c}") + F.sum(c).over(upto) for c in columns})
            .select(*df.columns))


def median_scalar(df: DataFrame, column: str, default: float | None) -> Column:
    """Table-wide median of ``column`` as a constant column, ``default`` if there
    are no values.

    The one-value aggregate runs once, now, reading only the columns it needs
    (its buffer holds one count per distinct value); the result enters the
    plan as a literal, so no join is needed and later passes over the plan do
    not evaluate it again.
    """
    m = exact_median(F.col(column))
    if default is not None:
        m = F.coalesce(m, F.lit(float(default)))
    value = df.agg(m.alias("median")).first()[0]
    return F.lit(value).cast("double")


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, value) with the number of rows holding it.

    All columns are counted in one pass: each row is unpivoted into
    (column, value) pairs before a single grouped count.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                                for c in columns]))
    return (df.select(pairs.alias("p")).select("p.column", "p.value")
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("count")))


def value_count_column(df: DataFrame, column: str) -> DataFrame:
    """``count(column)`` per value of one column, ascending by count; the NULL
    group counts 0 because ``count`` skips NULLs."""
    return df.groupBy(column).agg(F.count(F.col(column)).alias("count")).orderBy("count", column)


def amount_audit(df: DataFrame, column: str) -> DataFrame:
    """Totals, NULLs, zeros and usable (not NULL, not 0) values of one amount column."""
    c = F.col(column)
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(c.isNull()).alias("null_count"),
                  F.count_if(c == 0).alias("zero_count"),
                  F.count_if(c.isNotNull() & (c != 0)).alias("usable_count"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Declared type and non-NULL count of every column, in one pass."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_total"),
                    *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null"), F.col("_total").alias("total"))
        for i, f in enumerate(fields)])
    return counts.select(F.inline(entries))
