"""Row selection, projection and typing steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.functions.text import normalize_name
from pricewright.schemas import BRONZE_COLUMNS


def eligible(df: DataFrame) -> DataFrame:
    """Approved, priced contracts: status 1, price status 1, actual price above 0.

    A NULL in any of the three fails the test.
    """
    return df.filter((F.col("status") == 1) & (F.col("actualprice_status") == 1)
                     & (F.col("actual_price") > 0))


def bronze_columns(df: DataFrame) -> DataFrame:
    """The 16 bronze columns of a source contract, values unchanged."""
    return df.select(*BRONZE_COLUMNS)


def active_items(df: DataFrame, item_type: str = "Bag", brand: str | None = None) -> DataFrame:
    """Active loans (status 1) of one exact item type and, optionally, one exact brand."""
    cond = (F.col("status") == 1) & (F.col("type") == F.lit(item_type))
    if brand is not None:
        cond = cond & (F.col("brand") == F.lit(brand))
    return df.filter(cond)


def _strict_cast(name: str, source: T.DataType, target: T.DataType):
    c = F.col(name)
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(target, integral) and isinstance(source, (T.DecimalType, T.FloatType, T.DoubleType)):
        # A fractional value fails the job instead of being truncated,
        # whatever the session's ANSI setting.
        c = F.when(c.isNull() | (c == F.floor(c)), c).otherwise(
            F.raise_error(F.concat(F.lit(f"{name}: not a whole number: "), c.cast("string"))))
    return c.cast(target).alias(name)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select, order and strictly cast columns to ``schema``.

    A value that does not fit its type fails the job (ANSI casts), and a
    fractional amount cast to an integer type is an error, not a truncation.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[_strict_cast(f.name, types[f.name], f.dataType) for f in schema.fields])


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns to snake case (stripped, lower-cased, non-word runs to '_')."""
    return df.toDF(*[normalize_name(c) for c in df.columns])


def effective_price(df: DataFrame, price: str = "actual_price",
                    estimate: str = "estimate_amount") -> DataFrame:
    """Replace the estimate by the actual price when that is not NULL; drop the price."""
    return df.withColumn(estimate, F.coalesce(F.col(price), F.col(estimate))).drop(price)


def priced(df: DataFrame, column: str = "estimate_amount", mode: str = "positive") -> DataFrame:
    """Keep rows with a usable amount: ``positive`` keeps > 0, ``nonzero`` keeps <> 0."""
    c = F.col(column)
    if mode == "positive":
        return df.filter(c > 0)
    if mode == "nonzero":
        return df.filter(c != 0)
    raise ValueError(f"unknown mode {mode!r}")


def fill_unknown(df: DataFrame, columns: Sequence[str], value: str = "Unknown") -> DataFrame:
    """Replace NULL in the given string columns by ``value``."""
    return df.fillna(value, subset=list(columns))


def coerce_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Lenient casts for loading: a value that does not parse becomes NULL.

    Timestamps are cut to whole seconds; integer targets accept whole numbers
    written with a fraction ('1.0' becomes 1) and turn any other fraction into
    NULL. Columns not named keep their values.
    """
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        target = types.get(f.name)
        if target is None:
            out.append(c)
            continue
        if isinstance(target, (T.TimestampType, T.TimestampNTZType)):
            ts = c if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)) else c.try_cast(target)
            out.append(F.date_trunc("second", ts).cast(target).alias(f.name))
        elif isinstance(target, integral):
            d = c.try_cast("decimal(38,6)")
            out.append(F.when(d == F.floor(d), d).try_cast(target).alias(f.name))
        else:
            out.append(c.try_cast(target).alias(f.name))
    return df.select(*out)
