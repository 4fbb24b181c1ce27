"""Lookup enrichment by equality joins; Spark broadcasts a lookup that is small enough."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def enrich_color(df: DataFrame, lookup: DataFrame, case_insensitive: bool = True,
                 default: str = "Unknown") -> DataFrame:
    """Add ``color_segment`` by a left join on (brand, color).

    Keys are compared upper-cased and untrimmed (or exactly, when
    ``case_insensitive`` is false). A lookup key listed k times yields k rows,
    as in SQL; a miss, including a NULL key, gets ``default``.
    """
    norm = F.upper if case_insensitive else (lambda c: c)
    right = lookup.select(norm(F.col("brand")).alias("_lk_brand"),
                          norm(F.col("color")).alias("_lk_color"),
                          F.col("color_segment").alias("_lk_segment"))
    left = df.withColumn("_lk_b", norm(F.col("brand"))).withColumn("_lk_c", norm(F.col("color")))
    joined = left.join(right, (F.col("_lk_b") == F.col("_lk_brand"))
                       & (F.col("_lk_c") == F.col("_lk_color")), "left")
    return (joined.withColumn("color_segment", F.coalesce(F.col("_lk_segment"), F.lit(default)))
            .drop("_lk_b", "_lk_c", "_lk_brand", "_lk_color", "_lk_segment"))


def lookup_year_code(df: DataFrame, codes: DataFrame, shape: Column, letter: Column,
                     out: str = "mapped_year") -> DataFrame:
    """Add ``out`` = year of the (shape, letter) row of the year-code table, by left join."""
    right = codes.select(F.col("shape_type").alias("_yc_shape"), F.col("letter").alias("_yc_letter"),
                         F.col("year").alias(out))
    left = df.withColumn("_yc_s", shape).withColumn("_yc_l", letter)
    joined = left.join(right, (F.col("_yc_s") == F.col("_yc_shape"))
                       & (F.col("_yc_l") == F.col("_yc_letter")), "left")
    return joined.drop("_yc_s", "_yc_l", "_yc_shape", "_yc_letter")


def nested_document(docs: DataFrame, doc_name: str, value_type: str) -> DataFrame:
    """The named document's body parsed as ``map<string, map<string, value_type>>``,
    one row (or none) in column ``doc``."""
    return (docs.filter(F.col("doc_name") == F.lit(doc_name))
            .select(F.from_json("body", f"map<string, map<string, {value_type}>>").alias("doc")))


def flatten_document(docs: DataFrame, doc_name: str, value_type: str,
                     k1: str, k2: str, value: str) -> DataFrame:
    """Two-level JSON document to (k1, k2, value) rows, keys exactly as written."""
    outer = nested_document(docs, doc_name, value_type).select(F.explode("doc").alias(k1, "_inner"))
    return outer.select(k1, F.explode("_inner").alias(k2, value))
