"""The notebook pipeline: brand-specific grading and year decoding of active bag loans.

Unlike the SQL mart, it grades conditions by percentage patterns (one brand is
always graded LIKE_NEW), takes colour segments from the palette document on
exact keys, dates the serial-rule brand from serial numbers and plates and the
shape-rule brand from letter-and-shape stamps, keeps negative amounts, and
leaves the score NULL when no row has one. Each layer is written as its own
snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.functions import grading, years
from pricewright.functions.text import tidy_text as tidy
from pricewright.operators.eligibility import (active_items as select_active, conform_schema,
                                               normalize_column_names, priced)
from pricewright.operators.stats import amount_audit as audit_amount
from pricewright.operators.stats import median_scalar
from pricewright.plans.lookups import palette_rows, with_shape_year
from pricewright.schemas import BRAND_RULES_COLUMNS, LOAN_SILVER_COLUMNS, LOAN_SILVER_TEXT
from pricewright.session import lake_root
from pricewright.sources.publish import publish
from pricewright.sources.tables import read_table

SILVER_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) if c in LOAN_SILVER_TEXT else T.StructField(c, T.LongType())
     for c in LOAN_SILVER_COLUMNS])


def loan_silver(active: DataFrame) -> DataFrame:
    """Silver loans: normalised names, the 14 selected columns, strictly typed.

    Amounts are whole numbers stored as decimals; a fractional amount fails
    the cast instead of being truncated.
    """
    return active.transform(normalize_column_names).transform(lambda d: conform_schema(d, SILVER_SCHEMA))


def build_brand_rules_mart(silver: DataFrame, docs: DataFrame,
                           override_brand: str = grading.PATTERN_OVERRIDE_BRAND,
                           serial_brand: str = years.SERIAL_RULE_BRAND,
                           shape_brand: str = years.SHAPE_RULE_BRAND) -> DataFrame:
    """The 17-column notebook gold table from silver loans and the lookup documents."""
    palette = palette_rows(docs).select(
        F.col("brand").alias("_p_brand"), F.col("color").alias("_p_color"),
        F.col("color_segment").alias("_p_segment"))
    graded = (silver
              .withColumn("condition", grading.pattern_grade(F.col("brand"), F.col("condition"),
                                                             override_brand=override_brand))
              .withColumn("estimate_amount", F.coalesce(F.col("actual_price"), F.col("estimate_amount")))
              .drop("actual_price"))
    colored = (graded.join(palette, (F.col("brand") == F.col("_p_brand")) & (F.col("color") == F.col("_p_color")),
                           "left")
               .withColumn("color_segment", F.coalesce(F.col("_p_segment"), F.lit(grading.UNKNOWN)))
               .drop("_p_brand", "_p_color", "_p_segment"))
    serial = years.serial_year(F.col("brand"), F.col("product_year"), F.col("year_stamp_holo_dc"), serial_brand)
    is_shape = F.coalesce(F.col("brand") == F.lit(shape_brand), F.lit(False))
    dated = (with_shape_year(colored, docs).withColumn("product_year", serial)
             .withColumn("year_letter", F.when(is_shape, F.col("_shape.year_letter")))
             .withColumn("product_year", F.when(is_shape, F.col("_shape.product_year"))
                         .otherwise(F.col("product_year")))
             .drop("_shape")
             .withColumn("product_year_segment",
                         years.plate_segment(F.col("brand"), F.col("product_year"), serial_brand))
             .fillna(years.UNKNOWN, subset=["product_year", "year_letter"])
             .transform(lambda d: priced(d, "estimate_amount", "nonzero"))
             .withColumn("_score", grading.grade_score(F.col("condition"))))
    score = F.coalesce(F.col("_score"), median_scalar(dated, "_score", None))
    return (dated.select(*BRAND_RULES_COLUMNS[:15], score.alias("condition_score"))
            .withColumn("condition_segment", grading.condition_segment(F.col("condition_score"))))


def _active_loans(spark: SparkSession, root: str) -> DataFrame:
    return select_active(read_table(spark, root, "loan_records"))


def brand_rules_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Run the notebook pipeline: bronze, silver and gold snapshots of active bag
    loans. Returns the published gold table; a failed gold write raises."""
    lake = lake or lake_root(spark)
    raw = _active_loans(spark, root).transform(normalize_column_names)
    bronze = publish(spark, raw, lake, "bronze", "loans")
    silver = publish(spark, loan_silver(bronze), lake, "silver", "loans")
    gold = build_brand_rules_mart(silver, read_table(spark, root, "mapping_documents"))
    return publish(spark, gold, lake, "gold", "loans_brand_rules")


def brand_rules_rows(spark: SparkSession, root: str) -> DataFrame:
    """The notebook gold table computed directly, without writing snapshots."""
    return build_brand_rules_mart(loan_silver(_active_loans(spark, root)),
                                  read_table(spark, root, "mapping_documents"))


def active_items(spark: SparkSession, root: str, item_type: str = "Bag", brand: str | None = None) -> DataFrame:
    """Active loans of one item type (and optionally one brand), key columns only."""
    loans = select_active(read_table(spark, root, "loan_records"), item_type, brand)
    return loans.select("form_id", "contract_num", "type", "brand", "status")


def amount_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit of the effective price of active bag loans before unusable rows are dropped."""
    loans = _active_loans(spark, root)
    return audit_amount(loans.withColumn("amount", F.coalesce(F.col("actual_price"), F.col("estimate_amount"))),
                        "amount")


def loan_silver_snapshot(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Write the raw extract as the bronze snapshot and the typed 14-column silver
    snapshot from it; returns the silver snapshot."""
    lake = lake or lake_root(spark)
    bronze = publish(spark, _active_loans(spark, root).transform(normalize_column_names), lake, "bronze", "loans")
    return publish(spark, loan_silver(bronze), lake, "silver", "loans")


def grade_by_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Pattern grade of every loan's condition, with the shape-rule brand always graded LIKE_NEW."""
    loans = read_table(spark, root, "loan_records")
    return loans.select("form_id", "brand", "condition",
                        grading.pattern_grade(F.col("brand"), F.col("condition")).alias("grade"))


def grade_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of keyword and pattern grades that differ on the same loan, with counts."""
    loans = read_table(spark, root, "loan_records")
    g = loans.select(grading.keyword_grade(F.col("condition")).alias("keyword_grade"),
                     grading.pattern_grade(F.col("brand"), F.col("condition")).alias("pattern_grade"))
    return (g.filter(~F.col("keyword_grade").eqNullSafe(F.col("pattern_grade")))
            .groupBy("keyword_grade", "pattern_grade").agg(F.count(F.lit(1)).alias("rows")))


def decode_serial_year(spark: SparkSession, root: str, brand: str = years.SERIAL_RULE_BRAND) -> DataFrame:
    """Serial and plate decoding of the serial-rule brand's undated, stamped loans."""
    loans = read_table(spark, root, "loan_records")
    rows = loans.filter((F.col("brand") == F.lit(brand)) & F.col("product_year").isNull()
                        & F.col("year_stamp_holo_dc").isNotNull())
    py = years.serial_decode(F.col("year_stamp_holo_dc"))
    return rows.select("form_id", "year_stamp_holo_dc", py.alias("product_year"),
                       F.when(F.coalesce(py == years.METAL_PLATE, F.lit(False)), F.lit(years.METAL_PLATE))
                       .otherwise(F.lit(years.NOT_METAL_PLATE)).alias("plate_segment"))


def decode_shape_year(spark: SparkSession, root: str, brand: str = years.SHAPE_RULE_BRAND) -> DataFrame:
    """Letter-and-shape decoding of the shape-rule brand's loans with the year-code document."""
    loans = read_table(spark, root, "loan_records").filter(F.col("brand") == F.lit(brand))
    dated = with_shape_year(loans, read_table(spark, root, "mapping_documents"))
    return dated.select("form_id", "year_stamp_holo_dc", "_shape.product_year", "_shape.year_letter")


def tidy_text(spark: SparkSession, root: str) -> DataFrame:
    """Tidied model, colour, hardware and material text of every loan."""
    loans = read_table(spark, root, "loan_records")
    return loans.select("form_id", *[tidy(F.col(c)).alias(c) for c in ("model", "color", "hardware", "material")])
