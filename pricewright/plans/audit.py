"""Date-stamp audit of the shape-rule brand.

Extracts a stand-alone year and a letter label from each stamp, fills missing
years from era tables, and reports the stamps that stay undated. Also compares
the three year rule sets on the brand's stamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import years
from pricewright.operators.eligibility import active_items
from pricewright.plans.lookups import with_shape_year
from pricewright.plans.pricing import with_generic_year
from pricewright.sources.tables import read_table


def audit_stamps(loans: DataFrame, brand: str = years.SHAPE_RULE_BRAND) -> DataFrame:
    """Audit rows of the brand's active bag loans: label, year and whether it resolved."""
    rows = active_items(loans, "Bag", brand)
    label = years.audit_label(F.col("year_stamp_holo_dc"))
    return (rows.select("form_id", "year_stamp_holo_dc", label.alias("year_letter"))
            .withColumn("year_mapping", years.audit_year_mapping(F.col("year_stamp_holo_dc"), F.col("year_letter")))
            .withColumn("resolved", F.col("year_mapping").isNotNull()))


def unresolved(audit: DataFrame) -> DataFrame:
    """The audit rows that found no year."""
    return audit.filter(~F.col("resolved"))


def audit_row(audit: DataFrame, form_id: int) -> DataFrame:
    """Point lookup of one form's audit rows."""
    return audit.filter(F.col("form_id") == F.lit(form_id))


def stamp_audit(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows of the shape-rule brand's active bag loans: label, year and whether it resolved."""
    return audit_stamps(read_table(spark, root, "loan_records"))


def unresolved_stamps(spark: SparkSession, root: str) -> DataFrame:
    """Distinct undated stamps with how often each occurs."""
    u = unresolved(stamp_audit(spark, root))
    return u.groupBy("year_stamp_holo_dc").agg(F.max("year_letter").alias("year_letter"),
                                               F.count(F.lit(1)).alias("rows"))


def year_rule_disagreement(spark: SparkSession, root: str, brand: str = years.SHAPE_RULE_BRAND) -> DataFrame:
    """Stamps of the brand on which the generic, shape and audit rules give different years.

    Loans are first reduced to distinct stamps with counts, so the three rule
    sets run once per stamp.
    """
    loans = read_table(spark, root, "loan_records").filter(F.col("brand") == F.lit(brand))
    stamps = loans.groupBy("year_stamp_holo_dc").agg(F.count(F.lit(1)).alias("rows"))
    codes = read_table(spark, root, "year_codes")
    s = F.col("year_stamp_holo_dc")
    generic = with_generic_year(stamps.withColumn("product_year", F.lit(None).cast("string")), codes)
    generic = with_shape_year(generic, read_table(spark, root, "mapping_documents"))
    final = F.col("product_year_final")
    audit_year = years.audit_year_mapping(s, years.audit_label(s))
    out = generic.select(
        "year_stamp_holo_dc", final.alias("generic_year"),
        F.col("_shape.product_year").alias("shape_year"),
        F.coalesce(audit_year.cast("string"), F.lit(years.UNKNOWN)).alias("audit_year"), "rows")
    same = ((F.col("generic_year") == F.col("shape_year")) & (F.col("shape_year") == F.col("audit_year")))
    return out.filter(~same)
