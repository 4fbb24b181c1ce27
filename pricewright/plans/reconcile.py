"""Reconciliation jobs: the SQL-rule mart against the notebook mart, a fresh
mart against the last published snapshot, and the source contracts against the
wide loan table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.operators.reconcile import DIFF_COLUMNS, diff_cells, diff_summary, differences, key_coverage
from pricewright.plans.notebook import brand_rules_rows
from pricewright.plans.pricing import mart
from pricewright.schemas import MART_COLUMNS
from pricewright.session import lake_root, new_version
from pricewright.sources.csv import read_csv, write_csv
from pricewright.sources.tables import read_table

KEY = "form_id"
DIFF_SCHEMA = T.StructType([T.StructField("form_id", T.LongType()), T.StructField("column", T.StringType()),
                            T.StructField("new_value", T.StringType()),
                            T.StructField("old_value", T.StringType())])


COUNT_SCHEMA = "shared_keys long, differing_keys long, differing_cells long"


def write_report(spark: SparkSession, new: DataFrame, old: DataFrame, path: str) -> DataFrame:
    """Write the differing cells of two tables as CSV with a header and an empty NULL
    marker, and their counts as JSON in ``_counts`` beside the files. Returns the report
    read back."""
    found, seen = differences(new, old, KEY), Observation()
    write_csv(found.cells.observe(seen, F.count(F.lit(1)).alias("cells")).select(*DIFF_COLUMNS), path, null_value="")
    counts = [(found.shared_keys, found.differing_keys, seen.get.get("cells", 0))]
    spark.createDataFrame(counts, COUNT_SCHEMA).coalesce(1).write.json(f"{path}/_counts")
    return read_csv(spark, path, DIFF_SCHEMA, null_value="")


def marts_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cell differences of the SQL-rule mart (new) against the notebook mart (old)."""
    return diff_cells(mart(spark, root), brand_rules_rows(spark, root), KEY)


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Cell differences of a fresh mart (new) against the published snapshot (old)."""
    return diff_cells(mart(spark, root), read_table(spark, root, "pricing_snapshot"), KEY)


def reconcile_marts(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Diff the two marts and write the report as CSV; returns the written report."""
    out = folder or f"{lake_root(spark)}/reports/reconcile_marts/{new_version()}"
    return write_report(spark, mart(spark, root), brand_rules_rows(spark, root), out)


def reconcile_snapshot(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Diff a fresh mart against the last published snapshot and write the report."""
    out = folder or f"{lake_root(spark)}/reports/reconcile_snapshot/{new_version()}"
    return write_report(spark, mart(spark, root), read_table(spark, root, "pricing_snapshot"), out)


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shared keys, differing keys and differing cells of the two-mart reconciliation."""
    return diff_summary(mart(spark, root), brand_rules_rows(spark, root), KEY)


def reconcile_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` differences in key order, then mart column order."""
    order = F.array_position(F.array(*[F.lit(c) for c in MART_COLUMNS]), F.col("column"))
    return marts_diff(spark, root).orderBy(KEY, order).limit(n)


def reconcile_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Differing cells and keys per column of the two-mart reconciliation."""
    d = marts_diff(spark, root)
    return d.groupBy("column").agg(F.count(F.lit(1)).alias("differing_cells"),
                                   F.count_distinct(KEY).alias("differing_keys"))


def reconcile_key_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Form ids a snapshot reconciliation leaves out."""
    return key_coverage(mart(spark, root), read_table(spark, root, "pricing_snapshot"), KEY)


SOURCE_COLUMNS = ["contract_num", "transaction_date", "brand", "model", "sub_model", "size", "color", "hardware",
                  "material", "picture_url", "condition", "year_stamp_holo_dc", "product_year",
                  "estimate_amount", "actual_price", "status", "actualprice_status"]


def _utc_text(session_tz: str):
    def fmt(c: Column) -> Column:
        wall = F.convert_timezone(F.lit(session_tz), F.lit("UTC"), c.cast("timestamp_ntz"))
        return F.coalesce(F.date_format(wall, "yyyy-MM-dd HH:mm:ss"), F.lit(""))
    return fmt


def reconcile_sources(spark: SparkSession, root: str) -> DataFrame:
    """Cell differences of shared attributes: source contracts (new) against loans (old)."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return diff_cells(read_table(spark, root, "contract_records"), read_table(spark, root, "loan_records"), KEY,
                      SOURCE_COLUMNS, old_formats={"transaction_date": _utc_text(tz)})
