"""The gold pricing mart and the reports built on it.

The mart takes eligible contracts, grades their condition text, prices them
at the approved amount, adds the colour segment and the decoded product year
with its segment, and scores the condition, imputing missing scores with the
exact median score of the mart.

Plan shape: one scan of the contracts, two broadcast lookups (both are small,
with a checked row bound) and a one-value median aggregate, so the mart itself
needs no shuffle beyond spreading a too-coarsely split input over the cores.
The median reads only the columns it needs, and its aggregation buffer holds
at most nine distinct scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions import grading, years
from pricewright.operators.eligibility import eligible, fill_unknown, priced
from pricewright.operators.lookups import enrich_color, lookup_year_code
from pricewright.operators.stats import exact_median, median_scalar, quantiles_of_counts, value_counts
from pricewright.schemas import MART_COLUMNS
from pricewright.session import lake_root
from pricewright.sources.publish import publish
from pricewright.sources.tables import read_table

def with_stamp_parts(df: DataFrame, stamp_col: str = "year_stamp_holo_dc") -> DataFrame:
    """Add the cleaned stamp ``_s``, its embedded year ``_explicit``, first letter
    ``_letter`` and shape class ``_shape``, each computed once per row."""
    s = years.stamp_clean(F.col(stamp_col))
    return (df.withColumn("_s", s)
            .withColumn("_explicit", years.stamp_explicit_year(F.col("_s")))
            .withColumn("_letter", years.stamp_letter(F.col("_s")))
            .withColumn("_shape", years.stamp_shape_of(F.col("_s"), F.col("_letter"))))


def with_generic_year(df: DataFrame, codes: DataFrame, year_col: str = "product_year",
                      stamp_col: str = "year_stamp_holo_dc") -> DataFrame:
    """Add ``product_year_resolved`` by the generic rules, using the year-code table,
    and ``product_year_final`` / ``year_letter_final`` by the final fallback rules."""
    parts = with_stamp_parts(df, stamp_col).withColumn("_stated", F.nullif(F.trim(F.col(year_col)), F.lit("")))
    joined = lookup_year_code(parts, codes, F.col("_shape"), F.col("_letter"), out="_mapped_year")
    resolved = joined.withColumn("product_year_resolved", years.generic_year_of(
        F.col("_stated"), F.col("_s"), F.col("_explicit"), F.col("_letter"), F.col("_mapped_year")))
    year, letter = years.finalize_year_of(F.nullif(F.trim(F.col("product_year_resolved")), F.lit("")),
                                          F.col("_s"), F.col("_explicit"))
    return (resolved.withColumn("product_year_final", year).withColumn("year_letter_final", letter)
            .drop("_s", "_explicit", "_letter", "_shape", "_stated", "_mapped_year"))


# Mart columns fixed before scoring: everything except the score and its segment.
PRE_SCORE_COLUMNS = MART_COLUMNS[:17]


def build_pricing_mart(contracts: DataFrame, colors: DataFrame, codes: DataFrame,
                       parse: str = "four_digit",
                       default_median: float = grading.DEFAULT_MEDIAN_SCORE) -> DataFrame:
    """The 19-column gold pricing mart of source contracts (unsorted; publishing
    sorts by form_id)."""
    return mart_from_bronze(contracts.transform(eligible), colors, codes, parse, default_median)


def mart_from_bronze(bronze: DataFrame, colors: DataFrame, codes: DataFrame,
                     parse: str = "four_digit",
                     default_median: float = grading.DEFAULT_MEDIAN_SCORE) -> DataFrame:
    """The mart of already eligible rows (bronze columns)."""
    pre = unscored(bronze, colors, codes, parse)
    return scored(pre, median_scalar(pre, "_score", default_median))


def mart_before_scores(contracts: DataFrame, colors: DataFrame, codes: DataFrame,
                       parse: str = "four_digit") -> DataFrame:
    """Mart rows of source contracts before imputation: the first 17 mart columns
    and the graded score ``_score`` (NULL when the grade has none)."""
    return unscored(contracts.transform(eligible), colors, codes, parse)


def unscored(bronze: DataFrame, colors: DataFrame, codes: DataFrame, parse: str = "four_digit") -> DataFrame:
    """Mart rows of eligible (bronze) rows before imputation, with the graded score ``_score``."""
    staged = (bronze
              .withColumn("condition", grading.keyword_grade(F.col("condition")))
              .withColumn("estimate_amount", F.coalesce(F.col("actual_price"), F.col("estimate_amount"))))
    colored = enrich_color(staged, colors)
    resolved = with_generic_year(colored, codes)
    featured = (resolved
                .withColumn("product_year", F.col("product_year_final"))
                .withColumn("year_letter", F.col("year_letter_final"))
                .transform(lambda d: priced(d, "estimate_amount", "positive"))
                .transform(lambda d: fill_unknown(d, ["product_year", "year_letter"]))
                .withColumn("product_year_segment", years.year_segment(F.col("product_year"), parse))
                .withColumn("transaction_date", F.to_date(F.col("transaction_date"))))
    return featured.select(*PRE_SCORE_COLUMNS, grading.grade_score(F.col("condition")).alias("_score"))


def scored(pre: DataFrame, median) -> DataFrame:
    """Final mart columns: the graded score, else ``median``, and its segment."""
    with_score = pre.select(*PRE_SCORE_COLUMNS, F.coalesce(F.col("_score"), median).alias("condition_score"))
    return with_score.withColumn("condition_segment", grading.condition_segment(F.col("condition_score")))


def _tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (read_table(spark, root, "contract_records"), read_table(spark, root, "color_segments"),
            read_table(spark, root, "year_codes"))


def mart(spark: SparkSession, root: str) -> DataFrame:
    """The pricing mart over the tables in ``root`` (not published)."""
    return build_pricing_mart(*_tables(spark, root))


def pricing_mart(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Build the mart and publish it as ``gold.contract_pricing`` in form_id order,
    replacing the previous version as a whole; returns the published table.

    The unscored rows are first written once to ``silver.contract_features``.
    The median then reads a single column of that table, and the sorted gold
    write (whose range partitioner makes a sampling pass of its own) reads the
    written rows instead of evaluating the rules again.
    """
    lake = lake or lake_root(spark)
    staged = publish(spark, mart_before_scores(*_tables(spark, root)), lake, "silver", "contract_features")
    gold = scored(staged, median_scalar(staged, "_score", grading.DEFAULT_MEDIAN_SCORE))
    return publish(spark, gold, lake, "gold", "contract_pricing", sort_within=["form_id", "contract_num"])


# ------------------------------------------------------------------ reports

def _eligible_scores(spark: SparkSession, root: str) -> DataFrame:
    c = read_table(spark, root, "contract_records").transform(eligible)
    return c.select(grading.grade_score(grading.keyword_grade(F.col("condition"))).alias("score"))


def condition_score_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median condition score of eligible contracts (92 with no scores)."""
    s = _eligible_scores(spark, root)
    return s.agg(F.count("score").alias("scored_rows"),
                 F.coalesce(exact_median(F.col("score")),
                            F.lit(grading.DEFAULT_MEDIAN_SCORE)).alias("median"))


def approx_condition_median(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median score (rank error about 1/accuracy), for quick previews."""
    s = _eligible_scores(spark, root)
    return s.agg(F.count("score").alias("scored_rows"),
                 F.coalesce(F.percentile_approx("score", 0.5, accuracy),
                            F.lit(grading.DEFAULT_MEDIAN_SCORE)).cast("double").alias("median"))


def mart_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Value counts of the three segment columns of the mart, in one pass."""
    return value_counts(mart(spark, root), ["condition_segment", "product_year_segment", "color_segment"])


def imputed_scores_by_brand(spark: SparkSession, root: str) -> DataFrame:
    """Per stored brand, mart rows whose score was imputed (condition NULL or 'Unknown')."""
    m = mart(spark, root)
    imputed = F.col("condition").isNull() | (F.col("condition") == grading.UNKNOWN)
    return (m.groupBy("brand").agg(F.count(F.lit(1)).alias("rows"), F.count_if(imputed).alias("imputed"))
            .withColumn("imputed_share", F.col("imputed") / F.col("rows")))


def stamp_resolution_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per stored brand, mart rows with a real year, a legacy code or no year."""
    m = mart(spark, root)
    py = F.col("product_year")
    unknown = F.count_if(py == years.UNKNOWN)
    legacy = F.count_if(F.lower(py).isin(years.LEGACY_CODE, years.METAL_PLATE))
    rows = F.count(F.lit(1))
    return (m.groupBy("brand").agg(rows.alias("rows"), legacy.alias("legacy"), unknown.alias("unknown"))
            .withColumn("dated", F.col("rows") - F.col("legacy") - F.col("unknown"))
            .withColumn("dated_share", F.col("dated") / F.col("rows"))
            .select("brand", "rows", "dated", "legacy", "unknown", "dated_share"))


def monthly_volume(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mart volume and value per normalised brand."""
    m = mart(spark, root)
    return (m.groupBy(F.trunc("transaction_date", "month").alias("month"),
                      F.upper(F.trim("brand")).alias("brand"))
            .agg(F.count(F.lit(1)).alias("contracts"), F.count_distinct("form_id").alias("distinct_forms"),
                 F.sum("estimate_amount").alias("total_amount")))


def segment_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Price statistics of the mart per brand, condition segment and year segment."""
    m = mart(spark, root)
    keys = ["brand", "condition_segment", "product_year_segment"]
    counts = (m.groupBy(F.upper(F.trim("brand")).alias("brand"), *keys[1:], "estimate_amount")
              .agg(F.count(F.lit(1)).alias("n")))
    return quantiles_of_counts(counts, keys, "estimate_amount", [0.5]).select(
        *keys, "rows", F.col("total").alias("total_amount"), (F.col("total") / F.col("rows")).alias("avg_amount"),
        F.col("least").alias("min_amount"), F.col("most").alias("max_amount"), F.col("quantiles")[0].alias("median_amount"))


def brand_model_price_median(spark: SparkSession, root: str) -> DataFrame:
    """Reference price per brand and model: exact quartiles of eligible actual prices."""
    c = read_table(spark, root, "contract_records").transform(eligible)
    counts = (c.groupBy(F.upper(F.trim("brand")).alias("brand"), F.upper(F.trim("model")).alias("model"), "actual_price")
              .agg(F.count(F.lit(1)).alias("n")))
    q = F.col("quantiles")
    return quantiles_of_counts(counts, ["brand", "model"], "actual_price", [0.25, 0.5, 0.75]).select(
        "brand", "model", "rows", q[1].alias("median_price"), q[0].alias("p25_price"), q[2].alias("p75_price"))


def price_realisation_by_grade(spark: SparkSession, root: str) -> DataFrame:
    """Approved price against estimate per keyword grade, on eligible contracts."""
    c = (read_table(spark, root, "contract_records").transform(eligible)
         .filter(F.col("estimate_amount") > 0)
         .withColumn("grade", grading.keyword_grade(F.col("condition"))))
    return (c.groupBy("grade")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("estimate_amount").alias("sum_estimate"),
                 F.sum("actual_price").alias("sum_actual"),
                 F.count_if(F.col("actual_price") < F.col("estimate_amount")).alias("below_estimate"))
            .withColumn("realisation", F.col("sum_actual") / F.col("sum_estimate"))
            .select("grade", "rows", "sum_estimate", "sum_actual", "realisation", "below_estimate"))


def grade_by_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Keyword grade of every contract's condition text."""
    c = read_table(spark, root, "contract_records")
    return c.select("contract_num", "form_id", "condition",
                    grading.keyword_grade(F.col("condition")).alias("grade"))


def resolve_year_generic(spark: SparkSession, root: str) -> DataFrame:
    """Generic year resolution and both segment parsings for every contract."""
    c = read_table(spark, root, "contract_records").select("form_id", "year_stamp_holo_dc", "product_year")
    codes = read_table(spark, root, "year_codes")
    r = with_generic_year(c, codes)
    year = F.col("product_year_final")
    return r.select("form_id", "year_stamp_holo_dc", F.col("product_year").alias("product_year_in"),
                    year.alias("product_year"), F.col("year_letter_final").alias("year_letter"),
                    years.year_segment(year, "four_digit").alias("product_year_segment"),
                    years.year_segment(year, "any_int").alias("product_year_segment_any_int"))
