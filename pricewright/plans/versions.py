"""What changed in the gold pricing table: form by form between two published
versions, and feature by feature since an earlier table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.operators.stats import running_totals, value_counts
from pricewright.plans.pricing import mart
from pricewright.schemas import MART_COLUMNS
from pricewright.session import shared_dir
from pricewright.sources.tables import read_table

NUMBERS = ["estimate_amount", "condition_score"]
FEATURES = [c for c in MART_COLUMNS if c not in ("contract_num", "transaction_date", "form_id", "picture_url")]


def form_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Forms whose rows differ between two versions of the mart, repeats counted.

    ``changed_columns`` names the columns whose set of values differs, for forms in
    both versions. Rows are compared by digests; only forms that differ are then read
    cell by cell. NULL equals NULL but not ''."""
    rows = (old.select(F.lit(False).alias("newer"), *MART_COLUMNS)
            .unionByName(new.select(F.lit(True).alias("newer"), *MART_COLUMNS)))
    cells = [F.col(c).cast("string").alias(c) for c in MART_COLUMNS]
    forms = (rows.groupBy("form_id", F.sha2(F.to_json(F.struct(*cells)), 256).alias("row"))
             .agg(F.count_if(~F.col("newer")).alias("old"), F.count_if("newer").alias("new"))
             .groupBy("form_id").agg(F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
                                     F.bool_or(F.col("old") != F.col("new")).alias("differs"))
             .filter("differs").drop("differs"))
    both = forms.filter("old_rows > 0 AND new_rows > 0").select(F.col("form_id").alias("_form"))
    same_form = F.col("form_id").eqNullSafe(F.col("_form"))
    names = F.array(*map(F.lit, MART_COLUMNS))
    columns = (rows.join(both, same_form, "left_semi")
               .select("form_id", "newer", F.posexplode(F.array(*cells)).alias("at", "value"))
               .groupBy("form_id", "at", "value").agg(F.bool_and("newer").alias("all_new"), F.bool_or("newer").alias("any_new"))
               .filter("all_new = any_new")  # the value occurs in one version only
               .groupBy(F.col("form_id").alias("_form")).agg(F.sort_array(F.collect_set("at")).alias("_at")))
    changed = F.coalesce(F.transform("_at", lambda i: F.get(names, i)), F.array().cast("array<string>"))
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("changed")
    return (forms.join(columns, same_form, "left").withColumn("change", change)
            .select("form_id", "change", "old_rows", "new_rows",
                    F.when(F.col("change") == "changed", changed).alias("changed_columns")))


def mart_form_changes(spark: SparkSession, root: str, older: dt.date | None = None,
                      newer: dt.date | None = None) -> DataFrame:
    """Changed forms between two archived versions, by default the two latest."""
    versions = read_table(spark, root, "mart_versions")
    latest = [r[0] for r in versions.select("published_on").distinct().orderBy(F.desc("published_on")).limit(2).collect()]
    older, newer = older or (latest[-1] if latest else None), newer or (latest[0] if latest else None)
    return form_changes(*(versions.filter(F.col("published_on") == F.lit(day)) for day in (older, newer)))


def feature_drift(new: DataFrame, old: DataFrame) -> DataFrame:
    """Distance between the values of each feature in two marts, and the share of new
    rows whose value the old one lacks; both NULL if a mart has no rows.

    For text the distance is half the summed difference of the values' shares, for
    numbers the largest difference of the shares of rows up to any number."""
    spark = new.sparkSession
    shared_dir(spark)
    n, o, none = F.col("n"), F.col("o"), F.lit(0).cast("long")
    counts = (value_counts(new, FEATURES).select("column", "value", F.col("count").alias("n"), none.alias("o"))
              .unionByName(value_counts(old, FEATURES).select("column", "value", none.alias("n"), F.col("count").alias("o")))
              .groupBy("column", "value").agg(F.sum("n").alias("n"), F.sum("o").alias("o")).checkpoint())
    new_rows, old_rows = (x or 0 for x in counts.filter(F.col("column") == FEATURES[0]).agg(F.sum("n"), F.sum("o")).first())
    features = spark.createDataFrame([(c,) for c in FEATURES], "column string")
    if not new_rows or not old_rows:
        return features.select("column", *(F.lit(None).cast("double").alias(c) for c in ("distance", "unseen_share")))
    gap = F.abs(n / new_rows - o / old_rows)
    drift = counts.groupBy("column").agg((F.sum(gap) / 2).alias("_text"),
                                         (F.sum(F.when(o == 0, n).otherwise(0)) / new_rows).alias("unseen_share"))
    numeric = None
    for name in NUMBERS:
        values = counts.filter((F.col("column") == name) & F.col("value").isNotNull())
        upto = running_totals(values.select(F.col("value").cast("double").alias("value"), "n", "o"), "value", ["n", "o"])
        largest = upto.agg(F.coalesce(F.max(gap), F.lit(0.0)).alias("_number")).select(F.lit(name).alias("column"), "_number")
        numeric = largest if numeric is None else numeric.unionByName(largest)
    return (features.join(drift, "column").join(numeric, "column", "left")
            .select("column", F.coalesce("_number", "_text").alias("distance"), "unseen_share"))


def mart_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Drift of a fresh mart against the published snapshot, to tell whether a price
    model trained on that needs retraining."""
    return feature_drift(mart(spark, root), read_table(spark, root, "pricing_snapshot"))
