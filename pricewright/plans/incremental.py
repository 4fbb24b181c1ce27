"""Incremental refresh of the published gold mart.

With each version of the mart, its rows before scoring are stored, and for every form
a fingerprint of what they were built from: the form's source rows and both lookups.
A refresh runs the mart's rules only for forms whose fingerprint is another one, and
keeps the stored rows of the others. Scores are then set anew for all rows, as every
imputed one depends on the table-wide median. The result equals a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.functions import grading
from pricewright.operators.stats import median_scalar
from pricewright.plans.bronze import extract_eligible
from pricewright.plans.pricing import PRE_SCORE_COLUMNS, scored, unscored
from pricewright.schemas import MART_SCHEMA
from pricewright.session import lake_root
from pricewright.sources.publish import commit, read_current, write_version
from pricewright.sources.tables import read_table

KEY = "form_id"
GOLD_LAYER, GOLD_TABLE = "gold", "contract_pricing_incremental"
FEATURES, SOURCES = "contract_features_incremental", "contract_fingerprints"
RULES = 1  # raise it when a rule of the mart changes: all forms are then built anew

FEATURE_SCHEMA = T.StructType([*(MART_SCHEMA[c] for c in PRE_SCORE_COLUMNS), T.StructField("_score", T.DoubleType())])
SOURCE_SCHEMA = T.StructType([T.StructField(KEY, T.LongType()), T.StructField("rows", T.LongType()),
                              T.StructField("print_a", T.DecimalType(38, 0)), T.StructField("print_b", T.DecimalType(38, 0))])


def _prints(df: DataFrame, *more) -> list:
    """Number of rows and two sums of row hashes, whatever the order of the rows."""
    # Hashes skip NULLs, so a flag beside each value keeps its column apart from the next.
    cells = [part for c in df.columns for part in (F.col(c), F.col(c).isNull())]
    return [F.count(F.lit(1)).alias("rows"),
            *(F.sum(F.xxhash64(F.lit(name), *more, *cells).cast("decimal(38,0)")).alias(name) for name in ("print_a", "print_b"))]


def source_fingerprints(bronze: DataFrame, colors: DataFrame, codes: DataFrame) -> DataFrame:
    """A fingerprint of every form's rows, which also changes with the lookups and the rules."""
    lookups = [str(tuple(t.agg(*_prints(t)).first())) for t in (colors, codes)]
    return (bronze.groupBy(KEY).agg(*_prints(bronze, F.lit(RULES), *map(F.lit, lookups)))
            .select(*(F.col(f.name).cast(f.dataType) for f in SOURCE_SCHEMA)))


def _same_form(left: str, right: str):
    return F.col(f"{left}.{KEY}").eqNullSafe(F.col(f"{right}.{KEY}"))


def changed_forms(old: DataFrame, new: DataFrame) -> DataFrame:
    """Forms (NULL included) whose fingerprint differs, appears or disappears."""
    same = F.lit(True)
    for c in ("rows", "print_a", "print_b"):
        same &= F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    return (old.alias("o").join(new.alias("n"), _same_form("o", "n"), "full").filter(~same)
            .select(F.coalesce(f"o.{KEY}", f"n.{KEY}").alias(KEY)))


def refresh_mart(spark: SparkSession, bronze: DataFrame, colors: DataFrame, codes: DataFrame, lake: str) -> DataFrame:
    """Bring the published mart up to date with the eligible rows ``bronze`` and return it.

    Fingerprints, rows before scoring and the mart become visible together."""
    old, features = (read_current(spark, lake, "silver", *t) for t in ((SOURCES, SOURCE_SCHEMA), (FEATURES, FEATURE_SCHEMA)))
    sources = write_version(spark, source_fingerprints(bronze, colors, codes), lake, "silver", SOURCES, register=False)
    if old is None or features is None:
        fresh = unscored(bronze, colors, codes)
    else:
        changed = write_version(spark, changed_forms(old, sources.frame), lake, "silver", "changed_forms", register=False).frame
        rebuilt = bronze.alias("b").join(changed.alias("c"), _same_form("b", "c"), "left_semi")
        kept = features.alias("f").join(changed.alias("c"), _same_form("f", "c"), "left_anti")
        fresh = unscored(rebuilt, colors, codes).unionByName(kept)
    stored = write_version(spark, fresh.select(*(F.col(f.name).cast(f.dataType) for f in FEATURE_SCHEMA)), lake, "silver", FEATURES,
                           register=False)
    median = median_scalar(stored.frame, "_score", grading.DEFAULT_MEDIAN_SCORE)
    gold = write_version(spark, scored(stored.frame, median), lake, GOLD_LAYER, GOLD_TABLE, sort_within=[KEY, "contract_num"])
    commit(spark, lake, [sources, stored, gold])
    return gold.frame


def mart_incremental_merge(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Refresh the published gold mart, building only the forms whose sources changed.

    A published table without fingerprints, such as one loaded from elsewhere, is
    replaced in full by the first refresh."""
    return refresh_mart(spark, extract_eligible(read_table(spark, root, "contract_records")),
                        read_table(spark, root, "color_segments"), read_table(spark, root, "year_codes"), lake or lake_root(spark))
