"""Checked publishing of the silver and gold layers, and the daily refresh.

``publish_layers`` writes new versions of the lookups, the staging rows and the mart,
and runs 13 data-quality checks over them. Only when all pass are they published, all
in one step; otherwise nothing changes. ``daily_refresh`` runs the
bronze load and then the layers, one run at a time.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.functions import grading
from pricewright.operators.eligibility import conform_schema
from pricewright.operators.quality import Check, QualityCheckFailed, gate, run_checks
from pricewright.operators.stats import median_scalar
from pricewright.plans.bronze import extract_eligible, load_bronze_from
from pricewright.plans.pricing import scored, unscored
from pricewright.schemas import BRONZE_SCHEMA
from pricewright.session import lake_root, run_lock
from pricewright.sources.publish import Written, commit, write_version
from pricewright.sources.tables import read_table


def staging_checks() -> list[Check]:
    """Load key unique; brand, model, sub-model and condition present."""
    return [Check.unique("form_id")] + [Check.not_null(c) for c in ("brand", "model", "sub_model", "condition")]


def feature_checks() -> list[Check]:
    """Seven feature columns present and a positive amount."""
    return [Check.not_null(c) for c in (
        "product_year", "estimate_amount", "color_segment", "year_letter", "product_year_segment",
        "condition_score", "condition_segment")] + [
        Check.expression("estimate_amount", F.col("estimate_amount") > 0)]


@dataclass
class LayerRun:
    """Outcome of one build of the layers: the check results, whether all passed, and
    the written versions, of which the last is the mart."""
    results: DataFrame
    passed: bool
    versions: list[Written]

    @property
    def gold_rows(self) -> int:
        return self.versions[-1].rows if self.passed else 0


def staging(bronze: DataFrame) -> DataFrame:
    """Staging rows: bronze columns, strictly re-typed."""
    return bronze.transform(lambda d: conform_schema(d, BRONZE_SCHEMA))


def build_layers(spark: SparkSession, bronze: DataFrame, colors: DataFrame, codes: DataFrame, lake: str) -> LayerRun:
    """Write new versions of the lookups, the staging rows and the mart, and check them.

    Nobody sees them before ``commit``, and what is checked is what gets published.
    The mart's rules run once: its rows before scoring are stored, and the median and
    the sorted mart are made from those."""
    stage = write_version(spark, staging(bronze), lake, "silver", "stg_contract_records")
    features = write_version(spark, unscored(stage.frame, colors, codes), lake, "silver", "contract_features")
    median = median_scalar(features.frame, "_score", grading.DEFAULT_MEDIAN_SCORE)
    gold = write_version(spark, scored(features.frame, median), lake, "gold", "contract_pricing",
                         sort_within=["form_id", "contract_num"])
    results = run_checks(stage.frame, staging_checks()).unionByName(run_checks(gold.frame, feature_checks()))
    # Thirteen small rows: materialise them once, so reporting and gating agree.
    rows = results.collect()
    lookups = [write_version(spark, colors, lake, "silver", "color_segments"),
               write_version(spark, codes, lake, "silver", "year_codes")]
    return LayerRun(spark.createDataFrame(rows, results.schema), all(r["passed"] for r in rows),
                    [*lookups, stage, features, gold])


def publish_layers_from(spark: SparkSession, bronze: DataFrame, colors: DataFrame, codes: DataFrame,
                        lake: str) -> LayerRun:
    """Build lookups, staging and mart, and publish them together if all 13 checks pass."""
    run = build_layers(spark, bronze, colors, codes, lake)
    if run.passed:
        commit(spark, lake, run.versions)
    return run


def report_layers(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Run the layer checks over eligible contracts under ``root`` and publish if all
    pass. Returns the 13 check results, also when some failed and nothing was published."""
    bronze = extract_eligible(read_table(spark, root, "contract_records"))
    return publish_layers_from(spark, bronze, read_table(spark, root, "color_segments"),
                               read_table(spark, root, "year_codes"), lake or lake_root(spark)).results


def publish_layers(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """As ``report_layers``, but a failed check raises after the results are computed."""
    results = report_layers(spark, root, lake)
    gate(results)
    return results


STAGE_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("status", T.StringType()),
                             T.StructField("rows", T.LongType())])


def _with_retries(fn, retries: int, wait_seconds: float):
    """Run ``fn``, retrying transient errors; a failed quality check is final."""
    for attempt in range(retries + 1):
        try:
            return fn()
        except QualityCheckFailed:
            raise
        except Exception:
            if attempt == retries:
                raise
            time.sleep(wait_seconds)


def daily_refresh(spark: SparkSession, root: str, lake: str | None = None, retries: int = 2,
                  wait_seconds: float = 1.0) -> DataFrame:
    """One scheduled run: bronze load, then checks, then silver and gold, under a run lock.

    Only the step that failed is retried. Returns one row per stage with status
    'ok', 'failed' or 'skipped' and the rows it wrote (13 for the checks).
    """
    lake = lake or lake_root(spark)
    contracts, colors, codes = (read_table(spark, root, t) for t in ("contract_records", "color_segments", "year_codes"))

    made: dict[str, DataFrame | LayerRun] = {}

    def load() -> int:
        made["bronze"] = load_bronze_from(spark, contracts, lake)
        return made["bronze"].count()

    def check() -> int:
        # Of the version that this run has loaded, whatever was loaded since.
        made["layers"] = build_layers(spark, made["bronze"], colors, codes, lake)
        gate(made["layers"].results)
        return 13

    def gold() -> int:
        commit(spark, lake, made["layers"].versions)
        return made["layers"].gold_rows

    stages = {"bronze": load, "checks": check, "gold": gold}
    out: list[tuple[str, str, int]] = []
    with run_lock(spark, lake, "daily_refresh"):
        for stage, step in stages.items():
            if any(status != "ok" for _, status, _ in out):
                out.append((stage, "skipped", 0))
                continue
            try:
                out.append((stage, "ok", _with_retries(step, retries, wait_seconds)))
            except Exception:
                logging.getLogger(__name__).exception("stage %s failed", stage)
                out.append((stage, "failed", 0))
    return spark.createDataFrame(out, STAGE_SCHEMA)
