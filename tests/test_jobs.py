"""Publishing, checks, incremental merge, lookups and sketch-based jobs."""

import math
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pricewright.plans import incremental, lookups, pricing, profiles

from conftest import data_dir


def tables(spark, root):
    return [spark.read.parquet(f"{root}/{t}.parquet") for t in ("contract_records", "color_segments", "year_codes")]


@pytest.fixture
def clean_root(spark):
    """Tables whose contracts pass every check."""
    root = tempfile.mkdtemp()
    c, colors, codes = tables(spark, data_dir())
    known = F.lit(True)
    for column in ("form_id", "brand", "model", "sub_model", "condition"):
        known &= F.col(column).isNotNull()
    c.filter(known).dropDuplicates(["form_id"]).write.parquet(f"{root}/contract_records.parquet")
    colors.write.parquet(f"{root}/color_segments.parquet")
    codes.write.parquet(f"{root}/year_codes.parquet")
    return root


def stages(df):
    return [(r.stage, r.status, r.rows) for r in df.collect()]


def test_export_lookups_round_trip(spark):
    root = data_dir("odd")
    docs = spark.read.parquet(f"{root}/mapping_documents.parquet")
    out = lookups.export_lookups(spark, docs, tempfile.mkdtemp())
    pal = Counter(("palette", r.brand, r.color, r.color_segment) for r in lookups.palette_rows(docs).collect())
    yc = Counter(("year_codes", r.shape_type, r.letter, str(r.year)) for r in lookups.year_code_rows(docs).collect())
    assert Counter(tuple(r) for r in out.collect()) == pal + yc


def _rank_ok(values, v, q, tol=0.01):
    values = sorted(values)
    n = len(values)
    lo = sum(x < v for x in values)
    hi = sum(x <= v for x in values)
    return v in values and (lo - tol * n <= q * n <= hi + tol * n)


def test_approx_quantiles_within_rank_error(spark):
    root = data_dir()
    c = spark.read.parquet(f"{root}/contract_records.parquet").filter(
        "status = 1 AND actualprice_status = 1 AND actual_price > 0")
    groups = {}
    for r in c.select(F.upper(F.trim("brand")).alias("b"), "actual_price").collect():
        groups.setdefault(r.b, []).append(r.actual_price)
    for r in profiles.approx_price_quantiles(spark, root).collect():
        vals = groups[r.brand]
        assert r.rows == len(vals)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, v, q)


def test_approx_distinct_models(spark):
    root = data_dir()
    c = spark.read.parquet(f"{root}/contract_records.parquet")
    exact = {}
    for r in c.select(F.upper(F.trim("brand")).alias("b"), "model", "sub_model").collect():
        s = exact.setdefault(r.b, set())
        if r.model is not None and r.sub_model is not None:
            s.add((r.model, r.sub_model))
    for r in profiles.approx_distinct_models(spark, root).collect():
        n = len(exact[r.brand])
        assert r.models == n if n < 100 else abs(r.models - n) <= 0.05 * n


def test_approx_top_stamps(spark):
    root = data_dir()
    c = spark.read.parquet(f"{root}/contract_records.parquet").filter("year_stamp_holo_dc IS NOT NULL")
    truth = {}
    for r in c.select(F.upper(F.trim("brand")).alias("b"), F.upper(F.trim("year_stamp_holo_dc")).alias("s")).collect():
        truth.setdefault(r.b, Counter())[r.s] += 1
    got = {}
    for r in profiles.approx_top_stamps(spark, root).collect():
        got.setdefault(r.brand, {})[r.stamp] = r.rows
    for b, counts in truth.items():
        n = sum(counts.values())
        top = counts.most_common()
        cut = top[19][1] if len(top) >= 20 else 0
        reported = got.get(b, {})
        assert len(reported) <= 20
        for s, v in reported.items():
            assert abs(v - counts[s]) <= 0.001 * n + 1e-9
        for s, v in top:
            if v > cut + 0.002 * n:
                assert s in reported


def test_condition_median_approx_and_exact(spark):
    root = data_dir()
    exact = pricing.condition_score_median(spark, root).first()
    approx = pricing.approx_condition_median(spark, root).first()
    assert exact.scored_rows == approx.scored_rows
    assert not math.isnan(approx.median)


def test_silver_refuses_fractional_amounts(spark):
    from decimal import Decimal

    from pricewright.plans.notebook import loan_silver

    root = data_dir()
    loans = spark.read.parquet(f"{root}/loan_records.parquet").filter("status = 1 AND type = 'Bag'")
    assert loan_silver(loans).count() == loans.count()
    bad = loans.limit(3).withColumn("estimate_amount", F.lit(Decimal("10.50")).cast("decimal(20,2)"))
    with pytest.raises(Exception, match="not a whole number"):
        loan_silver(bad).collect()


def test_run_lock_is_exclusive(spark):
    from pricewright.session import RunLocked, run_lock

    folder = tempfile.mkdtemp()
    with run_lock(spark, folder, "job"):
        with pytest.raises(RunLocked):
            with run_lock(spark, folder, "job"):
                pass
    with run_lock(spark, folder, "job"):
        pass


def test_lock_of_a_dead_run_is_taken_over(spark):
    import os

    from pricewright.session import RunLocked, run_lock

    folder = tempfile.mkdtemp()
    os.makedirs(f"{folder}/_locks/job")
    open(f"{folder}/_locks/job/1", "w").close()
    with pytest.raises(RunLocked):
        run_lock(spark, folder, "job").__enter__()
    os.utime(f"{folder}/_locks/job/1", (0, 0))
    with run_lock(spark, folder, "job"):
        with pytest.raises(RunLocked):
            run_lock(spark, folder, "job").__enter__()
    assert "1" in os.listdir(f"{folder}/_locks/job")
