"""Mart changes, drift, appraisal, coverage gaps and lookup impact on hand-worked rows."""

import datetime as dt
import json
import statistics
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators.stats import quantiles_of_counts, running_totals
from pricewright.plans import lookups, versions
from pricewright.plans.appraisal import appraise
from pricewright.schemas import MART_SCHEMA

from conftest import data_dir


def gold(spark, *rows):
    """Mart rows with the given values, all others NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in MART_SCHEMA.fieldNames()) for r in rows], MART_SCHEMA)


def test_form_changes(spark):
    a = {"form_id": 1, "hardware": "Gold", "size": None}
    old = gold(spark, a, {"form_id": 2}, {"form_id": 3}, {"form_id": 4}, {"form_id": 5, "size": None})
    new = gold(spark, {"form_id": 1, "material": "Gold"}, {"form_id": 2}, {"form_id": 3}, {"form_id": 3}, {"form_id": 6},
               {"form_id": 5, "size": ""})
    got = {r.form_id: tuple(r)[1:] for r in versions.form_changes(old, new).collect()}
    assert got == {1: ("changed", 1, 1, ["hardware", "material"]), 3: ("changed", 1, 2, []), 4: ("removed", 1, 0, None),
                   5: ("changed", 1, 1, ["size"]), 6: ("added", 0, 1, None)}
    assert versions.form_changes(old, old).count() == 0


def test_feature_drift(spark):
    old = gold(spark, *[{"form_id": i, "brand": "A", "estimate_amount": x} for i, x in enumerate((10, 20, 30, 40))])
    new = gold(spark, *[{"form_id": i, "brand": b, "estimate_amount": x}
                        for i, (b, x) in enumerate((("A", 10), ("B", 35), ("a", 36), (None, None)))])
    got = {r.column: (r.distance, r.unseen_share) for r in versions.feature_drift(new, old).collect()}
    assert len(got) == 15
    assert got["brand"] == (0.75, 0.75)
    assert got["estimate_amount"] == (0.5, 0.75)  # up to 30: 1 of 4 rows against 3 of 4
    assert got["color_segment"] == got["condition_score"] == (0, 0)
    assert {(r.distance, r.unseen_share) for r in versions.feature_drift(new, old.limit(0)).collect()} == {(None, None)}


def test_appraisal(spark):
    market = gold(spark, *[{"brand": b, "model": m, "estimate_amount": x}
                           for b, m, x in (("a ", "x", 10), ("A", "X", 20), ("A", None, 60), (None, "X", 99))])
    contracts = spark.createDataFrame(
        [("1", "a", " X", 30.0), ("2", "A", "other", 10.0), ("3", None, "X", 1.0), ("4", "A", None, None)],
        "contract_no string, brand string, model string, approved_amount double")
    got = {r.contract_no: tuple(r)[4:] for r in appraise(contracts, market).collect()}
    assert got == {"1": ("model", 2, 15.0, 2.0), "2": ("brand", 3, 20.0, 0.5), "3": ("none", 0, None, None),
                   "4": ("brand", 3, 20.0, None)}


def test_running_totals_and_quantiles(spark):
    rows = spark.range(1000).select("id", F.lit(2).cast("long").alias("n")).repartition(7)
    assert all(r.n == 2 * (r.id + 1) for r in running_totals(rows, "id", ["n"]).collect())
    counts = spark.createDataFrame([("a", 1, 3), ("a", 7, 1), ("a", 9, 2), (None, 5, 1)], "k string, v long, n long")
    got = {r.k: r for r in quantiles_of_counts(counts, ["k"], "v", [0.25, 0.5]).collect()}
    assert got["a"].quantiles == [1.0, statistics.median([1, 1, 1, 7, 9, 9])]
    assert tuple(got["a"])[1:5] == (6, 28, 1, 9) and got[None].quantiles == [5.0, 5.0]


@pytest.mark.parametrize("buckets", [3, 1024])
def test_quantiles_equal_those_of_sorted_values(spark, buckets):
    rng = np.random.default_rng(1)
    groups = {"wide": rng.integers(-10 ** 12, 10 ** 12, 500), "narrow": rng.integers(10, 14, 301), None: rng.integers(0, 9999, 40),
              "one": np.array([7]), "far apart": np.array([0, 0, 0, 10 ** 15])}
    rows = [(k, int(v), int(n)) for k, values in groups.items() for v, n in zip(*np.unique(values, return_counts=True))]
    counts = spark.createDataFrame([*rows, ("one", None, 5)], "k string, v long, n long")
    points = [0.0, 0.25, 0.5, 0.9]
    got = {r.k: r for r in quantiles_of_counts(counts, ["k"], "v", points, buckets).collect()}
    assert set(got) == set(groups)
    for k, values in groups.items():
        assert tuple(got[k])[1:5] == (len(values), values.sum(), values.min(), values.max())
        assert np.allclose(got[k].quantiles, np.quantile(values, points), rtol=1e-12)


def test_lookups_without_change_have_no_impact(spark):
    root = data_dir("odd")
    contracts, colors, codes = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("contract_records", "color_segments", "year_codes"))
    same = lookups.lookup_impact(contracts, (colors, codes), (colors, codes)).agg(F.sum("contracts"), F.sum("changed")).first()
    eligible = contracts.filter("status = 1 AND actualprice_status = 1 AND actual_price > 0")
    assert tuple(same) == (eligible.count(), 0)
    none = lookups.lookup_impact(contracts, (colors, codes), (colors.limit(0), codes))
    assert none.agg(F.sum("color_changed")).first()[0] > 0 and none.agg(F.sum("year_changed")).first()[0] == 0
