"""Reconciliation checked against a direct pandas comparison of the two tables."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pricewright.operators.reconcile import diff_cells, diff_summary, differences, key_coverage
from pricewright.plans import pricing, reconcile
from pricewright.schemas import CONTRACT_SCHEMA, LOAN_SCHEMA

from conftest import data_dir


def as_text(v) -> str:
    if hasattr(v, "item"):
        v = v.item()
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return ""
    if isinstance(v, float):
        return repr(v)
    return str(v).strip()


def brute_diff(new: pd.DataFrame, old: pd.DataFrame, key: str) -> Counter:
    cols = [c for c in new.columns if c != key and c in old.columns]
    n = new[new[key].notna()]
    o = old[old[key].notna()]
    n_once = n[~n[key].duplicated(keep=False)].set_index(key)
    o_once = o[~o[key].duplicated(keep=False)].set_index(key)
    shared = n_once.index.intersection(o_once.index)
    out = Counter()
    for k in shared:
        for c in cols:
            a, b = as_text(n_once.at[k, c]), as_text(o_once.at[k, c])
            if a != b:
                out[(int(k), c, a, b)] += 1
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_snapshot_diff_matches_pandas(spark, scale):
    root = data_dir(scale)
    new = pricing.mart(spark, root)
    old = spark.read.parquet(f"{root}/pricing_snapshot.parquet")
    got = Counter(tuple(r) for r in reconcile.snapshot_diff(spark, root).collect())
    want = brute_diff(new.toPandas(), old.toPandas(), "form_id")
    assert got == want


def test_table_has_no_diff_with_itself(spark):
    m = pricing.mart(spark, data_dir())
    assert diff_cells(m, m, "form_id").count() == 0


def test_summary_and_coverage_agree(spark):
    root = data_dir()
    new = pricing.mart(spark, root)
    old = spark.read.parquet(f"{root}/pricing_snapshot.parquet")
    d = diff_cells(new, old, "form_id")
    s = diff_summary(new, old, "form_id").first()
    keys_new = {r.form_id for r in new.select("form_id").collect() if r.form_id is not None}
    keys_old = {r.form_id for r in old.select("form_id").collect() if r.form_id is not None}
    cov = {r.form_id: r.side for r in key_coverage(new, old, "form_id").collect()}
    assert s.shared_keys == len((keys_new | keys_old) - set(cov))
    assert s.differing_keys <= s.shared_keys
    assert s.differing_cells == d.count()


def test_preview_is_first_rows_in_key_order(spark):
    root = data_dir()
    full = reconcile.marts_diff(spark, root).collect()
    order = {c: i for i, c in enumerate(pricing.MART_COLUMNS)}
    expected = sorted(full, key=lambda r: (r.form_id, order[r.column]))[:20]
    assert [tuple(r) for r in reconcile.reconcile_preview(spark, root).collect()] == [tuple(r) for r in expected]


def test_report_round_trips_through_csv(spark):
    root = data_dir()
    written = reconcile.reconcile_snapshot(spark, root)
    assert Counter(tuple(r) for r in written.collect()) == \
        Counter(tuple(r) for r in reconcile.snapshot_diff(spark, root).collect())


def test_written_counts(spark, tmp_path):
    columns = "form_id long, a string, b double"
    new = spark.createDataFrame([(1, "x", 1.0), (2, " y", None), (3, "z", 3.0), (4, "q", 1.0), (4, "q", 1.0), (None, "n", 0.0), (5, "", 97.0)], columns)
    old = spark.createDataFrame([(1, "X", 2.0), (2, "y ", None), (3, "z", 4.0), (4, "r", 1.0), (None, "m", 0.0), (5, None, 97.0), (6, "s", 1.0)], columns)
    report = reconcile.write_report(spark, new, old, str(tmp_path / "report"))
    assert sorted(tuple(r) for r in report.collect()) == [(1, "a", "x", "X"), (1, "b", "1.0", "2.0"), (3, "b", "3.0", "4.0")]
    assert spark.read.json(str(tmp_path / "report" / "_counts")).first().asDict() == {
        "shared_keys": 4, "differing_keys": 2, "differing_cells": 3}


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_same_cells_with_few_and_many_differing_keys(spark, broadcast_keys):
    new = spark.range(1000).selectExpr("id AS k", "concat('v', id) AS a", "id % 7 AS b")
    old = new.selectExpr("k", "IF(k % 50 = 0, 'w', a) AS a", "IF(k % 100 = 0, -1, b) AS b")
    found = differences(new, old, "k", broadcast_keys=broadcast_keys)
    assert (found.shared_keys, found.differing_keys) == (1000, 20)
    assert sorted(tuple(r) for r in found.cells.collect()) == sorted(
        [(k, "a", f"v{k}", "w") for k in range(0, 1000, 50)] + [(k, "b", str(k % 7), "-1") for k in range(0, 1000, 100)])


def test_sources_diff_formats(spark, tmp_path):
    """Loan times are instants and amounts have two decimals; contracts hold local times and whole numbers."""
    def write(name, schema, *rows):
        spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema).write.parquet(str(tmp_path / f"{name}.parquet"))

    at = dt.datetime(2025, 1, 2, 3, 4, 5)
    later = at.replace(hour=4, tzinfo=dt.timezone.utc)
    write("contract_records", CONTRACT_SCHEMA, {"form_id": 1, "contract_num": "a", "transaction_date": at, "estimate_amount": 100},
          {"form_id": 2, "contract_num": "b", "transaction_date": at})
    write("loan_records", LOAN_SCHEMA, {"form_id": 1, "contract_num": "a", "transaction_date": at.replace(tzinfo=dt.timezone.utc),
                                        "estimate_amount": Decimal(100)}, {"form_id": 2, "contract_num": "c", "transaction_date": later})
    assert sorted(tuple(r) for r in reconcile.reconcile_sources(spark, str(tmp_path)).collect()) == [
        (1, "estimate_amount", "100", "100.00"), (2, "contract_num", "b", "c"),
        (2, "transaction_date", "2025-01-02 03:04:05", "2025-01-02 04:04:05")]
