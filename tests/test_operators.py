"""Small operators on rows built here, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricewright.operators.eligibility import coerce_types, effective_price, normalize_column_names, priced
from pricewright.operators.lookups import enrich_color
from pricewright.operators.reconcile import common_keys, default_text, diff_cells
from pricewright.operators.stats import amount_audit, value_count_column
from pricewright.operators.upsert import dedupe_last, upsert


def test_coerce_types(spark):
    df = spark.createDataFrame([("2025-01-05 10:00:00.750", "1.0", "7"), ("bad", "1.5", "x"), (None, "12", None)],
                               "ts string, n string, m string")
    out = coerce_types(df, {"ts": T.TimestampNTZType(), "n": T.LongType(), "m": T.IntegerType()}).collect()
    assert out[0].ts == dt.datetime(2025, 1, 5, 10, 0, 0) and out[0].n == 1 and out[0].m == 7
    assert out[1].ts is None and out[1].n is None and out[1].m is None
    assert out[2].n == 12


def test_price_and_amount_rules(spark):
    df = spark.createDataFrame([(100, 0), (100, -5), (100, None), (None, None)], "estimate_amount bigint, actual_price bigint")
    eff = effective_price(df)
    assert [r.estimate_amount for r in eff.collect()] == [0, -5, 100, None]
    assert [r.estimate_amount for r in priced(eff, mode="positive").collect()] == [100]
    assert sorted(r.estimate_amount for r in priced(eff, mode="nonzero").collect()) == [-5, 100]
    a = amount_audit(eff, "estimate_amount").first()
    assert (a.total_rows, a.null_count, a.zero_count, a.usable_count) == (4, 1, 1, 2)


def test_value_count_column_counts_null_as_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "c string")
    assert [(r.c, r["count"]) for r in value_count_column(df, "c").collect()] == [(None, 0), ("b", 1), ("a", 2)]


def test_column_names(spark):
    df = spark.createDataFrame([(1,)], "`Sub-Model (New)` int")
    assert normalize_column_names(df).columns == ["sub_model_new"]


def test_color_join_multiplies_on_repeated_keys(spark):
    rows = spark.createDataFrame([("A", "red"), ("A", "Blue"), (None, "red"), ("B", "x ")], "brand string, color string")
    lookup = spark.createDataFrame([("a", "RED", "popular"), ("A", "red", "limited"), ("A", "BLUE", "rare"),
                                    ("B", "X", "no")], "brand string, color string, color_segment string")
    out = sorted(((r.brand, r.color, r.color_segment) for r in enrich_color(rows, lookup).collect()), key=str)
    assert out == sorted([("A", "red", "popular"), ("A", "red", "limited"), ("A", "Blue", "rare"),
                          (None, "red", "Unknown"), ("B", "x ", "Unknown")], key=str)
    exact = sorted(r.color_segment for r in enrich_color(rows, lookup, case_insensitive=False).collect())
    assert exact == ["Unknown", "Unknown", "Unknown", "limited"]


def test_dedupe_and_upsert(spark):
    # Keys a, blank, b, a in arrival order (made up for the test).
    batch = spark.createDataFrame([("a", 1, 0, "x"), (None, 1, 1, "y"), ("b", 1, 2, "z"), ("a", 2, 0, None)],
                                  "k string, rid int, pos int, v string")
    last = {r.k: r.v for r in dedupe_last(batch.filter("k IS NOT NULL"), "k", ["rid", "pos"]).collect()}
    assert last == {"a": None, "b": "z"}
    target = spark.createDataFrame([("a", "old"), ("c", "keep")], "k string, v string")
    new = spark.createDataFrame([("a", None), ("b", "z")], "k string, v string")
    assert sorted(map(tuple, upsert(target, new, "k").collect()), key=str) == \
        sorted([("a", None), ("b", "z"), ("c", "keep")], key=str)


def test_diff_rules(spark):
    new = spark.createDataFrame([(1, None, "97"), (2, "x", "1"), (3, "a", "b"), (4, "p", "q")], "k int, a string, b string")
    old = spark.createDataFrame([(1, "", "97.0"), (2, " x ", "1"), (4, "p", "q"), (4, "p", "r"), (5, "z", "z")],
                                "k int, a string, b string")
    out = sorted(tuple(r) for r in diff_cells(new, old, "k").collect())
    assert out == [(1, "b", "97", "97.0")]
    assert sorted(r.k for r in common_keys(new, old, "k").collect()) == [1, 2, 4]
    assert [r[0] for r in new.select(default_text(F.col("a"))).collect()] == ["", "x", "a", "p"]
