import datetime as dt

from pricewright.plans import pricing
from pricewright.schemas import COLOR_SCHEMA, CONTRACT_SCHEMA, MART_COLUMNS, YEAR_CODE_SCHEMA

from conftest import data_dir

# Contracts made up for this test; the results below are worked out by hand.
SOLD = {"status": 1, "actualprice_status": 1, "actual_price": 80, "estimate_amount": 100, "brand": "Orvelle",
        "transaction_date": dt.datetime(2025, 3, 1, 23, 30)}
CONTRACTS = [
    SOLD | {"form_id": 1, "color": "Red", "condition": "99% unused", "year_stamp_holo_dc": "x2014"},
    SOLD | {"form_id": 2, "color": "Red ", "condition": "a bit WORN", "year_stamp_holo_dc": "b square"},
    SOLD | {"form_id": 3, "product_year": " 2023 "},
    SOLD | {"form_id": 4, "condition": "good", "year_stamp_holo_dc": "Holo"},
    SOLD | {"form_id": 5, "status": 2},
    SOLD | {"form_id": 6, "actual_price": 0},
    SOLD | {"form_id": 7, "actualprice_status": None},
]


def test_mart_rows(spark):
    contracts = spark.createDataFrame([tuple(c.get(n) for n in CONTRACT_SCHEMA.names) for c in CONTRACTS], CONTRACT_SCHEMA)
    mart = pricing.build_pricing_mart(contracts, spark.createDataFrame([("ORVELLE", "red", "popular")], COLOR_SCHEMA),
                                      spark.createDataFrame([("square_shape", "B", 2019)], YEAR_CODE_SCHEMA))
    assert mart.columns == MART_COLUMNS
    rows = mart.select("form_id", "transaction_date", "estimate_amount", "color_segment", "product_year", "year_letter",
                       "product_year_segment", "condition", "condition_score", "condition_segment").orderBy("form_id")
    day = dt.date(2025, 3, 1)
    assert [tuple(r) for r in rows.collect()] == [
        (1, day, 80, "popular", "2014", "2014", "legacy", "UNUSED", 99.0, "High Condition"),
        (2, day, 80, "Unknown", "2019", "2019", "mid", "DAMAGED", 75.0, "Low Condition"),
        (3, day, 80, "Unknown", "2023", "2023", "recent", None, 92.0, "Medium Condition"),
        (4, day, 80, "Unknown", "legacy code", "legacy code", "legacy_code", "GOOD", 92.0, "Medium Condition"),
    ]


def test_mart_plan_has_no_shuffle_or_python(spark):
    df = pricing.mart(spark, data_dir())
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
