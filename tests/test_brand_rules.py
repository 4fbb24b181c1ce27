"""Brand-rule jobs on a small loan table with results worked out by hand.

The loans, brands and lookup documents are made up for these tests. The stamp
rules themselves are covered stamp by stamp in test_rules.py."""

import json
import tempfile
from decimal import Decimal

import pytest

from pricewright.plans import audit, notebook
from pricewright.schemas import DOCUMENT_SCHEMA, TABLE_SCHEMAS

DOCUMENTS = {"brand_palette": {"ORVELLE": {"red": "popular"}, "HASKARI": {"red": "limited"}},
             "year_code_map": {"square_shape": {"B": 2019}, "circle_shape": {"B": 2011}, "without_shape_new": {"D": 2024}}}
BAG = {"type": "Bag", "status": 1, "color": "red", "estimate_amount": Decimal(50)}
LOANS = [
    BAG | {"form_id": 1, "brand": "ORVELLE", "condition": "99%", "year_stamp_holo_dc": "no. 25123456", "actual_price": 80},
    BAG | {"form_id": 2, "brand": "ORVELLE", "condition": "94 - 90 %", "year_stamp_holo_dc": "Holo", "color": "Red"},
    BAG | {"form_id": 3, "brand": "HASKARI", "year_stamp_holo_dc": "[b] sqaure", "product_year": "1999", "actual_price": -5},
    BAG | {"form_id": 4, "brand": "SELMORA", "condition": "worn", "product_year": "2011"},
    BAG | {"form_id": 5, "brand": "ORVELLE", "condition": "100%", "actual_price": 0},
    BAG | {"form_id": 6, "brand": "ORVELLE", "condition": "100%", "status": 2},
    BAG | {"form_id": 7, "brand": "ORVELLE", "condition": "100%", "type": "bag"},
    BAG | {"form_id": 8, "brand": "HASKARI", "year_stamp_holo_dc": "Q"},
    BAG | {"form_id": 9, "brand": "HASKARI", "year_stamp_holo_dc": "Q"},
    BAG | {"form_id": 10, "brand": "HASKARI"},
    BAG | {"form_id": 11, "brand": "HASKARI", "year_stamp_holo_dc": "D"},
]


@pytest.fixture(scope="module")
def root(spark):
    folder = tempfile.mkdtemp()
    schema = TABLE_SCHEMAS["loan_records"]
    spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in LOANS], schema).write.parquet(
        f"{folder}/loan_records.parquet")
    spark.createDataFrame([(n, "1", json.dumps(d)) for n, d in DOCUMENTS.items()], DOCUMENT_SCHEMA).write.parquet(
        f"{folder}/mapping_documents.parquet")
    spark.createDataFrame([("without_shape_old", "D", 2004)], TABLE_SCHEMAS["year_codes"]).write.parquet(
        f"{folder}/year_codes.parquet")
    return folder


def test_brand_rules_mart(spark, root):
    rows = notebook.brand_rules_rows(spark, root).select(
        "form_id", "condition", "condition_score", "condition_segment", "estimate_amount", "color_segment",
        "product_year", "year_letter", "product_year_segment").orderBy("form_id").collect()
    high, shape = "High Condition", ("LIKE_NEW", 97.0, "High Condition", 50, "limited")
    assert [tuple(r) for r in rows] == [
        (1, "UNUSED", 99.0, high, 80, "popular", "2018", "Unknown", "not metal plate"),
        (2, "GOOD", 92.0, "Medium Condition", 50, "Unknown", "metal plate", "Unknown", "metal plate"),
        (3, "LIKE_NEW", 97.0, high, -5, "limited", "2019", "B Square", "Unknown"),
        (4, "Unknown", 97.0, high, 50, "Unknown", "2011", "Unknown", "Unknown"),
        (8, *shape, "Unknown", "Q", "Unknown"),
        (9, *shape, "Unknown", "Q", "Unknown"),
        (10, *shape, "Unknown", "Unknown", "Unknown"),
        (11, *shape, "2024", "D 2024", "Unknown"),
    ]


def test_year_decoding_jobs(spark, root):
    serial = notebook.decode_serial_year(spark, root).orderBy("form_id").collect()
    assert [tuple(r) for r in serial] == [(1, "no. 25123456", "2018", "not metal plate"),
                                          (2, "Holo", "metal plate", "metal plate")]
    shape = {r.form_id: (r.product_year, r.year_letter) for r in notebook.decode_shape_year(spark, root).collect()}
    assert shape == {3: ("2019", "B Square"), 8: ("Unknown", "Q"), 9: ("Unknown", "Q"), 10: ("Unknown", "Unknown"),
                     11: ("2024", "D 2024")}


def test_grades_of_both_rule_sets(spark, root):
    grades = {r.form_id: r.grade for r in notebook.grade_by_patterns(spark, root).collect()}
    assert grades == {1: "UNUSED", 2: "GOOD", 3: "LIKE_NEW", 4: "Unknown", 5: "NEW", 6: "NEW", 7: "NEW", 8: "LIKE_NEW",
                      9: "LIKE_NEW", 10: "LIKE_NEW", 11: "LIKE_NEW"}


def test_stamp_audit(spark, root):
    rows = audit.stamp_audit(spark, root).orderBy("form_id").collect()
    assert [tuple(r) for r in rows] == [(3, "[b] sqaure", None, None, False), (8, "Q", "Q", None, False),
                                        (9, "Q", "Q", None, False), (10, None, None, None, False),
                                        (11, "D", "D", 2019, True)]
    stamps = {tuple(r) for r in audit.unresolved_stamps(spark, root).collect()}
    assert stamps == {("[b] sqaure", None, 1), ("Q", "Q", 2), (None, None, 1)}


def test_year_rules_that_disagree(spark, root):
    rows = {r.year_stamp_holo_dc: (r.generic_year, r.shape_year, r.audit_year, r["rows"])
            for r in audit.year_rule_disagreement(spark, root).collect()}
    assert rows == {"[b] sqaure": ("legacy code", "2019", "Unknown", 1), "Q": ("legacy code", "Unknown", "Unknown", 2),
                    "D": ("2004", "2024", "2019", 1)}
