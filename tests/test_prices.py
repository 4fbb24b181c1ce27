"""Price index, price features and year-code evidence on hand-worked or brute-force rows."""

import datetime as dt
import random
from statistics import median

import pytest

from pricewright.plans.lookups import code_evidence
from pricewright.plans.prices import earlier_prices, monthly_index
from pricewright.schemas import CONTRACT_SCHEMA, MART_SCHEMA


def gold(spark, rows):
    """Rows of brand, model, day and amount, numbered by form id."""
    named = [{"form_id": i, "brand": b, "model": m, "transaction_date": d, "estimate_amount": a} for i, (b, m, d, a) in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(c) for c in MART_SCHEMA.fieldNames()) for r in named], MART_SCHEMA)


def test_index_follows_shared_models(spark):
    jan, mar, apr, may = (dt.date(2025, m, 9) for m in (1, 3, 4, 5))
    rows = [("a", "x", jan, 100), (" A", "X ", jan, 300), ("A", "y", jan, 50), ("A", "x", mar, 400), ("A", "y", mar, 50), ("A", "z", mar, 9000),
            ("A", "q", apr, 7), ("A", "q", may, 14), ("A", None, may, 1), (None, "q", may, 1), ("A", "q", None, 1), ("B", "x", may, 5)]
    got = {(r.brand, r.month.month): (r.shared_models, r.change, r["index"]) for r in monthly_index(gold(spark, rows)).collect()}
    root = 2 ** 0.5
    assert got == {("A", 1): (0, None, 100), ("A", 3): (2, pytest.approx(root), pytest.approx(100 * root)), ("A", 4): (0, None, pytest.approx(100 * root)),
                   ("A", 5): (1, pytest.approx(2), pytest.approx(200 * root)), ("B", 5): (0, None, 100)}


def test_earlier_prices_match_a_search_of_all_rows(spark):
    pick = random.Random(3)
    rows = [(pick.choice(["a", "A ", "b", None]), pick.choice(["x", " X", "y", None]), pick.choice([None, *(dt.date(2025, 1, d) for d in range(1, 20))]),
             pick.randint(1, 9)) for _ in range(150)]

    def norm(name):
        return name and name.strip(" ").upper()

    def before(row, by_model):
        found = [a for b, m, d, a in rows if None not in (row[0], row[2], b, d) and norm(b) == norm(row[0]) and 1 <= (row[2] - d).days <= 5
                 and (not by_model or (m is not None and norm(m) == norm(row[1])))]
        return len(found), median(found) if found else None

    got = {r.form_id: (r.brand_rows, r.brand_median, r.model_rows, r.model_median) for r in earlier_prices(gold(spark, rows), 5).collect()}
    assert got == {i: (*before(r, False), *before(r, True)) for i, r in enumerate(rows)}


def test_earlier_prices_take_no_more_work_for_more_days(spark):
    rows = [("A", "x", dt.date(2025, 1, d), d * d) for d in range(1, 6)]
    got = {r.form_id: (r.brand_rows, r.model_median) for r in earlier_prices(gold(spark, rows), 100_000_000).collect()}
    assert got == {0: (0, None), 1: (1, 1), 2: (2, 2.5), 3: (3, 4), 4: (4, 6.5)}


def test_year_code_evidence(spark):
    stamps = [("a", " 2001 "), ("[A]", "2002"), ("A", "2001"), ("A", "2002"), ("A", "201"), ("A", "20011"), ("A", "2001\n"), ("A 1999", "2001"), ("12", "2001"),
              (None, "2001"), ("b circle", "1980"), ("Q", None)]
    contracts = spark.createDataFrame([tuple({"contract_num": "n", "year_stamp_holo_dc": s, "product_year": y}.get(c) for c in CONTRACT_SCHEMA.fieldNames())
                                       for s, y in stamps], CONTRACT_SCHEMA)
    codes = spark.createDataFrame([("without_shape_old", "A", 2005), ("without_shape_old", "A", 2005), ("square_shape", "C", 1999)], "shape_type string, letter string, year int")
    assert sorted(tuple(r) for r in code_evidence(contracts, codes).collect()) == [
        ("circle_shape", "B", 1, 1980, 1, None), ("square_shape", "C", 0, None, 0, 1999), ("without_shape_old", "A", 4, 2001, 2, 2005)]
