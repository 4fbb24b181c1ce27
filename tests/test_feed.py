"""Feed jobs checked against a plain-Python reading of the same responses."""

import calendar
import datetime as dt
import json
import math
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pricewright.schemas import FEED_KEY_MAP
from pricewright.sources.feed import bad_responses, feed_elements

from conftest import data_dir

AMOUNT_KEY, DATE_KEY, NO_KEY = "วงเงินอนุมัติ", "วันที่โอน", "เลขที่สัญญา"
DECIMAL = re.compile(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?")
DATE = re.compile(r"\s*(?:(\d\d?)/(\d\d?)/(\d{4})|(\d{4})-(\d\d?)-(\d\d?))\s*")


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def amount(v):
    digits = (v or "").replace(",", "").strip()
    return float(digits) if DECIMAL.fullmatch(digits) or digits.lower().lstrip("+-") == "nan" else None


def date(v):
    m = DATE.fullmatch(v or "")
    parts = [int(x) for x in m.groups() if x] if m else []
    year, month, day = parts if m and m[4] else parts[::-1] or (1, 0, 0)
    known = 0 < month < 13 and year and 0 < day <= calendar.monthrange(year, month)[1]
    return dt.date(year, month, day) if known else None


def elements(root):
    """(response_id, date_from, position, fields) of every usable response."""
    out = []
    table = pq.read_table(f"{root}/feed_responses.parquet").to_pylist()
    for r in table:
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        rows = (((body.get("query_result") or {}).get("data") or {}).get("rows")
                if isinstance(body, dict) else None)
        if not isinstance(rows, list):
            continue
        for i, e in enumerate(rows):
            fields = {k: as_text(v) for k, v in e.items()} if isinstance(e, dict) else None
            out.append((r["response_id"], r["date_from"], i, fields))
    return out


def mapped(fields):
    row = {}
    for key, col in FEED_KEY_MAP:
        v = (fields or {}).get(key)
        row[col] = amount(v) if key == AMOUNT_KEY else date(v) if key == DATE_KEY else (v or "").strip() or None
    return row


def norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def batch(root):
    best = {}
    for rid, _, pos, fields in elements(root):
        m = mapped(fields)
        if m["contract_no"] is None:
            continue
        k = m["contract_no"]
        if k not in best or (rid, pos) > best[k][0]:
            best[k] = ((rid, pos), m)
    return {k: m for k, (_, m) in best.items()}


@pytest.fixture(params=["sf0.01", "odd"])
def root(request):
    return data_dir(request.param)


def response(spark, number, rows):
    """A landed response with the given (contract number, transfer date) elements, made up for these tests."""
    body = {"query_result": {"data": {"rows": [{NO_KEY: k, DATE_KEY: d} for k, d in rows]}}}
    return spark.createDataFrame([(number, None, None, None, json.dumps(body))],
                                 "response_id long, requested_at timestamp, date_from date, date_to date, body string")


def test_only_whole_json_texts_are_read(spark):
    usable = '{"query_result": {"data": {"rows": [1, {"a": "x"}]}}}'
    # Deliberately damaged bodies, made up for this test.
    bodies = {1: usable, 2: usable + " tail", 3: '{"error": 1, "error": 2}', 4: '{"a": 1}, {"a": 2}', 5: "1], [2",
              6: "1} x {", 7: "", 8: "null", 9: '{"query_result": {"data": {"rows": []}}}', 10: usable + "]"}
    rows = spark.createDataFrame([(i, None, None, None, b) for i, b in bodies.items()],
                                 "response_id long, requested_at timestamp, date_from date, date_to date, body string")
    bad = {r.response_id: r.reason for r in bad_responses(rows).collect()}
    assert bad == {2: "unparseable", 3: "no_rows", 4: "unparseable", 5: "unparseable", 6: "unparseable",
                   7: "unparseable", 8: "no_rows", 9: "empty", 10: "unparseable"}
    assert [(r.response_id, r.position, r.fields) for r in feed_elements(rows).collect()] == [(1, 0, None), (1, 1, {"a": "x"})]


def test_infinite_amounts_are_null(spark):
    from pyspark.sql import functions as F

    from pricewright.functions.text import parse_amount

    rows = spark.createDataFrame([("inf",), ("-Infinity",), ("1,234.5",), ("12d",)], "a string")
    assert [r[0] for r in rows.select(parse_amount(F.col("a"))).collect()] == [None, None, 1234.5, None]
