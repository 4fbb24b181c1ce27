"""Streaming jobs: results equal the batch jobs, across restarts and late files."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pyarrow.parquet as pq

from pricewright.plans import  pricing
from pricewright.schemas import MART_COLUMNS
from pricewright.streaming import mart as mart_stream

from conftest import _norm, data_dir, rows_of


def land(src_root: str, name: str, parts: int) -> list:
    """Split a table into ``parts`` Parquet files (tables of rows, in key order)."""
    t = pq.read_table(f"{src_root}/{name}.parquet")
    n = t.num_rows
    step = (n + parts - 1) // parts
    return [t.slice(i * step, step) for i in range(parts)]


def write_part(folder: str, name: str, i: int, table) -> None:
    os.makedirs(f"{folder}/{name}.parquet", exist_ok=True)
    pq.write_table(table, f"{folder}/{name}.parquet/part-{i:03d}.parquet")


def copy_table(src_root: str, folder: str, name: str) -> None:
    pq.write_table(pq.read_table(f"{src_root}/{name}.parquet"), f"{folder}/{name}.parquet")


def strip_time(rows, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def test_mart_stream_restates_median(spark):
    src = data_dir("sf0.01")
    folder = tempfile.mkdtemp(prefix="landing-")
    for name in ("color_segments", "year_codes"):
        copy_table(src, folder, name)
    parts = land(src, "contract_records", 3)
    write_part(folder, "contract_records", 0, parts[0])
    lake = tempfile.mkdtemp(prefix="lake-")
    mart_stream.pricing_mart_stream(spark, folder, lake=lake, name="m")
    for i in (1, 2):
        write_part(folder, "contract_records", i, parts[i])
    out = mart_stream.pricing_mart_stream(spark, folder, lake=lake, name="m", max_files_per_trigger=1)
    assert out.columns == MART_COLUMNS
    assert rows_of(out) == rows_of(pricing.mart(spark, src))
