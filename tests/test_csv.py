"""Quoted CSV files read in splits."""

import csv

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from pricewright.sources.csv import csv_records, read_csv, read_large_csv

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType()), T.StructField("b", T.StringType())])


@pytest.fixture
def small_splits(spark):
    for name, value in (("maxPartitionBytes", "1000"), ("openCostInBytes", "1")):
        spark.conf.set(f"spark.sql.files.{name}", value)
    yield
    for name in ("maxPartitionBytes", "openCostInBytes"):
        spark.conf.unset(f"spark.sql.files.{name}")


def write(path, rows, end="\n"):
    with open(path, "w", newline="", encoding="utf-8") as f:
        csv.writer(f, lineterminator=end).writerows(rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_splits_give_the_rows_of_the_file(spark, tmp_path, small_splits, end):
    texts = ["plain", "a,b", 'say ""hi""', "two\nlines", '"\n"\n', "\n\n\n", " edge ", "สภาพดี\n94%", "x\n" * 900, '"', "1,2\n3,4,5"]
    rows = [(i, texts[i % len(texts)], texts[i * 7 % 5]) for i in range(400)]
    for name, part in (("one", rows[:390]), ("two", rows[390:])):
        write(tmp_path / f"{name}.csv", [SCHEMA.fieldNames(), *part], end)
    got = read_large_csv(spark, str(tmp_path), SCHEMA)
    assert sorted(tuple(r) for r in got.collect()) == rows
    assert csv_records(spark, str(tmp_path / "one.csv")).rdd.getNumPartitions() > 20


def test_nulls_blank_lines_and_empty_text_as_in_whole_files(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('k,"a",B\n1,,""\n\n2,\\N,"\\N"\n,"x\n\ny",z')
    for null_value in ("", "\\N"):
        split, whole = (sorted(map(str, f(spark, str(path), SCHEMA, null_value=null_value).collect())) for f in (read_large_csv, read_csv))
        assert split == whole and len(split) == 3


@pytest.mark.parametrize("text", ["k,a,b\n1,x\n", "k,a,b\n1,x,y,z\n", "k,a,b\none,x,y\n", "k,b,a\n1,x,y\n"])
def test_malformed_lines_and_headers_fail(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED_RECORD|expected the header"):
        read_large_csv(spark, str(tmp_path / "t.csv"), SCHEMA).collect()
