"""The history table against the versions it stands for."""

import datetime as dt
from collections import Counter

import pytest

from pricewright.plans.history import HISTORY_SCHEMA, add_version, build_history, mart_history, version_of, with_version
from pricewright.schemas import MART_COLUMNS, MART_VERSION_SCHEMA
from pricewright.sources.tables import read_table

from conftest import data_dir, rows_of

DAYS = [dt.date(2026, 1, d) for d in (1, 2, 5, 6)]


def versions(spark, *held):
    """``held`` lists the form ids of each version; None is a row of NULLs."""
    rows = [tuple({"published_on": day, "form_id": f, "brand": f and f"b{f}"}.get(c) for c in MART_VERSION_SCHEMA.fieldNames())
            for day, forms in zip(DAYS, held) for f in forms]
    return spark.createDataFrame(rows, MART_VERSION_SCHEMA)


def test_runs(spark):
    got = build_history(versions(spark, [1, 2, 2, None], [1, 2, None], [2, 3, None], [1, 2, 2, None]))
    a, b, c, d = DAYS
    assert sorted((r.form_id or 0, r.copies, r.valid_from, r.valid_to) for r in got.collect()) == sorted([
        (0, 1, a, None), (1, 1, a, c), (1, 1, d, None), (2, 2, a, b), (2, 1, b, d), (2, 2, d, None), (3, 1, c, d)])
    assert got.schema.fieldNames() == HISTORY_SCHEMA.fieldNames()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_versions_come_back_and_can_be_added_one_by_one(spark, tmp_path, scale):
    archive = read_table(spark, data_dir(scale), "mart_versions")
    days = sorted(r[0] for r in archive.select("published_on").distinct().collect() if r[0])
    full = mart_history(spark, data_dir(scale), str(tmp_path / "full"))
    for day in days:
        version = archive.filter(archive.published_on == day).select(*MART_COLUMNS)
        assert rows_of(version_of(full, day)) == rows_of(version)
        grown = add_version(spark, version, day, str(tmp_path / "grown"))
    assert rows_of(grown) == rows_of(full)
    with pytest.raises(ValueError, match="not later"):
        add_version(spark, version, days[-1], str(tmp_path / "grown"))


def test_empty_versions(spark):
    none = versions(spark)
    assert build_history(none).count() == 0
    ended = with_version(build_history(versions(spark, [1, 1])), none, DAYS[1])
    assert Counter((r.form_id, r.copies, r.valid_to) for r in ended.collect()) == {(1, 2, DAYS[1]): 1}
