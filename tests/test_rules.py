"""Rule vectors for grading, year decoding and text parsing.

Each case is a small row built here; expected values follow the rule
definitions in the module docstrings.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricewright.functions import grading, text

U, MP, LC = "Unknown", "metal plate", "legacy code"

# (condition, keyword grade, pattern grade)
CONDITIONS = [
    ("100% New", "NEW", "NEW"),
    ("new", "NEW", U),
    ("99% Unused", "UNUSED", "UNUSED"),
    ("95-98% Premium", "LIKE_NEW", "LIKE_NEW"),
    ("95 – 98 ％", U, "LIKE_NEW"),
    ("94-90% Standard", "GOOD", "GOOD"),
    ("not good", "GOOD", U),
    ("89-85% Fair", "FAIR", "FAIR"),
    ("89-80%", U, "FAIR"),
    ("84-80% Aged", "POOR", "POOR"),
    ("79-70% Worn", "DAMAGED", "DAMAGED"),
    ("79-70% (Damaged)", "POOR", "DAMAGED"),
    ("69-60% Restore", "BREAKAGE", "BREAKAGE"),
    ("below 59%", "RECONSIDER", "RECONSIDER"),
    ("45%", U, "RECONSIDER"),
    ("bought 1999", "UNUSED", U),
    ("97%", U, U),
    ("", U, U),
    (None, None, None),
    (" new", U, U),
    ("   ", U, U),
]


def test_condition_grades(spark):
    df = spark.createDataFrame([(c,) for c, _, _ in CONDITIONS], "condition string")
    out = df.select(grading.keyword_grade(F.col("condition")).alias("k"),
                    grading.pattern_grade(F.lit("OTHER"), F.col("condition")).alias("p")).collect()
    assert [(r.k, r.p) for r in out] == [(k, p) for _, k, p in CONDITIONS]


def test_pattern_override_brand(spark):
    df = spark.createDataFrame([("HASKARI", None), ("haskari", "45%"), ("HASKARI ", "45%")],
                               "brand string, condition string")
    out = [r[0] for r in df.select(grading.pattern_grade(F.col("brand"), F.col("condition"))).collect()]
    assert out == ["LIKE_NEW", "LIKE_NEW", "RECONSIDER"]


def test_scores_and_segments(spark):
    df = spark.createDataFrame([(g,) for g in grading.GRADES + [U, None]], "g string")
    out = df.select(grading.grade_score(F.col("g")).alias("s")).select(
        "s", grading.condition_segment(F.col("s")).alias("seg")).collect()
    assert [r.s for r in out] == [100.0, 99.0, 97.0, 92.0, 87.0, 82.0, 75.0, 65.0, 59.0, None, None]
    assert [r.seg for r in out][:9] == ["High Condition"] * 3 + ["Medium Condition"] * 2 + ["Low Condition"] * 4
    assert out[-1].seg == U


# Year-code table used by the stamp vectors: four shape types with letters and
# consecutive years (made up for the test).
CODES = ([("without_shape_old", ch, 2001 + i) for i, ch in enumerate("ABCD")]
         + [("circle_shape", ch, 2010 + i) for i, ch in enumerate("ABCD")]
         + [("square_shape", ch, 2018 + i) for i, ch in enumerate("ABCD")]
         + [("without_shape_new", ch, 2022 + i) for i, ch in enumerate("ABCDE")])

# stamp, generic, serial, (shape year, shape label), (audit year, audit label)
STAMPS = [
    (None, U, None, (U, U), (None, None)),
    ("", U, None, (U, U), (None, None)),
    ("n/a", U, None, (U, U), (None, None)),
    ("ไม่ระบุ", U, None, (U, U), (None, None)),
    ("---", U, None, (U, U), (None, None)),
    ("2014", "2014", "2014", ("2014", "2014"), (2014, None)),
    ("2014/H", "2014", MP, ("2014", "2014"), (2014, "H")),
    ("2008/[L]", "2008", MP, ("2018", "2018"), (2008, "L")),
    ("(2018-2019)", "2018", "2018", ("2018", "2018"), (2018, None)),
    ("A", "2001", MP, ("2022", "A 2022"), (2017, "A")),
    ("Q", LC, MP, (U, "Q"), (None, "Q")),
    ("B Square", "2019", MP, ("2019", "B Square"), (1998, "B Square")),
    ("Square B", LC, MP, (U, U), (1998, "B Square")),
    ("[C] sqaure", "2003", MP, ("2020", "C Square"), (2018, "C")),
    ("R Square", LC, MP, (U, "R Square"), (2014, "R Square")),
    ("D Circle", "2013", MP, ("2013", "D Circle"), (1974, "D Circle")),
    ("Circle A", "2012", MP, (U, U), (1971, "A Circle")),
    ("AX1200", "2022", MP, ("2022", "A 2022"), (2017, "A")),
    ("NR21K", LC, MP, (U, U), (None, "N")),
    ("E7", "2026", MP, ("2026", "E 2026"), (None, None)),
    ("metal plate", LC, MP, (U, U), (None, None)),
    ("Holo", LC, MP, (U, U), (None, "H")),
    ("25123456", U, MP, (U, U), (None, None)),
    ("no. 25123456", LC, "2018", (U, U), (None, None)),
    ("#12019345", "2019", "2008", (U, U), (None, None)),
    ("#99123456", U, MP, (U, U), (None, None)),
    ("Stamp Y", LC, MP, (U, U), (None, "S")),
    ("T", LC, MP, (U, "T"), (2015, "T")),
    ("chip", "2003", MP, (U, U), (None, None)),
]


# product_year, segment (four-digit parsing), segment (any-integer parsing)
YEARS = [
    (" 2022 ", "mid", "mid"),
    ("2018", "legacy", "legacy"),
    ("2019", "mid", "mid"),
    ("2023", "recent", "recent"),
    ("21", "encoded", "legacy"),
    ("Metal Plate", "legacy_code", "legacy_code"),
    ("2018-2019", "encoded", "encoded"),
    ("Unknown", "unknown", "unknown"),
    (None, "unknown", "unknown"),
]


def test_amounts_and_dates(spark):
    df = spark.createDataFrame([("1,250.50",), ("1e3",), ("12d",), ("",), (" 7 ",), ("NaN",), ("n/a",)], "v string")
    got = [r[0] for r in df.select(text.parse_amount(F.col("v"))).collect()]
    assert got[:5] == [1250.5, 1000.0, None, None, 7.0]
    assert got[5] != got[5] and got[6] is None
    dates = spark.createDataFrame([("5/1/2025",), ("2025-01-05",), ("31/02/2025",), ("5/1/25",),
                                   ("2025-01-05 10:00:00",), (None,)], "v string")
    got = [r[0] for r in dates.select(text.parse_date(F.col("v"))).collect()]
    assert got == [dt.date(2025, 1, 5), dt.date(2025, 1, 5), None, None, None, None]


@pytest.mark.parametrize("raw,expected", [
    ("black / gold   GHW", "Black/Gold GHW"),
    ("o'neil 2way", "O'Neil 2Way"),
    ("  GOLD hw ", "GOLD Hw"),
    ("vert-cypres", "Vert-Cypres"),
    (None, None),
])
def test_tidy_text(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "v string")
    once = df.select(text.tidy_text(F.col("v")).alias("t"))
    twice = once.select(text.tidy_text(F.col("t")))
    assert once.first()[0] == expected
    assert twice.first()[0] == expected


def test_normalize_name():
    assert text.normalize_name(" Sub-Model (New) ") == "sub_model_new"
