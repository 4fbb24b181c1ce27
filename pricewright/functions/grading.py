"""Condition grading, scoring and segmentation.

Free-text condition notes are mapped to one of nine grade codes, either by
ordered keyword rules (the SQL build) or by ordered percentage patterns (the
notebook build). A grade maps to a numeric score; missing scores are imputed
with a table-wide median; the score is cut into three segments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade codes in rule priority order.
GRADES = ["NEW", "UNUSED", "LIKE_NEW", "GOOD", "FAIR", "POOR", "DAMAGED", "BREAKAGE", "RECONSIDER"]

# Numeric score of each grade.
GRADE_SCORES = {
    "NEW": 100,
    "UNUSED": 99,
    "LIKE_NEW": 97,
    "GOOD": 92,
    "FAIR": 87,
    "POOR": 82,
    "DAMAGED": 75,
    "BREAKAGE": 65,
    "RECONSIDER": 59,
}

# Keyword rules: substrings of the lower-cased, untrimmed condition text, in
# priority order. The first grade with a matching substring wins.
KEYWORD_RULES: list[tuple[str, list[str]]] = [
    ("NEW", ["100"]),
    ("UNUSED", ["99", "unused"]),
    ("LIKE_NEW", ["95-98", "premium", "like new"]),
    ("GOOD", ["94-90", "standard", "good"]),
    ("FAIR", ["89-85", "fair"]),
    ("POOR", ["84-80", "aged", "poor"]),
    ("DAMAGED", ["79-70", "worn", "damaged"]),
    ("BREAKAGE", ["69-60", "restore", "breakage"]),
    ("RECONSIDER", ["reconsideration", "59"]),
]
# Whole-text value that also grades as NEW.
KEYWORD_NEW_EXACT = "new"

# Percentage patterns (Java regex, unanchored), in priority order. A dash is
# optional white space, '-' or an en dash, optional white space; the percent
# sign is optional white space then '%' or a full-width percent sign.
_DASH = r"\s*[-–]\s*"
_PCT = r"\s*[%％]"
PATTERN_RULES: list[tuple[str, str]] = [
    ("NEW", "100" + _PCT),
    ("UNUSED", "99" + _PCT),
    ("LIKE_NEW", "95" + _DASH + "98" + _PCT),
    ("GOOD", "94" + _DASH + "90" + _PCT),
    ("FAIR", "89" + _DASH + "(85|80)" + _PCT),
    ("POOR", "84" + _DASH + "80" + _PCT),
    ("DAMAGED", "79" + _DASH + "70" + _PCT),
    ("BREAKAGE", "69" + _DASH + "60" + _PCT),
    ("RECONSIDER", "(5[0-9]|[0-4][0-9])" + _PCT),
]

# Brand whose items are always graded LIKE_NEW by the pattern rules.
PATTERN_OVERRIDE_BRAND = "HASKARI"
PATTERN_OVERRIDE_GRADE = "LIKE_NEW"

UNKNOWN = "Unknown"

# Score cuts of the condition segments, and the median used when no row has a score.
LOW_CONDITION_CUT = 82.54416876904165
HIGH_CONDITION_CUT = 94.21111748929775
DEFAULT_MEDIAN_SCORE = 92.0


def keyword_grade(condition: Column, rules: Sequence[tuple[str, Sequence[str]]] = KEYWORD_RULES,
                  exact_new: str | None = KEYWORD_NEW_EXACT) -> Column:
    """Grade code by ordered keyword rules; NULL stays NULL, no match is 'Unknown'."""
    text = F.lower(condition)
    expr = F.when(condition.isNull(), F.lit(None).cast("string"))
    for i, (grade, words) in enumerate(rules):
        test = None
        for w in words:
            t = text.contains(w)
            test = t if test is None else (test | t)
        if i == 0 and exact_new is not None:
            t = text == F.lit(exact_new)
            test = t if test is None else (test | t)
        expr = expr.when(test, F.lit(grade))
    return expr.otherwise(F.lit(UNKNOWN))


def pattern_grade(brand: Column, condition: Column,
                  rules: Sequence[tuple[str, str]] = PATTERN_RULES,
                  override_brand: str | None = PATTERN_OVERRIDE_BRAND,
                  override_grade: str = PATTERN_OVERRIDE_GRADE) -> Column:
    """Grade code by ordered percentage patterns, with one brand always overridden."""
    expr = None
    if override_brand is not None:
        expr = F.when(F.upper(brand) == F.lit(override_brand), F.lit(override_grade))
    null_case = condition.isNull()
    expr = F.when(null_case, F.lit(None).cast("string")) if expr is None else expr.when(
        null_case, F.lit(None).cast("string"))
    for grade, pattern in rules:
        expr = expr.when(condition.rlike(pattern), F.lit(grade))
    return expr.otherwise(F.lit(UNKNOWN))


def grade_score(grade: Column, scores: dict[str, float] = GRADE_SCORES) -> Column:
    """Numeric score of a grade code; NULL for 'Unknown', NULL or any other value."""
    pairs = []
    for k, v in scores.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.try_element_at(F.create_map(*pairs), grade).cast("double")


def condition_segment(score: Column, low: float = LOW_CONDITION_CUT,
                      high: float = HIGH_CONDITION_CUT) -> Column:
    """'Low', 'Medium' or 'High Condition' by score; NULL score is 'Unknown'."""
    return (F.when(score.isNull(), F.lit(UNKNOWN))
            .when(score < F.lit(low), F.lit("Low Condition"))
            .when(score < F.lit(high), F.lit("Medium Condition"))
            .otherwise(F.lit("High Condition")))
