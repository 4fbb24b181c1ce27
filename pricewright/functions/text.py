"""Text cleaning and lenient parsing of loosely typed values.

These mirror Python's string semantics where the jobs need them (Unicode
white space, title case), but run as native Spark expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cased letters: a word "run of letters" in Python's title-case sense.
_CASED = r"\p{Lu}\p{Ll}\p{Lt}"

# The characters Python's str.strip() removes: ASCII white space and the
# separators \x1c-\x1f, then the Unicode space characters.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def strip_py(c: Column) -> Column:
    """Strip white space from both ends, like Python ``str.strip``."""
    return F.btrim(c, F.lit(WHITESPACE))


def clean_string(c: Column) -> Column:
    """Value as text, stripped, with blank turned into NULL."""
    return F.nullif(strip_py(c.cast("string")), F.lit(""))


_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_amount(c: Column) -> Column:
    """Amount text to double: thousands commas dropped, a decimal literal with an
    optional exponent or 'NaN'; anything else, infinity too, is NULL."""
    t = strip_py(F.regexp_replace(c, ",", ""))
    low = F.lower(t)
    return (F.when(t.rlike(_DECIMAL_LITERAL), t.try_cast("double"))
            .when(low.rlike(r"^[+-]?nan\z"), F.lit(float("nan")))
            .otherwise(F.lit(None).cast("double")))


def parse_date(c: Column) -> Column:
    """Date text in day/month/year, else ISO year-month-day; whole value, else NULL."""
    t = strip_py(c)
    dmy = F.when(t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"), F.try_to_date(t, "d/M/yyyy"))
    ymd = F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(t, "yyyy-M-d"))
    return F.coalesce(dmy, ymd)


def _title_word(w: Column) -> Column:
    """Python-style title case of one word: each run of cased letters starts upper."""
    runs = F.regexp_extract_all(w, F.lit(rf"[{_CASED}]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")


def _all_caps(w: Column) -> Column:
    """True for a word with an upper-case letter and no lower- or title-case one."""
    return w.rlike(r"\p{Lu}") & ~w.rlike(r"[\p{Ll}\p{Lt}]")


def tidy_text(c: Column) -> Column:
    """Tidy spacing and case of descriptive text.

    Strips, collapses white space, removes spaces around '/', '-' and '.', then
    keeps each space-separated word that has an upper-case letter and no
    lower-case one, and title-cases every other word. NULL stays NULL.
    """
    s = strip_py(c)
    s = F.regexp_replace(s, r"(?U)\s+", " ")
    s = F.regexp_replace(s, r"(?U)\s*([/\-.])\s*", "$1")
    words = F.split(s, " ")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(words, lambda w: F.when(_all_caps(w), w).otherwise(_title_word(w))), " "))


def normalize_name(name: str) -> str:
    """Column name to snake case: stripped, lower-cased, non-word runs to one '_'."""
    n = re.sub(r"[^\w]+", "_", name.strip().lower())
    return re.sub(r"_+", "_", n).strip("_")
