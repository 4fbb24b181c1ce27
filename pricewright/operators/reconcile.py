"""Cell-level reconciliation of two tables on a key.

Only keys present exactly once on both sides are compared, over the columns
both sides share. Cells are compared as text: NULL reads as '' and surrounding
white space is stripped, so NULL equals '' while 97 and 97.0 differ.

Digests come first: each side is reduced to one digest per key, and these are joined.
The text of cells is then read for differing keys only, so equal rows are never shuffled
in full. Both tables are read twice for that.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.text import strip_py
from pricewright.session import shared_dir

DIFF_COLUMNS = ["form_id", "column", "new_value", "old_value"]


def default_text(c: Column) -> Column:
    """A cell as compared text: cast to string, NULL as '', white space stripped."""
    return F.coalesce(strip_py(c.cast("string")), F.lit(""))


def compared_text(df: DataFrame, key: str, columns: Sequence[str],
                  formats: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """The key and the compared text of ``columns``, for rows that have a key."""
    formats = formats or {}
    return (df.filter(F.col(key).isNotNull())
            .select(key, F.struct(*[formats.get(c, default_text)(F.col(c)).alias(c) for c in columns]).alias("row")))


def single_digests(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Keys of ``compared_text`` found exactly once, with a digest of 128 bits."""
    # Two whole numbers rather than text, so that the aggregation can hash instead of sort.
    return (rows.select(key, F.xxhash64(F.lit(0), "row").alias("a"), F.xxhash64(F.lit(1), "row").alias("b"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.max("a").alias("a"), F.max("b").alias("b"))
            .filter("n = 1").select(key, F.struct("a", "b").alias(name)))


def common_keys(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct key values present in both tables."""
    return a.select(key).intersect(b.select(key))


def shared_columns(new: DataFrame, old: DataFrame, key: str) -> list[str]:
    """Columns of ``new`` (in its order) that ``old`` also has, without the key."""
    return [c for c in new.columns if c != key and c in old.columns]


@dataclass(frozen=True)
class Differences:
    """Outcome of a comparison: keys found exactly once on both sides, how many of them
    differ, and one row per differing cell with its column name and both texts."""

    shared_keys: int
    differing_keys: int
    cells: DataFrame


def differences(new: DataFrame, old: DataFrame, key: str, columns: Sequence[str] | None = None,
                new_formats=None, old_formats=None, broadcast_keys: int = 1_000_000) -> Differences:
    """Compare two tables on ``key``. The digests are compared now, the cells when read.

    Up to ``broadcast_keys`` differing keys are sent to every task, which picks their rows
    where they are read; more are joined by a shuffle."""
    shared_dir(new.sparkSession)
    cols = list(columns) if columns is not None else shared_columns(new, old, key)
    n, o = compared_text(new, key, cols, new_formats), compared_text(old, key, cols, old_formats)
    keys = (single_digests(n, key, "_new").join(single_digests(o, key, "_old"), key)
            .select(key, (F.col("_new") != F.col("_old")).alias("differs")).checkpoint())
    shared, differing = keys.agg(F.count(F.lit(1)), F.count_if("differs")).first()
    wanted = keys.filter("differs").select(key)
    wanted = F.broadcast(wanted) if differing <= broadcast_keys else wanted.hint("merge")
    pairs = (n.join(wanted, key, "left_semi").withColumnRenamed("row", "_new")
             .join(o.join(wanted, key, "left_semi").withColumnRenamed("row", "_old"), key))
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"_new.{c}").alias("new_value"),
                               F.col(f"_old.{c}").alias("old_value")) for c in cols])
    return Differences(shared, differing, pairs.select(
        key, F.inline(F.filter(cells, lambda x: x["new_value"] != x["old_value"]))))


def diff_cells(new: DataFrame, old: DataFrame, key: str, columns: Sequence[str] | None = None,
               new_formats=None, old_formats=None) -> DataFrame:
    """One row per differing (key, column): the column name and both compared texts."""
    return differences(new, old, key, columns, new_formats, old_formats).cells


def diff_summary(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Shared keys, differing keys and differing cells of two tables, in one row."""
    found = differences(new, old, key)
    return found.cells.agg(F.lit(found.shared_keys).cast("long").alias("shared_keys"),
                           F.lit(found.differing_keys).cast("long").alias("differing_keys"),
                           F.count(F.lit(1)).alias("differing_cells"))


def key_coverage(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys left out of a comparison: on one side only, or repeated on a side."""
    n = new.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("new_rows"))
    o = old.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("old_rows"))
    j = n.join(o, key, "full").fillna(0, ["new_rows", "old_rows"])
    side = (F.when(F.col("old_rows") == 0, F.lit("new_only"))
            .when(F.col("new_rows") == 0, F.lit("old_only"))
            .when((F.col("new_rows") > 1) | (F.col("old_rows") > 1), F.lit("repeated")))
    return j.select(key, side.alias("side"), "new_rows", "old_rows").filter(F.col("side").isNotNull())
