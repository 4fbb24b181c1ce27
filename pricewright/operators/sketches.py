"""Mergeable sketches for approximate answers at scale.

Each sketch is built per partition and merged, so a hot group costs one small
sketch per task instead of a shuffle of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_items(c: Column, k: int, max_items_tracked: int = 10000) -> Column:
    """Approximate ``k`` most frequent values with estimated counts, as an array of
    ``struct(item, count)`` (a frequent-items sketch; count error at most about
    3.5 / ``max_items_tracked`` of the group's rows)."""
    return F.call_function("approx_top_k", c, F.lit(k), F.lit(max_items_tracked))


def distinct_estimate(cols: Sequence[Column], lg_k: int = 14) -> Column:
    """Estimated number of distinct combinations with no NULL part (HLL sketch; relative
    standard error about 1.04 / 2**(lg_k / 2); small counts are kept exactly)."""
    present = cols[0].isNotNull()
    for c in cols[1:]:
        present = present & c.isNotNull()
    key = F.when(present, F.to_json(F.struct(*cols))) if len(cols) > 1 else cols[0]
    return F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k))


def quantiles(c: Column, probabilities: Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate percentiles (rank error about 1 / ``accuracy``); values come from the data."""
    return F.percentile_approx(c, list(probabilities), accuracy)
