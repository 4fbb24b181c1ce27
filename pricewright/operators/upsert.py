"""Keyed batch upsert: last-arrival deduplication, merge and counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_last(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One whole row per key: the one greatest in ``order``.

    ``max_by`` is merged partially on the map side, so a key repeated many
    times is reduced before the shuffle.
    """
    cols = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{c}").alias(c) for c in cols])


def upsert(target: DataFrame, batch: DataFrame, key: str, flag: str | None = None) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``key``: matched rows are replaced as a
    whole (NULLs included), new keys inserted, nothing deleted.

    ``batch`` must hold one row per key. With ``flag``, a boolean column of that
    name marks the rows that came from the batch.
    """
    kept = target.join(batch.select(key), key, "left_anti")
    new = batch.select(*target.columns)
    if flag:
        kept = kept.withColumn(flag, F.lit(False))
        new = new.withColumn(flag, F.lit(True))
    return kept.unionByName(new)


def ingest_stats(mapped: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Source, skipped, duplicate, upserted, inserted and updated counts of one batch.

    ``mapped`` holds every source element with ``key`` NULL for skipped ones.
    """
    counts = mapped.agg(F.count(F.lit(1)).alias("source"), F.count_if(F.col(key).isNull()).alias("skipped"),
                        F.count_distinct(key).alias("upserted"))
    keys = mapped.filter(F.col(key).isNotNull()).select(key).distinct()
    updated = keys.join(target.select(key), key, "left_semi").agg(F.count(F.lit(1)).alias("updated"))
    # Both are one-row aggregates; the update count enters as a scalar subquery.
    u = updated.select("updated").scalar()
    return counts.select(
        "source", "skipped", (F.col("source") - F.col("skipped") - F.col("upserted")).alias("duplicates"),
        "upserted", (F.col("upserted") - u).alias("inserted"), u.alias("updated"))
