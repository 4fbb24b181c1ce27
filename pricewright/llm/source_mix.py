"""Mixing sources to target weights with hash-threshold histograms.

Each source gets a share of all words by weight, at most ``max_repeats`` times
its own size. A source gives whole repeats of all its documents and, for the
rest of its target, those documents whose hash lies below a threshold. The
threshold comes from nested histograms of words by hash bucket: find the bucket
in which the budget ends, then split only that bucket by further hash bits.
No step sorts documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.common import WORD, read_table, settle

BITS, LEVELS = 12, 5  # hash bits that one histogram splits by, and how many there are


def word_count(text: Column) -> Column:
    """Number of white-space separated words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def ticket(id_col: Column, text: Column) -> Column:
    """The document's 60-bit hash: the same on every run and wherever the row lies."""
    return F.shiftrightunsigned(F.xxhash64(id_col, text), 64 - BITS * LEVELS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source: source_size and target, in words.

    Sources in code-point order (null last) take ``weights`` in turn. Targets
    add up to the size of all sources; what a source cannot use beyond
    ``max_repeats`` times its size is shared again by weight among the others."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    placed = settle(by_source.repartitionByRange(F.col("source").asc_nulls_last())
                    .withColumn("part", F.spark_partition_id()), "mix-sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    starts = placed.groupBy("part").count().select(
        "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = settle(placed.withColumn("place", place).join(starts, "part").select(
        "source", "source_size",
        F.element_at(F.array(*map(F.lit, weights)), ((F.col("start") + F.col("place")) % len(weights) + 1).cast("int"))
        .alias("weight")), "mix-ranked")
    cap = F.col("source_size") * max_repeats
    total, share = ranked.agg(F.sum("source_size")).first()[0] or 0, -1.0
    while True:
        full = cap <= F.col("weight") * share
        used, left = ranked.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (used or 0)) / left if left else share
        if new <= share:
            break
        share = new
    return ranked.select("source", "source_size",
                         F.least(cap.cast("double"), F.col("weight") * F.lit(float(share))).alias("target"))


def mix_plan(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Per source: source_size, target, repeats (of every document) and below
    (one more of each document whose ticket is smaller). ``sizes`` holds source,
    size and ticket of every document."""
    targets = settle(
        source_targets(sizes, weights, max_repeats)
        .withColumn("repeats", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                    .otherwise(0).cast("long")), "mix-targets")
    budget = F.col("target") - F.col("repeats") * F.col("source_size")
    state = targets.where("source_size > 0").select(F.col("source").alias("s"), F.lit(0).cast("long").alias("prefix"),
                                                    budget.alias("budget"))
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        bucket = F.shiftright("ticket", shift)
        inside = F.shiftright("ticket", shift + BITS) == F.col("prefix")
        histogram = (sizes.join(state, F.col("source").eqNullSafe(F.col("s")) & inside)
                     .groupBy("s", bucket.alias("bucket"), "budget").agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))  # at most 2**BITS buckets a source
        state = (histogram.withColumn("upto", upto).where("upto > budget")
                 .groupBy("s").agg(F.min(F.struct("bucket", "upto", "words", "budget")).alias("b"))
                 .select("s", F.col("b.bucket").alias("prefix"),
                         (F.col("b.budget") - F.col("b.upto") + F.col("b.words")).alias("budget"),
                         F.col("b.words").alias("last")))
        state = state if level == LEVELS else state.drop("last")
    # The document at the threshold is taken if that ends nearer to the target.
    cut = state.select("s", (F.col("prefix") + (F.col("budget") * 2 > F.col("last")).cast("long")).alias("below"))
    return settle(targets.join(cut, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "repeats", F.coalesce("below", F.lit(0)).alias("below")), "mix-plan")


def document_sizes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source") -> DataFrame:
    """Per document: id, source, size in words and ticket, stored for repeated use."""
    return settle(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"),
                              ticket(F.col(id_col), F.col(text_col)).alias("ticket")), "mix-sizes")


def _copies() -> Column:
    return F.col("repeats") + (F.col("ticket") < F.col("below")).cast("long")


def mixed_sizes(docs: DataFrame, **options) -> DataFrame:
    """What the mix takes of every document: id, size, source_size, target and
    taken (its words times the number of copies in the mix).

    Null or empty texts have size 0 and are never counted; null sources form one
    source; rows that repeat in full share one decision; an empty table gives an
    empty result."""
    sizes = document_sizes(docs)
    plan = mix_plan(sizes, **options).withColumnRenamed("source", "s")
    return sizes.join(plan, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken"))


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection: every document as often as the mix takes it, with
    the columns of ``docs``."""
    plan = mix_plan(document_sizes(docs), **options)
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    return (rows.withColumn("ticket", ticket(F.col("doc.doc_id"), F.col("doc.text")))
            .join(plan, F.col("doc.source").eqNullSafe(F.col("source")))
            .select("doc", F.explode(F.sequence(F.lit(0).cast("long"), _copies())).alias("copy"))
            .where("copy > 0").select("doc.*"))


def document_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighted 1, 2 and 3 in turn, takes of every document."""
    return mixed_sizes(read_table(spark, sf_dir, "documents")).withColumnRenamed("id", "doc_id")
