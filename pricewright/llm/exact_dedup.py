"""Exact deduplication by a stateful stream.

Every document's normalised text (A-Z lower-cased, null read as empty) is
reduced to a digest. A stream keeps, per digest and without expiry, the largest
document id, the place of that row in the staged table and the number of rows;
the state lives in RocksDB on disk. The full texts of all rows whose digest was
seen more than once are then compared byte for byte, so a digest collision never
merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.common import ascii_lower, likely_members, new_folder, read_table, session_settings, settle

#: Keep the stream's state on disk, without reserving log space for every small store ahead,
#: and close each store once its task is done, so that executors do not hold all of them in memory.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def sha256(text: Column) -> Column:
    """The SHA-256 digest of a text in UTF-8, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def _seen(prints: DataFrame, path: str) -> DataFrame:
    """Run the stream over the fingerprints in ``path`` and read its keyed state:
    digest, rows and best (id and fingerprint row of the document that stays)."""
    spark = prints.sparkSession
    state = new_folder(spark, "exact-state")
    with session_settings(spark, STATE_CONF):
        query = (spark.readStream.schema(prints.schema).parquet(path)
                 .groupBy("digest").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("rows"))
                 .writeStream.outputMode("update").format("noop")
                 .option("checkpointLocation", state).trigger(availableNow=True).start())
        query.awaitTermination()
        kept = spark.read.format("statestore").load(state)
    best, rows = kept.schema["value"].dataType.names
    return settle(kept.select("key.digest", F.col(f"value.{best}").alias("best"), F.col(f"value.{rows}").alias("rows")),
                  "exact-groups")


def _clashes(rows: DataFrame) -> DataFrame:
    """Digests that different normalised texts (``lower``) share."""
    return settle(rows.groupBy("digest").agg(F.min("lower").alias("a"), F.max("lower").alias("b"))
                  .where("a != b").select("digest"), "exact-clashes")


def _compare(docs: DataFrame, digest: Callable[[Column], Column]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fingerprints (row, id, digest), groups, and the documents with digest,
    normalised text and ``likely`` (the digest may repeat).

    ``docs`` has id and text, and may have more columns."""
    text = ascii_lower(F.coalesce("text", F.lit("")))
    docs = docs.withColumn("lower", text).withColumn("digest", digest(F.col("lower")))
    path = new_folder(docs.sparkSession, "exact-prints")
    prints = docs.select(F.monotonically_increasing_id().alias("row"), "id", "digest")
    prints.write.parquet(path)
    prints = docs.sparkSession.read.schema(prints.schema).parquet(path)
    groups = _seen(prints, path)
    return prints, groups, likely_members(docs, groups.where("rows > 1"), "digest")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The group of every document among exact copies.

    Texts are equal when identical after lower-casing A-Z; a null text is an
    empty one. Returns one row per input row: ``id_col``, ``keep_id`` (largest
    id of the group; null ids come last), ``group_size``, ``kept`` (true for one
    row of each group, also when rows repeat in full) and ``digest``. An empty
    table gives an empty result; other columns are ignored."""
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    prints, groups, marked = _compare(docs, digest)
    clashes = _clashes(marked.where("likely"))
    found = prints.join(groups, "digest").select("row", "id", "digest", "best", "rows")
    if not clashes.isEmpty():  # different texts under one digest: group those rows by the text itself
        mixed = settle(marked.join(clashes, "digest", "left_semi")
                       .select(F.monotonically_increasing_id().alias("row"), "id", "digest", "lower"), "exact-mixed")
        by_text = mixed.groupBy("lower").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("rows"))
        found = found.join(clashes, "digest", "left_anti").unionByName(
            mixed.join(by_text, "lower").select("row", "id", "digest", "best", "rows"))
    return found.select(F.col("id").alias(id_col), F.col("best.id").alias("keep_id"), F.col("rows").alias("group_size"),
                        (F.col("row") == F.col("best.row")).alias("kept"), "digest")


def keep_one_copy(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """The documents, with all their columns, without the copies that
    ``exact_copies`` drops. Only texts whose digest repeats are stored and shuffled."""
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"),
                       F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    _, _, marked = _compare(rows, digest)
    repeated = settle(marked.where("likely").select(F.monotonically_increasing_id().alias("row"), "id", "digest", "doc"),
                      "exact-repeated")
    text = ascii_lower(F.coalesce(F.col(f"doc.`{text_col}`"), F.lit("")))
    clashes = _clashes(repeated.select("digest", text.alias("lower")))
    best = F.max(F.struct("id", "row")).alias("best")
    kept = repeated.groupBy("digest").agg(best)
    if not clashes.isEmpty():
        kept = kept.join(clashes, "digest", "left_anti").select("best").unionByName(
            repeated.join(clashes, "digest", "left_semi").groupBy(text.alias("lower")).agg(best).select("best"))
    return (marked.where("not likely").select("doc.*")
            .unionByName(repeated.join(settle(kept.select("best.row"), "exact-kept"), "row").select("doc.*")))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact copies among all documents, with the hexadecimal digest of each normalised text."""
    found = exact_copies(read_table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
