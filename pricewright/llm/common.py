"""Helpers shared by the text operators: work tables in the cluster's shared
folder, ASCII lower-casing and white-space words."""

from __future__ import annotations

import string
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.session import shared_dir

#: One word: a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Hand texts to Python in small batches: executors hold each batch several times over.
BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for this run's own work table, in the folder all executors share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block under these settings and restore the earlier ones after it."""
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the work tables that ``settle`` makes inside once the block ends, but for
    lasting ones. What the block leaves behind must not read the others."""
    made: list[str] = []
    outer = _passing.set(made)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in made:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def settle(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    Later steps then start from stored rows: they see the same values on every
    evaluation and survive the loss of executors."""
    path = new_folder(df.sparkSession, name)
    if (made := _passing.get()) is not None and not lasting:
        made.append(path)
    with session_settings(df.sparkSession, BATCH_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of tables."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def likely_members(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` with the column ``likely``: whether their ``key`` may be among those
    of ``keys``.

    A bitmap of 2**27 key hashes tells; it has at most 4096 rows of 4 KB, so it is
    broadcast whatever the number of keys. It is right about every true member, so
    an exact step needs to shuffle little besides those."""
    place = F.pmod(F.xxhash64(key), F.lit(1 << 27)) + 1
    bitmap = (keys.groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")))
    byte = F.conv(F.hex(F.expr("substring(_bits, cast(_position div 8 + 1 as int), 1)")), 16, 10).cast("long")
    return (rows.withColumn("_bucket", F.bitmap_bucket_number(place)).withColumn("_position", F.bitmap_bit_position(place))
            .join(F.broadcast(bitmap), "_bucket", "left")
            .withColumn("likely", F.coalesce(F.getbit(byte, (F.col("_position") % 8).cast("int")) == 1, F.lit(False)))
            .drop("_bucket", "_position", "_bits"))


def without(docs: DataFrame, gone: DataFrame, id_col: str) -> DataFrame:
    """The documents whose id is not in the column ``gone``; null ids stay. Only
    likely members are shuffled, the others pass at once."""
    rows = docs.select(F.col(f"`{id_col}`").alias("gone"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"))
    marked = likely_members(rows, gone, "gone")
    return (marked.where("not likely").select("doc.*")
            .unionByName(marked.where("likely").join(gone, "gone", "left_anti").select("doc.*")))
