"""CSV readers and writers with explicit schemas and round-trip-safe quoting.

Fields are quoted when they hold the delimiter, a quote or a line break, and
quotes are doubled (RFC 4180). White space is written as it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMON = {"escape": '"', "quote": '"', "encoding": "UTF-8"}
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_csv(df: DataFrame, path: str, null_value: str = "", mode: str = "errorifexists") -> None:
    """Write ``df`` as UTF-8 CSV with a header line; NULL is written as ``null_value``."""
    (df.write.mode(mode)
     .options(**_COMMON)
     .option("header", True)
     .option("nullValue", null_value)
     .option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", TIMESTAMP_FORMAT)
     .option("timestampNTZFormat", TIMESTAMP_FORMAT)
     .csv(path))


# Spark reads any field equal to its null marker as NULL, and a quoted empty
# field reads as the empty string before that test. With an empty marker, the
# reader is given this character instead (it does not occur in text), so an
# unquoted empty field is NULL while a quoted one stays ''.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "",
             mode: str = "FAILFAST") -> DataFrame:
    """Read CSV with a header and an explicit schema, failing on a malformed line.

    Quoted fields may span lines. ``null_value`` reads as NULL (with the empty
    marker: an unquoted empty field), and a quoted empty field as ''. Each file is read
    by one task; ``read_large_csv`` splits files.
    """
    return (spark.read.schema(schema).options(**_reading(null_value, mode))
            .option("header", True).option("multiLine", True).option("enforceSchema", False)
            .csv(path))


def _reading(null_value: str, mode: str) -> dict[str, str]:
    return _COMMON | {"mode": mode, "nullValue": null_value or _UNQUOTED_EMPTY, "emptyValue": "",
                      "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                      "timestampFormat": TIMESTAMP_FORMAT, "timestampNTZFormat": TIMESTAMP_FORMAT}


def _numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the lines of each split, and count the lines before each that open or close a field."""
    split, lines, turns = None, 0, 0
    for batch in batches:
        for key, part in batch.groupby(["file", "split"], sort=False):
            if key != split:
                split, lines, turns = key, 0, 0
            after = turns + part["turns"].cumsum()
            yield part.assign(line=range(lines, lines + len(part)), before=after - part["turns"])
            lines, turns = lines + len(part), int(after.iloc[-1])


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of quoted CSV files as text, with ``header`` set on each file's first line.

    Files are read in splits. A line with an odd number of quotes opens or closes a field
    that spans lines, so the number of such lines before it tells whether a line stands
    inside one. They are counted per split first. Only records of several lines are
    shuffled, to be joined. Quotes may stand in quoted fields only."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                     "value", (quotes % 2).cast("long").alias("turns")))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file", "split").agg(F.sum("turns").alias("turns"))
              .select("file", "split", F.coalesce(F.sum("turns").over(earlier), F.lit(0)).alias("earlier")))
    # One row per split, so its size is about a millionth of the files' size.
    placed = (lines.mapInPandas(_numbered, "file string, split long, value string, turns long, line long, before long")
              .join(F.broadcast(splits), ["file", "split"]).withColumn("before", F.col("before") + F.col("earlier")))
    alone = (F.col("turns") == 0) & (F.col("before") % 2 == 0)
    parts = F.sort_array(F.collect_list(F.struct("split", "line", "value")))
    joined = (placed.filter(~alone).groupBy("file", F.floor(F.col("before") / 2)).agg(parts.alias("parts"))
              .select(F.lit(False).alias("header"), F.array_join("parts.value", "\n").alias("record")))
    return (placed.filter(alone).select(((F.col("split") == 0) & (F.col("line") == 0)).alias("header"), F.col("value").alias("record"))
            .unionByName(joined).withColumn("record", F.regexp_replace("record", "\r$", "")))


def read_large_csv(spark: SparkSession, path: str, schema: T.StructType, null_value: str = "",
                   mode: str = "FAILFAST") -> DataFrame:
    """``read_csv`` for large files: many tasks read one file, also if fields span lines.

    Every file starts with a header in one line; other names than those of ``schema`` are
    an error. Blank lines are skipped."""
    names = ",".join(schema.fieldNames())
    stated = F.lower(F.replace("record", F.lit('"'), F.lit(""))) == names.lower()
    is_data = (F.when(~F.col("header"), F.col("record") != "").when(stated, F.lit(False))
               .otherwise(F.raise_error(F.concat(F.lit(f"expected the header {names}, found "), "record")).cast("boolean")))
    row = F.from_csv("record", schema.toDDL(), _reading(null_value, mode))
    return csv_records(spark, path).filter(is_data).select(F.inline(F.array(row)))


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str],
                  null_value: str = "") -> DataFrame:
    """Read CSV with a header as all-string columns."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return read_csv(spark, path, schema, null_value=null_value)
