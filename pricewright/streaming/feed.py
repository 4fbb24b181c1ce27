"""Continuous feed upsert and running per-day counts over landed responses.

Both keep their keyed state in the stream and pass on only the keys that a
micro-batch changed. Those are merged into a table kept by transfer date, of which
only the touched days are rewritten. A micro-batch that was already committed is
skipped, so every response applies exactly once in effect. Responses with no usable
rows are quarantined by a stream of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions.text import clean_string, parse_date
from pricewright.plans.feed import FEED_TABLE, KEY, dedupe_batch, lay_out_days, mapped_batch, read_days, upsert_days
from pricewright.schemas import FEED_DATE_KEY, FEED_KEY_COLUMN
from pricewright.session import lake_root, new_version
from pricewright.sources.feed import bad_responses, feed_elements
from pricewright.sources.publish import commit, current_parts, read_current, read_folders, write_parts
from pricewright.sources.tables import read_table
from pricewright.streaming.sources import stream_table


def _batch_version(batch_id: int) -> str:
    return f"{batch_id:015d}"


class KeyedSink:
    """Merges the changed keys of each micro-batch into the table ``table`` of
    ``folder``, once for each batch (for ``foreachBatch``)."""
    table = ""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def merge(self, updated: DataFrame, version: str) -> None:
        raise NotImplementedError

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        last = current_parts(self.spark, self.folder, "state", self.table)
        if last is not None and last[0] >= _batch_version(batch_id):
            return  # already applied
        updated = updated.persist()  # else the state would be worked out once per use
        try:
            self.merge(updated, _batch_version(batch_id))
        finally:
            updated.unpersist()


class FeedSink(KeyedSink):
    """The streamed feed target: the latest element of every contract number."""
    table = FEED_TABLE

    def merge(self, updated: DataFrame, version: str) -> None:
        upsert_days(self.spark, updated, self.folder, "state", version=version)

    def target(self) -> DataFrame:
        return read_days(self.spark, self.folder, "state")

    def quarantined(self) -> DataFrame:
        return self.spark.read.schema("response_id bigint, requested_at timestamp, reason string").parquet(f"{self.folder}/quarantine")


def start_stream(rows: DataFrame, sink: KeyedSink, name: str, available_now: bool = True) -> StreamingQuery:
    """Start a checkpointed stream that passes changed keys to ``sink``."""
    writer = (rows.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", f"{sink.folder}/_checkpoint/{name}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def feed_stream_upsert(spark: SparkSession, root: str, lake: str | None = None, name: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every landed response into the feed target and return the target."""
    sink = FeedSink(spark, f"{lake or lake_root(spark)}/stream/feed_upsert/{name or new_version()}")
    if current_parts(spark, sink.folder, "state", FEED_TABLE) is None:
        lay_out_days(spark, read_table(spark, root, "feed_target"), sink.folder, "state",
                     version="0")  # before that of any micro-batch
    responses = stream_table(spark, root, "feed_responses", max_files_per_trigger=max_files_per_trigger)
    queries = [start_stream(dedupe_batch(mapped_batch(responses)), sink, "target"),
               bad_responses(responses).writeStream.format("parquet").option("path", f"{sink.folder}/quarantine")
               .option("checkpointLocation", f"{sink.folder}/_checkpoint/quarantine").trigger(availableNow=True).start()]
    for query in queries:
        query.awaitTermination()
    return sink.target()


PAIR_SCHEMA = T.StructType([T.StructField("transfer_date", T.DateType()), T.StructField(KEY, T.StringType()),
                            T.StructField("elements", T.LongType())])


class DailyCountSink(KeyedSink):
    """Element counts by (transfer_date, contract_no)."""
    table = "pairs"

    def merge(self, updated: DataFrame, version: str) -> None:
        folders = (current_parts(self.spark, self.folder, "state", self.table) or ("", {}))[1]
        days = {r[0] for r in updated.select(F.col("transfer_date").cast("string")).distinct().collect()}
        if not days:
            return
        old = read_folders(self.spark, [path for day, (path, _) in folders.items() if day in days], PAIR_SCHEMA)
        same = [old[k].eqNullSafe(updated[k]) for k in ("transfer_date", KEY)]
        rows = old.join(updated, same, "left_anti").unionByName(updated.select(*old.columns))
        commit(self.spark, self.folder, [write_parts(self.spark, rows, self.folder, "state", self.table, "transfer_date",
                                                     days, [KEY], version)])

    def counts(self) -> DataFrame:
        pairs = read_current(self.spark, self.folder, "state", self.table, PAIR_SCHEMA)
        return ((self.spark.createDataFrame([], PAIR_SCHEMA) if pairs is None else pairs).groupBy("transfer_date")
                .agg(F.count(F.lit(1)).alias("contracts"), F.sum("elements").alias("elements")))


def daily_pair_counts(responses: DataFrame) -> DataFrame:
    """Running element counts per (transfer_date, contract_no) of a response stream."""
    e = feed_elements(responses)
    m = e.select(parse_date(F.try_element_at(F.col("fields"), F.lit(FEED_DATE_KEY))).alias("transfer_date"),
                 clean_string(F.try_element_at(F.col("fields"), F.lit(FEED_KEY_COLUMN))).alias(KEY))
    return (m.filter(F.col(KEY).isNotNull()).groupBy("transfer_date", KEY)
            .agg(F.count(F.lit(1)).alias("elements")))


def feed_stream_daily_counts(spark: SparkSession, root: str, lake: str | None = None, name: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Running distinct contracts and elements per transfer date over streamed responses.

    The per-pair counts live in the stream's checkpointed state (no watermark, so
    late elements update their own date); each micro-batch rewrites the dates of the
    pairs that it updates.
    """
    sink = DailyCountSink(spark, f"{lake or lake_root(spark)}/stream/feed_daily_counts/{name or new_version()}")
    responses = stream_table(spark, root, "feed_responses", max_files_per_trigger=max_files_per_trigger)
    start_stream(daily_pair_counts(responses), sink, "pairs").awaitTermination()
    return sink.counts()
