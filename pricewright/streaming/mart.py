"""Gold pricing mart kept current while source contracts arrive as a stream.

Each micro-batch stores its unscored mart rows and a cumulative histogram of
graded scores (at most one row per distinct score), then commits the new
table-wide median. The published table is the committed rows scored with the
committed median, so imputed rows of earlier batches are restated whenever the
median moves, and readers never see a half-applied batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricewright.functions import grading
from pricewright.operators.eligibility import eligible
from pricewright.plans.pricing import PRE_SCORE_COLUMNS, scored, unscored
from pricewright.schemas import MART_SCHEMA
from pricewright.session import lake_root, new_version
from pricewright.sources.tables import read_table
from pricewright.streaming.sources import stream_table

COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("median", T.DoubleType()),
                              T.StructField("committed_at", T.TimestampType())])
HIST_SCHEMA = "_score double, n bigint"
ROWS_SCHEMA = T.StructType(MART_SCHEMA.fields[:17] + [T.StructField("_score", T.DoubleType()),
                                                      T.StructField("batch_id", T.LongType())])


class MartStream:
    """The ``foreachBatch`` handler and reader of one streamed mart in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, colors: DataFrame, codes: DataFrame,
                 default_median: float = grading.DEFAULT_MEDIAN_SCORE):
        self.spark, self.folder = spark, folder
        self.colors, self.codes = colors, codes
        self.default_median = default_median

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(f"{self.folder}/_commits")
        except AnalysisException:
            return None

    def last_commit(self, before: int | None = None):
        c = self._commits()
        if c is None:
            return None
        if before is not None:
            c = c.filter(F.col("batch_id") < before)
        rows = c.orderBy(F.col("batch_id").desc()).limit(1).collect()
        return rows[0] if rows else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pre = unscored(batch.transform(eligible), self.colors, self.codes).withColumn("batch_id", F.lit(batch_id))
        (pre.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{self.folder}/rows"))
        previous = self.last_commit(before=batch_id)
        # The histogram reads the rows just written rather than re-running the rules.
        written = (self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.folder}/rows")
                   .filter(F.col("batch_id") == F.lit(batch_id)))
        hist = written.groupBy("_score").agg(F.count(F.lit(1)).alias("n"))
        if previous is not None:
            prior = self.spark.read.schema(HIST_SCHEMA).parquet(f"{self.folder}/hist/batch_id={previous['batch_id']}")
            hist = hist.unionByName(prior).groupBy("_score").agg(F.sum("n").alias("n"))
        # The cumulative histogram has at most one row per distinct score.
        hist.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/hist/batch_id={batch_id}")
        h = self.spark.read.schema(HIST_SCHEMA).parquet(f"{self.folder}/hist/batch_id={batch_id}")
        median = h.agg(F.percentile(F.col("_score"), F.lit(0.5), F.col("n"))).first()[0]
        median = self.default_median if median is None else float(median)
        (self.spark.createDataFrame([(batch_id, median, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{self.folder}/_commits"))

    def published(self) -> DataFrame:
        """The mart as of the last committed micro-batch."""
        last = self.last_commit()
        if last is None:
            return self.spark.createDataFrame([], MART_SCHEMA)
        rows = (self.spark.read.schema(ROWS_SCHEMA).parquet(f"{self.folder}/rows")
                .filter(F.col("batch_id") <= F.lit(last["batch_id"])))
        return scored(rows.select(*PRE_SCORE_COLUMNS, "_score"), F.lit(last["median"]))


def start_mart_stream(contracts: DataFrame, handler: MartStream, available_now: bool = True) -> StreamingQuery:
    """Start a checkpointed stream of contracts through the mart handler (``foreachBatch``)."""
    writer = (contracts.writeStream.foreachBatch(handler)
              .option("checkpointLocation", f"{handler.folder}/_checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def pricing_mart_stream(spark: SparkSession, root: str, lake: str | None = None,
                        name: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every landed contract row through the mart and return the published mart."""
    folder = f"{lake or lake_root(spark)}/stream/pricing_mart/{name or new_version()}"
    handler = MartStream(spark, folder, read_table(spark, root, "color_segments"),
                         read_table(spark, root, "year_codes"))
    q = start_mart_stream(stream_table(spark, root, "contract_records",
                                       max_files_per_trigger=max_files_per_trigger), handler)
    q.awaitTermination()
    return handler.published()
