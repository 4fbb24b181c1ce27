import pyarrow as pa

from pricewright.llm.common import settle


def test_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    texts = spark.range(300, numPartitions=1).selectExpr("repeat('made up ', 10000) AS text")
    found = [r.size for r in settle(texts.mapInArrow(sizes, "size long"), "test-sizes").collect()]
    assert sum(found) >= 24_000_000 and max(found) < 6_000_000
