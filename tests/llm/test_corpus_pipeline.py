import corpus_pipeline
from conftest import data_dir


def test_stages_keep_the_columns_and_end_in_sequences(spark):
    root = data_dir("sf0.001")
    first = docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.settle(stage(spark, docs, root), "test-stage")
        assert docs.schema == first.schema, name
    kept = {r.doc_id for r in docs.select("doc_id").collect()}
    assert 0 < len(kept) < first.count()
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in packed} == kept
