import os

import corpus_pipeline


def test_stages_work_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    total = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema == docs.schema
        ids = {r[0] for r in result.select("doc_id").collect()}
        assert ids and ids <= {r[0] for r in docs.select("doc_id").collect()}
        docs = result.checkpoint()
    packed = corpus_pipeline.run(spark, folder)
    assert {r[0] for r in packed.select("doc_id").collect()} == ids
    assert 0.5 * total < len(ids) < total
