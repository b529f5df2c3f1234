import os

import corpus_pipeline
from gambit.llm.shared import staged
from gambit.sources.tables import read_table


def test_stages_on_a_small_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = first = read_table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs.count(), staged(stage(spark, docs, folder), "test-stage")
        assert docs.columns == first.columns and docs.count() > 0, name
        assert name == "mixing" or docs.count() <= before
    packed = staged(corpus_pipeline.pack(spark, docs, folder), "test-stage")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
