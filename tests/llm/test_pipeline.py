import os

import corpus_pipeline
from skein.session import table


def test_pipeline_keeps_clean_documents_once(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    docs = table(spark, tables, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        assert dict(kept.dtypes) == dict(docs.dtypes), name
    packed = corpus_pipeline.run(spark, tables)
    found = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert found <= ids and len(found) > 0.6 * len(ids)
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert all(r[1] <= 1024 for r in sizes)
