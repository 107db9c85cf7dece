"""All stages of the corpus pipeline, one after the other."""

import corpus_pipeline


def test_all_stages_run_and_the_mix_holds_texts_of_the_documents(spark, small_dir):
    mixed = corpus_pipeline.run(spark, small_dir).select("doc_id", "text").collect()
    texts = {r.doc_id: set(r.text.split()) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert mixed and all(set(r.text.split()) <= texts[r.doc_id] for r in mixed)
