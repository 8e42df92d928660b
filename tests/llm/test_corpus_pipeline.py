"""The corpus pipeline over a small table with odd rows."""

import corpus_pipeline


def test_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        if name != "mixture":
            assert 0.8 * before < docs.count() <= before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, odd).select("length", "ids").collect()
    assert packed and all(len(r.ids) == 4 * r.length for r in packed)
