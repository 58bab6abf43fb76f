from __future__ import annotations

import corpus_pipeline
from llm.rows import DOCUMENTS, odd_rows, prose


def test_stages_pass_documents_on(spark, tmp_path):
    copy = prose(500, 200)
    rows = [(i, prose(i, 80) + " call +1 (202) 555-0143 now", "en", f"s{i % 3}", 1) for i in range(40)]
    rows += [(100 + i, copy, "en", "s1", 1) for i in range(10)] + [(200, "too short", "en", "s1", 1)]
    spark.createDataFrame(rows + odd_rows(), DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.schema.names == ["doc_id", "text", "lang", "source", "n_chars"]
        seen.append({(r["doc_id"], r["text"]) for r in docs.collect()})
    ids = [{i for i, _ in stage} for stage in seen]
    assert 200 not in ids[0] and set(range(100, 110)) <= ids[0]
    assert ids[1] & set(range(100, 110)) == {100} and set(range(40)) <= ids[1]
    assert not any("555-0143" in (t or "") for _, t in seen[2]) and ids[2] == ids[1]
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in tokens} == ids[3]
    assert all(len(r["ids"]) == r["n_tokens"] > 0 for r in tokens)


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
