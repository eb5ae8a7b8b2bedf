"""The corpus pipeline end to end."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import odd_documents, sentence


def test_stages_keep_columns_and_clean_documents(spark, data_dir, tmp_path):
    leak = sentence(70, 30)
    passage = sentence(71, 60)
    documents = odd_documents(spark, [f"{sentence(72, 50)} {leak}", f"{sentence(73, 99)} {passage}", f"{passage} {sentence(74, 99)}", sentence(75, 80)])
    documents = documents.withColumnRenamed("count", "n_chars")
    documents = documents.selectExpr("doc_id", "text", "if(doc_id > 8, 'en', null) as lang", "words", "n_chars")
    folder = str(tmp_path)
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == documents.columns
        seen.append({r.doc_id for r in kept.collect()})
    assert seen[0] == set(range(3, 13)) and seen[1] == seen[0] - {8} == seen[2] and seen[3] == seen[2] - {9}
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(result) == seen[3] and result[12].text == sentence(75, 80)
    assert all(len(r.segmentations) == 5 and r.segmentations[0].ids == r.ids for r in result.values() if r.n_pieces > 9)
    assert passage[20:200] not in result[10].text and result[10].text.startswith(sentence(73, 90))


def test_near_duplicate_stage_keeps_clean_texts_with_missing_or_shared_ids(spark):
    a, b, c, d = (sentence(seed, 60) for seed in (90, 91, 92, 93))
    rows = [(1, a), (5, a), (5, b), (5, b), (None, c), (None, c), (None, a), (None, d), (7, d), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame(
        [(1, a), (5, b), (None, c), (7, d), (None, None)], documents.schema).collect()))
