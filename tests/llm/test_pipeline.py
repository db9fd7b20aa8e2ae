"""The whole corpus pipeline over a few made-up documents."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.rows import odd_documents, prose


def test_stages_keep_columns_and_take_effect(spark, scratch):
    good = [(100 + i, prose(100 + i, 150), "en", f"s{i % 3}", 1) for i in range(60)]
    junk = [(200 + i, " ".join(w + "%%%" for w in prose(200 + i, 150).split()), "en", "s1", 1) for i in range(20)]
    item = prose(999, 30)
    more = [(300, good[5][1], "en", "s2", 1), (301, prose(301, 60) + " " + item + " " + prose(302, 60), "en", "s0", 1)]
    docs = spark.createDataFrame(good + junk + more, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(row[0], int(row[0] < 200)) for row in good[:40] + junk[:12]]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, scratch).collect()}
    assert not kept & ({300, 301} | {row[0] for row in junk})
    assert len(kept) > 40
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents(spark), scratch).columns == odd_documents(spark).columns
