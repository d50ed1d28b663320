"""Stages of the corpus pipeline on documents made up for the test."""

import corpus_pipeline


def test_one_of_each_group_with_missing_and_shared_ids(spark):
    texts = [" ".join(f"{word}{i}" for i in range(30)) for word in ("sea", "law", "sun", "ice", "oak")]
    rows = [(7, texts[0]), (3, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]),
            (5, texts[3]), (5, texts[4]), (5, texts[4])]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id long, text string, name string")
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    wanted = {(3, texts[0]), (None, texts[1]), (None, texts[2]), (5, texts[3]), (5, texts[4])}
    assert len(rows := found.collect()) == 5 and {(r.doc_id, r.text) for r in rows} == wanted
