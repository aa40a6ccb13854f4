"""Stages of the corpus pipeline on made-up documents."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_further_columns_of_any_name(spark, make_docs, words):
    a, b = words(1, 60), words(2, 80)
    docs = make_docs([a, f"{b} {a}", b + " end", None]).select("*", *(
        F.concat(F.lit(c), F.col("doc_id")).alias(c) for c in ("kept", "row_key", "others", "component_id")))
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeated_passages):
        got = {r.doc_id: r for r in stage(spark, docs, "").collect()}
        assert stage(spark, docs, "").columns == docs.columns
        assert all(r.kept == f"kept{i}" and r.row_key == f"row_key{i}" and r.others == f"others{i}" for i, r in got.items())
        assert stage(spark, docs.limit(0), "").count() == 0
    assert got[0].text == a and got[1].text.split() == b.split() and got[2].text.split() == ["end"]
