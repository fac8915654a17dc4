"""Stages that only choose rows leave the texts where they are."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.distinct, corpus_pipeline.mixed])
def test_choosing_rows_shuffles_no_text(spark, stage):
    # Made-up texts: 20 different ones, each there twice.
    docs = spark.range(40).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 12), x -> concat('w', x * (id % 20 + 1)))) text", "'web' source")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        chosen = stage(spark, docs, "")
        assert "hashpartitioning" not in chosen._jdf.queryExecution().executedPlan().toString()
        if stage is corpus_pipeline.distinct:
            assert sorted(row.doc_id for row in chosen.collect()) == list(range(20))
        else:
            assert all(row.taken == 12 * row.copies > 0 for row in chosen.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
