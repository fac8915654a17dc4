"""Rows are picked by key without a shuffle of the rows."""

from pyspark.sql import functions as F

from fleetlake.operators.row_marks import marked_rows


def test_marked_rows_keep_their_place_and_are_not_shuffled(spark):
    keys = [0, 1, 7, 8, 9, 32767, 32768, 32769, 70000, 1 << 33, (1 << 33) + 1, (5 << 33) + 40000]
    rows = spark.createDataFrame([(k, f"text {k}") for k in keys], "key long, text string")
    marks = spark.createDataFrame([(k, i % 2 + 1) for i, k in enumerate(keys) if i % 3], "key long, copies int")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = marked_rows(rows, marks, "key")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, found.collect())) == [(k, f"text {k}", i % 2 + 1) for i, k in enumerate(keys) if i % 3]
        assert "hashpartitioning" not in plan
        assert marked_rows(rows, marks.where(F.lit(False)), "key").count() == 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
