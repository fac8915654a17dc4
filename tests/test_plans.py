"""Plan shape and invariants that matter at scale."""

import os

from pyspark.sql import functions as F

from fleetlake.plans import jobs


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_fleet_joins_are_broadcast_and_scan_is_pruned(spark, data_dir):
    layers = jobs._layers(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(layers.municipal)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    fleet_scan = layers.national.select("qtd_veiculos")._jdf.queryExecution().executedPlan().toString()
    assert "uf:" not in fleet_scan and "municipio:" not in fleet_scan


def test_top_k_is_limited_before_the_shuffle(spark, data_dir):
    df = jobs.top_fleets(spark, os.path.join(data_dir, "sf0.001"))
    assert "WindowGroupLimit" in plan_text(df)


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    base = sorted(map(tuple, jobs.consolidated_mart_corrected(spark, path).collect()))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, jobs.consolidated_mart_corrected(spark, path).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == one


def test_layer_laws(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    report = {r.layer: r for r in jobs.transform_marts(spark, path).collect()}
    fleet_rows = spark.read.parquet(os.path.join(path, "fleet_records.parquet")).count()
    assert report["stage_fleet"].n_rows == fleet_rows
    assert report["select_cars"].vehicles == report["fleet_by_municipality"].vehicles == report["consolidated_mart"].vehicles
    assert report["stage_catalog"].vehicles is None and report["summarize_specs"].vehicles is None


def test_rerunning_a_refresh_changes_nothing(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    first = sorted(map(tuple, jobs.monthly_refresh(spark, path).collect()))
    second = sorted(map(tuple, jobs.monthly_refresh(spark, path).collect()))
    assert first == second
    assert len({r[-1] for r in first}) == 3


def test_unmatched_ranks_are_a_permutation(spark, data_dir):
    df = jobs.unmatched_report(spark, os.path.join(data_dir, "sf0.01"))
    ranks = sorted(r.rank for r in df.select("rank").collect())
    assert ranks == list(range(1, len(ranks) + 1))
    first = df.orderBy("rank").first()
    assert first.vehicles == df.agg(F.max("vehicles")).first()[0]
