"""Test that query plans scale to large and skewed inputs."""

import re
import threading
from contextlib import contextmanager
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession

from hectagrid import execution
from hectagrid.operators import overlay, rollup, selection
from hectagrid.operators.grid import Grid
from hectagrid.operators.joins import broadcast_if_small
from hectagrid.operators.ranking import with_running_totals, with_count_below
from hectagrid.study import Study
from tests.builders import LATTICE, SRID, X0, Y0, box, collect_by_key, layer, make_study

# Thresholds that make a few thousand rows behave like a table too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_final_plan(rows: DataFrame) -> str:
    rows.toArrow()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_cell_totals_use_skew_join_for_hot_key(spark):
    pieces_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id",
        "if(id < 0, 'none', 'heath') AS origin_layer",
        "if(id % 3 = 0, 'hot', string(id)) AS square_id",
        "double(id) AS area_overlap",
        "1D AS share_base",
    )
    with settings(spark, LARGE_DATA_CONF):
        totals_df = overlay.with_cell_totals(pieces_df, LATTICE.square_area)
        assert "skew=true" in get_final_plan(totals_df)
    assert totals_df.filter("square_id = 'hot'").first().pieces == 20_000


def test_clustered_points_use_skew_join_when_grid_is_shuffled(spark):
    components_expr = (
        f"array(array(array(named_struct('x', {X0}D + id / 1e6D + 1, 'y', {Y0}D + 1))))"
    )
    features_df = spark.range(20_000).selectExpr(
        "id AS fid",
        "'pile' AS layer_name",
        f"named_struct('kind', 'Point', 'srid', {SRID}, 'components', {components_expr}) AS geom",
    )
    grid = Grid(make_study(spark).grid.cells, LATTICE, max_broadcast_bytes=0)
    with settings(spark, LARGE_DATA_CONF):
        plan = get_final_plan(overlay.cut_features(features_df, grid))
    assert "SortMergeJoin(skew=true)" in plan
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_strips_outside_grid_are_filtered_before_join(spark):
    study = make_study(
        spark, layer_features=layer("country", box(-4e5, -4e5, 4e5, 4e5))
    )
    pieces_df = overlay.cut_features(study.features, study.grid)
    assert (
        len(re.findall(r"Filter .*\(block#\d+L <= 0\)", get_final_plan(pieces_df))) == 2
    )
    assert (
        list(collect_by_key(pieces_df, "square_id", "shared_area").values())
        == [10_000] * 9
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, data_dir):
    study = Study(spark, data_dir)
    totals_df = rollup.aggregate_categories(study.pieces, study.model, ["culture"])
    plan = get_final_plan(
        selection.select_top_squares(totals_df, 5).select("square_id", "place")
    )
    assert "PushedFilters: [In(origin_layer" in plan
    assert "struct<square_id:string,origin_layer:string,feature_score:double>" in plan
    assert "WindowGroupLimit" in plan


def test_large_top_n_avoids_single_partition_sort(spark):
    totals_df = spark.range(3_000).selectExpr(
        "'all' AS category_name",
        "string(id) AS square_id",
        "double(-id) AS category_score",
    )
    top_df = selection.select_top_squares(totals_df, 2_000)
    assert "_range" in get_final_plan(top_df)
    assert collect_by_key(top_df, "place", "square_id") == {
        n + 1: str(n) for n in range(2_000)
    }


def test_ranks_are_exact_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "id % 2 AS part", "greatest(id, 1000) AS value"
    )
    with settings(spark, LARGE_DATA_CONF):
        running_totals_df = with_running_totals(df, ["id"], ["part"], summed="id")
        assert "SinglePartition" not in get_final_plan(running_totals_df)
        assert collect_by_key(running_totals_df, "id", "summed summed_total") == {
            i: (sum(range(i % 2, i + 1, 2)), sum(range(i % 2, 3_000, 2)))
            for i in range(3_000)
        }
        counts_below = collect_by_key(with_count_below(df, "value"), "id", "rows_below")
    assert counts_below == {i: i if i > 1_000 else 0 for i in range(3_000)}


def test_only_small_tables_are_broadcast_or_collected(spark, monkeypatch):
    with settings(spark, LARGE_DATA_CONF):
        for limit, is_broadcast in ((10, True), (9, False)):
            joined_df = spark.range(50).join(
                broadcast_if_small(spark.range(10), limit), "id"
            )
            assert ("BroadcastHashJoin" in get_final_plan(joined_df)) == is_broadcast
            assert joined_df.count() == 10
    monkeypatch.setattr(execution, "MAX_SMALL_ROWS", 9)
    with pytest.raises(ValueError, match="more than 9 layers"):
        execution.collect_bounded(spark.range(10), "layers")


def test_scratch_dir_uses_checkpoint_dir_and_requires_it_on_a_cluster(spark):
    assert execution.new_scratch_dir(spark).startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.new_scratch_dir(
            SimpleNamespace(sparkContext=cluster_context, conf={})
        )


def test_concurrent_steps_inherit_job_properties_but_do_not_share_them(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2)

    def run_step(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    results = execution.run_concurrently(
        spark, lambda: run_step("a"), lambda: run_step("b")
    )
    assert results == [("yes", "a"), ("yes", "b")]
