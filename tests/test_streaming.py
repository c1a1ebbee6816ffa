"""Test exactly-once streaming with late and duplicate rows, restarts and failed batches."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from hectagrid.execution import create_local_df
from hectagrid.sources import keyed_table
from hectagrid.sources.keyed_table import KeyedTable
from hectagrid.sources.schemas import INPUT_SCHEMAS
from hectagrid.streaming import edits, feed, sums
from tests.builders import (
    LATTICE,
    box,
    collect_by_key,
    make_edit,
    box_ring,
    layer,
    make_study,
    model,
    pieces,
    points,
    polygon,
    table,
)

FIRST_EDITS = [
    make_edit(1, "a", 1, "update", box(110, 10, 120, 20), hour=23),
    make_edit(2, "a", 2, "delete", None, hour=30),
    make_edit(3, "a", 3, "insert", None, hour=30),
]
SECOND_EDITS = [
    FIRST_EDITS[0],
    make_edit(4, "a", 2, "update", box(210, 10, 230, 20), hour=1, delay=600),
    make_edit(5, "a", 1, "update", points((150, 150)), hour=23, delay=24, score=2),
]


@pytest.fixture
def run_with_crash(spark, workspace, monkeypatch):
    """Run a job on two micro-batches. The second fails once after all its writes and is retried."""

    def run(table_name: str, first_batch: list[tuple], second_batch: list[tuple], job):
        def append_to_source(rows: list[tuple]):
            workspace.append("inbox", table(spark, table_name, rows).coalesce(1))
            return feed.read_file_stream(
                spark, workspace.path("inbox"), INPUT_SCHEMAS[table_name]
            )

        job(append_to_source(first_batch))
        stream = append_to_source(second_batch)
        original_foreach_batch = DataStreamWriter.foreachBatch

        def failing_foreach_batch(writer, process_batch):
            def process_then_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise OSError("failure made up for the test")

            return original_foreach_batch(writer, process_then_fail)

        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="made up"):
                job(stream)
        return job(stream)

    return run


def test_edit_pieces_are_appended_exactly_once(spark, workspace, run_with_crash):
    grid = make_study(spark).grid
    stored_df = run_with_crash(
        "feature_edits",
        FIRST_EDITS,
        SECOND_EDITS,
        lambda stream: edits.overlay_edits(stream, grid, workspace),
    )
    assert collect_by_key(
        stored_df, "edit_id square_id", "area_overlap feature_score"
    ) == {
        (1, "1_0"): (100, None),
        (4, "2_0"): (200, None),
        (5, "1_1"): (1, 2),
    }
    assert collect_by_key(
        workspace.read(edits.QUARANTINED_EDITS), "edit_id", "reason"
    ) == {3: "null_geometry"}


def test_coverage_retracts_old_geometries_and_ignores_stale_edits(
    spark, workspace, run_with_crash
):
    geometries = [box(10, 10, 30, 30), box(10, 210, 30, 230), None, box(40, 40, 50, 50)]
    study = make_study(spark, layer_features=layer("a", *geometries))
    coverage_df = run_with_crash(
        "feature_edits",
        FIRST_EDITS,
        SECOND_EDITS,
        lambda stream: sums.track_cover(stream, study, workspace),
    )
    assert collect_by_key(coverage_df, "square_id", "features area") == {
        "0_0": (1, 100),
        "1_1": (1, 0),
    }


def test_late_edits_update_counts_for_their_event_date(workspace, run_with_crash):
    daily_counts_df = run_with_crash(
        "feature_edits",
        FIRST_EDITS,
        SECOND_EDITS,
        lambda stream: edits.count_activity(stream, workspace),
    )
    assert collect_by_key(
        daily_counts_df, "edit_day", "edits features inserts updates deletes late_edits"
    ) == {
        date(2024, 1, 1): (3, 2, 0, 3, 0, 1),
        date(2024, 1, 2): (2, 2, 1, 0, 1, 0),
    }


def test_alerts_only_on_edits_intersecting_a_site(spark, workspace, run_with_crash):
    site = polygon(box_ring(120, 20, 200, 200), box_ring(140, 140, 160, 160))
    site_index = edits.index_sites(
        table(spark, "layer_features", layer("sites", site)), LATTICE
    )
    intersecting_edit = make_edit(6, "a", 9, "insert", points((130, 30)), hour=1)
    unmonitored_edit = make_edit(7, "b", 1, "insert", site, hour=1)
    alerts_df = run_with_crash(
        "feature_edits",
        FIRST_EDITS,
        [*SECOND_EDITS, intersecting_edit, unmonitored_edit],
        lambda stream: edits.alert_on_sites(
            stream, ["a"], site_index, LATTICE, workspace
        ),
    )
    assert collect_by_key(alerts_df, "edit_id", "site_fid") == {1: 1, 6: 1}


def test_category_sums_accumulate_across_batches(spark, workspace, run_with_crash):
    study = make_study(spark, **model({"one": {"a": []}}))
    rows = pieces(
        ("a", "x", 1, 1), ("a", "y", None, 2), ("a", "y", 3, None), ("b", "z", 1, 1)
    )
    stored_df = run_with_crash(
        "gridded_pieces",
        rows[:2],
        rows[2:],
        lambda stream: sums.roll_up_pieces(stream, study, workspace),
    )
    actual = collect_by_key(
        stored_df, "square_id", "pieces category_area_overlap category_score"
    )
    assert actual == {"x": (1, 1, 1), "y": (2, 3, 2)}


def test_table_replay_is_idempotent(spark, workspace):
    rows = pieces(*[("a", "x", 1, 1)] * 6)
    study = make_study(spark, gridded_pieces=rows, **model({"one": {"a": []}}))
    job = partial(sums.roll_up_pieces, study=study, workspace=workspace)
    for _ in range(2):
        stored_df = feed.replay(study.pieces, ["id"], workspace, "pieces", job)
        assert collect_by_key(stored_df, "square_id", "pieces") == {"x": 6}
    assert len(workspace.folder.names(sums.CATEGORY_SUMS)) == 3


def test_keyed_table_compacts_and_ignores_uncommitted_versions(
    spark, workspace, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    counts = KeyedTable(workspace, "counts", ["key"])
    for version in range(5):
        counts.upsert(
            create_local_df(spark, [(version, 0), (-1, version)], "key int, value int")
        )
    Path(workspace.path("counts/0000000009-full")).mkdir()

    assert collect_by_key(counts.read(), "key", "value") == {-1: 4} | dict.fromkeys(
        range(5), 0
    )
    assert collect_by_key(counts.read(before=3), "key", "value") == {
        -1: 2
    } | dict.fromkeys(range(3), 0)
    version_dirs = {Path(file).parent.name for file in counts.read().inputFiles()}
    assert version_dirs == {"0000000003-full", "0000000004-changes"}


def test_keyed_table_pushes_down_key_bucket_filter(spark, workspace):
    numbers = KeyedTable(workspace, "numbers", ["id"])
    numbers.upsert(spark.range(40_000))
    pruned_df = numbers.read(near=spark.range(20))
    assert (
        "PushedFilters: [In(key_bucket"
        in pruned_df._jdf.queryExecution().executedPlan().toString()
    )
    actual_ids = {row.id for row in pruned_df.collect()}
    assert actual_ids >= set(range(20)) and len(actual_ids) < 400
