"""Test scoring rules: score contributions, null handling and layer dependency order."""

import math
from hectagrid.plans import bookkeeping, scoring
from hectagrid.sources.workspace import Workspace
from tests.builders import box, collect_by_key, layer, make_study, model, pieces, table
from tests.tables import assert_close


def test_area_rule_scores_one_layer_in_square_metres(spark, workspace):
    rows = pieces(
        ("a", "0_0", 200.0, 1.0),
        ("a", "0_0", None, 1.0),
        ("a", "0_0", 5.0, None),
        ("b", "x", 1, 1),
    )
    scored_df = scoring.run_area_rule(
        make_study(spark, gridded_pieces=rows), workspace, "a"
    )
    assert collect_by_key(scored_df, "id", "feature_score") == {
        0: 201,
        1: None,
        2: None,
    }


def test_gridded_mode_skips_null_scores_and_spatial_mode_propagates_them(spark):
    target_rows = [
        ("a", square, 5_000.0, 1.0)
        for square in ("0_0", "2_0", "0_2", "2_2", "no_cell")
    ]
    source_values = [("0_0", 1, 5.5), ("0_0", 1, None), ("2_0", 1, None), ("0_2", 0, 2)]
    source_rows = [("g", *piece) for piece in source_values]
    zones = [
        box(10, 10, 20, 20),
        box(30, 30, 40, 40),
        box(210, 10, 220, 20),
        box(-5, 210, 0, 220),
    ]
    study = make_study(
        spark,
        gridded_pieces=pieces(*target_rows, *source_rows),
        layer_features=layer("s", *zones, scores=[5.5, None, None, 2]),
    )
    for source_layer, expected_score in (("g", 6.5), ("s", None)):
        scored_df = scoring.run_intersect_rule(
            study, Workspace(spark), "a", source_layer, weight=200
        )
        assert collect_by_key(scored_df, "square_id", "feature_score sources") == {
            "0_0": (expected_score, 2),
            "2_0": (None, 1),
            "0_2": (3, 1),
            "2_2": (1, 0),
            "no_cell": (1, 0),
        }


def make_chained_study(spark):
    dependencies = {
        "b": "a",
        "c": "b",
        "d": "c",
        "loop": "loop",
        "behind": "loop",
        "nulled": "void",
    }
    rules_by_layer = {
        name: [("intersect", 100.0, source_layer)]
        for name, source_layer in dependencies.items()
    }
    rules_by_layer["a"] = [
        ("area", 1.0, None),
        ("intersect", 100.0, "zone"),
        ("intersect", 100.0, "plain"),
    ]
    rules_by_layer |= {
        "void": [("area", None, None)],
        "odd": [("slope", 5.0, None)],
        "plain": [],
    }
    return make_study(
        spark,
        gridded_pieces=pieces(
            *((name, "0_0", 5_000.0, 8.0) for name in rules_by_layer)
        ),
        layer_features=layer("zone", box(1, 1, 2, 2), scores=[20]),
        **model({"all": rules_by_layer}),
    )


def test_dependent_layers_use_updated_scores_and_cycles_are_rejected(spark, workspace):
    rescored_df = scoring.rescore_in_order(make_chained_study(spark), workspace)
    new_scores = {
        "a": 64,
        "b": 32,
        "c": 16,
        "d": 8,
        "odd": 0,
        "void": None,
        "nulled": None,
    }
    expected = {name: ("rescored", score) for name, score in new_scores.items()}
    expected |= {"loop": ("cycle", 8), "behind": ("cycle", 8), "plain": ("kept", 8)}
    assert_close(
        collect_by_key(rescored_df, "origin_layer", "status feature_score"), expected
    )
    report_rows = workspace.read(scoring.CIRCULAR_LAYERS_REPORT).collect()
    assert sorted(row.layer_name for row in report_rows) == ["behind", "loop"]


def test_rescore_category_always_starts_from_input_scores(spark, workspace):
    study = make_chained_study(spark)
    expected = dict.fromkeys(["b", "c", "d", "loop", "behind", "nulled"], 4)
    expected |= {"a": 64, "void": None, "odd": 0, "plain": 0}
    for _ in range(2):
        rescored_df = scoring.rescore_category(study, workspace, "all")
        assert_close(
            collect_by_key(rescored_df, "origin_layer", "feature_score"), expected
        )
    assert workspace.read("gridded/table=a_out").first().area_overlap == 5_000
    unknown_rules_df = workspace.read(bookkeeping.UNKNOWN_RULES_REPORT)
    assert collect_by_key(unknown_rules_df, "layer_name", "kind") == {"odd": "slope"}
