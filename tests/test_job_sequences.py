"""Test job sequences in a shared workspace: later jobs reuse earlier outputs without corrupting them."""

import pytest
from hectagrid.operators import shapes
from hectagrid.plans import (
    bookkeeping,
    build,
    categories,
    inputs,
    layers,
    refresh,
    resume,
    scoring,
)
from tests.builders import (
    box,
    collect_by_key,
    make_edit,
    layer,
    make_study,
    model,
    pieces,
    table,
)

AREA_RULES = [("area", 100.0, None)]
SMALL = box(10, 10, 20, 20)
LARGE = box(30, 30, 60, 40)


def rollup_scores(study, workspace) -> dict[str, float]:
    categories_df = categories.rebuild_categories(study, workspace)
    return dict(categories_df.groupBy("category_name").sum("category_score").collect())


def read_category_scores(workspace) -> dict[str, float]:
    return collect_by_key(
        workspace.read("categories"), "category_name", "category_score"
    )


def test_model_rules_resolve_stored_tables_by_name(spark, workspace):
    rules = {
        "heath": [("intersect", 100.0, "zones_cells")],
        "bog": [("intersect", 100.0, "zones")],
    }
    study = make_study(
        spark,
        layer_features=layer("zones", LARGE, SMALL, scores=[400, None]),
        gridded_pieces=pieces(("heath", "0_0", 5_000, 1), ("bog", "0_0", 5_000, 1)),
        **model({"one": rules}),
    )
    layers.calculate_layer(study, workspace, "zones")
    rescored_df = scoring.rescore_category(study, workspace, "one")
    assert collect_by_key(rescored_df, "origin_layer", "feature_score") == {
        "heath": 200,
        "bog": None,
    }


def test_overlays_preserve_scores_and_rollup_excludes_removed_layers(spark, workspace):
    model_tables = model({"one": {"a": AREA_RULES, "b": AREA_RULES}})
    study = make_study(
        spark, layer_features=layer("a", SMALL) + layer("b", LARGE), **model_tables
    )
    build.build_map(study, workspace)
    layers.overlay_layers(study, workspace, study.model.layer_outputs(["a"]))
    resume.resume_overlay(study, workspace)
    assert rollup_scores(study, workspace) == {"one": 400}

    study_without_b = make_study(
        spark, layer_features=layer("a", SMALL), **model_tables
    )
    assert build.build_map(study_without_b, workspace).first().category_score == 100
    assert rollup_scores(study_without_b, workspace) == {"one": 100}


def test_recalculating_a_layer_preserves_reports_for_other_layers(spark, workspace):
    def build_study(a_shape: dict | None, a_rules: list):
        model_tables = model({"one": {"a": a_rules, "b": [("slope", 1.0, None)]}})
        return make_study(
            spark, layer_features=layer("a", a_shape) + layer("b", None), **model_tables
        )

    layers.calculate_layers(build_study(None, [("slope", 1.0, None)]), workspace)
    layers.calculate_layer(build_study(SMALL, AREA_RULES), workspace, "a")
    for report in (inputs.FEATURE_QUARANTINE_TABLE, bookkeeping.UNKNOWN_RULES_REPORT):
        assert [row.layer_name for row in workspace.read(report).collect()] == ["b"]


def test_rescoring_preserves_areas_and_orphaned_pieces_without_geometry_repair(
    spark, workspace, monkeypatch
):
    features = layer("a", SMALL, LARGE) + layer("own", SMALL, LARGE, scores=[1, 7])
    layers.calculate_layers(make_study(spark, layer_features=features), workspace)
    resized_features = layer("a", box(0, 0, 5, 5)) + layer(
        "own", box(0, 0, 5, 5), scores=[3]
    )
    model_tables = model({"one": {"a": [*AREA_RULES, ("intersect", 100.0, "own")]}})
    study = make_study(spark, layer_features=resized_features, **model_tables)
    monkeypatch.delattr(shapes, "repaired_outline")

    assert (
        layers.calculate_category(study, workspace, "one", recalculate=False).count()
        == 2
    )
    rescored_df = layers.calculate_layers(study, workspace, recalculate=False)

    value_columns = "area_overlap item_percentage_population complete_percentage_population feature_score"
    assert collect_by_key(
        rescored_df, "origin_layer origin_featureid", value_columns
    ) == {
        ("a", 1): (100, 25, 100, 100.1),
        ("a", 2): (300, 75, 100, 300.3),
        ("own", 1): (100, 25, 25, 3),
        ("own", 2): (300, 75, 75, 7),
    }


def test_calculate_category_accepts_custom_column_names(spark, workspace):
    study = make_study(
        spark, layer_features=layer("a", SMALL), **model({"one": {"a": AREA_RULES}})
    )
    renamed_df = study.features.selectExpr(
        "layer_name", "fid + 40 AS ident", "geom AS shape"
    )
    column_options = {"id_column": "ident", "geometry_column": "shape"}
    study = study.with_tables(layer_features=renamed_df)
    pieces_df = layers.calculate_category(study, workspace, "one", **column_options)
    assert collect_by_key(pieces_df, "origin_featureid", "feature_score") == {41: 100}


def test_refresh_includes_previously_merged_edits_and_skips_unaffected_layers(
    spark, workspace
):
    def build_study(weight: float):
        intersect_rules = [("intersect", 100.0, "own")]
        area_rules = [("area", weight, None)]
        model_tables = model(
            {
                "a": {"a": AREA_RULES},
                "reader": {"reader": intersect_rules},
                "calm": {"calm": area_rules},
            }
        )
        features = layer("a", SMALL, LARGE) + layer("own", SMALL, scores=[100])
        features += layer("reader", LARGE) + layer("calm", SMALL)
        return make_study(spark, layer_features=features, **model_tables)

    def refresh_scores(weight: float, *edits: tuple) -> dict[str, float]:
        edits_df = table(spark, "feature_edits", edits)
        categories_df = refresh.refresh_categories(
            build_study(weight), workspace, edits_df
        )
        return collect_by_key(categories_df, "category_name", "category_score")

    def list_layer_files(layer_name: str) -> list[str]:
        return workspace.read(f"layers/table={layer_name}_out").inputFiles()

    layers.calculate_layers(build_study(100.0), workspace)
    unaffected_files = list_layer_files("calm")
    deletion_df = table(
        spark, "feature_edits", [make_edit(1, "a", 1, "delete", None, hour=1)]
    )
    refresh.merge_edits(build_study(100.0), workspace, deletion_df)
    update = make_edit(2, "own", 1, "update", SMALL, hour=2, score=200)
    assert refresh_scores(100.0, update) == {"a": 300, "reader": 6, "calm": 100}
    assert list_layer_files("calm") == unaffected_files

    refreshed_files = list_layer_files("a"), list_layer_files("reader")
    assert refresh_scores(50.0, update) == {"a": 300, "reader": 6, "calm": 50}
    assert (list_layer_files("a"), list_layer_files("reader")) == refreshed_files
