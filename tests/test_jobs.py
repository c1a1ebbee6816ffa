"""Test the jobs end to end on a small study with hand-calculated expected results."""

import pytest

from hectagrid.model import default_outputs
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
from hectagrid.sources.workspace import Workspace
from tests.builders import (
    box,
    collect_by_key,
    make_edit,
    make_grid_rows,
    layer,
    line,
    make_study,
    model,
    pieces,
    points,
    polygon,
    ring,
    make_square_bounds,
    table,
)
from tests.tables import assert_close

FOREST = [
    box(10, 10, 160, 60),
    box(50, 30, 90, 60),
    polygon(ring((120, 120), (280, 120), (120, 280))),
    box(250, 10, 350, 45),
]
ZONES = [box(20, 20, 180, 80), box(150, 40, 190, 160)]
WELLS = layer("wells", points((50, 50)), points((100, 150)), points((200, 200)), None)
PIPES = layer("pipes", line((20, 250), (180, 250)))
FEATURES = (
    layer("forest", *FOREST) + WELLS + PIPES + layer("zones", *ZONES, scores=[5, 2.5])
)

# (fid, cell) -> (area, percent of cell, percent of layer, total layer area in cell, score)
EXPECTED_FOREST_PIECES = {
    (1, "0_0"): (4500, 45, 18, 5700, 2254.5),
    (1, "1_0"): (3000, 30, 12, 3000, 1504.5),
    (2, "0_0"): (1200, 12, 4.8, 5700, 601.2),
    (3, "1_1"): (6400, 64, 25.6, 6400, 3203.2),
    (3, "1_2"): (3200, 32, 12.8, 3200, 1600),
    (3, "2_1"): (3200, 32, 12.8, 3200, 1600),
    (3, "2_2"): (0, 0, 0, 0, 0),
    (4, "2_0"): (1750, 17.5, 7, 1750, 875),
}
PIECE_KEY_COLUMNS = "origin_featureid square_id"
PIECE_VALUE_COLUMNS = """area_overlap item_percentage_overlap item_percentage_population
    complete_overlap_square feature_score"""

# cell -> (area, score, sum of average scores, percent of cell, percent of total area)
EXPECTED_COMBINED_MAP = {
    "0_0": (5701, 2865.7, 1437.85, 57.01, 24.510942),
    "0_1": (1, 10, 10, 0.01, 0.004299),
    "0_2": (1, -3, -3, 0.01, 0.004299),
    "1_0": (3000, 1504.5, 1504.5, 30, 12.898233),
    "1_1": (6402, 3223.2, 3213.2, 64.02, 27.524829),
    "1_2": (3202, 1607, 1603.5, 32.02, 13.766714),
    "2_0": (1750, 875, 875, 17.5, 7.523969),
    "2_1": (3201, 1610, 1610, 32.01, 13.762415),
    "2_2": (1, 10, 10, 0.01, 0.004299),
}
MAP_VALUE_COLUMNS = """category_area_overlap category_score category_avg_score
    category_item_percentage_overlap category_item_percentage_population"""


def make_example_study(spark, features=FEATURES, forest_weight=50.0, **tables):
    rules = {
        "nature": {
            "forest": [("area", forest_weight, None), ("intersect", 200.0, "zones")]
        },
        "water": {"wells": [("area", 1000.0, None)], "pipes": [("area", -300.0, None)]},
        "helper": {"zones": [("area", 100.0, None)]},
        "unused": {},
    }
    return make_study(spark, layer_features=features, **model(rules), **tables)


def list_table_files(workspace: Workspace, table_name: str) -> set[str]:
    return set(workspace.read(table_name).inputFiles())


def test_full_build_rerun_writes_expected_tables(spark, workspace):
    grid_rows = [
        *make_grid_rows(make_square_bounds()),
        (99, box(0, 0, 300, 300), "0_0"),
    ]
    build.build_map(make_example_study(spark, forest_weight=1.0), workspace)
    combined_df = build.build_map(
        make_example_study(spark, square_grid=grid_rows), workspace
    )

    assert_close(
        collect_by_key(combined_df, "square_id", MAP_VALUE_COLUMNS),
        EXPECTED_COMBINED_MAP,
        tolerance=1e-6,
    )
    assert collect_by_key(combined_df, "square_id", "geom")["1_2"].asDict(True) == box(
        100, 200, 200, 300
    )
    forest_df = workspace.read("layers/table=forest_out")
    assert_close(
        collect_by_key(forest_df, PIECE_KEY_COLUMNS, PIECE_VALUE_COLUMNS),
        EXPECTED_FOREST_PIECES,
    )
    zones_df = workspace.read("layers/table=zones_out").filter("square_id = '1_0'")
    zone_values = collect_by_key(
        zones_df, "origin_featureid", "feature_score complete_overlap_square"
    )
    assert zone_values == {1: (5, 4800), 2: (2.5, 2400)}
    assert workspace.read("categories/table=cat_unused").count() == 0

    catalog = collect_by_key(
        workspace.read(bookkeeping.CATALOG_TABLE), "f_table_name", "geometry_type"
    )
    assert len(catalog) == 13
    assert (catalog["wells"], catalog["All_Categories"]) == ("Point", "POLYGON")
    assert collect_by_key(
        workspace.read(inputs.FEATURE_QUARANTINE_TABLE), "fid", "reason"
    ) == {4: "null_geometry"}
    assert collect_by_key(
        workspace.read(inputs.GRID_QUARANTINE_TABLE), "fid", "reason"
    ) == {99: "repeated_id"}
    assert collect_by_key(
        workspace.read(bookkeeping.MODEL_ERRORS_REPORT), "row_id", "problem"
    ) == {4: "no_layers"}


def test_rescores_stored_pieces_without_recalculation(spark, workspace):
    layers.calculate_layers(
        make_example_study(spark, forest_weight=1.0), workspace, recalculate=False
    )
    wells_files = list_table_files(workspace, "layers/table=wells_out")
    moved_features = layer("forest", *FOREST[:3], box(0, 200, 100, 235))
    study = make_example_study(
        spark, moved_features + layer("zones", *ZONES, scores=[5, 2.5])
    )

    rescored_df = layers.calculate_category(
        study, workspace, "nature", recalculate=False
    )

    assert_close(
        collect_by_key(rescored_df, PIECE_KEY_COLUMNS, PIECE_VALUE_COLUMNS),
        EXPECTED_FOREST_PIECES,
    )
    assert list_table_files(workspace, "layers/table=wells_out") == wells_files
    assert not workspace.has(bookkeeping.DEFINITIONS_TABLE)


def test_external_table_is_calculated_and_registered_in_category_once(spark, workspace):
    study = make_example_study(spark)
    options = {"output": "nye søer", "geometry_column": "shape", "category": "water"}
    for factor, recalculate in ((1, True), (2, False)):
        zone_df = study.features_of(["zones"]).filter("fid = 1")
        external_df = zone_df.selectExpr("geom AS shape", f"score * {factor} AS SCORE")
        pieces_df = layers.calculate_layer(
            study,
            workspace,
            "../lakes",
            external_df,
            recalculate=recalculate,
            **options,
        )
        scores = collect_by_key(pieces_df, PIECE_KEY_COLUMNS, "feature_score")
        assert scores == {(1, "0_0"): 5 * factor, (1, "1_0"): 5 * factor}
    new_definitions = (
        workspace.read(bookkeeping.DEFINITIONS_TABLE).filter("id > 4").collect()
    )
    assert [tuple(row) for row in new_definitions] == [(5, 2, "../lakes", "nye søer")]


def test_layer_in_two_categories_uses_rules_from_both(spark, workspace):
    rules = {"one": {"a": [("area", 50.0, None)]}, "two": {"a": [("area", 25.0, None)]}}
    study = make_study(
        spark, layer_features=layer("a", box(10, 10, 20, 20)), **model(rules)
    )
    assert (
        layers.calculate_category(study, workspace, "one").first().feature_score == 75
    )


def test_rebuild_overwrites_only_selected_category_even_with_empty_result(
    spark, workspace
):
    model_tables = model({"one": {"a": []}, "two": {"b": []}})
    initial_pieces = pieces(("a", "0_0", 0.0, None), ("b", "no_cell", 4.0, 1.0))
    study = make_study(spark, gridded_pieces=initial_pieces, **model_tables)
    categories_df = categories.rebuild_categories(study, workspace)
    values = collect_by_key(
        categories_df, "square_id", "category_score category_item_percentage_population"
    )
    assert values == {"0_0": (0, None), "no_cell": (1, 100)}
    unaffected_files = list_table_files(workspace, "categories/table=cat_two")

    categories.rebuild_categories(make_study(spark, **model_tables), workspace, ["one"])

    assert workspace.read("categories/table=cat_one").count() == 0
    assert list_table_files(workspace, "categories/table=cat_two") == unaffected_files
    with pytest.raises(ValueError, match="no category"):
        categories.rebuild_categories(
            make_study(spark, **model_tables), workspace, ["three"]
        )


def test_rollup_uses_previously_calculated_and_rescored_pieces(spark, workspace):
    area_rules = [("area", 100.0, None)]
    study = make_study(
        spark,
        layer_features=layer("drawn", box(10, 10, 20, 20)),
        gridded_pieces=pieces(
            ("rescored", "0_0", 20.0, -1.0), ("untouched", "0_0", 50.0, 3.0)
        ),
        **model(
            {
                "one": {"drawn": area_rules, "rescored": area_rules},
                "two": {"untouched": area_rules},
            }
        ),
    )
    layers.calculate_category(study, workspace, "one")
    scoring.rescore_category(study, workspace, "one")
    categories_df = categories.rebuild_categories(study, workspace)
    assert collect_by_key(categories_df, "category_name", "category_score") == {
        "one": 120,
        "two": 3,
    }


def test_add_layer_is_idempotent(spark, workspace):
    model_tables = model({"one": {"a": []}})
    existing_pieces = pieces(("a", "0_0", 10.0, 1.0), ("a", "1_0", 10.0, 1.0))
    new_pieces = pieces(("b", "1_0", 10.0, 2.0), ("b", "2_0", 10.0, None))
    categories.write_categories(
        make_study(spark, gridded_pieces=existing_pieces, **model_tables),
        workspace,
        ["one"],
    )
    study = make_study(spark, gridded_pieces=new_pieces, **model_tables)

    merged_df = categories.add_layer(study, workspace, "one", "b")
    changes = collect_by_key(merged_df, "square_id", "change")
    assert changes == {"0_0": "kept", "1_0": "updated", "2_0": "inserted"}
    categories.add_layer(study, workspace, "one", "b")

    stored_df = workspace.read("categories/table=cat_one")
    values = collect_by_key(
        stored_df, "square_id", "category_score category_item_percentage_population"
    )
    assert values == {"0_0": (1, 25), "1_0": (3, 50), "2_0": (0, 25)}
    assert collect_by_key(stored_df, "square_id", "geom")["2_0"].asDict(True) == box(
        200, 0, 300, 100
    )


def test_refresh_matches_full_rebuild_and_is_idempotent(spark, workspace):
    initial_features = [
        *layer(
            "forest", *FOREST[:2], box(0, 0, 300, 300), FOREST[3], box(0, 200, 50, 250)
        ),
        *layer("zones", ZONES[0], scores=[5]),
        *layer("pipes", PIPES[0][2], box(0, 0, 5, 5)),
        *layer("gone", points((5, 5))),
    ]
    edits = [
        make_edit(1, "forest", 3, "update", FOREST[2], hour=2),
        make_edit(2, "forest", 5, "delete", None, hour=2),
        make_edit(3, "zones", 2, "insert", ZONES[1], hour=2, score=2.5),
        make_edit(4, "pipes", 2, "delete", None, hour=2),
        make_edit(5, "gone", 1, "delete", None, hour=2),
        *(
            make_edit(5 + fid, name, fid, "insert", shape, hour=1)
            for fid, name, shape, *_ in WELLS
        ),
    ]
    study = make_example_study(spark, initial_features, feature_edits=edits)
    layers.calculate_layers(study, workspace)
    for _ in range(2):
        refresh.refresh_categories(study, workspace, study.edits)
        combined_df = categories.combine_categories(study, workspace)
        assert_close(
            collect_by_key(combined_df, "square_id", MAP_VALUE_COLUMNS),
            EXPECTED_COMBINED_MAP,
            tolerance=1e-6,
        )
    forest_df = workspace.read("layers/table=forest_out")
    assert_close(
        collect_by_key(forest_df, PIECE_KEY_COLUMNS, PIECE_VALUE_COLUMNS),
        EXPECTED_FOREST_PIECES,
    )
    assert workspace.read("layers/table=gone_cells").count() == 0


def test_merge_handles_late_and_duplicate_edits_across_batches(spark, workspace):
    point = points((1, 1))
    features = [(fid, "a", point, 0.0, 7.0, "kept") for fid in (1, 2, 3)]
    study = make_study(spark, layer_features=features)
    initial_edits = [
        make_edit(1, "a", 1, "delete", None, hour=5),
        make_edit(2, "a", 2, "delete", None, hour=5),
    ]
    late_edits = [
        make_edit(3, "a", 1, "update", point, hour=4, score=1),
        make_edit(4, "a", 2, "insert", point, hour=5, score=2),
        make_edit(5, "a", 4, "update", None, hour=1, score=3),
        make_edit(6, "a", 5, "delete", None, hour=1),
    ]
    for batch in (initial_edits, late_edits, initial_edits + late_edits + late_edits):
        current_df = refresh.merge_edits(
            study, workspace, table(spark, "feature_edits", batch)
        )
    assert collect_by_key(current_df, "fid", "change score amount note") == {
        2: ("replaced", 2, 7, "kept"),
        3: ("kept", 0, 7, "kept"),
        4: ("added", 3, None, None),
    }


def test_interrupted_run_resumes_without_reprocessing_or_duplicates(spark, workspace):
    study = make_example_study(spark, FEATURES + layer("unusable", None))
    pending_layers = resume.overlay_pending(
        study, workspace, layers_per_step=2, max_steps=1
    )
    assert pending_layers == ["unusable", "wells", "zones"]
    completed_files = list_table_files(workspace, "overlays/table=forest_cells")
    layers.append_feature(study, workspace, "wells", fid=2)
    assert workspace.overlays.read(default_outputs(["wells"])).count() == 2

    assert resume.overlay_pending(study, workspace) == []

    assert list_table_files(workspace, "overlays/table=forest_cells") == completed_files
    summary_df = resume.summarise_finished(workspace)
    assert collect_by_key(
        summary_df, "layer_name", "pieces features cells area_overlap"
    ) == {
        "forest": (8, 4, 7, 23_250),
        "pipes": (2, 1, 2, 2),
        "unusable": (0, 0, 0, 0),
        "wells": (7, 3, 6, 7),
        "zones": (4, 2, 3, 14_400),
    }
