"""Test the built-in analyses on a small, hand-calculated study that includes ties and nulls.

The input gridded pieces produce these scores:

                    0_0  1_0  west  2_0  2_1  sea
    nature            3    6     3
    water            -3    2
    farming           5               8    0   -2
    total             5    8     3    8    0   -2
    restrictions                      9
"""

from statistics import correlation

import pytest

from hectagrid.plans import inputs as input_jobs
from hectagrid.plans import publishing
from hectagrid.plans.bookkeeping import MODEL_ERRORS_REPORT
from hectagrid.queries import comparisons, inputs, overlays, rollups, siting
from tests.builders import (
    X0,
    Y0,
    box,
    collect_by_key,
    make_geometry,
    make_grid_rows,
    layer,
    line,
    model,
    pieces,
    points,
    make_square_bounds,
    write_study,
)
from tests.tables import assert_close

CELLS = make_square_bounds(3, 2) | {
    "2_1": (200, 100, 250, 200),
    "west": (-100, 0, 0, 100),
    "far": (500, 0, 600, 100),
}
PIECES = pieces(
    ("heath", "0_0", 4_000, 6),
    ("heath", "0_0", None, None),
    ("heath", "1_0", 0, 4),
    ("heath", "west", 100, 3),
    ("pond", "0_0", 1_000, -3),
    ("pond", "1_0", 2_000, 2),
    ("pasture", "0_0", 6_000, 5),
    ("pasture", "2_0", 12_000, 8),
    ("pasture", "2_1", 5_000, None),
    ("pasture", "sea", 3_000, -2),
    ("dunes", "2_0", 0, 9),
) + [(11, "2_0", "dunes", 10, None, None)]
FEATURES = [
    *layer("districts", box(50, 0, 200, 100)),
    (1, "parcels", box(0, 0, 50, 100), None, 10, None),
    (2, "parcels", box(50, 0, 100, 100), None, None, None),
    (3, "parcels", box(200, 50, 300, 150), None, 100, None),
    (4, "parcels", box(900, 900, 910, 910), None, 1, None),
    *layer(
        "wells", None, make_geometry("Point", []), line((0, 0), (1, 1)) | {"srid": 4326}
    ),
    (4, "wells", points((200, 50)), None, 8, None),
    *layer("zones", box(10, 110, 100, 120), box(150, 150, 210, 160), scores=[2.5]),
]
RATINGS = [
    (1, "0_0", 10),
    (1, "0_0", 10),
    (2, "0_0", 30),
    (3, "2_0", 80),
    (4, "1_0", None),
]
CATEGORIES = {
    "nature": {"heath": [], "pond": []},
    "water": {"pond": []},
    "farming": {"pasture": []},
    "restrictions": {"dunes": [], "wells": []},
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    study_dir = write_study(
        tmp_path_factory.mktemp("worked"),
        square_grid=make_grid_rows(CELLS),
        gridded_pieces=PIECES,
        layer_features=FEATURES,
        site_surveys=[
            (visit_id, square_id, None, rating)
            for visit_id, square_id, rating in RATINGS
        ],
        **model(CATEGORIES, excluded=("restrictions",)),
    )
    return spark, study_dir


def test_score_matrix_distinguishes_missing_rows_from_null_scores(study):
    actual = collect_by_key(
        comparisons.category_score_matrix(*study), "square_id", "nature water farming"
    )
    assert actual == {
        "0_0": (3, -3, 5),
        "1_0": (6, 2, None),
        "west": (3, None, None),
        "2_0": (None, None, 8),
        "2_1": (None, None, 0),
        "sea": (None, None, -2),
    }


def test_correlation_treats_missing_scores_as_zero(study):
    nature = [3, 6, 3, 0, 0, 0]
    water = [-3, 2, 0, 0, 0, 0]
    farming = [5, 0, 0, 8, 0, -2]
    pairs_df = comparisons.category_correlation(*study)
    assert_close(
        collect_by_key(
            pairs_df, "category_a category_b", "squares correlation conflicts"
        ),
        {
            ("farming", "nature"): (6, correlation(farming, nature), 0),
            ("farming", "water"): (6, correlation(farming, water), 1),
            ("nature", "water"): (6, correlation(nature, water), 1),
        },
    )


def test_score_explanation_counts_layer_once_per_category_and_breaks_ties_by_name(
    study,
):
    explanations_df = comparisons.explain_cell_scores(*study)
    assert collect_by_key(
        explanations_df, "square_id", "layers gains losses main_layer main_contribution"
    ) == {
        "0_0": (3, 11, -6, "heath", 6),
        "1_0": (2, 8, 0, "heath", 4),
        "west": (1, 3, 0, "heath", 3),
        "2_0": (1, 8, 0, "pasture", 8),
        "2_1": (1, 0, 0, "pasture", 0),
        "sea": (1, 0, -2, "pasture", -2),
    }


def test_cooccurrence_excludes_zero_area_overlaps(study):
    pairs_df = comparisons.layer_cooccurrence(*study)
    assert_close(
        collect_by_key(
            pairs_df, "layer_a layer_b", "squares_a squares_b squares_both jaccard lift"
        ),
        {
            ("heath", "pasture"): (2, 4, 1, 1 / 5, 0.75),
            ("heath", "pond"): (2, 2, 1, 1 / 3, 1.5),
            ("pasture", "pond"): (4, 2, 1, 1 / 5, 0.75),
        },
    )


def test_normalization_also_scales_missing_scores(study):
    suitability_sixths = {
        "0_0": 2.2,
        "1_0": 5.2,
        "west": 2.9,
        "2_0": 2.2,
        "2_1": 1.4,
        "sea": 1.2,
    }
    category_counts = {"0_0": 3, "1_0": 2}
    normalized_df = comparisons.normalized_suitability(*study)
    assert_close(
        collect_by_key(normalized_df, "square_id", "suitability categories_present"),
        {
            square_id: (100 * value / 6, category_counts.get(square_id, 1))
            for square_id, value in suitability_sixths.items()
        },
    )


def test_equal_scores_share_a_class(study):
    classes_df = comparisons.score_classes(*study).filter(
        "category_name IN ('nature', 'farming')"
    )
    assert_close(
        collect_by_key(classes_df, "category_name square_id", "percentile score_class"),
        {
            ("nature", "0_0"): (0, 1),
            ("nature", "west"): (0, 1),
            ("nature", "1_0"): (200 / 3, 7),
            ("farming", "sea"): (0, 1),
            ("farming", "2_1"): (25, 3),
            ("farming", "0_0"): (50, 6),
            ("farming", "2_0"): (75, 8),
        },
    )


def test_reweighting_changes_shortlist_with_tied_baseline_scores(study):
    expected_by_category = {
        "nature": [(0, 8), (0, 8), (1, 14)],
        "water": [(0, 8), (0, 8), (1, 10)],
        "farming": [(1, 8), (1, 8), (0, 16)],
    }
    scenarios_df = comparisons.weight_sensitivity(*study)
    assert collect_by_key(
        scenarios_df, "category_name weight_percent", "shortlist kept cutoff_score"
    ) == {
        (category, weight): (1, *outcome)
        for category, outcomes in expected_by_category.items()
        for weight, outcome in zip((0, 50, 200), outcomes)
    }


def test_district_statistics_weight_by_area_and_exclude_zero_area_overlaps(study):
    metric_columns = "cells shared_area mean_score min_score max_score"
    assert_close(
        collect_by_key(
            comparisons.district_score_statistics(*study),
            "category_name",
            metric_columns,
        ),
        {
            "nature": (2, 15_000, 5, 3, 6),
            "water": (2, 15_000, 1 / 3, -3, 2),
            "farming": (1, 5_000, 5, 5, 5),
        },
    )


def test_top_cells_break_ties_by_square_id(study):
    top_cells = collect_by_key(
        siting.top_cells_per_category(*study), "category_name place", "square_id"
    )
    assert [top_cells["nature", rank] for rank in (1, 2, 3)] == ["1_0", "0_0", "west"]
    assert (len(top_cells), top_cells["farming", 4], top_cells["restrictions", 1]) == (
        10,
        "sea",
        "2_0",
    )


def test_screening_blocks_cells_that_touch_a_restriction(study):
    screened_df = siting.screen_restricted_cells(*study)
    assert collect_by_key(
        screened_df, "square_id", "total_score blocked_by allowed_score"
    ) == {
        "0_0": (5, None, 5),
        "1_0": (8, "wells", None),
        "west": (3, None, 3),
        "2_0": (8, "dunes,wells", None),
        "2_1": (0, None, 0),
    }


def test_selection_caps_farmland_at_cell_area_and_may_exceed_target(study):
    selected_df = siting.select_cells_to_area_target(*study)
    assert collect_by_key(
        selected_df, "square_id", "place farmland running_farmland"
    ) == {"2_0": (1, 1e4, 1e4)}


def test_tied_parcels_share_a_rank_and_leave_a_gap(study):
    ranked_parcels = collect_by_key(
        siting.rank_parcels(*study), "fid", "area parcel_score score_rank"
    )
    assert ranked_parcels == {
        1: (5_000, 2.5, 2),
        2: (5_000, 2.5, 2),
        3: (10_000, 4, 1),
        4: (100, 0, 4),
    }


def test_apportioning_splits_by_area_or_evenly_and_drops_off_grid_amounts(study):
    expected = {("parcels", "0_0"): 10, ("parcels", "2_0"): 50, ("parcels", "2_1"): 25}
    expected |= {
        ("parcels", square_id): 0 for square_id in ("west", "0_1", "1_0", "1_1")
    }
    expected |= {("wells", "1_0"): 4, ("wells", "2_0"): 4}
    apportioned_df = overlays.apportion_amounts_to_cells(*study)
    assert collect_by_key(apportioned_df, "layer_name square_id", "amount") == expected


def test_off_grid_audit_reports_area_lost_to_clipped_cells_and_grid_boundary(study):
    parcels_df = overlays.off_grid_area_audit(*study).filter("layer_name = 'parcels'")
    assert collect_by_key(parcels_df, "fid", "cells area_on_grid percent_on_grid") == {
        1: (3, 5_000, 100),
        2: (4, 5_000, 100),
        3: (4, 7_500, 75),
        4: (0, 0, 0),
    }


def test_overlay_counts_features_that_only_touch_district_boundary(study):
    overlay_df = overlays.overlay_irregular_units(*study)
    assert_close(
        collect_by_key(
            overlay_df, "layer_name", "features area_overlap percentage_overlap"
        ),
        {"parcels": (3, 5_000, 100 / 3), "wells": (1, 1, 1 / 150)},
    )


def test_regridding_splits_cells_and_reports_unmatched_pieces(study, workspace):
    regridded_df = overlays.regrid_pieces(*study, workspace.folder.path).filter(
        "block_row = 0"
    )
    assert collect_by_key(
        regridded_df, "origin_layer block_col", "area_overlap feature_score"
    ) == {
        ("heath", -1): (100, 3),
        ("heath", 0): (4_000, 10),
        ("pond", 0): (3_000, -1),
        ("pasture", 0): (17_000, 9),
        ("pasture", 1): (6_000, 4),
        ("dunes", 0): (0, 4.5),
        ("dunes", 1): (0, 4.5),
    }
    assert collect_by_key(
        workspace.read(publishing.UNMATCHED_PIECES_REPORT), "id", "square_id"
    ) == {9: "sea"}


def test_score_pyramid_floors_negative_block_indices(study, workspace):
    blocks_df = rollups.score_pyramid(*study, workspace.folder.path)
    assert collect_by_key(
        blocks_df, "size_m block_col", "cells score_sum score_mean score_max"
    ) == {
        (size_m, block_col): aggregates
        for size_m in (500, 1_000, 10_000)
        for block_col, aggregates in {-1: (1, 3, 3, 3), 0: (4, 21, 5.25, 8)}.items()
    }
    assert workspace.read(f"{publishing.PYRAMID_TABLE}/size_m=500").count() == 2


def test_layer_summary_treats_nulls_as_zero(study):
    metric_columns = "pieces null_scores area_overlap feature_score"
    actual = collect_by_key(
        rollups.layer_cell_summary(*study), "origin_layer square_id", metric_columns
    )
    assert actual["heath", "0_0"] == (2, 1, 4_000, 6) and actual["pasture", "2_1"] == (
        1,
        1,
        5_000,
        0,
    )


def test_layer_profile_computes_bounds_from_valid_geometries_only(study):
    wells_profile = inputs.profile_layers(*study).filter("layer_name = 'wells'").first()
    expected_summary = ("wells", 4, 1, 1, "4326,25832", "LineString,Point", 1, 2)
    assert tuple(wells_profile) == (*expected_summary, *[X0 + 200, Y0 + 50] * 2)


def test_invalid_pieces_are_quarantined_with_first_validation_error(study, workspace):
    expected_errors = {
        1: "no_area",
        7: "oversized",
        9: "unknown_square",
        11: "repeated",
    }
    validated_df = inputs.validate_gridded_pieces(*study, workspace.folder.path)
    assert (
        collect_by_key(validated_df, "id", "status")
        == dict.fromkeys(range(12), "ok") | expected_errors
    )
    assert (
        collect_by_key(
            workspace.read(input_jobs.PIECE_QUARANTINE_TABLE), "id", "reason"
        )
        == expected_errors
    )
    assert (
        workspace.read(f"{input_jobs.ACCEPTED_PIECES_TABLE}/layer=heath").count() == 3
    )


def test_model_validation_reports_all_eleven_error_types(spark, tmp_path, workspace):
    study_dir = write_study(
        tmp_path,
        gridded_pieces=PIECES,
        categories=[(1, "nature", "out", True), (2, "nature", "out", True)],
        category_definition=[
            (1, 1, "heath", "a"),
            (2, 1, "heath", "b"),
            (3, 9, "Heath", "c"),
        ],
        scoring_rules=[(1, "area"), (2, "intersect"), (3, "slope")],
        category_definition_rules=[
            (1, 1, 2, 5, "pond"),
            (2, 1, 1, 5, None),
            (2, 1, 1, None, None),
            (3, 9, 9, 5, None),
            (4, 1, 3, 5, None),
            (5, 1, 2, 5, None),
            (6, 1, 2, 5, "lake"),
        ],
    )
    errors_by_table = {
        "categories": [(2, "repeated_name"), (2, "no_layers")],
        "category_definition": [
            (2, "repeated_membership"),
            (3, "unknown_category"),
            (3, "unknown_layer"),
        ],
        "category_definition_rules": [
            (2, "repeated_id"),
            (2, "null_weight"),
            (3, "unknown_definition"),
            (3, "unknown_rule"),
            (4, "no_built_in_rule"),
            (5, "unknown_second_layer"),
            (6, "unknown_second_layer"),
        ],
    }
    expected = sorted(
        (table, *error) for table, errors in errors_by_table.items() for error in errors
    )
    assert (
        sorted(inputs.validate_model(spark, study_dir, workspace.folder.path).collect())
        == expected
    )
    assert workspace.read(MODEL_ERRORS_REPORT).count() == len(expected)
