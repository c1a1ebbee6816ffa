"""Test that rescoring and clipping to a grid too large to broadcast shuffle only narrow rows."""

import random

import pytest

from hectagrid.operators import overlay
from hectagrid.operators.grid import Grid
from tests.builders import (
    LATTICE,
    collect_by_key,
    make_grid_rows,
    layer,
    make_study,
    random_shape,
    make_square_bounds,
    table,
)
from tests.shuffles import count_shuffled_rows, get_shuffles


@pytest.mark.parametrize("odd_bounds", [(100, 100, 175, 150), (50, -50, 275, 125)])
def test_large_grid_matches_broadcast_result_without_shuffling_edges(spark, odd_bounds):
    rng = random.Random(2)
    shapes = [
        random_shape(rng, kind) for kind in ["Polygon", "LineString", "Point"] * 20
    ]
    cells = make_square_bounds(4, 4) | {"1_1": odd_bounds, "twin": (0, 0, 100, 100)}
    study = make_study(
        spark, layer_features=layer("all", *shapes), square_grid=make_grid_rows(cells)
    )
    large_grid = Grid(study.grid.cells, LATTICE, max_broadcast_bytes=1_000)
    actual_df, expected_df = (
        overlay.cut_features(study.features, grid) for grid in (large_grid, study.grid)
    )
    assert not any("edges" in shuffle.columns for shuffle in get_shuffles(actual_df))
    assert actual_df.dtypes == expected_df.dtypes
    key_columns = "origin_featureid square_id xmin ymin xmax ymax"
    assert collect_by_key(actual_df, key_columns, "shared_area") == pytest.approx(
        collect_by_key(expected_df, key_columns, "shared_area")
    )


def test_feature_score_lookup_shuffles_only_scored_layers(spark):
    rows = layer("heath", None) + layer("soil", None, scores=[5])
    features_df = table(spark, "layer_features", rows)
    pieces_df = spark.range(1, 2_000).selectExpr(
        "if(id < 3, 'soil', 'heath') AS origin_layer",
        "id AS origin_featureid",
        *(
            f"2D AS {name}"
            for name in (*overlay.MEASURED_COLUMNS[2:-2], "feature_score")
        ),
    )
    scored_df = overlay.with_feature_scores(pieces_df, features_df)
    assert count_shuffled_rows(scored_df) == 3
    expected = dict.fromkeys(range(3, 2_000)) | {1: 5, 2: 2}
    assert collect_by_key(scored_df, "origin_featureid", "score") == expected
