"""Test that work scales about linearly with shape length and that edge pruning preserves results."""

from dataclasses import replace

import pytest

from hectagrid.operators import (
    coverage,
    dissolve,
    distance,
    edits,
    intersections,
    nearest,
    overlay,
    shapes,
)
from hectagrid.operators.grid import Grid, generate_regular_cells
from tests.builders import (
    LATTICE,
    SRID,
    box,
    collect_by_key,
    layer,
    line,
    points,
    polygon,
    ring,
    table,
)
from tests.tables import assert_same_rows
from tests.test_overlay import random_shapes

OPERATORS = {
    "cut": overlay.cut_features,
    "cover": coverage.polygon_cover,
    "length": coverage.line_lengths,
    "dissolve": dissolve.dissolved_cover,
    "proximity": lambda features_df, grid: distance.compute_proximity_scores(
        features_df, grid, radius=30
    ),
    "nearest": lambda features_df, grid: nearest.find_nearest_features(
        features_df.filter("fid < 6"), grid
    ),
    "zones": lambda features_df, grid: intersections.compute_zone_scores(
        features_df, features_df.filter("fid < 9"), grid.lattice
    ),
}


@pytest.fixture(scope="module")
def grid(spark):
    return Grid(generate_regular_cells(spark, LATTICE, range(101), range(101)), LATTICE)


def make_zigzag(length_m: int, y_offset: float, step: float = 2) -> list[tuple]:
    return [(1 + step * n, y_offset + 7 * (n % 3)) for n in range(int(length_m / step))]


def make_zigzag_ring(length_m: int, y_offset: float, step: float = 2) -> list[tuple]:
    return ring(
        *make_zigzag(length_m, y_offset, step),
        *make_zigzag(length_m, y_offset + 40, step)[::-1],
    )


def northwards(places: list[tuple]) -> list[tuple]:
    return [vertex[::-1] for vertex in places]


def outlined(spark, shape: dict, key_expr: str = "fid"):
    features_df = table(spark, "layer_features", layer("a", shape))
    return shapes.build_outlines(
        shapes.select_usable_features(features_df, SRID, key_expr)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_pruning_every_bucket_preserves_results(spark, monkeypatch, name):
    features_df = table(spark, "layer_features", layer("a", *random_shapes(11, 50)))
    cells_df = generate_regular_cells(spark, LATTICE, range(-1, 4), range(-1, 4))
    expected = OPERATORS[name](features_df, Grid(cells_df, LATTICE)).toArrow()
    monkeypatch.setattr(shapes, "_FEW_EDGES", 0)
    monkeypatch.setattr(intersections, "_EDGES_PER_PART", 1)
    fine_grid = Grid(cells_df, replace(LATTICE, size=75 / 8))
    assert_same_rows(OPERATORS[name](features_df, fine_grid).toArrow(), expected)


@pytest.mark.parametrize("closed", [False, True])
def test_clipping_scales_about_linearly_in_either_orientation(spark, grid, closed):
    def count_edge_rows(length_m: int, transform=list) -> int:
        shape = (
            polygon(transform(make_zigzag_ring(length_m, 20)))
            if closed
            else line(*transform(make_zigzag(length_m, 20)))
        )
        candidates_df = overlay.join_strips_to_cells(outlined(spark, shape), grid)
        return overlay.compute_edge_terms(candidates_df, overlay.SLICE_BOX).count()

    vertical_count = count_edge_rows(5_000, northwards)
    assert vertical_count <= 10 * count_edge_rows(5_000)
    assert count_edge_rows(10_000, northwards) <= 2.2 * vertical_count


def test_edge_pairs_scale_about_linearly_with_length_and_vertex_density(spark):
    def count_edge_pairs(length_m: int, step: float, transform) -> int:
        left_df, right_df = (
            shapes.split_into_strips(
                outlined(
                    spark,
                    polygon(transform(make_zigzag_ring(length_m, y, step))),
                    key_expr,
                ),
                LATTICE,
            )
            for y, key_expr in ((20, "fid"), (25, "fid AS other_fid"))
        )
        pairs_df = intersections.join_edge_pairs(left_df, right_df, LATTICE)
        buckets_df = pairs_df.selectExpr(
            "block", "strip_xmin", "size(edges) * size(other_edges) AS made"
        )
        return buckets_df.distinct().selectExpr("sum(made)").first()[0]

    assert count_edge_pairs(8_000, 20, northwards) <= 2.3 * count_edge_pairs(
        4_000, 20, northwards
    )
    assert count_edge_pairs(90, 0.05, list) <= 2.3 * count_edge_pairs(90, 0.1, list)


def test_only_features_near_affected_cells_are_selected(spark, grid):
    nearby_shapes = [
        box(510, 10, 520, 20),
        points((600, 800)),
        line((0, 50), (9_000, 50)),
    ]
    distant_shapes = [box(100 * n + 10, 900, 100 * n + 20, 910) for n in range(50)]
    features_df = table(
        spark,
        "layer_features",
        layer("a", *nearby_shapes, *distant_shapes, None) + layer("b", *nearby_shapes),
    )
    affected_cells_df = spark.sql("SELECT 'a' AS layer_name, '5_0' AS square_id")
    actual = collect_by_key(
        edits.filter_features_near_cells(features_df, affected_cells_df, grid),
        "fid",
        "layer_name",
    )
    assert actual == dict.fromkeys([1, 2, 3], "a")
