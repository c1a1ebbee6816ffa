"""Test clipping to grids and other shapes against hand-calculated cases and exact arithmetic."""

import random
from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from hectagrid.operators import (
    coverage,
    dissolve,
    distance,
    intersections,
    nearest,
    overlay,
)
from hectagrid.operators.grid import Grid
from hectagrid.operators.shapes import build_outlines, select_usable_features
from hectagrid.plans.layers import clip_and_measure
from hectagrid.queries import overlays
from tests import exact
from tests.builders import (
    LATTICE,
    SRID,
    box,
    collect_by_key,
    box_ring,
    make_geometry,
    make_grid_rows,
    layer,
    line,
    make_study,
    points,
    polygon,
    polygons,
    random_shape,
    ring,
    make_square_bounds,
)
from tests.tables import assert_close, fetch_sql_rows

SQUARES = make_square_bounds()

# Includes cells that are trimmed, shifted, overlapping or much larger than a lattice square.
IRREGULAR_CELLS = {
    **make_square_bounds(2, 2),
    "trimmed": (200, 0, 237.5, 75),
    "shifted": (150, 150, 250, 250),
    "wide": (-75, 225, 425, 275),
    "tall": (275, -900, 325, 1700),
    "tiny": (50, 50, 50.125, 50.25),
}

CASES = {
    "fills_a_cell": (
        box(100, 100, 200, 200),
        dict.fromkeys(SQUARES, 0) | {"1_1": 10_000},
    ),
    "hole_around_a_cell": (
        polygon(box_ring(10, 10, 290, 290), box_ring(90, 90, 210, 210)),
        {name: 8_000 for name in SQUARES if name != "1_1"},
    ),
    "covers_the_grid": (box(-50, -50, 350, 350), dict.fromkeys(SQUARES, 10_000)),
    "two_parts": (
        polygons([box_ring(10, 10, 30, 30)], [box_ring(50, 50, 80, 80)]),
        {"0_0": 1_300},
    ),
    "bow_tie": (polygon(ring((10, 10), (90, 90), (90, 10), (10, 90))), {"0_0": 3_200}),
    "parts_overlap": (
        polygons([box_ring(10, 10, 50, 50)], [box_ring(30, 30, 70, 70)]),
        {"0_0": 2_800},
    ),
    "stray_hole": (
        polygon(box_ring(10, 10, 20, 20), box_ring(50, 50, 70, 70)),
        {"0_0": 500},
    ),
    "collapsed": (polygon(ring((10, 10), (50, 50), (30, 30))), {"0_0": 0}),
    "circles_twice": (
        polygon(box_ring(10, 10, 90, 90)[:-1] + box_ring(10, 10, 90, 90)),
        {"0_0": 0},
    ),
    "off_the_grid": (box(400, 400, 450, 450), {}),
    "point_on_a_corner": (
        points((200, 200)),
        dict.fromkeys(["1_1", "1_2", "2_1", "2_2"], 1),
    ),
    "points_in_one_cell": (points((10, 10), (20, 20)), {"0_0": 1}),
    "line_through_a_corner": (
        line((50, 150), (150, 50)),
        dict.fromkeys(make_square_bounds(2, 2), 1),
    ),
    "far_line": (line((-250_000, -500_050), (50, 50)), {"0_0": 1}),
    "empty": (make_geometry("Polygon", []), {}),
    "missing": (None, {}),
    "in_degrees": (box(10, 10, 20, 20) | {"srid": 4326}, {}),
}


def random_shapes(
    seed: int, count: int, kinds=("Polygon", "Polygon", "LineString", "Point")
):
    rng = random.Random(seed)
    steps = [25, 25, 23.7]
    return [
        random_shape(rng, rng.choice(kinds), rng.choice(steps)) for _ in range(count)
    ]


def test_clipping_matches_hand_calculated_cases(spark):
    features = [row for name, (shape, _) in CASES.items() for row in layer(name, shape)]
    study = make_study(spark, layer_features=features)
    pieces_df = clip_and_measure(study, CASES)
    actual = collect_by_key(
        pieces_df, "origin_layer square_id", "area_overlap item_percentage_population"
    )
    expected = {
        (name, cell): area
        for name, (_, areas) in CASES.items()
        for cell, area in areas.items()
    }
    assert_close({key: area for key, (area, _) in actual.items()}, expected)
    assert actual["covers_the_grid", "0_0"][1] == 6.25
    assert actual["point_on_a_corner", "1_1"][1] == 100
    assert actual["collapsed", "0_0"][1] is None


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_clipping_to_irregular_cells_matches_exact_areas(spark, max_broadcast_bytes):
    shapes = random_shapes(max_broadcast_bytes, 100)
    study = make_study(
        spark,
        layer_features=layer("a", *shapes),
        square_grid=make_grid_rows(IRREGULAR_CELLS),
    )
    grid = Grid(study.grid.cells, LATTICE, max_broadcast_bytes)
    expected = {
        (fid, cell): area
        for fid, shape in enumerate(shapes, 1)
        for cell, area in exact.union_area_by_cell([shape], IRREGULAR_CELLS).items()
    }
    pieces_df = overlay.cut_features(study.features, grid)
    assert_close(
        collect_by_key(pieces_df, "origin_featureid square_id", "shared_area"), expected
    )


def test_clipping_to_unbounded_lattice_matches_exact_areas(spark):
    wide_polygon = polygon(ring((-1500, -90), (1500, 10), (1480, 130), (0, 20)))
    shapes = [*random_shapes(2, 30), wide_polygon, None]
    study = make_study(spark, layer_features=layer("a", *shapes))
    squares = {
        (c, r): (75 * c, 75 * r, 75 * c + 75, 75 * r + 75)
        for c, r in product(range(-22, 22), range(-3, 7))
    }
    expected = {
        (fid, *cell_index): area
        for fid, shape in enumerate(shapes[:-1], 1)
        for cell_index, area in exact.union_area_by_cell([shape], squares).items()
    }
    outlines_df = build_outlines(select_usable_features(study.features, SRID, "fid"))
    pieces_df = overlay.clip_to_lattice(outlines_df, replace(LATTICE, size=75))
    assert_close(
        collect_by_key(pieces_df, "fid grid_col grid_row", "shared_area"), expected
    )


def test_unbounded_grid_overlay_preserves_sample_polygon_areas(spark, data_dir):
    pieces_df = overlays.overlay_regular_grid(spark, data_dir)
    totals_df = pieces_df.groupBy("layer_name", "fid").sum("area_overlap")
    actual = collect_by_key(totals_df, "layer_name fid", "sum(area_overlap)")
    areas = fetch_sql_rows(
        data_dir, "SELECT layer_name, fid, area FROM repair_feature_areas"
    )
    expected = {(name, fid): area for name, fid, area in areas if area}
    assert_close({key: actual[key] for key in expected}, expected, tolerance=1e-6)


def test_zone_intersections_match_exact_areas(spark):
    shapes = random_shapes(3, 40)
    zones = random_shapes(4, 6, ["Polygon"])
    zones.append(polygon(box_ring(-900, -900, 900, 900), box_ring(50, 50, 300, 300)))
    study = make_study(spark, layer_features=layer("a", *shapes) + layer("z", *zones))
    areas = {
        (fid, zone_fid): exact.shared_area(shape, zone)
        for (fid, shape), (zone_fid, zone) in product(
            enumerate(shapes, 1), enumerate(zones, 1)
        )
    }
    pairs_df = intersections.compute_zone_scores(
        study.features_of(["a"]), study.features_of(["z"]), LATTICE
    )
    expected = {key: area for key, area in areas.items() if area is not None}
    assert_close(collect_by_key(pairs_df, "fid zone_fid", "shared_area"), expected)


def test_dissolved_and_summed_coverage_match_exact_areas(spark):
    rng = random.Random(5)
    shapes_by_layer = {f"layer{i}": random_shapes(i, 3, ["Polygon"]) for i in range(5)}
    corners = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(30)]
    shapes_by_layer["pile"] = [box(x, y, x + 15, y + 30) for x, y in corners] * 5
    features = [
        row
        for name in shapes_by_layer
        for row in layer(name, *shapes_by_layer[name], points((5, 5)))
    ]
    study = make_study(
        spark, layer_features=features, square_grid=make_grid_rows(IRREGULAR_CELLS)
    )
    expected = {}
    for name, shapes in shapes_by_layer.items():
        per_shape_areas = [
            exact.union_area_by_cell([shape], IRREGULAR_CELLS) for shape in shapes
        ]
        for cell, covered_area in exact.union_area_by_cell(
            shapes[:30], IRREGULAR_CELLS
        ).items():
            areas = [
                area_by_cell[cell]
                for area_by_cell in per_shape_areas
                if cell in area_by_cell
            ]
            expected[name, cell] = (len(areas), sum(areas), covered_area)
    dissolved_df = dissolve.dissolved_cover(study.features, study.grid)
    key_columns = "layer_name square_id"
    assert_close(
        collect_by_key(dissolved_df, key_columns, "polygons summed_area covered_area"),
        expected,
    )
    nonzero_areas = {
        key: summed_area
        for key, (_, summed_area, _) in expected.items()
        if summed_area > 1e-8
    }
    assert_close(
        collect_by_key(
            coverage.polygon_cover(study.features, study.grid), key_columns, "area"
        ),
        nonzero_areas,
    )


def test_boundary_lines_count_once_in_each_adjacent_cell(spark):
    cells = {
        "left": (0, 0, 100, 100),
        "right": (100, 0, 200, 100),
        "both": (0, 0, 200, 100),
    }
    lines = layer(
        "a", line((100, 10), (100, 60)), line((70, 0), (130, 80)), line((0, 0), (0, 0))
    )
    study = make_study(spark, layer_features=lines, square_grid=make_grid_rows(cells))
    lengths_df = coverage.line_lengths(study.features, study.grid)
    lengths = collect_by_key(lengths_df, "square_id", "lines length_m")
    assert_close(lengths, {"left": (3, 100), "right": (2, 100), "both": (3, 150)})


def test_proximity_scores_support_all_geometry_types(spark):
    shapes = [
        *random_shapes(6, 12),
        *[points((-90, -120))] * 3,
        box(-400, -400, 600, 600),
    ]
    study = make_study(
        spark,
        layer_features=layer("a", *shapes),
        square_grid=make_grid_rows(IRREGULAR_CELLS),
    )
    expected = {}
    for name, bounds in IRREGULAR_CELLS.items():
        distances = [
            d for shape in shapes if (d := exact.distance(shape, box(*bounds))) <= 150
        ]
        expected[name] = (
            len(distances),
            min(distances),
            sum(1 - d / 150 for d in distances),
        )
    scores_df = distance.compute_proximity_scores(study.features, study.grid, 150)
    assert_close(
        collect_by_key(scores_df, "square_id", "features nearest_m proximity_score"),
        expected,
    )


def test_finds_nearest_feature_at_any_distance(spark):
    rng = random.Random(7)
    coords = [
        (rng.randint(-300, 300) * 100, rng.randint(-300, 300) * 100) for _ in range(40)
    ]
    cells = {f"{x}/{y}": (x, y, x + 100, y + 100) for x, y in coords[:25]} | SQUARES
    shapes = [line((x, y), (x + 900, y - 300), (x, y + 50)) for x, y in coords[25:]]
    shapes += [
        shapes[0],
        line((-30_000, -9_000), (30_000, 800)),
        box(120, 120, 400, 400),
    ]
    features = layer("a", *shapes, None)
    study = make_study(
        spark, layer_features=features, square_grid=make_grid_rows(cells)
    )
    expected = {}
    for name, (x, y, _, _) in cells.items():
        distances = [
            exact.distance(points((x + 50, y + 50)), shape) for shape in shapes
        ]
        expected[name] = (distances.index(min(distances)) + 1, min(distances))
    nearest_df = nearest.find_nearest_features(study.features, study.grid)
    assert_close(
        collect_by_key(nearest_df, "square_id", "nearest_fid distance_m"), expected
    )


def test_nearest_feature_of_an_empty_layer_is_null(spark):
    study = make_study(spark, layer_features=layer("a", None))
    nearest_df = nearest.find_nearest_features(study.features, study.grid)
    expected = dict.fromkeys(SQUARES, (None, None))
    assert collect_by_key(nearest_df, "square_id", "nearest_fid distance_m") == expected


def test_sample_coverage_is_between_max_and_sum_of_piece_areas(spark, data_dir):
    query = """
        SELECT layer_name, square_id, count(*) AS polygons, sum(shared_area), max(shared_area)
        FROM shape_pieces WHERE edit_id IS NULL AND is_polygon GROUP BY ALL"""
    expected = {row[:2]: row[2:] for row in fetch_sql_rows(data_dir, query)}
    dissolved_df = overlays.dissolved_cell_coverage(spark, data_dir)
    actual = collect_by_key(
        dissolved_df, "layer_name square_id", "polygons summed_area covered_area"
    )
    assert_close(
        *({key: row[:2] for key, row in rows.items()} for rows in (actual, expected))
    )
    assert all(
        expected[key][2] - 1e-6 <= row[2] <= row[1] for key, row in actual.items()
    )
    approx_df = overlays.approx_cell_coverage(spark, data_dir)
    summed_areas = {key: row[1] for key, row in expected.items() if row[1]}
    assert_close(
        collect_by_key(approx_df, "layer_name square_id", "area_estimate"), summed_areas
    )
