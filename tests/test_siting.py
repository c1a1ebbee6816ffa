"""Test regions, routes, site selection, Pareto fronts and allocation by brute force on random maps.

Tile and slab sizes are kept small so that nearly every result crosses a partition boundary.
"""

import heapq
import math
import random
import statistics
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from hectagrid.execution import create_local_df
from hectagrid.functions.wkt import to_wkt
from hectagrid.operators import (
    allocation,
    neighbourhood,
    pareto,
    region_borders,
    regions,
    routes,
    spacing,
)
from hectagrid.plans import publishing
from hectagrid.queries import siting
from tests.builders import LATTICE, X0, Y0, collect_by_key, make_study
from tests.tables import assert_close, fetch_sql_rows

SURFACE_SCHEMA = (
    "square_id string, grid_col bigint, grid_row bigint, total_score double"
)
VECTORS_SCHEMA = "square_id string, scores array<double>"
LAND_USES = ["a", "b", "c"]


def random_map(seed: int, half_width: int, density: float) -> list[tuple]:
    """Generate scored cells around the origin, with gaps and some duplicate positions."""
    rng = random.Random(seed)
    positions = [
        p
        for p in product(range(-half_width, half_width), repeat=2)
        if rng.random() < density
    ]
    positions += rng.sample(positions, len(positions) // 8)
    return [
        (f"s{i}", *pos, float(rng.randint(1, 9))) for i, pos in enumerate(positions)
    ]


def adjacent_positions(col: int, row: int) -> list[tuple]:
    return [(col + 1, row), (col - 1, row), (col, row + 1), (col, row - 1)]


def build_adjacency(cells: list[tuple]) -> dict[tuple, list[tuple]]:
    cells_by_pos = defaultdict(list)
    for cell in cells:
        cells_by_pos[cell[1:3]].append(cell)
    return {
        cell: [
            other
            for pos in adjacent_positions(*cell[1:3])
            for other in cells_by_pos[pos]
        ]
        for cell in cells
    }


def connected_components(nodes, get_neighbours) -> list[list]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= neighbours
            component += neighbours
        components.append(component)
    return components


def shortest_path_costs(cells: list[tuple], sources: list[tuple]) -> dict[str, float]:
    costs = {}
    adjacency = build_adjacency(cells)
    queue = sorted((0.0, cell) for cell in sources)
    while queue:
        cost, cell = heapq.heappop(queue)
        costs.setdefault(cell[0], cost)
        for neighbour in adjacency.pop(cell, []):
            heapq.heappush(queue, (cost + 50 * (cell[3] + neighbour[3]), neighbour))
    return costs


def greedy_sites(cells: list[tuple], min_distance: float) -> dict[str, float]:
    selected = []
    for cell in sorted(cells, key=lambda cell: (-round(cell[3], 6), cell[0])):
        if all(math.dist(cell[1:3], site[1:3]) >= min_distance for site in selected):
            selected.append(cell)
    return {site[0]: site[3] for site in selected}


def test_regions_and_outlines_match_connected_components(spark, workspace, monkeypatch):
    monkeypatch.setattr(region_borders, "TILE_SQUARES", 4)
    cells = random_map(1, 13, 0.62)
    members_df = regions.with_regions(
        create_local_df(spark, cells, SURFACE_SCHEMA), tile_squares=3
    )
    components = connected_components(cells, build_adjacency(cells).get)
    assert collect_by_key(
        members_df, "square_id", "region_id region_cells region_score"
    ) == {
        cell[0]: (
            min(component)[0],
            len(component),
            sum(member[3] for member in component),
        )
        for component in components
        for cell in component
    }

    stored_df = publishing.store_regions(make_study(spark), workspace, members_df)
    wkt_df = stored_df.selectExpr("*", f"{to_wkt()} AS wkt")
    outlines = collect_by_key(wkt_df, "region_id", "area perimeter holes wkt")
    reader = spark._jvm.org.locationtech.jts.io.WKTReader()
    assert len(outlines) == len(components) and any(
        holes for _, _, holes, _ in outlines.values()
    )
    for component in components:
        positions = {cell[1:3] for cell in component}
        num_boundary_edges = sum(
            other not in positions
            for pos in positions
            for other in adjacent_positions(*pos)
        )
        background = connected_components(
            set(product(range(-14, 14), repeat=2)) - positions,
            lambda p: adjacent_positions(*p),
        )
        *metrics, wkt = outlines[min(component)[0]]
        geometry = reader.read(wkt)
        assert metrics == [
            10_000 * len(positions),
            100 * num_boundary_edges,
            len(background) - 1,
        ]
        assert metrics == [
            geometry.getArea(),
            geometry.getLength(),
            geometry.getNumInteriorRing(),
        ]
        centres = ", ".join(
            f"({X0 + 100 * c + 50} {Y0 + 100 * r + 50})" for c, r in positions
        )
        assert geometry.isValid() and geometry.contains(
            reader.read(f"MULTIPOINT ({centres})")
        )


def test_route_costs_match_dijkstra(spark):
    cells = random_map(2, 10, 0.7)
    sources = [cells[0], cells[100], cells[-1]]
    costs = shortest_path_costs(cells, sources)
    schema = SURFACE_SCHEMA.replace("total_score", "friction") + ", is_source boolean"
    surface_df = create_local_df(
        spark, [(*cell, cell in sources) for cell in cells], schema
    )
    actual = collect_by_key(
        routes.with_route_cost(surface_df, LATTICE, tile_squares=6), "square_id", "cost"
    )
    assert len(costs) < len(cells)
    assert actual == {cell[0]: costs.get(cell[0]) for cell in cells}


def test_spaced_sites_match_sequential_greedy_selection(spark):
    gradient_cells = [(f"slope{col}", col, 40, 100.0 - col) for col in range(-20, 20)]
    cells = random_map(3, 20, 0.8) + gradient_cells
    bounds = LATTICE.square("grid_col", "grid_row").columns()
    scored_df = create_local_df(spark, cells, SURFACE_SCHEMA).selectExpr("*", *bounds)
    sites_df = spacing.select_spaced_sites(
        scored_df, 500, tile_spacings=2, halo_spacings=2
    )
    assert collect_by_key(sites_df, "square_id", "total_score") == greedy_sites(
        cells, 5
    )


def test_window_scores_and_hotspots_match_brute_force(spark):
    cells = [
        (square_id, c, r, score + 3 * c)
        for square_id, c, r, score in random_map(4, 6, 0.8)
    ]
    surface_df = create_local_df(spark, cells, SURFACE_SCHEMA)
    scores = [cell[3] for cell in cells]

    def get_window_scores(cell: tuple, radius: int) -> list[float]:
        return [
            s
            for _, c, r, s in cells
            if max(abs(c - cell[1]), abs(r - cell[2])) <= radius
        ]

    def classify_hotspot(window_scores: list[float]) -> tuple:
        k, n = len(window_scores), len(scores)
        std_error = statistics.pstdev(scores) * math.sqrt(k * (n - k) / (n - 1))
        z = (sum(window_scores) - k * statistics.mean(scores)) / std_error
        return z, "hot" if z > 1.96 else "cold" if z < -1.96 else "none"

    windows_df = neighbourhood.with_window_scores(surface_df, 2)
    assert collect_by_key(
        windows_df, "square_id", "window_cells window_sum window_min window_max"
    ) == {
        cell[0]: tuple(agg(get_window_scores(cell, 2)) for agg in (len, sum, min, max))
        for cell in cells
    }
    hotspots = collect_by_key(
        neighbourhood.with_hotspots(surface_df), "square_id", "z_score spot"
    )
    assert_close(
        hotspots,
        {cell[0]: classify_hotspot(get_window_scores(cell, 1)) for cell in cells},
    )
    uniform_df = neighbourhood.with_hotspots(
        surface_df.selectExpr("* EXCEPT (total_score)", "0.1D total_score")
    )
    assert set(collect_by_key(uniform_df, "square_id", "z_score spot").values()) == {
        (None, "none")
    }


@pytest.mark.parametrize("slab_points", [pareto.SLAB_POINTS, 25])
def test_pareto_front(spark, slab_points):
    rng = random.Random(5)
    pairs = [(rng.randint(0, 12), rng.randint(0, 12)) for _ in range(400)]
    scores = [(a, b, rng.randint(-9, 3) - a - b) for a, b in pairs]
    rows = [
        (str(i), [value or None for value in vector]) for i, vector in enumerate(scores)
    ]
    expected = {
        str(i)
        for i, vector in enumerate(scores)
        if not any(
            other != vector and all(map(int.__ge__, other, vector)) for other in scores
        )
    }
    front_df = pareto.find_pareto_front(
        create_local_df(spark, rows, VECTORS_SCHEMA).repartition(8), slab_points
    )
    assert collect_by_key(front_df, "square_id", "scores").keys() == expected


def optimal_allocation_score(scores: list[list[float | None]], quota: int) -> float:
    best_totals = {(0,) * len(scores[0]): 0.0}
    for vector in scores:
        for counts, total in list(best_totals.items()):
            for use, score in enumerate(vector):
                if (score or 0) > 0 and counts[use] < quota:
                    next_counts = tuple(
                        count + (i == use) for i, count in enumerate(counts)
                    )
                    best_totals[next_counts] = max(
                        best_totals.get(next_counts, 0.0), total + score
                    )
    return max(best_totals.values())


ALLOCATION_CASES = {
    "independent": lambda rng: [
        rng.choice([None, -1, rng.random()]) for _ in LAND_USES
    ],
    "all_equal": lambda rng: [1, 1, 1],
    "same_squares_wanted": lambda rng: [rng.randint(1, 9)] * 2 + [rng.random() / 100],
    "long_tail": lambda rng: [rng.paretovariate(1) for _ in LAND_USES],
}


@pytest.mark.parametrize("case", ALLOCATION_CASES)
def test_allocation_is_near_optimal(spark, case):
    rng = random.Random(6)
    scores = [ALLOCATION_CASES[case](rng) for _ in range(43)]
    vectors_df = create_local_df(
        spark, [(str(i), vector) for i, vector in enumerate(scores)], VECTORS_SCHEMA
    )
    allocated_df = allocation.allocate(vectors_df, LAND_USES, Fraction(1, 5))
    assignments = collect_by_key(
        allocated_df, "square_id", "category_name category_score"
    )
    assert all(
        0 < score == scores[int(i)][LAND_USES.index(use)]
        for i, (use, score) in assignments.items()
    )
    assert all(
        [use for use, _ in assignments.values()].count(use) <= 8 for use in LAND_USES
    )
    assert sum(
        score for _, score in assignments.values()
    ) >= 0.99 * optimal_allocation_score(scores, 8)


def sample_cells(data_dir: str, columns: str, predicate: str) -> list[tuple]:
    query = f"SELECT {columns} FROM cells JOIN total_scores USING (square_id) WHERE {predicate}"
    return fetch_sql_rows(data_dir, query)


def test_regions_on_sample_data(spark, data_dir):
    columns = "square_id, grid_col, grid_row, total_score"
    cells = sample_cells(data_dir, columns, "round(total_score, 6) >= 8000")
    components = connected_components(cells, build_adjacency(cells).get)
    members = collect_by_key(
        siting.contiguous_regions(spark, data_dir), "square_id", "region_id"
    )
    assert members == {
        cell[0]: min(component)[0] for component in components for cell in component
    }
    areas = collect_by_key(siting.region_outlines(spark, data_dir), "region_id", "area")
    assert areas == {
        min(component)[0]: 10_000 * len({c[1:3] for c in component})
        for component in components
    }


def test_spaced_sites_on_sample_data(spark, data_dir):
    cells = sample_cells(
        data_dir, "square_id, x, y, total_score", "round(total_score, 6) > 0"
    )
    sites_df = siting.pick_spaced_sites(spark, data_dir)
    assert_close(
        collect_by_key(sites_df, "square_id", "total_score"), greedy_sites(cells, 500)
    )


def test_route_costs_on_sample_data(spark, data_dir):
    query = """
        SELECT square_id, grid_col, grid_row,
               1 + 9 * least(coalesce(category_area_overlap, 0) / 10000, 1)
        FROM cells
        LEFT JOIN (SELECT * FROM category_sums WHERE category_name = 'nature') USING (square_id)"""
    boreholes_query = (
        "SELECT square_id FROM gridded_pieces WHERE origin_layer = 'boreholes'"
    )
    cells = fetch_sql_rows(data_dir, query)
    costs = shortest_path_costs(
        cells,
        fetch_sql_rows(data_dir, f"{query} WHERE square_id IN ({boreholes_query})"),
    )
    actual = collect_by_key(
        siting.cost_distance(spark, data_dir), "square_id", "friction cost"
    )
    assert_close(actual, {cell[0]: (cell[3], costs.get(cell[0])) for cell in cells})


@pytest.mark.parametrize("count", [1, 6])
def test_allocation_supports_any_number_of_land_uses(spark, count):
    rng = random.Random(7)
    scores = [[rng.uniform(-2, 9) for _ in range(count)] for _ in range(20)]
    vectors_df = create_local_df(
        spark, [(str(i), vector) for i, vector in enumerate(scores)], VECTORS_SCHEMA
    )
    allocated_pdf = allocation.allocate(
        vectors_df, list("abcdef")[:count], Fraction(1, 10)
    ).toPandas()
    assert allocated_pdf["square_id"].is_unique and len(allocated_pdf) == 2 * count
    assert allocated_pdf["category_score"].sum() >= 0.99 * optimal_allocation_score(
        scores, 2
    )


def test_allocation_is_near_upper_bound_on_sample_data(spark, data_dir):
    query = "SELECT nature, water, farming FROM category_score_matrix"
    rows = fetch_sql_rows(
        data_dir, f"{query} WHERE coalesce(nature, water, farming) IS NOT NULL"
    )
    scores = np.nan_to_num(np.array(rows, float))
    quota = len(rows) // 5
    prices = np.zeros(3)
    for use in [0, 1, 2] * 50:
        best_alternative = np.delete(scores - prices, use, axis=1).max(
            axis=1, initial=0
        )
        prices[use] = max(np.sort(scores[:, use] - best_alternative)[-quota], 0)
    upper_bound = (scores - prices).max(axis=1, initial=0).sum() + quota * prices.sum()
    allocated_pdf = siting.allocate_land_uses(spark, data_dir).toPandas()
    assert allocated_pdf["square_id"].is_unique
    assert allocated_pdf["category_name"].value_counts().max() <= quota
    assert 0.99 * upper_bound <= allocated_pdf["category_score"].sum() <= upper_bound
