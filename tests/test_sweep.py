"""Test that sweep-line polygon repair yields the correct area for arbitrary rings."""

import math

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hectagrid.functions import sweep
from tests import exact
from tests.builders import Y0, box, make_geometry, polygon, ring

COMPONENTS_TYPE = pa.list_(
    pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))
)

coordinates = st.one_of(
    st.integers(0, 6), st.integers(0, 600).map(lambda value: value / 100)
)
vertex_lists = st.lists(st.tuples(coordinates, coordinates), min_size=3, max_size=6)
rings = vertex_lists.map(lambda vertices: ring(*vertices))
shapes = st.lists(st.lists(rings, min_size=1, max_size=2), min_size=1, max_size=2).map(
    lambda components: make_geometry("Polygon", components)
)


def compute_sweep_areas(batch: list[dict | None]) -> list[float]:
    def signed_area(edge: dict) -> float:
        slope = (edge["y1"] - edge["y0"]) / (edge["x1"] - edge["x0"])
        mid_height = (
            edge["y0"]
            - Y0
            + (edge["start"] - edge["x0"] + (edge["stop"] - edge["x0"])) / 2 * slope
        )
        return edge["side"] * (edge["stop"] - edge["start"]) * mid_height

    components = pa.array(
        [shape and shape["components"] for shape in batch], COMPONENTS_TYPE
    )
    outlines = sweep.repaired_outline.func(components).to_pylist()
    return [
        sum(signed_area(edge) for edge in outline if edge["side"])
        for outline in outlines
    ]


def exact_area(shape: dict | None) -> float:
    return (
        float(sum(map(exact.area, exact.decompose_into_trapezoids(shape))))
        if shape
        else 0.0
    )


@settings(max_examples=80, deadline=None, derandomize=True)
@given(st.lists(st.one_of(st.none(), shapes), max_size=3))
def test_areas_match_exact_arithmetic(batch):
    assert compute_sweep_areas(batch) == pytest.approx(
        list(map(exact_area, batch)), abs=1e-8
    )


def test_memory_limit_does_not_change_the_result(monkeypatch):
    angles = [2 * math.pi * 5 * i / 13 for i in range(13)]
    star = polygon(
        ring(*((100 * math.cos(angle), 100 * math.sin(angle)) for angle in angles))
    )
    monkeypatch.setattr(sweep, "STRETCHES_AT_A_TIME", 7)
    assert compute_sweep_areas([star]) == pytest.approx([exact_area(star)])


def test_collinear_edges_are_not_treated_as_crossing():
    triangles = [
        [ring((3 * i, i), (90 + 3 * i, 30 + i), (40.1 + i, 70))] for i in range(12)
    ]
    shape = make_geometry("Polygon", triangles)
    assert compute_sweep_areas([shape]) == pytest.approx([exact_area(shape)])


def test_unclosed_ring_does_not_affect_other_geometries_in_batch():
    unclosed = polygon([(0, 0), (10, 0), (10, 10)])
    assert compute_sweep_areas([unclosed, box(0, 0, 2, 3)]) == pytest.approx([50, 6])
