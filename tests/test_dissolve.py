"""Test that dissolving overlapping polygons does not shuffle a copy of their edges per cell."""

import pytest

from hectagrid.operators.dissolve import dissolved_cover
from tests.builders import box, collect_by_key, layer, make_study
from tests.shuffles import get_shuffles


def test_edges_are_shuffled_once_per_strip(spark):
    woods = layer("woods", box(10, 0, 50, 300), box(30, 0, 70, 300))
    study = make_study(spark, layer_features=woods)
    coverage_df = dissolved_cover(study.features, study.grid)
    assert [
        shuffle.rows
        for shuffle in get_shuffles(coverage_df)
        if shuffle.columns & {"edges", "buf"}
    ] == [2]
    expected = dict.fromkeys(["0_0", "0_1", "0_2"], pytest.approx((2, 8_000, 6_000)))
    assert (
        collect_by_key(coverage_df, "square_id", "polygons summed_area covered_area")
        == expected
    )
