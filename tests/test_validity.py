"""Test geometry validation against known invalid cases and the JTS library bundled with Spark."""

import random

from hectagrid.functions.geometry import is_usable
from hectagrid.functions.wkt import to_wkt
from hectagrid.operators.validity import (
    InvalidityReason,
    validate_geometries,
    find_duplicate_geometries,
)
from hectagrid.plans import inputs
from hectagrid.study import Study
from tests.builders import (
    SRID,
    box,
    collect_by_key,
    box_ring,
    layer,
    line,
    points,
    polygon,
    polygons,
    random_shape,
    ring,
    table,
)

SHELL = box_ring(0, 0, 10, 10)
CASES = [
    (box(0, 0, 1, 1), None),
    (points((1, 1), (1, 1)), None),
    (line((0, 0), (2, 2), (2, 0), (0, 2)), None),
    (polygon(ring((0, 0), (0, 0), (4, 0), (4, 4))), None),
    (polygon(SHELL, ring((0, 5), (3, 3), (3, 7))), None),
    (polygon(SHELL, ring((0, 5), (3, 1), (3, 3)), ring((0, 5), (3, 7), (3, 9))), None),
    (polygons([SHELL, box_ring(2, 2, 8, 8)], [box_ring(4, 4, 6, 6)]), None),
    (polygons([SHELL], [box_ring(10, 10, 12, 12)]), None),
    (line((1, 1), (1, 1)), InvalidityReason.NO_LENGTH),
    (polygon(ring((0, 0), (1, 1), (1, 1))), InvalidityReason.FEW_VERTICES),
    (polygon(ring((0, 0), (4, 4), (4, 0), (0, 4))), InvalidityReason.SELF_CONTACT),
    (polygon(ring((0, 0), (2, 2), (4, 4))), InvalidityReason.SELF_CONTACT),
    (
        polygon(ring((0, 0), (4, 0), (4, 4), (2, 0), (0, 4))),
        InvalidityReason.SELF_CONTACT,
    ),
    (polygon(SHELL, box_ring(8, 8, 12, 12)), InvalidityReason.RINGS_CROSS),
    (polygons([SHELL], [box_ring(10, 2, 12, 4)]), InvalidityReason.SHARED_SIDE),
    (polygons([SHELL], [box_ring(2, 2, 4, 4)]), InvalidityReason.OVERLAP),
    (polygon(SHELL, box_ring(20, 20, 22, 22)), InvalidityReason.STRAY_HOLE),
    (
        polygon(SHELL, box_ring(2, 2, 8, 8), box_ring(4, 4, 6, 6)),
        InvalidityReason.STRAY_HOLE,
    ),
    (
        polygon(SHELL, ring((10, 2), (12, 4), (10, 6), (8, 4))),
        InvalidityReason.STRAY_HOLE,
    ),
    (
        polygon(SHELL, ring((0, 5), (5, 4), (10, 5), (5, 6))),
        InvalidityReason.SPLIT_INTERIOR,
    ),
    (
        polygon(SHELL, ring((0, 5), (5, 5), (2, 7)), ring((5, 5), (10, 5), (7, 7))),
        InvalidityReason.SPLIT_INTERIOR,
    ),
]


def get_jts_validity(features_df) -> dict:
    reader = features_df.sparkSession._jvm.org.locationtech.jts.io.WKTReader()
    wkt_df = features_df.filter(is_usable(SRID)).selectExpr(
        "layer_name", "fid", f"{to_wkt()} AS wkt"
    )
    return {
        (row.layer_name, row.fid): reader.read(row.wkt).isValid()
        for row in wkt_df.collect()
    }


def test_reports_expected_invalidity_reasons(spark):
    features_df = table(
        spark, "layer_features", layer("a", *(geometry for geometry, _ in CASES), None)
    )
    expected = {
        fid: (not reason, reason and reason.value)
        for fid, (_, reason) in enumerate(CASES, 1)
    }
    assert (
        collect_by_key(validate_geometries(features_df, SRID), "fid", "is_valid reason")
        == expected
    )


def test_random_geometry_validity_matches_jts(spark):
    rng = random.Random(1)

    def random_triangle() -> list[tuple]:
        x, y = rng.randint(0, 2), rng.randint(0, 2)
        return ring(
            *rng.sample([(x + i, y + j) for i in range(3) for j in range(3)], 3)
        )

    geometries = [random_shape(rng, "Polygon", reach=4) for _ in range(400)]
    geometries += [
        polygon(box_ring(0, 0, 4, 4), random_triangle(), random_triangle())
        for _ in range(800)
    ]
    geometries += [
        polygon(
            box_ring(-1, -1, 5, 5),
            random_triangle(),
            random_triangle(),
            random_triangle(),
        )
        for _ in range(800)
    ]
    geometries += [
        polygons([random_triangle()], [random_triangle()]) for _ in range(400)
    ]
    features_df = table(spark, "layer_features", layer("a", *geometries))
    validity = collect_by_key(
        validate_geometries(features_df, SRID), "layer_name fid", "is_valid"
    )
    assert validity == get_jts_validity(features_df)
    assert 200 < sum(validity.values()) < len(geometries) - 200


def test_invalid_sample_features_are_written_to_report(spark, data_dir, workspace):
    study = Study(spark, data_dir)
    validity = collect_by_key(
        inputs.audit_layers(study, workspace), "layer_name fid", "is_valid"
    )
    assert validity == get_jts_validity(study.features)
    report = collect_by_key(
        workspace.read(inputs.INVALID_GEOMETRIES_REPORT),
        "layer_name fid",
        "geom reason",
    )
    assert report.keys() == {key for key, is_valid in validity.items() if not is_valid}
    assert all(geom and reason for geom, reason in report.values())


def test_duplicate_detection_ignores_orientation_and_order(spark):
    square = box_ring(0, 0, 4, 4)
    rectangle = box_ring(6, 0, 8, 4)
    geometries = [
        polygons([square], [rectangle]),
        polygons([rectangle[::-1]], [ring((4, 4), (0, 4), (0, 0), (0, 0), (4, 0))]),
        polygon(square),
        line(*square),
        polygon(ring((0, 0), (4, 4), (4, 0), (0, 4))),
        points((1, 1)),
        points((1, 1), (1, 1)),
        line((1, 1), (1, 1)),
    ]
    features_df = table(
        spark, "layer_features", layer("a", *geometries) + layer("b", geometries[0])
    )
    duplicates = collect_by_key(
        find_duplicate_geometries(features_df, SRID),
        "layer_name fid",
        "keep_fid copies",
    )
    assert duplicates == {("a", 2): (1, 2), ("a", 7): (6, 2)}
