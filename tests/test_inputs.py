"""Test grid loading, text file ingestion and write/read round trips."""

import random
from dataclasses import replace

import pytest

from hectagrid.execution import create_local_df
from hectagrid.functions.common import is_in
from hectagrid.functions.wkt import parse_wkt, to_wkt
from hectagrid.operators.grid import get_valid_cells
from hectagrid.operators.layers import with_feature_ids
from hectagrid.plans import inputs, publishing
from hectagrid.sources.delimited import read_delimited, write_delimited
from hectagrid.sources.files import to_folder_name, folder_name_expr
from hectagrid.study import Study
from tests.builders import (
    LATTICE,
    SRID,
    box,
    collect_by_key,
    box_ring,
    make_grid_rows,
    layer,
    line,
    make_study,
    points,
    polygon,
    random_shape,
    ring,
    table,
)

# Synthetic test data: names that break naive quoting, path handling and SQL escaping.
EDGE_CASE_NAMES = [
    "plain",
    "Plain ",
    "",
    "..",
    "a/b=c%20",
    "grøfter 🌲",
    "it's ${x} \\",
    '"quoted", \\"',
    "#line\r\nbreaks\r and\n\x00",
    "long" * 100,
]

# Synthetic test data: deliberately malformed well-known text (WKT).
MALFORMED_WKT = [
    "POINT (1 2",
    "POINT (1 2) trailing",
    "POINT (1 2)\u2028",
    "POINT (1,5 2,5)",
    "POINT (1 2, 3 4)",
    "POINT (1e999 2)",
    "POINT (NaN 2)",
    "POINT (1-2)",
    "POINT Z (1 2 3)",
    "POıNT (1 2)",
    "POLYGON EMPTY",
    "MULTIPOINT ((1 2, 3 4))",
    "MULTI POINT (1 2)",
    "LINESTRING (1 2)",
    "POLYGON ((0 0, 1 0, 1 1, 0 1))",
    "POLYGON ((0 0, 1 1, 0 0))",
    "MULTIPOLYGON ((0 0, 1 0, 1 1, 0 0))",
    "GEOMETRYCOLLECTION (POINT (1 2))",
    " ",
]


def test_load_grid_validates_and_quarantines_rows(spark, workspace):
    rows = [
        (box(-100, 0, -62.5, 100), "a", "ok"),
        (box(0, 0, 100, 100), "a", "repeated_id"),
        (box(0, 0, 100, 100), None, "no_id"),
        (None, "b", "no_geometry"),
        (box(0, 0, 100, 100) | {"srid": 0}, "b", "wrong_srid"),
        (polygon(ring((0, 0), (100, 100), (100, 0), (0, 100))), "b", "not_rectangle"),
        (polygon(ring((0, 0), (100, 0), (0, 100))), "b", "not_rectangle"),
        (line(*box_ring(0, 0, 100, 100)), "b", "not_rectangle"),
        (box(0, 0, 0, 100), "b", "not_rectangle"),
        (polygon(ring((100, 200), (100, 100), (0, 100), (0, 200))), "b", "ok"),
    ]
    study = make_study(
        spark, square_grid=[(fid, *row[:2]) for fid, row in enumerate(rows)]
    )
    validated_df = inputs.load_grid(study, workspace)
    assert collect_by_key(validated_df, "fid", "status") == {
        fid: row[2] for fid, row in enumerate(rows)
    }
    cells = collect_by_key(
        workspace.read(inputs.CELLS_TABLE), "square_id", "grid_col grid_row"
    )
    assert cells == {"a": (-1, 0), "b": (0, 1)}
    assert workspace.read(inputs.GRID_QUARANTINE_TABLE).count() == 8


def test_load_grid_rejects_invalid_schema(spark, workspace):
    invalid_df = create_local_df(spark, [], "fid string, square_id string")
    study = Study(spark, tables={"square_grid": invalid_df})
    with pytest.raises(
        ValueError, match="fid must be bigint but is string; geom .* missing"
    ):
        inputs.load_grid(study, workspace)


def test_generated_grid_is_valid_grid_input(spark, workspace):
    lattice = replace(LATTICE, size=250)
    features_df = table(
        spark, "layer_features", layer("a", points((-1, 0), (250, 249)), None)
    )
    inputs.make_grid(
        Study(spark, tables={"layer_features": features_df}, lattice=lattice), workspace
    )
    cells_df = get_valid_cells(workspace.read(inputs.GENERATED_GRID_TABLE), lattice)
    assert collect_by_key(cells_df, "fid", "square_id") == {
        1: "-1_0",
        2: "0_0",
        3: "1_0",
    }


def test_wkt_round_trip(spark):
    rng = random.Random(1)
    shapes = [
        random_shape(rng, kind, 1e7 / 3)
        for kind in ("Point", "LineString", "Polygon") * 8
    ]
    shapes.append(line(*((i, i % 7) for i in range(30_000))))
    features_df = table(spark, "layer_features", layer("a", *shapes))
    wkt_df = features_df.selectExpr("geom", f"{to_wkt()} AS wkt")
    assert wkt_df.filter(f"geom = {parse_wkt('wkt', SRID)}").count() == len(shapes)


def test_parse_wkt_accepts_format_variants_and_rejects_malformed_input(spark):
    valid_wkt = [
        " multiPOINT(\n+1. .2e1 ,\t(3 4)\f)\v",
        "Polygon((0 0,1 0,1 1,-0 0.0))",
    ]
    wkt_df = create_local_df(spark, zip(valid_wkt + MALFORMED_WKT), "wkt string")
    parsed = collect_by_key(
        wkt_df.selectExpr("wkt", f"{parse_wkt('wkt', SRID)} AS geom"), "wkt", "geom"
    )
    assert [text for text, geom in parsed.items() if geom] == valid_wkt
    assert parsed[valid_wkt[0]].components == [[[(1, 2)]], [[(3, 4)]]]


def test_file_ingestion_is_idempotent(spark, workspace):
    # Synthetic test data: valid and deliberately invalid records.
    records = [
        (f" {name}", "25832", "POINT (1 2)", " 1e1 ") for name in ("a/b", "søer")
    ]
    records += [
        (" ", "x", "x", "x"),
        ("a", None, "x", "x"),
        ("a", "25832", '"cut,\n', "x"),
    ]
    records += [("a", "25832", "POINT (1 2)", "3,5")]
    rows = [("f.csv", line_no, *record) for line_no, record in enumerate(records)]
    for batch in (rows[2:], rows + rows):
        files = write_delimited(
            table(spark, "layer_uploads", batch), workspace, "files"
        )
        ingested_df = inputs.ingest_files(workspace, files, SRID)
    statuses = ["ok", "ok", "bad_layer", "bad_srid", "bad_geometry", "bad_score"]
    assert collect_by_key(ingested_df, "line_no", "status") == dict(enumerate(statuses))
    assert collect_by_key(
        workspace.read(inputs.INGESTED_LAYERS_TABLE), "layer_name", "score"
    ) == {"a/b": 10, "søer": 10}
    assert (
        collect_by_key(
            workspace.read(inputs.RECORD_QUARANTINE_TABLE), "line_no", "wkt"
        )[4]
        == '"cut,\n'
    )


def test_delimited_file_round_trip_preserves_fields(spark, workspace):
    rows = [(i, name) for i, name in enumerate([*filter(None, EDGE_CASE_NAMES), None])]
    files = write_delimited(
        create_local_df(spark, rows, "i int, name string"), workspace, "files"
    )
    actual_df = read_delimited(spark, files, "i int, name string")
    assert collect_by_key(actual_df, "i", "name") == dict(rows)


def test_export_preserves_names_and_reports_unmatched_squares(spark, workspace):
    study = make_study(
        spark,
        square_grid=make_grid_rows(dict.fromkeys(EDGE_CASE_NAMES, (0, 0, 100, 100))),
    )
    scores = [(name, 1 / 3) for name in [*EDGE_CASE_NAMES, "no_cell"]]
    schema = "square_id string, total_score double"
    publishing.export_scores(
        study, workspace, create_local_df(spark, [("plain", 5.0)], schema)
    )
    exported_df = publishing.export_scores(
        study, workspace, create_local_df(spark, scores, schema)
    )
    assert collect_by_key(exported_df, "square_id", "total_score") == dict(scores[:-1])
    assert (
        workspace.read(publishing.UNMATCHED_SQUARES_REPORT).first().square_id
        == "no_cell"
    )


def test_edge_case_names_are_safe_in_paths_and_filters(spark, workspace):
    names_df = create_local_df(spark, zip([*EDGE_CASE_NAMES, "other"]), "name string")
    filtered_df = names_df.filter(is_in("name", EDGE_CASE_NAMES))
    folders_df = filtered_df.selectExpr("name", f"{folder_name_expr('name')} AS folder")
    folders = collect_by_key(folders_df, "name", "folder")
    assert folders == {name: to_folder_name(name) for name in EDGE_CASE_NAMES}
    assert len(set(folders.values())) == len(EDGE_CASE_NAMES)
    for name in ("", "..", "a/../.."):
        with pytest.raises(ValueError, match="not the name of a table"):
            workspace.replace(name, names_df)


def test_feature_ids_are_consecutive_deterministic_and_never_overwritten(spark):
    df = spark.range(500).selectExpr(
        "string(id) AS label", "if(id < 490, 'a', 'b') AS part"
    )
    baseline, repartitioned = (
        collect_by_key(with_feature_ids(input_df, by=["part"]), "part fid", "label")
        for input_df in (df, df.repartition(5))
    )
    assert baseline == repartitioned
    assert baseline.keys() == {
        (p, i + 1) for p, size in (("a", 490), ("b", 10)) for i in range(size)
    }
    assert with_feature_ids(df, "LABEL") is df


def test_malformed_records_are_quarantined_and_can_be_corrected(workspace, tmp_path):
    # Synthetic test data: a valid record, a decimal comma, a truncated record, an invalid line number.
    malformed_records = [
        "f,2,a,25832,POINT (1 2),3,5",
        "f,3,a",
        "f,x,a,25832,POINT (1 2),1",
    ]
    lines = [
        "file_name,line_no,layer_name,srid,wkt,score",
        "f,1,a,25832,POINT (1 2),3",
        *malformed_records,
    ]
    csv_path = tmp_path / "delivery.csv"
    for corrections in ([], ["f,2,a,25832,POINT (1 2),3.5"]):
        csv_path.write_text("\n".join(lines + corrections) + "\n")
        inputs.ingest_files(workspace, str(csv_path), SRID)
    assert collect_by_key(
        workspace.read(inputs.INGESTED_LAYERS_TABLE), "line_no", "score"
    ) == {1: 3, 2: 3.5}
    quarantined = collect_by_key(
        workspace.read(inputs.RECORD_QUARANTINE_TABLE), "malformed_record", "reason"
    )
    assert quarantined == dict.fromkeys(malformed_records, "malformed")
