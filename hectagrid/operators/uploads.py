"""Parse the raw text records of uploaded files into typed features."""

from pyspark.sql import DataFrame

from hectagrid.functions.common import evaluate_once
from hectagrid.functions.wkt import parse_number, parse_wkt, trim_to_null

RECORD_KEY = ("file_name", "line_no")
# Column holding the raw text of a record that could not be parsed into the schema's fields.
MALFORMED_RECORD = "malformed_record"


def validate_records(records: DataFrame, srid: int) -> DataFrame:
    """Assign each record a ``status``: 'ok' or its first validation error.

    Valid records get a typed ``feature`` (layer name, geometry, score); invalid records keep their
    raw fields in ``text``.
    """
    parsed = evaluate_once(
        name=trim_to_null("layer_name"),
        geom=parse_wkt("wkt", srid),
        number=parse_number(trim_to_null("score")),
    )
    status = f"""CASE WHEN {MALFORMED_RECORD} IS NOT NULL THEN 'malformed'
                      WHEN name IS NULL THEN 'bad_layer'
                      WHEN {trim_to_null("srid")} IS DISTINCT FROM '{srid:d}' THEN 'bad_srid'
                      WHEN geom IS NULL THEN 'bad_geometry'
                      WHEN number IS NULL AND {trim_to_null("score")} IS NOT NULL THEN 'bad_score'
                      ELSE 'ok' END"""
    return (
        records.selectExpr("*", parsed)
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            *RECORD_KEY,
            "status",
            "if(status = 'ok', struct(name AS layer_name, geom, number AS score), NULL) AS feature",
            f"if(status = 'ok', NULL, struct(layer_name, srid, wkt, score, {MALFORMED_RECORD})) AS text",
        )
    )
