"""Schema definitions for the input tables and stored results."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hectagrid.functions.geometry import GEOMETRY_TYPE

INPUT_SCHEMAS = {
    "square_grid": f"fid bigint, geom {GEOMETRY_TYPE}, square_id string",
    "layer_features": f"""
        fid bigint, layer_name string, geom {GEOMETRY_TYPE}, score double, amount double,
        note string""",
    "gridded_pieces": """
        id bigint, square_id string, origin_layer string, origin_featureid bigint,
        area_overlap double, feature_score double""",
    "feature_edits": f"""
        edit_id bigint, layer_name string, fid bigint, edit_type string, geom {GEOMETRY_TYPE},
        score double, edited_at timestamp, received_at timestamp""",
    "layer_uploads": """
        file_name string, line_no bigint, layer_name string, srid string, wkt string,
        score string""",
    "site_surveys": """
        survey_id bigint, square_id string, surveyed_at timestamp, rating double,
        suitable boolean, note string""",
    "categories": """
        id bigint, category_name string, category_output_layer_name string,
        include_in_all_categories boolean""",
    "category_definition": """
        id bigint, category_id bigint, layer_name string, output_layer_name string""",
    "category_definition_rules": """
        id bigint, category_definition_id bigint, rules_id bigint, rule_argument1 double,
        rule_argument2 string""",
    "scoring_rules": "id bigint, rule_name string",
    "geometry_columns": """
        f_table_catalog string, f_table_schema string, f_table_name string,
        f_geometry_column string, coord_dimension int, srid bigint, geometry_type string""",
    "spatial_ref_sys": """
        srid bigint, auth_name string, auth_srid int, srtext string, proj4text string""",
}

# The bounds duplicate the polygon as scalar columns to allow pushdown of bounding box filters.
_CELL_FIELDS = (
    f"xmin double, ymin double, xmax double, ymax double, geom {GEOMETRY_TYPE}"
)

LAYER_SCHEMA = f"""
    origin_layer string, origin_featureid bigint, square_id string, shared_area double,
    area_overlap double, item_percentage_overlap double, item_percentage_population double,
    complete_overlap_square double, complete_percentage_overlap_square double,
    complete_percentage_population double, feature_score double, {_CELL_FIELDS}"""

GRIDDED_SCHEMA = INPUT_SCHEMAS["gridded_pieces"]

CATEGORY_SCHEMA = f"""
    category_name string, square_id string, pieces bigint, category_area_overlap double,
    category_score double, category_avg_score double, category_item_percentage_overlap double,
    category_item_percentage_population double, summed_from string, {_CELL_FIELDS}"""


def require_columns(df: DataFrame, schema: str, table_name: str) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing or have the wrong type."""
    actual_types = {column.lower(): dtype for column, dtype in df.dtypes}
    errors = [
        f"{field.name} must be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"{table_name}: {'; '.join(errors)}")


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema, in order."""
    return StructType.fromDDL(schema).names
