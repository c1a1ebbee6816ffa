"""Find missing catalog entries and category memberships."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from hectagrid.execution import create_local_df
from hectagrid.functions.common import named
from hectagrid.functions.geometry import dimension, is_non_empty
from hectagrid.model import Model
from hectagrid.operators.ranking import with_rank

COMBINED_TABLE = "All_Categories"
CATALOG_KEY = ("f_table_catalog", "f_table_schema", "f_table_name", "f_geometry_column")
DEFAULT_CATALOG = "planning"
DEFAULT_SCHEMA = "main"


def build_input_entries(features: DataFrame) -> DataFrame:
    """Build an entry per non-empty layer from its most common SRID and highest dimension."""
    return (
        features.filter(is_non_empty())
        .groupBy(*named(f_table_name="layer_name", srid="bigint(geom.srid)"))
        .agg(*named(shapes="count(*)", dimension=f"max({dimension()})"))
        .groupBy("f_table_name")
        .agg(
            *named(
                srid="min(struct(-shapes, srid)).srid",
                geometry_type="array('Point', 'LineString', 'Polygon')[max(dimension)]",
            )
        )
    )


def build_output_entries(table_names: DataFrame, srid: int) -> DataFrame:
    """Build entries from a single column of table names. Outputs always contain cell polygons."""
    return table_names.toDF("f_table_name").selectExpr(
        "f_table_name", f"bigint({srid:d}) AS srid", "'POLYGON' AS geometry_type"
    )


def model_output_names(model: Model) -> DataFrame:
    """Return the names of all tables the model can produce."""
    combined = create_local_df(
        model.definitions.sparkSession, [(COMBINED_TABLE,)], "name string"
    )
    return (
        model.definitions.select("output_layer_name")
        .union(model.category_rows.select("category_output_layer_name"))
        .union(combined)
    )


def find_missing_entries(
    catalog: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    catalog_name: str = DEFAULT_CATALOG,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Return catalog rows for unregistered table names. Inputs take precedence over outputs."""
    candidates = inputs.withColumn("priority", lit(1)).unionByName(
        outputs.withColumn("priority", lit(0))
    )
    return (
        candidates.join(catalog, "f_table_name", "left_anti")
        .groupBy("f_table_name")
        .agg(
            *named(
                srid="max_by(srid, priority)",
                geometry_type="max_by(geometry_type, priority)",
            )
        )
        .withColumns(
            {
                "f_table_catalog": lit(catalog_name),
                "f_table_schema": lit(schema_name),
                "f_geometry_column": lit("geom"),
                "coord_dimension": lit(2),
            }
        )
    )


def with_authority(catalog: DataFrame, coordinate_systems: DataFrame) -> DataFrame:
    """Add each entry's coordinate system authority and definitions, or null for unknown SRIDs."""
    return catalog.join(coordinate_systems, "srid", "left")


def find_missing_memberships(
    definitions: DataFrame, category_rows: DataFrame, category: str, layers: DataFrame
) -> DataFrame:
    """Return new definition rows for the layers that are not yet in the category.

    ``layers`` has columns ``layer_name`` and ``output_layer_name``. New rows reference the
    category's lowest id and get sequential ids after the current maximum, ordered by layer name.
    """
    category_id_df = category_rows.filter(col("category_name") == category).selectExpr(
        "min(id)"
    )
    new_memberships = (
        layers.withColumn("category_id", lit(category_id_df.first()[0]).cast("bigint"))
        .filter("category_id IS NOT NULL")
        .join(definitions, ["category_id", "layer_name"], "left_anti")
    )
    max_id = definitions.selectExpr("coalesce(max(id), 0)").scalar()
    return with_rank(new_memberships, ["layer_name"]).select(
        (max_id + col("place")).alias("id"),
        "category_id",
        "layer_name",
        "output_layer_name",
    )


def with_is_new(extended: DataFrame, original: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``is_new`` to flag rows of ``extended`` whose key is not in ``original``."""
    existing_keys = original.select(*key_cols, lit(False).alias("is_new"))
    return extended.join(existing_keys, list(key_cols), "left").fillna({"is_new": True})
