"""Profile and prepare input layers independently of any grid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from hectagrid.execution import repartition_if_few_files
from hectagrid.functions.common import Sql, named, evaluate_once, total
from hectagrid.functions.edges import signed_ring_area
from hectagrid.functions.geometry import (
    Box,
    bounds,
    dimension,
    is_non_empty,
    is_polygon,
    is_usable,
    unusable_reason,
    vertex_count,
    vertices,
)
from hectagrid.operators.ranking import with_rank
from hectagrid.operators.shapes import (
    FEATURE_KEY,
    build_outlines,
    select_usable_features,
    with_area,
)


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has a column with this name, ignoring case."""
    return name.lower() in (column.lower() for column in df.columns)


def with_feature_ids(
    df: DataFrame,
    id_column: str = "fid",
    *,
    by: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each ``by`` group from 1, unless the id column already exists.

    Rows are sorted by ``order`` and then by a content hash, so the ids do not depend on how the
    data is stored.
    """
    if has_column(df, id_column):
        return df
    hashed = df.selectExpr(*by, *order, "xxhash64(*) AS _digest", "struct(*) AS _row")
    ranked = with_rank(hashed, [*order, "_digest"], by)
    return ranked.select("_row.*", col("place").alias(id_column))


def to_layers(
    df: DataFrame, id_column: str = "fid", geometry_column: str = "geom"
) -> DataFrame:
    """Convert a DataFrame with ``layer_name`` and a geometry column to the input layer schema."""
    score = col("score") if has_column(df, "score") else lit(None)
    return with_feature_ids(df, id_column, by=["layer_name"]).select(
        "layer_name",
        col(id_column).cast("bigint").alias("fid"),
        col(geometry_column).alias("geom"),
        score.cast("double").alias("score"),
    )


def to_layer(
    df: DataFrame, name: str, id_column: str = "fid", geometry_column: str = "geom"
) -> DataFrame:
    """Apply :func:`to_layers` to a DataFrame that holds a single layer."""
    return to_layers(df.withColumn("layer_name", lit(name)), id_column, geometry_column)


def find_unusable_features(features: DataFrame, srid: int) -> DataFrame:
    """Return the features that cannot be overlaid on the grid, each with its ``reason``."""
    return features.withColumn("reason", expr(unusable_reason(srid))).filter(
        "reason IS NOT NULL"
    )


def classify_layers(features: DataFrame, srid: int) -> DataFrame:
    """Flag whether each layer has usable polygons (``has_polygons``) and scores (``is_scored``)."""
    return features.groupBy("layer_name").agg(
        *named(
            has_polygons=f"bool_or({is_usable(srid)} AND {is_polygon()})",
            is_scored="count(score) > 0",
        )
    )


def compute_layer_totals(features: DataFrame, srid: int) -> DataFrame:
    """Compute :func:`classify_layers` flags, counts, repaired ``total_area`` and ``share_base``.

    Overlaps are counted once per feature, and area outside the grid is included. Layers of points
    and lines have no area, so they use 1 as the denominator for shares.
    """
    return aggregate_outline_totals(
        build_layer_outlines(features, srid, chosen="false")
    )


def build_layer_outlines(features: DataFrame, srid: int, chosen: Sql) -> DataFrame:
    """Return each feature's repaired ``area``, plus ``edges`` if it is usable and ``chosen``."""
    is_usable_polygon, is_chosen = (
        f"({is_usable(srid)} AND ({predicate}))" for predicate in (is_polygon(), chosen)
    )
    shapes = repartition_if_few_files(features, *FEATURE_KEY).selectExpr(
        *FEATURE_KEY,
        "score",
        f"{is_usable(srid)} AS is_usable",
        f"{is_usable_polygon} AS is_polygon",
        f"{is_chosen} AS is_chosen",
        f"if({is_usable_polygon} OR {is_chosen}, geom, NULL) AS geom",
    )
    return with_area(build_outlines(shapes)).withColumn(
        "edges", expr("if(is_chosen, edges, NULL)")
    )


def aggregate_outline_totals(outlines: DataFrame) -> DataFrame:
    """Aggregate :func:`build_layer_outlines` output into the :func:`compute_layer_totals` result."""
    return (
        outlines.groupBy("layer_name")
        .agg(
            *named(
                features="count(*)",
                usable_features="count_if(is_usable)",
                has_polygons="bool_or(is_polygon)",
                is_scored="count(score) > 0",
                total_area=total("area"),
            )
        )
        .selectExpr(
            "*",
            "if(usable_features > 0 AND NOT has_polygons, 1D, total_area) share_base",
        )
    )


def compute_feature_areas(features: DataFrame, srid: int) -> DataFrame:
    """Compute each usable feature's repaired ``area`` and ``drawn_area`` (shells minus holes)."""
    ring_areas = f"""flatten(transform(geom.components, component -> transform(component,
        (ring, i) -> if(i = 0, 1, -1) * abs({signed_ring_area("ring")}))))"""
    drawn_area = f"if({is_polygon()}, aggregate({ring_areas}, 0D, (area, ring) -> area + ring), 0D)"
    return with_area(
        build_outlines(
            select_usable_features(
                features, srid, *FEATURE_KEY, f"{drawn_area} AS drawn_area"
            )
        )
    )


def with_geometry_summary(features: DataFrame) -> DataFrame:
    """Add ``kind``, ``srid``, the number of ``vertices`` and the bounds of each geometry."""
    return features.selectExpr(
        "*",
        "geom.kind AS kind",
        "geom.srid AS srid",
        f"{vertex_count()} AS vertices",
        *bounds(vertices()).columns(),
    )


def profile_layers(features: DataFrame, srid: int) -> DataFrame:
    """Profile each layer's missing geometries, SRIDs, types, max vertex count and usable extent."""
    feature_stats = features.selectExpr(
        "layer_name",
        "geom IS NULL AS is_null",
        f"if({is_non_empty()}, geom, NULL) AS geom",
        evaluate_once(points=f"if({is_usable(srid)}, {vertices()}, NULL)"),
    ).selectExpr("*", *bounds("points").columns())
    return feature_stats.groupBy("layer_name").agg(
        *named(
            features="count(*)",
            null_geoms="count_if(is_null)",
            empty_geoms="count_if(geom IS NULL AND NOT is_null)",
            srids="nullif(array_join(sort_array(collect_set(geom.srid)), ','), '')",
            kinds="nullif(array_join(sort_array(collect_set(geom.kind)), ','), '')",
            dimension=f"max({dimension()})",
            max_vertices=f"max({vertex_count()})",
            **Box.named().extent._asdict(),
        )
    )
