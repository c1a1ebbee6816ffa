"""Validate the scoring model and delivered pieces, since Parquet enforces no constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from hectagrid.execution import materialize
from hectagrid.functions.common import Sql, double, named
from hectagrid.functions.geometry import Box
from hectagrid.model import Model
from hectagrid.operators.joins import lookup_join
from hectagrid.operators.rules import BUILT_IN, RuleKinds

AREA_TOLERANCE = 0.001


def get_known_layers(features: DataFrame, pieces: DataFrame) -> DataFrame:
    """Return the distinct ``layer_name`` values of all input and delivered layers."""
    return features.select("layer_name").union(pieces.select("origin_layer")).distinct()


def find_model_errors(
    model: Model, layers: DataFrame, kinds: RuleKinds = BUILT_IN
) -> DataFrame:
    """Return ``table_name``, ``row_id`` and ``problem`` for each error; empty for a valid model."""
    layers = materialize(layers)
    error_dfs = [
        _find_category_errors(model),
        _find_definition_errors(model, layers),
        _find_rule_errors(model, layers, kinds),
    ]
    return reduce(DataFrame.union, error_dfs).distinct()


def _with_exists_flag(
    rows: DataFrame, column: str, values: DataFrame, flag: str
) -> DataFrame:
    """Add a flag indicating whether a column's value exists in a single-column DataFrame."""
    return rows.withColumn(flag, coalesce(col(column).isin(values), lit(False)))


def _to_error_rows(rows: DataFrame, table: str, **checks: Sql) -> DataFrame:
    error_exprs = ", ".join(
        f"if({condition}, '{error_code}', NULL)"
        for error_code, condition in checks.items()
    )
    return rows.selectExpr(
        f"'{table}' AS table_name",
        "id AS row_id",
        f"explode(array({error_exprs})) AS problem",
    ).filter("problem IS NOT NULL")


def _find_category_errors(model: Model) -> DataFrame:
    rows = model.category_rows.selectExpr(
        "id", "min(id) OVER (PARTITION BY category_name) AS first_id"
    ).transform(
        _with_exists_flag, "id", model.definitions.select("category_id"), "has_layers"
    )
    return _to_error_rows(
        rows, "categories", repeated_name="id > first_id", no_layers="NOT has_layers"
    )


def _find_definition_errors(model: Model, layers: DataFrame) -> DataFrame:
    first_id = "min(id) OVER (PARTITION BY category_id, layer_name) AS first_id"
    rows = (
        model.definitions.selectExpr("*", first_id)
        .transform(
            _with_exists_flag,
            "category_id",
            model.category_rows.select("id"),
            "has_category",
        )
        .transform(_with_exists_flag, "layer_name", layers, "has_layer")
    )
    return _to_error_rows(
        rows,
        "category_definition",
        unknown_category="NOT has_category",
        unknown_layer="NOT has_layer",
        repeated_membership="id > first_id",
    )


def _find_rule_errors(model: Model, layers: DataFrame, kinds: RuleKinds) -> DataFrame:
    second_layer_rules = [
        name for name, kind in kinds.items() if kind.reads_second_layer
    ]
    definition_ids = model.definitions.select("id")
    rows = (
        model.definition_rules.selectExpr(
            "*", "count(*) OVER (PARTITION BY id) AS uses"
        )
        .join(
            model.rule_kinds.selectExpr("id AS rules_id", "rule_name"),
            "rules_id",
            "left",
        )
        .transform(
            _with_exists_flag,
            "category_definition_id",
            definition_ids,
            "has_definition",
        )
        .transform(_with_exists_flag, "rule_argument2", layers, "has_second_layer")
        .withColumn("is_known", col("rule_name").isin(list(kinds)))
        .withColumn("reads_second_layer", col("rule_name").isin(second_layer_rules))
    )
    return _to_error_rows(
        rows,
        "category_definition_rules",
        repeated_id="uses > 1",
        unknown_definition="NOT has_definition",
        unknown_rule="rule_name IS NULL",
        no_built_in_rule="NOT is_known",
        null_weight="rule_argument1 IS NULL",
        unknown_second_layer="reads_second_layer AND NOT has_second_layer",
    )


def validate_pieces(pieces: DataFrame, cells: DataFrame) -> DataFrame:
    """Add a ``status`` to each delivered piece: 'ok' or its first validation error."""
    key = ["origin_layer", "origin_featureid", "square_id"]
    duplicates = (
        pieces.groupBy(key)
        .agg(*named(first_id="min(id)", uses="count(*)"))
        .filter("uses > 1")
    )
    cell_areas = cells.selectExpr("square_id", f"{Box.named().area} AS cell_area")
    return lookup_join(
        lookup_join(pieces, duplicates, key), cell_areas, "square_id"
    ).selectExpr(
        *pieces.columns,
        f"""CASE WHEN id > first_id THEN 'repeated'
                 WHEN cell_area IS NULL THEN 'unknown_square'
                 WHEN area_overlap IS NULL THEN 'no_area'
                 WHEN area_overlap - cell_area > {double(AREA_TOLERANCE)} THEN 'oversized'
                 ELSE 'ok' END AS status""",
    )
