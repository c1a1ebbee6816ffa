"""Builders for small test studies. Coordinates are metres from the default lattice origin."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hectagrid.execution import create_local_df
from hectagrid.lattice import Lattice
from hectagrid.sources.schemas import INPUT_SCHEMAS
from hectagrid.study import Study

LATTICE = Lattice()
X0 = LATTICE.origin_x
Y0 = LATTICE.origin_y
SRID = LATTICE.srid


def make_geometry(kind: str, components: Iterable, srid: int = SRID) -> dict:
    translated = [
        [[{"x": X0 + x, "y": Y0 + y} for x, y in r] for r in rings]
        for rings in components
    ]
    return {
        "kind": kind if len(translated) < 2 else f"Multi{kind}",
        "srid": srid,
        "components": translated,
    }


def points(*coords: tuple) -> dict:
    return make_geometry("Point", [[[coord]] for coord in coords])


def line(*coords: tuple) -> dict:
    return make_geometry("LineString", [[coords]])


def ring(*coords: tuple) -> list[tuple]:
    return [*coords, coords[0]]


def box_ring(xmin: float, ymin: float, xmax: float, ymax: float) -> list[tuple]:
    return ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def polygon(*rings: list[tuple]) -> dict:
    return make_geometry("Polygon", [rings])


def polygons(*components: list[list[tuple]]) -> dict:
    return make_geometry("Polygon", components)


def box(*bounds: float) -> dict:
    return polygon(box_ring(*bounds))


def random_shape(
    rng: random.Random, kind: str, step: float = 25, reach: int = 8
) -> dict:
    """Generate a geometry on a coarse grid, so self-intersections and corner hits are common."""
    x_offset = rng.randint(-2, 8)
    y_offset = rng.randint(-2, 8)

    def random_coords(min_count: int, max_count: int) -> list[tuple]:
        return [
            (
                step * (x_offset + rng.randint(0, reach)),
                step * (y_offset + rng.randint(0, reach)),
            )
            for _ in range(rng.randint(min_count, max_count))
        ]

    def random_component() -> list[list[tuple]]:
        if kind == "Polygon":
            return [ring(*random_coords(3, 5)) for _ in range(rng.choice([1, 1, 2]))]
        return [random_coords(1, 1) if kind == "Point" else random_coords(2, 4)]

    return make_geometry(
        kind, [random_component() for _ in range(rng.choice([1, 1, 2]))]
    )


def layer(
    name: str, *shapes: dict | None, scores: Iterable[float | None] = ()
) -> list[tuple]:
    """Build ``layer_features`` rows with fids starting at 1."""
    score_by_fid = dict(enumerate(scores, 1))
    return [
        (fid, name, shape, score_by_fid.get(fid), None, None)
        for fid, shape in enumerate(shapes, 1)
    ]


def make_square_bounds(columns: int = 3, rows: int = 3) -> dict[str, tuple]:
    return {
        f"{c}_{r}": (100 * c, 100 * r, 100 * c + 100, 100 * r + 100)
        for c in range(columns)
        for r in range(rows)
    }


def make_grid_rows(cells: dict[str, tuple]) -> list[tuple]:
    return [
        (fid, box(*bounds), name) for fid, (name, bounds) in enumerate(cells.items(), 1)
    ]


def pieces(*rows: tuple) -> list[tuple]:
    """Build ``gridded_pieces`` rows from (layer, square, area, score), one feature per row."""
    return [
        (i, square, name, i, area, score)
        for i, (name, square, area, score) in enumerate(rows)
    ]


def make_edit(
    edit_id: int,
    name: str,
    fid: int,
    kind: str,
    shape: dict | None,
    hour: float,
    **options: float,
) -> tuple:
    """Build a ``feature_edits`` row dated ``hour`` hours into 2024, arriving ``delay`` hours later."""
    edited_at = datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    received_at = edited_at + timedelta(hours=options.get("delay", 0))
    return edit_id, name, fid, kind, shape, options.get("score"), edited_at, received_at


def model(
    categories: dict[str, dict[str, list[tuple]]], excluded: tuple = ("helper",)
) -> dict:
    """Build the four model tables from {category: {layer: [(kind, weight, second layer)]}}."""
    kinds = ["area", "intersect", "slope"]
    definitions, rules = [], []
    for category_id, layers in enumerate(categories.values(), 1):
        for name, layer_rules in layers.items():
            definitions.append((len(definitions) + 1, category_id, name, f"{name}_out"))
            for kind, weight, second_layer in layer_rules:
                rules.append(
                    (
                        len(rules) + 1,
                        len(definitions),
                        kinds.index(kind),
                        weight,
                        second_layer,
                    )
                )
    return {
        "categories": [
            (i, name, f"cat_{name}", name not in excluded)
            for i, name in enumerate(categories, 1)
        ],
        "category_definition": definitions,
        "category_definition_rules": rules,
        "scoring_rules": list(enumerate(kinds)),
    }


def table(spark: SparkSession, name: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, INPUT_SCHEMAS[name])


def make_study(spark: SparkSession, **rows: Iterable[tuple]) -> Study:
    """Build a study from the given rows. The grid defaults to 3x3 and other tables to empty."""
    rows.setdefault("square_grid", make_grid_rows(make_square_bounds()))
    return Study(
        spark,
        tables={name: table(spark, name, rows.get(name, [])) for name in INPUT_SCHEMAS},
    )


def write_study(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write the tables of :func:`make_study` to a folder as Parquet, and return its path."""
    rows.setdefault("square_grid", make_grid_rows(make_square_bounds()))
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [dict(zip(schema.names, row)) for row in rows.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_by_key(rows: DataFrame, key_columns: str, value_columns: str) -> dict:
    """Collect rows into a dict. Column names are space-separated; one column yields a scalar."""

    def get_values(row, columns: str):
        values = tuple(row[name] for name in columns.split())
        return values if len(values) > 1 else values[0]

    collected = rows.collect()
    values_by_key = {
        get_values(row, key_columns): get_values(row, value_columns)
        for row in collected
    }
    assert len(values_by_key) == len(collected), "keys are repeated"
    return values_by_key
