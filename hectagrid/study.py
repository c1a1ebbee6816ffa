"""The inputs of one analysis: layers, grid, scoring model and field visits."""

from collections.abc import Iterable, Mapping
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from hectagrid.functions.common import is_in
from hectagrid.lattice import Lattice
from hectagrid.model import Model
from hectagrid.operators.grid import Grid, get_valid_cells
from hectagrid.operators.layers import to_layers
from hectagrid.session import SKEW_DEFAULTS, set_defaults
from hectagrid.sources import schemas

MODEL_TABLES = (
    "categories",
    "category_definition",
    "category_definition_rules",
    "scoring_rules",
)


class Study:
    """Input tables, read from ``<folder>/<name>.parquet`` unless provided in ``tables``.

    ``tables`` accepts any DataFrame with the declared columns, so inputs can also come from a
    metastore, a database or another job. Creating a study enables skew join optimisation on the
    session unless it was explicitly disabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        tables: Mapping[str, DataFrame] | None = None,
        lattice: Lattice = Lattice(),
    ) -> None:
        set_defaults(spark, SKEW_DEFAULTS)
        self.spark = spark
        self.folder = folder
        self.lattice = lattice
        self._tables = dict(tables or {})

    def table(self, name: str, *, declared: bool = True) -> DataFrame:
        """Return an input table. Files use the declared schema unless ``declared`` is False."""
        if name in self._tables:
            return self._tables[name]
        if self.folder is None:
            raise ValueError(f"the study has no table {name!r}")
        reader = (
            self.spark.read.schema(schemas.INPUT_SCHEMAS[name])
            if declared
            else self.spark.read
        )
        return reader.parquet(f"{self.folder}/{name}.parquet")

    def with_tables(self, **tables: DataFrame) -> Self:
        """Return a copy with tables replaced, reusing the cached grid and model if unaffected."""
        all_tables = self._tables | tables
        study = type(self)(
            self.spark, self.folder, tables=all_tables, lattice=self.lattice
        )
        if "grid" in vars(self) and "square_grid" not in tables:
            study.grid = self.grid
        if "model" in vars(self) and tables.keys().isdisjoint(MODEL_TABLES):
            study.model = self.model
        return study

    def with_feature_columns(self, id_column: str, geometry_column: str) -> Self:
        """Return a study that reads feature ids and geometries from the given columns."""
        if (id_column, geometry_column) == ("fid", "geom"):
            return self
        raw_df = self.table("layer_features", declared=False)
        return self.with_tables(
            layer_features=to_layers(raw_df, id_column, geometry_column)
        )

    @cached_property
    def features(self) -> DataFrame:
        """The features of all input layers, in one table."""
        return self.table("layer_features")

    @cached_property
    def pieces(self) -> DataFrame:
        """The pieces of all pre-gridded layers (already split by grid cell), in one table."""
        return self.table("gridded_pieces")

    @cached_property
    def edits(self) -> DataFrame:
        """The change feed of the input layers."""
        return self.table("feature_edits")

    @cached_property
    def visits(self) -> DataFrame:
        """Field visits, with duplicate submissions removed."""
        columns = ["survey_id", "square_id", "surveyed_at", "rating", "suitable"]
        return self.table("site_surveys").select(columns).distinct()

    @cached_property
    def grid(self) -> Grid:
        """The valid cells of the input grid."""
        return Grid(
            get_valid_cells(self.table("square_grid"), self.lattice), self.lattice
        )

    @cached_property
    def model(self) -> Model:
        """The scoring model."""
        return Model(*map(self.table, MODEL_TABLES))

    def features_of(self, layers: Iterable[str]) -> DataFrame:
        """Return the features of the given input layers."""
        return self.features.filter(is_in("layer_name", layers))

    def pieces_of(self, layers: Iterable[str]) -> DataFrame:
        """Return the pieces of the given pre-gridded layers."""
        return self.pieces.filter(is_in("origin_layer", layers))
