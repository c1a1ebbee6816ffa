"""The workspace folder where jobs store their results as Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import StructType

from hectagrid.execution import (
    run_concurrently,
    create_local_df,
    materialize,
    new_scratch_dir,
)
from hectagrid.functions.common import Sql
from hectagrid.functions.geometry import Box, box_to_polygon
from hectagrid.sources import schemas
from hectagrid.sources.files import Folder, to_folder_name, folder_name_expr
from hectagrid.sources.journal import Lineage, JournalEntry, Journal

# Maps each layer or category to the names of its output tables.
Outputs = Mapping[str, Sequence[str]]

# Layer table families: unscored overlays, calculated layers, and layers without geometry.
OVERLAYS = "overlays"
LAYERS = "layers"
GRIDDED = "gridded"
CUT = (OVERLAYS, LAYERS)
SCORED = (LAYERS, GRIDDED)

# Overwrite all partitions and write a _SUCCESS marker, regardless of the session config.
FULL_OVERWRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}
CODEC_SETTING = "spark.sql.parquet.compression.codec"
DEFAULT_CODEC = "zstd"


class Workspace:
    """Named tables under one root folder. A write only ever overwrites its target table.

    ``root`` defaults to a new, empty folder on the cluster's shared scratch storage.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_dir(spark))
        self.journal = Journal(self.folder)
        self.overlays, self.layers, self.gridded = map(
            self.family, (OVERLAYS, LAYERS, GRIDDED)
        )
        self.categories = TableFamily(
            self, "categories", "category_name", schemas.CATEGORY_SCHEMA
        )

    def family(self, name: str) -> TableFamily:
        """Return the layer table family with the given name."""
        schema = schemas.GRIDDED_SCHEMA if name == GRIDDED else schemas.LAYER_SCHEMA
        return TableFamily(self, name, "origin_layer", schema)

    def read_layers(self, entries: Iterable[JournalEntry]) -> DataFrame:
        """Read the pieces of the given layers. Columns missing from a layer's family are null."""
        by_family: dict[str, dict] = {}
        for entry in entries:
            by_family.setdefault(entry.family, {})[entry.owner] = entry.tables
        tables = [
            self.family(name).read(outputs)
            for name, outputs in (by_family or {LAYERS: {}}).items()
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)

    def path(self, name: str) -> str:
        """Return a table's path, rejecting names that could resolve to the root or outside it."""
        if {"", ".", ".."} & set(name.split("/")):
            raise ValueError(f"{name!r} is not the name of a table")
        return f"{self.folder.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return self.folder.has(f"{name}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table. Passing a schema skips inference and allows a table with no data files."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def replace(self, name: str, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Create or overwrite a table and return the stored result."""
        return self._write(name, rows, partition_columns, "overwrite")

    def append(self, name: str, rows: DataFrame, *partition_columns: str) -> DataFrame:
        """Append rows to a table and return the full stored table."""
        return self._write(name, rows, partition_columns, "append")

    def replace_rows(self, name: str, rows: DataFrame, outdated: Sql) -> DataFrame:
        """Replace the report rows matching the ``outdated`` predicate and return the full table."""
        if self.has(name):
            retained_rows = materialize(self.read(name).filter(f"NOT {outdated}"))
            rows = rows.unionByName(retained_rows, allowMissingColumns=True)
        return self.replace(name, rows)

    def extend_copy(
        self,
        name: str,
        source: DataFrame,
        find_missing: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Append the rows returned by ``find_missing`` to the workspace's copy of an input table."""
        if self.has(name):
            return self.append(
                name, find_missing(self.read(name)).select(source.columns)
            )
        return self.append(name, source.unionByName(find_missing(source)))

    def _write(
        self, name: str, rows: DataFrame, partition_columns: Sequence[str], mode: str
    ) -> DataFrame:
        if partition_columns:
            rows = rows.hint("rebalance", *partition_columns)
        writer = _compressed_writer(rows).options(**FULL_OVERWRITE_OPTIONS)
        writer.parquet(self.path(name), mode=mode, partitionBy=list(partition_columns))
        return self.read(name, rows.schema)


def _compressed_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer using the session's compression codec, or ``DEFAULT_CODEC`` if unset."""
    codec = rows.sparkSession.conf.get(CODEC_SETTING, None) or DEFAULT_CODEC
    return rows.write.option("compression", codec)


def with_layer_partition(rows: DataFrame, layer_column: str) -> DataFrame:
    """Add a ``layer`` partition column containing the path-safe layer name."""
    return rows.withColumn("layer", expr(folder_name_expr(layer_column)))


@dataclass(frozen=True)
class TableFamily:
    """The output tables for all layers or all categories, sharing one schema.

    Rows are partitioned as ``<name>/table=<output name>/part=<owner>``, where the owner is their
    layer or category. This lets one job overwrite any number of tables and isolates owners that
    share a table. Any ``geom`` column is populated with each row's bounding box polygon.
    """

    workspace: Workspace
    name: str
    owner_column: str
    schema: str

    def read(self, outputs: Outputs) -> DataFrame:
        """Read the given owners' rows, using only each owner's first table to avoid duplicates."""
        partitions = [self._part(tables[0], owner) for owner, tables in outputs.items()]
        if not partitions:
            return self._no_rows()
        reader = self.workspace.spark.read.schema(self.schema)
        return reader.parquet(*map(self.workspace.path, partitions))

    def append(self, rows: DataFrame, outputs: Outputs, srid: int) -> None:
        """Append rows to their owners' tables."""
        self._write(rows, outputs, srid, "append")

    def replace(
        self,
        rows: DataFrame,
        outputs: Outputs,
        srid: int,
        lineages: Mapping[str, Lineage] | None = None,
    ) -> DataFrame:
        """Overwrite the given owners' partitions and return the stored rows.

        Partitions that receive no rows are cleared. Spark swaps the folders only after the job
        succeeds, so ``rows`` may be derived from the tables being overwritten. A journal entry is
        then recorded for each owner, with its lineage.
        """
        folder = self.workspace.folder
        partitions = [
            self._part(table, owner)
            for owner, tables in outputs.items()
            for table in tables
        ]
        previous_files = {
            partition: folder.any_file(partition) for partition in partitions
        }
        self._write(rows, outputs, srid, "overwrite")
        unwritten_partitions = [
            partition
            for partition, file in previous_files.items()
            if not folder.has(partition) or (file and folder.has(file))
        ]
        if unwritten_partitions:
            clear = partial(self.workspace.replace, rows=self._no_rows())
            run_concurrently(
                self.workspace.spark,
                *(partial(clear, partition) for partition in unwritten_partitions),
            )
        self.workspace.journal.record(
            JournalEntry(
                self.name, owner, list(tables), (lineages or {}).get(owner, Lineage())
            )
            for owner, tables in outputs.items()
        )
        return self.read(outputs)

    def _part(self, table: str, owner: str) -> str:
        return f"{self.name}/table={to_folder_name(table)}/part={to_folder_name(owner)}"

    def _no_rows(self) -> DataFrame:
        return create_local_df(self.workspace.spark, [], self.schema)

    def _write(self, rows: DataFrame, outputs: Outputs, srid: int, mode: str) -> None:
        partition_lookup = create_local_df(
            self.workspace.spark,
            [
                (owner, to_folder_name(table), to_folder_name(owner))
                for owner, tables in outputs.items()
                for table in tables
            ],
            f"{self.owner_column} string, table string, part string",
        )
        columns = schemas.column_names(self.schema)
        # Sort within partitions to avoid a shuffle. Spatially ordered rows compress best.
        sort_keys = ["table", "part", *(["ymin", "xmin"] if "geom" in columns else [])]
        sorted_rows = rows.join(
            broadcast(partition_lookup), self.owner_column
        ).sortWithinPartitions(sort_keys)
        # The polygon is the widest column, so it is built after the sort.
        polygon = f"{box_to_polygon(Box.named(), srid)} AS geom"
        select_exprs = [polygon if name == "geom" else name for name in columns]
        output_rows = sorted_rows.selectExpr(*select_exprs, "table", "part")
        writer = _compressed_writer(output_rows).partitionBy("table", "part")
        writer = writer.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.workspace.path(self.name), mode)
