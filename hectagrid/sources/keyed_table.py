"""Merge-on-read upserts on plain Parquet, for tables that receive small incremental updates."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, min_by, pmod
from pyspark.sql.types import StructType

from hectagrid.operators.sieve import anti_join
from hectagrid.sources.workspace import Workspace

# After this many deltas, the next write compacts the table into a full snapshot.
COMPACT_AFTER = 16
# Each file is sorted by the key's hash bucket. Delta files hold contiguous ranges of buckets.
NUM_BUCKETS = 4096
BUCKETS_PER_RUN = 16

_FULL, _CHANGES = "full", "changes"
_BUCKET_COLUMN = "key_bucket"


class KeyedTable:
    """A table with one row per key, stored as a full snapshot plus subsequent deltas.

    An upsert writes only its own rows, to a versioned folder that is committed when the job
    completes. Failed writes are therefore never visible, and rewriting a version, as a restarted
    stream does, overwrites it. Folders older than the latest snapshot are no longer read.
    """

    def __init__(self, workspace: Workspace, name: str, keys: Sequence[str]) -> None:
        self.workspace = workspace
        self.name = name
        self.keys = list(keys)
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._folders())

    def version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(map(_parse_version, self._folders()), default=-1)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the rows as they were prior to version ``before``.

        If ``near`` is given, scans are pruned to the buckets that contain its keys.
        """
        folders = self._folders(before)
        if not folders:
            raise FileNotFoundError(self.workspace.path(self.name))
        bucket_filter = "true"
        if near is not None:
            [buckets] = near.select(collect_set(self._bucket())).first()
            bucket_filter = (
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, buckets or [-1]))})"
            )
        snapshot, *deltas = (
            self._load(folder).filter(bucket_filter).drop(_BUCKET_COLUMN)
            for folder in folders
        )
        if not deltas:
            return snapshot
        deltas_with_age = [
            delta.selectExpr(*self.keys, "struct(*) AS row", f"{age} AS age")
            for age, delta in enumerate(reversed(deltas))
        ]
        deltas_by_key = reduce(DataFrame.union, deltas_with_age).groupBy(self.keys)
        return self._overlaid(
            snapshot,
            deltas_by_key.agg(min_by("row", "age").alias("row")).select("row.*"),
        )

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key, writing the given version or, by default, the next one."""
        folders = self._folders(version)
        if version is None:
            version = _parse_version(folders[-1]) + 1 if folders else 0
        version_type = _CHANGES if 0 < len(folders) <= COMPACT_AFTER else _FULL
        if folders and version_type == _FULL:
            rows = self._overlaid(self.read(version), rows)
        bucketed = rows.withColumn(_BUCKET_COLUMN, self._bucket())
        if version_type == _CHANGES:
            bucketed = bucketed.repartition(
                expr(f"{_BUCKET_COLUMN} div {BUCKETS_PER_RUN}")
            )
        name = f"{self.name}/{version:010d}-{version_type}"
        self._schema = self.workspace.replace(
            name, bucketed.sortWithinPartitions(_BUCKET_COLUMN)
        ).schema

    def _bucket(self) -> Column:
        return pmod(F.hash(*self.keys), lit(NUM_BUCKETS))

    def _overlaid(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return anti_join(base, updates, self.keys).unionByName(updates)

    def _folders(self, before: int | None = None) -> list[str]:
        """List the committed version folders from the latest snapshot onwards, oldest first."""
        folders: list[str] = []
        for folder in reversed(self.workspace.folder.names(self.name)):
            in_range = before is None or _parse_version(folder) < before
            if in_range and self.workspace.has(f"{self.name}/{folder}"):
                folders.insert(0, folder)
                if folder.endswith(_FULL):
                    break
        return folders

    def _load(self, folder: str) -> DataFrame:
        rows = self.workspace.read(f"{self.name}/{folder}", self._schema)
        self._schema = rows.schema
        return rows


def _parse_version(folder: str) -> int:
    return int(folder.partition("-")[0])
