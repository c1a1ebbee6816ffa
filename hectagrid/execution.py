"""Utilities for running jobs safely on a cluster: shared scratch storage and bounded collects."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Layers, categories and rules are configuration data; no real model comes close to this limit.
MAX_SMALL_ROWS = 100_000
MAX_CONCURRENT_JOBS = 8

_checkpoint_lock = threading.Lock()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory on shared storage, setting it if needed."""
    sc = spark.sparkContext
    with _checkpoint_lock:
        if sc.getCheckpointDir() is None:
            shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            if not shared_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder all executors can reach"
                )
            sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="hectagrid-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique, unused path on shared storage."""
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _get_checkpoint_dir(spark)
    return f"{shared_dir.rstrip('/')}/hectagrid-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so it survives executor loss."""
    _get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so Spark gets accurate size statistics.

    A checkpoint inherits its plan's size estimate, which for a join is the product of both sides'
    estimates. With iterative self-joins it soon grows to millions of digits and stalls planning.
    """
    path = new_scratch_dir(rows.sparkSession)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, *(partial(materialize, df) for df in tables)
    )


def count_input_files(rows: DataFrame) -> int:
    """Count a DataFrame's input files without fetching every path from the JVM."""
    return len(rows._jdf.inputFiles())


def repartition_if_few_files(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition ahead of expensive work if there are fewer input files than cores, or none.

    A table with many files already has enough splits and is not shuffled.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism, *keys)
        if count_input_files(rows) < parallelism
        else rows
    )


def collect_bounded(rows: DataFrame, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising if it exceeds ``MAX_SMALL_ROWS``."""
    collected = rows.take(MAX_SMALL_ROWS + 1)
    if len(collected) > MAX_SMALL_ROWS:
        raise ValueError(f"more than {MAX_SMALL_ROWS} {description}")
    return collected


def distinct_names(rows: DataFrame, column: str) -> list[str]:
    """Return the sorted distinct values of a layer name column."""
    return sorted(
        name for (name,) in collect_bounded(rows.select(column).distinct(), "layers")
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame of known size that can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap each step separately, or the threads would share one set of job properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
