"""Read incoming files as a stream, and run a stream until all available data is processed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hectagrid.execution import count_input_files, create_local_df, materialize
from hectagrid.sources.keyed_table import KeyedTable
from hectagrid.sources.workspace import FULL_OVERWRITE_OPTIONS, Workspace

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read the Parquet files arriving in a folder as a stream with the given schema."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def process_available_batches(
    stream: DataFrame,
    workspace: Workspace,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch that has arrived since the last run, then stop.

    Progress and state are checkpointed in the workspace. A failed batch is retried with the same
    batch ID, so ``process_batch`` must be idempotent and overwrite its output for that ID.
    """
    # Stateful streams are planned without adaptive query execution. A union with an empty DataFrame
    # from the caller's session plans the batch in that session, where skewed keys can be split.
    empty_df = create_local_df(workspace.spark, [], stream.schema.toDDL())

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        process_batch(empty_df.unionByName(materialize(batch)), batch_id)

    with _default_state_partitions(workspace.spark):
        query = (
            stream.writeStream.outputMode(mode)
            .option("checkpointLocation", workspace.path(f"streams/{name}"))
            .trigger(availableNow=True)
            .foreachBatch(handle_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Use one state partition per core for streams started here, unless shuffle partitions are set.

    A stream's partition count is fixed on its first run and is never adapted to the cluster.
    """
    if spark.conf.get(_PARTITIONS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(_PARTITIONS_SETTING)


def upsert_aggregate(aggregate: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert each batch's updated groups from a streaming aggregate, and return the table."""
    workspace = table.workspace
    process_available_batches(
        aggregate, workspace, table.name, table.upsert, mode="update"
    )
    if not table.exists():
        return create_local_df(workspace.spark, [], aggregate.schema.toDDL())
    return table.read()


def replay(
    rows: DataFrame,
    order_by: Sequence[str],
    workspace: Workspace,
    name: str,
    job: Callable[[DataFrame], DataFrame],
    batches_per_delivery: Sequence[int] = (2, 1),
) -> DataFrame:
    """Replay a stored table through a streaming job in ``order_by`` order, as in a backfill.

    Each delivery is one folder, sized by its entry in ``batches_per_delivery``. The job runs after
    each delivery, so it stops in between and restarts from its checkpoint. A replay with the same
    ``name`` resumes where the last one ended, without redelivering any data. Returns the result of
    the job's last run.
    """
    staging_dir = f"replays/{name}/waiting"
    inbox_dir = f"replays/{name}/inbox"
    files_per_batch = max(count_input_files(rows), 1)
    if not workspace.has(staging_dir):
        partitioned = rows.repartitionByRange(
            files_per_batch * sum(batches_per_delivery), *order_by
        )
        boundaries = accumulate(
            files_per_batch * num_batches for num_batches in batches_per_delivery[:-1]
        )
        delivery_expr = " + ".join(
            ["0", *(f"int(spark_partition_id() >= {n:d})" for n in boundaries)]
        )
        writer = partitioned.selectExpr(
            "*", f"{delivery_expr} AS delivery"
        ).write.partitionBy("delivery")
        writer.options(**FULL_OVERWRITE_OPTIONS).parquet(
            workspace.path(staging_dir), "overwrite"
        )

    inbox_glob = f"{workspace.path(inbox_dir)}/*"
    for delivery_id in range(len(batches_per_delivery)):
        if workspace.folder.has(
            delivery_dir := f"{staging_dir}/delivery={delivery_id}"
        ):
            workspace.folder.move(delivery_dir, f"{inbox_dir}/{delivery_id}")
        result = job(
            read_file_stream(workspace.spark, inbox_glob, rows.schema, files_per_batch)
        )
    return result
