"""Test that table writes preserve partitioning and compress their output."""

from tests.builders import SRID


def test_writes_one_compressed_file_per_partition(spark, workspace):
    pieces_df = spark.range(30, numPartitions=3).selectExpr(
        "id",
        "string(id) AS square_id",
        "'heath' AS origin_layer",
        "id AS origin_featureid",
        "1D AS area_overlap",
        "1D AS feature_score",
    )
    stored_df = workspace.gridded.replace(pieces_df, {"heath": ["heath_out"]}, SRID)
    files = stored_df.inputFiles()
    ids_per_file = sorted(
        sorted(row.id for row in spark.read.parquet(file).collect()) for file in files
    )
    assert ids_per_file == [list(range(start, start + 10)) for start in (0, 10, 20)]
    assert all(file.endswith(".zstd.parquet") for file in files)
