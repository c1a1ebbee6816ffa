"""Read and write delimited UTF-8 text files, preserving field values on a round trip."""

from pyspark.sql import DataFrame, SparkSession

from hectagrid.sources.workspace import Workspace

# An explicit line separator stops the reader from normalising line breaks inside fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so limit each file to what one task can process.
RECORDS_PER_FILE = 250_000


def write_delimited(rows: DataFrame, workspace: Workspace, name: str) -> str:
    """Write CSV files with a header, overwriting any export of that name. Return the folder path."""
    writer = rows.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=RECORDS_PER_FILE
    )
    writer.csv(workspace.path(name), mode="overwrite")
    return workspace.path(name)


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    corrupt_record_column: str | None = None,
) -> DataFrame:
    """Read CSV files whose header must match the declared schema. Empty fields are read as null.

    Malformed records raise an error unless ``corrupt_record_column`` is set to capture their text.
    """
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
    if corrupt_record_column is None:
        return reader.csv(path, schema, mode="FAILFAST")
    extended_schema = f"{schema}, {corrupt_record_column} string"
    return reader.csv(
        path,
        extended_schema,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord=corrupt_record_column,
    )
