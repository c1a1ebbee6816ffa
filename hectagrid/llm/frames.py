"""DataFrame helpers for safely handling null keys, column name collisions and large tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    regexp_count,
    transform,
    xxhash64,
)

from hectagrid.execution import MAX_SMALL_ROWS, materialize
from hectagrid.operators.joins import unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(WORD_PATTERN)).cast("long")


def row_key() -> Column:
    """Build a composite join key from ``doc_id`` and a hash of the text.

    The key distinguishes rows that share an id and spreads duplicate texts across partitions.
    Because it is a struct, joins on it also match null ids.
    """
    return F.struct(col("doc_id"), xxhash64(sanitized_text()).alias("text_hash"))


def id_sort_key(key: Column) -> Column:
    """Wrap a :func:`row_key` in a struct that sorts by id, nulls last."""
    return F.struct(key["doc_id"].isNull().alias("no_id"), key.alias("identity"))


def held_out(n_folds: int) -> Column:
    """Flag one in ``n_folds`` documents as holdout by the CRC-32 of its id; false for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so array lambdas do not recompute it."""
    return transform(array(value), body)[0]


def unpack_struct(rows: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns, overwriting any with the same names."""
    names = rows.schema[struct_col].dataType.names
    return rows.withColumns({name: col(struct_col)[name] for name in names}).drop(
        struct_col
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Compute a struct once per row and flatten it with :func:`unpack_struct`."""
    struct_col = unique_column_name(rows, "_fields")
    return unpack_struct(rows.withColumn(struct_col, struct), struct_col)


def left_join_lookup(
    rows: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, str]:
    """Left-join a lookup table on its first column, avoiding column name collisions.

    Returns the joined DataFrame and the name of the struct holding the lookup's other columns.
    """
    struct_col = unique_column_name(rows, "_found")
    lookup_key = unique_column_name(rows, "_key")
    key_col, *value_cols = lookup.columns
    packed = lookup.select(
        col(key_col).alias(lookup_key), F.struct(*value_cols).alias(struct_col)
    )
    return (
        rows.join(packed, key == col(lookup_key), "left").drop(lookup_key),
        struct_col,
    )


def materialize_lookup(lookup: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Materialize a narrow lookup table, to be broadcast up to ``max_rows`` and shuffled otherwise.

    A materialized table has no known partitioning, so adaptive query execution can split skewed
    join keys.
    """
    materialized = materialize(lookup)
    return broadcast(materialized) if materialized.count() <= max_rows else materialized


def bounded_sample(
    rows: DataFrame, max_rows: int, key_cols: Sequence[str]
) -> DataFrame:
    """Sample up to ``max_rows`` rows by lowest ``key_cols`` hash, independent of partitioning."""
    key_hash = xxhash64(*key_cols)
    # Pre-filter to limit the input of the task that merges each partition's top rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(rows.count(), 1))
    return (
        rows.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *rows.columns)
        .limit(max_rows)
    )
