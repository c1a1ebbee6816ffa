"""Test that reading a keyed table shuffles only the changed rows."""

from hectagrid.sources.keyed_table import KeyedTable
from tests.builders import collect_by_key
from tests.shuffles import count_shuffled_rows


def test_unchanged_rows_are_read_without_a_shuffle(spark, workspace):
    keyed_table = KeyedTable(workspace, "cover", ["id"])
    keyed_table.upsert(spark.range(3_000).selectExpr("1 AS features", "id"))
    keyed_table.upsert(spark.range(2_998, 3_002).selectExpr("2 AS features", "id"))
    current_df = keyed_table.read()
    assert count_shuffled_rows(current_df) < 50
    assert current_df.columns == ["features", "id"]
    assert collect_by_key(current_df, "id", "features") == {
        n: 1 + (n >= 2_998) for n in range(3_002)
    }
