"""Test that query planning for connected components stays cheap as iterations increase."""

import re

from hectagrid.llm.components import find_component_roots
from tests.builders import collect_by_key


def test_size_estimate_does_not_grow_with_iterations(spark, capsys):
    roots_df = find_component_roots(
        spark.range(12).selectExpr("id AS a", "id + 1 AS b")
    )
    assert collect_by_key(roots_df, "node", "root") == dict.fromkeys(range(1, 13), 0)
    roots_df.explain("cost")
    size_estimate = re.search(r"sizeInBytes=([^,)]+)", capsys.readouterr().out)[1]
    assert re.fullmatch(r"\d{1,4}\.\d (B|KiB)", size_estimate)
