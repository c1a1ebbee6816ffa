"""Test that applying a small batch of edits does not shuffle the whole feature table."""

from hectagrid.execution import create_local_df
from hectagrid.operators import edits
from hectagrid.operators.sieve import semi_join, anti_join
from tests.builders import collect_by_key, make_edit, layer, points, table
from tests.shuffles import count_shuffled_rows


def test_unedited_features_are_not_shuffled(spark):
    wells_df = table(spark, "layer_features", layer("wells", *[points((1, 1))] * 2_000))
    edits_df = table(
        spark, "feature_edits", [make_edit(1, "wells", 7, "delete", None, 0)]
    )
    changed_df = edits.get_changed_features(
        edits.with_tracking_columns(wells_df), edits_df, version=1
    )
    assert count_shuffled_rows(changed_df) < 20
    assert collect_by_key(changed_df, "fid", "deleted is_original") == {7: (True, True)}


def test_joins_handle_null_duplicate_and_mixed_integer_type_keys(spark):
    df = create_local_df(spark, enumerate([1, 1, 2, None]), "n int, id int")
    keys_df = create_local_df(spark, [(1,), (1,), (None,), (2**32 + 2,)], "id bigint")
    assert collect_by_key(semi_join(df, keys_df, ["id"]), "n", "id") == {0: 1, 1: 1}
    assert collect_by_key(anti_join(df, keys_df, ["id"]), "n", "id") == {2: 2, 3: None}
