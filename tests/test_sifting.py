"""Tests for splitting out labs with duplicate IDs, so a fact table rebuild shuffles the other labs only once."""

from tests.support import (
    FORCE_SALTING_NO_AQE_CONF,
    bag,
    create_df,
    lab,
    create_raw_df,
    create_scored_labs_df,
    get_shuffle_stats,
    stay,
)
from wardlens.operators.sifting import split_by_bloom_filter
from wardlens.operators.star import with_nearest_stay


def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark):
    df = create_df(
        spark, [(key,) for key in (None, None, 0, *range(-500, 500))], "key long"
    )
    keys = [(key,) for key in (None, 0, 2**40, *range(-500, 500, 50))]
    possible_matches, non_matches = map(
        bag, split_by_bloom_filter(df, create_df(spark, keys, "key long"))
    )
    assert possible_matches + non_matches == bag(df)
    assert non_matches.keys().isdisjoint(keys) and possible_matches.total() == 23


def test_only_duplicate_ids_are_shuffled_to_reconcile_nearest_stay(spark, settings):
    settings(FORCE_SALTING_NO_AQE_CONF)
    labs_df = create_scored_labs_df(
        spark, [*(lab(lab_id, hours=10) for lab_id in range(500)), lab(7, hours=99)]
    )
    stays_df = create_raw_df(spark, "icustays", [stay(100), stay(101, 100)])
    matched_df = with_nearest_stay(labs_df, stays_df).select("labevent_id", "stay_id")
    assert bag(matched_df) == bag(
        (lab_id, 101 if lab_id == 7 else 100) for lab_id in (*range(500), 7)
    )
    assert (
        sum(
            count
            for columns, count in get_shuffle_stats(matched_df)
            if "match" in columns
        )
        == 2
    )
