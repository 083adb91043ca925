"""Tests that operators which bucket by day match a sequential scan of all labs."""

import random

from tests.support import (
    make_timestamp,
    bag,
    create_df,
    lab,
    create_raw_df,
    create_scored_labs_df,
    stay,
)
from wardlens.operators.alerts import alert_episodes
from wardlens.operators.star import nearest_stay
from wardlens.operators.timelines import find_score_rise_onsets
from wardlens.rules import COMPONENTS


def find_first_onset(labs: list[tuple]) -> tuple | None:
    current_scores, previous_totals = {}, []
    for timestamp in sorted({charttime for charttime, _, _ in labs}):
        current_scores |= {
            component: score
            for charttime, component, score in sorted(labs)
            if charttime == timestamp
        }
        total = sum(current_scores.values())
        if previous_totals and total >= min(previous_totals) + 2:
            return timestamp, min(previous_totals), total
        previous_totals.append(total)
    return None


def test_onsets_forward_fill_scores_across_days_without_labs(spark):
    rng = random.Random(0)
    component_names = [component.name for component in COMPONENTS]
    labs_by_admission = {
        hadm_id: [
            (make_timestamp(), name, 2) for name in component_names[: rng.randint(2, 4)]
        ]
        + [
            (
                make_timestamp(rng.randint(1, 20) * step_hours),
                rng.choice(component_names),
                rng.randint(1, 2),
            )
            for _ in range(12)
        ]
        for hadm_id, step_hours in enumerate([1, 7, 50] * 40)
    }
    rows = [
        (1, hadm_id, *lab_row)
        for hadm_id, labs in labs_by_admission.items()
        for lab_row in labs
    ]
    schema = "subject_id long, hadm_id long, charttime timestamp_ntz, sofa_component string, sofa_score int"
    labs_df = create_df(spark, rows, schema)
    expected = [
        (1, hadm_id, *find_first_onset(labs))
        for hadm_id, labs in labs_by_admission.items()
        if find_first_onset(labs)
    ]
    assert 20 < len(expected) < len(labs_by_admission)
    assert bag(find_score_rise_onsets(labs_df, infections=labs_df)) == bag(expected)


def test_episode_ends_only_when_gap_exceeds_24_hours(spark):
    alerts = [
        lab(1, 2.0, 23),
        lab(1, 5.0, 47),
        lab(2, 2.0, 47),
        lab(3, 2.0, charttime=make_timestamp(71, microseconds=1)),
    ]
    assert bag(alert_episodes(create_scored_labs_df(spark, alerts))) == bag(
        [
            (1, 10, make_timestamp(23), make_timestamp(47), 2, 4),
            (
                1,
                10,
                make_timestamp(71, microseconds=1),
                make_timestamp(71, microseconds=1),
                1,
                2,
            ),
        ]
    )


def test_nearest_stay_in_admission_with_hundreds_of_stays(spark):
    rng = random.Random(0)
    stays = [
        stay(
            stay_id,
            intime=make_timestamp(
                minutes=20 * rng.randint(0, 900), seconds=rng.choice([0, 59])
            ),
        )
        for stay_id in range(300)
    ]
    labs = [
        lab(
            lab_id,
            charttime=make_timestamp(minutes=10 * rng.randint(-500, 2300), seconds=30),
        )
        for lab_id in range(500)
    ]

    def find_expected_match(lab_row: dict) -> tuple:
        chart_minute = lab_row["charttime"].replace(second=0)
        time_diff, _, stay_id = min(
            (
                abs(s["intime"].replace(second=0) - chart_minute),
                s["intime"],
                s["stay_id"],
            )
            for s in stays
        )
        return lab_row["labevent_id"], stay_id, int(time_diff.total_seconds()) // 60

    matched_df = nearest_stay(
        create_scored_labs_df(spark, labs),
        create_raw_df(spark, "icustays", [*stays, stay(-1, None)]),
    )
    assert bag(matched_df) == bag(map(find_expected_match, labs))
