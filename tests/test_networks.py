import random

from tests.support import make_timestamp, bag, create_df, create_raw_df, stay
from wardlens.operators.networks import (
    connected_components,
    profile_hops,
    ward_clusters,
)


def test_connected_components_on_long_chain_star_and_cycle(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1300)
    chain = nodes[:1000]
    star = nodes[1000:1290]
    cycle = nodes[1290:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        create_df(spark, edges * 2 + [(None, 1)], "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, cycle])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )


def test_profile_hops_has_no_depth_limit_and_breaks_ties_by_lowest_source_id(spark):
    chain = [
        (subject_id, f"code{subject_id + offset}")
        for subject_id in range(37)
        for offset in (0, 1)
    ]
    patient_codes_df = create_df(
        spark, [*chain, (99, "alone")], "subject_id long, icd_code string"
    )
    sources_df = create_df(
        spark, [(36,), (0,), (0,), (None,), (1000,)], "subject_id long"
    )
    expected = [
        (subject_id, min(subject_id, 36 - subject_id), 0 if subject_id <= 18 else 36)
        for subject_id in range(37)
    ]
    assert bag(profile_hops(patient_codes_df, sources_df)) == bag(
        [*expected, (99, None, None)]
    )


def test_ward_clusters_links_overlapping_stays_transitively(spark):
    stay_intervals = {
        1: (0, 500),
        2: (30, 31),
        3: (400, 401),
        4: (500, 510),
        5: (510.001, 520),
        6: (100, 90),
        7: (515, 515),
    }
    stays = [
        stay(stay_id, start, outtime=make_timestamp(end), first_careunit="Heart")
        for stay_id, (start, end) in stay_intervals.items()
    ]
    other_units = {8: "heart", 9: None, 10: None}
    stays += [
        stay(stay_id, 30, outtime=make_timestamp(40), first_careunit=unit)
        for stay_id, unit in other_units.items()
    ]
    infections_df = create_raw_df(
        spark,
        "diagnoses_icd",
        [{"subject_id": 1, "hadm_id": 10, "icd_code": "A", "icd_version": 9}],
    )
    cluster_by_stay = dict(
        ward_clusters(create_raw_df(spark, "icustays", stays), infections_df)
        .drop("cluster_size")
        .collect()
    )
    assert cluster_by_stay == {
        1: 1,
        2: 1,
        3: 1,
        4: 1,
        5: 5,
        6: 6,
        7: 5,
        8: 8,
        9: 9,
        10: 10,
    }
