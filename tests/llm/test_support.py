import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import find_connected_components
from tests.support import create_df
from wardlens.llm.support.anchors import find_minimizers
from wardlens.llm.support.batches import as_numpy
from wardlens.llm.support.collisions import find_colliding_entries
from wardlens.llm.support.rows import PassthroughTable
from wardlens.llm.support.sizing import scale_shuffle_partitions
from wardlens.llm.support.splitters import fit_splitters
from wardlens.llm.support.tiles import TILE_COLUMNS, assign_tiles
from wardlens.llm.support.union_find import find_roots
from wardlens.session import shuffle_partitions
from wardlens.sources.scratch import workspace


@pytest.fixture
def work(spark):
    with workspace(spark, "test") as scratch:
        yield scratch


@pytest.mark.parametrize("links_per_task", [150, 10_000])
def test_union_find_handles_chains_stars_and_random_edges(spark, work, links_per_task):
    rng = random.Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 700)
    edges = list(zip(nodes[:299], nodes[1:300])) + [
        (max(nodes[300:500]), node) for node in nodes[300:500]
    ]
    edges += [tuple(rng.sample(nodes[500:], 2)) for _ in range(90)]
    expected = {
        node: min(component)
        for node, component in find_connected_components(nodes, edges).items()
        if node != min(component)
    }
    actual = find_roots(
        create_df(spark, edges, "a long, b long").repartition(8), work, links_per_task
    ).collect()
    assert dict(actual) == expected and len(actual) == len(expected)


def test_only_keys_with_multiple_distinct_entries_collide(spark):
    rng = random.Random(2)
    keys = [rng.getrandbits(64) - 2**63 for _ in range(400)]
    entries = [(rng.choice(keys), rng.randrange(3)) for _ in range(600)]
    entries += (
        [(keys[0], owner) for owner in range(5000)]
        + [(2**63 - 1, 7)] * 50
        + [(-(2**63), 1), (-(2**63), 2)]
    )
    owner_counts = Counter(key for key, _ in set(entries))
    df = create_df(spark, entries, "key long, owner int").repartition(5)
    collisions_df = find_colliding_entries(
        df, lambda batch: [list(map(as_numpy, batch.columns))], "owner int"
    )
    assert set(collisions_df.collect()) == {
        entry for entry in entries if owner_counts[entry[0]] > 1
    }


def test_tiles_are_bounded_and_cover_each_pair_once(spark, work):
    df = spark.range(600).selectExpr(
        "id", "if(id < 500, 0, id % 7) AS family", "id % 3 = 0 AS is_query"
    )
    tiles = (
        assign_tiles(df, ["family"], "id", F.lit(1 / 40), work)
        .groupBy("family", *TILE_COLUMNS)
        .agg(F.collect_list("id"))
    )
    tiles = [row[-1] for row in tiles.collect()]
    pair_counts = Counter(
        (a, b) for tile in tiles for a in tile if a % 3 == 0 for b in tile if b % 3
    )
    family_by_id = {row.id: row.family for row in df.collect()}
    assert pair_counts == {
        (a, b): 1
        for a in family_by_id
        if a % 3 == 0
        for b in family_by_id
        if b % 3 and family_by_id[a] == family_by_id[b]
    }
    assert max(map(len, tiles)) < 3 * 40


def test_finds_minimizers_across_multiple_chunks():
    ranks = np.random.default_rng(3).integers(50, size=70_000).astype(
        np.uint64
    ) << np.uint64(40)
    windows = np.lib.stride_tricks.sliding_window_view(ranks, 11)
    expected = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    assert (
        find_minimizers(
            lambda start, count: ranks[start : start + count], len(windows), 11
        ).tolist()
        == expected.tolist()
    )


def test_splitters_subdivide_oversized_ranges_and_ignore_input_partitioning(spark):
    df = spark.range(20_000).selectExpr(
        "named_struct('group', if(id % 3 = 0, 5, xxhash64(id)), 'id', id) AS key",
        "1 + id % 10 AS size",
    )
    splitters, ranges = fit_splitters(df, least_ranges=300, range_bytes=1 << 30)
    assert sum(key_range.rows for key_range in ranges) == 20_000
    assert max(key_range.size for key_range in ranges) <= 2 * 110_000 / 300
    assert fit_splitters(df.repartition(5), 300, 1 << 30) == (splitters, ranges)


@pytest.mark.parametrize("copies", [30_000, 89_990])
def test_hot_key_gets_dedicated_range(spark, copies):
    key_expr = f"named_struct('group', xxhash64(if(id < {copies}, 0, id))) AS key"
    _, ranges = fit_splitters(
        spark.range(90_000).selectExpr(key_expr, "1L AS size"),
        least_ranges=16,
        range_bytes=1 << 30,
    )
    assert [
        (key_range.rows, key_range.divisible)
        for key_range in ranges
        if key_range.rows > 2 * 90_000 / 16
    ] == [(copies, False)]


@pytest.mark.parametrize(
    ("longs", "partitions"), [(0, 8), (1 << 20, 8), (1 << 32, 1024), (1 << 50, 1 << 17)]
)
def test_shuffle_partitions_scale_with_input_size_and_are_restored(
    spark, longs, partitions
):
    with scale_shuffle_partitions(spark.range(longs)):
        assert shuffle_partitions(spark) == partitions
    assert shuffle_partitions(spark) == 8


def test_passthrough_columns_preserve_names_and_order(spark):
    table = PassthroughTable(
        spark.sql("SELECT 1 AS a, 2 AS a, 'x' AS TEXT, 3 AS `b.c`, 4 AS Size"), "text"
    )
    restored_df = table.restore(table.rows, size=F.length("text"), more=F.lit(9))
    assert restored_df.columns == ["a", "a", "TEXT", "b.c", "size", "more"]
    assert tuple(restored_df.first()) == (1, 2, "x", 3, 1, 9)
