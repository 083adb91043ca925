import zlib
from collections import Counter, defaultdict

import pytest

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag
from wardlens.llm.queries import balanced_shards
from wardlens.llm.sharding import shard_by_bytes


def assert_contiguous_slots(sharded_rows: list) -> None:
    slots_by_shard = defaultdict(list)
    for row in sharded_rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def assert_balanced(sharded_rows: list, num_shards: int, tolerance: float) -> None:
    assert_contiguous_slots(sharded_rows)
    sizes = [
        sum(row.size for row in sharded_rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert sizes == pytest.approx(
        [sum(row.size for row in sharded_rows) / num_shards] * num_shards, rel=tolerance
    )


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    texts = [generator.text(generator.chance.randint(1, 60)) for _ in range(2400)]
    return list(enumerate(texts + texts[:600])) + make_edge_case_rows(generator)


def test_shards_are_balanced_and_colocate_duplicate_texts(spark, rows):
    result = shard_by_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), 5
    )
    sharded_rows = result.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in sharded_rows)
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in rows}
    )
    assert sharded_rows == sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert_balanced(sharded_rows, 5, 0.04)
    assert_columns_preserved(result, "size")


def test_sharding_is_independent_of_row_order(spark, rows):
    assert bag(shard_by_bytes(create_documents_df(spark, rows), 3)) == bag(
        shard_by_bytes(create_documents_df(spark, rows[::-1]), 3)
    )


@pytest.mark.parametrize("same_id", [False, True])
def test_heavily_duplicated_text_is_split_across_shards(spark, rows, same_id):
    duplicates = [(None if same_id else 5000 + i, "copy " * 40) for i in range(1500)]
    assert_balanced(
        shard_by_bytes(create_documents_df(spark, rows + duplicates), 8).collect(),
        8,
        0.06,
    )


def test_fewer_documents_than_shards_with_one_oversized_document(spark):
    sharded_rows = shard_by_bytes(
        create_documents_df(spark, [(1, "a" * 3_000_000), (2, None), (3, "b")]), 8
    ).collect()
    assert len(sharded_rows) == 3 and all(0 <= row.shard < 8 for row in sharded_rows)
    assert_contiguous_slots(sharded_rows)


def test_sample_corpus_shards_are_balanced(spark, sample_corpus):
    texts = dict(table_rows(sample_corpus, "documents", "doc_id", "text"))
    sharded_rows = balanced_shards(spark, sample_corpus).collect()
    assert {row.doc_id: row.text_crc32 for row in sharded_rows} == {
        doc_id: zlib.crc32(texts[doc_id].encode()) for doc_id in texts
    }
    assert {(row.law, row.grown_shard) for row in sharded_rows} == {("bytes", None)}
    assert_balanced(sharded_rows, 8, 0.1)


def test_empty_input_returns_no_rows(spark):
    assert shard_by_bytes(create_documents_df(spark, []), 8).collect() == []


def test_duplicate_rows_are_split_when_neighbouring_keys_are_sparsely_sampled(spark):
    ids_df = spark.range(300_000).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    docs_df = ids_df.selectExpr("doc_id", "md5(hex(doc_id)) AS text")
    shards = (
        shard_by_bytes(docs_df, 4)
        .groupBy("shard")
        .agg({"slot": "max", "*": "count"})
        .collect()
    )
    assert len(shards) == 4 and sum(shard["count(1)"] for shard in shards) == 300_000
    assert all(
        shard["max(slot)"] + 1 == shard["count(1)"] == pytest.approx(75_000, rel=0.03)
        for shard in shards
    )
