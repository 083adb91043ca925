from collections import Counter

import pytest
import regex

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    table_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from wardlens.llm.decontamination import drop_contaminated, find_contamination
from wardlens.llm.queries import benchmark_decontamination

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def make_shingles(words: list[str], width: int) -> set[tuple]:
    return set(zip(*(words[offset:] for offset in range(width))))


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    tokenized_items = [
        (item_id, words, min(len(words), 5))
        for item_id, text in items
        if (words := tokenize_words(text))
    ]
    item_shingles = [
        (item_id, width, make_shingles(words, width))
        for item_id, words, width in tokenized_items
    ]
    results = []
    for doc_id, text in rows:
        doc_shingles = {
            width: make_shingles(tokenize_words(text), width)
            for width in {width for _, width, _ in item_shingles}
        }
        containment_scores = {
            (item_id, len(shingles & doc_shingles[width]) / len(shingles))
            for item_id, width, shingles in item_shingles
        }
        results.append(
            (
                doc_id,
                frozenset(match for match in containment_scores if match[1] >= 0.8),
            )
        )
    return results


@pytest.fixture(scope="module")
def corpus():
    text_gen = TextGenerator(1)
    items = list(
        enumerate(
            text_gen.text(num_words)
            for num_words in (3, 5, 6, 9, 14, 14, 19, 24, 36, 37, 60, 130, 400)
        )
    )
    rows = []
    for _, text in items:
        words = text.split()
        offsets = {
            0,
            1,
            (len(words) - 4) // 5,
            (len(words) - 4) // 5 + 1,
            len(words) // 2,
        }
        variants = [" ".join(words[offset:]) for offset in offsets] + [
            text_gen.edited(text),
            ",\n".join(words).upper(),
        ]
        rows += [
            f"{text_gen.text(200)} {variant} {text_gen.text(50)}"
            for variant in variants
        ] + [variants[0]]
    rows += [
        f"{text_gen.text(100_000)} {items[4][1]}",
        " ".join(text for _, text in items),
    ]
    items += [
        (None, items[6][1]),
        items[7],
        (7, items[8][1]),
        (50, None),
        (51, ""),
        (52, "?!"),
    ]
    return (
        list(enumerate(rows))
        + [(None, rows[-1]), (0, rows[0])]
        + make_edge_case_rows(text_gen),
        items,
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_find_contamination_matches_brute_force(
    spark, settings, corpus, broadcast_bytes
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
            "spark.wardlens.largeInputBytes": "0",
        }
    )
    rows, items = corpus
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    benchmark_df = with_conflicting_columns(create_df(spark, items, BENCHMARK_SCHEMA))
    result_df = find_contamination(docs, benchmark_df)
    actual = result_df.select("doc_id", "contaminated", "matches").collect()
    assert Counter((row.doc_id, frozenset(row.matches)) for row in actual) == Counter(
        brute_force_contamination(rows, items)
    )
    assert all(row.contaminated == bool(row.matches) for row in actual)
    assert_columns_preserved(result_df, "matches")


def test_drop_contaminated_removes_only_contaminated_rows(spark, corpus):
    rows, items = corpus
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert Counter(clean_df.collect()) == Counter(
        row
        for row, result in zip(rows, brute_force_contamination(rows, items))
        if not result[1]
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    rows = table_rows(sample_corpus, "documents", "doc_id", "text")
    expected = brute_force_contamination(
        rows, table_rows(sample_corpus, "benchmark", "item_id", "text")
    )
    actual = {
        row.doc_id: row.item_ids
        for row in benchmark_decontamination(spark, sample_corpus).collect()
    }
    assert actual == {
        doc_id: sorted(item_id for item_id, _ in matches)
        for doc_id, matches in expected
    }
    assert any(actual.values())


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_documents_df(spark, []),
            create_df(spark, [(1, "a b")], BENCHMARK_SCHEMA),
        ).collect()
        == []
    )
    assert find_contamination(
        create_documents_df(spark, [(1, "a")]), create_df(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, "a", False, [])]
