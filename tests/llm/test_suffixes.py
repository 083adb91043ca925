import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    find_covered_spans,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag
from wardlens.llm.queries import suffix_array_dedup
from wardlens.llm.suffix_sort import multikey_quicksort
from wardlens.llm.suffixes import remove_repeated_bytes


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[start : start + window]) for start in range(len(text) - window + 1)]
        for text in texts
    ]
    counts = Counter(value for doc_hashes in window_hashes for value in doc_hashes)
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        covered = [False] * len(text)
        for start, end in find_covered_spans(
            [counts[value] > 1 for value in doc_hashes]
        ):
            covered[start : end + window - 1] = [True] * (end + window - 1 - start)
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, covered) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(text),
                sum(covered),
                tuple(find_covered_spans(covered)),
                kept_bytes,
            )
        )
    return results


def found(result) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, row.n_removed, tuple(row.removed), row.kept)
        for row in result.collect()
    )


@pytest.mark.parametrize(
    ("window", "bucket_size"), [(400, 1 << 15), (400, 40), (50, 300), (9, 3000)]
)
def test_removals_match_brute_force(spark, window, bucket_size):
    generator = TextGenerator(window)
    passage = generator.text(250)
    letters = TextGenerator(1, "a b c d").text(400)
    spans = [sorted(generator.chance.sample(range(len(passage)), 2)) for _ in range(25)]
    texts = [
        generator.text(20) + passage[start:end] + generator.text(20)
        for start, end in spans
    ]
    texts += [f"{i}{letters[:window - 3]}{i * 7}" for i in range(60)]
    texts += [
        f"<{letters[-window:]}>",
        f"[{letters[-window:]}]",
        letters[-window + 1 :],
    ]
    texts += [
        "z" * window,
        "y" * (window + 1),
        "ab" * 700,
        (repeated_text := generator.text(100)) + "|" + repeated_text,
        "short",
        "short",
    ]
    rows = list(enumerate(texts)) + make_edge_case_rows(generator)
    result = remove_repeated_bytes(
        with_conflicting_columns(create_documents_df(spark, rows)), window, bucket_size
    )
    assert found(result) == Counter(brute_force_dedup(rows, window))
    assert_columns_preserved(result, "kept", "removed")


@pytest.mark.parametrize("most_splitters", [2, 100])
def test_finds_non_adjacent_suffix_matches_across_buckets(spark, most_splitters):
    bit_generator = TextGenerator(5, "0 1")
    rows = [
        (
            doc_id,
            bit_generator.text(4).replace(" ", "")
            + "="
            + "m" * 9
            + "="
            + bit_generator.text(4),
        )
        for doc_id in range(400)
    ]
    result = remove_repeated_bytes(
        create_documents_df(spark, rows),
        21,
        bucket_size=30,
        most_splitters=most_splitters,
    )
    assert found(result) == Counter(brute_force_dedup(rows, 21))


def test_finds_duplicate_at_end_of_very_long_text(spark):
    generator = TextGenerator(2)
    tail = generator.text(90)
    rows = [
        (1, f"{generator.text(150_000)} {tail}"),
        (2, f"{tail}."),
        (3, "a" * 200_000),
    ]
    assert found(remove_repeated_bytes(create_documents_df(spark, rows))) == Counter(
        brute_force_dedup(rows, 400)
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    expected = brute_force_dedup(
        table_rows(sample_corpus, "documents", "doc_id", "text"), 400
    )
    expected_hashed = [
        (*counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *counts, spans, kept_bytes in expected
    ]
    assert bag(suffix_array_dedup(spark, sample_corpus)) == Counter(expected_hashed)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).collect() == []


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([bytes(8), b"\xff" * 8, b"abcdefgh", b"abcdefgi"]),
            min_size=3,
            max_size=3,
        )
    )
)
def test_multikey_quicksort_matches_builtin_sort(rows):
    strings = [b"".join(row) for row in rows]
    order = multikey_quicksort(
        np.frombuffer(b"".join(strings), np.uint8).reshape(-1, 24)
    )
    assert [strings[i] for i in order] == sorted(strings) and sorted(order) == list(
        range(len(rows))
    )
