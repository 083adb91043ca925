from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    find_connected_components,
    create_documents_df,
    id_order,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from wardlens.llm.lines import dedup_lines
from wardlens.llm.prefixes import build_prefix_buckets
from wardlens.llm.shingles import Banding, band_keys, jaccard_matrix, paired_jaccard
from wardlens.sources.scratch import workspace

WHITESPACE_CHARS = " \t\n\r\x0b\x0c"


def shingles(line: str) -> set[str]:
    return {line[start : start + 5] for start in range(max(len(line) - 4, 1))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


def brute_force_dedup(rows: list[tuple]) -> Counter:
    docs = sorted(
        {row for row in rows if row[1] is not None}, key=lambda row: id_order(row[0])
    )
    shingle_sets = {
        line: shingles(line)
        for _, text in docs
        for line in text.split("\n")
        if line.strip(WHITESPACE_CHARS)
    }
    clusters = find_connected_components(
        shingle_sets,
        (
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if jaccard(shingle_sets[a], shingle_sets[b]) >= 0.8
        ),
    )
    seen, results = set(), {}
    for doc_id, text in docs:
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if line not in seen:
                retained_lines.append(line)
                seen |= clusters.get(line, set())
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results.get(row, (row[0], None, 0, 0)) for row in rows)


@pytest.mark.parametrize("options", [{}, {"crowd_size": 0}], ids=["tiles", "prefixes"])
def test_dedup_lines_matches_brute_force(spark, options):
    text_gen = TextGenerator(1)
    lines = [text_gen.text(text_gen.chance.randint(1, 40)) for _ in range(150)] + [
        "",
        " ",
        "ok",
        "ok",
        "ok!",
    ]
    for original in lines[:40]:
        lines += [
            text_gen.edited(original, text_gen.chance.randint(1, 4)) for _ in range(5)
        ] + [original]
    chained_line = text_gen.text(30)
    lines += [chained_line := text_gen.edited(chained_line) for _ in range(40)]
    text_gen.chance.shuffle(lines)
    rows = [
        (doc_id, "\n".join(["the same header", *lines[doc_id::60]]))
        for doc_id in range(60)
    ] + make_edge_case_rows(text_gen)

    result_df = dedup_lines(
        with_conflicting_columns(create_documents_df(spark, rows)),
        recall=0.9999,
        **options,
    )
    assert bag(
        result_df.select("doc_id", "text", "n_lines", "n_removed")
    ) == brute_force_dedup(rows)
    assert_columns_preserved(result_df)


def test_finds_all_duplicates_when_bucket_exceeds_tile_size(spark):
    text_gen = TextGenerator(2)
    template = text_gen.text(24)
    originals = [f"{template} {text_gen.text(4)} {i}" for i in range(900)]
    rows = list(enumerate(originals + [f"{line}!" for line in originals[::3]]))
    assert bag(
        dedup_lines(create_documents_df(spark, rows), recall=0.99999)
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("threshold", [0.8, 0.9])
def test_prefix_buckets_have_full_recall_and_few_false_positives(spark, threshold):
    text_gen = TextGenerator(4, " ".join("abcdefghijklmnopqrstuvwxyzé語"))
    template = text_gen.text(30)
    lines = [
        f"{template} {text_gen.text(text_gen.chance.randint(6, 10))}"
        for _ in range(500)
    ]
    lines = sorted(
        {
            *lines,
            *(line[:-trim_chars] for trim_chars, line in enumerate(lines[:25], 1)),
            "aaaaa",
            "aaaaaa",
        }
    )
    lines += ["012345678", "01234567", "0123456789ABCD", "123456789ABCD"]
    with workspace(spark, "test") as scratch:
        entries_df = build_prefix_buckets(
            create_df(spark, enumerate(lines), "line long, content string"),
            5,
            threshold,
            scratch,
        )
        buckets = [
            row[1]
            for row in entries_df.groupBy("bucket")
            .agg(F.collect_list(F.struct("*")))
            .collect()
        ]
    candidate_pairs = {
        frozenset((a.line, b.line))
        for rows in buckets
        for a, b in combinations(rows, 2)
        if a.indexed or b.indexed
    }
    all_pairs = list(combinations(enumerate(map(shingles, lines)), 2))
    similar_pairs = {
        frozenset((a, b))
        for (a, left), (b, right) in all_pairs
        if jaccard(left, right) >= threshold
    }
    assert (
        len(similar_pairs) > 10
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(all_pairs) / 10
    )


def test_long_lines_are_compared_without_truncation(spark):
    text_gen = TextGenerator(
        3, "".join(f"{chr(code)} " for code in range(0x4E00, 0x6E00))
    )
    head = text_gen.text(60_000)
    tail = text_gen.text(60_000)
    rows = [
        (1, f"{head} {tail}"),
        (2, f"{head} {text_gen.edited(tail, 50)}\nown"),
        (3, f"{head} {text_gen.text(60_000)}"),
    ]
    result_df = dedup_lines(create_documents_df(spark, rows))
    assert sorted(result_df.select("doc_id", "n_removed").collect()) == [
        (1, 0),
        (2, 1),
        (3, 0),
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("words", [8, 40, 300])
def test_default_bands_find_pairs_just_above_threshold(words):
    text_gen = TextGenerator(words)
    pairs = [
        (line, text_gen.edited(line, max(words // 11, 1)))
        for line in (text_gen.text(words) for _ in range(2500))
    ]
    pairs = [pair for pair in pairs if 0.8 <= jaccard(*map(shingles, pair)) < 0.85]
    left, right = (
        band_keys(lines, 5, Banding.with_recall(0.99, 0.8)) for lines in zip(*pairs)
    )
    assert len(pairs) > 100 and (left == right).any(axis=1).mean() >= 0.985


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text("ab é語🧪", min_size=5, max_size=30)] * 2),
        min_size=1,
        max_size=6,
    )
)
def test_jaccard_similarities_are_exact(pairs):
    left, right = zip(*pairs)
    expected = np.array(
        [[jaccard(shingles(a), shingles(b)) for b in right] for a in left]
    )
    assert np.array_equal(jaccard_matrix(left, right, 5), expected)
    assert np.array_equal(paired_jaccard(left, right, 5), expected.diagonal())
