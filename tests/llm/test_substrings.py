import hashlib
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    id_order,
    make_edge_case_rows,
    find_covered_spans,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag
from wardlens.llm.queries import substring_dedup
from wardlens.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows: list[tuple], window: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        covered = [False] * len(words)
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                covered[start : start + window] = [True] * window
            seen.add(ngram)
        kept_text = " ".join(
            word for word, is_removed in zip(words, covered) if not is_removed
        )
        results[doc_id, text] = (
            doc_id,
            len(words),
            sum(covered),
            tuple(find_covered_spans(covered)),
            kept_text,
        )
    return [results[row] for row in rows]


def found(result) -> Counter:
    return Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(row.removed), row.kept)
        for row in result.collect()
    )


def test_removals_match_brute_force(spark):
    generator = TextGenerator(1)
    passage = generator.text(150).split()
    window_text = generator.text(20)
    spans = [sorted(generator.chance.sample(range(len(passage)), 2)) for _ in range(30)]
    texts = [
        " ".join([generator.text(9), *passage[start:end], generator.text(9)])
        for start, end in spans
    ]
    texts += [generator.edited(" ".join(passage), 3) for _ in range(8)] + [
        "\t\n ".join(passage),
        " ".join(passage).upper(),
    ]
    texts += [
        window_text,
        f"a {window_text} b",
        window_text.partition(" ")[2],
        "la " * 20,
        "na " * 21,
        "a b c " * 30,
    ]
    texts += [
        "few",
        "few",
        texts[3],
        f"{(repeated_text := generator.text(45))} | {repeated_text}",
    ]
    generator.chance.shuffle(texts)
    rows = list(enumerate(texts)) + make_edge_case_rows(generator)
    result = remove_repeated_passages(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert found(result) == Counter(brute_force_dedup(rows, 20))
    assert_columns_preserved(result, "kept", "removed")


@pytest.mark.parametrize("window", [1, 6, 11])
def test_graph_with_branches_and_cycles_matches_brute_force(spark, window):
    rng = TextGenerator(window).chance
    rows = [
        (doc_id, " ".join(rng.choices("ab", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    assert found(
        remove_repeated_passages(create_documents_df(spark, rows), window)
    ) == Counter(brute_force_dedup(rows, window))


def test_removes_very_long_duplicate_passage(spark):
    text = TextGenerator(2).text(80_000)
    rows = [(2, f"start {text}"), (1, f"{text} end")]
    assert found(remove_repeated_passages(create_documents_df(spark, rows))) == Counter(
        brute_force_dedup(rows, 20)
    )


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    expected = brute_force_dedup(
        table_rows(sample_corpus, "documents", "doc_id", "text"), 20
    )
    expected_hashed = [
        (*counts, hashlib.sha256(kept_text.encode()).hexdigest())
        for *counts, _, kept_text in expected
    ]
    assert bag(substring_dedup(spark, sample_corpus)) == Counter(expected_hashed)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
