import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    find_connected_components,
    create_documents_df,
    id_order,
    make_edge_case_rows,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from wardlens.llm.gray_index import link_similar_fingerprints, gray_rank
from wardlens.llm.queries import simhash_near_dedup
from wardlens.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    simhash_components,
)
from wardlens.sources.scratch import workspace


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_hamming_components(fingerprints: set[int], max_distance: int) -> dict:
    return find_connected_components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if (pair[0] ^ pair[1]).bit_count() <= max_distance
        ),
    )


def brute_force_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = find_hamming_components({simhash for _, simhash in fingerprints}, 2)
    return [
        (
            doc_id,
            f"{simhash:016x}",
            min(
                (
                    other_id
                    for other_id, other_simhash in fingerprints
                    if other_simhash in components[simhash]
                ),
                key=id_order,
            ),
        )
        for doc_id, simhash in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    generator = TextGenerator(1)
    texts = [generator.text(300) for _ in range(12)]
    texts += [
        generator.edited(text, num_edits)
        for text in texts
        for num_edits in (0, 1, 1, 2, 30)
    ]
    return list(
        enumerate([*texts, texts[0].upper(), "One", "one  TWO", "É b c"])
    ) + make_edge_case_rows(generator)


def test_components_match_brute_force(spark, rows):
    assert bag(
        simhash_components(with_conflicting_columns(create_documents_df(spark, rows)))
    ) == Counter(brute_force_components(rows))


def test_sample_corpus_matches_brute_force(spark, sample_corpus):
    expected = brute_force_components(
        table_rows(sample_corpus, "documents", "doc_id", "text")
    )
    assert bag(simhash_near_dedup(spark, sample_corpus)) == Counter(expected)


def test_dedup_keeps_one_row_per_component(spark, rows):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = Counter(
        doc_id
        for doc_id, _, component in set(brute_force_components(rows))
        if doc_id == component
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected
    assert_columns_preserved(deduplicated_df)


@pytest.mark.parametrize(("block_size", "distance"), [(40, 2), (10_000, 3)])
def test_gray_index_components_match_brute_force(spark, block_size, distance):
    rng = random.Random(block_size)
    fingerprints = [
        0,
        2**64 - 1,
        *(rng.getrandbits(64) for _ in range(60)),
        *(rng.getrandbits(56) for _ in range(60)),
    ]
    for _ in range(700):
        flipped_bits = rng.sample(
            [*range(52, 64), *range(0, 52, 7)], rng.randint(1, distance + 1)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_df = create_df(
        spark,
        [((fingerprint + 2**63) % 2**64 - 2**63,) for fingerprint in set(fingerprints)],
        "bits long",
    )
    with workspace(spark, "test") as scratch:
        edges = [
            (a % 2**64, b % 2**64)
            for a, b in link_similar_fingerprints(
                signed_df, distance, scratch, block_size
            ).collect()
        ]
    assert find_connected_components(fingerprints, edges) == find_hamming_components(
        set(fingerprints), distance
    )


def test_gray_rank_inverts_gray_code():
    ranks = np.array([0, 1, 2, 3, 1000, 2**63, 2**64 - 1], np.uint64)
    assert np.array_equal(gray_rank(ranks ^ (ranks >> np.uint64(1))), ranks)


def test_long_text_does_not_overflow_bit_counters():
    text = "a b c " * 25_000 + TextGenerator(2).text(3000)
    assert compute_simhash(text.encode()) == reference_simhash(text)


def test_empty_input_returns_no_rows(spark):
    assert simhash_components(create_documents_df(spark, [])).collect() == []
