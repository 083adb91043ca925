import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    TextGenerator,
    assert_columns_preserved,
    create_documents_df,
    make_edge_case_rows,
    table_rows,
    with_conflicting_columns,
)
from tests.support import bag, create_df
from wardlens.llm.genetic import Island
from wardlens.llm.packing import EvolutionConfig, assemble_sequences, pack_pieces
from wardlens.llm.queries import best_fit_packing
from wardlens.llm.tokens import WordEncoder, tokenize_and_chunk, encoder_for

FRAGMENTS = [" ", "  ", "\n", "\t", "\u00a0", "\u2003", "\x1f", "<|endoftext|>"]
FRAGMENTS += ["a", "The", "é", "語", "🧪", "'s", "'", "7", ","]


def expected_pieces(
    rows: list[tuple], tokenizer_file: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece_index, (start, end) in enumerate(
            pairwise([0, *sorted(range(len(token_ids), 0, -capacity))])
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    token_ids[start:end].tobytes(),
                )
            )
    return pieces


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within ``capacity``, and return the number of sequences."""
    sequences = defaultdict(list)
    for row in packed_rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert (
            list(offsets) == [0, *accumulate(lengths)][:-1] and sum(lengths) <= capacity
        )
    return len(sequences)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit_capacity = min(
            (free for free in remaining_capacities if free >= length), default=capacity
        )
        if best_fit_capacity < capacity:
            remaining_capacities.remove(best_fit_capacity)
        remaining_capacities.append(best_fit_capacity - length)
    return len(remaining_capacities)


@pytest.fixture(scope="module")
def encoders(tokenizer_file):
    return encoder_for(
        Path(tokenizer_file).read_text(encoding="utf-8")
    ), Tokenizer.from_file(tokenizer_file)


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_cached_word_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    assert isinstance(encoder, WordEncoder)
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunking_preserves_all_token_ids(spark, tokenizer_file, name):
    text_gen = TextGenerator(1)
    tokenizer_path = str(Path(tokenizer_file).with_name(name))
    rows = [
        (1, " a" * 63),
        (2, " a" * 64),
        (3, " a" * 127),
        (4, text_gen.text(40_000)),
    ] + make_edge_case_rows(text_gen)
    pieces_df = tokenize_and_chunk(
        with_conflicting_columns(create_documents_df(spark, rows)),
        tokenizer_path,
        64,
        2,
    )
    assert bag(pieces_df) == Counter(expected_pieces(rows, tokenizer_path, 64))


def test_multi_pool_packing_assigns_all_pieces_and_outperforms_best_fit_decreasing(
    spark,
):
    rng = random.Random(2)
    lengths = [rng.randint(200, 500) for _ in range(3000)] + [1024, 1024, 1, 1]
    pieces_df = with_conflicting_columns(create_df(spark, zip(lengths), "length long"))
    result_df = pack_pieces(pieces_df, 1024, EvolutionConfig(pool_size=150))
    packed_rows = result_df.collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    assert validate_and_count_sequences(packed_rows, 1024) < best_fit_decreasing(
        lengths, 1024
    )
    assert_columns_preserved(result_df)


@pytest.mark.parametrize(("leftovers", "sequences"), [(0, 16), (1, 10)])
def test_partially_filled_sequences_are_repacked_across_pools(
    spark, leftovers, sequences
):
    pieces_df = create_df(spark, [(25,)] * 40, "length long")
    packed_rows = pack_pieces(
        pieces_df, 100, EvolutionConfig(epochs=1, pool_size=5, leftovers=leftovers)
    ).collect()
    assert (
        len(packed_rows) == 40
        and validate_and_count_sequences(packed_rows, 100) == sequences
    )


def test_evolution_improves_on_initial_population():
    lengths = np.sort(np.random.default_rng(3).integers(20, 101, 120))[::-1]
    island = Island(lengths, 150, seed="test")
    island.found(6)
    initial_cost = island.cost(island.population[0])
    island.evolve(500)
    assert (
        island.fewest_bins()
        <= island.cost(island.population[0])[0]
        <= best_fit_decreasing(lengths.tolist(), 150)
    )
    assert (
        island.cost(island.population[0]) < initial_cost
        or initial_cost[0] == island.fewest_bins()
    )
    assert all(
        np.bincount(packing, lengths).max() <= 150 for packing in island.population
    )


def test_crossover_inserts_donor_bins_and_removes_overlapping_host_bins():
    island = Island(np.array([6, 5, 4, 3]), 10, seed="test")
    child = island.crossover(host=np.array([0, 1, 2, 0]), donor=np.array([0, 1, 0, 2]))
    assert child.tolist() == [3, 1, 3, -1]
    assert island.best_fit(child).tolist() == [1, 0, 1, 0]


def test_assemble_sequences_concatenates_pieces(spark, tokenizer_file):
    text_gen = TextGenerator(4)
    docs = create_documents_df(spark, [(i, text_gen.text(i)) for i in range(30)])
    packed_df = pack_pieces(tokenize_and_chunk(docs, tokenizer_file, 50, 2), 50)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.collect()
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in pieces
    )
    assert sum(map(len, sequences.values())) == 4 * sum(row.length for row in pieces)


def test_packs_sample_corpus(spark, sample_corpus, tokenizer_file):
    expected = expected_pieces(
        table_rows(sample_corpus, "documents", "doc_id", "text"), tokenizer_file, 1024
    )
    packed_rows = best_fit_packing(spark, sample_corpus).collect()
    assert Counter(row[:5] for row in packed_rows) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    assert validate_and_count_sequences(packed_rows, 1024) <= best_fit_decreasing(
        [row.length for row in packed_rows], 1024
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(create_df(spark, [(length,), (5,)], "length long"), 10)


def test_handles_empty_input(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_and_chunk(create_documents_df(spark, []), tokenizer_file, 8, 2), 8
        ).collect()
        == []
    )
