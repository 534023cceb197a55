import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_rows
from tillhouse.llm import packing, recipe
from tillhouse.llm.genetic import GeneticBinPacker
from tillhouse.llm.tokenizing import Vocabulary


def generate_triplet_lengths(num_bins):
    """Generate triplets of lengths that exactly fill ``num_bins`` bins of 1000, an optimum best-fit decreasing misses."""
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, 300, num_bins)
    return rng.permutation(np.concatenate([first, second, 1000 - first - second]))


def validate_and_count_sequences(packed_df, capacity):
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length").fillna(0))
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def test_crossover_assigns_each_item_once_and_inherits_a_donor_bin():
    packer = GeneticBinPacker(
        generate_triplet_lengths(40), 1000, np.random.default_rng(1)
    )
    receiver, *_, donor = packer.founders(4)
    for _ in range(50):
        child = packer.crossover(receiver, donor)
        bin_loads = np.bincount(child, packer.lengths)
        assert len(child) == 120 and 0 < bin_loads.min() and bin_loads.max() <= 1000
        assert any(len(set(child[donor == bin_id])) == 1 for bin_id in set(donor))


def test_genetic_packing_beats_best_fit_decreasing_and_is_deterministic(spark):
    lengths = generate_triplet_lengths(60)
    greedy_bin_count = (
        GeneticBinPacker(lengths, 1000, np.random.default_rng(0)).founders(1)[0].max()
        + 1
    )
    pieces_df = frame(spark, enumerate(lengths.tolist()), "doc_id long, length long")
    packed_df = packing.pack_pieces(pieces_df, 1000)
    assert 60 <= validate_and_count_sequences(packed_df, 1000) < greedy_bin_count
    assert_same_rows(packed_df, packing.pack_pieces(pieces_df, 1000))


def test_documents_split_only_at_capacity_and_round_trip_through_sequences(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *(prose(rng, rng.randint(1, 40)) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    vocabulary = Vocabulary.load(spark, recipe.PACKING_TOKENIZER)
    pieces_df = packing.split_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary, 1, 64
    )
    packed_df = packing.pack_pieces(
        pieces_df, 64, packing.EvolutionConfig(shard_pieces=100)
    ).checkpoint()
    validate_and_count_sequences(packed_df, 64)

    tokenized_docs = [
        (doc_id, [*reference_token_ids(recipe.PACKING_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in tokenized_docs
        for start in range(0, len(ids), 64)
    ]
    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in packing.build_sequences(packed_df).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length])
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)


def test_packing_handles_duplicates_empty_pieces_and_conflicting_columns(spark):
    rows = [(5, "kept", -1)] * 40 + [
        (0, "kept", -1),
        (None, "kept", -1),
        (10, "kept", -1),
    ]
    packed_df = packing.pack_pieces(
        frame(spark, rows, "length long, row string, offset int"), 10
    ).checkpoint()
    assert validate_and_count_sequences(packed_df, 10) == 21
    assert Counter(collect_rows(packed_df.select("length", "row"))) == Counter(
        row[:2] for row in rows
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="outside"):
        packing.pack_pieces(frame(spark, [(11,)], "length long"), 10)
