import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, collect_rows
from tillhouse.llm import golay, simhash


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42) for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {frozenset(component) for component in components.values()}


def flip_random_bits(rng, value, num_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def test_fingerprints_match_reference_simhash():
    rng = random.Random(0)
    for texts in (
        [*EDGE_CASE_TEXTS, *(prose(rng, size) for size in (3, 4, 5, 6, 3000))],
        [None],
    ):
        fingerprints = simhash.fingerprint_texts(pa.array(texts, pa.string()), 4)
        assert fingerprints.view(np.uint64).tolist() == [
            reference_simhash(text) for text in texts
        ]


def test_perfect_golay_code_maps_each_word_to_one_or_six_nearby_codewords():
    word_indices, _ = golay.nearby_codewords(np.arange(2**11))
    assert Counter(np.bincount(word_indices).tolist()) == {1: 1 + 23 + 253, 6: 1771}


def test_fingerprints_within_hamming_distance_five_share_a_key():
    rng = random.Random(1)
    fingerprints = [rng.getrandbits(64) for _ in range(20_000)]
    near_duplicates = [
        flip_random_bits(rng, fingerprint, rng.randint(3, 5))
        for fingerprint in fingerprints
    ]
    left, right = (
        set(
            zip(*(array.tolist() for array in golay.fuzzy_keys(to_signed_int64(batch))))
        )
        for batch in (fingerprints, near_duplicates)
    )
    assert len({i for i, _ in left & right}) == len(fingerprints)


@pytest.mark.parametrize("bucket_size", [16_384, 100])
def test_connected_components_match_brute_force_even_with_skewed_buckets(
    spark, bucket_size
):
    rng = random.Random(2)
    fingerprints = [rng.getrandbits(64) for _ in range(50)]
    fingerprints += [
        flip_random_bits(rng, fingerprints[0], rng.randint(2, 6)) for _ in range(250)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_random_bits(rng, rng.choice(fingerprints), rng.randint(3, 5))
        )
    nodes = to_signed_int64(sorted(set(fingerprints))).tolist()
    reference_edges = [
        (src, dst)
        for src in nodes
        for dst in nodes
        if ((src ^ dst) % 2**64).bit_count() <= 4
    ]
    edges_df = simhash.build_similarity_edges(
        frame(spark, zip(nodes), "fingerprint long"), 4, bucket_size
    )
    assert reference_connected_components(
        nodes, collect_rows(edges_df)
    ) == reference_connected_components(nodes, reference_edges)


def test_component_id_is_min_doc_id_and_dedup_keeps_one_row_per_component(spark):
    rng = random.Random(3)
    original = prose(rng, 3000)
    unrelated = prose(rng, 80)
    null_id_text = prose(rng, 80)
    rows = [
        (9, original),
        (5, original + " more"),
        (7, original.replace("k", "K")),
        (None, original),
    ]
    rows += [
        (2, unrelated),
        (2, unrelated),
        (2, unrelated + " "),
        (3, None),
        (4, " "),
        (None, null_id_text),
        (None, null_id_text),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    components_df = simhash.find_near_duplicates(docs_df)
    assignments = Counter(collect_rows(components_df.select("doc_id", "component_id")))
    assert assignments == {
        (9, 5): 1,
        (5, 5): 1,
        (7, 5): 1,
        (None, 5): 1,
        (2, 2): 3,
        (3, 3): 1,
        (4, 3): 1,
        (None, None): 2,
    }
    deduplicated_df = simhash.select_representatives(docs_df, components_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row[0] for row in collect_rows(deduplicated_df)) == {
        5: 1,
        2: 1,
        3: 1,
        None: 1,
    }


def test_rejects_max_distance_beyond_recall_guarantee(spark):
    with pytest.raises(ValueError):
        simhash.build_similarity_edges(
            frame(spark, [], "fingerprint long"), max_distance=6
        )
