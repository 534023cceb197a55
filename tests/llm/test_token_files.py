import heapq
import random
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
    unpack_token_ids,
    with_conflicting_columns,
)
from tests.support import collect_rows, create_session_with_conf
from tillhouse.llm import recipe, token_files
from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.huffman import HuffmanCode, code_lengths
from tillhouse.llm.tokenizing import Vocabulary


def test_length_limited_code_matches_brute_force_optimum():
    rng = np.random.default_rng(0)
    valid_lengths = np.array(
        [
            candidate
            for candidate in product(range(1, 5), repeat=7)
            if sum(2.0**-bits for bits in candidate) <= 1
        ]
    )
    for _ in range(50):
        counts = 2 ** rng.integers(0, 12, 7)
        lengths = code_lengths(counts, 4).astype(int)
        assert lengths.max() <= 4 and (2.0**-lengths).sum() == 1
        assert lengths @ counts == (valid_lengths @ counts).min()


def test_encoded_size_matches_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(1).integers(0, 500, 1000)
    heap = sorted(counts[counts > 0].tolist())
    expected_bits = 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert code_lengths(counts, 24) @ counts == expected_bits


def test_codes_are_canonical_and_rows_are_byte_aligned():
    encoded = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8), 2).encode(
        np.array([0, 1, 3, 4, 4]), np.array([0, 4, 5])
    )
    assert encoded.data[:3].tolist() == [0b110_0_111_1, 0b0_0000000, 0b10_000000]
    assert (encoded.byte_offsets.tolist(), encoded.checkpoints.tolist()) == (
        [0, 2, 3],
        [0, 4, 0],
    )


@pytest.mark.parametrize("different, max_bits", [(1, 1), (2, 1), (45, 24), (45, 6)])
def test_token_ids_round_trip_and_blocks_decode_independently(different, max_bits):
    rng = np.random.default_rng(2)
    code = HuffmanCode(code_lengths(2 ** np.arange(different), max_bits), 16)
    counts = np.array([100, 1, 16, 17, *rng.integers(1, 40, 200)])
    ids = rng.integers(0, different, counts.sum())
    encoded = code.encode(ids, lengths_to_offsets(counts))
    assert code.decode(encoded, counts).tolist() == ids.tolist()
    assert (
        code.decode_blocks(
            encoded.data, encoded.checkpoints[3:4], np.array([16])
        ).tolist()
        == ids[48:64].tolist()
    )


def test_rejects_max_bits_too_small_for_vocabulary():
    with pytest.raises(ValueError):
        code_lengths(np.ones(5, int), 2)


def test_token_files_store_all_documents_in_order_and_support_range_reads(
    spark, tmp_path
):
    spark = create_session_with_conf(spark, {"spark.sql.shuffle.partitions": "8"})
    rng = random.Random(3)
    texts = [*EDGE_CASE_TEXTS, prose(rng, 5000), *(prose(rng, 60) for _ in range(80))]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((7 * i, text) for i, text in enumerate(texts)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rng.sample(rows, len(rows)))
    )
    vocabulary = Vocabulary.load(spark, recipe.STORAGE_TOKENIZER)
    token_files.write(
        docs_df, str(tmp_path), vocabulary, end_id=2, block_ids=32, shard_ids=8000
    )

    tokenized_docs = [
        [*reference_token_ids(recipe.STORAGE_TOKENIZER, text), 2] for _, text in rows
    ]
    starts = list(accumulate(map(len, tokenized_docs), initial=0))
    actual = collect_rows(token_files.read(spark, str(tmp_path)).orderBy("start"))
    assert [(*row[:3], unpack_token_ids(row[3])) for row in actual] == [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(rows, starts, tokenized_docs)
    ]

    shards = [
        pq.read_table(path) for path in sorted((tmp_path / "shards").glob("part-*"))
    ]
    assert (
        len(shards) > 2
        and [start for shard in shards for start in shard["start"].to_pylist()]
        == starts[:-1]
    )
    assert (
        sum(len(bits) for shard in shards for bits in shard["bits"].to_pylist())
        < starts[-1]
    )

    token_stream = [token for ids in tokenized_docs for token in ids]
    for start, end in [
        (0, 5),
        (1001, 1002),
        (starts[-20] - 70, starts[-1] + 9),
        (40, 40),
    ]:
        chunks = sorted(
            collect_rows(
                token_files.read_range(spark, str(tmp_path), start, end).select(
                    "start", "ids"
                )
            )
        )
        assert [
            token for _, chunk in chunks for token in unpack_token_ids(chunk)
        ] == token_stream[start:end]
