import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_rows
from tillhouse.llm import recipe, token_counts
from tillhouse.llm.segment_tree import SegmentTree
from tillhouse.llm.tokenizing import Vocabulary

FRAGMENTS = [
    "",
    " ",
    "  ",
    "\n",
    "'",
    "s",
    "ll",
    ".",
    "é",
    "́",
    " ",
    "😀",
    "12",
    "word",
]


def random_edits(rng, text):
    """Return random non-overlapping edits and the text after applying them."""
    offsets = sorted(
        rng.sample(range(len(text) + 1), min(rng.randint(0, 6), len(text) + 1))
    )
    edits = []
    for start, limit in reversed(list(zip(offsets, [*offsets[1:], len(text)]))):
        length = min(rng.choice([0, 1, 2, 300]), limit - start)
        replacement = prose(rng, 200) if rng.random() < 0.05 else rng.choice(FRAGMENTS)
        text = text[:start] + replacement + text[start + length :]
        edits.append({"start": start, "length": length, "replacement": replacement})
    return edits, text


def test_segment_tree_skips_empty_leaves_and_maintains_sums():
    tree = SegmentTree.over(np.array([[4, 1], [3, 2], [5, 3], [2, 4], [1, 5]]))
    tree.replace(1, np.array([[0, 0], [6, 7]]))
    assert tree.tokens == 17
    assert (
        list(map(tree.locate, (-1, 3, 4, 12, 99)))
        == [(0, 0, 4)] * 2 + [(2, 4, 10)] + [(4, 12, 13)] * 2
    )
    assert (
        SegmentTree.from_bytes(tree.to_bytes()).sums.tolist()
        == SegmentTree.over(tree.leaves).sums.tolist()
    )


@pytest.mark.parametrize("file", [recipe.STORAGE_TOKENIZER, recipe.PACKING_TOKENIZER])
def test_incremental_counts_match_full_tokenization_after_multiple_edit_batches(
    spark, file
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 400))) for _ in range(300)),
    ]
    vocabulary = Vocabulary.load(spark, file)
    counts_df = token_counts.count(
        make_documents_df(spark, enumerate(texts)), vocabulary
    )
    for _ in range(4):
        edits, texts = zip(*(random_edits(rng, text) for text in texts))
        edits_df = frame(
            spark, enumerate(edits), f"doc_id long, edits {token_counts.EDITS_TYPE}"
        )
        counts_df = token_counts.apply_edits(
            counts_df.join(edits_df, "doc_id"), F.col("edits"), vocabulary
        )
    expected = [
        (doc_id, text, len(reference_token_ids(file, text)))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(counts_df.select("doc_id", "text", "n_tokens"), expected)


def test_edit_table_handles_edge_cases_and_retokenizes_long_text_incrementally(spark):
    long_text = prose(random.Random(1), 50_000)
    rows = [
        (1, "abcdef"),
        (1, "abcdef"),
        (2, None),
        (3, None),
        (4, "abc"),
        (None, "no id"),
        (5, long_text),
    ]
    edits = [
        (1, 1, 3, "X"),
        (1, 2, 3, "Y"),
        (1, 2, 3, "Y"),
        (2, 9, 9, "new"),
        (4, -2, 3, None),
        (4, None, 1, "no"),
    ]
    edits += [
        (4, 99, None, "!"),
        (5, 70_000, 4, "edited"),
        (6, 0, 0, "no such document"),
    ]
    vocabulary = Vocabulary.load(spark, recipe.STORAGE_TOKENIZER)
    counts_df = token_counts.count(
        with_conflicting_columns(make_documents_df(spark, rows)), vocabulary
    )
    edits_df = frame(
        spark, edits, "doc_id long, start long, length long, replacement string"
    )
    edited_df = token_counts.apply_edit_table(
        with_conflicting_columns(counts_df), edits_df, vocabulary
    )
    actual = collect_rows(
        edited_df.select("doc_id", "text", "n_tokens", "encoded_chars")
    )

    texts = [
        "aXYf",
        "aXYf",
        "new",
        None,
        "bc!",
        "no id",
        f"{long_text[:70_000]}edited{long_text[70_004:]}",
    ]
    expected = [
        (row[0], text, len(reference_token_ids(recipe.STORAGE_TOKENIZER, text)))
        for row, text in zip(rows, texts)
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    assert max(row[3] for row in actual) < 400


def test_rows_without_segment_tree_are_fully_tokenized_before_edits(spark):
    vocabulary = Vocabulary.load(spark, recipe.STORAGE_TOKENIZER)
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    combined_df = (
        token_counts.count(docs_df, vocabulary)
        .unionByName(docs_df, allowMissingColumns=True)
        .repartition(1)
    )
    edited_df = token_counts.apply_edits(
        combined_df, F.expr("array(struct(0, 0, 'New '))"), vocabulary
    )
    pairs = [(text, f"New {text or ''}") for text in EDGE_CASE_TEXTS]
    expected = [
        tuple(len(reference_token_ids(recipe.STORAGE_TOKENIZER, text)) for text in pair)
        for pair in pairs
    ]
    assert_same_rows(edited_df.select("n_tokens_before", "n_tokens"), expected * 2)
