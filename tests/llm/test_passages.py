import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows
from tillhouse.llm.passages import PassageRemover
from tillhouse.llm.suffixes import Suffixes, find_frequent_ngrams
from tillhouse.llm.words import Words


def brute_force_dedup(rows, ngram_size):
    """Remove n-grams that also occur under a smaller ID, yielding (doc_id, remaining words, removed count) per row."""

    def get_ngrams(words):
        return [
            tuple(words[start : start + ngram_size])
            for start in range(len(words) - ngram_size + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in sorted(rows, reverse=True):
        min_id_by_ngram.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        yield doc_id, [
            word for i, word in enumerate(words) if i not in removed_indices
        ], len(removed_indices)


def assert_matches_brute_force(spark, remover, rows):
    report_df = remover.report(make_documents_df(spark, rows)).select(
        "doc_id", "text", "n_removed_words"
    )
    actual = [
        (doc_id, split_words(text), removed_count)
        for doc_id, text, removed_count in collect_rows(report_df)
    ]
    assert_same_rows(actual, brute_force_dedup(rows, remover.min_words))


@pytest.mark.parametrize(
    "anchor_words, part_documents", [(3, 1000), (3, 2), (1, 7), (10, 3)]
)
def test_dedup_matches_brute_force_on_small_vocabulary(
    spark, anchor_words, part_documents
):
    rng = random.Random(anchor_words)
    texts = [
        " ".join(rng.choices("abc", [6, 3, 1], k=rng.randint(0, 70)))
        for _ in range(150)
    ]
    rows = [
        (rng.randint(-20, 100), text)
        for text in [*texts, "a " * 90, "a " * 12, "a b " * 40, "b a " * 30]
    ]
    assert_matches_brute_force(
        spark, PassageRemover(10, anchor_words, part_documents), rows
    )


def test_dedup_matches_brute_force_on_overlapping_excerpts(spark):
    rng = random.Random(5)
    source_words = prose(rng, 200).split()
    excerpts = [
        source_words[start : start + rng.randint(45, 70)]
        for start in rng.choices(range(140), k=80)
    ]
    rows = [
        (doc_id, f"{prose(rng, 30)} {' '.join(words)} {prose(rng, 30)}")
        for doc_id, words in enumerate(excerpts)
    ]
    long_text = prose(rng, 40_000)
    assert_matches_brute_force(
        spark,
        PassageRemover(part_documents=10),
        [*rows, (90, long_text), (91, long_text[999:])],
    )


def test_windows_partially_overlapping_a_frequent_passage_are_anchored_outside_it():
    rng = random.Random(7)
    passage = prose(rng, 80)
    texts = [
        f"{prose(rng, 60)} a{i} {passage} z{i} {prose(rng, 60)}" for i in range(40)
    ]
    words = Words(pa.array(texts))
    suffixes = Suffixes.select(
        words, 50, 12, find_frequent_ngrams(words, 12, min_texts=3)[0]
    )
    _, anchor_indices, anchor_counts = np.unique(
        suffixes.anchors, return_inverse=True, return_counts=True
    )
    is_shared = anchor_counts[anchor_indices] > 1
    starts = (suffixes.starts - words.offsets[suffixes.owners])[is_shared]
    assert starts.min() == 61 and (starts + suffixes.lengths[is_shared]).max() == 141


def test_removal_requires_fifty_shared_words_and_ignores_whitespace(spark):
    passage_words = [f"w{i}" for i in range(50)]
    short_passage = " ".join(passage_words[1:])
    rows = [
        (1, " ".join(passage_words)),
        (2, "é  before\n" + "\t ".join(passage_words) + "\n after\n"),
        (3, f"x {short_passage} y"),
    ]
    spans = [{"start": 2, "end": 52}]
    expected = [
        (*rows[0], 50, 0, []),
        (2, "é  before\nafter\n", 53, 50, spans),
        (*rows[2], 51, 0, []),
    ]
    assert_same_rows(PassageRemover().report(make_documents_df(spark, rows)), expected)


def test_rewrite_preserves_schema_and_edge_case_rows_and_drops_only_emptied_documents(
    spark,
):
    text = prose(random.Random(6), 60)
    retained_rows = [
        *enumerate(EDGE_CASE_TEXTS, 10),
        (1, text),
        (1, text),
        (None, text),
    ]
    docs_df, expected_df = (
        with_conflicting_columns(make_documents_df(spark, rows))
        for rows in ([*retained_rows, (2, text)], retained_rows)
    )
    rewritten_df = PassageRemover().rewrite(docs_df)
    assert rewritten_df.dtypes == docs_df.dtypes
    assert_same_rows(rewritten_df, expected_df)
