import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import frame, collect_rows
from tillhouse.llm import quality_rules
from tillhouse.llm.boosting import BoostingConfig
from tillhouse.llm.text_statistics import compute_text_counts


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_indices),
        "n_different_words": len(set(words)),
        "n_stutters": sum(map(str.__eq__, words, words[1:])),
    }


def test_text_counts_match_reference_implementation():
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#é "], [9, 3, 1, 1], k=size))
        for size in range(60)
    ]
    texts = [*EDGE_CASE_TEXTS, *repetitive_texts, *repetitive_texts, prose(rng, 30_000)]
    for batch in (texts, [None], [""]):
        counts = compute_text_counts(pa.array(batch, pa.string()))
        for i, text in enumerate(batch):
            expected = reference_counts(text)
            assert {name: counts[name][i] for name in expected} == expected


@pytest.mark.parametrize("direction", [1, -1])
def test_monotonic_constraint_holds_on_non_monotonic_data(direction):
    rng = np.random.default_rng(0)
    features = rng.random((2000, 2))
    labels = (
        np.sin(12 * features[:, 0]) + features[:, 1] + direction * features[:, 0] > 0.5
    ).astype(float)
    grid = np.array(
        [(x, y) for y in np.linspace(0, 1, 20) for x in np.linspace(-1, 2, 200)]
    )

    def compute_score_deltas(constraints):
        return direction * np.diff(
            BoostingConfig()
            .fit(features, labels, constraints)
            .log_odds(grid)
            .reshape(20, 200)
        )

    assert (
        compute_score_deltas([direction, 0]).min()
        >= -1e-12
        > compute_score_deltas([0, 0]).min()
    )


def test_boosted_trees_generalize_feature_interaction_to_held_out_rows():
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    model = BoostingConfig().fit(
        features[:2000], labels[:2000].astype(float), [0, 0, 0]
    )
    assert np.mean((model.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.97


def test_rejects_unlabelled_junk_and_keeps_unlabelled_prose(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, (junk if doc_id % 4 == 0 else prose)(rng, rng.randint(30, 200)))
        for doc_id in range(400)
    ]
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id % 4 > 0), 0) for doc_id in range(200)] + [(300, None, 0)],
        LABELS_SCHEMA,
    )
    predictions_df = quality_rules.train_and_classify(
        with_conflicting_columns(make_documents_df(spark, rows)), labels_df
    )
    assert dict(collect_rows(predictions_df.select("doc_id", "kept"))) == {
        doc_id: doc_id % 4 > 0 for doc_id in range(400)
    }


def test_falls_back_to_base_rules_without_labels(spark):
    def make_text(num_unique, num_repeated=0):
        repeated_words = [f"r{i}" for i in range(num_repeated // 2)]
        return " ".join(
            [*repeated_words, *map(str, range(num_unique)), *repeated_words]
        )

    rows = [
        (1, make_text(19)),
        (2, make_text(20)),
        (3, make_text(70, 30)),
        (4, make_text(69, 30)),
        (5, None),
        (None, ""),
        (2, make_text(20)),
    ]
    predictions_df = quality_rules.train_and_classify(
        make_documents_df(spark, rows), frame(spark, [], LABELS_SCHEMA)
    )
    actual = Counter(
        collect_rows(predictions_df.select("doc_id", "base_failed", "kept"))
    )
    expected_failures = {(doc_id, True, False): 1 for doc_id in (1, 4, 5, None)}
    assert actual == {(2, False, True): 2, (3, False, True): 1, **expected_failures}
