"""Tests for the built-in queries and pipeline stages on sample and empty tables."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES
from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_test_data_dir,
    frame,
    collect_rows,
    run_concurrently,
    run_reference_sql,
)
from tillhouse.llm import __main__ as command
from tillhouse.llm import queries, recipe, stages

QUERIES = [
    "rule_verdicts",
    "quality_posteriors",
    "nearest_neighbours",
    "simhash_groups",
    "packed_pieces",
    "source_mix",
    "passages_removed",
    "token_file_contents",
]


def run_queries(spark, data_dir, names=("stages", *QUERIES)):
    """Run the named queries concurrently. The ``stages`` result lists each stage's input, then the final output."""

    def run_query(name):
        if name != "stages":
            return getattr(queries, name)(spark, data_dir).toArrow()
        stage_inputs = []

        def capture_input(stage):
            return lambda spark, docs_df, sf_dir: stage_inputs.append(
                docs_df.toArrow()
            ) or stage(spark, docs_df, sf_dir)

        packed_df = stages.run_stages(
            spark, [(label, capture_input(stage)) for label, stage in STAGES], data_dir
        )
        return [*stage_inputs, packed_df.toArrow()]

    return run_concurrently(spark, run_query, names)


@pytest.fixture(scope="module")
def sample():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="module")
def results(spark, sample):
    return run_queries(spark, sample)


def collect_texts_by_id(documents):
    return dict(collect_rows(documents.select(["doc_id", "text"])))


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_statistics_match_reference_sql(results, sample):
    expected = run_reference_sql(queries.rule_verdicts, sample, "base_statistics")
    assert_same_rows(
        collect_rows(results["rule_verdicts"].result().drop_columns(["kept", "score"])),
        expected,
    )


def test_source_targets_match_reference_sql(results, sample):
    actual = (
        results["source_mix"]
        .result()
        .select(["doc_id", "size", "source_size", "target"])
    )
    assert_same_rows(
        collect_rows(actual),
        run_reference_sql(queries.source_mix, sample, "source_targets"),
    )


def test_nearest_neighbour_recall_is_at_least_90_percent(results, sample):
    expected = {
        (row[0], row[2]): row[3]
        for row in run_reference_sql(
            queries.nearest_neighbours, sample, "exact_neighbours"
        )
    }
    actual = {
        (row[0], row[2]): row[3]
        for row in collect_rows(results["nearest_neighbours"].result())
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get(pair) == pytest.approx(score, rel=1e-12)
        for pair, score in expected.items()
    ) >= 0.9 * len(expected)


def test_checksums_match_reference_token_ids(results, sample):
    texts = sorted(
        collect_texts_by_id(pq.read_table(f"{sample}/documents.parquet")).items()
    )
    token_ids_by_doc = {
        doc_id: [*reference_token_ids(recipe.STORAGE_TOKENIZER, text), 2]
        for doc_id, text in texts
    }
    starts = accumulate(map(len, token_ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), checksum(ids))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), starts)
    ]
    assert_same_rows(collect_rows(results["token_file_contents"].result()), expected)


def test_packing_is_within_one_sequence_of_lower_bound(results):
    pieces = results["packed_pieces"].result()
    assert (
        len(pieces["sequence_id"].unique())
        <= sum(pieces["length"].to_pylist()) // recipe.SEQUENCE_TOKENS + 2
    )


def test_every_stage_takes_effect(results):
    raw, filtered, deduplicated, rewritten, mixed, packed = results["stages"].result()
    assert all(
        table.schema.types == raw.schema.types
        for table in (filtered, deduplicated, rewritten, mixed)
    )
    predictions = collect_rows(
        results["quality_posteriors"].result().select(["doc_id", "kept"])
    )
    assert collect_texts_by_id(filtered).keys() == {
        doc_id for doc_id, is_accepted in predictions if is_accepted
    }
    assert (
        len(raw)
        > len(filtered)
        > len(deduplicated)
        == len(deduplicated["text"].unique())
    )

    def count_shared_ngrams(documents):
        word_lists = [
            split_words(text) for text in collect_texts_by_id(documents).values()
        ]
        doc_frequencies = Counter(
            key
            for words in word_lists
            for key in {hash(ngram) for ngram in zip(*(words[i:] for i in range(50)))}
        )
        return sum(count > 1 for count in doc_frequencies.values())

    assert count_shared_ngrams(deduplicated) > count_shared_ngrams(rewritten) == 0
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_rows(rewritten.select(["text", "n_chars"]))
    )
    copy_counts = Counter(mixed["doc_id"].to_pylist())
    assert set(copy_counts.values()) == {1, 2} and set(collect_rows(mixed)) < set(
        collect_rows(rewritten)
    )
    assert (
        Counter(
            doc_id
            for doc_id, piece in collect_rows(packed.select(["doc_id", "piece"]))
            if not piece
        )
        == copy_counts
    )


def test_pipeline_handles_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    rng = random.Random(0)
    passage = prose(rng, 70)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, prose(rng, 30_000)),
        (None, "no id", None),
        *[(21, "a repeated row")] * 2,
    ]
    rows += [
        (22, f"{prose(rng, 99)} {passage}", None),
        (23, f"{passage} {prose(rng, 99)}", None),
    ]
    docs_df = (
        with_conflicting_columns(make_documents_df(spark, rows))
        .replace("en", None)
        .replace(0, None, "n_chars")
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    frame(
        spark, [(20, 1, None), (None, 0, 0), (21, None, 0)], LABELS_SCHEMA
    ).write.parquet(f"{tmp_path}/labels.parquet")

    *tables, packed = run_queries(spark, str(tmp_path), ["stages"])["stages"].result()
    _, filtered, deduplicated, rewritten, mixed = tables
    assert all(table.column_names == docs_df.columns for table in tables)
    assert len(filtered) == len(rows)
    assert Counter(deduplicated["doc_id"].to_pylist()) == dict.fromkeys(
        {row[0] for row in rows} - {1, 2}, 1
    )
    assert collect_texts_by_id(rewritten) == {
        **collect_texts_by_id(deduplicated),
        23: rows[-1][1].removeprefix(f"{passage} "),
    }
    token_count = sum(
        len(reference_token_ids(recipe.PACKING_TOKENIZER, text)) + 1
        for text in mixed["text"].to_pylist()
    )
    assert sum(packed["length"].to_pylist()) == token_count > 30_000


def test_empty_tables_produce_empty_results_with_same_schema(
    spark, results, sample, tmp_path
):
    for name in ("documents", "labels", "embeddings"):
        pq.write_table(
            pq.read_table(f"{sample}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    empty_results = run_queries(spark, str(tmp_path))
    assert [len(table) for table in empty_results["stages"].result()] == [0] * 6
    for name in QUERIES:
        assert (
            len(empty_results[name].result()),
            empty_results[name].result().schema,
        ) == (0, results[name].result().schema)


def test_cli_output_matches_query_result(spark, results, sample, tmp_path):
    arguments = [
        "--corpus",
        sample,
        "--output",
        f"{tmp_path}/out",
        "--query",
        "token_file_contents",
    ]
    command.run(spark, command.build_parser().parse_args(arguments))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"),
        collect_rows(results["token_file_contents"].result()),
    )
