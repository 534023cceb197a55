import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import assert_same_rows, frame, physical_plan, collect_rows
from tillhouse.llm import recipe
from tillhouse.llm.apportionment import sainte_lague
from tillhouse.llm.mixing import Mixture


def reference_sainte_lague(votes, seats):
    allocation = [0] * len(votes)
    for _ in range(seats if any(votes) else 0):
        allocation[
            max(
                range(len(votes)),
                key=lambda party: (
                    Fraction(votes[party], 2 * allocation[party] + 1),
                    -party,
                ),
            )
        ] += 1
    return allocation


def reference_capped_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, weights.keys() - capped.keys())
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * scale > 2 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: capped.get(source, weights[source] * scale) for source in sizes
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "￿", "", None], [12, 1, 2, 3, 2, 1, 1, 2], k=900
    )
    rows = [
        (doc_id, "w " * rng.randint(1, 90), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_cases = [
        rows[0],
        (None, "no id", "a"),
        (901, None, "a"),
        (902, " ", "wordless"),
        (903, "w " * 9000, "hot"),
    ]
    return with_conflicting_columns(make_documents_df(spark, [*rows, *edge_cases]))


def test_sainte_lague_matches_sequential_reference(spark):
    rng = random.Random(1)
    cases = [
        (rng.choices([0, 1, 1, 3, 5, 40, 999], k=rng.randint(1, 12)), seats)
        for seats in range(120)
    ]
    rows = [
        (case_id, *party, seats)
        for case_id, (votes, seats) in enumerate(cases)
        for party in enumerate(votes)
    ]
    parties_df = frame(spark, rows, "house int, party int, votes long, seats long")
    allocation_df = sainte_lague(
        parties_df, "won", F.col("votes"), F.col("seats"), "party", ["house"]
    )
    assert [row[-1] for row in sorted(collect_rows(allocation_df))] == [
        seats for case in cases for seats in reference_sainte_lague(*case)
    ]


@pytest.mark.parametrize("district_shards", [3, 4096])
def test_sources_meet_capped_targets_regardless_of_partitioning(
    corpus, district_shards
):
    mixture = replace(recipe.MIXTURE, shard_words=3000, district_shards=district_shards)
    selected_df = mixture.select(corpus)
    assert not any(
        keyword in physical_plan(selected_df)
        for keyword in ("Python", "Pandas", "Arrow")
    )
    rows = selected_df.collect()
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in rows:
        assert row.taken == sum(end - start for start, end in row.spans) <= 2 * row.size
        assert all(0 <= start < end <= row.size for start, end in row.spans)
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_capped_targets(source_sizes)
    assert len(rows) == 905
    assert {row.source: row.source_size for row in rows} == dict(source_sizes)
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.011)
    assert_same_rows(mixture.select(corpus.repartition(5)), selected_df)


def test_resample_draws_whole_rows_by_source_weight_and_varies_with_seed(corpus):
    mixture = Mixture({"hot": 1, None: 1}, budget=0.25, max_repeats=3)
    resampled_df = mixture.resample(corpus)
    assert resampled_df.dtypes == corpus.dtypes
    rows = collect_rows(resampled_df)
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += len(text.split())
    assert set(rows) <= set(collect_rows(corpus))
    assert word_counts.keys() == {"hot", None} and word_counts[None] == pytest.approx(
        6200, rel=0.05
    )
    assert set(rows) != set(collect_rows(replace(mixture, seed=1).resample(corpus)))


@pytest.mark.parametrize("text", ["the same three", None])
def test_duplicate_rows_with_null_ids_do_not_skew_partitions(strained, text):
    strained.conf.set("spark.sql.shuffle.partitions", "8")
    docs_df = make_documents_df(
        strained,
        [(None, text, "copies")] * 1000
        + [(doc_id, "a b", "web") for doc_id in range(2000)],
    )
    mixture = Mixture(
        {"copies": 3, "web": 4}, budget=1.5, shard_words=50, district_shards=8
    )
    selected_df = mixture.select(docs_df).withColumn("task", F.spark_partition_id())
    duplicates = [row for row in selected_df.collect() if row.source == "copies"]
    assert (
        len(duplicates) == 1000
        and max(Counter(row.task for row in duplicates).values()) < 400
    )
    assert sum(row.taken for row in duplicates) == pytest.approx(
        4500 if text else 0, rel=0.011
    )
