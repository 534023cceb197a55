import random

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, frame, collect_rows
from tillhouse.llm import quality_classifier, recipe

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"


def test_classifier_rejects_held_out_junk_and_toxic_text_and_keeps_prose(spark):
    rng = random.Random(3)

    def make_text(doc_id):
        body = (junk if doc_id % 5 == 0 else prose)(rng, rng.randint(30, 150))
        # Use made-up words as placeholders for toxic terms.
        return (
            f"{body} {rng.choice(['Zorgblat!', 'quexwit', 'fribnog.'])}"
            if doc_id % 5 == 1
            else body
        )

    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [(doc_id, make_text(doc_id), f"s{doc_id % 3}") for doc_id in range(600)],
        )
    )
    labels_df = frame(
        spark,
        [(doc_id, int(doc_id % 5 != 0), int(doc_id % 5 == 1)) for doc_id in range(300)],
        LABELS_SCHEMA,
    )
    accepted_df = quality_classifier.filter_accepted(
        docs_df, recipe.classify_quality(docs_df, labels_df)
    )
    assert accepted_df.columns == docs_df.columns
    assert_same_rows(accepted_df, docs_df.filter(F.col("doc_id") % 5 > 1))


def test_posterior_depends_on_site_and_shrinks_sparse_sites_toward_the_mean(spark):
    rng = random.Random(4)
    site_quality = {
        ("good", "a"): 0.95,
        ("good", "b"): 0.9,
        ("good", "spam"): 0.1,
        ("fine", "a"): 0.9,
        ("fine", "b"): 0.9,
    }
    site_quality |= {
        ("bad", "a"): 0.1,
        ("bad", "b"): 0.05,
        ("bad", "c"): 0.1,
        (None, None): 0.9,
        (None, "b"): 0.95,
    }
    background_rows = [
        (0, *site, 3.0 if rng.random() < rate else -3.0)
        for site, rate in site_quality.items()
        for _ in range(200)
    ]
    probe_sites = [
        ("good", "a"),
        ("good", "spam"),
        ("bad", "new"),
        ("new", "new"),
        ("sparse", "a"),
        (None, None),
    ]
    probe_rows = [(doc_id, *site, 0.0) for doc_id, site in enumerate(probe_sites, 1)]
    rows = [
        *background_rows,
        *probe_rows,
        (0, "sparse", "a", -3.0),
        (7, "bad", "a", 9.0),
    ]
    posteriors_df = quality_classifier.add_posteriors(
        frame(spark, rows, EVIDENCE_SCHEMA), prior_log_odds=0.0
    )
    quality = dict(collect_rows(posteriors_df.select("doc_id", "quality")))
    global_mean = np.mean([1 / (1 + np.exp(-row[3])) for row in rows])
    assert quality[1] > 0.8 and quality[6] > 0.8 and quality[2] < 0.2
    assert abs(quality[4] - global_mean) < 1e-9
    assert 0.2 < quality[3] < global_mean and 0.3 < quality[5] < global_mean
    assert quality[7] > 0.99


def test_prior_strengths_are_recovered_from_simulated_sites(spark):
    rng = np.random.default_rng(5)
    host_means = rng.normal(0.5, 0.05, (400, 1, 1))
    values = rng.normal(rng.normal(host_means, 0.02, (400, 6, 1)), 0.1, (400, 6, 20))
    rows = [
        (str(host), 20.0, path_values.sum(), path_values @ path_values)
        for host, host_values in enumerate(values)
        for path_values in host_values
    ]
    path_stats_df = frame(
        spark, rows, "host string, size double, total double, squares double"
    )
    prior = quality_classifier.estimate_hierarchical_prior(path_stats_df)
    assert 3 < prior.host_strength < 5 and 20 < prior.path_strength < 31


def test_keeps_all_edge_case_rows_without_labels(spark):
    docs_df = make_documents_df(
        spark,
        [
            *((1, text, None) for text in EDGE_CASE_TEXTS),
            (None, "no id"),
            (2, "twice"),
            (2, "twice"),
        ],
    )
    predictions_df = recipe.classify_quality(
        docs_df, frame(spark, [(1, None, None)], LABELS_SCHEMA)
    )
    assert_same_rows(
        quality_classifier.filter_accepted(docs_df, predictions_df), docs_df
    )


def test_parses_host_and_first_directory_from_url(spark):
    urls = [
        ("https://WWW.Example.org/en/12.html?x=/y/",),
        ("http://example.org/top",),
        ("not a url",),
        (None,),
    ]
    sites_df = frame(spark, urls, "url string").select(
        *quality_classifier.parse_host_and_path(F.col("url"))
    )
    assert collect_rows(sites_df) == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
