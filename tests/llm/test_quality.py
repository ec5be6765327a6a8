"""Low-quality documents in these tests are generated by corrupting synthetic text."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from bidloom.llm import quality, text_statistics
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)


def example(seed):
    """Generate a text, corrupted in one of three ways if the seed is a multiple of four."""
    text = generate_text(seed, 20 + seed % 90)
    if seed % 4:
        return text
    corrupted = (
        text.replace(" ", " $$$ "),
        text.upper(),
        " ".join(text.split()[:2] * 30),
    )
    return corrupted[seed % 3]


def make_site_columns():
    return col("source"), lit(None)


def run_pool_evidence(spark, data):
    data = spark.createDataFrame(data, "host string, path string, evidence double")
    return quality.pool_evidence(data, base_rate=0.5)


@pytest.fixture(scope="module")
def classifier(spark):
    docs = documents(spark, [example(seed) for seed in range(240)])
    labels = [(n, int(n % 4 > 0)) for n in range(250)] + [
        (0, None),
        (None, 1),
        (1, 1),
        (2, 7),
    ]
    return quality.TextClassifier.fit(
        docs, spark.createDataFrame(labels, "doc_id int, quality int")
    )


def test_text_features_match_hand_computed_values():
    (row,) = text_statistics.compute_text_features(pa.array(["Go go go\ngo 4 $."]))
    expected = [*[1 / 16] * 5, np.log(7), np.log(1 + 11 / 6), 3 / 6, 3 / 6, 1 / 4]
    assert row == pytest.approx(expected)


def test_rejects_only_low_quality_documents_on_unseen_data(spark, classifier):
    seeds = range(1000, 1200)
    docs = documents(
        spark, list(map(example, seeds)), seeds, source=[f"s{n % 7}" for n in seeds]
    )
    rows = collect_by_doc_id(
        quality.score_quality(docs, classifier, *make_site_columns())
    )
    assert {seed for seed in seeds if not rows[seed].keep} == set(seeds[::4])


def test_site_priors_score_neutral_documents_with_shrinkage_for_sparse_sites(spark):
    def make_pages(host, path, n_good, n_bad):
        return [
            (host, path, evidence)
            for evidence in [9.0] * n_good + [-9.0] * n_bad + [0.0]
        ]

    rows = [
        *make_pages("press", "news", 98, 2),
        *make_pages("press", "sport", 95, 5),
        *make_pages("press", "ads", 4, 16),
        *make_pages("press", "new", 0, 0),
        *make_pages("spam", "a", 1, 99),
        *make_pages("spam", "b", 2, 98),
        *make_pages("spam", "new", 0, 0),
        *make_pages("tiny", "a", 0, 1),
        *make_pages(None, None, 0, 0),
    ]
    result = run_pool_evidence(spark, rows)
    priors = {
        (row.host, row.path): row.quality
        for row in result.filter("evidence = 0").collect()
    }
    global_rate = (200 + 9 * 0.5 + 1) / (len(rows) + 2)
    assert priors[None, None] == pytest.approx(global_rate, abs=1e-3)
    assert (
        priors["spam", "a"]
        < priors["spam", "new"]
        < 0.05
        < priors["tiny", "a"]
        < global_rate
    )
    assert priors["press", "ads"] < 0.5
    assert 0.85 < priors["press", "new"] < priors["press", "news"]
    assert result.filter(
        "evidence != 0 AND (quality > 0.5) != (evidence > 0)"
    ).isEmpty()


@pytest.mark.parametrize("strength", [5, 40])
def test_estimated_prior_strength_matches_true_value(spark, strength):
    rng = np.random.default_rng(strength)
    sizes = rng.integers(1, 200, 2000)
    good_counts = rng.binomial(sizes, rng.beta(0.7 * strength, 0.3 * strength, 2000))
    groups = spark.createDataFrame(
        pa.table({"n": sizes, "good": good_counts.astype(float)})
    )
    assert quality._estimate_prior_strength(groups, []) == pytest.approx(
        strength, rel=0.15
    )


def test_edge_case_rows_are_scored_individually(spark, classifier):
    texts = [
        example(1),
        example(1),
        example(4),
        example(2),
        example(8),
        *EDGE_CASE_TEXTS,
    ]
    ids = [1, 1, 1, None, None, *range(10, 10 + len(EDGE_CASE_TEXTS))]
    docs = documents(spark, texts, ids, source=[None] * len(texts))
    scores = quality.score_quality(docs, classifier, *make_site_columns())
    assert scores.filter("quality BETWEEN 0 AND 1").count() == len(texts)
    filtered = quality.filter_by_quality(docs, classifier, *make_site_columns())
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(
        filtered.filter("coalesce(doc_id, 0) < 10"), "doc_id", "text"
    ) == [
        (None, example(2)),
        (1, example(1)),
        (1, example(1)),
    ]


def test_keeps_all_documents_without_labels(spark):
    docs = documents(spark, [example(0), example(1)], source=["a", "a"])
    classifier = quality.TextClassifier.fit(
        docs, spark.createDataFrame([], "doc_id int, quality int")
    )
    assert (
        quality.filter_by_quality(docs, classifier, *make_site_columns()).count() == 2
    )


def test_parse_site_extracts_host_and_first_directory(spark):
    urls = [
        "https://WWW.Example.org/en/7?x=1",
        "http://example.org/page",
        "no url",
        None,
    ]
    sites = (
        documents(spark, urls)
        .orderBy("doc_id")
        .select(*quality.parse_site("text"))
        .collect()
    )
    assert sites == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]
