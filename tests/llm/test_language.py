import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm.language import LanguageModel, SpectrumKernel
from bidloom.llm.sampling import sample_per_class
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_doc_id,
    documents,
    generate_text,
)


def make_labelled_texts(seeds):
    langs = [list(SYLLABLES)[seed % 3] for seed in seeds]
    return [
        generate_text(seed, 3 + seed % 40, lang) for seed, lang in zip(seeds, langs)
    ], langs


def compute_normalized_features(texts, kernel=SpectrumKernel()):
    features = np.vstack(list(kernel.presence(pa.array(texts)))).astype(float)
    return features / np.linalg.norm(features, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def model(spark):
    texts, langs = make_labelled_texts(range(150))
    train_docs = documents(
        spark, [*texts, "123", None, generate_text(1)], lang=[*langs, "xx", "yy", None]
    )
    return LanguageModel.fit(train_docs, landmarks=45)


def test_kernel_counts_shared_ngrams_once():
    # Lowercased and space-padded, the texts have 7 and 8 distinct n-grams and share
    # five: " ", "a", "b", " a" and "ab".
    first, second = compute_normalized_features(
        ["ABab", "abc"], SpectrumKernel(max_length=2)
    )
    assert first @ second == pytest.approx(5 / np.sqrt(7 * 8))


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    texts, langs = make_labelled_texts(range(18))
    model = LanguageModel.fit(
        documents(spark, texts, lang=langs), landmarks=18, ridge=0.5
    )
    train = compute_normalized_features(texts)
    test = compute_normalized_features(make_labelled_texts(range(50, 60))[0])
    targets = np.array([[lang == name for name in model.languages] for lang in langs])
    expected = (
        test @ train.T @ np.linalg.solve(train @ train.T + 0.5 * np.eye(18), targets)
    )
    assert test @ model.weights == pytest.approx(expected, abs=1e-4)


def test_predicts_language_of_unseen_texts(spark, model):
    texts, langs = make_labelled_texts(range(1000, 1200))
    rows = collect_by_doc_id(model.predict(documents(spark, texts)))
    assert model.languages == tuple(SYLLABLES)
    assert [rows[doc_id].lang_pred for doc_id in range(len(texts))] == langs


def test_only_texts_without_letters_are_undetermined(spark, model):
    for doc_id, row in collect_by_doc_id(
        model.predict(documents(spark, EDGE_CASE_TEXTS))
    ).items():
        if any(map(str.isalpha, EDGE_CASE_TEXTS[doc_id] or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_filter_drops_unknown_scripts_and_unselected_languages(spark, model):
    texts = [
        generate_text(1),
        generate_text(1),
        generate_text(2),
        generate_text(3, lang="bb"),
        "это другой язык совсем",
        "1 2",
        None,
    ]
    docs = documents(spark, texts, ids=[0, 0, None, 3, 4, 5, 6])
    assert model.keep(docs).columns == docs.columns
    assert collect_sorted_rows(model.keep(docs), "doc_id") == [
        (None,),
        (0,),
        (0,),
        (3,),
    ]
    assert collect_sorted_rows(model.keep(docs, ["bb"]), "doc_id") == [(3,)]


def test_model_without_labelled_examples_predicts_undetermined(spark):
    docs = documents(spark, ["some words"], lang=[None])
    model = LanguageModel.fit(docs)
    assert (
        model.predict(docs).collect() == [(0, "und", 0.0)]
        and model.keep(docs).count() == 1
    )


def test_sampling_caps_class_size_and_keeps_rare_classes(spark):
    docs = documents(spark, ["text"] * 200)
    labels = docs.selectExpr("doc_id", "if(doc_id = 7, 'rare', 'usual') AS label")
    sample = sample_per_class(docs, labels, 10)
    assert collect_sorted_rows(sample.groupBy("label").count()) == [
        ("rare", 1),
        ("usual", 10),
    ]
