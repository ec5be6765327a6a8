import math
import random
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from bidloom.llm.arrays import compress, decompress, find_sorted, find_hashes, mix64
from bidloom.llm.katz import KatzModel, compute_good_turing_counts
from bidloom.llm.katz_scoring import score_documents
from bidloom.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    collect_by_doc_id,
    documents,
)


def zipf_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 40))
    )


class ReferenceKatz:
    """Dictionary-based reference implementation of the textbook Katz backoff recursion."""

    def __init__(self, texts, order, min_count):
        self.order, self.counts = order, Counter()
        for context, token in (pair for text in texts for pair in self.tokens(text)):
            self.counts.update((context[n:], token) for n in range(len(context) + 1))
        discount_tables = [
            compute_good_turing_counts(
                Counter(c for (h, _), c in self.counts.items() if len(h) == n), 5
            )
            for n in range(order)
        ]
        self.totals = Counter()
        self.listed = defaultdict(dict)
        for (context, token), count in self.counts.items():
            self.totals[context] += count
            if count >= min_count or not context:
                discounted_count = (
                    discount_tables[len(context)][count - 1] if count <= 5 else count
                )
                self.listed[context][token] = discounted_count
        for context, total in self.totals.items():
            self.totals[context] += sum(self.listed[context].values()) == total
        self.chance = cache(self._chance)

    def tokens(self, text):
        padded = ("start", *split_ascii_words(text), "end")
        return [
            (padded[max(n - self.order + 1, 0) : n], padded[n])
            for n in range(1, len(padded))
        ]

    def _chance(self, context, token):
        discounted_counts = self.listed[context]
        total = self.totals[context]
        if token in discounted_counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / (total or 1)
        if not context:
            return backoff_mass
        lower_order_mass = 1 - sum(
            self.chance(context[1:], other) for other in discounted_counts
        )
        return backoff_mass / lower_order_mass * self.chance(context[1:], token)


def test_good_turing_matches_hand_computed_counts():
    # Raw Good-Turing maps 1 to 0.8 and 2 to 0.75; the Katz correction for cutoff 2 is 30 / 100.
    assert compute_good_turing_counts({1: 100, 2: 40, 3: 10}, 2) == pytest.approx(
        [0.5 / 0.7, 0.15 / 0.7]
    )
    assert (
        compute_good_turing_counts({1: 10, 2: 40, 3: 0}, 2)
        == compute_good_turing_counts({}, 2)
        == [1, 2]
    )


@pytest.mark.parametrize("order, min_count", [(1, 2), (3, 2), (4, 1)])
def test_scores_match_reference_implementation(spark, tmp_path, order, min_count):
    train_texts = [
        *map(zipf_text, range(300)),
        *EDGE_CASE_TEXTS[:9],
        "again " * 50,
        *["only this way"] * 9,
    ]
    texts = [
        *train_texts,
        *map(zipf_text, range(1000, 1050)),
        *EDGE_CASE_TEXTS,
        "only this once",
    ]
    docs = documents(spark, train_texts)
    model_dir = str(tmp_path)
    KatzModel.train(
        docs, model_dir, order, min_count=min_count, waves=2, shard_bytes=5000
    )
    model = KatzModel.open(spark, model_dir)
    reference = ReferenceKatz(train_texts, order, min_count)
    rows = collect_by_doc_id(score_documents(documents(spark, texts), model, waves=2))

    unigram_counts = {
        token: count
        for (context, token), count in reference.counts.items()
        if not context
    }
    assert (model.n_tokens, model.n_types) == (
        sum(unigram_counts.values()),
        len(unigram_counts),
    )
    assert model.n_shards > 2 and len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        tokens, row = reference.tokens(text), rows[doc_id]
        counts = [unigram_counts.get(token, 0) for _, token in tokens]
        smoothed_probs = (
            (n + 0.1) / (model.n_tokens + 0.1 * (len(unigram_counts) + 1))
            for n in counts
        )
        assert (row.n_tokens, row.n_known) == (len(tokens), sum(map(bool, counts)))
        assert row.unigram_score == pytest.approx(
            sum(map(math.log10, smoothed_probs)), rel=1e-9
        )
        probs = (reference.chance(context, token) for context, token in tokens)
        assert row.score == pytest.approx(sum(map(math.log10, probs)), rel=1e-9)

    for context, _ in reference.tokens(f"{zipf_text(1)} only this way never seen"):
        probs = (
            reference.chance(context, token) for token in [*unigram_counts, "unknown"]
        )
        assert sum(probs) == pytest.approx(1)


def test_default_model_keeps_singleton_ngrams(spark, tmp_path):
    texts = list(map(zipf_text, range(200)))
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = collect_by_doc_id(language_model_scores(spark, str(tmp_path)))
    train_texts = [
        text for doc_id, text in enumerate(texts) if not rows[doc_id].held_out
    ]
    reference = ReferenceKatz(train_texts, order=3, min_count=1)

    assert 0 < len(train_texts) < len(texts)
    for doc_id, text in enumerate(texts):
        probs = (
            reference.chance(context, token)
            for context, token in reference.tokens(text)
        )
        assert rows[doc_id].score == pytest.approx(
            sum(map(math.log10, probs)), rel=1e-9
        )


def test_empty_model_scores_duplicate_rows_and_null_ids(spark, tmp_path):
    model = KatzModel.train(documents(spark, []), str(tmp_path))
    scores = score_documents(
        documents(spark, ["a b", "a b", None], [1, 1, None]), model
    )
    actual = Counter(
        (row.doc_id, row.n_tokens, row.n_known, row.score) for row in scores.collect()
    )
    assert actual == {(1, 3, 0, 0.0): 2, (None, 1, 0, 0.0): 1}


def test_training_peak_disk_usage_per_ngram_is_bounded(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    texts = [[f"w{rng.randrange(2000)}" for _ in range(500)] for _ in range(400)]
    ngrams = {
        tuple(t[i : i + n]) for t in texts for n in (1, 2, 3) for i in range(501 - n)
    }
    output_dirs = set()
    disk_usage = []
    original_write = DataFrameWriter.parquet

    def write_and_measure(writer, path, *args, **options):
        original_write(writer, path, *args, **options)
        output_dirs.add(Path(path.removeprefix("file:")))
        disk_usage.append(
            sum(
                f.stat().st_size
                for root in output_dirs
                for f in root.rglob("*.parquet")
            )
        )

    docs = documents(spark, [" ".join(words) for words in texts]).coalesce(1)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_measure)
    model = KatzModel.train(docs, str(tmp_path), shard_bytes=400_000)
    assert (model.n_shards, model.n_tokens) == (3, 400 * 501)
    assert max(disk_usage) < 8 * len(ngrams)


@pytest.mark.parametrize(
    "values, kind",
    [
        ([], int),
        ([], float),
        ([0, 255, 256], int),
        ([2**64 - 1, 0], np.uint64),
        ([0.1, 7], float),
    ],
)
def test_array_compression_is_lossless(values, kind):
    assert decompress(compress(np.array(values, kind))).tolist() == values


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_hash_lookup_matches_binary_search(size):
    query_hashes = np.append(
        mix64(np.arange(10_000)), np.array([0, 2**64 - 1], np.uint64)
    )
    sorted_hashes = np.sort(query_hashes[:size])
    assert (
        find_hashes(sorted_hashes, query_hashes).tolist()
        == find_sorted(sorted_hashes, query_hashes).tolist()
    )
