from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bidloom.llm import jaccard
from bidloom.llm.jaccard import JaccardJoin
from bidloom.llm.shingle_order import ShingleOrder
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    collect_by_doc_id,
    documents,
    edited,
    generate_text,
)


def make_near_duplicates():
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words", "ONE"]
    for seed, n_words in enumerate([6, 12, 25, 60, 200, 3000]):
        original = generate_text(seed, n_words)
        texts += [
            edited(original, variant, variant * n_words // 200 + variant % 2)
            for variant in range(12)
        ]
    # Add sliding windows where only adjacent ones match, then unrelated texts sharing a passage.
    words = generate_text("chain", 260).split()
    texts += [" ".join(words[start : start + 150]) for start in range(0, 100, 6)]
    return texts + [
        f"{generate_text('passage')} {generate_text(seed, 30)}"
        for seed in range(100, 130)
    ]


def shingle_set(text, size):
    words = tuple(split_ascii_words(text))
    return {
        words[start : start + size] for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force_clusters(texts, size, threshold):
    sets = [shingle_set(text, size) for text in texts]
    edges = {
        (a, b): len(sets[a] & sets[b])
        for a, b in combinations(range(len(texts)), 2)
        if sets[a]
        and len(sets[a] & sets[b]) >= Fraction(threshold) * len(sets[a] | sets[b])
    }
    component_ids = list(range(len(texts)))
    for a, b in edges:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if label == max_id else label for label in component_ids
        ]
    return sets, edges, component_ids


@pytest.mark.parametrize("size, threshold", [(3, "0.9"), (5, "0.8")])
def test_components_match_brute_force(spark, size, threshold):
    texts = make_near_duplicates()
    sets, _, component_ids = brute_force_clusters(texts, size, threshold)
    join = JaccardJoin(size, float(threshold), order_bits=10, sets_per_task=4)
    components = join.components(documents(spark, texts))
    assert sorted(components.collect()) == [
        (n, len(sets[n]), component_ids[n]) for n in range(len(texts))
    ]
    assert 50 < len(set(component_ids)) < len(texts) - 50


def test_pairs_and_overlaps_match_brute_force(spark):
    # The last two texts share exactly 9 of 10 shingles.
    texts = [
        *make_near_duplicates(),
        "a b c d e f g h i j k",
        "a b c d e f g h i j k l",
    ]
    sets, edges, _ = brute_force_clusters(texts, 3, "0.9")
    pairs, members = JaccardJoin(3, 0.9, order_bits=16).pairs(documents(spark, texts))
    set_ids = [
        sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(sets)
    ]
    assert {n: row.set_id for n, row in collect_by_doc_id(members).items()} == dict(
        enumerate(set_ids)
    )
    expected = [
        (a, b, n) for (a, b), n in edges.items() if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert sorted(row[:3] for row in pairs.collect()) == expected
    assert expected[-1] == (len(texts) - 2, len(texts) - 1, 9)


def test_single_match_at_threshold_joins_component(spark):
    # The prefix has 900 of the original's 1000 shingles; the near-duplicate lacks four of those.
    texts = []
    for name in "xy":
        words = [f"{name}{n}" for n in range(1002)]
        variants = [words, [*words[:400], "other", "words", *words[402:]], words[:902]]
        texts += map(" ".join, variants if name == "x" else reversed(variants))
    components = JaccardJoin(3, 0.9).components(documents(spark, texts))
    assert collect_sorted_rows(components, "doc_id", "component_id") == [
        (n, n // 3 * 3) for n in range(6)
    ]


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard._JoinStages.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard._JoinStages, "links", links_spy)
    texts = [edited(generate_text(1, 200), seed, seed % 3) for seed in range(900)]
    components = JaccardJoin(order_bits=16).components(documents(spark, texts))
    assert {row.component_id for row in components.collect()} == {0}
    assert sum(pair_counts) < 3 * len(texts)


def test_shingles_are_balanced_across_fragments(spark):
    texts = [generate_text(seed, 300) for seed in range(40)]
    order = ShingleOrder.count(documents(spark, texts), size=3, fragments=4, bits=12)
    fragment_sizes = np.bincount(order.fragments(order.sets(pa.array(texts))[0]))
    assert (
        len(fragment_sizes) == 4 and fragment_sizes.max() < 1.02 * fragment_sizes.min()
    )


def test_deduplicate_keeps_one_full_row_per_component(spark):
    text = generate_text(1, 200)
    other_text = generate_text(2)
    texts = [
        text,
        text.upper(),
        edited(text, 1, 1),
        other_text,
        other_text,
        None,
        None,
        "no id",
    ]
    docs = documents(spark, texts, ids=[7, 5, 6, 8, 8, 9, 10, None])
    deduplicated = JaccardJoin(order_bits=10).deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(collect_sorted_rows(deduplicated, "doc_id", "text")) == [
        (5, text.upper()),
        (8, other_text),
        (9, None),
        (10, None),
    ]


def test_rejects_zero_threshold():
    with pytest.raises(ValueError):
        JaccardJoin(threshold=0)
