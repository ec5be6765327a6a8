"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest

from bidloom.llm.arrays import lengths_to_offsets
from bidloom.llm.bm25 import Bm25Index
from bidloom.llm.decontamination import decontaminate, find_leaks, split_question_answer
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

QUESTION = (
    "Which émerald river flows past the old mill of Grimsby Vale in early spring?"
)
ANSWER = "It is the slow and winding Tarn."


def items(spark, *rows):
    filler_rows = [
        (100 + seed, generate_text(f"item {seed}", 15 + seed), None)
        for seed in range(30)
    ]
    return spark.createDataFrame(
        [*rows, *filler_rows], "item_id int, question string, answer string"
    )


def reference_bm25(entries, query, entry):
    mean_length = sum(map(len, entries)) / len(entries)
    score = 0
    for term, term_freq in Counter(entry).items():
        if term in query:
            doc_freq = sum(term in other for other in entries)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            score += (
                idf
                * term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / mean_length))
            )
    return score


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 0.5), (4, 0.2), (8, 0.55), (100, 1.0)]
)
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    entries = [(rng.zipf(1.3, rng.integers(1, 15)) % 90).tolist() for _ in range(45)]
    queries = [set(rng.zipf(1.2, size) % 120) for size in range(80)] + list(
        map(set, entries)
    )
    hashes = np.concatenate(entries).astype(np.uint64)
    index = Bm25Index(
        hashes, lengths_to_offsets(list(map(len, entries))), block_size=block_size
    )
    terms = [index.term_numbers(np.array(list(query), np.uint64)) for query in queries]
    terms = [term_ids[term_ids >= 0] for term_ids in terms]
    hits = index.search(
        np.concatenate(terms), lengths_to_offsets(list(map(len, terms))), threshold
    )
    actual = [
        ((query, entry), score) for batch in hits for query, entry, score in zip(*batch)
    ]

    self_scores = [reference_bm25(entries, entry, entry) for entry in entries]
    expected = {
        (query_id, entry_id): score
        for query_id, query in enumerate(queries)
        for entry_id, entry in enumerate(entries)
        if (score := reference_bm25(entries, query, entry) / self_scores[entry_id])
        >= threshold - 1e-9
    }
    assert len(actual) == len(expected) >= 45 and dict(actual) == pytest.approx(
        expected
    )


def test_detects_item_at_any_document_position(spark):
    long_item = generate_text("long", 300)
    texts = [
        f"{generate_text(n, n)} {QUESTION} {generate_text(-n, n % 70)}"
        for n in range(200)
    ]
    texts += [
        f"{generate_text(1, 20_000)} {long_item}",
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 500) for n in range(50)),
    ]
    leaks = find_leaks(
        documents(spark, texts), items(spark, (1, QUESTION, None), (2, long_item, ""))
    )
    actual = sorted(
        row[:] for row in leaks.select("doc_id", "item_id", "bm25", "overlap").collect()
    )
    assert actual == [*((n, 1, 1.0, 1.0) for n in range(200)), (200, 2, 1.0, 1.0)]
    assert leaks.filter(
        "item_id = 1 AND (start > doc_id OR end < doc_id + 14)"
    ).isEmpty()


def test_detects_long_excerpt_despite_low_overlap_ratio(spark):
    item_text = generate_text("story", 640)
    words = item_text.split()
    texts = [
        " ".join([generate_text(n), *words[n : n + 80], generate_text(-n)])
        for n in range(1, 500, 7)
    ]
    leaks = find_leaks(
        documents(spark, [*texts, " ".join(words[:49])]),
        items(spark, (1, item_text, None)),
    )
    scaled_overlaps = sorted(
        collect_sorted_rows(leaks, "doc_id", "round(overlap * 8, 1)")
    )
    assert scaled_overlaps == [(n, 1) for n in range(len(texts))]


@pytest.mark.parametrize("length, quoted", [(256, 50), (59, 30), (20, 10)])
def test_detects_minimum_length_excerpt_at_every_offset(spark, length, quoted):
    words = generate_text("story", length).split()
    offsets = range(length - quoted + 1)
    texts = [
        " ".join(["before"] * n + words[n : n + size] + ["after"] * 70)
        for size in (quoted, quoted - 1)
        for n in offsets
    ]
    leaks = find_leaks(
        documents(spark, texts), items(spark, (1, " ".join(words), None))
    )
    actual = sorted(
        row[:] for row in leaks.select("doc_id", "item_id", "overlap").collect()
    )
    assert actual == [(n, 1, quoted / length) for n in offsets]


def test_detects_leaks_with_low_bm25_scores(spark):
    words = [f"w{n}" for n in range(640)]
    common_phrase = "which of the following is"
    rows = [
        (1, " ".join(words), None),
        (2, f"{common_phrase} k l m n o", None),
        (3, "p q", "of the"),
    ]
    rows += [
        (n, f"{common_phrase} {generate_text(n, 30)}", None) for n in range(10, 90)
    ]
    fragmented_text = " and ".join(
        " ".join(words[n : n + 5]) for n in range(0, 640, 64)
    )
    leaks = find_leaks(
        documents(spark, [fragmented_text, common_phrase]), items(spark, *rows)
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [(0, 1), (1, 2), (1, 3)]
    assert all(0 < row.bm25 < 0.2 for row in leaks.collect())


def test_question_and_answer_are_verified_separately(spark):
    texts = [
        f"{QUESTION} {ANSWER}",
        "“" + QUESTION.upper().replace(" ", "\xa0—\n") + "”",
        QUESTION.replace("old", "new"),
        ANSWER,
        " ".join(sorted(f"{QUESTION} {ANSWER}".split())),
    ]
    leaks = find_leaks(documents(spark, texts), items(spark, (1, QUESTION, ANSWER)))
    assert collect_sorted_rows(
        leaks, "doc_id", "overlap", "question_overlap", "answer_overlap"
    ) == [
        (0, 1.0, 1.0, 1.0),
        (1, 14 / 21, 1.0, 0.0),
        (2, 13 / 21, 13 / 14, 0.0),
    ]


def test_handles_edge_case_items_and_documents_across_index_shards(spark):
    edge_cases = [(None, QUESTION, None)] * 2 + [
        (2, None, None),
        (3, "", "?"),
        (4, "Why?", generate_text("a")),
    ]
    texts = [
        QUESTION,
        QUESTION,
        "Why? Clean.",
        QUESTION,
        "clean",
        generate_text("item 3", 18),
        None,
    ]
    docs = documents(spark, texts, ids=[1, 1, 1, None, None, 2, 3])
    leaks = find_leaks(docs, items(spark, *edge_cases), index_bytes=4000)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [
        (None, None),
        (1, None),
        (1, None),
        (2, 103),
    ]
    clean_docs = decontaminate(docs, items(spark, *edge_cases))
    assert clean_docs.columns == docs.columns
    assert collect_sorted_rows(clean_docs, "doc_id", "text") == [
        (None, "clean"),
        (1, "Why? Clean."),
        (3, None),
    ]
    assert decontaminate(docs, items(spark).limit(0)).count() == len(texts)


def test_scores_are_independent_of_benchmark_sharding(spark):
    benchmark = items(spark, (1, generate_text("long", 300), ANSWER), (2, None, None))
    texts = [generate_text(f"item {seed}", 10 + seed) for seed in range(30)] + [
        generate_text("long", 55)
    ]
    docs = documents(spark, texts)
    unsharded_leaks = sorted(find_leaks(docs, benchmark).collect())
    assert len(unsharded_leaks) == len(texts) and all(
        row.bm25 < 1 for row in unsharded_leaks
    )
    assert (
        sorted(find_leaks(docs, benchmark, index_bytes=3000).collect())
        == unsharded_leaks
    )


def test_detects_item_with_invalid_utf8(spark):
    malformed_items = items(spark, (1, QUESTION, None)).selectExpr(
        "item_id", "question", "string(X'61FF20E2') AS answer"
    )
    leaks = find_leaks(documents(spark, [QUESTION]), malformed_items)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == [(0, 1)]


def test_items_are_split_after_the_last_question_mark(spark):
    texts = ["Who? Where? Here.", "No question.", None]
    benchmark = spark.createDataFrame(
        list(enumerate(texts)), "item_id int, text string"
    )
    assert collect_sorted_rows(split_question_answer(benchmark)) == [
        (0, "Who? Where?", " Here."),
        (1, "No question.", ""),
        (2, None, ""),
    ]
