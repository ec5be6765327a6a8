import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from bidloom.llm.arrays import sort_hashes
from bidloom.llm.frames import deduplicate_by_id, slices
from bidloom.llm.words import ALPHANUMERIC, Words, hash_shingles
from tests.compare import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, split_ascii_words, documents

TEXTS = st.lists(st.none() | st.text("aAb\x00é1. \n", max_size=40), max_size=6)


def split_by_offsets(values, offsets):
    return [list(values[start:end]) for start, end in pairwise(offsets)]


def assert_one_to_one(items, hashes):
    assert list(map(len, items)) == list(map(len, hashes))
    pairs = {pair for row in zip(items, hashes) for pair in zip(*row)}
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@settings(deadline=None)
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
def test_words_and_hashes_match_reference_split(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_ascii_words(text) for text in texts]
    assert (
        split_by_offsets(
            [word.encode() for word in words.strings().to_pylist()], words.offsets
        )
        == expected
    )
    assert_one_to_one(expected, split_by_offsets(words.hashes(), words.offsets))

    shingles = [
        list(zip(tokens, tokens[1:], tokens[2:])) or [tuple(tokens)][: len(tokens)]
        for tokens in expected
    ]
    assert_one_to_one(
        shingles, split_by_offsets(*hash_shingles(words.hashes(), words.offsets, 3))
    )


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_words_end_at_ascii_punctuation(texts):
    words = Words.of(pa.array(texts, pa.string()), ALPHANUMERIC)
    expected = [re.findall("[abé1]+", (text or "").lower()) for text in texts]
    assert split_by_offsets(words.strings().to_pylist(), words.offsets) == expected


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**63 + 2, 5, 2**63 + 1, 4, 5, 2**64 - 1], np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert sorted_hashes.tolist() == hashes[indices].tolist() == sorted(hashes.tolist())


def test_slices_are_bounded_and_preserve_all_rows():
    texts = ["x" * 400] * 10 + ["y" * 5000] + [None] * 40
    batches = list(slices([pa.record_batch({"text": texts})], max_bytes=1000))
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
    assert max(map(len, batches)) <= 16 and len(batches[0]) == 3


def test_deduplicate_by_id_keeps_min_text(spark):
    docs = documents(
        spark, ["b", "a", None, "c", "c", None, "d"], ids=[1, 1, 1, 2, 2, 3, None]
    )
    deduplicated = deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "a"),
        (2, "c"),
        (3, None),
    ]
