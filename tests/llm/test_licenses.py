import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from bidloom.llm.license_texts import LICENSE_NAMES, LICENSE_NOTICES
from bidloom.llm.licenses import LicenseScanner
from bidloom.llm.suffix_automaton import SuffixAutomaton
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

NOTICE_BY_LICENSE = dict(LICENSE_NOTICES)


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def scan(spark, texts):
    rows = collect_by_doc_id(LicenseScanner().scan(documents(spark, texts)))
    return [rows[doc_id] for doc_id in range(len(texts))]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=9), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_equal_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), 1):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in s for s in sequences)
        ]
        assert length == max(match_lengths, default=0)
        assert automaton.ends[state] == [
            (sequence_id, position)
            for sequence_id, sequence in enumerate(sequences)
            for position in range(1, len(sequence) + 1)
            if length and sequence[:position].endswith(text[end - length : end])
        ]


def test_finds_all_license_name_occurrences(spark):
    rng = random.Random(3)
    fragments = [
        *(name for _, name in LICENSE_NAMES),
        "under the",
        "GNU",
        "cc",
        "License",
        "by",
        "é",
        "mité",
    ]
    texts = [rng.choice(" -\n").join(rng.choices(fragments, k=12)) for _ in range(150)]
    texts += [
        *NOTICE_BY_LICENSE.values(),
        *EDGE_CASE_TEXTS,
        "ends with the MIT",
        "License begins the next",
    ]
    for text, row in zip(texts, scan(spark, texts)):
        words = tokenize(text)
        expected = [
            (label, start)
            for label, name in (
                (label, tokenize(name)) for label, name in LICENSE_NAMES
            )
            for start in range(len(words))
            if words[start : start + len(name)] == name
        ]
        assert (row.n_words, sorted(row.mentions)) == (len(words), sorted(expected))


def test_distinguishes_similar_license_notices(spark):
    rows = scan(
        spark,
        [
            f"{generate_text(1, 10)} {text} {generate_text(2)}"
            for text in NOTICE_BY_LICENSE.values()
        ],
    )
    for (label, text), row in zip(NOTICE_BY_LICENSE.items(), rows):
        length = len(tokenize(text))
        assert (row.spans, row.score) == (
            [(label, 10, 10 + length, 0, length, 1.0)],
            1.0,
        )


def test_chains_matches_across_small_edits_but_not_large_gaps(spark):
    words = [word.decode() for word in tokenize(NOTICE_BY_LICENSE["mit"])]
    reworded = words[:20] + ["acme", "widgets"] + words[21:40] + words[45:]
    fragmented = words[:20] + generate_text(1).split() + words[20:40]
    reordered = [
        word for start in range(80, -1, -20) for word in words[start : start + 20]
    ]
    texts = [
        " ".join(variant) for variant in (reworded, fragmented, reordered, words * 2)
    ]
    reworded_row, fragmented_row, reordered_row, repeated_row = scan(spark, texts)
    coverage = (len(words) - 6) / len(words)
    assert reworded_row.spans == [("mit", 0, len(reworded), 0, len(words), coverage)]
    assert (reworded_row.labels, reworded_row.mentions) == (["mit"], [])
    assert (fragmented_row.labels, fragmented_row.score, reordered_row.spans) == (
        [],
        0.0,
        [],
    )
    assert [span.start for span in repeated_row.spans] == [0, len(words)]


def test_scans_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["CC BY-SA"] * 3, ids=[1, 1, None])
    actual = collect_sorted_rows(
        LicenseScanner().scan(docs), "doc_id", "array_join(labels, ' ')", "score"
    )
    assert actual == [(doc_id, "cc-by cc-by-sa", 0.5) for doc_id in (None, 1, 1)]
