import random

import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from bidloom.llm.pieces import SentencePieceModel, decode_documents, encode_documents
from bidloom.llm.queries import PIECE_MODEL_FILE, tokenizer_path
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text

TEXT_FRAGMENTS = [*" ▁\n\t.=aelé日🙂�\U0001f9ff", "    ", "the", "ing", "<s>"]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    max_size=5,
)
# Control tokens, byte tokens that form valid and invalid UTF-8 sequences, and whitespace tokens.
EDGE_CASE_TOKEN_IDS = [0, 1, 2, 35, 133, 153, 172, 198, 229, 259, 264, 28705]
TOKEN_IDS = st.sampled_from(EDGE_CASE_TOKEN_IDS) | st.integers(0, 31999)
LONG_WORD = "".join(random.Random(1).choices("etaoinshrdlu", k=5000))
TEXT_WITHOUT_SPACES = "".join(
    random.Random(2).choices([*TEXT_FRAGMENTS[2:], *"本語の4Zж", "ст"], k=5000)
)


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel(tokenizer_path(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_path(PIECE_MODEL_FILE))


@settings(deadline=None, max_examples=400)
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@example([TEXT_WITHOUT_SPACES, TEXT_WITHOUT_SPACES[:31], TEXT_WITHOUT_SPACES[:32]])
@example(
    [
        LONG_WORD,
        LONG_WORD[:255],
        LONG_WORD[:256],
        *(" " * n + "a" * n for n in range(40)),
    ]
)
def test_encoding_matches_sentencepiece(model, library, texts):
    ids = model.encode(pa.array(texts, pa.string()), add_end=True)
    assert ids.to_pylist() == [
        library.encode(text or "", add_eos=True) for text in texts
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.lists(TOKEN_IDS, max_size=12), max_size=4))
@example([[198, 1, 133], [198, 133], [], [1, 28705, 264]])
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, id_lists):
    texts = model.decode(pa.array(id_lists, pa.list_(pa.int32())))
    assert texts.to_pylist() == [library.decode(ids) for ids in id_lists]


def test_document_encode_decode_round_trip(spark, model, library):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        generate_text(2, lang="cc"),
    ]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    encoded = encode_documents(documents(spark, texts, doc_ids), model, decoded=True)
    expected_tokens = [library.encode(text or "", add_eos=True) for text in texts]
    expected_texts = [library.decode(token_ids) for token_ids in expected_tokens]
    assert collect_sorted_rows(encoded) == sort_rows(
        zip(doc_ids, expected_tokens, expected_texts)
    )
    assert collect_sorted_rows(decode_documents(encoded, model)) == sort_rows(
        zip(doc_ids, expected_texts)
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model):
    encoded = spark.createDataFrame(
        [(1, None), (2, [264, None, -1, 32000])], "doc_id int, ids array<int>"
    )
    assert collect_sorted_rows(decode_documents(encoded, model)) == [
        (1, ""),
        (2, "a" + " ⁇ " * 3),
    ]
