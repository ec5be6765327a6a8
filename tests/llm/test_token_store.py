import json
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bidloom.llm import perfect_hash, token_store
from bidloom.llm.arrays import mix64
from bidloom.llm.byte_bpe import ByteBpeTokenizer
from bidloom.llm.queries import BYTE_BPE_FILE, tokenizer_path
from bidloom.llm.token_store import TokenStore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0  \x85\x1c.,!'é日1",
    "  ",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return ByteBpeTokenizer(tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=500)
@given(TEXTS)
@example(EDGE_CASE_TEXTS)
@example(
    [
        generate_text(1, lang="cc"),
        "".join(f" {chr(code)} a{chr(code)}b" for code in range(0x260)),
    ]
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, library_ids, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


def test_cross_word_merge_is_never_applied(tmp_path, library_ids):
    config = json.loads(Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE)).to_str())
    # Add a synthetic merge of " of" and " the". The pre-tokenizer regex prevents it from applying.
    config["model"]["vocab"]["ĠofĠthe"] = 50_257
    config["model"]["merges"].append(["Ġof", "Ġthe"])
    (tmp_path / "wide.json").write_text(json.dumps(config))
    ids = ByteBpeTokenizer(str(tmp_path / "wide.json")).encode(
        pa.array(["one of the few"])
    )
    assert ids.to_pylist() == [library_ids("one of the few")]


def test_rejects_tokenizer_with_normaliser():
    with pytest.raises(ValueError):
        ByteBpeTokenizer(tokenizer_path("word_bpe_49k.json"))


@pytest.mark.parametrize("n_keys", [*range(1, 12), 1000, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = mix64(np.arange(n_keys))
    pilots = perfect_hash.build_pilots(keys)[
        perfect_hash.get_pilot_indices(keys, n_keys)
    ]
    assert sorted(perfect_hash.get_slots(keys, pilots, n_keys)) == list(range(n_keys))


def test_write_read_round_trip(spark, tmp_path, encoder, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed) for seed in range(120))]
    ids = [-(2**63), 2**63 - 1, *((37 * n) % 1009 - 500 for n in range(len(texts) - 2))]
    docs = documents(
        spark, [*texts, texts[-1], "~ a rival", "no id"], [*ids, ids[-1], ids[-1], None]
    )
    TokenStore.write(docs, encoder, str(tmp_path), end_id=0, keys_per_bucket=20)
    store = TokenStore.open(spark, str(tmp_path))
    expected = {
        doc_id: [*library_ids(text), 0] for doc_id, text in sorted(zip(ids, texts))
    }

    raw = b"".join(path.read_bytes() for path in sorted(tmp_path.glob("shards/*")))
    assert np.frombuffer(raw, "<u2").tolist() == [
        n for tokens in expected.values() for n in tokens
    ]
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_by_doc_id(
        store.fetch(docs.select("doc_id").union(spark.range(600, 900)))
    ) == {
        doc_id: (doc_id, start, len(tokens), tokens)
        for (doc_id, tokens), start in zip(expected.items(), starts)
    }
    assert {doc_id: store.get(doc_id).tolist() for doc_id in ids} == expected
    assert all(store.get(missing_id) is None for missing_id in range(600, 900))
    with pytest.raises(FileExistsError):
        TokenStore.write(docs, encoder, str(tmp_path), end_id=0)


def test_supports_multiple_shards_and_32_bit_token_ids(
    spark, tmp_path, encoder, library_ids
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = documents(session, [generate_text(seed) for seed in range(50)])
    store = TokenStore.write(docs, encoder, str(tmp_path), end_id=70_000)
    assert len(list(tmp_path.glob("shards/*.bin"))) > 3
    start = 0
    for doc_id, row in sorted(
        collect_by_doc_id(store.fetch(docs, as_bytes=True)).items()
    ):
        ids = [*library_ids(generate_text(doc_id)), 70_000]
        assert (row.start, np.frombuffer(row.ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_empty_store_returns_no_documents(spark, tmp_path, encoder):
    store = TokenStore.write(documents(spark, []), encoder, str(tmp_path), end_id=0)
    assert store.get(1) is None and store.fetch(documents(spark, ["a"])).collect() == []


def test_shard_write_is_atomic_and_idempotent(tmp_path):
    uri = f"file:{tmp_path}/shard.bin"
    with pytest.raises(ConnectionError), token_store._open_atomic_output(uri) as file:
        file.write(b"ha")
        raise ConnectionError
    assert list(tmp_path.iterdir()) == []
    for _ in range(2):
        with token_store._open_atomic_output(uri) as file:
            file.write(b"whole")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
