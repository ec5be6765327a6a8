"""Tests for the named queries and the corpus pipeline on sample and empty tables."""

import hashlib
import re
import zlib
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import duckdb
import numpy as np
import pytest
from pyarrow import parquet
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from bidloom.llm import queries, queries_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_ascii_words,
    collect_by_doc_id,
    documents,
)

TABLES = ("documents", "embeddings", "labels", "benchmark")


def read(folder, name):
    return parquet.read_table(f"{folder}/{name}", partitioning=None).to_pylist()


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read(sample_dir, "documents.parquet")
        )
    )


@pytest.fixture(scope="module")
def leaked(sample_dir, texts):
    def normalise(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = {
        row["item_id"]: normalise(row["text"])
        for row in read(sample_dir, "benchmark.parquet")
    }
    normalised = {doc_id: normalise(text) for doc_id, text in texts.items()}
    return {
        (n, item_id)
        for n, text in normalised.items()
        for item_id in items
        if items[item_id] in text
    }


@pytest.mark.parametrize("name", ["near_copy_components", "nearest_vectors"])
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as conn:
        for table in TABLES:
            conn.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper()))
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def test_license_report_counts_base_licenses(spark, sample_dir, texts):
    phrases = {
        "apache": b"apache license",
        "cc-by": b"cc by",
        "gpl": b"gnu general public license",
        "mit": b"mit license",
    }
    rows = collect_by_doc_id(queries.license_report(spark, sample_dir))
    for doc_id, text in texts.items():
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        matches = {
            start: label
            for label, phrase in phrases.items()
            for start, word in enumerate(words)
            if phrase.startswith(word)
            and b" ".join(words[start:][: len(phrase.split())]) == phrase
        }
        bounds = min(matches, default=None), max(matches, default=None)
        labels = ",".join(dict.fromkeys(matches.values()))
        assert rows[doc_id][:6] == (doc_id, len(words), len(matches), *bounds, labels)
    assert {row.base_labels for row in rows.values()} >= phrases.keys()


def test_detects_language_of_held_out_documents(spark, sample_dir):
    rows = collect_by_doc_id(queries.document_languages(spark, sample_dir))
    docs = read(sample_dir, "documents.parquet")
    held_out = [doc for doc in docs if zlib.crc32(b"%d" % doc["doc_id"]) % 4 == 2]
    assert {doc["doc_id"] for doc in held_out} == {
        n for n, row in rows.items() if row.held_out
    }
    assert (
        np.mean([rows[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out])
        > 0.98
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, texts
):
    rows = collect_by_doc_id(queries.language_model_scores(spark, sample_dir))
    lengths = {
        doc_id: len(split_ascii_words(text)) + 1 for doc_id, text in texts.items()
    }
    assert {doc_id: row.n_tokens for doc_id, row in rows.items()} == lengths
    n_train_tokens = sum(
        n for doc_id, n in lengths.items() if zlib.crc32(b"%d" % doc_id) % 10
    )
    assert {row.train_tokens for row in rows.values()} == {n_train_tokens}
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_digests_match_reference_tokenizers(spark, sample_dir, texts):
    sp_model = SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(queries.BYTE_BPE_FILE))
    digests = collect_by_doc_id(queries.piece_digests(spark, sample_dir))
    checksums = collect_by_doc_id(queries.stored_token_checksums(spark, sample_dir))
    start = 0
    for doc_id, text in texts.items():
        ids = sp_model.encode(text, add_eos=True)
        hashes = (
            hashlib.sha256(t.encode())
            for t in (" ".join(map(str, ids)), sp_model.decode(ids))
        )
        assert digests[doc_id] == (doc_id, len(ids), *(h.hexdigest() for h in hashes))
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        assert checksums[doc_id] == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_benchmark_leaks_reports_exactly_the_quoted_items(spark, sample_dir, leaked):
    actual = (
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "item_id").collect()
    )
    assert leaked and sorted(actual) == sorted(leaked)


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path, texts, leaked):
    result = corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    *filter_outputs, _ = (read(tmp_path, name) for name, _ in corpus_pipeline.STAGES)
    columns = parquet.read_schema(f"{sample_dir}/documents.parquet").names
    assert all(list(rows[0]) == columns for rows in filter_outputs)
    quality_ids, language_ids, deduplicated_ids, clean_ids = ids_by_stage = [
        {row["doc_id"] for row in rows} for rows in filter_outputs
    ]
    assert all(later <= earlier for earlier, later in pairwise(ids_by_stage))

    labels = read(sample_dir, "labels.parquet")
    assert (
        np.mean([(row["doc_id"] in quality_ids) == row["quality"] for row in labels])
        > 0.98
    )
    assert len(language_ids) > 0.99 * len(quality_ids)
    assert (
        len({texts[n] for n in language_ids})
        > len({texts[n] for n in deduplicated_ids})
        == len(deduplicated_ids)
    )
    assert (
        clean_ids
        == deduplicated_ids - {doc_id for doc_id, _ in leaked}
        != deduplicated_ids
    )
    assert collect_by_doc_id(result).keys() == clean_ids


def test_failed_pipeline_resumes_after_last_completed_stage(
    spark, sample_dir, tmp_path, monkeypatch, texts
):
    calls = []

    def drop_first_char(spark, docs, sf_dir):
        calls.append(docs)
        text_expr = (
            "string(raise_error('disk full'))" if len(calls) == 2 else "substr(text, 2)"
        )
        return docs.withColumn("text", expr(text_expr))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first_cut", drop_first_char), ("last_cut", drop_first_char)],
    )
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "10m")
    with pytest.raises(SparkRuntimeException, match="disk full"):
        corpus_pipeline.run(session, sample_dir, str(tmp_path))
    rows = collect_by_doc_id(corpus_pipeline.run(session, sample_dir, str(tmp_path)))
    assert {n: row.text for n, row in rows.items()} == {
        n: text[2:] for n, text in texts.items()
    }
    assert len(calls) == 3 and session.conf.get(conf_key) == "10m"


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_keeps_clean_document(
    spark, sample_dir, texts, leaked, stage
):
    labels = read(sample_dir, "labels.parquet")
    clean_ids = {row["doc_id"] for row in labels if row["quality"]} - {
        doc_id for doc_id, _ in leaked
    }
    clean_text = texts[min(doc_id for doc_id in clean_ids if len(texts[doc_id]) > 1000)]
    rows = [clean_text, clean_text, "no id", "", *EDGE_CASE_TEXTS]
    ids = [0, 0, None, 1, *range(2, len(EDGE_CASE_TEXTS) + 2)]
    docs = documents(
        spark, rows, ids, source=[None] * len(rows), lang=[None] * len(rows)
    )
    # Inject a synthetic byte sequence that is not valid UTF-8.
    docs = docs.withColumn("text", expr("if(doc_id = 1, string(X'61FF20E2'), text)"))
    result = stage(spark, docs, sample_dir)
    assert stage is corpus_pipeline.tokenise or result.columns == docs.columns
    n_copies = [row.doc_id for row in result.select("doc_id").collect()].count(0)
    assert n_copies == (1 if stage is corpus_pipeline.drop_near_copies else 2)


def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path):
    for table in (f"{name}.parquet" for name in TABLES):
        parquet.write_table(
            parquet.read_table(f"{sample_dir}/{table}")[:0], tmp_path / table
        )
    jobs = [
        corpus_pipeline.run,
        queries.near_copy_components,
        queries.license_report,
        queries.document_languages,
        queries.nearest_vectors,
        queries.document_quality,
        queries.stored_token_checksums,
        queries.language_model_scores,
        queries.piece_digests,
        queries.benchmark_leaks,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs))
