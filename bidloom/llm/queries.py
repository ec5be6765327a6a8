"""Queries that run the operators with default settings, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
)

from bidloom.llm import decontamination, quality
from bidloom.llm.byte_bpe import ByteBpeTokenizer
from bidloom.llm.jaccard import JaccardJoin
from bidloom.llm.katz import KatzModel
from bidloom.llm.katz_scoring import score_documents
from bidloom.llm.language import LanguageModel
from bidloom.llm.licenses import LicenseScanner
from bidloom.llm.pieces import SentencePieceModel, encode_documents
from bidloom.llm.token_store import TokenStore
from bidloom.llm.top_k import BitSlicedIndex, quantise
from bidloom.runtime import checkpoint, new_work_dir
from bidloom.sources.tables import get_table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Licenses whose mentions are counted in the license report.
BASE_LICENSES = ("gpl", "apache", "cc-by", "mit")


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table from `data_dir`: documents, labels, benchmark or embeddings."""
    return spark.read.parquet(get_table_path(data_dir, name))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_site() -> tuple[Column, Column]:
    """Return `source` and `lang` as the host and section columns, since documents have no URL."""
    return col("source"), col("lang")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds == fold).alias("held_out")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components (word trigram Jaccard similarity >= 0.9)."""
    return JaccardJoin(shingle_words=3, threshold=0.9).components(
        read_corpus(spark, data_dir)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and notices, with base license mention counts and positions."""
    base_mentions = F.filter(
        "mentions", lambda mention: mention["label"].isin(*BASE_LICENSES)
    )
    scanned_docs = (
        LicenseScanner()
        .scan(read_corpus(spark, data_dir))
        .withColumn("base", base_mentions)
    )
    return scanned_docs.select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        array_join(array_sort(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
        "spans",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, 4)
    predictions = LanguageModel.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours of every 50th embedding by quantised inner product."""
    vectors = checkpoint(quantise(read_corpus(spark, data_dir, "embeddings")))
    return BitSlicedIndex.build(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def stored_token_checksums(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus to a token store, then read back each document's location and checksum."""
    docs = read_corpus(spark, data_dir)
    encoder = ByteBpeTokenizer(tokenizer_path(BYTE_BPE_FILE, tokenizers))
    store = TokenStore.write(
        docs, encoder, output or new_work_dir(spark, "tokens"), end_id=0
    )
    stored_tokens = store.fetch(docs, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each document with a trigram model, holding out 10% of the documents from training."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(0, 10)
    model = KatzModel.train(
        docs.filter(~held_out), output or new_work_dir(spark, "katz")
    )
    return score_documents(docs, model).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def piece_digests(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = SentencePieceModel(tokenizer_path(PIECE_MODEL_FILE, tokenizers))
    return encode_documents(read_corpus(spark, data_dir), model, decoded=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being high quality from its text, source and section."""
    docs = read_corpus(spark, data_dir)
    classifier = quality.TextClassifier.fit(
        docs, read_corpus(spark, data_dir, "labels")
    )
    return quality.score_quality(docs, classifier, *document_site())


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark test item, with the item and match evidence."""
    benchmark_items = decontamination.split_question_answer(
        read_corpus(spark, data_dir, "benchmark")
    )
    return decontamination.find_leaks(read_corpus(spark, data_dir), benchmark_items)
