"""Clean and tokenize a data directory's `documents` table to build a training corpus.

Each stage consumes the full output of the previous one. The first four are filters that preserve
the columns of `documents`, and the last returns the token IDs of each remaining document.

Extra columns, whatever their names, pass through the four filters. Null text is treated as empty
and dropped by the language filter. A null source or `lang` counts as a separate site. Rows are
evaluated independently, except that near-duplicate removal keeps one row per `doc_id` and drops
rows without one. Texts are never truncated, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from bidloom.llm import decontamination, quality
from bidloom.llm.jaccard import JaccardJoin
from bidloom.llm.language import LanguageModel
from bidloom.llm.pieces import SentencePieceModel, encode_documents
from bidloom.llm.queries import (
    PIECE_MODEL_FILE,
    document_site,
    read_corpus,
    tokenizer_path,
)
from bidloom.runtime import changed_setting, new_work_dir
from bidloom.sources.journal import Journal

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_SMALL_BATCHES = "spark.sql.execution.arrow.maxBytesPerBatch", "3m"


def _with_small_batches(stage: Stage) -> Stage:
    """Wrap a stage to limit the Arrow batches sent to Python workers to a few megabytes.

    The JVM and Python each hold several copies of a batch off-heap, on top of a heap already filled
    by the join. Stages are evaluated lazily, so the setting is not restored; it doesn't affect results.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set(*_SMALL_BATCHES)
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_small_batches
def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a quality classifier trained on `labels` rates more likely good than bad."""
    training_data = read_corpus(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    return quality.filter_by_quality(
        docs, quality.TextClassifier.fit(*training_data), *document_site()
    )


@_with_small_batches
def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose text is identified as one of the corpus's languages."""
    return LanguageModel.fit(read_corpus(spark, sf_dir)).keep(docs)


@_with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


@_with_small_batches
def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a test item from `benchmark`."""
    benchmark_items = decontamination.split_question_answer(
        read_corpus(spark, sf_dir, "benchmark")
    )
    return decontamination.decontaminate(docs, benchmark_items)


@_with_small_batches
def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens` and SentencePiece `ids`, including an EOS token."""
    encoded = encode_documents(
        docs, SentencePieceModel(tokenizer_path(PIECE_MODEL_FILE))
    )
    return encoded.select("doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality_classifier", drop_junk),
    ("language_id", drop_unknown_languages),
    ("ngram_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage is written as Parquet under `output`, by default a new directory in
    `spark.checkpoint.dir`. Stages already committed there are skipped, so an interrupted job
    resumes where it left off. The session configuration is restored afterwards.
    """
    journal = Journal(spark, output or new_work_dir(spark, "corpus"))
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        if name not in journal.labels():
            with changed_setting(spark, *_SMALL_BATCHES), journal.new_entry(
                name
            ) as get_path:
                stage(spark, docs, sf_dir).write.parquet(get_path(name))
        (entry,) = journal.holding(name, journal.entries())
        docs = spark.read.parquet(journal.folder(name, entry))
    return docs
