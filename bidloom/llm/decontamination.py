"""Detect benchmark leaks in training texts: retrieve candidates by BM25 and n-grams, then verify."""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    substring_index,
    when,
    xxhash64,
)

from bidloom.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    to_list_array,
    find_sorted,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    sort_hashes,
)
from bidloom.llm.bm25 import Bm25Index, CollectionStats
from bidloom.llm.frames import (
    Columns,
    ddl_to_arrow_schema,
    map_partitions,
    slices,
    select_texts,
    anti_join,
)
from bidloom.llm.words import ALPHANUMERIC, SPACE, Words, to_utf8_bytes
from bidloom.runtime import checkpoint
from bidloom.sources.files import scratch_folder, write_table

_METRIC_COLUMNS = [
    "start",
    "end",
    "bm25",
    "overlap",
    "question_overlap",
    "answer_overlap",
]
_LEAK_SCHEMA = """doc_id bigint, text_key bigint, item_id bigint, start bigint, end bigint, bm25 double,
    overlap double, question_overlap double, answer_overlap double"""
_CHUNK_SCHEMA = "share bigint, words array<bigint>"
_INDEX_SCHEMA = "share bigint, place bigint, data binary"
# Serialized indexes are split into rows of this size so that no JVM has to hold one as a single blob.
_INDEX_ROW_BYTES = 256 * 1024

# The first two UTF-8 bytes of the General Punctuation and CJK Symbols and Punctuation blocks.
_WIDE_PUNCTUATION = (0xE280, 0xE281, 0xE380)
# The UTF-8 lead byte of Latin-1 symbols, such as the no-break space and guillemets.
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets, ignoring case and punctuation."""
    data, offsets = to_utf8_bytes(pc.utf8_lower(texts), ALPHANUMERIC)
    data = data.copy()
    lead_indices = np.flatnonzero(data >= _LATIN1_SYMBOL_LEAD_BYTE)
    punct_indices = lead_indices[
        np.isin(
            data[lead_indices].astype(int) << 8 | data[lead_indices + 1],
            _WIDE_PUNCTUATION,
        )
    ]
    data[
        lead_indices[data[lead_indices] == _LATIN1_SYMBOL_LEAD_BYTE, None]
        + np.arange(2)
    ] = SPACE
    data[punct_indices[:, None] + np.arange(3)] = SPACE
    words = Words.between_spaces(data, offsets)
    return words.hashes(), words.offsets


def _get_word_hash_lists(texts: pa.ChunkedArray) -> list[list[int]]:
    hashes, offsets = _hash_words(texts.combine_chunks())
    return [hashes[start:end].tolist() for start, end in pairwise(offsets)]


def _count_covered_words(
    field: Sequence[int], context: Sequence[int], ngram_size: int
) -> int:
    """Count words of `field` in n-grams shared with `context`, capping n at the field length."""
    ngram_size = min(ngram_size, len(field))
    context_ngrams = set(zip(*(context[i:] for i in range(ngram_size))))
    field_ngrams = enumerate(zip(*(field[i:] for i in range(ngram_size))))
    return len(
        {
            start + i
            for start, ngram in field_ngrams
            if ngram in context_ngrams
            for i in range(ngram_size)
        }
    )


def _hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the word n-gram that starts at each position."""
    ngram_hashes = np.zeros(max(len(hashes) - ngram_size + 1, 0), np.uint64)
    for i in range(ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[i : i + len(ngram_hashes)]
    return ngram_hashes


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Settings that determine whether a text contains a benchmark item.

    Passages are sliding windows of `2 * stride` words, starting every `stride` words. Long items
    are indexed in chunks of at most `stride` words, so each chunk fits entirely in some passage.
    A passage retrieves all chunks whose normalized score is at least `min_bm25`. An item has
    leaked if, around the passage, shared n-grams of `run_words` words cover at least `min_overlap`
    of its question or of the whole item. A question shorter than one n-gram is never sufficient
    on its own. Covering `enough_words` words counts as a leak regardless of item length.

    A match made up of common words, or spanning several chunks, can score arbitrarily low. Items
    are therefore also retrieved by n-gram overlap, so `min_bm25` never determines whether an
    item has leaked.
    """

    stride: int = 64
    min_bm25: float = 0.5
    run_words: int = 5
    min_overlap: float = 0.5
    enough_words: int = 50


def _tokenize_fields(items: pa.Table) -> list[tuple[list[int], list[int]]]:
    return list(
        zip(
            _get_word_hash_lists(items["question"]),
            _get_word_hash_lists(items["answer"]),
        )
    )


def _entries(
    question: list[int], answer: list[int], config: LeakDetectionConfig
) -> Iterator[list[int]]:
    """Yield the full item, plus the question alone if a long answer would dominate the score."""
    if question or answer:
        yield question + answer
    if config.run_words <= len(question) < 2 * len(answer):
        yield question


def _chunk_items(
    fields: Sequence[tuple], config: LeakDetectionConfig
) -> list[tuple[np.ndarray, int]]:
    """Split items into chunks for indexing, returning (word hashes, item index) pairs."""
    return [
        (chunk, item_idx)
        for item_idx, (question, answer) in enumerate(fields)
        for words in _entries(question, answer, config)
        for chunk in np.array_split(
            np.array(words, np.uint64), -(-len(words) // config.stride)
        )
    ]


class _NgramIndex:
    """An inverted index of item n-grams that gives an upper bound on a text's verified overlap."""

    def __init__(
        self, fields: Sequence[tuple[list[int], list[int]]], config: LeakDetectionConfig
    ):
        self.sizes = {config.run_words}
        self.needed = np.zeros(len(fields), int)
        postings = []
        for item_idx, (question, answer) in enumerate(fields):
            min_covered = min(
                int(config.min_overlap * len(question + answer)), config.enough_words
            )
            short_fields = [
                field
                for field in (question, answer)
                if 0 < len(field) < config.run_words
            ]
            ngram_sources = [(question + answer, config.run_words)]
            # Short fields like "yes" occur everywhere. Assume they match unless they alone suffice.
            if sum(map(len, short_fields)) < min_covered:
                min_covered -= sum(map(len, short_fields))
            else:
                ngram_sources += [(field, len(field)) for field in short_fields]
            if len(question) >= config.run_words:
                min_covered = min(min_covered, int(config.min_overlap * len(question)))
            self.needed[item_idx], coverage = min_covered, Counter()
            for words, ngram_size in ngram_sources:
                self.sizes.add(ngram_size)
                for key in _hash_ngrams(
                    np.array(words, np.uint64), ngram_size
                ).tolist():
                    coverage[key] += ngram_size
            postings.append(
                np.array(
                    [(key, item_idx, n) for key, n in coverage.items()], "u8, i4, i4"
                )
            )
        postings = np.concatenate(postings)
        order = np.argsort(postings["f0"])
        keys, self.items, self.covers = (
            postings[name][order] for name in postings.dtype.names
        )
        self.borders = find_run_offsets(keys)
        self.keys = keys[self.borders[:-1]]

    def search(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, item index, sorted shared n-gram positions) for each candidate leak."""
        ids_by_size = [
            find_sorted(self.keys, _hash_ngrams(hashes, ngram_size))
            for ngram_size in self.sizes
        ]
        positions = np.concatenate([np.flatnonzero(ids >= 0) for ids in ids_by_size])
        order = np.argsort(positions)
        positions = positions[order]
        matched_ids = np.concatenate([ids[ids >= 0] for ids in ids_by_size])[order]
        match_offsets = np.searchsorted(positions, offsets)
        for text_idx in np.flatnonzero(np.diff(match_offsets)).tolist():
            text_slice = slice(match_offsets[text_idx], match_offsets[text_idx + 1])
            ngram_ids = np.unique(matched_ids[text_slice])
            n_items = self.borders[ngram_ids + 1] - self.borders[ngram_ids]
            postings = concat_ranges(self.borders[ngram_ids], n_items)
            ngram_ids = np.repeat(ngram_ids, n_items)
            item_indices, group_ids = np.unique(
                self.items[postings], return_inverse=True
            )
            meets_threshold = (
                np.bincount(group_ids, self.covers[postings])
                >= self.needed[item_indices]
            )
            for group_id in np.flatnonzero(meets_threshold):
                matches_item = np.isin(
                    matched_ids[text_slice], ngram_ids[group_ids == group_id]
                )
                yield text_idx, int(item_indices[group_id]), positions[text_slice][
                    matches_item
                ] - offsets[text_idx]


class _LeakDetector:
    """Retrieval indexes for one shard of benchmark items, plus word hashes for verification."""

    def __init__(
        self, items: pa.Table, config: LeakDetectionConfig, collection: CollectionStats
    ):
        self.rules = config
        self.item_ids = items["item_id"].combine_chunks()
        self.fields = _tokenize_fields(items)
        # Chunks of similar length have similar weights, which keeps the block maxima tight.
        chunks = sorted(
            _chunk_items(self.fields, config), key=lambda chunk: len(chunk[0])
        )
        self.items = np.array([item_idx for _, item_idx in chunks], int)
        words = [chunk for chunk, _ in chunks]
        offsets = lengths_to_offsets(list(map(len, words)))
        self.index = Bm25Index(np.concatenate(words), offsets, collection=collection)
        self.runs = _NgramIndex(self.fields, config)

    def _retrieve(self, hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
        """Yield (text index, passage start, item index, score) for hits that meet `min_bm25`."""
        stride = self.rules.stride
        n_terms = len(self.index.terms)
        n_passages = np.maximum(-(-np.diff(offsets) // stride) - 1, 1)
        passage_offsets = lengths_to_offsets(n_passages)

        term_ids = self.index.term_numbers(hashes)
        term_positions = np.flatnonzero(term_ids >= 0)
        text_indices = get_parent_indices(offsets)[term_positions]
        stride_indices = (term_positions - offsets[text_indices]) // stride
        passage_ids = passage_offsets[text_indices] + np.clip(
            [stride_indices - 1, stride_indices], 0, n_passages[text_indices] - 1
        )
        query_keys = np.sort(
            passage_ids * n_terms + term_ids[term_positions], axis=None
        )
        passage_ids, term_ids = np.divmod(
            query_keys[find_run_offsets(query_keys)[:-1]], n_terms
        )
        query_offsets = np.searchsorted(passage_ids, np.arange(passage_offsets[-1] + 1))

        for hit_passages, chunk_ids, scores in self.index.search(
            term_ids, query_offsets, self.rules.min_bm25
        ):
            text_indices = (
                np.searchsorted(passage_offsets, hit_passages, side="right") - 1
            )
            starts = (hit_passages - passage_offsets[text_indices]) * stride
            item_indices = self.items[chunk_ids].tolist()
            yield from zip(
                text_indices.tolist(), starts.tolist(), item_indices, scores.tolist()
            )

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple, float | None]:
        """Map each candidate (text index, passage start, item index) to its BM25 score, if known."""
        candidates, stride = {}, self.rules.stride
        for text_idx, start, item_idx, score in self._retrieve(hashes, offsets):
            candidates[text_idx, start, item_idx] = max(
                score, candidates.get((text_idx, start, item_idx), 0)
            )
        for text_idx, item_idx, positions in self.runs.search(hashes, offsets):
            item_length = sum(map(len, self.fields[item_idx]))
            starts = np.arange(
                0, max(offsets[text_idx + 1] - offsets[text_idx] - stride, 1), stride
            )
            first, last = np.searchsorted(
                positions, [starts - item_length, starts + 2 * stride + item_length]
            )
            for start in starts[first < last].tolist():
                candidates.setdefault((text_idx, start, item_idx))
        return candidates

    def _score(self, passage: np.ndarray, item_idx: int) -> float:
        """Return the passage's highest BM25 score across the item's chunks."""
        term_ids = self.index.term_numbers(np.unique(passage))
        return (
            self.index.scores(
                term_ids[term_ids >= 0], np.flatnonzero(self.items == item_idx)
            )
            .max()
            .item()
        )

    def _overlaps(
        self, words: np.ndarray, start: int, end: int, item_idx: int
    ) -> tuple | None:
        """Return item, question and answer overlap ratios around a passage, or None if no leak."""
        question, answer = self.fields[item_idx]
        item_length = len(question) + len(answer)
        ngram_size = self.rules.run_words
        context = words[max(start - item_length, 0) : end + item_length].tolist()
        question_covered = _count_covered_words(question, context, ngram_size)
        answer_covered = _count_covered_words(answer, context, ngram_size)
        total_covered = max(
            _count_covered_words(question + answer, context, ngram_size),
            question_covered + answer_covered,
        )
        question_overlap = question_covered / len(question) if question else None
        max_overlap = max(
            total_covered / item_length,
            question_overlap if len(question) >= ngram_size else 0,
        )
        if (
            max_overlap < self.rules.min_overlap
            and total_covered < self.rules.enough_words
        ):
            return None
        return (
            total_covered / item_length,
            question_overlap,
            answer_covered / len(answer) if answer else None,
        )

    def leaks(self, batch: pa.RecordBatch) -> Columns:
        """Return the best verified passage for each (row, item) pair."""
        hashes, offsets = _hash_words(batch["text"])
        best_matches: dict[tuple[int, int], tuple] = {}
        for (text_idx, start, item_idx), score in self._candidates(
            hashes, offsets
        ).items():
            words = hashes[offsets[text_idx] : offsets[text_idx + 1]]
            end = min(start + 2 * self.rules.stride, len(words))
            if overlaps := self._overlaps(words, start, end, item_idx):
                score = round(score or self._score(words[start:end], item_idx), 6)
                candidate = (overlaps[0], score, -start), (start, end, score, *overlaps)
                best_matches[text_idx, item_idx] = max(
                    candidate, best_matches.get((text_idx, item_idx), candidate)
                )
        text_indices, item_indices = (
            np.array(list(best_matches), np.int64).reshape(-1, 2).T
        )
        return {
            "doc_id": batch["doc_id"].take(text_indices),
            "text_key": batch["text_key"].take(text_indices),
            "item_id": self.item_ids.take(item_indices),
            **{
                name: [metrics[i] for _, metrics in best_matches.values()]
                for i, name in enumerate(_METRIC_COLUMNS)
            },
        }


def split_question_answer(benchmark_df: DataFrame) -> DataFrame:
    """Split `text` into question and answer after the last "?". Without one, the answer is empty."""
    answer = when(
        col("text").contains("?"), substring_index("text", "?", -1)
    ).otherwise("")
    question = left("text", length("text") - length(answer))
    return benchmark_df.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _build_detectors(
    items_df: DataFrame, config: LeakDetectionConfig, folder: str
) -> Iterator[bytes]:
    """Yield a pickled detector, built on the executors, for each shard (`share`) that has words."""
    schema = ddl_to_arrow_schema(_INDEX_SCHEMA)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            if chunks := _chunk_items(_tokenize_fields(pa.table(batch)), config):
                words, row_indices = zip(*chunks)
                word_lists = to_list_array(
                    np.concatenate(words), lengths_to_offsets(list(map(len, words)))
                )
                yield {
                    "share": batch["share"].take(list(row_indices)),
                    "words": word_lists,
                }

    chunks_df = write_table(
        map_partitions(items_df, chunk_partition, _CHUNK_SCHEMA), f"{folder}/pieces"
    )
    totals_df = chunks_df.selectExpr(
        "count(*)", "sum(size(words))", "collect_set(share)"
    )
    n_chunks, n_words, shard_ids = totals_df.first()
    doc_freqs_df = (
        chunks_df.selectExpr("share", "explode(array_distinct(words)) AS term")
        .groupBy("share", "term")
        .count()
        .selectExpr("share", "term", "sum(count) OVER (PARTITION BY term) AS n_having")
    )

    def build_detector(shard_items: pa.Table, term_stats: pa.Table) -> pa.Table:
        if not len(term_stats):
            return schema.empty_table()
        hashes, sort_indices = sort_hashes(
            term_stats["term"].to_numpy().view(np.uint64)
        )
        doc_freqs = term_stats["n_having"].to_numpy()[sort_indices]
        collection = CollectionStats(n_chunks, n_words / n_chunks, hashes, doc_freqs)
        serialized = np.frombuffer(
            cloudpickle.dumps(_LeakDetector(shard_items, config, collection)), np.uint8
        )
        byte_offsets = np.arange(0, len(serialized), _INDEX_ROW_BYTES)
        rows = to_binary_array(serialized, np.append(byte_offsets, len(serialized)))
        return pa.table(
            [pa.repeat(shard_items["share"][0], len(rows)), byte_offsets, rows],
            schema=schema,
        )

    detectors_df = (
        items_df.groupBy("share")
        .cogroup(doc_freqs_df.groupBy("share"))
        .applyInArrow(build_detector, _INDEX_SCHEMA)
    )
    stored_df = write_table(detectors_df, f"{folder}/indexes", partition_by=["share"])
    for shard_id in sorted(shard_ids):
        rows = (
            stored_df.filter(col("share") == shard_id)
            .orderBy("place")
            .toLocalIterator()
        )
        yield b"".join(row.data for row in rows)


def _detect_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakDetectionConfig,
    index_bytes: int,
) -> DataFrame:
    field_exprs = (
        f"make_valid_utf8(string({name})) AS {name}" for name in ("question", "answer")
    )
    items_df = items_df.selectExpr("bigint(item_id)", *field_exprs).distinct()
    total_bytes = items_df.selectExpr(
        "sum(8 + octet_length(concat_ws(' ', question, answer)))"
    ).first()[0]
    n_shards = -(-(total_bytes or 1) // index_bytes)
    items_df = items_df.withColumn(
        "share", pmod(xxhash64(*items_df.columns), lit(n_shards))
    )
    text_columns = {"text_key": xxhash64("text"), "text": make_valid_utf8("text")}
    texts_df = select_texts(docs_df).withColumns(text_columns)

    def search_shard(pickled_detector: bytes) -> DataFrame:
        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            return map(cloudpickle.loads(pickled_detector).leaks, slices(batches))

        return checkpoint(map_partitions(texts_df, search_partition, _LEAK_SCHEMA))

    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        leak_dfs = list(
            map(search_shard, _build_detectors(items_df, config, scratch_dir))
        )
    return reduce(
        DataFrame.union,
        leak_dfs or [docs_df.sparkSession.createDataFrame([], _LEAK_SCHEMA)],
    )


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    index_bytes: int = 2**24,
) -> DataFrame:
    """Return one row per `docs_df` row and benchmark item (item_id, question, answer) it contains.

    The output has `doc_id`, `item_id`, the best passage's word range [`start`, `end`), its
    normalized `bm25` score, and the verified `overlap`, `question_overlap` and `answer_overlap`.
    The last two are null for a field with no words. Matching ignores case and punctuation. Items
    are deduplicated, items with no words never match, and null IDs are passed through.

    The index is sent to every executor, so no document text is shuffled. A benchmark larger than
    `index_bytes` is split into shards of about that size, and documents are scanned once per shard.
    Term weights are computed over the whole benchmark, so sharding does not affect the result.
    """
    return _detect_leaks(docs_df, items_df, config, index_bytes).drop("text_key")


def decontaminate(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
    index_bytes: int = 2**24,
) -> DataFrame:
    """Drop the rows in which `find_leaks` detects a leak, preserving all columns."""
    keyed_df = docs_df.select(
        "doc_id", xxhash64("text").alias("text_key"), struct("*").alias("row")
    )
    leaks_df = _detect_leaks(docs_df, items_df, config, index_bytes)
    return anti_join(keyed_df, leaks_df, ["doc_id", "text_key"]).select("row.*")
