"""Language identification by kernel ridge regression on a string kernel.

The kernel of two texts is the number of byte n-grams, of all lengths up to `max_length`, that are
present in both, normalized so that a text's kernel with itself is 1 (Ionescu, Popescu and Cahill,
EMNLP 2014). It uses a Nystroem approximation with a few landmark texts (Williams and Seeger,
NIPS 2000).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8, struct

from bidloom.llm.arrays import lengths_to_offsets
from bidloom.llm.frames import (
    Columns,
    map_partitions,
    map_slices,
    slices,
    make_text_udf,
    select_texts,
)
from bidloom.llm.sampling import sample_per_class
from bidloom.llm.words import ALPHABETIC, SPACE, to_utf8_bytes

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_ROWS_PER_PRODUCT = 64
# Knuth's multiplier for hashing 32-bit words.
_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True)
class SpectrumKernel:
    """The blended-spectrum presence kernel, with n-grams hashed into `2 ** bits` features.

    It is case-insensitive and treats ASCII digits, punctuation and whitespace as spaces.
    """

    max_length: int = 4
    bits: int = 15

    def presence(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield Boolean feature matrices in small batches, with one row per text."""
        for start in range(0, len(texts), _ROWS_PER_PRODUCT):
            yield self._presence(texts[start : start + _ROWS_PER_PRODUCT])

    def _presence(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_utf8_bytes(pc.utf8_lower(texts), ALPHABETIC)
        # Pad each text with spaces to mark its boundaries and keep n-grams from spanning texts.
        padding = self.max_length - 1
        padded = np.insert(data, np.repeat(offsets, padding), SPACE)
        padded_lengths = np.diff(offsets) + padding
        n_positions = lengths_to_offsets(padded_lengths)[-1]
        row_offsets = np.repeat(np.arange(len(texts)) << self.bits, padded_lengths)
        presence = np.zeros(len(texts) << self.bits, bool)
        hashes = np.zeros(n_positions, np.uint32)
        for step in range(self.max_length):
            hashes += padded[step : step + n_positions]
            hashes *= _MULTIPLIER
            presence[row_offsets + (hashes >> np.uint32(32 - self.bits))] = True
        return presence.reshape(len(texts), -1)

    def times(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized feature vectors by `matrix`."""
        return np.vstack(
            [_normalized_matmul(presence, matrix) for presence in self.presence(texts)]
        )


def _l2_norms(presence: np.ndarray) -> np.ndarray:
    return np.sqrt(
        [[max(np.count_nonzero(row), 1)] for row in presence], dtype=np.float32
    )


def _normalized_matmul(presence: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return presence.astype(np.float32) @ matrix / _l2_norms(presence)


def _collect_landmark_features(texts: DataFrame, kernel: SpectrumKernel) -> np.ndarray:
    """Return L2-normalized landmark feature vectors as columns, collecting only packed bits."""

    def pack_features(batch: pa.RecordBatch) -> Columns:
        rows = (row for presence in kernel.presence(batch["text"]) for row in presence)
        return {"features": [np.packbits(row).tobytes() for row in rows]}

    packed = sorted(
        {
            bytes(row[0])
            for row in map_slices(texts, pack_features, "features binary").collect()
        }
    )
    presence = np.array([np.unpackbits(np.frombuffer(row, np.uint8)) for row in packed])
    return (presence / _l2_norms(presence)).T


def _compute_normal_equations(
    sample: DataFrame,
    kernel: SpectrumKernel,
    landmarks: np.ndarray,
    languages: Sequence[str],
) -> np.ndarray:
    """Compute [K'K | K'Y] for the sample-to-landmark kernel matrix K and one-hot labels Y."""
    packed = np.packbits(landmarks.T > 0, axis=1)
    n_landmarks = landmarks.shape[1]
    shape = n_landmarks, n_landmarks + len(languages)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        total, landmark_features = np.zeros(shape), None
        for batch in slices(batches):
            if landmark_features is None:
                presence = np.unpackbits(packed, axis=1)
                landmark_features = (presence / _l2_norms(presence)).T
            similarity = kernel.times(batch["text"], landmark_features).astype(
                np.float64
            )
            label_indices = pc.index_in(batch["label"], pa.array(languages)).to_numpy()
            total += similarity.T @ np.hstack(
                [similarity, np.eye(len(languages))[label_indices]]
            )
        cells = np.flatnonzero(total)
        yield {"cell": cells, "value": total.ravel()[cells]}

    partial_sums = map_partitions(sample, accumulate, "cell int, value double")
    cells = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    moments = np.zeros(shape)
    moments.flat[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return moments


@dataclass(frozen=True)
class LanguageModel:
    """A one-vs-rest language classifier with one regression per language.

    A text's outputs are its kernel with the landmarks times the dual coefficients. `weights` is
    the landmark features times those coefficients, so a batch needs only one matrix multiplication.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        texts_per_language: int = 1000,
        landmarks: int = 256,
        ridge: float = 0.01,
        kernel: SpectrumKernel = SpectrumKernel(),
    ) -> "LanguageModel":
        """Fit on the `text` and `lang` of at most `texts_per_language` documents per language.

        The `landmarks` are split evenly across languages, with at least one each. Rows with no
        `lang` or no letters are ignored; if no rows remain, the model always predicts `und`.
        """
        labelled = docs.select(
            "doc_id", "text", col("lang").cast("string").alias("label")
        )
        labelled = labelled.filter(col("label") != UNDETERMINED)
        sample = sample_per_class(labelled, labelled, texts_per_language)
        sample = sample.filter(col("text").rlike(_LETTER_PATTERN))
        languages = sorted(
            row.label for row in sample.select("label").distinct().collect()
        )
        if not languages:
            return cls(
                kernel, (UNDETERMINED,), np.zeros((1 << kernel.bits, 1), np.float32)
            )

        landmark_docs = sample_per_class(
            sample, sample, max(landmarks // len(languages), 1)
        )
        features = _collect_landmark_features(landmark_docs.select("text"), kernel)
        gram, targets = np.hsplit(
            _compute_normal_equations(sample, kernel, features, languages),
            [-len(languages)],
        )
        regularized_gram = gram + ridge * (features.T @ features)
        coefficients = np.linalg.lstsq(regularized_gram, targets, rcond=1e-12)[0]
        return cls(kernel, tuple(languages), features @ coefficients.astype(np.float32))

    def _predict(self, texts: pa.Array) -> Columns:
        outputs = np.maximum(
            self.kernel.times(texts, self.weights).astype(np.float64), 0
        )
        score = outputs.max(axis=1) / np.maximum(outputs.sum(axis=1), 1)
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        predictions = pa.array(self.languages).take(outputs.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letters, predictions, UNDETERMINED),
            "score": pc.if_else(has_letters, score.round(4), 0.0),
        }

    def guess(self, text_col: str) -> Column:
        """Predict the language of a text column as a struct of `lang_pred` and `score`.

        `score` is the highest regression output, divided by the sum of the positive outputs if that
        exceeds 1. Ties go to the first language in order. A text that is null or has no letters
        gets `und` with a score of 0.
        """
        predict_udf = make_text_udf(self._predict, "lang_pred string, score double")
        return predict_udf(make_valid_utf8(text_col))

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a prediction per row, even for duplicate or null IDs. No shuffle."""
        predictions = select_texts(docs).select(
            "doc_id", self.guess("text").alias("guess")
        )
        return predictions.select("doc_id", "guess.*")

    def keep(
        self,
        docs: DataFrame,
        languages: Sequence[str] | None = None,
        min_score: float = 0.3,
    ) -> DataFrame:
        """Filter `docs` to `languages` (default: all trained languages), keeping all columns.

        A model trained on no languages has no basis for rejecting a text, so it keeps all rows.
        """
        if self.languages == (UNDETERMINED,):
            return docs
        allowed = list(languages or self.languages)
        predictions = docs.select(
            struct("*").alias("row"), self.guess("text").alias("guess")
        )
        is_accepted = col("guess.lang_pred").isin(allowed) & (
            col("guess.score") >= min_score
        )
        return predictions.filter(is_accepted).select("row.*")
