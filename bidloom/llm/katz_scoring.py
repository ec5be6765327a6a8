"""Score texts with a Katz model that is too large for a single machine.

Each block of texts looks up its distinct n-grams, then runs the backoff recursion for every token.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidloom.llm.arrays import lengths_to_offsets
from bidloom.llm.frames import Columns, select_texts
from bidloom.llm.katz import KatzModel
from bidloom.llm.ngram_lookup import TextBlock, NgramLevel, map_blocks
from bidloom.runtime import checkpoint

_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
)


def _compute_backoff_probabilities(
    levels: list[NgramLevel], model: KatzModel
) -> np.ndarray:
    """Compute each token's Katz backoff probability from the n-grams that end with it.

    A context with no leftover mass after discounting gets a pseudocount of one, so that no token
    has zero probability.
    """
    counts = [level.by_place("count") for level in levels]
    discounted = model.discount(1, counts[0])
    lower_total = model.total
    probs = np.where(discounted > 0, discounted, model.unknown) / lower_total
    for n, (context, (lower_counts, higher_counts)) in enumerate(
        zip(levels, pairwise(counts)), start=2
    ):
        # A token's context is the (n-1)-gram that ends at the previous position.
        leftover = np.roll(context.by_place("freed"), 1)
        suffix_mass = np.roll(context.by_place("taken_below"), 1)
        pseudocount = leftover < 1e-6
        discounted = model.discount(n, higher_counts)
        total = np.roll(lower_counts, 1) + pseudocount
        backoff = (leftover + pseudocount) / total / (1 - suffix_mass / lower_total)
        probs = np.where(discounted > 0, discounted / total, backoff * probs)
        lower_total = total
    return probs


def _score_block(block: TextBlock, model: KatzModel, added: float) -> Iterator[Columns]:
    counts = block.levels[0].by_place("count")
    start_offsets = lengths_to_offsets(block.lengths)[:-1]

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[start_offsets] = 0
        return np.add.reduceat(values, start_offsets)

    unigram_probs = (counts + added) / (model.n_tokens + added * (model.n_types + 1))
    yield {
        "doc_id": block.doc_ids,
        "n_tokens": block.lengths - 1,
        "n_known": sum_per_text((counts > 0).astype(int)),
        "unigram_score": sum_per_text(np.log10(unigram_probs)),
        "score": sum_per_text(
            np.log10(_compute_backoff_probabilities(block.levels, model))
        ),
    }


def score_documents(
    docs: DataFrame, model: KatzModel, pseudocount: float = 0.1, waves: int = 4
) -> DataFrame:
    """Score every row of `docs`, including duplicates and rows with a null ID.

    `n_tokens` counts the words and the end-of-text token, and `n_known` those seen in training.
    `score` is the text's log10 probability, and `perplexity` its per-token inverse probability.
    `unigram_score` is the log10 probability under a unigram baseline with additive smoothing by
    `pseudocount`. An empty or null text is scored as a single end-of-text token.

    Documents are scored in `waves` sequential passes to limit local disk usage.
    """
    texts, waves = select_texts(docs), min(waves, model.n_shards)
    score_fn = partial(_score_block, model=model, added=pseudocount)
    lookup_args = model.sources(), model.n_shards

    def score_wave(wave: int) -> DataFrame:
        wave_texts = texts.filter(f"pmod(xxhash64(doc_id), {waves}) = {wave}")
        with map_blocks(
            wave_texts, *lookup_args, score_fn, _SCORE_SCHEMA, model.fractions()
        ) as scores:
            return checkpoint(scores)

    scores = reduce(DataFrame.union, map(score_wave, range(waves)))
    return scores.withColumn("perplexity", expr("power(10, -score / n_tokens)"))
