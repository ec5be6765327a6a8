"""Exact set-similarity join on phrases, using prefix filtering to avoid comparing all pairs.

Each phrase's words are sorted by ascending frequency within the account, followed by a sentinel.
Similar phrases differ in few words, so their prefixes have two words in common. Phrases are
therefore joined on pairs of their rarest words: single words would match nearly everything in a
small vocabulary, and template words shared by many phrases sort too late to generate candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, xxhash64

from bidloom.operators.joins import lookup
from bidloom.runtime import checkpoint

# Maximum words between a signature's two words; keeps the signature count linear in phrase length.
# The number of larger gaps between shared words is bounded, and each extends the prefix by one.
_MAX_GAP = 8
_EPSILON = "1e-9"


def _sort_words_by_frequency(phrases_df: DataFrame) -> DataFrame:
    """Return each phrase's distinct word hashes (`words`, rarest first) and word count (`size`)."""
    words_df = phrases_df.selectExpr(
        "account_id", "id", "explode(array_distinct(split(phrase, ' '))) AS word"
    ).withColumn("word", xxhash64("word"))
    word_counts_df = words_df.groupBy("account_id", "word").count()
    return (
        lookup(words_df, word_counts_df, ["account_id", "word"], "inner")
        .groupBy("account_id", "id")
        .agg(
            expr(
                "array_append(sort_array(collect_list((count, word))).word, 0L) AS words"
            ),
            expr("count(*) AS size"),
        )
    )


def _build_signatures(
    sorted_words_df: DataFrame, side: str, min_overlap_ratio: float, threshold: float
) -> DataFrame:
    """Hash word pairs in each prefix, assuming a match shares at least `min_overlap_ratio` of the words.

    `room` is an upper bound on the overlap with a phrase whose first match is on this signature.
    """
    prefix_extension = (
        f"floor(size * {1 / threshold - 1} / {_MAX_GAP + 1} + {_EPSILON})"
    )
    prefix_end = f"least(floor(size * {1 - min_overlap_ratio} + {_EPSILON}) + 1 + {prefix_extension}, size)"
    min_first_index = f"greatest(second - {_MAX_GAP + 1}, 0)"
    return (
        sorted_words_df.selectExpr(
            "*", f"explode(sequence(1, int({prefix_end}))) AS second"
        )
        .selectExpr("*", f"explode(sequence({min_first_index}, second - 1)) AS first")
        .selectExpr(
            "account_id",
            "xxhash64(words[first], words[second]) AS signature",
            f"id AS id_{side}",
            f"size AS size_{side}",
            f"size - greatest(second - 1 - {prefix_extension}, 0) AS room_{side}",
        )
    )


def generate_candidate_pairs(phrases_df: DataFrame, threshold: float) -> DataFrame:
    """Return candidate (`id_a`, `id_b`) pairs from (account_id, id, phrase) rows, with duplicates."""
    sorted_words_df = checkpoint(_sort_words_by_frequency(phrases_df))
    shorter_df = _build_signatures(
        sorted_words_df, "a", 2 * threshold / (1 + threshold), threshold
    )
    longer_df = _build_signatures(sorted_words_df, "b", threshold, threshold)
    min_overlap = f"(size_a + size_b) * {threshold / (1 + threshold)} - {_EPSILON}"
    return (
        shorter_df.join(longer_df, ["account_id", "signature"])
        .filter("size_a < size_b OR size_a = size_b AND id_a < id_b")
        .filter(f"least(room_a, room_b) >= {min_overlap}")
        .select("account_id", "id_a", "id_b")
    )


def find_similar_phrases(phrases_df: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Find all pairs of an account's distinct phrases with word Jaccard similarity >= `threshold`."""
    if not 0.5 <= threshold <= 1:
        raise ValueError("threshold must lie between 0.5 and 1")
    indexed_df = checkpoint(phrases_df.withColumn("id", monotonically_increasing_id()))
    pairs_df = generate_candidate_pairs(
        indexed_df.filter("phrase != ''"), threshold
    ).distinct()
    for side in "ab":
        texts_df = indexed_df.selectExpr(f"id AS id_{side}", f"phrase AS {side}")
        pairs_df = lookup(pairs_df, texts_df, [f"id_{side}"], "inner")
    word_arrays_sql = "split(a, ' '), split(b, ' ')"
    return pairs_df.selectExpr(
        "account_id",
        "least(a, b) AS phrase_a",
        "greatest(a, b) AS phrase_b",
        f"size(array_intersect({word_arrays_sql})) / size(array_union({word_arrays_sql})) AS similarity",
    ).filter(f"similarity >= {threshold}")
