"""Deterministic, size-bounded stratified sampling of training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, xxhash64

from bidloom.llm.frames import select_valid_utf8_texts
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.ordering import first_per_key, top_n_per_key
from bidloom.runtime import checkpoint


def sample_per_class(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to `max_per_class` documents per label, returning `doc_id`, `text` and `label`.

    Documents are selected by `doc_id` hash before any text is read, so only sampled texts are
    shuffled. Null ids and labels are dropped, and ids are deduplicated within each label.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    # Each class is ranked in a single task, so prefilter it to about twice the sample size.
    candidates = lookup(
        valid_labels,
        broadcast_if_small(valid_labels.groupBy("label").count()),
        ["label"],
    ).filter(
        f"(xxhash64(doc_id) / {2.0**64} + 0.5) * count <= {2 * max_per_class + 20}"
    )
    sampled = top_n_per_key(
        candidates, ["label"], [xxhash64("doc_id")], max_per_class
    ).select(valid_labels.columns)
    texts = select_valid_utf8_texts(docs).join(broadcast_if_small(sampled), "doc_id")
    return checkpoint(
        first_per_key(texts, ["doc_id", "label"], [asc_nulls_last("text")])
    )
