"""Exact Jaccard self-join on word shingles, by vertical partitioning (Rong et al., ICDE 2017).

The global shingle order is cut into fragments, and so each document's set into segments. Overlaps
are counted within each fragment and summed per pair, and that sum alone decides a link.

Fragments count only pairs that could reach the threshold. The filters lose none of these: the sets
must have similar sizes, share some of their rarest shingles early enough (Xiao et al., WWW 2008),
and have parity bitmaps that differ in few places (Sandes et al., Information Systems 2020).
Shingles are compared by 64-bit hashes, and whole sets by 128-bit fingerprints.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    desc,
    expr,
    greatest,
    least,
    posexplode,
    size,
    struct,
)

from bidloom.llm.arrays import (
    to_list_array,
    mix64,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from bidloom.llm.frames import (
    Columns,
    map_slices,
    deduplicate_by_id,
    select_texts,
    anti_join,
)
from bidloom.llm.shingle_order import ShingleOrder
from bidloom.operators.components import with_component
from bidloom.operators.joins import broadcast_if_small, lookup
from bidloom.operators.ordering import top_n_per_key
from bidloom.runtime import checkpoint, eager_shuffle_cleanup
from bidloom.sources.files import scratch_folder, write_table

_BITMAP_COLUMNS = [f"bitmap_{word}" for word in range(8)]
_PROFILE_SCHEMA = f"""doc_id bigint, size bigint, sum_low bigint, sum_high bigint, prefix array<bigint>,
    {", ".join(f"{name} bigint" for name in _BITMAP_COLUMNS)}"""

# Long texts share a few rare shingles by chance and saturate their bitmaps. To compensate, the
# prefix length and the required prefix overlap both grow by one per this many shingles.
_SIZE_PER_EXTRA_MATCH = 128
_LEADERS_PER_SET = 2


def _build_profiles(
    batch: pa.RecordBatch, order: ShingleOrder, threshold: Fraction
) -> Columns:
    shingles, offsets = order.sets(batch["text"])
    sizes = np.diff(offsets)
    max_missing = (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
    )
    prefix_lengths = np.minimum(sizes, max_missing + 1 + sizes // _SIZE_PER_EXTRA_MATCH)
    n_bits = 64 * len(_BITMAP_COLUMNS)
    bit_indices = get_parent_indices(offsets) * n_bits + (
        shingles % np.uint64(n_bits)
    ).view(np.int64)
    parity = (
        np.bincount(bit_indices, minlength=len(sizes) * n_bits).astype(np.uint8) & 1
    )
    bitmaps = np.packbits(parity).view(np.int64).reshape(-1, len(_BITMAP_COLUMNS))
    return {
        "doc_id": batch["doc_id"],
        "size": sizes,
        "sum_low": segment_sums(shingles, offsets).view(np.int64),
        "sum_high": segment_sums(mix64(shingles), offsets).view(np.int64),
        "prefix": to_list_array(
            shingles[concat_ranges(offsets[:-1], prefix_lengths)],
            lengths_to_offsets(prefix_lengths),
        ),
        **dict(zip(_BITMAP_COLUMNS, bitmaps.T)),
    }


def _build_segments(batch: pa.RecordBatch, order: ShingleOrder) -> Columns:
    shingles, offsets = order.sets(batch["text"])
    row_indices = get_parent_indices(offsets)
    fragments = order.fragments(shingles)
    segment_offsets = find_run_offsets(
        row_indices * (len(order.pivots) + 1) + fragments
    )
    return {
        "set_id": batch["doc_id"].take(row_indices[segment_offsets[:-1]]),
        "fragment": fragments[segment_offsets[:-1]],
        "segment": to_list_array(shingles, segment_offsets),
    }


def _alias_join_side(df: DataFrame, side: str, *join_keys: str) -> DataFrame:
    """Rename `set_id` to `side`, and suffix all other columns except `join_keys` with it."""
    renames = {
        column: f"{column}_{side}" for column in df.columns if column not in join_keys
    }
    return df.withColumnsRenamed(renames | {"set_id": side})


class _JoinStages:
    """The stages of one join. A `set_id` is the minimum `doc_id` of documents with equal sets."""

    def __init__(
        self,
        docs: DataFrame,
        order: ShingleOrder,
        threshold: Fraction,
        scratch_dir: str,
    ):
        self.docs, self.order = docs, order
        self._paths = (f"{scratch_dir}/step-{step}" for step in count())
        numerator = threshold.numerator
        denominator = threshold.numerator + threshold.denominator
        self._needed = (
            f"(({numerator} * (size_a + size_b) + {denominator - 1}) DIV {denominator})"
        )

        profile_fn = partial(_build_profiles, order=order, threshold=threshold)
        profiles = self.keep(map_slices(docs, profile_fn, _PROFILE_SCHEMA))
        fingerprint = ["size", "sum_low", "sum_high"]
        min_ids = (
            profiles.filter("size > 0")
            .groupBy(fingerprint)
            .agg(F.min("doc_id").alias("first"))
        )
        self.members = self.keep(
            lookup(
                profiles.select("doc_id", *fingerprint), min_ids, fingerprint
            ).select("doc_id", "size", coalesce("first", "doc_id").alias("set_id"))
        )
        duplicates = self.members.filter("doc_id != set_id")
        self.sets = anti_join(profiles, duplicates).withColumnRenamed(
            "doc_id", "set_id"
        )
        self.postings = self.keep(self._shared_postings())

    def keep(self, df: DataFrame) -> DataFrame:
        """Write an intermediate result to scratch storage so that it survives executor loss."""
        return write_table(df, next(self._paths))

    def _shared_postings(self) -> DataFrame:
        """Return postings for prefix shingles shared by several sets, with each shingle's leader.

        The leader is the most representative set: it has many common shingles after this one and
        few rare ones before it.
        """
        postings = self.sets.select(
            "set_id", "size", posexplode("prefix").alias("position", "shingle")
        )
        score_sql = "shiftleft(size - 2 * position, 24) + pmod(xxhash64(set_id), shiftleft(1, 24))"
        leaders = (
            postings.groupBy("shingle")
            .agg(
                F.count("*").alias("n_sets"),
                expr(f"max_by(set_id, {score_sql}) AS leader"),
            )
            .filter("n_sets > 1")
        )
        return lookup(postings, leaders.drop("n_sets"), ["shingle"], "inner")

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each set with its top leaders, if they lead at least a quarter of its prefix."""
        sizes = self.members.filter("doc_id = set_id").select("set_id", "size")
        leader_counts = (
            self.postings.filter("set_id != leader")
            .selectExpr("set_id AS a", "size AS size_a", "leader AS b")
            .groupBy("a", "size_a", "b")
            .count()
        )
        top_leaders = top_n_per_key(
            leader_counts, ["a"], [desc("count"), "b"], _LEADERS_PER_SET
        )
        return (
            lookup(top_leaders, _alias_join_side(sizes, "b"), ["b"], "inner")
            .filter(f"{self._needed} <= least(size_a, size_b)")
            .filter(f"4 * count > size_a + size_b - 2 * {self._needed}")
        )

    def pairs_across(self, components: DataFrame, sets_per_task: int) -> DataFrame:
        """Return all candidate pairs of sets in different `components` (set_id, component).

        Each shingle's largest component is indexed but excluded from the probe side, which avoids
        joining it with itself. Long posting lists are salted into even buckets to limit skew.
        """
        postings = self.postings.join(components, "set_id")
        shingle_stats = (
            postings.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(
                F.count("*").alias("n_groups"),
                F.max(struct("count", "component"))["component"].alias("largest"),
                ceil(F.sum("count") / sets_per_task).alias("salts"),
            )
            .filter("n_groups > 1")
        )
        candidate_postings = self.keep(
            lookup(postings, shingle_stats, ["shingle"], "inner")
            .join(self.sets.select("set_id", *_BITMAP_COLUMNS), "set_id")
            .withColumn("passive", expr("component = largest"))
        )
        columns = [
            "shingle",
            "set_id",
            "size",
            "position",
            "component",
            "passive",
            *_BITMAP_COLUMNS,
        ]
        probe_side = candidate_postings.filter("NOT passive").select(
            *columns, expr("explode(sequence(0L, salts - 1)) AS salt")
        )
        index_side = candidate_postings.select(
            *columns, expr("pmod(xxhash64(set_id), salts) AS salt")
        )

        min_overlap = self._needed
        n_extra = f"(least(size_a, size_b) DIV {_SIZE_PER_EXTRA_MATCH})"
        hamming_distance = " + ".join(
            f"bit_count({name}_a ^ {name}_b)" for name in _BITMAP_COLUMNS
        )
        join_keys = ["shingle", "salt"]
        # The probe side varies by shingle, so normalize the pair order to count all its matches.
        canonical_pair = {
            "a": least("a", "b"),
            "b": greatest("a", "b"),
            "size_a": expr("if(a < b, size_a, size_b)"),
            "size_b": expr("if(a < b, size_b, size_a)"),
        }
        return (
            _alias_join_side(probe_side, "a", *join_keys)
            .join(_alias_join_side(index_side, "b", *join_keys), join_keys)
            .filter("passive_b OR component_a < component_b")
            .filter(f"{min_overlap} <= least(size_a, size_b)")
            .filter(
                f"{min_overlap} <= least(size_a - position_a, size_b - position_b) + {n_extra}"
            )
            .filter(f"{hamming_distance} <= size_a + size_b - 2 * {min_overlap}")
            .groupBy(*(value.alias(name) for name, value in canonical_pair.items()))
            .count()
            .filter(f"count >= least({min_overlap}, 1 + {n_extra})")
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Return the candidate pairs whose overlap, summed over fragments, meets the threshold."""
        pairs = self.keep(pairs.select("a", "b", "size_a", "size_b"))
        candidate_ids = pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()
        segments = self.keep(
            map_slices(
                self.docs.join(broadcast_if_small(candidate_ids), "doc_id", "semi"),
                partial(_build_segments, order=self.order),
                "set_id bigint, fragment int, segment array<bigint>",
            )
        )
        with_a = lookup(
            pairs, _alias_join_side(segments, "a", "fragment"), ["a"], "inner"
        )
        with_both = lookup(
            with_a,
            _alias_join_side(segments, "b", "fragment"),
            ["fragment", "b"],
            "inner",
        )
        return self.keep(
            with_both.withColumn(
                "partial", size(array_intersect("segment_a", "segment_b"))
            )
            .groupBy(*pairs.columns)
            .agg(F.sum("partial").alias("overlap"))
            .filter(f"overlap >= {self._needed}")
        )


class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are split on ASCII whitespace, A-Z are lowercased, and each shingle has `shingle_words`
    words. A shorter text is one shingle; a null or blank text has none and never matches. Rows with
    a null `doc_id` are dropped, and for duplicate IDs the text that sorts first is used.

    The other arguments only affect performance. The shingle order uses `2 ** order_bits` four-byte
    counters, which are sent to every executor; more counters speed up a larger corpus.
    """

    def __init__(
        self,
        shingle_words: int = 5,
        threshold: float = 0.8,
        fragments: int = 8,
        order_bits: int = 21,
        sets_per_task: int = 256,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        self.shingle_words = shingle_words
        self.fragments = fragments
        self.threshold = Fraction(threshold).limit_denominator()
        self.order_bits = order_bits
        self.sets_per_task = sets_per_task

    @contextmanager
    def _steps(self, docs: DataFrame) -> Iterator[_JoinStages]:
        with scratch_folder(docs.sparkSession) as scratch_dir, eager_shuffle_cleanup(
            docs.sparkSession
        ):
            order = ShingleOrder.count(
                docs, self.shingle_words, self.fragments, self.order_bits
            )
            yield _JoinStages(docs, order, self.threshold, scratch_dir)

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the document-to-set mapping.

        The pairs have set IDs `a` < `b`, `overlap` and `jaccard`. The mapping has `doc_id`,
        `n_shingles` and `set_id`, the minimum `doc_id` with the same shingles.
        """
        with self._steps(deduplicate_by_id(select_texts(docs))) as stages:
            singletons = stages.sets.selectExpr("set_id", "set_id AS component")
            edges = stages.links(
                stages.pairs_across(singletons, self.sets_per_task)
            ).selectExpr(
                "least(a, b) AS a",
                "greatest(a, b) AS b",
                "overlap",
                "overlap / (size_a + size_b - overlap) AS jaccard",
            )
            members = stages.members.withColumnRenamed("size", "n_shingles")
            return checkpoint(edges), checkpoint(members)

    def _components(self, docs: DataFrame) -> DataFrame:
        with self._steps(docs) as stages:
            edges = stages.links(stages.pairs_with_leaders())
            members = stages.keep(
                with_component(stages.members, "set_id", edges, scope=())
            )
            components = members.filter("doc_id = set_id").select("set_id", "component")

            edges = stages.links(stages.pairs_across(components, self.sets_per_task))
            edges = lookup(
                lookup(edges, _alias_join_side(components, "a"), ["a"]),
                _alias_join_side(components, "b"),
                ["b"],
            )
            component_edges = edges.selectExpr("component_a AS a", "component_b AS b")
            members = stages.keep(
                with_component(members, "component", component_edges, scope=())
            )

            component_ids = members.groupBy("component").agg(
                F.min("doc_id").alias("component_id")
            )
            labelled = lookup(members, component_ids, ["component"])
            return checkpoint(
                labelled.selectExpr("doc_id", "size AS n_shingles", "component_id")
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the connected component's minimum ID.

        A cluster of near-duplicates has quadratically many edges, but few are needed to connect it.
        Each set is therefore compared with its leaders first, and then only pairs that are still
        unconnected are checked.
        """
        return self._components(deduplicate_by_id(select_texts(docs)))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the minimum `doc_id` in each component, keeping all columns."""
        docs = deduplicate_by_id(docs)
        return anti_join(
            docs, self._components(select_texts(docs)).filter("doc_id != component_id")
        )
