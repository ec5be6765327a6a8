"""Train a Katz backoff language model (Katz, IEEE Transactions on ASSP, 1987).

    P(w | h) = discounted count(h w) / total(h)    if the model contains h w
             = backoff(h) * P(w | h without its first token)    otherwise

Counts use Good-Turing discounting. `backoff(h)` redistributes exactly the leftover mass, so the
probabilities for any context sum to 1. The leftover unigram mass goes to the unknown word.

A model is a directory with a `model.json` and two n-gram tables. `counts` holds their keys and
counts. `contexts` holds, in the same order, the two sums that determine a backoff weight: `freed`,
the mass discounted from the n-grams that continue a context, and `taken_below`, the discounted
counts of those n-grams' suffixes. Executors read the tables through Arrow's filesystems.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, posexplode

from bidloom.llm.arrays import compress, decompress, find_hashes, from_binary_array
from bidloom.llm.frames import Columns, select_texts
from bidloom.llm.ngram_lookup import TextBlock, Sources, map_blocks
from bidloom.llm.ngrams import (
    NO_KEY,
    split_by_shard,
    count_ngrams,
    read_shard,
    reduce_shards,
    write_shards,
)
from bidloom.runtime import eager_shuffle_cleanup
from bidloom.sources.files import (
    qualify_path,
    read_text_file,
    scratch_folder,
    write_note,
    write_table,
)

_SUM_COLUMNS = ("freed", "taken_below")
_CONTEXT_SCHEMA = "shard int, n int, freed binary, taken_below binary"


def compute_good_turing_counts(
    count_of_counts: Mapping[int, int], cutoff: int
) -> list[float]:
    """Compute Katz's discounted counts for 1 to `cutoff` from the number of n-grams per count.

    A count is left undiscounted if the data is too irregular for an estimate between 0 and itself.
    """
    counts = range(1, cutoff + 1)
    n_singletons = count_of_counts.get(1, 0)
    cutoff_mass = (cutoff + 1) * count_of_counts.get(cutoff + 1, 0)
    if cutoff_mass >= n_singletons:
        return [float(count) for count in counts]

    def discount_count(count: int) -> float:
        good_turing = (
            (count + 1)
            * count_of_counts.get(count + 1, 0)
            / max(count_of_counts.get(count, 0), 1)
        )
        estimate = (good_turing - count * cutoff_mass / n_singletons) / (
            1 - cutoff_mass / n_singletons
        )
        return estimate if 0 < estimate < count else float(count)

    return [discount_count(count) for count in counts]


@dataclass(frozen=True)
class KatzModel:
    """A persisted Katz backoff model.

    `n_tokens` counts the training words and end-of-text tokens, and `n_types` the distinct ones.
    `total` is the denominator of the unigram probabilities, and `unknown` is the count reserved for
    the unknown word. `discounted` holds the discounted counts for 1, 2, ... at each n-gram order.
    """

    folder: str
    order: int
    n_shards: int
    n_tokens: int
    n_types: int
    total: int
    unknown: float
    discounted: list[list[float]]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        folder: str,
        order: int = 3,
        discount_cutoff: int = 5,
        min_count: int = 1,
        waves: int = 3,
        shard_bytes: int = 8 * 1024**2,
    ) -> "KatzModel":
        """Train on the `text` of every row, including duplicates, and save the model to `folder`.

        Texts are split on ASCII whitespace and A-Z are lowercased; a null text is just an
        end-of-text token. Counts above `discount_cutoff` are not discounted. By default every
        n-gram is kept; raising `min_count` prunes rarer n-grams with n > 1 and gives all their mass
        to the backoff. With empty input, all the probability goes to the unknown word.

        There is one shard per `shard_bytes` of text. Shards are counted in `waves` sequential
        passes, each of which rereads the texts but needs only its share of local disk.
        Context aggregation shuffles more data, so it uses two extra passes.
        """
        spark = docs.sparkSession
        texts = select_texts(docs.select(lit(0).alias("doc_id"), "text"))
        n_shards = (
            texts.select(F.sum(octet_length("text"))).first()[0] or 0
        ) // shard_bytes + 1
        boundaries = sorted({n_shards * wave // waves for wave in range(waves + 1)})
        folder = qualify_path(spark, str(folder))
        with eager_shuffle_cleanup(spark):
            for start, end in pairwise(boundaries):
                shards = range(start, end)
                counts = count_ngrams(
                    texts, order, min_count, n_shards, shards, discount_cutoff + 2
                )
                write_shards(counts, f"{folder}/counts", append=start > 0)
            counts = spark.read.schema(counts.schema).parquet(f"{folder}/counts")
            model = cls._summarise(counts, folder, order, n_shards, discount_cutoff)
            if order > 1:
                model._write_contexts(texts, min(waves + 2, n_shards))
        metadata = {
            name: value for name, value in asdict(model).items() if name != "folder"
        }
        write_note(spark, f"{folder}/model.json", json.dumps(metadata))
        return model

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load the model from `folder`. Fails for an incomplete model, which lacks `model.json`."""
        folder = qualify_path(spark, str(folder))
        return cls(folder, **json.loads(read_text_file(spark, f"{folder}/model.json")))

    def sources(self) -> list[Sources]:
        """Return the tables and columns for each n from 1. The highest order has no contexts."""
        counts = {f"{self.folder}/counts": ["count"]}
        return [counts | {f"{self.folder}/contexts": _SUM_COLUMNS}] * (
            self.order - 1
        ) + [counts]

    def fractions(self) -> list[float]:
        """Return the most common context sums: each small count's retained and leftover mass."""
        small_counts = [
            pair for table in self.discounted for pair in enumerate(table, start=1)
        ]
        return [
            mass
            for count, retained in small_counts
            for mass in (retained, count - retained)
        ]

    def discount(self, n: int, counts: np.ndarray) -> np.ndarray:
        """Apply Good-Turing discounting to `n`-gram counts."""
        table = self.discounted[n - 1]
        discounted = np.take([0, *table], counts.astype(int), mode="clip")
        return np.where(counts > len(table), counts, discounted)

    @classmethod
    def _summarise(
        cls,
        counts: DataFrame,
        folder: str,
        order: int,
        n_shards: int,
        discount_cutoff: int,
    ) -> "KatzModel":
        """Compute the model's totals and discounts from the count-of-counts histogram."""
        histogram = (
            counts.select("n", posexplode("n_grams").alias("count", "number"))
            .groupBy("n", "count")
            .agg(F.sum("number"))
            .collect()
        )
        count_of_counts = defaultdict(dict)
        for n, count, frequency in histogram:
            count_of_counts[n][count] = frequency
        discounts = [
            compute_good_turing_counts(count_of_counts[n], discount_cutoff)
            for n in range(1, order + 1)
        ]
        n_tokens = counts.filter("n = 1").select(F.sum("occurrences")).first()[0] or 0
        leftover = sum(
            (c - retained) * count_of_counts[1].get(c, 0)
            for c, retained in enumerate(discounts[0], 1)
        )
        total, unknown = (n_tokens, leftover) if leftover else (n_tokens + 1, 1.0)
        n_types = sum(count_of_counts[1].values())
        return cls(
            folder, order, n_shards, n_tokens, n_types, total, unknown, discounts
        )

    def _write_contexts(self, texts: DataFrame, waves: int) -> None:
        """Aggregate over each context's continuations and write the `contexts` table.

        Rereading the training texts recovers each n-gram's context and suffix, so that mapping is
        never stored.
        """
        count_sources = self.sources()[-1:] * self.order
        schema = f"{_CONTEXT_SCHEMA}, keys binary"
        shard_args = self.order - 1, range(self.n_shards)

        def merge_blocks(n: int, shard: int, rows: pa.Table) -> dict:
            keys = read_shard(f"{self.folder}/counts", n, shard)["keys"]
            # Bin 0 collects the contexts that are missing from the model.
            bins = find_hashes(keys, from_binary_array(rows["keys"], np.uint64)) + 1
            partials = {
                name: from_binary_array(rows[name], float) for name in _SUM_COLUMNS
            }
            return {
                name: compress(np.bincount(bins, partials[name], len(keys) + 1)[1:])
                for name in _SUM_COLUMNS
            }

        def merge_waves(_n: int, _shard: int, rows: pa.Table) -> dict:
            partials = {
                name: filter(None, rows[name].to_pylist()) for name in _SUM_COLUMNS
            }
            return {
                name: compress(sum(map(decompress, partials[name])))
                for name in _SUM_COLUMNS
            }

        def aggregate_wave(wave: int) -> DataFrame:
            wave_texts = texts.filter(f"pmod(xxhash64(text), {waves}) = {wave}")
            with map_blocks(
                wave_texts, count_sources, self.n_shards, self._context_shares, schema
            ) as block_sums:
                sums = reduce_shards(
                    block_sums, *shard_args, merge_blocks, _CONTEXT_SCHEMA
                )
                return write_table(sums, f"{scratch_dir}/contexts-{wave}")

        with scratch_folder(texts.sparkSession) as scratch_dir:
            wave_sums = reduce(DataFrame.union, map(aggregate_wave, range(waves)))
            sums = reduce_shards(wave_sums, *shard_args, merge_waves, _CONTEXT_SCHEMA)
            write_shards(sums, f"{self.folder}/contexts")

    def _context_shares(self, block: TextBlock) -> Iterator[Columns]:
        """Yield a block's partial sums for each of its contexts.

        Each n-gram is weighted by the block's fraction of its occurrences, so it counts once
        overall. A pruned n-gram contributes every occurrence to the leftover mass.
        """
        for n, (lower, higher) in enumerate(pairwise(block.levels), start=1):
            end_positions = np.empty(len(higher.keys), np.int32)
            end_positions[higher.rows] = np.arange(len(higher.rows), dtype=np.int32)
            block_count = np.bincount(higher.rows)
            count = higher.values["count"]
            block_count[higher.keys == NO_KEY] = 0
            weight = np.divide(
                block_count, count, out=np.zeros(len(count)), where=count > 0
            )
            leftover = np.where(
                count > 0, weight * (count - self.discount(n + 1, count)), block_count
            )
            suffixes, contexts = lower.rows.take(end_positions), lower.rows.take(
                end_positions - 1
            )
            suffix_mass, keys = (
                weight * self.discount(n, lower.values["count"])[suffixes],
                lower.keys,
            )
            sums = (
                np.bincount(contexts, values, len(keys))
                for values in (leftover, suffix_mass)
            )
            yield split_by_shard(
                n, keys, self.n_shards, keys=keys, **dict(zip(_SUM_COLUMNS, sums))
            )
