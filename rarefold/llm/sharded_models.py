"""The two Kneser-Ney models, stored as a sharded table of every n-gram in the training texts.

The table grows with the training data and is never collected. Instead, the n-grams to score are
shuffled to their shard. Log probabilities are integer multiples of `LOG_UNIT`, so their sums do
not depend on partitioning.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.llm.expressions import index_range
from rarefold.llm.kneser_ney import (
    MIN_NGRAM_LENGTH,
    Backbone,
    ClassModels,
    extract_backbone_counts,
)
from rarefold.runtime.scratch import materialize
from rarefold.runtime.sizing import collect_bounded

# The longest n-gram that fits in a 64-bit integer.
ORDER = 8
LOG_UNIT = 2.0**-24
CLASSES = ("ordinary", "toxic")
DOC_FREQ_COLUMNS = ("ordinary_texts", "toxic_texts")
# Row limit for the broadcast backbone. Exceeding it raises an error instead of truncating.
BACKBONE_ROWS = 1 << 22
# A shard gets one replica for every `_LOOKUPS_PER_NGRAM * shard_ngrams` lookups.
_LOOKUPS_PER_NGRAM = 4


@dataclass(frozen=True)
class ShardedModels:
    """Materialized n-gram `counts`, split into `shards` of about `shard_ngrams` rows each."""

    counts: DataFrame
    backbone: Broadcast[Backbone]
    shards: int
    shard_ngrams: int

    def log_likelihoods(self, lookups: DataFrame) -> DataFrame:
        """Sum the log probabilities of `gram` per `asker` for each of the `CLASSES`.

        To mitigate skew, hot shards are replicated and their lookups are salted by `asker`.
        """
        backbone = self.backbone

        def score_shard(shard_counts: pa.Table, shard_lookups: pa.Table) -> pa.Table:
            frequencies = _stack_columns(shard_counts, CLASSES), _stack_columns(
                shard_counts, DOC_FREQ_COLUMNS
            )
            models = ClassModels(
                _ngram_array(shard_counts), *frequencies, backbone.value
            )
            log_probs = np.rint(
                models.log_probabilities(_ngram_array(shard_lookups)) / LOG_UNIT
            ).astype(np.int64)
            scores = pa.table(
                [shard_lookups["asker"], *log_probs.T], ["asker", *CLASSES]
            )
            sums = scores.group_by("asker", use_threads=False).aggregate(
                [(name, "sum") for name in CLASSES]
            )
            return sums.rename_columns({f"{name}_sum": name for name in CLASSES})

        lookups = lookups.select("asker", "gram", _shard_id(self.shards))
        num_replicas = F.lit(self._copies(lookups))[F.col("shard")]
        salted = lookups.withColumn("copy", F.pmod(F.hash("asker"), num_replicas))
        replicated = self.counts.select("*", _shard_id(self.shards))
        replicated = replicated.withColumn("copy", F.explode(index_range(num_replicas)))
        # The lookups may derive from the counts, so re-alias both sides to avoid ambiguous columns.
        count_groups, lookup_groups = (
            df.toDF(*df.columns).groupBy("shard", "copy") for df in (replicated, salted)
        )
        return (
            count_groups.cogroup(lookup_groups)
            .applyInArrow(score_shard, "asker BIGINT, ordinary BIGINT, toxic BIGINT")
            .groupBy("asker")
            .agg(*(F.sum(name).alias(name) for name in CLASSES))
        )

    def _copies(self, lookups: DataFrame) -> list[int]:
        """Return the number of replicas each shard needs for its lookup volume."""
        lookup_counts = dict(
            collect_bounded(lookups.groupBy("shard").count(), self.shards, "shards")
        )
        replica_capacity = _LOOKUPS_PER_NGRAM * self.shard_ngrams
        return [
            math.ceil(lookup_counts.get(shard, 0) / replica_capacity)
            for shard in range(self.shards)
        ]


def estimate_models(
    counts: DataFrame, discount: float, shard_ngrams: int
) -> ShardedModels:
    """Fit the models from one row per `gram`, with counts in `CLASSES` and `DOC_FREQ_COLUMNS`."""
    counts = materialize(counts, "ngrams")
    sums = (F.coalesce(F.sum(name), F.lit(0)) for name in (*CLASSES, *DOC_FREQ_COLUMNS))
    num_ngrams, *totals = counts.agg(F.count("*"), *sums).first()
    class_sizes, doc_freq_totals = np.reshape(totals, (2, 2))
    num_shards = max(math.ceil(num_ngrams / shard_ngrams), 1)

    def extract_shard_backbone(shard: pa.Table) -> pa.Table:
        by_length = extract_backbone_counts(
            _ngram_array(shard),
            _stack_columns(shard, DOC_FREQ_COLUMNS),
            doc_freq_totals,
            ORDER,
        )
        lengths = np.repeat(
            list(by_length), [len(grams) for grams in by_length.values()]
        )
        grams = np.concatenate(list(by_length.values()))
        return pa.table({"length": lengths, "gram": grams.view(np.int64)})

    by_shard = counts.select("*", _shard_id(num_shards)).groupBy("shard")
    shard_backbones = by_shard.applyInArrow(
        extract_shard_backbone, "length BIGINT, gram BIGINT"
    )
    merged = (
        shard_backbones.groupBy("length", "gram")
        .count()
        .limit(BACKBONE_ROWS + 1)
        .toArrow()
    )
    if len(merged) > BACKBONE_ROWS:
        raise ValueError(
            f"Over {BACKBONE_ROWS} n-grams tell the classes apart; use fewer examples"
        )
    grams, length, continuation_counts = (
        _ngram_array(merged),
        *_stack_columns(merged, ("length", "count")).T,
    )
    grams_by_length = {
        size: grams[length == size] for size in range(MIN_NGRAM_LENGTH, ORDER + 1)
    }
    is_bigram = length == 2
    backbone = Backbone(
        grams_by_length,
        grams[is_bigram],
        continuation_counts[is_bigram],
        class_sizes,
        discount,
    )
    broadcast_backbone = counts.sparkSession.sparkContext.broadcast(backbone)
    return ShardedModels(counts, broadcast_backbone, num_shards, shard_ngrams)


def _shard_id(num_shards: int) -> Column:
    """Assign each `gram` to a shard by hashing the last two bytes of its context."""
    context_suffix = F.shiftright("gram", 8 * (ORDER - MIN_NGRAM_LENGTH)).bitwiseAND(
        0xFFFF
    )
    return F.pmod(F.xxhash64(context_suffix), F.lit(num_shards)).alias("shard")


def _ngram_array(table: pa.Table) -> np.ndarray:
    return table["gram"].to_numpy().view(np.uint64)


def _stack_columns(table: pa.Table, names: tuple[str, ...]) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in names])
