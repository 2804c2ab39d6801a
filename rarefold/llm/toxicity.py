"""Toxicity scoring by the likelihood ratio of a toxic and an ordinary language model.

Both are byte-level Kneser-Ney models (see `kneser_ney`) over words, with A-Z lowercased and
punctuation treated as whitespace. This needs no vocabulary and generalizes from an insult to its
unseen inflections. Contexts never cross word boundaries. The difference between the two per-byte
log-likelihoods is mapped to a probability.

The models store every n-gram in a table (see `sharded_models`). Probabilities of the most common
n-grams are broadcast, so nearly all scoring happens map-side. Only the remaining n-grams are
shuffled for lookup in the table; the texts themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import column, named_struct
from rarefold.llm.arrays import (
    sliding_uint64_view,
    lengths_to_offsets,
    ragged_range,
    segment_sums,
    search_sorted_keys,
)
from rarefold.llm.counts import filter_frequent_rows
from rarefold.llm.sharded_models import (
    CLASSES,
    DOC_FREQ_COLUMNS,
    LOG_UNIT,
    ORDER,
    ShardedModels,
    estimate_models,
)
from rarefold.llm.tables import select_id_and_text, exclude_ids
from rarefold.llm.words import (
    PUNCTUATION_TRANSLATION,
    Batches,
    text_bytes,
    text_chunks,
    make_text_udf,
)
from rarefold.operators.splits import sample_exactly
from rarefold.runtime import folders
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import collect_bounded, repartition_small_scan

BROADCAST_NGRAMS = 1 << 20
SHARD_NGRAMS = 1 << 17
# N-grams are extracted once per distinct word in a chunk, so larger chunks save work.
_CHUNK_BYTES = 4 << 20
_COUNT_COLUMNS = (*CLASSES, *DOC_FREQ_COLUMNS)
_PARTIAL_SCORE_SCHEMA = (
    "bytes BIGINT, ordinary BIGINT, toxic BIGINT, rare ARRAY<BIGINT>"
)
# Calibration bins margins into a histogram with 1% relative bin width, down to this scale.
_MARGIN_SCALE = 1e-3


@dataclass(frozen=True)
class CommonNgrams:
    """Lookup table of sorted `grams` and their exact per-class log-probabilities in `LOG_UNIT`."""

    grams: np.ndarray
    logs: np.ndarray

    def look_up(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's log-probabilities and a mask of the rare n-grams, which get 0."""
        if not len(self.grams):
            return np.zeros((len(ngrams), 2), np.int64), np.ones(len(ngrams), bool)
        indices, is_common = search_sorted_keys(self.grams, ngrams)
        return self.logs[indices] * is_common[:, None], ~is_common


@dataclass(frozen=True)
class ToxicityModel:
    """Per-class language models and the linear calibration from their margin to toxic log-odds."""

    classes: ShardedModels
    common: Broadcast[CommonNgrams]
    slope: float = 0.0
    intercept: float = 0.0

    def likelihoods(self, df: DataFrame, key: Column, text: Column) -> DataFrame:
        """Materialize each row's `key` and its `ordinary` and `toxic` per-byte log-likelihoods."""
        score_chunk = partial(_score_common_ngrams, self.common)
        partial_score_udf = make_text_udf(
            df.sparkSession, score_chunk, _PARTIAL_SCORE_SCHEMA, _CHUNK_BYTES
        )
        partials = df.select(key.alias("key"), partial_score_udf(text).alias("part"))
        # Materialize so that the generated row IDs stay stable across task retries.
        partials = materialize(
            partials.withColumn("asker", F.monotonically_increasing_id()), "parts"
        )
        rare_ngrams = partials.select("asker", F.explode("part.rare").alias("gram"))
        joined = partials.join(
            self.classes.log_likelihoods(rare_ngrams), "asker", "left"
        )

        def per_byte(name: str) -> Column:
            total = F.col("part")[name] + F.coalesce(name, F.lit(0))
            return (total * LOG_UNIT / F.col("part.bytes")).alias(name)

        likelihoods = materialize(
            joined.select("key", *map(per_byte, CLASSES)), "likelihoods"
        )
        release(partials)
        return likelihoods

    def probability(self) -> Column:
        """Return the toxicity probability as an expression over the output of `likelihoods`."""
        log_odds = self.slope * (F.col("toxic") - F.col("ordinary")) + self.intercept
        return 1 / (1 + F.exp(-log_odds))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled_rows: int = 500_000,
    discount: float = 0.75,
    broadcast_ngrams: int = BROADCAST_NGRAMS,
    shard_ngrams: int = SHARD_NGRAMS,
) -> ToxicityModel:
    """Train a toxicity model on the full text of the documents labelled 0 or 1 in `labels`.

    Labels are sampled by ID hash down to at most `max_labelled_rows` so they can be broadcast,
    which avoids shuffling the texts. `broadcast_ngrams` and `shard_ngrams` only control how work
    is distributed and never affect scores. Null labels and IDs are ignored, and an ID with both
    labels counts as toxic. If either class has no examples, every text gets the same score,
    which is below 0.5 unless there are only toxic examples.
    """
    ship_package(docs.sparkSession)
    texts = select_id_and_text(docs, id_col, text_col)
    typed_labels = labels.select(
        column(id_col).cast("long"), column(label_col).cast("int")
    )
    sampled_labels = _sample_labels(
        typed_labels.toDF("doc_id", "label"), texts, max_labelled_rows
    )
    examples = (
        repartition_small_scan(texts)
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("text", "label")
    )

    word_counts = _aggregate_counts(examples, _count_words, "text BINARY")
    ngram_counts = _aggregate_counts(word_counts, _count_ngrams, "gram BIGINT")
    return _calibrate_model(
        _model_from_counts(ngram_counts, discount, broadcast_ngrams, shard_ngrams),
        examples,
    )


def save_toxicity(model: ToxicityModel, folder: str) -> None:
    """Save a model to `folder` as Parquet. An existing model is never overwritten."""
    counts = model.classes.counts
    discount = model.classes.backbone.value.discount
    counts.write.parquet(folders.join_path(folder, "ngrams"))
    settings = named_struct(
        discount=discount, slope=model.slope, intercept=model.intercept
    )
    settings_df = counts.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(settings))
    )
    settings_df.write.parquet(folders.join_path(folder, "settings"))


def load_toxicity(
    spark: SparkSession,
    folder: str,
    broadcast_ngrams: int = BROADCAST_NGRAMS,
    shard_ngrams: int = SHARD_NGRAMS,
) -> ToxicityModel:
    """Load a model written by `save_toxicity`. It reproduces the original scores exactly."""
    ship_package(spark)
    settings = spark.read.parquet(folders.join_path(folder, "settings")).first()
    counts = spark.read.parquet(folders.join_path(folder, "ngrams"))
    model = _model_from_counts(
        counts, settings.discount, broadcast_ngrams, shard_ngrams
    )
    return replace(model, slope=settings.slope, intercept=settings.intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id`, a `score` in [0, 1] and both per-byte log-likelihoods for every row.

    A score depends only on the full text, so identical texts score the same. Null or empty text
    is scored as one empty word. Empty input gives empty output, and other columns are ignored.
    """
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    return model.likelihoods(texts, F.col("doc_id"), F.col("text")).select(
        F.col("key").alias("doc_id"),
        model.probability().alias("score"),
        F.col("toxic").alias("toxic_log_likelihood"),
        F.col("ordinary").alias("ordinary_log_likelihood"),
    )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows that score below `threshold`, with all their columns.

    Each row is filtered on its own text, even if its ID is null or shared with a toxic row.
    """
    key = named_struct(id=column(id_col), text_hash=F.xxhash64(column(text_col)))
    likelihoods = model.likelihoods(repartition_small_scan(docs), key, column(text_col))
    toxic_keys = likelihoods.filter(model.probability() >= threshold).select(
        F.col("key").alias("doc_id")
    )
    filtered_docs = exclude_ids(docs, toxic_keys, key)
    release(likelihoods)
    return filtered_docs


def _sample_labels(labels: DataFrame, texts: DataFrame, max_rows: int) -> DataFrame:
    """Return one label per document for at most `max_rows` documents in `texts`."""
    valid_labels = (
        labels.filter(F.col("label").isin(0, 1)).groupBy("doc_id").max("label")
    )
    valid_labels = valid_labels.toDF("doc_id", "label").join(
        texts, "doc_id", "left_semi"
    )
    valid_labels = materialize(valid_labels, "labels")
    if valid_labels.count() <= max_rows:
        return valid_labels
    return materialize(
        sample_exactly(valid_labels, "doc_id", max_rows, seed=0).drop("draw_no"),
        "labels",
    )


def _aggregate_counts(
    df: DataFrame, count_fn: Callable[[Batches], Batches], key_ddl: str
) -> DataFrame:
    counts = df.mapInArrow(
        count_fn, ", ".join([key_ddl, *(f"{name} BIGINT" for name in _COUNT_COLUMNS)])
    )
    return counts.groupBy(counts.columns[0]).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, each word's index into it, and each text's word offset."""
    data, offsets = text_bytes(texts)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(data.translate(PUNCTUATION_TRANSLATION)),
    ]
    normalized = pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(normalized))
    encoded = words.values.dictionary_encode()
    return (
        encoded.dictionary,
        encoded.indices.to_numpy().astype(np.int64),
        words.offsets.to_numpy(),
    )


def _extract_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams ending at each word's bytes and trailing space, and the count per word."""
    data, offsets = text_bytes(words, before=" " * (ORDER - 1), after=" ")
    lengths = np.diff(offsets) - (ORDER - 1)
    return sliding_uint64_view(data)[ragged_range(offsets[:-1], lengths)], lengths


def _count_words(batches: Batches) -> Batches:
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        vocabulary, word_ids, offsets = _dictionary_encode_words(chunk["text"])
        text_ids, labels = (
            np.repeat(np.arange(len(chunk)), np.diff(offsets)),
            chunk["label"].to_numpy(),
        )
        word_text_pairs = np.sort(word_ids * len(chunk) + text_ids)
        word_text_pairs = word_text_pairs[np.diff(word_text_pairs, prepend=-1) > 0]
        counts = [
            np.bincount(words[labels[texts] == label], minlength=len(vocabulary))
            for words, texts in (
                (word_ids, text_ids),
                np.divmod(word_text_pairs, len(chunk)),
            )
            for label in (0, 1)
        ]
        yield pa.record_batch(
            [vocabulary.cast(pa.binary()), *counts], ["text", *_COUNT_COLUMNS]
        )


def _count_ngrams(batches: Batches) -> Batches:
    for chunk in text_chunks(batches):
        ngrams, lengths = _extract_ngrams(chunk["text"].view(pa.string()))
        counts = [np.repeat(chunk[name].to_numpy(), lengths) for name in _COUNT_COLUMNS]
        yield pa.record_batch(
            [ngrams.view(np.int64), *counts], ["gram", *_COUNT_COLUMNS]
        )


def _model_from_counts(
    counts: DataFrame, discount: float, broadcast_ngrams: int, shard_ngrams: int
) -> ToxicityModel:
    """Build an uncalibrated model from n-gram counts."""
    class_models = estimate_models(counts, discount, shard_ngrams)
    common = _collect_common_ngrams(class_models, broadcast_ngrams)
    return ToxicityModel(
        class_models, counts.sparkSession.sparkContext.broadcast(common)
    )


def _collect_common_ngrams(
    class_models: ShardedModels, max_ngrams: int
) -> CommonNgrams:
    frequent = filter_frequent_rows(
        class_models.counts, F.col("ordinary") + F.col("toxic"), max_ngrams
    )
    likelihoods = class_models.log_likelihoods(
        frequent.select(F.col("gram").alias("asker"), "gram")
    )
    ngrams, *log_probs = (values.to_numpy() for values in likelihoods.toArrow().columns)
    sort_order = np.argsort(ngrams.view(np.uint64))
    return CommonNgrams(
        ngrams.view(np.uint64)[sort_order], np.column_stack(log_probs)[sort_order]
    )


def _score_common_ngrams(common: Broadcast[CommonNgrams], texts: pa.Array) -> pa.Array:
    """Return each text's byte count, log-likelihoods over common n-grams, and rare n-grams."""
    vocabulary, word_ids, text_offsets = _dictionary_encode_words(texts)
    ngrams, lengths = _extract_ngrams(vocabulary)
    unique_ngrams, ngram_ids = np.unique(ngrams, return_inverse=True)
    log_probs, is_rare = (
        values[ngram_ids] for values in common.value.look_up(unique_ngrams)
    )
    word_offsets = lengths_to_offsets(lengths)
    word_totals = [
        lengths,
        *(segment_sums(values, word_offsets) for values in log_probs.T),
    ]
    text_totals = [
        segment_sums(values[word_ids], text_offsets) for values in word_totals
    ]

    rare_offsets = lengths_to_offsets(is_rare)[word_offsets]
    n_rare = np.diff(rare_offsets)[word_ids]
    rare_ngrams = ngrams[is_rare][ragged_range(rare_offsets[word_ids], n_rare)].view(
        np.int64
    )
    rare_lists = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(n_rare)[text_offsets], pa.int32()), rare_ngrams
    )
    return pa.StructArray.from_arrays(
        [*text_totals, rare_lists], ["bytes", *CLASSES, "rare"]
    )


def _calibrate_model(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    likelihoods = model.likelihoods(examples, F.col("label"), F.col("text"))
    margin = (F.col("toxic") - F.col("ordinary")) / _MARGIN_SCALE
    bin_counts = likelihoods.groupBy(F.round(F.asinh(margin), 2), "key").count()
    histogram = np.array(
        sorted(collect_bounded(bin_counts, 10_000, "margin steps"))
    ).reshape(-1, 3)
    release(likelihoods)
    slope, intercept = _fit_logistic(
        np.sinh(histogram[:, 0]), histogram[:, 1], histogram[:, 2]
    )
    return replace(model, slope=slope / _MARGIN_SCALE, intercept=intercept)


def _fit_logistic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> list[float]:
    """Fit a weighted logistic regression by Newton's method and return its slope and intercept.

    A weak prior centred on a constant probability below 0.5 keeps both finite for any input.
    """
    prior = np.array([0.0, -0.1])
    features = np.column_stack([margins, np.ones(len(margins))])

    def loss(coefs: np.ndarray) -> float:
        log_odds = features @ coefs
        log_loss = weights @ (np.logaddexp(0, log_odds) - labels * log_odds)
        return log_loss + (coefs - prior) @ (coefs - prior) / 2

    coefs = prior
    while True:
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (weights * (probs - labels)) + coefs - prior
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        while loss(coefs - step) > loss(coefs):
            step /= 2
        if loss(coefs) - loss(coefs - step) < 1e-9:
            return coefs.tolist()
        coefs = coefs - step
