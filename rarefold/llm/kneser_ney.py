"""A pair of interpolated Kneser-Ney models over byte n-grams, with shared backoff counts.

An n-gram is packed into an integer with its first byte least significant. In all two-column
arrays, the first column is the non-toxic class and the second is the toxic class.

Independently trained models would differ by chance on every rare n-gram, and that noise would
outweigh the few informative words. Class-specific counts are therefore used only for n-grams whose
frequency differs significantly between the classes. All other n-grams, at every order, use the
shared counts. These also determine each context's backoff weight, so unseen text favours neither
class.

For orders 3 and above, a probability depends only on n-grams whose contexts end in the same two
bytes. The models can therefore be estimated in shards that share only a small `Backbone`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np

from rarefold.llm.arrays import LOW_BYTE_MASKS, search_sorted_keys

# An n-gram is distinctive if its likelihood-ratio statistic reaches `MIN_EVIDENCE` (p = 0.0001)
# and it is at least `MIN_LIFT_RATIO` times as frequent in one class as in the other.
MIN_EVIDENCE = 15.1
MIN_LIFT_RATIO = 8.0
# Shorter n-grams are never distinctive. All unseen text backs off to them, so they stay shared.
MIN_NGRAM_LENGTH = 3


@dataclass(frozen=True)
class _OrderModel:
    """Parameters of one order: P(byte | context) = `discounted` + `backoff` * P(lower order).

    `discounted` is stored per n-gram and `backoff` per context.
    """

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray


def extract_backbone_counts(
    ngrams: np.ndarray, texts: np.ndarray, class_totals: np.ndarray, order: int
) -> dict[int, np.ndarray]:
    """Return a shard's contribution to the `Backbone`, keyed by n-gram length.

    The result holds the shard's expressions: n-grams that are distinctive based on their own
    counts. At length 2 it holds each byte bigram, once per distinct preceding byte. `texts` holds
    the per-class document frequencies, and `class_totals` is their sum over all shards.
    """
    expressions = {}
    for length in range(order, MIN_NGRAM_LENGTH - 1, -1):
        expressions[length] = ngrams[
            _is_distinctive(texts, _smoothed_proportions(class_totals))
        ]
        ngrams, suffix_idx = np.unique(ngrams >> 8, return_inverse=True)
        texts = _sum_by_group(suffix_idx, texts)
    return expressions | {2: ngrams[suffix_idx]}


class Backbone:
    """State shared by all shards: class sizes, `expressions`, and the unigram and bigram models.

    Both models are estimated from the byte bigrams in `pairs` and their continuation counts (the
    number of distinct preceding bytes).
    """

    def __init__(
        self,
        expressions: Mapping[int, np.ndarray],
        pairs: np.ndarray,
        continuation_counts: np.ndarray,
        class_sizes: np.ndarray,
        discount: float,
    ) -> None:
        self.order = max(expressions)
        self.discount = discount
        self.shares = _smoothed_proportions(class_sizes)
        self._expressions = {
            size: np.sort(ngrams) for size, ngrams in expressions.items() if len(ngrams)
        }
        counts_by_order = {
            1: np.unique(pairs >> 8, return_counts=True),
            2: (pairs, continuation_counts),
        }
        self.lowest_orders = {
            length: _estimate_order(
                length, ngrams, np.column_stack([counts, counts]), counts, discount
            )
            for length, (ngrams, counts) in counts_by_order.items()
            if len(ngrams)
        }

    def start_with_expression(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of the `length`-byte n-grams that equal or start with an expression."""
        mask = np.zeros(len(ngrams), bool)
        for size, expressions in self._expressions.items():
            if size <= length:
                mask |= search_sorted_keys(expressions, ngrams & LOW_BYTE_MASKS[size])[
                    1
                ]
        return mask


class ClassModels:
    """One shard of both models, built from per-class `counts` and document frequencies (`texts`).

    A shard may be empty, and its results are only valid for n-grams assigned to it.
    """

    def __init__(
        self,
        ngrams: np.ndarray,
        counts: np.ndarray,
        texts: np.ndarray,
        backbone: Backbone,
    ) -> None:
        self._backbone = backbone
        self._orders = dict(backbone.lowest_orders)
        if len(ngrams):
            # The highest order uses occurrence counts, with each class scaled to the corpus size.
            scaled_counts = counts / backbone.shares
            self._add_orders(
                backbone.order, ngrams, scaled_counts, counts.sum(axis=1), texts
            )

    def _add_orders(
        self,
        length: int,
        ngrams: np.ndarray,
        class_counts: np.ndarray,
        shared_counts: np.ndarray,
        texts: np.ndarray,
    ) -> np.ndarray:
        """Estimate all orders up to `length` and return a mask of the distinctive `ngrams`."""
        # An n-gram that contains an expression is also distinctive, regardless of its frequency.
        distinctive = self._backbone.start_with_expression(ngrams, length)
        if length > MIN_NGRAM_LENGTH:
            # Lower orders use continuation counts: the number of distinct preceding bytes.
            suffixes, suffix_idx = np.unique(ngrams >> 8, return_inverse=True)
            continuations = _sum_by_group(suffix_idx, texts > 0), np.bincount(
                suffix_idx
            )
            suffix_mask = self._add_orders(
                length - 1, suffixes, *continuations, _sum_by_group(suffix_idx, texts)
            )
            distinctive |= suffix_mask[suffix_idx]
        counts = np.where(distinctive[:, None], class_counts, shared_counts[:, None])
        self._orders[length] = _estimate_order(
            length, ngrams, counts, shared_counts, self._backbone.discount
        )
        return distinctive

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the per-class log probability of each n-gram's last byte given its context."""
        return np.log(self._probabilities(ngrams, self._backbone.order))

    def _probabilities(self, ngrams: np.ndarray, length: int) -> np.ndarray:
        if length == 0:
            return np.full((len(ngrams), 2), 1 / 256)
        # Look up each distinct suffix only once. Their number shrinks at each lower order.
        distinct, inverse = np.unique(ngrams, return_inverse=True)
        probability = self._probabilities(distinct >> 8, length - 1)
        if model := self._orders.get(length):
            backoff = _lookup(
                model.contexts,
                model.backoff,
                distinct & LOW_BYTE_MASKS[length - 1],
                1.0,
            )
            discounted = _lookup(model.grams, model.discounted, distinct, 0.0)
            probability = discounted + backoff * probability
        return probability[inverse]


def _estimate_order(
    length: int,
    ngrams: np.ndarray,
    counts: np.ndarray,
    shared_counts: np.ndarray,
    discount: float,
) -> _OrderModel:
    contexts, context_idx = np.unique(
        ngrams & LOW_BYTE_MASKS[length - 1], return_inverse=True
    )
    shared_backoff = (
        discount * np.bincount(context_idx) / np.bincount(context_idx, shared_counts)
    )
    discounted_counts = np.maximum(counts - discount, 0.0)
    totals = _sum_by_group(context_idx, discounted_counts)
    backoff = np.where(totals > 0, shared_backoff[:, None], 1.0)
    discounted = (
        discounted_counts
        * ((1 - backoff) / np.where(totals > 0, totals, 1.0))[context_idx]
    )
    sort_idx = np.argsort(ngrams)
    return _OrderModel(ngrams[sort_idx], discounted[sort_idx], contexts, backoff)


def _is_distinctive(texts: np.ndarray, class_priors: np.ndarray) -> np.ndarray:
    lift = texts / (texts.sum(axis=1, keepdims=True) * class_priors)
    g_statistic = 2 * (texts * np.log(np.where(texts > 0, lift, 1.0))).sum(axis=1)
    return (g_statistic >= MIN_EVIDENCE) & (
        lift.max(axis=1) >= MIN_LIFT_RATIO * lift.min(axis=1)
    )


def _smoothed_proportions(totals: np.ndarray) -> np.ndarray:
    return (totals + 1) / (totals + 1).sum()


def _sum_by_group(group_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.column_stack([np.bincount(group_idx, column) for column in values.T])


def _lookup(
    keys: np.ndarray, values: np.ndarray, probes: np.ndarray, default: float
) -> np.ndarray:
    key_idx, found = search_sorted_keys(keys, probes)
    return np.where(found[:, None], values[key_idx], default)
