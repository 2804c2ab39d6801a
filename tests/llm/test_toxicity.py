"""Test the Kneser-Ney models against the textbook recursion and check held-out accuracy."""

from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest

from rarefold.llm.kneser_ney import Backbone, ClassModels, extract_backbone_counts
from rarefold.llm.queries import toxicity_scores
from rarefold.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    load_toxicity,
    save_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, roc_auc, collect_sorted


def pack_ngrams(ngrams):
    return np.array([int.from_bytes(ngram, "little") for ngram in ngrams], np.uint64)


def count_trigrams(text):
    return Counter(text[start : start + 3] for start in range(len(text) - 2))


def make_class_models(non_toxic, toxic):
    ngrams = sorted(non_toxic + toxic)
    counts = np.array([[non_toxic[ngram], toxic[ngram]] for ngram in ngrams])
    backbone_counts = extract_backbone_counts(
        pack_ngrams(ngrams), counts, counts.sum(axis=0), order=3
    )
    bigrams, continuation_counts = np.unique(backbone_counts.pop(2), return_counts=True)
    backbone = Backbone(
        backbone_counts, bigrams, continuation_counts, counts.sum(axis=0), discount=0.75
    )
    return ClassModels(pack_ngrams(ngrams), counts, counts, backbone)


def extract_char_ngrams(text):
    padded = [b" " * 7 + word + b" " for word in text.encode().split() or [b""]]
    return [
        word[start : start + 8] for word in padded for start in range(len(word) - 7)
    ]


def reference_ngram_probability(counts, ngram):
    if not ngram:
        return 1 / 256
    lower_order_prob = reference_ngram_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    successor_counts = [
        count for seen, count in counts.items() if seen[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - 0.75, 0) + 0.75 * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_rare_ngrams_are_scored_with_pooled_counts():
    non_toxic = count_trigrams(b"abracadabra cabra")
    toxic = count_trigrams(b"barbara dabbed")
    query_ngrams = [b"abr", b"bed", b"zra", b"aaa", b"zzz"]
    expected = [
        [reference_ngram_probability(non_toxic + toxic, ngram)] * 2
        for ngram in query_ngrams
    ]
    actual = make_class_models(non_toxic, toxic).log_probabilities(
        pack_ngrams(query_ngrams)
    )
    np.testing.assert_allclose(np.exp(actual), expected)


@pytest.mark.parametrize("context", [b"ab", b"bx", b"qb", b"qq"])
def test_class_model_probabilities_sum_to_one(context):
    models = make_class_models(
        count_trigrams(b"abcabd" * 200), count_trigrams(b"abxabd" * 50)
    )
    ngrams = pack_ngrams(context + bytes([next_byte]) for next_byte in range(256))
    np.testing.assert_allclose(np.exp(models.log_probabilities(ngrams)).sum(axis=0), 1)
    ((non_toxic, toxic),) = models.log_probabilities(pack_ngrams([b"abx"]))
    assert toxic > non_toxic + 5


def test_detects_unseen_insult_variants_and_keeps_edge_case_texts(spark):
    """The fake insult, 'morglub' with any suffix, uses letters that also occur in non-toxic words."""
    rng = Random(0)

    def make_text(suffix):
        return " ".join(
            generate_words(rng, 80) + ([f"Morglub{suffix}!"] * 3 if suffix else [])
        )

    train_texts = [
        make_text(rng.choice("aek") if doc_id % 4 == 0 else "") for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels = make_df(
        spark, "doc_id BIGINT, toxic INT", [*labels, (0, 0), (201, None), (None, 1)]
    )
    docs = documents(
        spark, [*train_texts, make_text("ish"), make_text(""), *EDGE_CASE_TEXTS]
    )
    model = fit_toxicity(docs, labels, max_labelled_rows=150)
    scores = (
        score_toxicity(docs, model).toPandas().sort_values("doc_id").score.to_numpy()
    )
    assert scores[200] > 0.5 > scores[201:].max() and scores.min() >= 0
    assert scores[202] == scores[203] == scores[204]
    assert collect_sorted(drop_toxic(docs, model)) == collect_sorted(
        docs.where("doc_id % 4 > 0 OR doc_id > 200")
    )


def test_scoring_uses_all_ngrams_regardless_of_broadcast_limit(spark):
    rng = Random(1)
    texts = [" ".join(generate_words(rng, 12)) for _ in range(6)] + ["zq 星", ""]
    docs = documents(spark, texts)
    labels = [(0, 0), (1, 1), (2, 0), (3, 1)]
    labels = make_df(spark, "doc_id BIGINT, toxic INT", labels)
    model = fit_toxicity(docs, labels, broadcast_ngrams=20, shard_ngrams=8)
    counts = Counter(extract_char_ngrams(" ".join(texts[:4])))
    assert (
        model.classes.counts.count()
        == len(counts)
        > 20
        >= len(model.common.value.grams)
    )
    expected = [
        np.log(
            [
                reference_ngram_probability(counts, ngram)
                for ngram in extract_char_ngrams(text)
            ]
        ).mean()
        for text in texts
    ]
    scored = score_toxicity(docs, model).toPandas().sort_values("doc_id")
    np.testing.assert_allclose(scored.ordinary_log_likelihood, expected, atol=1e-7)


def test_scores_are_unchanged_by_sharding_and_save_load(spark, tmp_path):
    """The word 'morglub' is a fake insult."""
    rng = Random(2)
    texts = [
        " ".join(generate_words(rng, 30) + ["morglub"] * (doc_id % 2))
        for doc_id in range(60)
    ]
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    labels = make_df(spark, "doc_id BIGINT, toxic INT", [(n, n % 2) for n in range(50)])
    unsharded_model = fit_toxicity(docs, labels)
    sharded_model = fit_toxicity(docs, labels, broadcast_ngrams=0, shard_ngrams=100)
    assert unsharded_model.classes.shards == 1 < sharded_model.classes.shards
    scores = collect_sorted(score_toxicity(docs, unsharded_model))
    assert scores == collect_sorted(score_toxicity(docs, sharded_model))
    save_toxicity(sharded_model, str(tmp_path))
    assert scores == collect_sorted(
        score_toxicity(docs, load_toxicity(spark, str(tmp_path)))
    )

    clean_rows = [(7, texts[0]), (7, texts[0]), (None, texts[2]), (8, None)]
    mixed_docs = make_df(
        spark,
        "doc_id BIGINT, text STRING",
        [*clean_rows, (7, texts[1]), (None, texts[3])],
    )
    assert Counter(
        map(tuple, drop_toxic(mixed_docs, unsharded_model).collect())
    ) == Counter(clean_rows)


def test_held_out_auc_and_accuracy_meet_thresholds(spark, data_dir):
    scored = toxicity_scores(spark, data_dir).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    assert roc_auc(held_out.toxic, held_out.score) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.96
