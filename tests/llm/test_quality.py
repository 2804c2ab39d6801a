"""Test text metrics against Python and SQL references, and host filtering on synthetic hosts."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from rarefold.llm.quality import fit_beta_prior, evaluate_quality
from rarefold.llm.queries import quality_verdicts
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql_file, documents
from tests.support import make_df, collect_sorted

GOOD_TEXT = "a b c d e f g h i j"


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    dup_lines = len(lines) - len(set(lines))
    return len(words), len("".join(words)), symbols, dup_lines, len(repeated), failed


def test_metrics_match_python_reference(spark):
    rng = Random(0)
    parts = ["a ", "a ", "b ", "ab ", "\n", "\r\n", "<é>\t"]
    texts = ["".join(rng.choices(parts, k=n % 90)) for n in range(300)]
    boundary_texts = [
        " ".join(map(str, [*range(size), *range(5)])) for size in (45, 44)
    ]
    texts += [*EDGE_CASE_TEXTS, *boundary_texts, "x y " * 20_000]
    results = collect_sorted(evaluate_quality(documents(spark, texts), "label"))
    assert [row[2:8] for row in results] == [
        reference_quality_metrics(text or "") for text in texts
    ]


def test_rejects_only_hosts_with_enough_failures(spark, no_broadcast):
    hosts = {"spam": (90, 10), "unlucky": (2, 1), None: (30, 1)}
    hosts |= {f"fine{i}": (i % 4, 20) for i in range(40)}
    rows = [
        (1, host, text)
        for host, (failing, passing) in hosts.items()
        for text in ["short"] * failing + [GOOD_TEXT] * passing
    ]
    results = evaluate_quality(
        make_df(spark, "doc_id INT, site STRING, text STRING", rows), "site"
    )
    kept_by_host = Counter(row.host for row in results.collect() if row.kept)
    assert kept_by_host == {
        host: passing for host, (_, passing) in hosts.items() if host != "spam"
    }


def test_recovers_beta_prior_from_noisy_rates(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 40, size=20_000)
    failures = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    hosts = make_df(spark, "n_docs BIGINT, n_failed BIGINT", zip(sizes, failures))
    assert fit_beta_prior(hosts) == pytest.approx((2, 8), rel=0.15)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, []), "host").collect() == []


def test_metrics_match_sql(spark, tiny_dir):
    assert_matches_sql_file(
        quality_verdicts(spark, tiny_dir), "text_measures", tiny_dir
    )
