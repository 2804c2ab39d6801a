"""Rule-based quality filtering of documents and their source hosts.

If most of a host's documents fail the rules, its passing documents are suspect too. Each host's
failure rate is first shrunk towards the mean across hosts using a fitted beta prior (empirical
Bayes), so that a small host is not rejected because of a few documents. Everything runs as native
Spark expressions, and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import columns, named_struct
from rarefold.llm.expressions import let, index_range
from rarefold.operators.joins import salted_join
from rarefold.runtime.scratch import materialize
from rarefold.runtime.sizing import repartition_small_scan

WINDOW_WORDS = 5
_SPACE = r"\x20\x09-\x0D"
# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_WEIGHTS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it has too few words or too many in repeated windows.

    A host is rejected if its smoothed failure rate exceeds `host_failure_rate`.
    """

    least_words: int = 10
    repeat_percent: int = 20
    host_failure_rate: float = 0.5

    def failed(self) -> Column:
        """Return a predicate that is true when a row of `text_measures` violates a rule."""
        n_words = F.col("n_words")
        is_repetitive = 100 * F.col("n_repeat_words") > self.repeat_percent * n_words
        return (n_words < self.least_words) | is_repetitive


def evaluate_quality(
    docs: DataFrame,
    host: str | Column,
    rules: QualityRules = QualityRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Evaluate each document and its host against the quality rules.

    Returns `doc_id`, `host`, the `text_measures` fields, `failed`, `host_rate`, `host_rejected` and
    `kept` for each row.

    A document is kept if it passes the rules and its host is not rejected. A null or empty text has
    no words and fails. If the host is null, only the document rules apply and `host_rate` is null.
    Duplicate rows are counted separately, and a value equal to a threshold passes. Empty input
    returns an empty result, and other columns are ignored.
    """
    rows = repartition_small_scan(
        docs.select(columns([id_col, host, text_col])).toDF("doc_id", "host", "text")
    )
    metrics = rows.select(
        "doc_id", "host", F.inline(F.array(text_measures(F.col("text"))))
    )
    metrics = materialize(metrics.withColumn("failed", rules.failed()), "measures")
    host_results = evaluate_hosts(metrics, rules.host_failure_rate)
    rejected = F.coalesce("host_rejected", F.lit(False))
    return salted_join(metrics, host_results, "host", "left").select(
        *metrics.columns,
        "host_rate",
        rejected.alias("host_rejected"),
        (~F.col("failed") & ~rejected).alias("kept"),
    )


def evaluate_hosts(doc_results: DataFrame, host_failure_rate: float) -> DataFrame:
    """Aggregate `failed` by `host` into `n_docs`, `n_failed`, `host_rate` and `host_rejected`."""
    hosts = materialize(
        doc_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), F.count_if("failed").alias("n_failed")),
        "hosts",
    )
    alpha, beta = fit_beta_prior(hosts)
    rate = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumns(
        {"host_rate": rate, "host_rejected": rate > host_failure_rate}
    )


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Fit a beta distribution to the hosts' true failure rates by the method of moments.

    Hosts are weighted equally so that a very large one cannot dominate the prior. Sampling
    variance, which is higher for small hosts, is subtracted from the observed variance.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("n_docs")))
    mean, variance, sampling_factor = moments.first()
    min_weight, max_weight = _PRIOR_WEIGHTS
    weight, mean = max_weight, mean or 0.0
    if 0 < mean < 1 and sampling_factor < 1:
        correlation = (variance / (mean * (1 - mean)) - sampling_factor) / (
            1 - sampling_factor
        )
        if correlation > 0:
            weight = min(max(1 / correlation - 1, min_weight), max_weight)
    return mean * weight, (1 - mean) * weight


def text_measures(text: Column) -> Column:
    """Return a struct of counts over the full text, splitting words on ASCII whitespace.

    - `n_words`: words
    - `word_chars`: characters in those words
    - `n_symbols`: occurrences of any of #*$%&|<>
    - `n_dup_lines`: non-blank lines that duplicate an earlier line
    - `n_repeat_words`: words covered by five-word windows that occur more than once
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))

    def build_metrics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return named_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    return let(F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A hash check short-circuits the many texts with no repeats; the rest compare windows exactly.
    """
    starts = index_range(F.size(words) - (WINDOW_WORDS - 1))

    def count_exact(sorted_windows: Column) -> Column:
        def is_duplicate(current: Column, i: Column) -> Column:
            prev_window, next_window = (
                F.get(sorted_windows, i + step)["window"] for step in (-1, 1)
            )
            return (current["window"] == prev_window) | (
                current["window"] == next_window
            )

        return let(
            F.sort_array(F.filter(sorted_windows, is_duplicate)["start"]),
            _count_covered_words,
        )

    def get_window(start: Column) -> Column:
        return F.slice(words, start + 1, WINDOW_WORDS)

    hashes = F.transform(starts, lambda start: F.xxhash64(get_window(start)))
    all_distinct = let(hashes, lambda arr: F.size(F.array_distinct(arr)) == F.size(arr))
    windows = F.transform(
        starts, lambda i: named_struct(window=F.concat_ws(" ", get_window(i)), start=i)
    )
    return F.when(all_distinct, 0).otherwise(let(F.sort_array(windows), count_exact))


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts`, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)
