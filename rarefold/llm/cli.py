"""Prepare text corpora for language models, one step per command.

Inputs are Parquet paths, and documents must have the columns doc_id and text. Output is written to
a new directory; an existing one is never overwritten.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from rarefold.llm import (
    chat,
    decontamination,
    jaccard_join,
    licenses,
    packing,
    quality,
    secret_scan,
    token_store,
    toxicity,
    url_filters,
)
from rarefold.llm.cgk import EditTolerance
from rarefold.llm.count_tree import JaccardThreshold
from rarefold.llm.tokens import Encoding
from rarefold.runtime.commands import CommandLine

_CLI = CommandLine("rarefold.llm", __doc__)
command, main = _CLI.command, _CLI.run


@command
def train_toxicity(spark: SparkSession, docs: str, labels: str, model_dir: str) -> None:
    """Train and save a toxicity model, using labels with the columns doc_id and toxic."""
    model = toxicity.fit_toxicity(spark.read.parquet(docs), spark.read.parquet(labels))
    toxicity.save_toxicity(model, model_dir)


@command
def drop_toxic(
    spark: SparkSession, docs: str, model_dir: str, out: str, threshold: float = 0.5
) -> None:
    """Keep the documents that a saved toxicity model scores below the threshold."""
    model = toxicity.load_toxicity(spark, model_dir)
    toxicity.drop_toxic(
        spark.read.parquet(docs), model, threshold=threshold
    ).write.parquet(out)


@command
def drop_near_copies(
    spark: SparkSession, docs: str, out: str, similarity: JaccardThreshold
) -> None:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    jaccard_join.drop_near_duplicates(
        spark.read.parquet(docs), similarity
    ).write.parquet(out)


@command
def drop_contaminated(
    spark: SparkSession, docs: str, benchmark: str, out: str, tolerance: EditTolerance
) -> None:
    """Drop documents that contain an item from a benchmark with the columns item_id and text."""
    tables = spark.read.parquet(docs), spark.read.parquet(benchmark)
    decontamination.drop_contaminated(*tables, tolerance).write.parquet(out)


@command
def redact_secrets(
    spark: SparkSession, docs: str, out: str, length_col: str = "n_chars"
) -> None:
    """Redact credentials in all documents, and update the length column if present."""
    secret_scan.redact_secrets(
        spark.read.parquet(docs), length_col=length_col
    ).write.parquet(out)


@command
def judge_quality(
    spark: SparkSession, docs: str, host_col: str, out: str, rules: quality.QualityRules
) -> None:
    """Evaluate each document using the quality rules and its host's reputation."""
    quality.evaluate_quality(spark.read.parquet(docs), host_col, rules).write.parquet(
        out
    )


@command
def judge_urls(
    spark: SparkSession, pages: str, rules: str, out: str, redirects: str | None = None
) -> None:
    """Apply rules (verdict, rule) to allow or block pages (page_id, url, html) and their aliases."""
    tables = spark.read.parquet(pages), spark.read.parquet(rules)
    crawl_log = spark.read.parquet(redirects) if redirects else None
    url_filters.apply_url_rules(*tables, crawl_log).write.parquet(out)


@command
def scan_licenses(spark: SparkSession, docs: str, out: str) -> None:
    """List the license names and notices in each document."""
    licenses.scan_licenses(spark.read.parquet(docs)).write.parquet(out)


@command
def format_chats(spark: SparkSession, turns: str, out: str) -> None:
    """Render turns (conv_id, turn, role, text) as training text with loss spans."""
    chat.format_chats(spark.read.parquet(turns)).write.parquet(out)


@command
def pack_sequences(
    spark: SparkSession,
    docs: str,
    tokenizer: str,
    end_id: int,
    out: str,
    capacity: int = 1024,
) -> None:
    """Tokenize documents and pack them into training sequences."""
    chunks = packing.tokenize_and_split(
        spark.read.parquet(docs), Encoding(tokenizer, end_id), capacity
    )
    packing.assemble_sequences(
        packing.pack(chunks, packing.PackingConfig(capacity))
    ).write.parquet(out)


@command
def store_tokens(
    spark: SparkSession, docs: str, tokenizer: str, end_id: int, out: str
) -> None:
    """Tokenize documents into a single token stream that supports random access."""
    token_store.write_tokens(spark.read.parquet(docs), out, Encoding(tokenizer, end_id))
