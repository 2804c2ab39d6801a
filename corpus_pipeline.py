"""Corpus pipeline that turns raw documents into packed training sequences.

Every stage takes the session, the output of the previous stage and the data directory. All stages
except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarefold.llm.count_tree import JaccardThreshold
from rarefold.llm.decontamination import drop_contaminated
from rarefold.llm.jaccard_join import drop_near_duplicates
from rarefold.llm.packing import PackingConfig, pack
from rarefold.llm.queries import SEQUENCE_TOKENS, training_pieces
from rarefold.llm.secret_scan import redact_secrets
from rarefold.llm.tables import read_corpus
from rarefold.llm.toxicity import drop_toxic, fit_toxicity
from rarefold.runtime.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled subset of `docs` and drop documents scored as toxic.

    Null text is scored as an empty string. If no documents are labelled, nothing is dropped.
    """
    return drop_toxic(docs, fit_toxicity(docs, read_corpus(spark, sf_dir, "labels")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicate documents, keeping the lowest id in each cluster.

    Documents match at a Jaccard threshold of 80% on five-word shingles. Duplicate rows are kept
    once. Documents without words never match, so they are all kept.
    """
    return drop_near_duplicates(docs, JaccardThreshold(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item with up to 20% of its words edited.

    Documents with null or empty text are kept.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute `n_chars` where the text changed. No rows are dropped."""
    return redact_secrets(docs, length_col="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and offset.

    Null or empty text produces only the end token.
    """
    return pack(training_pieces(docs), PackingConfig(SEQUENCE_TOKENS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data directory.

    Each stage's output is written as Parquet to the shared checkpoint directory and read back, so
    losing an executor never recomputes an earlier stage.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs
