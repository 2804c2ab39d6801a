"""Full-table queries for each corpus operator, with texts and token ids replaced by digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.llm.chat import ChatTemplate, format_chats
from rarefold.llm.count_tree import JaccardThreshold
from rarefold.llm.decontamination import find_leaks
from rarefold.llm.jaccard_join import cluster_near_duplicates
from rarefold.llm.license_templates import NAMES, NOTICES
from rarefold.llm.licenses import scan_licenses
from rarefold.llm.packing import PackingConfig, tokenize_and_split, pack
from rarefold.llm.quality import evaluate_quality
from rarefold.llm.secret_scan import PATTERN_KINDS, scan_secrets
from rarefold.llm.tables import read_corpus
from rarefold.llm.token_store import write_tokens
from rarefold.llm.tokens import Encoding, tokenizer_file
from rarefold.llm.toxicity import fit_toxicity, score_toxicity
from rarefold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from rarefold.runtime.scratch import create_scratch_folder

END_ID = 2
SEQUENCE_TOKENS = 1024
URL_RULES = (
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names (the base labels) and license notices in each document."""
    scanned = scan_licenses(
        read_corpus(spark, data_dir, "documents"), (*NAMES, *NOTICES)
    )
    name_matches = F.filter("matches", lambda match: match["template"] < len(NAMES))
    return scanned.withColumn("names", name_matches).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        F.concat_ws(",", F.sort_array(F.array_distinct("names.label"))).alias(
            "base_labels"
        ),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids as directly addressable codes, then read back and checksum each document."""
    encoding = Encoding(tokenizer_file("word_bpe_49k.json"), END_ID)
    docs = read_corpus(spark, data_dir, "documents")
    store = write_tokens(docs, create_scratch_folder(spark, "tokens"), encoding)
    return _with_checksum(store.documents())


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the rules that match its URL or its aliases."""
    return apply_url_rules(
        read_corpus(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items and list leaks as item:start:end:edits in words."""
    docs = read_corpus(spark, data_dir, "documents")
    leak = F.struct("item_id", "start", "end", "distance")
    matches = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    leaks_by_doc = matches.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(leak)).alias("found")
    )
    leaks = F.col("found")
    return docs.join(leaks_by_doc, "doc_id", "left").select(
        "doc_id",
        leaks.isNotNull().alias("contaminated"),
        F.coalesce(F.array_size(leaks), F.lit(0)).cast("long").alias("n_leaks"),
        _format_records(leaks, "item_id", "start", "end", "distance").alias("leaks"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss-span text parsed from the output."""
    formatted = format_chats(turns)
    is_unsplit = F.col("segment") == 0
    unsplit, segmented = (
        _parse_formatted_chats(formatted.filter(cond))
        for cond in (is_unsplit, ~is_unsplit)
    )
    # Partial SHA-256 digests cannot be merged, so this is the only step that regroups segments.
    reassembled = segmented.groupBy("conv_id").agg(
        F.sum("n_turns"),
        F.sum("formatted_chars"),
        F.sort_array(F.flatten(F.collect_list("parts"))),
    )
    loss_text = F.concat_ws("", "parts.loss")
    return unsplit.union(reassembled).select(
        "conv_id",
        "n_turns",
        F.sha2(F.concat_ws("", "parts.turns"), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(docs, read_corpus(spark, data_dir, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 85% Jaccard similarity over four-word shingles."""
    docs = read_corpus(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardThreshold(shingle_words=4, percent=85))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credentials as per-pattern counts and kind:start:end spans."""
    spans = F.col("spans")

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return scan_secrets(read_corpus(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(
            _format_records(filter_spans(*PATTERN_KINDS), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_records(spans, "kind", "start", "end").alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 1,024 tokens and return their positions."""
    pieces = training_pieces(read_corpus(spark, data_dir, "documents"))
    return pack(_with_checksum(pieces), PackingConfig(SEQUENCE_TOKENS))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` and split the token ids into pieces that fit a training sequence."""
    return tokenize_and_split(
        docs, Encoding(tokenizer_file("byte_bpe_50k.json"), END_ID), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document and for its source as a whole."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir, "documents"), host="source"
    )
    return evaluated.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.col("failed").alias("base_failed"),
        *("kept", "host_rate", "host_rejected"),
    )


def _parse_formatted_chats(formatted: DataFrame) -> DataFrame:
    """Return each segment's sizes and a one-element array of its parsed turns and loss text."""
    template, text = ChatTemplate(), F.col("text")

    def extract_loss_text(span: Column) -> Column:
        return template.unescape(
            F.substring(text, span["start"] + 1, span["end"] - span["start"])
        )

    def format_turn(turn: Column) -> Column:
        return F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))

    part = F.struct(
        "segment",
        F.concat_ws("", F.transform("read", format_turn)).alias("turns"),
        F.concat_ws("", F.transform("loss_spans", extract_loss_text)).alias("loss"),
    )
    return formatted.withColumn("read", template.parse(text)).select(
        "conv_id",
        F.size("read").alias("n_turns"),
        F.length(text).alias("formatted_chars"),
        F.array(part).alias("parts"),
    )


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def _format_records(records: Column, *fields: str) -> Column:
    """Format records as a string, separating fields with colons and records with commas."""
    parts = F.transform(
        records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
    )
    return F.concat_ws(",", parts)
