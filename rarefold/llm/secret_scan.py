"""Detect credentials in text using regex patterns and Shannon entropy.

Three patterns match password assignments, cloud access keys and long hexadecimal values. In
addition, every long run of key characters is a candidate. It is flagged as a secret if the entropy
of any sliding window reaches the threshold for its character class and no allowlist entry
matches it. All logic uses row-level Spark expressions, so detection needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import quoted, named_struct
from rarefold.llm.expressions import let, index_range, prefix_scan, running_sum
from rarefold.llm.tables import select_id_and_text
from rarefold.runtime.sizing import repartition_small_scan

PATTERN_KINDS = ("assign", "access", "hex")
_SPANS_SCHEMA = "array<struct<start:int,rank:int,end:int,kind:string,value_start:int>>"
_ASSIGNMENT_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
)
_MIN_ASSIGNED_LENGTH = 8


@dataclass(frozen=True)
class CharacterClass:
    """An entropy threshold, in `bits` per character, for strings that fully match `pattern`."""

    name: str
    pattern: str
    bits: float


@dataclass(frozen=True)
class EntropyRules:
    """Entropy detection settings. The first match in `classes` applies; no match means no secret.

    `allowed` is a regex allowlist; a candidate containing a match is suppressed.
    """

    window: int = 20
    # Every class requires both letters and digits, which excludes plain words and numbers.
    classes: Sequence[CharacterClass] = (
        CharacterClass("hex", r"(?i)(?=.*\d)(?=.*[a-f])[0-9a-f]+", 3.0),
        CharacterClass("base32", r"(?=.*\d)(?=.*[A-Z])[A-Z0-9]+=*", 3.5),
        CharacterClass("base36", r"(?=(?:[a-z]*+\d++){3})[a-z0-9]+", 3.6),
        CharacterClass("base64", r"(?=.*\d)(?=.*[a-z])(?=(?:[^A-Z]*+[A-Z]){3}).+", 3.8),
    )
    allowed: Sequence[str] = (
        r"(?i)example|placeholder|changeme|dummy|sample|your[_-]",
        r"(?i)abcdefgh|12345678",
        r"(?i)\A[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z",
        r"\Asha(256|384|512)-",
        r"/[a-z]{3,}/[a-z]{3,}",
    )


def scan_secrets(
    docs: DataFrame,
    rules: EntropyRules = EntropyRules(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return `doc_id` and the `secret_spans` of every row, including duplicate and null ids.

    Null or empty text has no spans. Empty input gives empty output. Other columns are ignored.
    """
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    return texts.select("doc_id", secret_spans(F.col("text"), rules).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    rules: EntropyRules = EntropyRules(),
    text_col: str = "text",
    length_col: str | None = None,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret value with `mask`, merging overlaps and preserving key names.

    All rows and columns are kept. Rows with no secrets or with null text are unchanged.
    In redacted rows, `length_col` is updated to the new text length.
    """
    row, redacted_text = F.col("row"), F.col("clean")
    text = row[text_col]
    masked = let(
        secret_spans(text, rules), lambda spans: _mask_spans(text, spans, mask)
    )
    redacted_row = row.withField(quoted(text_col), redacted_text)
    if length_col in docs.columns:
        length = F.length(redacted_text).cast(docs.schema[length_col].dataType)
        redacted_row = redacted_row.withField(quoted(length_col), length)
    return (
        repartition_small_scan(docs)
        .select(F.struct("*").alias("row"))
        .select(row, masked.alias("clean"))
        .select(
            F.when(redacted_text.isNull(), row).otherwise(redacted_row).alias("row")
        )
        .select("row.*")
    )


def secret_spans(text: Column, rules: EntropyRules = EntropyRules()) -> Column:
    """Return all secret spans in the text, sorted by `start` and then by the `rank` of their `kind`.

    `start`, `end` (exclusive) and `value_start` (where the secret value begins) are zero-based code
    point offsets. Each kind is searched independently for leftmost, non-overlapping matches. The
    allowlist suppresses only entropy findings, never those in `PATTERN_KINDS`.
    """
    text = F.coalesce(text, F.lit(""))

    def get_prefix_length(match: Column) -> Column:
        return F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 0))

    def classify_assignment(match: Column) -> Column:
        return F.when(
            F.length(match) - get_prefix_length(match) >= _MIN_ASSIGNED_LENGTH, "assign"
        )

    key_character = "[A-Za-z0-9+/_-]"
    candidate_pattern = (
        rf"(?<!{key_character}){key_character}{{{rules.window},}}={{0,2}}"
    )
    return F.sort_array(
        F.concat(
            _find_spans(
                text,
                _ASSIGNMENT_PATTERN + "[A-Za-z0-9+/_.=-]+",
                0,
                classify_assignment,
                get_prefix_length,
            ),
            _find_spans(text, "AKIA[A-Z0-9]{12,}", 1, lambda _: F.lit("access")),
            _find_spans(text, "[0-9a-f]{32,}", 2, lambda _: F.lit("hex")),
            _find_spans(
                text,
                candidate_pattern,
                3,
                lambda match: _classify_by_entropy(match, rules),
            ),
        )
    )


def max_window_entropy(candidate: Column, window: int) -> Column:
    """Return the maximum Shannon entropy (bits per character) of any window of an ASCII string.

    The state holds per-character counts and the sum of c log c over them. Each step updates both
    for the characters entering and leaving the window. Returns null if the string is too short.
    """
    weights = F.lit([count * math.log2(max(count, 1)) for count in range(window + 2)])

    def update_count(state: Column, code: Column, delta: int) -> Column:
        # Each count takes one byte, so an update copies a small binary value instead of an array.
        count = F.ascii(F.substring(state["counts"], code + 1, 1).cast("string"))
        counts = F.overlay(
            state["counts"], F.char(count + delta).cast("binary"), code + 1
        )
        weight_sum = state["mass"] + weights[count + delta] - weights[count]
        return named_struct(counts=counts, mass=weight_sum, least=state["least"])

    def scan_windows(codes: Column) -> Column:
        def step(state: Column, index: Column) -> Column:
            def update_min_and_evict(full_window: Column) -> Column:
                updated = full_window.withField(
                    "least", F.least(full_window["least"], full_window["mass"])
                )
                return update_count(updated, codes[index - (window - 1)], -1)

            extended = update_count(state, codes[index], 1)
            return F.when(index < window - 1, extended).otherwise(
                let(extended, update_min_and_evict)
            )

        initial_state = named_struct(
            counts=bytes(128), mass=0.0, least=F.lit(None).cast("double")
        )
        return F.aggregate(index_range(F.size(codes)), initial_state, step)["least"]

    if not 2 <= window < 128:
        raise ValueError("A window must hold 2 to 127 characters")
    codes = F.transform(F.split(candidate, ""), lambda character: F.ascii(character))
    return math.log2(window) - let(codes, scan_windows) / window


def _classify_by_entropy(candidate: Column, rules: EntropyRules) -> Column:
    """Return `entropy_<class>` for a high-entropy candidate that is not allowlisted, else null."""

    def apply_threshold(threshold: Column) -> Column:
        is_high_entropy = (
            max_window_entropy(candidate, rules.window) >= threshold["bits"]
        )
        return F.when(threshold.isNotNull() & is_high_entropy, threshold["kind"])

    allowlist_pattern = (
        "|".join(f"(?:{pattern})" for pattern in rules.allowed) or "(?!)"
    )
    matched_threshold = F.when(candidate.rlike(allowlist_pattern), None)
    for char_class in rules.classes:
        class_threshold = named_struct(
            kind=f"entropy_{char_class.name}", bits=float(char_class.bits)
        )
        matched_threshold = matched_threshold.when(
            candidate.rlike(rf"\A(?:{char_class.pattern})\z"), class_threshold
        )
    return let(matched_threshold, apply_threshold)


def _find_spans(
    text: Column,
    pattern: str,
    rank: int,
    classify: Callable[[Column], Column],
    value_offset: Callable[[Column], Column] = lambda _: F.lit(0),
) -> Column:
    """Return spans for matches with a non-null kind, using cumulative gap and match lengths."""

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        value_start = start + value_offset(match)
        return named_struct(
            start=start,
            rank=rank,
            end=end,
            kind=classify(match),
            value_start=value_start,
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        offset_deltas = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, running_sum(offset_deltas), build_span)
        findings = F.filter(spans, lambda span: span["kind"].isNotNull())
        return F.when(F.size(matches) > 0, findings).otherwise(
            F.array().cast(_SPANS_SCHEMA)
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Return the text with the values in `spans` masked, or null if there are no spans."""

    def rebuild_text(
        value_spans: Column, max_ends: Column, characters: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(characters, start + 1, end - start))

        def get_preceding_text(span: Column, index: Column) -> Column:
            masked_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            return F.when(
                span["start"] >= masked_end, slice_text(masked_end, span["start"])
            )

        tail = slice_text(F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws(mask, F.transform(value_spans, get_preceding_text), tail)

    # Slicing a character array is linear in the slice length; substrings would rescan the text.
    extents = F.transform(
        spans, lambda span: named_struct(start=span["value_start"], end=span["end"])
    )
    sorted_extents = F.sort_array(extents)
    inputs = named_struct(
        values=sorted_extents,
        reach=prefix_scan(sorted_extents["end"], F.greatest),
        characters=F.split(text, ""),
    )
    masked = let(
        inputs,
        lambda args: rebuild_text(args["values"], args["reach"], args["characters"]),
    )
    return F.when(F.size(spans) > 0, masked)
