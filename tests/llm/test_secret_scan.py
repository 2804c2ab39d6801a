"""Test secret scanning against Python regexes. All credentials in this file are fake."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from rarefold.llm.secret_scan import (
    PATTERN_KINDS,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
HEX_SECRET = "9f3c07e1b85d42a6" * 2
RANDOM_KEY = "q7Xw2LmZ9RtB4vKc8NyD1sGh"


def pattern_spans(text):
    searches = (
        (ASSIGNMENT_PATTERN, 2, 8),
        ("AKIA[A-Z0-9]+", 0, 16),
        ("[0-9a-f]+", 0, 32),
    )
    return sorted(
        (match.start(), rank, match.end())
        for rank, (pattern, group, min_length) in enumerate(searches)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def scan_secret_spans(spark, texts):
    return [
        row.spans
        for row in scan_secrets(documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_pattern_spans_match_python_regexes(spark):
    rng = Random(0)
    parts = [
        *" =:\"'\n🙂é",
        "ToKen",
        "secret: ",
        "api_key=",
        "AKIA",
        "Q7Q7Q7",
        HEX_SECRET[:16],
        "ſecret=",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(400)]
    texts += [*EDGE_CASE_TEXTS, "token: secret: abcdefghij", f"🙂 {HEX_SECRET} " * 1500]
    actual = [
        [s[:3] for s in spans if s.kind in PATTERN_KINDS]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == list(map(pattern_spans, texts))
    assert {rank for spans in actual for _, rank, _ in spans} == {0, 1, 2}


def test_incremental_entropy_matches_brute_force(spark):
    def brute_force_max_entropy(text):
        windows = (
            Counter(text[start : start + 8]).values() for start in range(len(text) - 7)
        )
        return max(
            (-sum(n / 8 * math.log2(n / 8) for n in counts) for counts in windows),
            default=None,
        )

    rng = Random(1)
    texts = ["".join(rng.choices(RANDOM_KEY[: 1 + n % 12], k=n)) for n in range(1, 60)]
    entropies = (
        documents(spark, texts)
        .orderBy("doc_id")
        .select(max_window_entropy(F.col("text"), 8))
    )
    assert [entropy for (entropy,) in entropies.collect()] == pytest.approx(
        list(map(brute_force_max_entropy, texts))
    )


def test_entropy_detection_uses_character_class_and_allowlist(spark):
    cases = {
        f"key {RANDOM_KEY}": ["entropy_base64"],
        "A" * 300 + RANDOM_KEY + "z" * 300: ["entropy_base64"],
        HEX_SECRET[:24]: ["entropy_hex"],
        RANDOM_KEY.upper(): ["entropy_base32"],
        RANDOM_KEY.lower(): ["entropy_base36"],
        RANDOM_KEY + "EXAMPLE": [],
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1f9a8e24": [],
        "a1" * 14: [],
        "Thequickbrownfoxjumpsoverlazydogs 84920173658493027164": [],
        "password = example-value": ["assign"],
    }
    kinds = [
        [span.kind for span in spans] for spans in scan_secret_spans(spark, list(cases))
    ]
    assert kinds == list(cases.values())


def test_redaction_masks_each_secret_once_and_preserves_other_text(spark):
    cases = {
        f'🙂 token = "{HEX_SECRET}" and {RANDOM_KEY}': '🙂 token = "#" and #',
        f"{HEX_SECRET} x": "# x",
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs = documents(spark, list(cases)).withColumn("n", F.lit(-1))
    redacted = redact_secrets(docs, length_col="n", mask="#")
    rows = redacted.orderBy("doc_id").collect()
    assert redacted.dtypes == docs.dtypes
    assert [row.text for row in rows] == list(cases.values())
    assert [row.n for row in rows[:3]] == [19, 3, -1]
