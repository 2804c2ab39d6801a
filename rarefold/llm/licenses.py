"""Detect license notices by word-level template matching.

A template consists of required literal text and two kinds of markup:

- `<<beginOptional>> ... <<endOptional>>` marks a section that may be omitted entirely and can nest;
- `<<var;name=holder;words=1-12>>` is a wildcard matching any number of words in the given range.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Matching
therefore ignores case, punctuation and line breaks, but a single changed word prevents a match.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.llm.arrays import lengths_to_offsets
from rarefold.llm.license_templates import NAMES, NOTICES
from rarefold.llm.tables import select_id_and_text
from rarefold.llm.template_automaton import TemplateAutomaton
from rarefold.llm.words import PUNCTUATION_TRANSLATION, split_words, make_text_udf
from rarefold.runtime.sizing import repartition_small_scan

# Number of matched literal words that yields a score of 0.5.
HALF_SCORE_WORDS = 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = (*NAMES, *NOTICES),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match `templates`, given as (label, markup) pairs, against each full text without a shuffle.

    Returns `doc_id`, `n_words`, the sorted distinct `labels`, a `score` from 0 to 1 that increases
    with the longest literal match, and `matches`. Each match has its `template` index, `label`,
    zero-based `start` and `end` word offsets, and literal word count (`wording`). If optional
    sections let a notice match several spans, only the widest is returned.

    A null or empty text has no words, no matches and a score of 0. Each input row produces one
    output row, even with a duplicate or null id. Other columns are ignored.
    """
    automaton = TemplateAutomaton([markup for _, markup in templates])
    match_fn = partial(_match_templates, automaton, [label for label, _ in templates])
    match_type = "STRUCT<template: BIGINT, label: STRING, start: BIGINT, end: BIGINT, wording: BIGINT>"
    scan_udf = make_text_udf(
        docs.sparkSession, match_fn, f"n_words BIGINT, matches ARRAY<{match_type}>"
    )
    max_literal_words = F.coalesce(F.array_max("scan.matches.wording"), F.lit(0))
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    return texts.select("doc_id", scan_udf(F.col("text")).alias("scan")).select(
        "doc_id",
        "scan.n_words",
        F.sort_array(F.array_distinct("scan.matches.label")).alias("labels"),
        (max_literal_words / (max_literal_words + HALF_SCORE_WORDS)).alias("score"),
        "scan.matches",
    )


def _match_templates(
    automaton: TemplateAutomaton, labels: list[str], texts: pa.Array
) -> pa.Array:
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    raw_matches = np.column_stack(automaton.find(words)).tolist()
    widest_matches = sorted(_drop_nested_matches(raw_matches), key=itemgetter(1, 0))
    template_idx, start, end, n_literal_words = (
        np.array(widest_matches, np.int64).reshape(-1, 4).T
    )
    text_idx = words.text_of(start)
    fields = {
        "template": template_idx,
        "label": pa.array(labels, pa.string()).take(template_idx),
        "start": start - words.offsets[text_idx],
        "end": end - words.offsets[text_idx],
        "wording": n_literal_words,
    }
    matches = pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_idx, minlength=len(texts))),
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), matches], ["n_words", "matches"]
    )


def _drop_nested_matches(matches: list[list[int]]) -> Iterable[list[int]]:
    """Drop matches that are contained in another match of the same template."""
    sorted_matches = sorted(
        matches, key=lambda match: (match[0], match[1], -match[2], -match[3])
    )
    for _, template_matches in groupby(sorted_matches, itemgetter(0)):
        max_end = 0
        for match in template_matches:
            if match[2] > max_end:
                max_end = match[2]
                yield match
