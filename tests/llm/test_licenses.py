"""Test license template matching against regexes and SQL. Copyright holders are fictional."""

import re
from itertools import product

import pyarrow as pa
import pytest

from rarefold.llm.licenses import scan_licenses
from rarefold.llm.queries import license_notices
from rarefold.llm.template_automaton import TemplateAutomaton
from rarefold.llm.words import PUNCTUATION_TRANSLATION, split_words
from tests.llm.support import EDGE_CASE_TEXTS, assert_matches_sql_file, documents

MIT_LICENSE_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction"""


def test_automaton_matches_equivalent_regexes():
    optional = "<<beginOptional>>"
    end = "<<endOptional>>"
    patterns = {
        f"a {optional}b {optional}c{end}{end} a": "a(bc?)?a",
        f"{optional}c{end} a <<var;name=x;words=0-2>> b": "c?a.{0,2}b",
        f"b <<var;name=x;words=1-2>> {optional}c c{end}": "b.{1,2}(cc)?",
    }
    texts = [
        "".join(letters) for size in range(6) for letters in product("abc", repeat=size)
    ]
    words = split_words(pa.array(map(", ".join, texts)), PUNCTUATION_TRANSLATION)
    matches = TemplateAutomaton(list(patterns)).find(words)
    expected = {
        (template, offset + start, offset + end)
        for text, offset in zip(texts, words.offsets)
        for template, pattern in enumerate(patterns.values())
        for start, end in product(range(len(text) + 1), repeat=2)
        if re.fullmatch(pattern, text[start:end])
    }
    assert set(zip(matches.template, matches.start, matches.end)) == expected


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "<<var;name=x;words=1-2>> a",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton([markup])


def test_mandatory_wording_must_match_exactly(spark):
    cases = {
        f"Copyright (c) 2031 Nobody & Co.\n\n{MIT_LICENSE_GRANT.upper()}": ["mit"],
        MIT_LICENSE_GRANT.replace("this\nsoftware", "our font"): ["mit"],
        MIT_LICENSE_GRANT.replace("free of charge", "for a charge"): [],
        "x " * 50_000
        + "Licensed under the Apache License, Version 2.0": ["apache", "apache-2.0"],
        "Licensed under CC BY-NC 4.0, not the admit license": ["cc-by-nc-4.0"],
        "ends in MIT": [],
        "License starts the next": [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    rows = scan_licenses(documents(spark, list(cases))).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == list(cases.values())
    assert [(match.start, match.end) for match in rows[0].matches] == [
        (0, rows[0].n_words)
    ]
    assert 1 > rows[0].score > rows[1].score > rows[3].score > rows[2].score == 0


def test_license_names_match_sql(spark, data_dir):
    assert_matches_sql_file(license_notices(spark, data_dir), "license_names", data_dir)
