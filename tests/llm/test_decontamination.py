"""Test decontamination on synthetic benchmark items against a full edit distance matrix."""

from random import Random

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from rarefold.llm.cgk import ItemIndex, EditTolerance, find_best_match_end
from rarefold.llm.decontamination import drop_contaminated, find_leaks
from rarefold.llm.words import PUNCTUATION_TRANSLATION, split_words
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_words
from tests.support import make_df, collect_sorted


def edit_distances_by_end(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_word in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, word in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (word != pattern_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos, (removed, added) = rng.randrange(len(words)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + removed] = generate_words(rng, added)
    return words


def hash_texts(texts):
    return split_words(pa.array(map(" ".join, texts)), PUNCTUATION_TRANSLATION)


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=70), st.lists(st.integers(0, 2))
)
def test_best_match_end_matches_edit_distance_matrix(pattern, text):
    row = edit_distances_by_end(pattern, text)
    assert find_best_match_end(pattern, text) == (min(row), row.index(min(row)))


def test_meets_target_recall_at_max_edit_distance():
    rng, tolerance = Random(1), EditTolerance()
    items = [generate_words(rng, size) for size in range(8, 70)]
    texts = [
        generate_words(rng, rng.randrange(30))
        + apply_random_edits(rng, item, tolerance.edits(len(item)) + extra_edits)
        + generate_words(rng, rng.randrange(30))
        for extra_edits in (0, 0, 0, 0, 0, 4)
        for item in items
    ]
    index = ItemIndex(hash_texts(items).by_text(), tolerance)
    matches = {
        (text, item): rest for text, item, *rest in index.find(hash_texts(texts))
    }
    for (text, item), (start, end, distance) in matches.items():
        assert (
            distance == edit_distances_by_end(items[item], texts[text][start:end])[-1]
        )
        assert (
            distance
            == min(edit_distances_by_end(items[item], texts[text]))
            <= len(items[item]) / 5
        )
    expected_pairs = [(text, text % len(items)) for text in range(5 * len(items))]
    assert sum(pair in matches for pair in expected_pairs) >= 0.98 * len(expected_pairs)


def test_finds_leaks_at_any_offset_and_keeps_clean_documents(spark):
    rng = Random(2)
    first, second = (" ".join(generate_words(rng, size)) for size in (20, 45))
    items = [first, second, first, None, "", "one"]
    benchmark = make_df(spark, "item_id BIGINT, text STRING", enumerate(items))
    long_text = " ".join(generate_words(rng, 30_000))
    parts = second.rsplit(" ", 22)
    clean_texts = [long_text, parts[0], " ".join(parts[1:]), *EDGE_CASE_TEXTS]
    docs = documents(
        spark,
        [first.upper().replace(" ", ",\n"), f"{long_text} {second}", *clean_texts],
    )
    assert collect_sorted(find_leaks(docs, benchmark, block_bytes=10_000)) == [
        (0, 0, 0, 20, 0),
        (0, 2, 0, 20, 0),
        (1, 1, 30_000, 30_045, 0),
    ]
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        docs.filter("doc_id > 1")
    )
    assert find_leaks(docs, benchmark.limit(0)).collect() == []
