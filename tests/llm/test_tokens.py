"""Test tokenization, storage and packing against the tokenizer and list-based references."""

from itertools import accumulate, pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rarefold.llm.addressable_codes import DacReader, encode
from rarefold.llm.packing import (
    PackingConfig,
    best_fit,
    tokenize_and_split,
    pack,
    assemble_sequences,
)
from rarefold.llm.token_store import write_tokens
from rarefold.llm.tokens import Encoding, tokenizer_file
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

TOKENIZER_FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r'sAΣé1.,\x1f\x85\xa0\u0301\u2003\u3000星🙂",
    "ll",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(" ".join(generate_words(Random(n), n * n % 400)) for n in range(60)),
    "same",
    "same",
]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizers = {
        name: Tokenizer.from_file(tokenizer_file(name)) for name in TOKENIZER_FILES
    }
    return lambda name, text: [
        *tokenizers[name].encode(text or "", add_special_tokens=False).ids,
        2,
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_piecewise_tokenization_matches_full_text_tokenization(plain_ids, name, texts):
    ids, offsets = Encoding(tokenizer_file(name), 2).encode(
        pa.array(texts, pa.string())
    )
    assert [list(ids[a:b]) for a, b in pairwise(offsets)] == [
        plain_ids(name, t) for t in texts
    ]


@pytest.mark.parametrize("count", [0, 1, 63, 64, 256, 257, 5000])
@pytest.mark.parametrize("bits", [0, 9, 32])
def test_dac_round_trips_by_index_and_span(count, bits):
    rng = np.random.default_rng(count)
    values = rng.integers(2**bits, size=count) >> rng.integers(bits + 1, size=count)
    reader = DacReader(encode(values))
    indices = rng.permutation(count)
    assert len(reader) == count and list(reader.take(indices)) == list(values[indices])
    assert list(reader.span(count // 3, count)) == list(values[count // 3 :])
    with pytest.raises(IndexError):
        reader.take(np.array([count]))


def test_dac_compresses_small_values_despite_large_outliers():
    values = np.where(np.arange(10_000) % 100, 5, 2**31)
    assert 8 * len(encode(values)) < 5 * len(values)


def test_token_store_round_trips_by_document_and_position(spark, plain_ids, tmp_path):
    docs = documents(spark, TEXTS).orderBy("text")
    encoding = Encoding(tokenizer_file(TOKENIZER_FILES[1]), 2)
    store = write_tokens(docs, str(tmp_path), encoding, segment_text_bytes=2000)
    expected = [plain_ids(TOKENIZER_FILES[1], text) for text in TEXTS]
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted(store.documents()) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for doc_id, (ids, offset) in enumerate(zip(expected, offsets))
    ]
    stream = sum(expected, [])
    positions = spark.range(-7, len(stream) + 7, 7).toDF("position")
    assert (
        collect_sorted(store.tokens_at(positions.union(positions)))
        == list(enumerate(stream))[::7]
    )


def test_empty_token_store_returns_no_documents(spark, tmp_path):
    store = write_tokens(
        documents(spark, []),
        str(tmp_path),
        Encoding(tokenizer_file(TOKENIZER_FILES[1]), 2),
    )
    assert store.documents().collect() == []


@given(st.lists(st.integers(0, 12)))
def test_best_fit_matches_brute_force(sizes):
    loads, expected = {}, ([], [])
    for item, size in enumerate(sizes):
        best_bin = max(
            (bin_id for bin_id in loads if loads[bin_id] + size <= 12),
            key=loads.get,
            default=item,
        )
        expected[0].append(best_bin)
        expected[1].append(loads.get(best_bin, 0))
        loads[best_bin] = loads.get(best_bin, 0) + size
    assert best_fit(sizes, 12) == expected


def test_packed_sequences_preserve_all_document_tokens(spark, plain_ids):
    pieces = tokenize_and_split(
        documents(spark, TEXTS), Encoding(tokenizer_file(TOKENIZER_FILES[0]), 2), 128
    )
    packed = pack(
        with_conflicting_columns(pieces.withColumnRenamed("start", "before")),
        PackingConfig(128),
    )
    sequence_rows = assemble_sequences(packed).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    recovered = [[] for _ in TEXTS]
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.before == len(recovered[row.doc_id]) and (
            row.length == 128 or row.piece == 0
        )
        recovered[row.doc_id] += list(
            sequences[row.sequence_id][row.offset :][: row.length]
        )
    assert recovered == [plain_ids(TOKENIZER_FILES[0], text) for text in TEXTS]
    total_tokens = sum(map(len, recovered))
    assert (
        max(map(len, sequences.values())) == 128
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) <= total_tokens / 128 + 3


def test_merges_underfilled_bins_across_tree_levels(spark):
    """Each of 25 nodes produces an underfilled bin, and these should merge into a single bin."""
    items = make_df(spark, "length INT", [(1,)] * 99 + [(None,)])
    packed = pack(
        items, PackingConfig(100, nearly_full=1.0, node_items=4, fan_in=4)
    ).toPandas()
    assert packed.sequence_id.nunique() == 1
    assert sorted(packed.dropna().offset) == list(range(99))


def test_rejects_oversized_item(spark):
    with pytest.raises(Exception, match="Lengths must lie between"):
        pack(make_df(spark, "length INT", [(11,)]), PackingConfig(10))
