"""Test Python worker memory retention after processing synthetic text."""

import sys

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from rarefold.llm import tokens, words
from rarefold.llm.tokens import Encoding


def make_byte_tokenizer(path):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(
        models.BPE({char: token_id for token_id, char in enumerate(alphabet)}, [])
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(path))
    return tokenizer, Encoding(str(path), end_id=2)


def test_cache_entries_are_not_stored_as_python_objects(tmp_path):
    _, encoding = make_byte_tokenizer(tmp_path / "bytes.json")
    encoding.encode(pa.array(["warm up"]))
    baseline_blocks = sys.getallocatedblocks()
    encoding.encode(pa.array([" ".join(f"w{i}" for i in range(50_000))]))
    assert sys.getallocatedblocks() - baseline_blocks < 1000


def test_token_ids_are_correct_across_cache_resets(tmp_path, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    monkeypatch.setattr(tokens, "_STALE_BYTES", 8000)
    tokenizer, encoding = make_byte_tokenizer(tmp_path / "bytes.json")
    for count in (*range(0, 200, 20), 5, 5, 0):
        text = " ".join(f"w{i}" for i in reversed(range(count)))
        assert encoding.encode(pa.array([text]))[0].tolist() == [
            *tokenizer.encode(text).ids,
            2,
        ]


def test_releases_free_memory_after_last_chunk(monkeypatch):
    events = []
    monkeypatch.setattr(words, "return_free_memory", lambda: events.append("returned"))
    for chunk in words.text_chunks(
        iter([pa.record_batch({"text": ["one", "two"]})]), 4
    ):
        events += chunk["text"].to_pylist()
    assert events == ["one", "two", "returned"]
