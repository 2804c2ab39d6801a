"""Tests for the corpus CLI, using synthetic documents with a fake toxic term and password."""

from random import Random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from rarefold.llm.cli import main
from rarefold.llm.tables import SCHEMAS
from rarefold.llm.token_store import TokenStore
from rarefold.llm.tokens import tokenizer_file
from tests.llm.support import generate_words
from tests.support import make_df, collect_sorted


@pytest.fixture
def stored(spark, tmp_path):
    def write_table(name, rows, schema=None):
        make_df(spark, schema or SCHEMAS[name], rows).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_table


@pytest.fixture
def run(tmp_path):
    def run_command(command, *inputs, options=()):
        main([command, *inputs, str(tmp_path / command), *options])
        return str(tmp_path / command)

    return run_command


def test_chained_commands_filter_redact_and_pack_documents(spark, stored, run):
    rng = Random(0)
    texts = [
        " ".join(generate_words(rng, 30) + ["morglub"] * (i % 2)) for i in range(60)
    ]
    docs_path = stored(
        "documents", enumerate([*texts, texts[0] + " again", "password=made-up-value"])
    )
    model_path = run(
        "train-toxicity",
        docs_path,
        stored("labels", [(i, 1, i % 2) for i in range(50)]),
    )
    docs_path = run("drop-near-copies", run("drop-toxic", docs_path, model_path))
    benchmark_path = stored("benchmark", [(0, texts[2]), (1, texts[4] + " edited")])
    docs_path = run(
        "drop-contaminated",
        docs_path,
        benchmark_path,
        options=["--tolerance-edit-percent", "0"],
    )
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    packed_path = run(
        "pack-sequences", run("redact-secrets", docs_path), tokenizer_path, "50256"
    )

    doc_token_ids = [
        ids.tolist()
        for row in spark.read.parquet(packed_path).collect()
        for ids in np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
    ]
    expected = [texts[0], *texts[4::2], "password=[REDACTED]"]
    assert sorted(
        Tokenizer.from_file(tokenizer_path).decode_batch(doc_token_ids)
    ) == sorted(expected)


def test_commands_write_reports_and_refuse_to_overwrite(spark, stored, run):
    def read_column(path, col_name):
        return [
            value
            for (value,) in collect_sorted(spark.read.parquet(path).select(col_name))
        ]

    docs_path = stored("documents", [(1, "the MIT License", "en", "web")])
    assert read_column(run("scan-licenses", docs_path), "labels") == [["mit"]]
    quality_report_path = run(
        "judge-quality", docs_path, "source", options=["--rules-least-words", "3"]
    )
    assert read_column(quality_report_path, "kept") == [True]
    store_path = run(
        "store-tokens", docs_path, tokenizer_file("byte_bpe_50k.json"), "2"
    )
    assert TokenStore(spark, store_path).documents().first().n_tokens == 4
    chats_path = run("format-chats", stored("conversations", [(1, 0, "user", "hi")]))
    assert read_column(chats_path, "text") == ["[INST]hi[/INST]"]
    pages_path = stored("pages", [(1, "http://a.test/", None)])
    rules_path = stored("rules", [("block", "b.test/")], "verdict STRING, rule STRING")
    redirects_path = stored(
        "log", [("http://a.test/", "http://b.test/")], "url STRING, target STRING"
    )
    url_report_path = run(
        "judge-urls", pages_path, rules_path, options=["--redirects", redirects_path]
    )
    assert read_column(url_report_path, "verdict") == ["block"]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run("scan-licenses", docs_path)
