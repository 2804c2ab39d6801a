"""Test every pipeline stage on the test corpus with injected synthetic and edge-case rows."""

from random import Random

import pandas as pd

import corpus_pipeline
from rarefold.llm.tables import SCHEMAS, read_corpus
from rarefold.runtime.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df


def test_each_stage_affects_only_its_target_rows(spark, data_dir):
    tables = {name: pd.read_parquet(f"{data_dir}/{name}.parquet") for name in SCHEMAS}
    english_docs = (
        tables["documents"]
        .merge(tables["labels"])
        .query("lang == 'en' and n_chars > 900")
    )
    rng, clean_words = (
        Random(0),
        " ".join(english_docs.query("toxic == 0").text[:5]).split(),
    )
    clean_words = [word for word in clean_words if word.isalpha()]
    first, second, third = (" ".join(rng.choices(clean_words, k=150)) for _ in range(3))
    injected_texts = {
        -1: english_docs.query("toxic == 1").text.iloc[0],
        -3: first,
        -2: first + " again",
        -4: f"{second} {tables['benchmark'].text[0]}",
        -5: f"{third} password = made-up-value",
        **{-10 - i: text for i, text in enumerate(EDGE_CASE_TEXTS)},
    }
    rows = [*injected_texts.items(), (-3, first), (None, second)]
    docs = read_corpus(spark, data_dir, "documents").union(
        make_df(spark, SCHEMAS["documents"], rows)
    )
    docs = with_conflicting_columns(docs)

    expected_ids = {doc_id for doc_id, _ in rows}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filters, [{-1}, {-2}, {-4}, set()], strict=True
    ):
        input_docs, docs = docs, materialize(stage(spark, docs, data_dir), name)
        remaining = {
            row.doc_id: row
            for row in docs.where("doc_id < 0 OR doc_id IS NULL").collect()
        }
        expected_ids -= dropped_ids
        assert docs.dtypes == input_docs.dtypes and set(remaining) == expected_ids
    assert remaining[-5].text == f"{third} password = [REDACTED]"
    assert remaining[-5].n_chars == len(remaining[-5].text)
    assert pack(spark, docs, data_dir).where("piece = 0").count() == docs.count() > 700


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        make_df(spark, SCHEMAS[name], []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
