"""Detect exact and approximate matches of benchmark items in training documents.

The benchmark is indexed (see `cgk`) in blocks of bounded size. Each block is broadcast in turn and
matched against every full text in one scan, so memory does not grow with the benchmark. No text is
shuffled. Words are runs of letters, digits and non-ASCII characters with A-Z lower-cased, so
differences in case, punctuation and whitespace do not count as edits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.llm.cgk import ItemIndex, EditTolerance
from rarefold.llm.tables import select_id_and_text, exclude_ids
from rarefold.llm.words import PUNCTUATION_TRANSLATION, split_words, text_chunks
from rarefold.runtime.scratch import materialize
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import repartition_small_scan

# Target index size per benchmark block, in bytes.
BLOCK_BYTES = 128 << 20
_INDEX_BYTES_PER_ITEM = 4096
_LEAK_COLUMNS = ("doc_id", "item_id", "start", "end", "distance")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    min_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find matches of `benchmark` items (`item_id`, `text`) in `docs` within the edit tolerance.

    Returns `doc_id`, `item_id`, zero-based word offsets `start` and `end`, and the exact word-level
    edit `distance`. Exact matches are always found, matches at the maximum distance are found at
    the target recall, and nothing beyond the tolerance is reported. If an item matches repeatedly
    within a few item lengths, only the lowest-distance match is reported; ties go to the first.

    Items shorter than `min_words`, including null and empty ones, are not evidence of a leak and
    are skipped. Null or empty documents have no matches. Duplicate items and documents are each
    reported, either table may be empty, and other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    items = select_id_and_text(benchmark, "item_id", "text").toDF("item_id", "text")
    size_estimate = items.agg(
        F.sum(4 * F.octet_length("text").cast("long") + _INDEX_BYTES_PER_ITEM)
    )
    num_blocks = math.ceil((size_estimate.first()[0] or 1) / block_bytes)

    def process_block(block: int) -> DataFrame:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        ).toArrow()
        block_items = block_items.sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        words = split_words(
            block_items["text"].combine_chunks(), PUNCTUATION_TRANSLATION
        ).by_text()
        valid_indices = [
            i for i, item in enumerate(words) if len(item) >= max(min_words, 1)
        ]
        item_ids = (
            block_items["item_id"]
            .combine_chunks()
            .take(np.array(valid_indices, np.int64))
        )
        index = ItemIndex([words[i] for i in valid_indices], tolerance)
        broadcast_index = spark.sparkContext.broadcast((item_ids, index))
        leaks = texts.mapInArrow(
            partial(_find_block_leaks, broadcast_index),
            ", ".join(f"{c} BIGINT" for c in _LEAK_COLUMNS),
        )
        materialized = materialize(leaks, "leaks")
        broadcast_index.destroy()
        return materialized

    return reduce(DataFrame.union, map(process_block, range(num_blocks)))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: EditTolerance = EditTolerance(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop every row whose id is reported by `find_leaks`, preserving all columns."""
    leaks = find_leaks(docs, benchmark, tolerance, id_col=id_col, text_col=text_col)
    return exclude_ids(docs, leaks, id_col)


def _find_block_leaks(
    block: Broadcast[tuple[pa.Array, ItemIndex]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, index = block.value
    for chunk in text_chunks(batches, 2 << 20):
        if matches := list(
            index.find(split_words(chunk["text"], PUNCTUATION_TRANSLATION))
        ):
            text_idx, item_idx, *match_cols = np.array(matches, np.int64).T
            yield pa.record_batch(
                [chunk["doc_id"].take(text_idx), item_ids.take(item_idx), *match_cols],
                _LEAK_COLUMNS,
            )
