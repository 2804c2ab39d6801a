"""Pack documents into fixed-length training sequences with little padding.

Each bounded-size partition packs its pieces with best-fit decreasing and emits the nearly full
bins. Partitions form a tree: underfull bins of sibling nodes are repacked as items in the parent
node, up to the root. Packing shuffles only the sizes; token ids are joined back at the end.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import column
from rarefold.llm.arrays import lengths_to_offsets, ragged_range
from rarefold.llm.tables import select_id_and_text
from rarefold.llm.tokens import Encoding, serialize_ids
from rarefold.llm.words import text_chunks
from rarefold.runtime.scratch import materialize
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import repartition_small_scan

_PIECE_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_PLACEMENT_SCHEMA = (
    "item BIGINT, bin BIGINT, offset BIGINT, residual BIGINT, node BIGINT"
)
_TEXT_BYTES = 2 << 20


@dataclass(frozen=True)
class PackingConfig:
    """Bin packing settings. A bin is emitted once it is filled to `nearly_full` * `capacity`.

    Each task packs about `node_items` items, and each tree node has up to `fan_in` children.
    """

    capacity: int
    nearly_full: float = 0.99
    node_items: int = 8192
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 2 <= self.fan_in <= self.node_items:
            raise ValueError("Need a positive capacity and 2 <= fan_in <= node_items")


def tokenize_and_split(
    docs: DataFrame,
    encoding: Encoding,
    capacity: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, splitting those over `capacity` tokens into pieces of that length.

    The first piece holds the remainder. Returns `doc_id`, a zero-based `piece` index, the `start`
    offset within the document, `length`, and `ids` as little-endian 32-bit integers. A null or
    empty text produces only the end-of-text token. Every row is processed, even with a duplicate
    or null id. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = repartition_small_scan(select_id_and_text(docs, id_col, text_col))
    valid_texts = texts.withColumn("text", F.make_valid_utf8("text"))
    return valid_texts.mapInArrow(partial(_pieces, encoding, capacity), _PIECE_SCHEMA)


def pack(
    pieces: DataFrame, config: PackingConfig, length_col: str = "length"
) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset`, filling each sequence contiguously from 0.

    Existing columns with these two names are overwritten and all others are preserved. Duplicate
    rows are separate items, and ties on length are broken by input order. A null length is treated
    as 0; a negative length or one above the capacity raises an error. Empty input returns an empty
    result.
    """
    ship_package(pieces.sparkSession)
    # Materialize so that the generated ids stay stable across task retries.
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"),
            F.coalesce(column(length_col).cast("long"), F.lit(0)).alias("size"),
            F.struct("*").alias("row"),
        ),
        "pieces",
    )
    n_nodes = max(math.ceil(indexed.count() / config.node_items), 1)
    items = indexed.select(
        "item", "size", F.pmod(F.xxhash64("item"), F.lit(n_nodes)).alias("node")
    )
    levels = [_pack_level(items, config)]
    while n_nodes > 1:
        n_nodes = math.ceil(n_nodes / config.fan_in)
        underfull = levels[-1].filter(F.col("residual").isNotNull())
        items = underfull.select("bin", "residual", F.col("node") % n_nodes).toDF(
            *items.columns
        )
        levels.append(_pack_level(items, config))

    placed = indexed.join(_resolve_placements(levels), "item")
    row = (
        F.col("row")
        .withField("sequence_id", F.col("bin"))
        .withField("offset", F.col("offset"))
    )
    return placed.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `ids` per `sequence_id`, with their `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def best_fit(sizes: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity.

    Returns each item's bin id (the index of the bin's first item) and its offset in that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [], []
    for item_idx, size in enumerate(sizes):
        best_idx = bisect_left(open_bins, (size, 0))
        remaining, bin_id = (
            open_bins.pop(best_idx)
            if best_idx < len(open_bins)
            else (capacity, item_idx)
        )
        bins.append(bin_id)
        offsets.append(capacity - remaining)
        insort(open_bins, (remaining - size, bin_id))
    return bins, offsets


def _pack_level(items: DataFrame, config: PackingConfig) -> DataFrame:
    """Assign items to bins. For a bin to be repacked, its first item's `residual` is the load."""

    def pack_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = node["size"].to_numpy()
        if sizes[0] > config.capacity or sizes[-1] < 0:
            raise ValueError(f"Lengths must lie between 0 and {config.capacity}")
        bins, offsets = best_fit(sizes.tolist(), config.capacity)
        loads = np.bincount(bins, sizes, len(sizes)).astype(np.int64)
        bin_ids = np.unique(bins)
        underfull = bin_ids[loads[bin_ids] < config.nearly_full * config.capacity]
        # At most one bin is half empty, and two fuller bins cannot merge. Repacking only the least
        # loaded bins is enough to absorb all small ones, and keeps a parent as small as its children.
        repack_candidates = underfull[np.argsort(loads[underfull], kind="stable")]
        emitted = np.ones(len(sizes), bool)
        emitted[repack_candidates[: config.node_items // config.fan_in]] = False
        return pa.table(
            {
                "item": node["item"],
                "bin": node["item"].take(bins),
                "offset": offsets,
                "residual": pa.array(loads, mask=emitted),
                "node": node["node"],
            }
        )

    return materialize(
        items.groupBy("node").applyInArrow(pack_node, _PLACEMENT_SCHEMA), "bins"
    )


def _resolve_placements(levels: list[DataFrame]) -> DataFrame:
    """Resolve each leaf-level item to its final bin and offset."""
    placements = levels[-1].select("item", "bin", "offset")
    for level in reversed(levels[:-1]):
        placements = level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).select(
            "item",
            F.coalesce("outer", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements


def _pieces(
    encoding: Encoding, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches, _TEXT_BYTES):
        token_ids, doc_starts = encoding.encode(chunk["text"])
        n_full_pieces, remainder = np.divmod(np.diff(doc_starts) - 1, capacity)
        doc_idx = np.repeat(np.arange(len(chunk)), n_full_pieces + 1)
        piece_idx = ragged_range(np.zeros_like(n_full_pieces), n_full_pieces + 1)
        lengths = np.where(piece_idx == 0, remainder[doc_idx] + 1, capacity)
        starts = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": starts[:-1] - doc_starts[doc_idx],
                "length": lengths,
                "ids": serialize_ids(token_ids, starts),
            }
        )
