"""Store a corpus as a single stream of token ids using directly addressable codes.

The stream is ordered by ascending `doc_id`. A store is a folder of two Parquet tables, so it works
on any file system and a retried task never leaves a partial file:

- `segments`: runs of whole documents, each with its `code` (see `addressable_codes`), its
  documents' ids and lengths, its `shard`, and its `offset` in tokens within that shard;
- `shards`: each shard's start offset in the stream. Written last, it marks the store as complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarefold.functions.columns import column
from rarefold.llm import addressable_codes
from rarefold.llm.arrays import lengths_to_offsets
from rarefold.llm.tables import select_id_and_text
from rarefold.llm.tokens import Encoding, serialize_ids
from rarefold.llm.words import text_chunks
from rarefold.runtime import folders
from rarefold.runtime.session import shuffle_partitions
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import collect_bounded

SEGMENT_TEXT_BYTES = 2 << 20
# Limits the size of the shard offset table, which is collected and broadcast.
MAX_SHARDS = 500_000
_SEGMENT_SCHEMA = (
    "shard INT, offset BIGINT, n_tokens BIGINT, doc_ids ARRAY<BIGINT>, lengths ARRAY<BIGINT>, "
    "code BINARY"
)
_SHARD_SCHEMA = "shard INT, shard_start BIGINT"
# Positions are matched to segments by an equi-join on bins (cells) of 2^18 tokens.
_CELL_BITS = 18
# Segments are large rows, and the codes are already compact.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


@dataclass(frozen=True)
class TokenStore:
    """Reader for the token store in `folder`."""

    spark: SparkSession
    folder: str

    def documents(self) -> DataFrame:
        """Return `doc_id`, stream offset `start`, `n_tokens`, and `ids` as little-endian uint32."""
        ship_package(self.spark)
        return (
            self._segments()
            .select("start", "doc_ids", "lengths", "code")
            .mapInArrow(
                _decode_segments,
                "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY",
            )
        )

    def tokens_at(
        self, positions: DataFrame, position_col: str = "position"
    ) -> DataFrame:
        """Look up the `token_id` at each distinct stream `position` without decoding other tokens.

        Null and out-of-range positions are dropped.
        """
        ship_package(self.spark)
        position = F.col("position")
        start = F.col("start")
        last_position = start + F.col("n_tokens") - 1
        cells = F.sequence(
            F.shiftright(start, _CELL_BITS), F.shiftright(last_position, _CELL_BITS)
        )
        extents = self._segments().select(
            start, "n_tokens", F.explode(cells).alias("cell")
        )
        positions_by_segment = (
            positions.select(column(position_col).cast("long").alias("position"))
            .distinct()
            .join(extents, F.shiftright(position, _CELL_BITS) == F.col("cell"))
            .filter(position.between(start, last_position))
            .groupBy(start)
            .agg(F.collect_list(position).alias("positions"))
        )
        lookups = (
            self._segments().select(start, "code").join(positions_by_segment, "start")
        )
        return lookups.mapInArrow(_read_positions, "position BIGINT, token_id BIGINT")

    def _segments(self) -> DataFrame:
        shards = self.spark.read.schema(_SHARD_SCHEMA).parquet(
            folders.join_path(self.folder, "shards")
        )
        segments = self.spark.read.schema(_SEGMENT_SCHEMA).parquet(
            folders.join_path(self.folder, "segments")
        )
        joined = segments.join(F.broadcast(shards), "shard")
        return joined.withColumn("start", F.col("shard_start") + F.col("offset"))


def write_tokens(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_text_bytes: int = SEGMENT_TEXT_BYTES,
) -> TokenStore:
    """Tokenize each text in full and write a new store. An existing store is never overwritten.

    Null or empty text is stored as just the end id, and very long text gets a larger segment.
    Null ids sort first; rows with duplicate ids are all kept, ordered by text. Empty input
    produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    num_shards = min(shuffle_partitions(spark), MAX_SHARDS)
    segments_path = folders.join_path(folder, "segments")
    (
        select_id_and_text(docs, id_col, text_col)
        .repartitionByRange(num_shards, "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            partial(_encode_segments, encoding, segment_text_bytes), _SEGMENT_SCHEMA
        )
        .write.options(**_WRITE_OPTIONS)
        .parquet(segments_path)
    )
    totals = (
        spark.read.schema(_SEGMENT_SCHEMA)
        .parquet(segments_path)
        .groupBy("shard")
        .sum("n_tokens")
    )
    shard_sizes = dict(sorted(collect_bounded(totals, num_shards, "shards")))
    shard_starts = list(accumulate(shard_sizes.values(), initial=0))[:-1]
    index = pa.table({"shard": list(shard_sizes), "shard_start": shard_starts})
    spark.createDataFrame(index, _SHARD_SCHEMA).coalesce(1).write.parquet(
        folders.join_path(folder, "shards")
    )
    return TokenStore(spark, folder)


def _encode_segments(
    encoding: Encoding, segment_text_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard, offset = TaskContext.get().partitionId(), 0
    for chunk in text_chunks(batches, segment_text_bytes):
        ids, doc_offsets = encoding.encode(chunk["text"])
        yield pa.record_batch(
            {
                "shard": pa.array([shard], pa.int32()),
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "lengths": [np.diff(doc_offsets)],
                "code": [addressable_codes.encode(ids)],
            }
        )
        offset += len(ids)


def _decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, code in zip(*batch.columns, strict=True):
            reader = addressable_codes.DacReader(memoryview(code.as_buffer()))
            doc_offsets = lengths_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + doc_offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": serialize_ids(reader.span(0, len(reader)), doc_offsets),
                }
            )


def _read_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, code, positions in zip(*batch.columns, strict=True):
            reader = addressable_codes.DacReader(memoryview(code.as_buffer()))
            ids = reader.take(positions.values.to_numpy() - start.as_py())
            yield pa.record_batch(
                {"position": positions.values, "token_id": ids.astype(np.int64)}
            )
