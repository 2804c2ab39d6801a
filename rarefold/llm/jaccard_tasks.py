"""Executor-side Arrow batch functions for each step of `jaccard_join`."""

from __future__ import annotations

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast

from rarefold.llm.arrays import HashLookup, run_offsets
from rarefold.llm.count_tree import DisjointSets, CountTree, JaccardThreshold
from rarefold.llm.words import Batches, chunk_slices, shingle_sets, text_chunks

PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "fingerprint": pa.string(),
        "prefix": pa.list_(pa.int64()),
        "n_rare": pa.int32(),
        "points": pa.list_(pa.struct({"scale": pa.int32(), "point": pa.binary()})),
    }
)
# Number of shingles a task buffers before counting repeats.
_COUNTING_SHINGLES = 4 << 20
_GROUP_BYTES = 4 << 20


class ShingleFrequencies:
    """Frequency table of common shingles. It only affects ordering, never which pairs match."""

    def __init__(self, shingles: np.ndarray, counts: np.ndarray) -> None:
        self._table = HashLookup(shingles.view(np.uint64))
        self._counts = counts.astype(np.float32)

    def of(self, shingles: np.ndarray) -> np.ndarray:
        """Return the count of each shingle, or 0 if it is not in the table."""
        counts = np.zeros(len(shingles), np.float32)
        probe_idx, key_idx = self._table.find(shingles)
        counts[probe_idx] = self._counts[key_idx]
        return counts


def repeated_shingles(similarity: JaccardThreshold, batches: Batches) -> Batches:
    """Yield `shingle` and `count` for shingles shared by distinct texts in a task's buffer."""

    def count_repeats(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(sets)
        shingles.sort()
        repeated, count = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch({"shingle": repeated.view(np.int64), "count": count + 1})

    buffer: dict[int, np.ndarray] = {}
    size = 0
    for chunk in text_chunks(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        buffer |= {
            xxhash.xxh3_64_intdigest(hashes): hashes for hashes in sets.by_text()
        }
        if (size := size + len(sets.hashes) + 32 * len(chunk)) >= _COUNTING_SHINGLES:
            yield count_repeats(list(buffer.values()))
            buffer, size = {}, 0
    if buffer:
        yield count_repeats(list(buffer.values()))


def profiles(
    similarity: JaccardThreshold,
    frequencies: Broadcast[ShingleFrequencies],
    batches: Batches,
) -> Batches:
    """Yield one `PROFILE_SCHEMA` row per text.

    `prefix` holds enough of the text's rarest shingles that any matching set must contain one.
    The first `n_rare` of them are not in the table of common shingles.
    """
    for chunk in text_chunks(batches):
        sets = shingle_sets(chunk["text"], similarity.shingle_words)
        counts = frequencies.value.of(sets.hashes)
        rows = []
        for start, end in pairwise(sets.offsets.tolist()):
            hashes, size = sets.hashes[start:end], end - start
            prefix_length = size - similarity.least_partner(size) + 1
            rarest_idx = (
                start + np.argsort(counts[start:end], kind="stable")[:prefix_length]
            )
            prefix = sets.hashes[rarest_idx].view(np.int64)
            n_rare = len(rarest_idx) - np.count_nonzero(counts[rarest_idx])
            points = [
                (scale, similarity.point(hashes, scale).tobytes())
                for scale in similarity.scales(size)
            ]
            rows.append(
                (size, xxhash.xxh3_128_hexdigest(hashes), prefix, n_rare, points)
            )
        yield pa.record_batch(
            [chunk["doc_id"], *map(list, zip(*rows, strict=True))], PROFILE_SCHEMA
        )


def candidate_clusters(similarity: JaccardThreshold, batches: Batches) -> Batches:
    """Cluster the members of each `block` using the candidate pairs from the R-tree.

    Yields `doc_id` and `anchor` (the minimum id in its cluster) for every non-anchor member.
    """
    for batch in _rebatch_by_key(batches, "block"):
        for start, end in pairwise(run_offsets(batch["scale"].to_numpy()).tolist()):
            scale_rows = batch[start:end]
            points = np.frombuffer(b"".join(scale_rows["point"].to_pylist()), np.uint8)
            sizes = scale_rows["size"].to_numpy()
            blocks = scale_rows["block"].to_numpy()
            tree = CountTree(
                points.reshape(len(scale_rows), -1), sizes, blocks, similarity
            )
            clusters = DisjointSets(len(scale_rows))
            for pair in tree.surviving_pairs(clusters.are_apart):
                clusters.unite(*pair)
            yield _to_anchor_links(scale_rows["doc_id"].to_numpy(), clusters)


def verified_links(similarity: JaccardThreshold, batches: Batches) -> Batches:
    """Run an exact similarity join on the texts of each `tile`.

    Yields `doc_id` and `anchor` as in `candidate_clusters`. A pair is verified only if it passes
    the R-tree filter and is not already connected.
    """
    for batch in _rebatch_by_key(batches, "tile"):
        sets = _build_shingle_sets(batch["text"], similarity)
        sizes = np.array([len(hashes) for hashes in sets])
        tiles = batch["tile"].to_numpy()
        rows_by_scale = defaultdict(list)
        for row, hashes in enumerate(sets):
            for scale in similarity.scales(len(hashes)):
                rows_by_scale[scale].append(row)

        clusters = DisjointSets(len(batch))
        for scale, rows in rows_by_scale.items():
            row_idx = np.array(rows)
            points = np.stack([similarity.point(sets[row], scale) for row in rows])
            tree = CountTree(points, sizes[row_idx], tiles[row_idx], similarity)
            for a, b in tree.surviving_pairs(
                lambda a, b, idx=row_idx: clusters.are_apart(idx[a], idx[b])
            ):
                left, right = rows[a], rows[b]
                if clusters.are_apart(left, right) and _is_similar(
                    sets[left], sets[right], similarity
                ):
                    clusters.unite(left, right)
        yield _to_anchor_links(batch["doc_id"].to_numpy(), clusters)


def links_to_anchor(similarity: JaccardThreshold, batches: Batches) -> Batches:
    """Yield `anchor` and `doc_id` for rows whose `text` is a near-duplicate of `anchor_text`."""
    for chunk in text_chunks(batches):
        sides = (
            _build_shingle_sets(chunk[name], similarity)
            for name in ("text", "anchor_text")
        )
        is_match = [
            _is_similar(left, right, similarity)
            for left, right in zip(*sides, strict=True)
        ]
        yield chunk.select(["anchor", "doc_id"]).filter(pa.array(is_match))


def _build_shingle_sets(
    texts: pa.Array, similarity: JaccardThreshold
) -> list[np.ndarray]:
    chunks = (
        shingle_sets(texts[rows], similarity.shingle_words)
        for rows in chunk_slices(texts)
    )
    return [hashes for chunk in chunks for hashes in chunk.by_text()]


def _is_similar(
    left: np.ndarray, right: np.ndarray, similarity: JaccardThreshold
) -> bool:
    combined = np.concatenate([left, right])
    combined.sort()
    overlap = int(np.count_nonzero(combined[1:] == combined[:-1]))
    return overlap > 0 and similarity.reached(overlap, len(left), len(right))


def _to_anchor_links(ids: np.ndarray, clusters: DisjointSets) -> pa.RecordBatch:
    anchors = clusters.least(ids)
    return pa.record_batch({"anchor": anchors, "doc_id": ids}).filter(anchors != ids)


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch rows to a target of `_GROUP_BYTES`, never splitting a run of equal `key` values."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        step = max(len(batch) * _GROUP_BYTES // max(batch.nbytes, 1), 1)
        for chunk in (
            batch[start : start + step] for start in range(0, len(batch), step)
        ):
            if last_run_start := run_offsets(chunk[key].to_numpy())[-2]:
                yield pa.concat_batches([*pending, chunk[:last_run_start]])
                pending = []
            elif pending and pending[-1][key][0] != chunk[key][0]:
                yield pa.concat_batches(pending)
                pending = []
            pending.append(chunk[last_run_start:])
    if pending:
        yield pa.concat_batches(pending)
