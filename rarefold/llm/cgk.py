"""An index for approximate matching of word sequences under word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current word, and a random bit derived from the step and that word decides whether
to advance. Walks over two similar sequences diverge at an edit but soon resynchronize, so a small
edit distance maps to a small Hamming distance. Sampling a few steps of an embedding therefore
gives a locality-sensitive hash (LSH).

Items are grouped by length. Each group adds walks until it reaches the target recall on its own
items with the maximum allowed edits applied. Every collision is verified by exact edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from rarefold.llm.arrays import HashLookup, mix64
from rarefold.llm.words import Words, window_hashes

# Maximum ratio of item length to window width within a group.
SIZE_RATIO = 1.25
TABLES_PER_WALK = 4
SAMPLED_STEPS = 5
WALKS_PER_BATCH = 8
MAX_WALKS = 1024
TRIALS = 500
# Limits the number of words in one batch of embeddings.
_BATCH_CELLS = 1 << 20


@dataclass(frozen=True)
class EditTolerance:
    """Fuzzy matching settings. A match may differ in up to `edit_percent` of the item's words."""

    edit_percent: int = 20
    recall: float = 0.99
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.edit_percent < 50 and 0 < self.recall <= 1):
            raise ValueError("Need 0 <= edit_percent < 50 and 0 < recall <= 1")

    def edits(self, num_words: int) -> int:
        """Return the maximum number of edits allowed for an item of `num_words` words."""
        return num_words * self.edit_percent // 100


class ItemIndex:
    """An LSH index over the embeddings of `items`, which are non-empty arrays of word hashes."""

    def __init__(self, items: Sequence[np.ndarray], tolerance: EditTolerance) -> None:
        self._items, self._tolerance = items, tolerance
        bigrams = [np.empty(0, np.uint64), *(window_hashes(item, 2) for item in items)]
        self._word_pairs = HashLookup(np.unique(np.concatenate(bigrams)))
        rng = np.random.default_rng(tolerance.seed)
        self._groups = [
            _SizeGroup(items, members, tolerance, rng)
            for members in _group_by_size(items)
        ]

    def find(self, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (text index, item index, start, end, edit distance) for each verified match."""
        for text_idx, item_idx, low, high in self._regions(words):
            pattern = self._items[item_idx].tolist()
            region = words.hashes[low:high].tolist()
            distance, end = find_best_match_end(pattern, region)
            if distance <= self._tolerance.edits(len(pattern)):
                length = find_best_match_end(pattern[::-1], region[:end][::-1])[1]
                end += low - int(words.offsets[text_idx])
                yield text_idx, item_idx, end - length, end, distance

    def _regions(self, words: Words) -> list[list[int]]:
        """Return [text index, item index, start, end] regions around collisions, merging overlaps."""
        bigram_hits = np.zeros(len(words.hashes) + 1, np.int32)
        bigram_hits[1:-1] = self._word_pairs.may_hold(window_hashes(words.hashes, 2))
        cumulative_hits = np.cumsum(bigram_hits, dtype=np.int32)
        regions: list[list[int]] = []
        for group in self._groups:
            item_indices, starts = group.collisions(words, cumulative_hits)
            collisions = np.column_stack([item_indices, starts, words.text_of(starts)])
            for item_idx, start, text_idx in collisions.tolist():
                size = len(self._items[item_idx])
                low = max(start - size, int(words.offsets[text_idx]))
                high = min(start + 2 * size, int(words.offsets[text_idx + 1]))
                if (
                    regions
                    and regions[-1][:2] == [text_idx, item_idx]
                    and low <= regions[-1][3]
                ):
                    regions[-1][3] = high
                else:
                    regions.append([text_idx, item_idx, low, high])
        return regions


def embed(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the CGK embeddings of `windows`, indexed by step, walk and window.

    `multipliers[step, walk]` is odd, and the top bit of its product with a word decides whether
    the walk advances. Each window ends in a 0 sentinel, which a walk never moves past.
    """
    num_windows, width = windows.shape
    flat = windows.ravel()
    positions = np.tile(np.arange(num_windows) * width, (multipliers.shape[1], 1))
    embeddings = np.empty((*multipliers.shape, num_windows), np.uint64)
    for step, multiplier in enumerate(multipliers):
        embeddings[step] = flat[positions]
        positions += (embeddings[step] * multiplier[:, None] >> 63).view(np.int64)
    return embeddings


def find_best_match_end(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the first best match of `pattern` in `text`.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per word of the pattern.
    `vp`/`vn` and `hp`/`hn` are the positive/negative vertical and horizontal delta vectors, and
    `d0` marks zero diagonal deltas.
    """
    match_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, word in enumerate(text, start=1):
        eq = match_masks.get(word, 0) | vn
        d0 = (((eq & vp) + vp) ^ vp) | eq
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & last_bit) - bool(hn & last_bit)
        hp, hn = hp << 1, hn << 1
        vp = (hn | ~(d0 | hp)) & full_mask
        vn = hp & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


class _Walks:
    """A batch of independent random walks over `width`-word windows, with their sampled steps."""

    def __init__(self, width: int, rng: np.random.Generator) -> None:
        # A walk advances every other step on average, so it almost always stays inside the window.
        num_steps = max(3 * width // 2, 1)
        num_tables = WALKS_PER_BATCH * TABLES_PER_WALK
        self._coins = (
            rng.integers(2**64, size=(num_steps, WALKS_PER_BATCH), dtype=np.uint64) | 1
        )
        self._sampled = rng.integers(num_steps, size=(SAMPLED_STEPS, num_tables))
        self._walk = np.arange(num_tables) // TABLES_PER_WALK
        self._salts = rng.integers(2**64, size=(num_tables, 1), dtype=np.uint64)

    def signatures(self, windows: np.ndarray) -> np.ndarray:
        """Return one LSH key per window and hash table."""
        batch_keys = []
        for batch in np.array_split(
            windows, 1 + len(windows) * self._coins.size // _BATCH_CELLS
        ):
            embeddings = embed(batch, self._coins)
            keys = self._salts
            for steps in self._sampled:
                keys = mix64(keys + embeddings[steps, self._walk])
            batch_keys.append(keys.T)
        return np.concatenate(batch_keys)


class _SizeGroup:
    """LSH tables for items of similar length. The window width is the shortest item's length."""

    def __init__(
        self,
        items: Sequence[np.ndarray],
        members: list[int],
        tolerance: EditTolerance,
        rng: np.random.Generator,
    ) -> None:
        group_items = [items[member] for member in members]
        self._width = len(group_items[0])
        self._edits = tolerance.edits(len(group_items[-1]))
        originals = self._windows(group_items)
        trial_indices = list(islice(cycle(rng.permutation(len(group_items))), TRIALS))
        edited = self._windows(
            [_apply_random_edits(group_items[i], tolerance, rng) for i in trial_indices]
        )

        self._walks: list[_Walks] = []
        keys, found = [], np.zeros(TRIALS, bool)
        while found.mean() < tolerance.recall:
            if len(self._walks) * WALKS_PER_BATCH >= MAX_WALKS:
                raise ValueError(
                    f"{MAX_WALKS} walks do not reach the recall; allow fewer edits"
                )
            self._walks.append(_Walks(self._width, rng))
            keys.append(self._walks[-1].signatures(originals))
            found |= (
                self._walks[-1].signatures(edited) == keys[-1][trial_indices]
            ).any(axis=1)
        self._members = np.array(members)
        self._tables = HashLookup(np.hstack(keys).ravel())

    def collisions(self, words: Words, cumulative_hits: np.ndarray) -> np.ndarray:
        """Return the item indices and window starts of LSH collisions, sorted by item and start."""
        # An edit changes at most two bigrams, which gives a lower bound on a match's bigram hits.
        # Windows below that bound cannot match, so they are filtered out before embedding.
        hits_at_end = np.pad(cumulative_hits, (0, self._width), "edge")[
            self._width - 1 : -2
        ]
        min_hits = self._width - 1 - 2 * self._edits
        starts = np.flatnonzero(hits_at_end - cumulative_hits[:-1] >= min_hits)
        num_tables = len(self._walks) * WALKS_PER_BATCH * TABLES_PER_WALK
        batch_size = max(_BATCH_CELLS // max(num_tables, self._width), 1)
        pairs = [np.empty(0, np.int64)]
        for batch in (
            starts[i : i + batch_size] for i in range(0, len(starts), batch_size)
        ):
            positions = batch[:, None] + np.arange(self._width + 1)
            ends = np.minimum(
                words.offsets[words.text_of(batch) + 1], batch + self._width
            )
            windows = words.hashes.take(positions, mode="clip") * (
                positions < ends[:, None]
            )
            keys = np.hstack([walks.signatures(windows) for walks in self._walks])
            probe_idx, key_idx = self._tables.find(keys.ravel())
            pairs.append(
                np.unique(
                    self._members[key_idx // num_tables] << 32
                    | batch[probe_idx // num_tables]
                )
            )
        return np.divmod(np.sort(np.concatenate(pairs)), 2**32)

    def _windows(self, sequences: list[np.ndarray]) -> np.ndarray:
        return np.pad(
            np.stack([words[: self._width] for words in sequences]), ((0, 0), (0, 1))
        )


def _group_by_size(items: Sequence[np.ndarray]) -> list[list[int]]:
    groups: list[list[int]] = []
    for item_idx in sorted(range(len(items)), key=lambda i: len(items[i])):
        if not groups or len(items[item_idx]) > SIZE_RATIO * len(items[groups[-1][0]]):
            groups.append([])
        groups[-1].append(item_idx)
    return groups


def _apply_random_edits(
    item: np.ndarray, tolerance: EditTolerance, rng: np.random.Generator
) -> np.ndarray:
    """Return `item` with the maximum allowed number of random edits, padded with random words."""
    num_edits = tolerance.edits(len(item))
    positions = rng.choice(len(item), num_edits, replace=False)
    ops = rng.integers(3, size=num_edits)
    random_words = rng.integers(1, 2**64, size=(2, num_edits), dtype=np.uint64)
    # The copy count encodes the edit: deletion (0), substitution (1) or insertion before the word (2).
    copies = np.ones(len(item), np.int64)
    copies[positions] = ops
    edited = np.repeat(item, copies)
    edited[(np.cumsum(copies) - copies)[positions[ops > 0]]] = random_words[0, ops > 0]
    return np.concatenate([edited, random_words[1]])
