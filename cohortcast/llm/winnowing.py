"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): sparse fingerprints guaranteed to detect long shared spans.

In each window of ``span`` consecutive words, the k-gram with the minimum hash is a fingerprint. Two texts that
share ``span`` consecutive words select the same k-gram, so joining on fingerprints finds every such span.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cohortcast.llm.ragged import Ragged, ranges, slice_by_budget
from cohortcast.llm.words import (
    NOT_PUNCTUATION,
    ngram_hashes,
    word_hashes,
    remaining_word_counts,
)

HITS_PER_BATCH = 1 << 18


def hash_alphanumeric_words(texts: pa.Array) -> Ragged:
    return word_hashes(texts, NOT_PUNCTUATION)


def gram_size(span: int) -> int:
    return span // 2 + 1


def guaranteed_spans(item_lengths: np.ndarray, window: int) -> np.ndarray:
    """Return each item's winnowing span: ``window``, or a shorter item's length rounded down to a power of two."""
    return np.where(
        item_lengths >= window,
        window,
        1 << np.log2(np.maximum(item_lengths, 1)).astype(np.int64),
    )


def winnow(words: Ragged, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hash at each word and a fingerprint mask. All ties for a window's minimum are selected."""
    hashes = ngram_hashes(words, gram_size(span))
    shifts = range(1, span - gram_size(span) + 1)
    window_min = hashes.copy()
    for shift in shifts:
        np.minimum(window_min[:-shift], hashes[shift:], out=window_min[:-shift])
    is_full_window = remaining_word_counts(words) >= span
    is_fingerprint = is_full_window & (hashes == window_min)
    for shift in shifts:
        is_fingerprint[shift:] |= is_full_window[:-shift] & (
            hashes[shift:] == window_min[:-shift]
        )
    return hashes, is_fingerprint


class ItemIndex:
    """Sorted fingerprint index of benchmark items, with the word hashes needed to extend hits."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window: int):
        self.item_ids = item_ids
        self.window = window
        self.words = hash_alphanumeric_words(texts)
        spans = np.repeat(
            guaranteed_spans(self.words.lengths, window), self.words.lengths
        )
        self.fingerprints = {}
        for span in np.unique(spans).tolist():
            hashes, is_fingerprint = winnow(self.words, span)
            positions = np.flatnonzero(is_fingerprint & (spans == span))
            positions = positions[np.argsort(hashes[positions])]
            self.fingerprints[span] = hashes[positions], positions

    def match(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each text's word count, the word positions in windows shared with items, and those items' ids."""
        words = hash_alphanumeric_words(texts)
        num_items = len(self.words)
        coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
        pairs = np.zeros(0, np.int64)
        for text_pos, item_pos in self._hits(words):
            starts, ends, matched_items = self._extend(words, text_pos, item_pos)
            np.add.at(coverage_deltas, starts, 1)
            np.add.at(coverage_deltas, ends, -1)
            pairs = np.union1d(pairs, words.rows_at(starts) * num_items + matched_items)
        hit_words = words.holding(ranges(0, words.lengths)).where(
            coverage_deltas.cumsum()[:-1] > 0
        )
        pair_offsets = pa.array(
            np.searchsorted(pairs, np.arange(len(words) + 1) * num_items), pa.int32()
        )
        item_ids = pa.ListArray.from_arrays(
            pair_offsets, self.item_ids.take(pairs % max(num_items, 1))
        )
        return words.lengths, hit_words.to_lists(), item_ids

    def _hits(self, words: Ragged) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the text and item positions of all matching fingerprints in batches of bounded size."""
        for span, (item_hashes, item_positions) in self.fingerprints.items():
            hashes, is_fingerprint = winnow(words, span)
            positions = np.flatnonzero(is_fingerprint)
            hashes = hashes[is_fingerprint]
            first_idx = np.searchsorted(item_hashes, hashes)
            has_match = item_hashes.take(first_idx, mode="clip") == hashes
            positions = positions[has_match]
            first_idx = first_idx[has_match]
            counts = (
                np.searchsorted(item_hashes, hashes[has_match], "right") - first_idx
            )
            for batch in slice_by_budget(counts, HITS_PER_BATCH):
                yield np.repeat(positions[batch], counts[batch]), item_positions[
                    ranges(first_idx[batch], counts[batch])
                ]

    def _extend(
        self, words: Ragged, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Extend hits in both directions and return the start, end and item index of those that cover a window.

        Every shared window contains its own hit, so extension can stop at the window length.
        """
        text_rows = words.rows_at(text_pos)
        item_rows = self.words.rows_at(item_pos)

        def count_matching_words(direction: int, max_steps: np.ndarray) -> np.ndarray:
            counts = np.zeros(len(text_pos), np.int64)
            active = np.arange(len(text_pos))
            for step in range(1, self.window):
                active = active[max_steps[active] >= step]
                next_text_pos = text_pos[active] + direction * step
                next_item_pos = item_pos[active] + direction * step
                active = active[
                    words.values[next_text_pos] == self.words.values[next_item_pos]
                ]
                counts[active] = step
            return counts

        num_before = count_matching_words(
            -1,
            np.minimum(
                text_pos - words.offsets[text_rows],
                item_pos - self.words.offsets[item_rows],
            ),
        )
        num_after = count_matching_words(
            1,
            np.minimum(
                words.offsets[text_rows + 1] - text_pos,
                self.words.offsets[item_rows + 1] - item_pos,
            )
            - 1,
        )
        covers_window = num_before + 1 + num_after >= np.minimum(
            self.words.lengths[item_rows], self.window
        )
        return (
            (text_pos - num_before)[covers_window],
            (text_pos + num_after + 1)[covers_window],
            item_rows[covers_window],
        )
