"""Approximate matching of passage substrings in a text, using the q-gram filter of Rasmussen, Stoye and Myers (2006).

By the q-gram lemma, a substring of ``m`` characters that matches with at most ``k`` edits shares at least
``m - q + 1 - k * q`` q-grams with the matched text, all on ``k + 1`` adjacent diagonals. Any match within the error
rate contains a *core* that is also within that rate and shorter than twice the minimum length. Shared q-grams are
therefore counted in a sliding window of that size along overlapping bands of diagonals. When the count reaches the
threshold, a banded alignment is extended in both directions from the window's first q-gram, its *seed*. The filter
has no false negatives, regardless of where in a passage a match starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from hostpulse.llm.arrays import sizes_to_offsets, ngram_hashes, ranges, runs

_SCAN_CHARACTERS = 1 << 18
_MAX_HITS = 1 << 19
_SEEDS_PER_STEP = 1 << 12


class PassageIndex(NamedTuple):
    """Concatenated passage code points and a hash table that maps q-grams to their offsets in that array.

    Per passage, ``shortest`` is the minimum match length, ``budgets`` the maximum edits in a core, and ``needed``
    the minimum number of q-grams that a core shares with the text. ``window`` is the length of the longest core.
    """

    gram: int
    error_rate: float
    window: int
    codes: np.ndarray
    bounds: np.ndarray
    shortest: np.ndarray
    budgets: np.ndarray
    needed: np.ndarray
    slot_bits: int
    slot_used: np.ndarray
    slot_bounds: np.ndarray
    entry_offsets: np.ndarray

    @classmethod
    def of(
        cls,
        passages: list[str],
        gram: int,
        error_rate: float,
        stretch: int | None = None,
    ) -> PassageIndex:
        """Index passages of at least ``gram`` characters for matching substrings of ``stretch`` or more characters.

        Passages shorter than ``stretch`` must match in full, as must all passages if ``stretch`` is not set.
        """
        codes = np.frombuffer("".join(passages).encode("utf-32-le"), "<u4")
        lengths = np.array([len(passage) for passage in passages])
        min_lengths = np.minimum(lengths, stretch or lengths)
        max_lengths = np.minimum(lengths, 2 * min_lengths - 1)
        core_lengths = ranges(min_lengths, max_lengths - min_lengths + 1)
        starts = sizes_to_offsets(max_lengths - min_lengths + 1)[:-1]
        min_hits = np.minimum.reduceat(
            core_lengths
            - gram
            + 1
            - _edit_budgets(core_lengths, gram, error_rate) * gram,
            starts,
        )
        bounds = sizes_to_offsets(lengths)
        offsets = ranges(bounds[:-1], lengths - gram + 1).astype(np.int32)
        slot_bits = len(offsets).bit_length() + 3
        slots = _slots(codes, gram, slot_bits)[offsets]
        slot_sizes = np.bincount(slots, minlength=1 << slot_bits)
        hash_table = (
            slot_bits,
            slot_sizes > 0,
            sizes_to_offsets(slot_sizes).astype(np.int32),
            offsets[np.argsort(slots)],
        )
        budgets = _edit_budgets(max_lengths, gram, error_rate)
        return cls(
            gram,
            error_rate,
            int(max_lengths.max()),
            codes,
            bounds,
            min_lengths,
            budgets,
            min_hits,
            *hash_table,
        )

    @property
    def bin_width(self) -> int:
        """Diagonals per bin. A band spans two adjacent bins, so any alignment within the edit budget fits in a band."""
        return int(self.budgets.max()) + 1

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return a (passage index, start, end, edits) row for each seed that lies in a matching substring.

        Start and end refer to the seed's best-scoring match; edits is the minimum over all its matches.
        """
        overlap = self.window + self.bin_width
        matches = [np.empty((0, 4), np.int64)]
        for start in range(0, len(text), _SCAN_CHARACTERS):
            for offsets, positions in self._seeds(
                text, start, start + _SCAN_CHARACTERS + overlap
            ):
                for batch_start in range(0, len(offsets), _SEEDS_PER_STEP):
                    batch = slice(batch_start, batch_start + _SEEDS_PER_STEP)
                    matches.append(self._align(text, offsets[batch], positions[batch]))
        return np.concatenate(matches)

    def _passages_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, offsets, "right") - 1

    def _seeds(
        self, text: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passage offsets and text positions of seeds, keeping only the first of each consecutive run."""
        overlap = self.window + self.bin_width
        slots = _slots(text[start:end], self.gram, self.slot_bits)
        positions = np.flatnonzero(self.slot_used.take(slots))
        slots = slots.take(positions)
        slot_starts = self.slot_bounds.take(slots)
        counts = self.slot_bounds.take(slots + 1) - slot_starts
        if counts.sum() > _MAX_HITS and end - start > 4 * overlap:
            middle = (start + end) // 2
            yield from self._seeds(text, start, middle + overlap)
            yield from self._seeds(text, middle, end)
            return
        offsets = self.entry_offsets.take(ranges(slot_starts, counts))
        offsets, diagonals = self._window_openers(
            offsets, np.repeat(positions + len(self.codes), counts) - offsets
        )
        positions = offsets + diagonals + start - len(self.codes)
        # Compare the q-grams themselves to rule out hash collisions.
        is_match = np.all(
            [
                text.take(positions + i) == self.codes.take(offsets + i)
                for i in range(self.gram)
            ],
            axis=0,
        )
        offsets, positions = offsets[is_match], positions[is_match]
        run_starts, _ = runs(positions - offsets, offsets - np.arange(len(offsets)))
        yield offsets[run_starts], positions[run_starts]

    def _window_openers(
        self, offsets: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hits starting a window that meets the q-gram threshold in either band, sorted by diagonal and offset."""
        width = self.bin_width
        bins, lanes = np.divmod(diagonals, width)
        hits = (bins << 32 | offsets) * (2 * width) + lanes
        hits = np.sort(np.concatenate([hits, hits - (2 * width << 32) + width]))
        min_threshold = self.needed.min()
        max_threshold = self.needed.max()
        keys = np.concatenate([hits // (2 * width), np.full(max_threshold, 1 << 62)])
        candidates = np.flatnonzero(
            keys[min_threshold - 1 :][: len(hits)] - keys[: len(hits)]
            <= self.window - self.gram
        )
        bands, offsets = np.divmod(keys[candidates], 1 << 32)
        meets_threshold = (
            keys[candidates + self.needed[self._passages_at(offsets)] - 1]
            - keys[candidates]
            <= self.window - self.gram
        )
        window_starts = np.sort(
            ((bands * width + hits[candidates] % (2 * width)) << 32 | offsets)[
                meets_threshold
            ]
        )
        diagonals, offsets = np.divmod(window_starts[runs(window_starts)[0]], 1 << 32)
        return offsets, diagonals

    def _align(
        self, text: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Extend each seed in both directions and evaluate every split of the edit budget between the two sides."""
        passage_ids = self._passages_at(offsets)
        passage_left, text_left = self._extend(
            text, offsets - 1, positions - 1, offsets - self.bounds[passage_ids], -1
        )
        passage_right, text_right = self._extend(
            text, offsets, positions, self.bounds[passage_ids + 1] - offsets, 1
        )
        seeds = np.flatnonzero(
            passage_left.max(axis=1) + passage_right.max(axis=1)
            >= self.shortest[passage_ids]
        )
        passage_ids = passage_ids[seeds]
        left_edits, right_edits = np.divmod(
            np.arange(self.bin_width**2), self.bin_width
        )
        lengths = (
            passage_left[seeds][:, left_edits] + passage_right[seeds][:, right_edits]
        )
        edits = left_edits + right_edits
        max_edits = np.minimum(
            _edit_budgets(lengths, self.gram, self.error_rate),
            self.budgets[passage_ids, None],
        )
        is_match = (lengths >= self.shortest[passage_ids, None]) & (edits <= max_edits)
        # Penalize each edit by half a q-gram so that unused edits do not extend a match into unrelated text.
        best = np.where(is_match, 2 * lengths - edits * self.gram, -1).argmax(axis=1)
        starts = positions[seeds] - text_left[seeds, left_edits[best]]
        ends = positions[seeds] + text_right[seeds, right_edits[best]]
        min_edits = np.where(is_match, edits, self.bin_width).min(axis=1)
        return np.column_stack([passage_ids, starts, ends, min_edits])[
            is_match.any(axis=1)
        ]

    def _extend(
        self,
        text: np.ndarray,
        offsets: np.ndarray,
        positions: np.ndarray,
        max_lengths: np.ndarray,
        direction: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the aligned passage lengths (up to ``max_lengths``) and text lengths per seed and edit count."""
        width = self.bin_width
        passage_lengths, text_lengths = np.zeros((2, len(offsets), width), np.int32)
        lanes = np.arange(1 - width, width, dtype=np.min_scalar_type(-8 * width**2))[
            :, None
        ]
        seeds, row = np.flatnonzero(max_lengths), 0
        costs = np.tile(np.where(lanes < 0, width, lanes), len(seeds))
        text_chars = text.take(positions[seeds] + direction * lanes, mode="clip")
        while len(seeds):
            next_costs = costs + (
                text_chars
                != self.codes.take(offsets[seeds] + direction * row, mode="clip")
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            for insertions in (1 << power for power in range((width - 1).bit_length())):
                np.minimum(
                    next_costs[insertions:],
                    next_costs[:-insertions] + insertions,
                    out=next_costs[insertions:],
                )
            # Finished alignments stay in the batch until it is compacted, so clamp their costs to prevent overflow.
            costs = np.minimum(next_costs, width)
            row = row + 1
            text_chars[:-1] = text_chars[1:]
            text_chars[-1] = text.take(
                positions[seeds] + direction * (row + width - 1), mode="clip"
            )
            edits, best_lanes = np.divmod(
                (costs * len(lanes) + (lanes + width - 1)).min(axis=0), len(lanes)
            )
            active = (edits < width) & (row <= max_lengths[seeds])
            passage_lengths[seeds[active], edits[active]] = row
            text_lengths[seeds[active], edits[active]] = best_lanes[active].astype(
                np.int32
            ) + (row + 1 - width)
            if np.count_nonzero(active) < 0.75 * len(seeds):
                seeds = seeds[active]
                costs = costs.compress(active, axis=1)
                text_chars = text_chars.compress(active, axis=1)
        return passage_lengths, text_lengths


def _edit_budgets(lengths: np.ndarray, gram: int, error_rate: float) -> np.ndarray:
    """Return the maximum edits per substring length, capped so that the q-gram lemma still guarantees a hit."""
    return np.minimum((lengths * error_rate).astype(int), lengths // gram - 1)


def _slots(text: np.ndarray, gram: int, slot_bits: int) -> np.ndarray:
    return (ngram_hashes(text, gram) >> np.uint64(64 - slot_bits)).view(np.int64)
